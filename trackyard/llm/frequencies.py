"""Select the top-k most frequent keys without collecting candidates on a single node."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from trackyard.sources.scratch import materialize


class FrequentItems(NamedTuple):
    """The selected rows in descending count order, plus the number and total count of the excluded keys."""

    rows: pa.Table
    other_keys: int
    other_count: int


def get_most_frequent(counts_df: DataFrame, max_keys: int) -> FrequentItems:
    """Return up to ``max_keys`` (key, ``count``) rows with the highest counts. Tied keys are included only if all fit.

    The threshold comes from a histogram of the counts. N total occurrences yield fewer than sqrt(2N) distinct counts.
    """
    counts_df = materialize(counts_df)
    histogram = sorted(
        counts_df.groupBy("count").agg(count("*")).collect(), reverse=True
    )
    distinct_counts, keys_per_count = np.array(histogram, np.int64).reshape(-1, 2).T
    is_excluded = np.cumsum(keys_per_count) > max_keys
    top_rows = counts_df.filter(
        col("count") > int(distinct_counts[is_excluded].max(initial=0))
    ).toArrow()
    sorted_rows = top_rows.sort_by(
        [("count", "descending"), (counts_df.columns[0], "ascending")]
    )
    return FrequentItems(
        sorted_rows,
        int(keys_per_count[is_excluded].sum()),
        int(distinct_counts[is_excluded] @ keys_per_count[is_excluded]),
    )
