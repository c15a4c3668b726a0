"""Measure how well the video titles in a download report match their search texts.

Scores are integers from 0 to 100, so every score summary is computed from at most 101 counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    create_map,
    desc,
    exp,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from trackyard.algorithms.ordering import with_row_number
from trackyard.conventions import FAIR_SCORE, GOOD_SCORE, Status
from trackyard.functions.numbers import format_percent
from trackyard.functions.similarity import with_token_set_score
from trackyard.functions.text import clean_title
from trackyard.operators.tallies import compute_category_shares
from trackyard.sources.scratch import materialize

# Inclusive (min, max) score bounds for each category in the share summary. A score of 85 counts as fair here.
SHARE_CATEGORIES = {
    "Boas (>85)": (GOOD_SCORE + 1, 100),
    "Razoáveis (60-85)": (FAIR_SCORE, GOOD_SCORE),
    "Ruins (<60)": (0, FAIR_SCORE - 1),
}
HISTOGRAM_BINS = 20


def with_clean_titles(report: DataFrame) -> DataFrame:
    """Add ``busca_limpa`` and ``titulo_limpo``, the cleaned search text and video title."""
    return report.withColumns(
        {
            "busca_limpa": clean_title(col("texto_buscado")),
            "titulo_limpo": clean_title(col("titulo_video_encontrado")),
        }
    )


def with_scores(report: DataFrame) -> DataFrame:
    """Add the cleaned text columns and their similarity score, ``similaridade``."""
    return with_token_set_score(
        with_clean_titles(report), "busca_limpa", "titulo_limpo", "similaridade"
    )


def reclassify_download_errors(status: Column) -> Column:
    """Reclassify download errors as verified, since their audio is known to be saved under a temporary name."""
    return when(status == Status.DOWNLOAD_ERROR, Status.VERIFIED).otherwise(status)


def verified_scores(report: DataFrame) -> DataFrame:
    """Score the verified rows, including reclassified download errors."""
    verified = report.filter(col("status").isin(Status.VERIFIED, Status.DOWNLOAD_ERROR))
    status = reclassify_download_errors(col("status")).alias("status")
    return with_scores(
        verified.select("row_id", "texto_buscado", "titulo_video_encontrado", status)
    )


def good_matches(report: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """Return the verified rows that score above ``threshold``."""
    return verified_scores(report).filter(col("similaridade") > threshold)


def with_download_verdict(report: DataFrame) -> DataFrame:
    """Score the rows of a new report that have a video, and flag successful, high-scoring downloads as ``good``."""
    status = col("status")
    score = col("similaridade")
    return with_scores(report).withColumns(
        {
            "similaridade": when(
                status.isin(Status.SUCCESS, Status.DOWNLOAD_ERROR), score
            ),
            "good": (status == Status.SUCCESS) & (score > GOOD_SCORE),
        }
    )


def rank_matches(scored: DataFrame) -> DataFrame:
    """Rank all rows by descending similarity and store the rank in ``place``."""
    # Range partitioning reads its input twice, so materialize the scores first.
    scores = materialize(
        scored.select(
            "row_id", "texto_buscado", "titulo_video_encontrado", "similaridade"
        )
    )
    ranked = with_row_number(scores, [], [desc("similaridade"), "row_id"], "place")
    return ranked.select("row_id", "place", *scores.columns[1:])


def count_by_status(report: DataFrame) -> DataFrame:
    """Count rows per status (a low-cardinality column) before and after reclassification, most frequent first."""
    status_by_phase = create_map(
        lit("before"), "status", lit("after"), reclassify_download_errors(col("status"))
    )

    def count_rows(phase: str) -> Column:
        return F.sum(when(col("side") == phase, col("count")).otherwise(0)).alias(
            f"rows_{phase}"
        )

    counts = (
        report.groupBy("status")
        .count()
        .select(explode(status_by_phase).alias("side", "status"), "count")
        .groupBy("status")
        .agg(count_rows("before"), count_rows("after"))
    )
    sorted_counts = counts.agg(
        sort_array(collect_list(struct(-col("rows_after"), *counts.columns))).alias(
            "all"
        )
    )
    return sorted_counts.select(posexplode("all")).select(
        *(f"col.{name}" for name in counts.columns), (col("pos") + 1).alias("place")
    )


def compute_quality_shares(scored: DataFrame) -> DataFrame:
    """Compute the count and share of good, fair and poor matches. The result always has three rows."""
    categories = {
        name: col("similaridade").between(*bounds)
        for name, bounds in SHARE_CATEGORIES.items()
    }
    return compute_category_shares(scored, categories).select(
        col("category").alias("categoria"),
        col("count").alias("songs"),
        "share",
        format_percent(col("count"), col("total")).alias("share_label"),
    )


def compute_score_histogram(
    scored: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over the score range, using a range of width one if all scores are equal."""
    # Double the scores so the half-point padding, and therefore bin assignment, uses only integer arithmetic.
    padding = (col("least") == col("greatest")).cast("int")
    low = 2 * col("least") - padding
    span = 2 * (col("greatest") - col("least") + padding)
    bin_no = col("bin_no")

    def is_in_bin(score: Column) -> Column:
        return (
            least(
                call_function("div", (2 * score - low) * num_bins, span) + 1,
                lit(num_bins),
            )
            == bin_no
        ).cast("int")

    return _build_grid_with_score_counts(scored, num_bins, "bin_no").select(
        bin_no,
        ((low * num_bins + span * (bin_no - 1)) / (2 * num_bins)).alias("bin_low"),
        ((low * num_bins + span * bin_no) / (2 * num_bins)).alias("bin_high"),
        _weighted_sum_over_scores(is_in_bin, "bigint").alias("songs"),
    )


def density(
    scored: DataFrame, num_points: int = 200, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian KDE of the scores with Scott's bandwidth; ``curve`` is scaled to the histogram counts."""
    row_count = col("lines")
    span = col("greatest") - col("least")
    bandwidth = col("bandwidth")
    variance = _weighted_sum_over_scores(lambda score: (score - col("mean")) ** 2) / (
        row_count - 1
    )
    kernel_sum = _weighted_sum_over_scores(
        lambda score: exp(-0.5 * ((col("score") - score) / bandwidth) ** 2)
    )
    return (
        _build_grid_with_score_counts(scored, num_points, "point_no")
        .filter(span > 0)
        .withColumn("bandwidth", sqrt(variance) * row_count**-0.2)
        .withColumn(
            "score", col("least") + span * (col("point_no") - 1) / (num_points - 1)
        )
        .withColumn(
            "density", kernel_sum / (row_count * bandwidth * math.sqrt(2 * math.pi))
        )
        .select(
            "point_no",
            "score",
            "density",
            (col("density") * row_count * span / num_bins).alias("curve"),
        )
    )


def _build_grid_with_score_counts(
    scored: DataFrame, num_points: int, name: str
) -> DataFrame:
    """Build rows numbered 1 to ``num_points``, each with all score counts. Return no rows for empty input."""
    counts = scored.groupBy("similaridade").count()
    summary = counts.agg(
        sort_array(collect_list(struct("similaridade", "count"))).alias("tally"),
        F.min("similaridade").alias("least"),
        F.max("similaridade").alias("greatest"),
        F.sum("count").alias("lines"),
        (F.sum(col("similaridade") * col("count")) / F.sum("count")).alias("mean"),
    )
    return summary.filter("lines > 0").withColumn(
        name, explode(sequence(lit(1), lit(num_points)))
    )


def _weighted_sum_over_scores(
    term_fn: Callable[[Column], Column], kind: str = "double"
) -> Column:
    return aggregate(
        "tally",
        lit(0).cast(kind),
        lambda acc, entry: acc + entry["count"] * term_fn(entry["similaridade"]),
    )
