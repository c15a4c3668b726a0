"""Storage for streamed onset frames and summaries, partitioned so segment lookups scan little historical data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    floor,
    format_string,
    lit,
    pmod,
    struct,
    xxhash64,
)

from trackyard.algorithms.grouping import (
    merge_and_partition_by_group,
    preaggregate_skewed_groups,
)
from trackyard.algorithms.membership import possibly_among
from trackyard.conventions import CLIP_SECONDS
from trackyard.errors import InputError
from trackyard.session import partition_count_for_rows
from trackyard.sources import locations
from trackyard.sources.layouts import read_layout, save_layout
from trackyard.sources.scratch import materialize_counted
from trackyard.sources.versions import folder_number
from trackyard.streaming.sink import MergedTable, MergeRules

SEGMENT_KEYS = ["track_id", "clip_no"]
TRACK_FRAMES = MergeRules(
    "track_frames",
    "track_id bigint, clip_no bigint, t double, strength double",
    {"strength": F.max},
)

_ROW_GROUP_BYTES = 16 << 20
_MAX_NAMED_TRACKS = 10_000
_ANY_PART = -1


@dataclass(frozen=True)
class FrameLayout:
    """Partitioning of ``seconds``-long segments by track hash and by ranges of ``range_clips`` segments.

    After ``clip_ranges`` ranges, the range index wraps around and the track is rehashed. An unbounded capture is
    therefore distributed evenly, and the partition count stays bounded however long it runs.
    """

    seconds: int = CLIP_SECONDS
    track_buckets: int = 16
    range_clips: int = 360
    clip_ranges: int = 64

    def __post_init__(self):
        if min(asdict(self).values()) <= 0:
            raise InputError(
                f"Every size of a frame store must be positive, unlike in {self}."
            )

    def partitions(self) -> dict[str, Column]:
        """Return the partition column expressions for a segment."""
        range_idx = floor(col("clip_no") / self.range_clips)
        key_hash = xxhash64("track_id", floor(range_idx / self.clip_ranges))
        return {
            "track_bucket": pmod(key_hash, self.track_buckets),
            "clip_range": pmod(range_idx, self.clip_ranges),
        }


@dataclass(frozen=True)
class SegmentTable(MergedTable):
    """A merged table whose key starts with the segment keys. Each part is partitioned by ``layout`` and sorted."""

    layout: FrameLayout = FrameLayout()

    @classmethod
    def following(
        cls, rules: MergeRules, spark: SparkSession, output: str, layout: FrameLayout
    ) -> Self:
        """Open the table under ``output``. The first run fixes the layout, as a different one would miss rows."""
        table = cls(spark, locations.child(output, rules.name), rules, layout=layout)
        saved_layout = read_layout(spark, table.location, "partitions")
        if saved_layout is None and not table._parts():
            save_layout(spark, table.location, "partitions", asdict(layout))
        elif saved_layout != asdict(layout):
            raise InputError(
                f"The rows at '{table.location}' have the layout {saved_layout}. Keep it, or use a new output."
            )
        return table

    def rows_of(self, keys_df: DataFrame, batch_col: Column | None = None) -> DataFrame:
        """Return the unmerged rows for the segments in ``keys_df``.

        If ``batch_col`` is given, each segment is looked up only in the part containing that batch.

        Only matching partitions are listed and read. Predicate pushdown on key bounds and track IDs skips Parquet
        row groups, and a Bloom filter drops most remaining non-matching rows before the final exact semi join.
        """
        parts = self._parts()
        partition_cols = self.layout.partitions()
        keys_df, key_count = materialize_counted(
            keys_df.select(
                *SEGMENT_KEYS, _part_index_for_batch(batch_col, parts).alias("part")
            )
        )
        partition_path = format_string(
            "/".join(f"{name}=%d" for name in partition_cols), *partition_cols.values()
        )
        min_max_exprs = (array(F.min(key), F.max(key)) for key in SEGMENT_KEYS)
        partitions, *key_bounds = keys_df.agg(
            collect_set(struct("part", partition_path)), *min_max_exprs
        ).first()
        if not (paths := list(self._existing(parts, partitions))):
            return self._load([])

        df = self._load(paths)
        for key, (lower_bound, upper_bound) in zip(SEGMENT_KEYS, key_bounds):
            df = df.filter(col(key).between(lower_bound, upper_bound))
        track_ids = keys_df.select("track_id").distinct().take(_MAX_NAMED_TRACKS + 1)
        if len(track_ids) <= _MAX_NAMED_TRACKS:
            df = df.filter(
                f"track_id IN ({', '.join(str(track_id) for (track_id,) in track_ids)})"
            )
        return possibly_among(df, keys_df.select(SEGMENT_KEYS), key_count).join(
            keys_df, SEGMENT_KEYS, "left_semi"
        )

    def _existing(self, parts: list[str], partitions: list[Row]) -> Iterator[str]:
        """Yield the existing directories for ``partitions``, given as (part index, partition path) pairs."""
        for index, part in enumerate(parts):
            if paths := ",".join(
                path
                for part_index, path in partitions
                if part_index in (index, _ANY_PART)
            ):
                yield from locations.glob_locations(
                    self.spark,
                    locations.child(locations.escaped(part), "{" + paths + "}"),
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = self.layout.partitions()
        writer = (
            self._gathered(df, partition_cols)
            .sortWithinPartitions(*partition_cols, *self._key)
            .write
        )
        return writer.partitionBy(*partition_cols).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )

    def _gathered(self, df: DataFrame, partition_cols: dict[str, Column]) -> DataFrame:
        """Merge rows, add ``partition_cols`` and rebalance so each output partition is written by few tasks."""
        return (
            self._merged(df)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )


class FrameStore(SegmentTable):
    """Table of all onset frames ingested by a stream."""

    @classmethod
    def open(
        cls, spark: SparkSession, output: str, layout: FrameLayout = FrameLayout()
    ) -> Self:
        return cls.following(TRACK_FRAMES, spark, output, layout)

    def completed(self, new_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        """Merge ``new_df`` with the stored frames of the same segments.

        For each segment, ``batches_df`` lists a ``batch`` from every part that holds its earlier frames.
        """
        return merge_and_partition_by_group(
            new_df.unionByName(self.rows_of(batches_df, col("batch"))),
            SEGMENT_KEYS,
            self._merged,
        )

    def _gathered(self, df: DataFrame, partition_cols: dict[str, Column]) -> DataFrame:
        """Merge frames within range partitions of bounded size.

        Duplicates are rare, so map-side aggregation would hold nearly every row in memory.
        """
        frames_df, row_count = preaggregate_skewed_groups(
            df.to(self._schema), SEGMENT_KEYS, self._merged
        )
        keys = [*partition_cols, *self._key]
        partitioned_df = frames_df.withColumns(partition_cols).repartitionByRange(
            partition_count_for_rows(self.spark, row_count), *keys
        )
        return partitioned_df.groupBy(keys).agg(*self._values)


def _part_index_for_batch(batch_col: Column | None, parts: list[str]) -> Column:
    """Return the index of the part containing a batch by counting the parts that end before it."""
    if batch_col is None:
        return lit(_ANY_PART)
    return sum(
        ((batch_col > folder_number(part)).cast("int") for part in parts), lit(0)
    )
