"""Streaming jobs for weekly charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, year

from trackyard.conventions import UNKNOWN
from trackyard.jobs.outputs import JobResult
from trackyard.operators.origins import get_artist_origins
from trackyard.operators.weekly_charts import slot_rejection_reason
from trackyard.sources.schemas import ARTIST_LOOKUPS, WEEKLY_CHART
from trackyard.sources.scratch import materialize
from trackyard.sources.tables import read_table
from trackyard.streaming.runner import (
    deduplicate_stream,
    read_stream,
    run_stream,
    build_stream_result,
)
from trackyard.streaming.sink import MergeRules

# The field order of the entry struct determines precedence between rows with the same key.
CURRENT_CHARTS = MergeRules(
    "current_charts",
    "chart_id bigint, chart_date date, chart_rank int, "
    "entry struct<received_at:timestamp_ntz, weeks_on_board:int, song:string, artist:string>",
    {"entry": F.max},
)
REJECTED_ROWS = MergeRules(
    "rejected_rows",
    f"{WEEKLY_CHART.ddl}, verdict string, copies bigint",
    {"copies": F.sum},
)
ORIGIN_COUNTS = MergeRules(
    "origin_counts",
    "market string, chart_year int, country string, entries bigint",
    {"entries": F.sum},
)


def upsert_weekly_charts(
    spark: SparkSession, *, weekly: str, output: str, every: str | None = None
) -> JobResult:
    """Upsert the latest row per chart, date and rank, and quarantine rows with an invalid key."""
    charts_table = CURRENT_CHARTS.table(spark, output)
    quarantine_table = REJECTED_ROWS.table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = struct("received_at", "weeks_on_board", "song", "artist")
        charts_table.add(
            batch_df.filter("verdict IS NULL").withColumn("entry", entry), batch_id
        )
        quarantine_table.add(
            batch_df.filter("verdict IS NOT NULL").withColumn("copies", lit(1)),
            batch_id,
        )

    validated_df = read_stream(spark, weekly, WEEKLY_CHART).withColumn(
        "verdict", slot_rejection_reason()
    )
    run_stream(validated_df, upsert_batch, charts_table.checkpoint, every)
    return build_stream_result(
        read_current_charts(spark, output), charts_table, quarantine_table
    )


def read_current_charts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current charts written by ``upsert_weekly_charts``."""
    fields = (
        f"entry.{name}" for name in ("song", "artist", "weeks_on_board", "received_at")
    )
    return (
        CURRENT_CHARTS.table(spark, output)
        .read()
        .select("chart_id", "chart_date", "chart_rank", *fields)
    )


def count_origins(
    spark: SparkSession,
    *,
    weekly: str,
    lookups: str,
    output: str,
    every: str | None = None,
) -> JobResult:
    """Maintain running counts of distinct chart rows by market, year and artist country."""
    counts_table = ORIGIN_COUNTS.table(spark, output)
    origins_df = materialize(
        get_artist_origins(read_table(spark, lookups, ARTIST_LOOKUPS)).select(
            "artist", "country"
        )
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per market, year and artist so frequent artists don't skew the join.
        artist_counts_df = batch_df.groupBy(
            "market", year("chart_date").alias("chart_year"), "artist"
        ).agg(count("*").alias("entries"))
        counts_table.add(
            artist_counts_df.join(origins_df, "artist", "left").fillna(
                {"country": UNKNOWN}
            ),
            batch_id,
        )

    weekly_df = read_stream(spark, weekly, WEEKLY_CHART).filter(
        "chart_date IS NOT NULL"
    )
    run_stream(
        deduplicate_stream(_pack_dedup_columns(weekly_df)),
        update_counts,
        counts_table.checkpoint,
        every,
    )
    return build_stream_result(counts_table.read(), counts_table)


def _pack_dedup_columns(weekly: DataFrame) -> DataFrame:
    """Pack rank, weeks and song, which are only needed for deduplication, into one string such as ``7,12,Song``.

    Every distinct row is shuffled and kept in state indefinitely, at eight bytes per numeric field. The encoding is
    collision-free: numbers contain no commas, a null number becomes an empty string, and a null song omits its comma.
    """
    num_cols = (
        coalesce(col(name).cast("string"), lit(""))
        for name in ("chart_rank", "weeks_on_board")
    )
    return weekly.withColumn("entry", concat_ws(",", *num_cols, "song")).drop(
        "chart_rank", "weeks_on_board", "song"
    )
