"""Streaming jobs for searches, download attempts and download reports.

Late attempts are never dropped. The deduplication state stores only attempt IDs. If the log has a known
redelivery window, set ``remember_for`` (for example ``4 days``) to evict older IDs from the state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    struct,
)

from trackyard.algorithms.joins import skew_join
from trackyard.jobs.outputs import JobResult
from trackyard.operators.attempts import (
    attempts_after_searches,
    merge_slots_into_bursts,
    slot_length,
    slot_start,
)
from trackyard.operators.downloads import attempt_outcome, first_link
from trackyard.operators.match_quality import with_scores
from trackyard.sources.schemas import DOWNLOAD_REPORT, FETCH_LOG, VIDEO_SEARCHES
from trackyard.streaming.runner import read_stream, run_stream, build_stream_result
from trackyard.streaming.sink import MergeRules

HOURLY_OUTCOMES = MergeRules(
    "hourly_outcomes",
    "hour_start timestamp_ntz, outcome string, attempts bigint, total_bytes bigint",
    {"attempts": F.sum, "total_bytes": F.sum},
)
ATTEMPT_SLOTS = MergeRules(
    "attempt_slots",
    "video_url string, slot timestamp_ntz, first_at timestamp_ntz, attempts bigint, errors bigint, "
    "latest struct<fetched_at:timestamp_ntz, fetch_id:bigint, error_text:string>",
    {"first_at": F.min, "attempts": F.sum, "errors": F.sum, "latest": F.max},
)
SEARCH_EVENTS = MergeRules(
    "search_events",
    "day date, video_url string, at timestamp_ntz, is_search boolean, event_id bigint",
    {},
)
# These aggregates are monotonic, so it is safe to merge a result that covers only part of a search's window.
SEARCH_ATTEMPTS = MergeRules(
    "search_attempts",
    "search_id bigint, video_url string, attempts bigint, first_fetch_at timestamp_ntz",
    {"attempts": F.max, "first_fetch_at": F.min},
)
SONG_STATUSES = MergeRules(
    "song_statuses",
    "texto_buscado string, reports bigint, "
    "latest struct<logged_at:timestamp_ntz, row_id:bigint, status:string, similaridade:int>",
    {"reports": F.sum, "latest": F.max},
)


def monitor_fetches(
    spark: SparkSession,
    *,
    fetches: str,
    output: str,
    remember_for: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Maintain hourly download attempt counts and byte totals by outcome."""
    hourly_table = HOURLY_OUTCOMES.table(spark, output)
    attempts_df = _read_deduplicated_attempts(spark, fetches, remember_for).select(
        slot_start(col("fetched_at"), minutes=60).alias("hour_start"),
        attempt_outcome().alias("outcome"),
        lit(1).alias("attempts"),
        coalesce("size_bytes", lit(0)).alias("total_bytes"),
    )
    run_stream(attempts_df, hourly_table.add, hourly_table.checkpoint, every)
    return build_stream_result(hourly_table.read(), hourly_table)


def find_retry_bursts(
    spark: SparkSession,
    *,
    fetches: str,
    output: str,
    remember_for: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Sessionize each video's attempts into bursts separated by gaps of more than ten minutes.

    The stream stores ten-minute aggregates that are merged on read, so a late attempt can merge two bursts.
    """
    slots_table = ATTEMPT_SLOTS.table(spark, output)
    attempts_df = _read_deduplicated_attempts(spark, fetches, remember_for).select(
        "video_url",
        slot_start(col("fetched_at")).alias("slot"),
        col("fetched_at").alias("first_at"),
        lit(1).alias("attempts"),
        col("error_text").isNotNull().cast("int").alias("errors"),
        struct("fetched_at", "fetch_id", "error_text").alias("latest"),
    )
    run_stream(attempts_df, slots_table.add, slots_table.checkpoint, every)
    return build_stream_result(read_retry_bursts(spark, output), slots_table)


def read_retry_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the aggregates written by ``find_retry_bursts`` and merge them into bursts."""
    last_attempt_cols = {
        "last_at": col("latest.fetched_at"),
        "last_error": col("latest.error_text"),
    }
    return merge_slots_into_bursts(
        ATTEMPT_SLOTS.table(spark, output).read().withColumns(last_attempt_cols)
    )


def follow_searches(
    spark: SparkSession,
    *,
    searches: str,
    fetches: str,
    output: str,
    every: str | None = None,
) -> JobResult:
    """For each search that found a video, track the attempts to fetch it within the next ten minutes.

    A stream-stream outer join would delay the most recent searches and drop late rows. Instead, both streams are
    persisted, and each micro-batch recomputes only the searches that match its events by video and time.
    """
    events_table = SEARCH_EVENTS.table(spark, output)
    results_table = SEARCH_ATTEMPTS.table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = events_table.add(batch_df, batch_id)
        affected_df = (
            events_table.read(keep=lambda df: _filter_nearby_events(df, new_df))
            if batch_id
            else new_df
        )
        results_table.add(attempts_after_searches(affected_df), batch_id)

    search_df = read_stream(spark, searches, VIDEO_SEARCHES).select(
        first_link(), "searched_at", lit(True), "search_id"
    )
    fetch_df = read_stream(spark, fetches, FETCH_LOG).select(
        "video_url", "fetched_at", lit(False), "fetch_id"
    )
    events_df = (
        search_df.union(fetch_df)
        .toDF("video_url", "at", "is_search", "event_id")
        .filter("video_url IS NOT NULL")
    )
    run_stream(
        events_df.withColumn("day", col("at").cast("date")),
        upsert_batch,
        results_table.checkpoint,
        every,
    )
    return build_stream_result(results_table.read(), results_table, events_table)


def upsert_statuses(
    spark: SparkSession, *, report: str, output: str, every: str | None = None
) -> JobResult:
    """Upsert each song's latest report row and match score, along with its report count."""
    statuses_table = SONG_STATUSES.table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        record = struct("logged_at", "row_id", "status", "titulo_video_encontrado")
        latest_df = batch_df.groupBy("texto_buscado").agg(
            count("*").alias("reports"), F.max(record).alias("line")
        )
        scored_df = with_scores(latest_df.select("texto_buscado", "reports", "line.*"))
        statuses_table.add(
            scored_df.withColumn(
                "latest", struct("logged_at", "row_id", "status", "similaridade")
            ),
            batch_id,
        )

    report_df = read_stream(spark, report, DOWNLOAD_REPORT).filter(
        "texto_buscado IS NOT NULL"
    )
    run_stream(report_df, upsert_batch, statuses_table.checkpoint, every)
    return build_stream_result(read_song_statuses(spark, output), statuses_table)


def read_song_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read the current song statuses written by ``upsert_statuses``."""
    fields = (f"latest.{name}" for name in ("row_id", "status", "similaridade"))
    return (
        SONG_STATUSES.table(spark, output)
        .read()
        .select("texto_buscado", *fields, "reports")
    )


def _filter_nearby_events(events_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return events for the videos in ``new_df`` in the same or an adjacent slot, scanning only nearby days."""
    days = {
        day + timedelta(offset)
        for (day,) in new_df.select("day").distinct().collect()
        for offset in (-1, 0, 1)
    }
    slot = slot_start(col("at"))
    nearby_slots = explode(array(slot - slot_length(), slot, slot + slot_length()))
    join_keys_df = new_df.select("video_url", nearby_slots.alias("slot")).distinct()
    candidates_df = events_df.filter(col("day").isin(days)).withColumn("slot", slot)
    return skew_join(candidates_df, join_keys_df, join_keys_df.columns, "left_semi")


def _read_deduplicated_attempts(
    spark: SparkSession, fetches: str, remember_for: str | None
) -> DataFrame:
    """Stream attempts deduplicated by ``fetch_id``. The watermark uses processing time, so no row is ever late."""
    fetch_df = read_stream(spark, fetches, FETCH_LOG)
    if not remember_for:
        return fetch_df.dropDuplicates(["fetch_id"])
    watermarked_df = fetch_df.withColumn(
        "arrived_at", current_timestamp()
    ).withWatermark("arrived_at", remember_for)
    return watermarked_df.dropDuplicatesWithinWatermark(["fetch_id"])
