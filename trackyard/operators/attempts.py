"""Time-based analysis of download attempts: retry bursts and attempts following a search.

Both bucket time into slots the length of the interval of interest. This spreads a hot video's attempts across
many tasks and avoids pairwise joins between its attempts, or between its attempts and searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    extract,
    lag,
    lit,
    make_dt_interval,
    max_by,
    minute,
    when,
)

from trackyard.algorithms.joins import skew_join

SLOT_MINUTES = 10


def slot_length() -> Column:
    return expr(f"INTERVAL {SLOT_MINUTES} MINUTES")


def slot_start(timestamp: Column, minutes: int = SLOT_MINUTES) -> Column:
    """Truncate a timezone-naive timestamp to the start of its slot. ``minutes`` must divide 60."""
    return timestamp - make_dt_interval(
        mins=minute(timestamp) % minutes, secs=extract(lit("second"), timestamp)
    )


def merge_slots_into_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize each video's per-slot attempt summaries into bursts, splitting on gaps longer than one slot.

    Such a gap cannot occur within a slot, so each video's window partition holds at most one row per time slot.
    """
    video_window = Window.partitionBy("video_url").orderBy("first_at")
    is_new_burst = col("first_at") > lag("last_at").over(video_window) + slot_length()
    return (
        slots.withColumn("after_pause", is_new_burst)
        .withColumn("burst_no", count_if("after_pause").over(video_window))
        .groupBy("video_url", "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("errors").alias("errors"),
            max_by("last_error", "last_at").alias("last_error"),
        )
        .drop("burst_no")
    )


def attempts_after_searches(events: DataFrame) -> DataFrame:
    """Return the count and earliest time of attempts on the same video within one slot length after each search.

    ``events`` contains distinct searches and attempts as ``video_url``, ``at``, ``is_search`` and ``event_id``.
    A search's interval covers the rest of its own slot and the start of the next, so each attempt also gets a copy
    shifted one slot earlier. Within its slot, a search counts attempts at or after it and copies at or before it.
    """
    event_time = col("at")
    is_search = col("is_search")
    attempts = events.filter(~is_search)
    counts_by_time = (
        events.select(
            "video_url",
            event_time,
            (~is_search).cast("int").alias("here"),
            lit(0).alias("echoed"),
        )
        .union(attempts.select("video_url", event_time - slot_length(), lit(0), lit(1)))
        .groupBy("video_url", "at")
        .agg(F.sum("here").alias("here"), F.sum("echoed").alias("echoed"))
    )
    slot_window = Window.partitionBy("video_url", slot_start(event_time))
    at_or_after = slot_window.orderBy(event_time.desc())
    at_or_before = slot_window.orderBy(event_time)
    attempt_stats = counts_by_time.select(
        "video_url",
        event_time,
        (F.sum("here").over(at_or_after) + F.sum("echoed").over(at_or_before)).alias(
            "attempts"
        ),
        coalesce(
            F.min(when(col("here") > 0, event_time)).over(at_or_after),
            F.min(when(col("echoed") > 0, event_time)).over(at_or_before)
            + slot_length(),
        ).alias("first_fetch_at"),
    )
    joined = skew_join(
        events.filter(is_search), attempt_stats, ["video_url", "at"], "inner"
    )
    return joined.select(
        col("event_id").alias("search_id"), "video_url", "attempts", "first_fetch_at"
    )
