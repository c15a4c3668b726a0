"""Derive download statuses for songs and playlists from stored search results and the fetch log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    substring_index,
    when,
)

from trackyard.algorithms.joins import skew_join
from trackyard.conventions import (
    AUDIO_SEARCH_SUFFIX,
    EMPTY_TITLE,
    HEAD_SECONDS,
    MAX_AUDIO_BYTES,
    Folder,
    Status,
)
from trackyard.functions.names import safe_mp3_name, searched_song, song_key
from trackyard.functions.nulls import all_not_null
from trackyard.functions.numbers import is_finite
from trackyard.functions.text import null_if_empty, stripped

DOWNLOADED = "downloaded"
FAILED = "failed"
NOT_FOUND = "not_found"

_QUANTILE_ACCURACY = 10_000


def attempt_outcome() -> Column:
    """Classify a fetch log row as ``error``, ``incomplete``, ``too_large``, ``empty`` or ``ok``."""
    size = col("size_bytes")
    duration = col("duration_s")
    return (
        when(col("error_text").isNotNull(), "error")
        .when(size.isNull() | duration.isNull() | ~is_finite(duration), "incomplete")
        .when(size > MAX_AUDIO_BYTES, "too_large")
        .when(duration <= 0, "empty")
        .otherwise("ok")
    )


def first_link() -> Column:
    """Return the link of the first search hit, or null if it is missing or empty."""
    return null_if_empty(get("hits.link", 0))


def with_fetch_result(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the aggregated fetch result for each ``video_url``.

    ``obtained`` is true if any attempt succeeded. ``duration_s`` comes from the latest successful attempt.
    ``fetch_problem`` is the latest attempt's failure reason, or null if any attempt succeeded.
    """
    outcome = attempt_outcome()
    fetch_results = fetches.groupBy("video_url").agg(
        max_by("duration_s", when(outcome == "ok", col("fetch_id"))).alias(
            "duration_s"
        ),
        max_by(coalesce("error_text", outcome), "fetch_id").alias("fetch_problem"),
    )
    is_downloaded = col("duration_s").isNotNull()
    return skew_join(df, fetch_results, "video_url").withColumns(
        {
            "obtained": is_downloaded,
            "fetch_problem": when(
                ~is_downloaded, coalesce("fetch_problem", lit("never_fetched"))
            ),
        }
    )


def chart_song_keys(chart: DataFrame) -> DataFrame:
    """Return the distinct keys used to search for and save the chart's songs."""
    valid_rows = chart.filter(all_not_null("song", "artist"))
    return valid_rows.select(
        song_key(col("song"), col("artist")).alias("song_key")
    ).distinct()


def fetch_outcomes(
    songs: DataFrame, searches: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Add the video URL, download outcome, and saved file's name and duration for each ``song_key``."""
    videos = searches.groupBy(col("search_text").alias("song_key")).agg(
        max_by(first_link(), "search_id").alias("video_url")
    )
    is_downloaded = col("obtained")
    outcome = (
        when(col("video_url").isNull(), NOT_FOUND)
        .when(is_downloaded, DOWNLOADED)
        .otherwise(FAILED)
    )
    return with_fetch_result(songs.join(videos, "song_key", "left"), fetches).select(
        *songs.columns,
        "video_url",
        outcome.alias("outcome"),
        when(is_downloaded, concat("song_key", lit(".mp3"))).alias("file_name"),
        when(is_downloaded, least("duration_s", lit(float(HEAD_SECONDS)))).alias(
            "kept_s"
        ),
    )


def with_search_request(songs: DataFrame) -> DataFrame:
    """Add the search text, target folder and file name derived from ``titulo`` and the main ``autor``."""
    title, author = col("_title"), col("_author")
    main_author = when(
        stripped(col("autor")) != "", stripped(substring_index("autor", "/", 1))
    )
    folder = when(author.isNull(), Folder.TITLE_ONLY).otherwise(Folder.WITH_AUTHOR)
    return songs.withColumns(
        {"_title": stripped(col("titulo")), "_author": main_author}
    ).select(
        *songs.columns,
        when(title != "", concat_ws(" ", title, author))
        .otherwise(EMPTY_TITLE)
        .alias("texto_buscado"),
        when(title != "", folder).alias("folder"),
        when(title != "", safe_mp3_name(concat_ws(" - ", title, author))).alias(
            "file_name"
        ),
    )


def preferred_hits(searches: DataFrame) -> DataFrame:
    """Return the first hit of each song's latest audio search, falling back to its latest plain search.

    The fallback applies when the audio search is absent or returned no hits, but not when the request failed.
    """
    query = col("search_text")
    search_result = struct(
        array_size("hits").eqNullSafe(0).alias("found_nothing"),
        first_link().alias("link"),
        get("hits.title", 0).alias("title"),
    )
    plain_key = struct(query.alias("song"), lit(False).alias("for_audio"))
    audio_key = struct(searched_song(query).alias("song"), lit(True).alias("for_audio"))
    search_keys = when(
        query.endswith(AUDIO_SEARCH_SUFFIX), array(plain_key, audio_key)
    ).otherwise(array(plain_key))
    latest_results = (
        searches.select("search_id", search_result.alias("answer"), inline(search_keys))
        .groupBy("song")
        .agg(
            max_by("answer", when(col("for_audio"), col("search_id"))).alias("audio"),
            max_by("answer", when(~col("for_audio"), col("search_id"))).alias("plain"),
        )
    )
    hit = when(~col("audio.found_nothing"), col("audio")).otherwise(col("plain"))
    return latest_results.select(
        "song",
        hit["link"].alias("video_url"),
        hit["title"].alias("titulo_video_encontrado"),
    ).filter(all_not_null("video_url"))


def catalogue_report(
    songs: DataFrame, searches: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Add each song's search text, matched video, download ``status`` and any ``problem``."""
    is_untitled = col("folder").isNull()
    requests = with_search_request(songs).withColumn(
        "asked", when(~is_untitled, col("texto_buscado"))
    )
    requests_with_hits = skew_join(
        requests, preferred_hits(searches).withColumnRenamed("song", "asked"), "asked"
    )
    has_no_video = col("video_url").isNull()
    status = (
        when(is_untitled, Status.NO_TITLE)
        .when(has_no_video, Status.NOT_FOUND)
        .when(col("obtained"), Status.SUCCESS)
        .otherwise(Status.DOWNLOAD_ERROR)
    )
    failure_reason = (
        when(is_untitled, "no_title")
        .when(has_no_video, NOT_FOUND)
        .otherwise(col("fetch_problem"))
    )
    return with_fetch_result(requests_with_hits, fetches).select(
        *songs.columns,
        "texto_buscado",
        "titulo_video_encontrado",
        status.alias("status"),
        "video_url",
        failure_reason.alias("problem"),
    )


def playlist_videos(playlists: DataFrame) -> DataFrame:
    """Explode fetched playlists into one row per non-null entry, with its 1-based position."""
    entries = playlists.select(
        "playlist_url", posexplode("entries").alias("place", "entry")
    )
    return entries.filter(col("entry").isNotNull()).select(
        "playlist_url", (col("place") + 1).alias("entry_no"), "entry.url", "entry.title"
    )


def playlist_report(videos: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each playlist video's download status, file name and any ``problem``. No search is involved."""
    trimmed = videos.select(
        "playlist_url",
        stripped(col("url")).alias("video_url"),
        stripped(col("title")).alias("title"),
    )
    title = col("title")
    is_blank = (title == "") | (col("video_url") == "")
    status = (
        when(is_blank, Status.BLANK_ENTRY)
        .when(col("obtained"), Status.SUCCESS)
        .otherwise(Status.DOWNLOAD_ERROR)
    )
    return with_fetch_result(trimmed, fetches).select(
        "playlist_url",
        "video_url",
        when(title == "", EMPTY_TITLE).otherwise(title).alias("texto_buscado"),
        title.alias("titulo_video_encontrado"),
        status.alias("status"),
        when(~is_blank & col("obtained"), safe_mp3_name(title)).alias("file_name"),
        when(is_blank, "blank_entry").otherwise(col("fetch_problem")).alias("problem"),
    )


def filter_by_status(report: DataFrame, *statuses: str) -> DataFrame:
    """Return the report rows with one of the given statuses."""
    filtered = report.filter(col("status").isin(*statuses))
    return filtered.select(
        "row_id", "texto_buscado", "titulo_video_encontrado", "status"
    )


def success_totals(
    success_statuses: Sequence[str] = (Status.SUCCESS,)
) -> dict[str, Column]:
    """Build aggregate expressions that count ``success_statuses`` as successes and other statuses as failures."""
    is_success = col("status").isin(*success_statuses)
    return {"successes": count_if(is_success), "failures": count_if(~is_success)}


def daily_totals(report: DataFrame) -> DataFrame:
    """Count successes and failures per day. Downloads verified later also count as successes."""
    by_day = report.groupBy(col("logged_at").cast("date").alias("report_day"))
    return by_day.agg(
        *(
            total.alias(name)
            for name, total in success_totals([Status.SUCCESS, Status.VERIFIED]).items()
        )
    )


def daily_fetch_quantiles(
    fetches: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate daily percentiles of audio size and duration for error-free fetches."""
    is_valid = (
        col("error_text").isNull()
        & col("size_bytes").isNotNull()
        & is_finite(col("duration_s"))
    )
    day = col("fetched_at").cast("date").alias("fetch_day")
    attempts = (
        fetches.filter(is_valid)
        .select("fetch_id", day, "size_bytes", "duration_s")
        .distinct()
    )
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = attempts.groupBy("fetch_day").agg(
        count("*").alias("attempts"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("size_bytes", fractions, _QUANTILE_ACCURACY).alias(
            "size_bytes"
        ),
        percentile_approx("duration_s", fractions, _QUANTILE_ACCURACY).alias(
            "duration_s"
        ),
    )
    quantiles = daily_stats.select(
        "fetch_day", "attempts", inline(arrays_zip("pct", "size_bytes", "duration_s"))
    )
    return quantiles.select("fetch_day", "pct", "attempts", "size_bytes", "duration_s")
