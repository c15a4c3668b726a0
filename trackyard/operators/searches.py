"""Ranking, retrieval and analysis over the full results of stored video searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from trackyard.algorithms.graphs import connected_components
from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.word_search import serialize_word_arrays, find_best_documents
from trackyard.functions.names import searched_song
from trackyard.functions.nulls import all_not_null
from trackyard.functions.similarity import with_token_set_score
from trackyard.functions.text import clean_title, words
from trackyard.operators.downloads import first_link
from trackyard.sources.scratch import materialize


def select_best_hits(searches: DataFrame) -> DataFrame:
    """Return each search's best title match alongside its first hit's score. Hits without a link are ignored."""
    hits = (
        searches.select(
            "search_id", clean_title(col("search_text")).alias("wanted"), "hits"
        )
        .select("search_id", "wanted", posexplode("hits").alias("place", "hit"))
        .filter(col("hit.link").isNotNull())
        .select(
            "search_id",
            "wanted",
            "place",
            "hit.link",
            clean_title(col("hit.title")).alias("found"),
        )
    )
    best_hit = max_by(struct("place", "link", "score"), struct("score", -col("place")))
    return (
        with_token_set_score(hits, "wanted", "found", "score")
        .groupBy("search_id")
        .agg(
            (best_hit["place"] + 1).alias("hit_no"),
            best_hit["link"].alias("video_url"),
            best_hit["score"].alias("best_score"),
            min_by("score", "place").alias("first_score"),
        )
    )


def find_shared_videos(searches: DataFrame) -> DataFrame:
    """Find videos that were the top hit for multiple songs and were therefore saved under multiple names."""
    top_hits = searches.select(
        first_link().alias("video_url"), searched_song(col("search_text")).alias("song")
    )
    by_video = top_hits.filter(all_not_null("video_url")).groupBy("video_url")
    return by_video.agg(
        count_distinct("song").alias("songs"),
        count("*").alias("searches"),
        F.min("song").alias("first_song"),
        F.max("song").alias("last_song"),
    ).filter("songs > 1")


def find_connected_song_groups(searches: DataFrame) -> DataFrame:
    """Group searched songs into connected components by shared videos, adding each component's minimum song and size.

    Songs that share a video are linked only to that video's minimum song, so each needs just one edge per video.
    """
    songs = searches.select(
        searched_song(col("search_text")).alias("song"), col("hits.link").alias("links")
    )
    hits = (
        songs.select("song", explode("links").alias("link"))
        .filter(col("link") != "")
        .distinct()
    )
    hubs = (
        hits.groupBy("link")
        .agg(F.min("song").alias("hub"), F.max("song").alias("last"))
        .filter("hub != last")
    )
    components = connected_components(
        skew_join(hits, hubs, "link", "inner").select("song", "hub")
    )

    members = components.toDF("song", "group_song")
    sizes = members.groupBy("group_song").agg((count("*") + 1).alias("group_size"))
    assignments = songs.select("song").distinct().join(members, "song", "left")
    song_groups = assignments.withColumn("group_song", coalesce("group_song", "song"))
    return skew_join(song_groups, sizes, "group_song").select(
        "song", "group_song", coalesce("group_size", lit(1)).alias("group_size")
    )


def retrieve_videos(catalogue: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the best video for each catalogue row across the hits of all searches.

    The video title must contain every word of the song title. Candidates are ranked by most matching author
    words, then by shortest title.
    """
    hits = searches.select(inline("hits")).filter(all_not_null("link", "title"))
    # Only a title's minimum link can rank first. Deduplicate before tokenizing to keep word arrays out of this shuffle.
    titles = hits.groupBy("title").agg(F.min("link").alias("link"))
    videos = titles.withColumn("words", sort_array(words(col("title"))))
    documents = videos.select(
        "words", struct(size("words").alias("length"), "link", "title").alias("rank")
    )
    songs = catalogue.select(
        "row_id",
        sort_array(words(col("titulo"))).alias("required"),
        sort_array(words(col("autor"))).alias("preferred"),
    )
    matches = find_best_documents(songs, documents, shortest_first=True)
    join_keys = ["required", "preferred"]
    return skew_join(
        serialize_word_arrays(songs, *join_keys),
        serialize_word_arrays(matches, *join_keys),
        join_keys,
    ).select(
        "row_id",
        col("rank.link").alias("video_url"),
        col("rank.title").alias("video_title"),
        col("matched").alias("author_words"),
    )


def find_frequent_words(searches: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find words that occur in at least ``min_percent`` percent of hit titles, with their exact title counts.

    An empty-string sentinel is appended to each title's words, so the same pass and shuffle also yield the total.
    """
    titles = searches.select(explode("hits.title").alias("title")).filter(
        all_not_null("title")
    )
    occurrences = titles.select(
        explode(array_append(words(col("title")), "")).alias("word")
    )
    counts = materialize(occurrences.groupBy("word").agg(count("*").alias("titles")))
    total_titles = counts.agg(F.max("titles")).scalar()
    return counts.filter(
        (col("word") != "") & (col("titles") * 100 >= total_titles * min_percent)
    )
