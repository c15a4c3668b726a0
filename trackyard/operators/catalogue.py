"""Deduplicate, summarise and update the song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from trackyard.functions.text import is_blank

# Labels for songs searchable by title and author, or by title only.
WITH_AUTHOR = "Busca completa"
TITLE_ONLY = "Busca por título"


def deduplicate_songs(catalogue: DataFrame) -> DataFrame:
    """Deduplicate by title, author and year, keeping the lowest ``row_id`` and the row count as ``copies``."""
    songs = catalogue.groupBy("titulo", "autor", "ano").agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return songs.select("row_id", "titulo", "autor", "ano", "copies")


def author_status_counts(catalogue: DataFrame) -> DataFrame:
    """Count catalogue rows with and without an author."""
    status = when(is_blank(col("autor")), TITLE_ONLY).otherwise(WITH_AUTHOR)
    return catalogue.groupBy(status.alias("author_status")).agg(
        count("*").alias("songs")
    )


def merge_crawl(catalogue: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert crawled songs into the catalogue, returning one row per title and author.

    ``action`` is ``inserted``, ``updated`` (the crawl changed the year) or ``kept``.
    """
    join_key = struct("titulo", "autor").alias("song")
    existing = catalogue.groupBy(join_key).agg(
        F.min("row_id").alias("row_id"), min_by("ano", "row_id").alias("stored")
    )
    incoming = crawled.groupBy(join_key).agg(F.min("ano").alias("fresh"))
    year = coalesce("fresh", "stored")
    action = (
        when(col("row_id").isNull(), "inserted")
        .when(year.eqNullSafe(col("stored")), "kept")
        .otherwise("updated")
    )
    return existing.join(incoming, "song", "full").select(
        "song.*", year.alias("ano"), "row_id", action.alias("action")
    )
