"""Link and song extraction from stored pages of songbook sites.

Pages are parsed in the scan stage, so only the extracted fields are shuffled, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from trackyard.algorithms.graphs import breadth_first_depths
from trackyard.algorithms.membership import possibly_among
from trackyard.algorithms.ordering import with_row_number
from trackyard.functions.markup import LINK_LISTS, extract_page_content
from trackyard.functions.nulls import all_not_null
from trackyard.functions.text import null_if_empty, stripped, year_and_author
from trackyard.sources.scratch import materialize, materialize_counted

EXTRACTED = "extracted"
LINK_OUTCOMES = ("not_crawled", "unreadable", "no_title", EXTRACTED)
SONG = ("titulo", "autor", "ano")


def parse_pages(pages: DataFrame, *fields: str) -> DataFrame:
    """Parse the requested ``fields`` from each fetch: any of ``readable``, the song fields and the link lists.

    Unreadable fetches yield no song fields or links.
    """
    is_readable = coalesce(col("http_status").between(200, 399), lit(False))
    link_lists = [field for field in fields if field in LINK_LISTS]
    content = extract_page_content(when(is_readable, col("html")), *link_lists)
    return (
        pages.select(
            "page_id", "url", is_readable.alias("readable"), content.alias("page")
        )
        .select("*", *(f"page.{field}" for field in link_lists))
        .withColumns(
            {
                "title": stripped(col("page.title")),
                "credit": stripped(col("page.credit")),
            }
        )
        .withColumns(
            {
                "titulo": null_if_empty(col("title")),
                "credit": year_and_author(col("credit")),
            }
        )
        .select("*", "credit.*")
        .select("page_id", "url", *fields)
    )


def page_details(pages: DataFrame) -> DataFrame:
    """Extract the title, author and year from every fetch that has a song title."""
    return parse_pages(pages, *SONG).filter(all_not_null("titulo")).drop("url")


def prefilter_latest_fetches(pages: DataFrame) -> DataFrame:
    """Filter to each URL's latest fetch, allowing a few false positives.

    The filter is built from URLs and IDs only, which avoids shuffling the HTML.
    """
    latest_ids, count = materialize_counted(
        pages.groupBy("url").agg(F.max("page_id").alias("page_id")).drop("url")
    )
    return possibly_among(pages, latest_ids, count)


def current_pages(pages: DataFrame, *fields: str) -> DataFrame:
    """Parse ``fields`` from each URL's latest fetch and materialize the result to avoid reparsing downstream.

    Superseded fetches that pass the prefilter are dropped after parsing.
    """
    parsed = parse_pages(prefilter_latest_fetches(pages), *fields)
    latest = parsed.groupBy("url").agg(max_by(struct(*fields), "page_id").alias("page"))
    return materialize(latest.select("url", "page.*"))


def extract_index_links(parsed: DataFrame) -> DataFrame:
    """Extract distinct song links, as absolute URLs, from the alphabetical sections of each site's index page."""
    hrefs = _filter_index_pages(parsed).select(
        col("url").alias("site"), explode("index_hrefs").alias("href")
    )
    links = hrefs.select(
        "site", _to_absolute_url(col("href"), col("site")).alias("link")
    )
    return links.filter(all_not_null("link")).distinct()


def rank_index_links(pages: DataFrame) -> DataFrame:
    """Number each site's index links in sorted order. Only index pages are parsed."""
    links = extract_index_links(
        current_pages(_filter_index_pages(pages), "index_hrefs")
    )
    return with_row_number(links, ["site"], ["link"], "link_no")


def resolve_link_outcomes(pages: DataFrame) -> DataFrame:
    """Return every index link with its ``outcome`` and, if extraction succeeded, its song fields."""
    parsed = current_pages(pages, "readable", "index_hrefs", *SONG)
    linked_pages = extract_index_links(parsed).join(
        parsed.withColumnRenamed("url", "link"), "link", "left"
    )
    not_crawled, unreadable, no_title, extracted = LINK_OUTCOMES
    outcome = (
        when(col("readable").isNull(), not_crawled)
        .when(~col("readable"), unreadable)
        .when(col("titulo").isNull(), no_title)
        .otherwise(extracted)
    )
    return linked_pages.select("site", "link", outcome.alias("outcome"), *SONG)


def group_links_by_song(link_outcomes: DataFrame) -> DataFrame:
    """Return the minimum link and the number of ``links`` per distinct song. Failed links have a null title."""
    songs = link_outcomes.groupBy(*SONG).agg(
        F.min("link").alias("source_url"), F.count("*").alias("links")
    )
    return songs.select("source_url", *SONG, "links")


def get_scraped_songs(link_outcomes: DataFrame) -> DataFrame:
    """Return the distinct extracted songs, each with its minimum link as ``source_url``."""
    return (
        group_links_by_song(link_outcomes).filter(all_not_null("titulo")).drop("links")
    )


def compute_site_totals(link_outcomes: DataFrame) -> DataFrame:
    """Count each site's links by outcome and its distinct songs."""
    outcome = col("outcome")
    return link_outcomes.groupBy("site").agg(
        F.count("*").alias("links"),
        *(count_if(outcome == name).alias(name) for name in LINK_OUTCOMES),
        count_distinct(when(outcome == EXTRACTED, struct(*SONG))).alias("songs"),
    )


def compute_link_depths(pages: DataFrame) -> DataFrame:
    """Compute each crawled URL's link depth from an index page, or null if it is unreachable."""
    site = substring_index("url", "/", 3).alias("site")
    nodes = current_pages(pages, "hrefs").select(
        col("url").alias("node"), site, "hrefs"
    )
    hrefs = nodes.select(
        col("node").alias("source"), "site", explode("hrefs").alias("href")
    )
    edges = hrefs.select(
        "source", _to_absolute_url(col("href"), col("site")).alias("target")
    ).filter(all_not_null("target"))
    depths = breadth_first_depths(edges, nodes.filter("node = site"))
    return nodes.select("node").join(depths, "node", "left").toDF("url", "link_depth")


def _filter_index_pages(pages: DataFrame) -> DataFrame:
    """Keep pages whose URL consists of only a scheme and host."""
    return pages.filter(col("url").rlike(r"\Ahttps?://[^/]+\z"))


def _to_absolute_url(href: Column, site: Column) -> Column:
    """Convert ``href`` to an absolute URL if it starts with ``site`` or ``/``; otherwise return null."""
    return when(href.startswith(site), href).when(
        href.startswith("/"), concat(site, href)
    )
