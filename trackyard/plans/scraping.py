"""Queries on pages crawled from songbook sites."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.jobs import catalogue as jobs
from trackyard.operators import scraping
from trackyard.sources.schemas import (
    FETCH_LOG,
    SITE_PAGES,
    SONG_CATALOGUE,
    VIDEO_SEARCHES,
)
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path


def index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted song links from each site's index page."""
    return scraping.rank_index_links(load(spark, data_dir, SITE_PAGES))


def page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, author and year from each stored song page."""
    return scraping.page_details(load(spark, data_dir, SITE_PAGES))


def scrape_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's index links by scrape outcome."""
    return scraping.compute_site_totals(
        scraping.resolve_link_outcomes(load(spark, data_dir, SITE_PAGES))
    )


def site_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crawled page's link depth from an index, to identify pages that no index lists."""
    return scraping.compute_link_depths(load(spark, data_dir, SITE_PAGES))


def catalogue_scrape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated catalogue of the songs linked from index pages."""
    pages_path = table_path(data_dir, SITE_PAGES)
    return jobs.scrape_catalogue(
        spark, pages=pages_path, output=scratch_path(spark, "scrape")
    ).rows


def catalogue_crawl_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after upserting a new crawl, which adds songs and corrects years."""
    return jobs.merge_crawled_songs(
        spark,
        catalogue=table_path(data_dir, SONG_CATALOGUE),
        pages=table_path(data_dir, SITE_PAGES),
        output=scratch_path(spark, "crawl-merge"),
    ).rows


def pages_to_scored_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped song with its video, download status and match score."""
    return jobs.build_scored_catalogue(
        spark,
        pages=table_path(data_dir, SITE_PAGES),
        searches=table_path(data_dir, VIDEO_SEARCHES),
        fetches=table_path(data_dir, FETCH_LOG),
        output=scratch_path(spark, "scored-catalogue"),
    ).rows
