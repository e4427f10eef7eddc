"""Streaming jobs run over the table folder until the available input is
processed; each returns the final state it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.cleaning import (
    CLEANED_TEXT_FIELDS_SQL, HARDWARE_SIZES_SQL, NORMALIZED_RELEASE_DATES_SQL, NORMALIZED_REVIEWS_SQL)
from shelfscope.plans.collection import CATALOG_STATE_SQL, LINK_KEY_SQL
from shelfscope.session import run_dir
from shelfscope.streaming import catalog, counts, dashboard, feeds, pages


def stream_catalog_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The catalog table kept current by a stream over the item collection."""
    return catalog.stream_catalog_upsert(spark, folder, root or run_dir(spark, "stream_catalog"))


def stream_daily_crawl_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running documents and distinct games per crawl day."""
    return counts.stream_daily_crawl_counts(spark, folder, root or run_dir(spark, "stream_counts"))


def stream_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed items from the feed files as lines are appended."""
    return feeds.stream_feed_ingest(spark, folder, root or run_dir(spark, "stream_feed"))


def stream_extract_pages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Catalog items extracted continuously from fetched pages."""
    return pages.stream_extract_pages(spark, folder, root or run_dir(spark, "stream_pages"))


def stream_tag_year_dashboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Games and means per genre and release year, kept current by changes."""
    return dashboard.stream_tag_year_dashboard(spark, folder, root or run_dir(spark, "stream_dashboard"))


# Reference SQL (DuckDB): the streams' final state equals these batch answers.

STREAMED_CATALOG_SQL = CATALOG_STATE_SQL

DAILY_CRAWL_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS crawl_day, count(*) AS documents,
       count(DISTINCT ({LINK_KEY_SQL})) AS distinct_links
FROM crawl_items GROUP BY 1
"""



def _exact_mean(value: str) -> str:
    return f"CAST(sum(CAST({value} AS DECIMAL(27, 10))) AS DOUBLE) / NULLIF(count({value}), 0)"


STREAMED_DASHBOARD_SQL = f"""
SELECT trim(i.game_tag, ' ') AS game_tag, d.release_year, count(*) AS total_games,
       {_exact_mean('i.final_price_number_discount')} AS avg_price, {_exact_mean('r.review_score')} AS avg_review_score,
       {_exact_mean('h.minimum_ram_gb')} AS avg_ram_required, {_exact_mean('h.minimum_rom_gb')} AS avg_storage_required
FROM ({CATALOG_STATE_SQL}) c JOIN crawl_items i USING (doc_id)
JOIN (SELECT doc_id FROM ({CLEANED_TEXT_FIELDS_SQL}) s) k USING (doc_id)
JOIN ({NORMALIZED_RELEASE_DATES_SQL}) d USING (doc_id) JOIN ({NORMALIZED_REVIEWS_SQL}) r USING (doc_id)
JOIN ({HARDWARE_SIZES_SQL}) h USING (doc_id)
GROUP BY 1, 2
"""
