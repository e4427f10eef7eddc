"""Scans of the catalog tables stored as one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crawl_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_items")


def store_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_pages")


def item_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_feed")


def warehouse(spark: SparkSession, folder: str, prefix: str = "wh_") -> dict:
    """The four warehouse tables keyed by their short names."""
    return {
        name: read_table(spark, folder, prefix + name)
        for name in ("games", "game_companies", "game_details",
                     "system_requirements")
    }
