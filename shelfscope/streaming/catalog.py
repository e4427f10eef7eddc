"""Keep the game catalog current while documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.catalog_store import merge_batch, read_catalog
from shelfscope.streaming.common import run_available, run_continuously, table_stream


def catalog_upsert_stream(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Merge each micro-batch of documents into the catalog stored under
    ``root``; returns the catalog after the available input is merged.

    The merge keeps the latest crawl per link, so documents that arrive
    late, after newer crawls of the same link, never overwrite them.
    """
    run_available(_writer(documents, root), f"{root}/_checkpoint")
    return read_catalog(spark, f"{root}/catalog")


def _writer(documents: DataFrame, root: str):
    catalog_root = f"{root}/catalog"
    return documents.writeStream.foreachBatch(
        lambda batch, _: merge_batch(batch.sparkSession, catalog_root, batch))


def start_catalog_upsert(documents: DataFrame, root: str, every: str = "1 minute"):
    """Run the catalog merge continuously; read the current catalog with
    ``read_catalog(spark, root + "/catalog")``."""
    return run_continuously(_writer(documents, root), f"{root}/_checkpoint", every)


def stream_catalog_upsert(spark: SparkSession, folder: str, root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    return catalog_upsert_stream(
        spark, table_stream(spark, folder, "crawl_items", files_per_batch=files_per_batch), root)
