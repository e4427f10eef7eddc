"""Extract catalog items continuously as store pages are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import extraction as ex
from shelfscope.streaming.common import (
    batch_folders, run_available, run_continuously, table_stream, write_once,
)


def extract_pages_batch(spark: SparkSession, root: str, pages: DataFrame, batch_id: int,
                        template: str = ex.LISTING_URL) -> None:
    """Parse one micro-batch of fetched pages once (listing fetches, their
    entries and detail pages, tagged by kind) and store the parsed rows
    under the batch id."""
    write_once(ex.parse_fetches(pages, template),
               f"{root}/parsed/batch={batch_id}")


def current_items(spark: SparkSession, root: str, first: int = 1, last: int = 179) -> DataFrame:
    """Items from everything parsed so far. Entries whose detail page has not
    arrived yet are paired as soon as a later batch brings it, and a newer
    fetch of a listing or detail page replaces an older one."""
    paths = [p for _, p in batch_folders(spark, f"{root}/parsed")]
    parsed = spark.read.schema(ex.PARSED_SCHEMA).parquet(*paths) if paths \
        else spark.createDataFrame([], ex.PARSED_SCHEMA)
    return ex.build_catalog(ex.entries_of_chosen(parsed, first, last), ex.details_of(parsed))


def extract_pages_stream(spark: SparkSession, pages: DataFrame, root: str,
                         first: int = 1, last: int = 179) -> DataFrame:
    run_available(_writer(pages, root), f"{root}/_checkpoint")
    return current_items(spark, root, first, last)


def _writer(pages: DataFrame, root: str):
    return pages.writeStream.foreachBatch(
        lambda batch, batch_id: extract_pages_batch(batch.sparkSession, root, batch, batch_id))


def start_extract_pages(pages: DataFrame, root: str, every: str = "1 minute"):
    """Parse pages continuously as they are fetched; read the items so far
    with ``current_items(spark, root)``."""
    return run_continuously(_writer(pages, root), f"{root}/_checkpoint", every)


def stream_extract_pages(spark: SparkSession, folder: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    return extract_pages_stream(
        spark, table_stream(spark, folder, "store_pages", files_per_batch=files_per_batch), root)
