"""Running per-day crawl counts with late documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.functions import link_key, utc_day
from shelfscope.streaming.common import (
    batch_folders, run_available, run_continuously, table_stream, write_once,
)


def daily_counts_stream(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Per UTC crawl day: documents and distinct link keys.

    Each micro-batch stores its own counts per (day, link key), once per
    batch id; reading adds them up. A document counts however late it comes,
    and no state is held between batches.
    """
    run_available(_writer(documents, root), f"{root}/_checkpoint")
    return current_daily_counts(spark, f"{root}/updates")


def _writer(documents: DataFrame, root: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(utc_day(F.col("crawled_at")).alias("crawl_day"), link_key(F.col("link")).alias("link_key"))
                  .groupBy("crawl_day", "link_key").agg(F.count(F.lit(1)).alias("documents")))
        write_once(counts, f"{root}/updates/batch={batch_id}")

    return documents.writeStream.foreachBatch(store)


def start_daily_counts(documents: DataFrame, root: str, every: str = "1 minute"):
    """Run the day counts continuously; read them with
    ``current_daily_counts(spark, root + "/updates")``."""
    return run_continuously(_writer(documents, root), f"{root}/_checkpoint", every)


def current_daily_counts(spark: SparkSession, updates: str) -> DataFrame:
    paths = [p for _, p in batch_folders(spark, updates)]
    if not paths:
        return spark.createDataFrame([], "crawl_day date, documents bigint, distinct_links bigint")
    per_link = spark.read.parquet(*paths).groupBy("crawl_day", "link_key").agg(F.sum("documents").alias("documents"))
    return per_link.groupBy("crawl_day").agg(
        F.sum("documents").cast("long").alias("documents"),
        F.count("link_key").alias("distinct_links"))


def stream_daily_crawl_counts(spark: SparkSession, folder: str, root: str,
                              files_per_batch: int | None = None) -> DataFrame:
    return daily_counts_stream(
        spark, table_stream(spark, folder, "crawl_items", files_per_batch=files_per_batch), root)
