"""A catalog table kept current by merging batches of collected items.

Layout below the catalog's root folder, for every merged batch:

  summary/<name>/   one row per link that the batch holds
  ledger/<name>/    doc_id and load time of its documents

Nothing is rewritten: a batch appends its own summary, and reading merges all
summaries. Documents are recognised by doc_id, so sending some again changes
nothing, whatever batch they come in. Because the merge is associative and
commutative, any batching and order of the same documents gives the same
catalog. ``compact_catalog`` merges the summaries into a new root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.operators.dedup import CATALOG_COLUMNS, catalog_batch, merge_catalog

_CATALOG_SCHEMA = ("link string, doc_id string, crawled_at timestamp, first_seen timestamp, times_seen bigint, "
                   "name string, final_price_number_discount double, final_price_number_original double, "
                   "review_summary string, publisher string")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that were fully written."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if fs.exists(st.getPath().suffix("/_SUCCESS")))


def merged_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches whose summary was fully written."""
    return complete_folders(spark, f"{root}/summary")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after every merged batch; empty before the first."""
    names = merged_batches(spark, root)
    empty = spark.createDataFrame([], _CATALOG_SCHEMA)
    if not names:
        return empty
    return merge_catalog(empty, spark.read.parquet(*(f"{root}/summary/{name}" for name in names)))


def merge_batch(spark: SparkSession, root: str, batch: DataFrame) -> bool:
    """Merge one batch of items into the catalog; False when all of its
    documents were merged before.

    Only documents loaded in the same span of time are compared; a batch's
    ledger holds one such span, so others are skipped by their file statistics.
    """
    rows = batch.select("doc_id", "loaded_at", "link", "crawled_at", "name", "final_price_number_discount",
                        "final_price_number_original", "review_summary", "publisher").dropDuplicates(["doc_id"])
    names = merged_batches(spark, root)
    if names:
        span = batch.agg(F.min("loaded_at").alias("low"), F.max("loaded_at").alias("high")).first()
        known = (spark.read.parquet(*(f"{root}/ledger/{name}" for name in names))
                 .where(F.col("loaded_at").between(F.lit(span["low"]), F.lit(span["high"]))).select("doc_id"))
        rows = rows.join(known, "doc_id", "left_anti")
    # A ledger counts once the summary of the same name is complete, so a
    # batch that broke off in between is merged in full the next time.
    name = uuid.uuid4().hex
    rows.select("doc_id", "loaded_at").write.parquet(f"{root}/ledger/{name}")
    new = spark.read.schema("doc_id string, loaded_at timestamp").parquet(f"{root}/ledger/{name}")
    if new.isEmpty():
        return False
    catalog_batch(rows).select(*CATALOG_COLUMNS).write.parquet(f"{root}/summary/{name}")
    return True


def compact_catalog(spark: SparkSession, root: str, new_root: str) -> None:
    """Write the catalog below ``new_root`` as a single batch; point readers
    and writers there afterwards. ``root`` stays as it is."""
    names = merged_batches(spark, root)
    if names:
        (spark.read.parquet(*(f"{root}/ledger/{name}" for name in names)).sort("loaded_at")
         .write.parquet(f"{new_root}/ledger/compacted"))
        read_catalog(spark, root).write.parquet(f"{new_root}/summary/compacted")
