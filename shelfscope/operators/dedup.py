"""Duplicate handling in the item collection and the catalog merge.

All of these group rows by a key and keep one winner per group with
``max_by``/``min_by`` over a struct, an aggregate that Spark computes
partially in each map task, so a key holding a large share of the rows is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfscope.functions import link_key
from shelfscope.schemas import ITEM_FIELDS

CATALOG_FIELDS = ["name", "final_price_number_discount", "final_price_number_original",
                  "review_summary", "publisher"]


def content_fingerprint(df: DataFrame, cols) -> "F.Column":
    """SHA-256 of the listed columns' values, NULL kept distinct from ``""``.

    Timestamps enter at full microsecond precision (their JSON text would
    keep only milliseconds), so rows that differ by microseconds differ.
    """
    types = dict(df.dtypes)
    parts = [F.unix_micros(F.col(c)).alias(c) if types[c].startswith("timestamp") else F.col(c)
             for c in cols]
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)


def item_key(items: DataFrame, link: str = "link") -> "F.Column":
    """``link:<link key>``, or ``content:<fingerprint of the 12 fields>``
    for items stored without a link."""
    return F.when(F.col(link).isNotNull(), F.concat(F.lit("link:"), link_key(F.col(link)))) \
        .otherwise(F.concat(F.lit("content:"), content_fingerprint(items, ITEM_FIELDS)))


def dedup_items(items: DataFrame) -> DataFrame:
    """One document per game: the latest crawl (ties to the larger doc_id)
    per item key, with the group's size and first crawl time."""
    keyed = items.select(item_key(items).alias("item_key"), "doc_id", "crawled_at")
    latest = F.max_by(F.struct("doc_id", "crawled_at"), F.struct("crawled_at", "doc_id"))
    return keyed.groupBy("item_key").agg(
        latest.alias("w"), F.min("crawled_at").alias("first_crawled_at"),
        F.count(F.lit(1)).alias("copies"),
    ).select("item_key", "w.doc_id", "w.crawled_at", "first_crawled_at", "copies")


def drop_repeated(items: DataFrame, ignore=("doc_id", "loaded_at")) -> DataFrame:
    """One row per group of documents equal in every column but ``ignore``:
    the earliest loaded (ties to the smaller doc_id), with the group size."""
    compared = [c for c in items.columns if c not in ignore]
    keyed = items.select(content_fingerprint(items, compared).alias("_fp"), "doc_id", "loaded_at")
    first = F.min_by(F.struct("doc_id", "loaded_at"), F.struct("loaded_at", "doc_id"))
    return keyed.groupBy("_fp").agg(first.alias("w"), F.count(F.lit(1)).alias("repeats")) \
        .select("w.doc_id", "w.loaded_at", "repeats")


def catalog_batch(items: DataFrame) -> DataFrame:
    """Collapse a batch of documents to one catalog row per link key.

    The row carries the fields of the latest crawl (ties to the larger
    doc_id), ``first_seen`` and ``times_seen``. Rows without a link are
    skipped. The same function merges a batch into the catalog, since the
    catalog row is itself a summary of that shape (see ``merge_catalog``).
    """
    rows = items.filter(F.col("link").isNotNull()).select(
        link_key(F.col("link")).alias("link"), "doc_id", "crawled_at", *CATALOG_FIELDS)
    latest = F.max_by(F.struct("doc_id", "crawled_at", *CATALOG_FIELDS),
                      F.struct("crawled_at", "doc_id"))
    return rows.groupBy("link").agg(
        latest.alias("w"), F.min("crawled_at").alias("first_seen"),
        F.count(F.lit(1)).alias("times_seen"),
    ).select("link", "w.doc_id", "w.crawled_at", "first_seen", "times_seen",
             *[f"w.{c}" for c in CATALOG_FIELDS])


CATALOG_COLUMNS = ["link", "doc_id", "crawled_at", "first_seen", "times_seen", *CATALOG_FIELDS]


def merge_catalog(catalog: DataFrame, batch_summary: DataFrame) -> DataFrame:
    """Merge two catalog summaries: the later crawl wins per link, first_seen
    is the earlier, times_seen adds up. Associative and commutative, so
    batches may be merged in any grouping and order."""
    both = catalog.select(*CATALOG_COLUMNS).unionByName(batch_summary.select(*CATALOG_COLUMNS))
    latest = F.max_by(F.struct("doc_id", "crawled_at", *CATALOG_FIELDS),
                      F.struct("crawled_at", "doc_id"))
    return both.groupBy("link").agg(
        latest.alias("w"), F.min("first_seen").alias("first_seen"),
        F.sum("times_seen").alias("times_seen"),
    ).select("link", "w.doc_id", "w.crawled_at", "first_seen",
             F.col("times_seen").cast("long").alias("times_seen"),
             *[f"w.{c}" for c in CATALOG_FIELDS])
