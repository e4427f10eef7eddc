"""Sinks for validated items and warehouse tables.

File sinks append (a rerun adds rows, as the crawler's feeds always have);
table sinks publish a new copy at a fresh location and point the catalog
name at it, so nothing written earlier is deleted and readers never see a
half-written table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shelfscope.schemas import CSV_FEED_ORDER, ITEM_FIELDS, ITEM_SCHEMA
from shelfscope.session import ensure_checkpoint_dir, shuffle_partitions

# CSV options that keep values exactly: no trimming, quotes doubled, NULL as
# an empty field.
CSV_WRITE_OPTIONS = {
    "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "lineSep": "\n"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, path: str) -> int:
    """Number of data files below ``path`` (markers and hidden files excluded)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            n += 1
    return n


def item_schema_with_key(key: str = "doc_id"):
    return T.StructType([T.StructField(key, T.StringType())] + list(ITEM_SCHEMA.fields))


# ------------------------------------------------------------------ files

def append_jsonl(items: DataFrame, path: str) -> None:
    """One UTF-8 JSON object per item per line; NULL fields are written as
    null and non-ASCII text as characters."""
    items.write.mode("append").option("ignoreNullFields", "false") \
        .option("encoding", "UTF-8").json(path)


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def append_csv(items: DataFrame, path: str, columns=None) -> None:
    """Headerless CSV in the crawler's column order; values keep outer
    spaces, fields with commas, quotes or line breaks are quoted."""
    items.select(*(columns or CSV_FEED_ORDER)).write.mode("append") \
        .options(**CSV_WRITE_OPTIONS).option("header", "false").csv(path)


def read_csv(spark: SparkSession, path: str, columns=None, header: bool = False) -> DataFrame:
    cols = columns or CSV_FEED_ORDER
    types = {f.name: f.dataType for f in ITEM_SCHEMA.fields}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in cols])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS) \
        .option("header", str(header).lower()).csv(path)


def export_csv(items: DataFrame, path: str, columns=None) -> bool:
    """UTF-8 CSV with a header; writes nothing for an empty input."""
    if items.isEmpty():
        return False
    items.select(*(columns or ITEM_FIELDS)).write.mode("append") \
        .options(**CSV_WRITE_OPTIONS).option("header", "true").csv(path)
    return True


def export_json_arrays(items: DataFrame, path: str, files: int | None = None, columns=None) -> bool:
    """``files`` files (default: the shuffle partitions, but no more than
    items) that each hold one JSON array of item objects, nulls kept.

    Items are dealt out evenly and written one per line; the brackets are lines
    of their own and commas follow from the position in the file, so no array
    is ever built in memory. Writes nothing for an empty input.
    """
    spark, count = items.sparkSession, items.count()
    if not count:
        return False
    files = min(count, files or shuffle_partitions(spark))
    number = F.monotonically_increasing_id()
    lines = items.select(
        F.pmod(number + F.spark_partition_id(), F.lit(files)).cast("int").alias("file"), F.lit(1).alias("at"),
        F.to_json(F.struct(*(columns or ITEM_FIELDS)), {"ignoreNullFields": "false"}).alias("line"))
    brackets = spark.range(files).select(F.col("id").cast("int").alias("file"), F.explode(
        F.array(F.struct(F.lit(0).alias("at"), F.lit("[").alias("line")),
                F.struct(F.lit(2).alias("at"), F.lit("]").alias("line")))).alias("b")).select("file", "b.*")
    placed = (lines.unionByName(brackets).repartitionById(files, F.col("file")).sortWithinPartitions("at")
              .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    # The opening bracket is line 0 of its file, the first item line 1.
    comma = F.when((F.col("at") == 1) & (F.col("place") > 1), ",").otherwise("")
    placed.select(F.concat(comma, "line").alias("value")).write.mode("append").text(path)
    return True


# ------------------------------------------------------------- documents

@dataclass
class DocumentCollection:
    """A document collection written through a Spark data source.

    ``format="json"`` keeps the collection as JSON files below ``path``;
    ``format="mongodb"`` (with the MongoDB Spark connector on the classpath)
    writes to a server collection named in ``options``. Inserts never
    upsert: a document whose ``_id`` already exists is refused and reported
    instead. ``max_document_bytes`` states the size limit of the store, if it
    has one; larger documents are refused too.
    """
    path: str
    format: str = "json"
    options: dict = field(default_factory=dict)
    max_document_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame | None:
        if self.format == "json":
            fs, p = _fs(spark, self.path)
            if not fs.exists(p) or data_files(spark, self.path) == 0:
                return None
            return spark.read.schema(item_schema_with_key("_id")).json(self.path)
        return spark.read.format(self.format).options(**self.options).load()

    def write(self, docs: DataFrame) -> None:
        if self.format == "json":
            docs.write.mode("append").option("ignoreNullFields", "false") \
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(self.path)
        else:
            docs.write.format(self.format).options(**self.options).mode("append").save()


def sink_documents(items: DataFrame, collection: DocumentCollection, key: str = "doc_id"):
    """Insert every item as a document keyed ``_id``; returns
    (written, refused) where refused carries a ``reason``.

    Refusals are decided before writing, as the store would decide them:
    a repeated ``_id`` (already stored, or earlier in the same batch) or an
    oversized document. The rest are written in one append.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    # Two branches read the row numbers, which are only the same in both once
    # they are stored.
    docs = items.select(F.col(key).alias("_id"), *ITEM_FIELDS) \
        .withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    size = F.length(F.encode(F.to_json(F.struct(*[c for c in docs.columns if c != "_rid"]),
                                       {"ignoreNullFields": "false"}), "UTF-8"))
    # The first row of each _id in input order is the one the store would
    # accept; found with a partial aggregate, so a much repeated id does not
    # gather its rows in one task.
    first = docs.groupBy("_id").agg(F.min("_rid").alias("_first"))
    staged = docs.join(first, "_id", "left").withColumn("_size", size)
    existing = collection.read(spark)
    if existing is not None:
        stored_ids = existing.select(F.col("_id").alias("_stored")).distinct()
        staged = staged.join(stored_ids, staged["_id"] == stored_ids["_stored"], "left")
    else:
        staged = staged.withColumn("_stored", F.lit(None).cast("string"))
    reason = F.when(F.col("_id").isNull(), F.lit("missing_id")) \
        .when(F.col("_stored").isNotNull() | (F.col("_rid") != F.col("_first")), F.lit("duplicate_id"))
    if collection.max_document_bytes is not None:
        reason = reason.when(F.col("_size") > collection.max_document_bytes, F.lit("too_large"))
    # The decision reads the collection that is about to be written, so it is
    # materialized first: a cached plan would be recomputed after the write.
    decided = staged.withColumn("reason", reason) \
        .drop("_size", "_rid", "_first", "_stored") \
        .checkpoint(eager=True)
    written = decided.filter(F.col("reason").isNull()).drop("reason")
    collection.write(written)
    refused = decided.filter(F.col("reason").isNotNull())
    return written, refused


# ----------------------------------------------------------------- tables

def publish_table(df: DataFrame, name: str, root: str, bucket_by: str | None = None,
                  buckets: int | None = None) -> str:
    """Write ``df`` to a fresh folder below ``root`` and (re)point the catalog
    table ``name`` at it once it is complete, so a failed write leaves the old
    table as it was. Earlier copies stay where they are; only the catalog
    entry is replaced. With ``bucket_by`` the files are bucketed and sorted on
    that column, so joins and lookups on it skip the shuffle."""
    spark = df.sparkSession
    copy = uuid.uuid4().hex
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/{copy}"
    writer = df.write.option("path", location)
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        writer = writer.bucketBy(n, bucket_by).sortBy(bucket_by)
    writer.format("parquet").saveAsTable(f"{name}_{copy}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_{copy} RENAME TO {name}")
    return location
