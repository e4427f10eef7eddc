"""Tail the crawler's feed files as lines are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.schemas import CSV_FEED_ORDER
from shelfscope.sources.feeds import (
    CSV_SUFFIX, classify_csv_records, classify_json_lines, csv_records,
)
from shelfscope.streaming.common import (
    batch_folders, committed, run_available, run_continuously, table_stream, write_once,
)

PENDING_SCHEMA = "file string, line_no bigint, line string"


def _classified_rows(json_part: DataFrame, csv_part: DataFrame) -> DataFrame:
    js = json_part.select(F.lit("jsonl").alias("feed"), "file", "line_no",
                          F.col("line").alias("raw"), "reason", *CSV_FEED_ORDER)
    cs = csv_part.select(F.lit("csv").alias("feed"), "file", "line_no", "raw", "reason",
                         *CSV_FEED_ORDER)
    return js.unionByName(cs)


def ingest_feed_batch(spark: SparkSession, root: str, lines: DataFrame, batch_id: int) -> None:
    """Classify one micro-batch of feed lines.

    A CSV record still open at the end of the batch (its quoted field goes
    on in lines not yet seen) is held as pending and prepended to the same
    file's lines in the next batch, so records split across batches come out
    whole. Outputs are keyed by batch id and written once.
    """
    rows_path = f"{root}/rows/batch={batch_id}"
    pending_path = f"{root}/pending/batch={batch_id}"
    if committed(spark, rows_path):
        return
    lines = lines.select("file", "line_no", "line")
    earlier = batch_folders(spark, f"{root}/pending", below=batch_id)
    csv_lines = lines.filter(F.col("file").endswith(CSV_SUFFIX))
    if earlier:
        csv_lines = csv_lines.unionByName(spark.read.schema(PENDING_SCHEMA).parquet(earlier[-1][1]))
    records = csv_records(csv_lines).persist()
    open_records = records.filter(F.col("unclosed")).select(
        "file", "line_no", F.col("raw").alias("line"))
    write_once(open_records, pending_path)
    closed = classify_csv_records(records.filter(~F.col("unclosed")))
    write_once(_classified_rows(classify_json_lines(lines), closed), rows_path)
    records.unpersist()


def feed_rows(spark: SparkSession, root: str, final: bool = True) -> DataFrame:
    """Every classified feed row so far; with ``final`` the records still
    open at the end of the input are reported as unclosed rejects."""
    paths = [p for _, p in batch_folders(spark, f"{root}/rows")]
    schema = ("feed string, file string, line_no bigint, raw string, reason string, "
              + ", ".join(f"{c} {'double' if c.startswith('final_price') else 'string'}"
                          for c in CSV_FEED_ORDER))
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    pending = batch_folders(spark, f"{root}/pending")
    if final and pending:
        tail = spark.read.schema(PENDING_SCHEMA).parquet(pending[-1][1]).select(
            F.lit("csv").alias("feed"), "file", "line_no", F.col("line").alias("raw"),
            F.lit("unclosed_quote").alias("reason"),
            *[F.lit(None).cast("double" if c.startswith("final_price") else "string").alias(c)
              for c in CSV_FEED_ORDER])
        rows = rows.unionByName(tail)
    return rows


def feed_ingest_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Typed items from a stream of feed lines; rejects stay in the stored
    rows with their reason (the quarantine)."""
    run_available(_writer(lines, root), f"{root}/_checkpoint")
    return feed_rows(spark, root).filter(F.col("reason").isNull()) \
        .select("feed", "file", "line_no", *CSV_FEED_ORDER)


def _writer(lines: DataFrame, root: str):
    return lines.writeStream.foreachBatch(
        lambda batch, batch_id: ingest_feed_batch(batch.sparkSession, root, batch, batch_id))


def start_feed_ingest(lines: DataFrame, root: str, every: str = "1 minute"):
    """Tail the feed continuously; read the rows so far with
    ``feed_rows(spark, root, final=False)`` (open records stay pending)."""
    return run_continuously(_writer(lines, root), f"{root}/_checkpoint", every)


def stream_feed_ingest(spark: SparkSession, folder: str, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    return feed_ingest_stream(
        spark, table_stream(spark, folder, "item_feed", files_per_batch=files_per_batch), root)
