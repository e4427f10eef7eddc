"""Shared pieces of the streaming jobs: sources, batch-keyed outputs and
running a query until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.catalog_store import _exists, _fs


def table_stream(spark: SparkSession, folder: str, name: str, schema=None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>*.parquet``: files, or folders of
    files as Spark writes tables."""
    folder = folder.rstrip("/")
    schema = schema or spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}*.parquet")


def committed(spark: SparkSession, path: str) -> bool:
    return _exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_by=None) -> bool:
    """Write a batch's output unless an earlier attempt committed it. A
    partial earlier attempt of the same batch is replaced."""
    spark = df.sparkSession
    if committed(spark, path):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def batch_folders(spark: SparkSession, root: str, below: int | None = None) -> list:
    """Committed ``batch=<id>`` folders under ``root`` in id order."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            bid = int(name[6:])
            if below is None or bid < below:
                out.append((bid, st.getPath().toString()))
    return sorted(out)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_continuously(stream_writer, checkpoint: str, every: str = "1 minute"):
    """Start the query with a micro-batch every ``every`` and return it; stop
    it with ``query.stop()``. The same checkpoint resumes where it left off."""
    return stream_writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
