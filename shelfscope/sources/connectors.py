"""Scans and sinks for external stores: the document collection the crawler
fills and the relational warehouse the dashboards read.

Both go through Spark data sources, so the connector (MongoDB, a JDBC
driver) only has to be on the classpath; no store-specific client code runs
on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shelfscope.schemas import ITEM_FIELDS, ITEM_SCHEMA

DOCUMENT_SCHEMA = T.StructType([T.StructField("_id", T.StringType())] + list(ITEM_SCHEMA.fields))


def scan_documents(spark: SparkSession, path: str | None = None, format: str = "json",
                   options: dict | None = None, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Read a whole document collection with an explicit schema.

    ``format="mongodb"`` reads a server collection named in ``options``
    (``connection.uri``, ``database``, ``collection``); the default reads a
    collection kept as JSON files. The explicit schema keeps prices typed
    even when some documents hold them as text (those read as NULL).
    """
    reader = spark.read.format(format).schema(schema).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def documents_as_items(docs: DataFrame) -> DataFrame:
    """Documents as collection rows: ``_id`` becomes ``doc_id``."""
    return docs.select(F.col("_id").alias("doc_id"), *ITEM_FIELDS)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              predicates: list | None = None) -> DataFrame:
    """Read a warehouse table over JDBC, split into parallel reads.

    Give either a numeric ``partition_column`` with bounds and a partition
    count, or a list of ``predicates`` (one read per predicate, e.g. ranges
    of ``game_id``); with neither the table is read by a single task.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def game_id_predicates(column: str = "game_id", splits: int = 16, width: int = 8) -> list:
    """Predicates that cut ``GM``-prefixed ids into ``splits`` ranges by their
    leading digit groups, for parallel JDBC reads of the warehouse."""
    step = 10 ** width // splits
    bounds = [f"GM{str(i * step).zfill(width)}" for i in range(1, splits)]
    preds = []
    low = None
    for b in bounds + [None]:
        if low is None:
            preds.append(f"{column} < '{b}'")
        elif b is None:
            preds.append(f"{column} >= '{low}'")
        else:
            preds.append(f"{column} >= '{low}' AND {column} < '{b}'")
        low = b
    return preds


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
              mode: str = "overwrite", truncate: bool = True, batch_size: int = 10_000,
              column_types: str | None = None) -> None:
    """Replace (or append to) a warehouse table over JDBC.

    With ``truncate`` an overwrite empties the existing table instead of
    dropping it, so grants and views on it survive. ``column_types`` (e.g.
    ``"game_id VARCHAR(32)"``) sets database types for columns the dialect
    would otherwise create as large text, which some databases cannot
    compare in the predicates of split reads.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if mode == "overwrite" and truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=dict(properties or {}))
