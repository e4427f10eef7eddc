"""Warehouse tables that change together.

Every write adds its rows to each table as a new run, a partition of its own.
Which runs each table shows is one stored value: the last row of the table
``versions``. The views that carry the tables' names read it, so a query that
joins them sees all of a run or nothing of it, also while another run is being
written. Nothing written earlier is changed.

Tables are bucketed on ``game_id``, so joins on it need no shuffle.

A refresh puts its run in the place of earlier ones; a daily load adds its run
to them. The version also keeps what loading the next day needs: the days
already loaded and the highest number given to a game.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.session import shuffle_partitions

_VERSIONS = "version bigint, runs map<string, array<string>>, days array<date>, last_number bigint"


@dataclass(frozen=True)
class Version:
    number: int = 0
    runs: dict = field(default_factory=dict)
    days: list = field(default_factory=list)
    last_number: int = -1


def open_warehouse(spark: SparkSession, database: str, root: str) -> None:
    """Create the database unless it exists; its files lie below ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_database'")


def current_version(spark: SparkSession, database: str) -> Version:
    """The published version; number 0 without runs before the first."""
    if not spark.catalog.tableExists(f"{database}.versions"):
        return Version()
    row = spark.table(f"{database}.versions").orderBy(F.col("version").desc()).first()
    return Version(*row) if row else Version()


def bucket_count(spark: SparkSession, database: str, name: str = "games") -> int:
    """Buckets of the stored tables: those of the first run, which had as many
    as the session has shuffle partitions."""
    if not spark.catalog.tableExists(f"{database}.{name}_runs"):
        return shuffle_partitions(spark)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{name}_runs").where("col_name = 'Num Buckets'").first()
    return int(described["data_type"])


def write_run(tables: dict[str, DataFrame], database: str, root: str, run: str | None = None) -> str:
    """Write the rows of each table as a new run, or as more tables of ``run``,
    and return its name. Readers do not see it before it is published.

    Rows that come hash-partitioned on ``game_id`` into :func:`bucket_count`
    parts make one file for each bucket, others up to one for each task and
    bucket.
    """
    run = run or uuid.uuid4().hex

    def write(name: str, rows: DataFrame) -> None:
        table = f"{database}.{name}_runs"
        writer = rows.withColumn("run", F.lit(run)).write.mode("append").format("parquet").partitionBy("run") \
            .bucketBy(bucket_count(rows.sparkSession, database, name), "game_id").sortBy("game_id")
        if not rows.sparkSession.catalog.tableExists(table):
            writer = writer.option("path", f"{root.rstrip('/')}/{name}")
        writer.saveAsTable(table)

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(write, *table) for table in tables.items()]:
            done.result()
    return run


def read_run(spark: SparkSession, database: str, name: str, run: str) -> DataFrame:
    """The rows of one run, published or not."""
    return spark.table(f"{database}.{name}_runs").where(F.col("run") == run).drop("run")


def publish(spark: SparkSession, database: str, root: str, version: Version) -> None:
    """Make ``version`` the current one, for all its tables at once."""
    row = spark.createDataFrame([(version.number, version.runs, version.days, version.last_number)], _VERSIONS)
    writer = row.coalesce(1).write.mode("append").format("parquet")
    if not spark.catalog.tableExists(f"{database}.versions"):
        writer = writer.option("path", f"{root.rstrip('/')}/versions")
    writer.saveAsTable(f"{database}.versions")
    for name in version.runs:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{c}`" for c in spark.table(f"{database}.{name}_runs").columns if c != "run")
            spark.sql(f"CREATE VIEW {database}.{name} AS SELECT {columns} FROM {database}.{name}_runs "
                      f"WHERE array_contains((SELECT max_by(runs, version)['{name}'] FROM {database}.versions), run)")
