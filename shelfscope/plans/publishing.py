"""Jobs that write: item exports and sinks, the warehouse refresh, the
keyed layout of the analytic rows, the SQL views and the daily refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.operators import cleaning, segmentation, views as view_ops
from shelfscope.operators.etl import number_new_items, run_etl
from shelfscope.plans.cleaning import CLEANED_TEXT_FIELDS_SQL, VALID_ITEMS_SQL
from shelfscope.plans.views import CLUSTERING_VIEW_SQL, GAMES_FULL_SQL, TAG_YEAR_DASHBOARD_SQL
from shelfscope.schemas import GAMES_FULL_COLUMNS, ITEM_FIELDS, WAREHOUSE_COLUMNS
from shelfscope.session import run_dir
from shelfscope.sources import connectors, sinks, warehouse_store
from shelfscope.sources.tables import crawl_items, warehouse

WAREHOUSE_DB = "shelfscope_warehouse"


def _valid_items(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validate_items(crawl_items(spark, folder)).select("doc_id", *ITEM_FIELDS)


def export_items_jsonl(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append validated items as JSON lines; return the files read back."""
    path = target or run_dir(spark, "items_jsonl")
    sinks.append_jsonl(_valid_items(spark, folder), path)
    return sinks.read_jsonl(spark, path, sinks.item_schema_with_key("doc_id"))


def export_items_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append validated items as headerless CSV; return the files read back."""
    path = target or run_dir(spark, "items_csv")
    sinks.append_csv(_valid_items(spark, folder), path)
    return sinks.read_csv(spark, path)


def export_feeds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The day's CSV export (with header) and JSON array files, nothing for
    an empty input; one row per format with items read back and files."""
    root = target or run_dir(spark, "exports")
    items = _valid_items(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    csv_path, json_path = f"{root}/csv", f"{root}/json"
    wrote_csv = sinks.export_csv(items, csv_path)
    wrote_json = sinks.export_json_arrays(items, json_path)
    items.unpersist()
    csv_items = sinks.read_csv(spark, csv_path, ITEM_FIELDS, header=True).count() if wrote_csv else 0
    json_items = spark.read.schema(sinks.ITEM_SCHEMA).option("multiLine", "true") \
        .json(json_path).count() if wrote_json else 0
    rows = [("csv", csv_items, sinks.data_files(spark, csv_path)),
            ("json", json_items, sinks.data_files(spark, json_path))]
    return spark.createDataFrame(rows, "format string, items bigint, files bigint")


def sink_documents(spark: SparkSession, folder: str, collection: sinks.DocumentCollection | None = None) -> DataFrame:
    """Insert validated items into a document collection; one row per
    outcome (``written``, or the refusal reason) with its document count."""
    coll = collection or sinks.DocumentCollection(run_dir(spark, "documents"))
    written, refused = sinks.sink_documents(_valid_items(spark, folder), coll)
    summary = written.select(F.lit("written").alias("outcome")).unionByName(
        refused.select(F.col("reason").alias("outcome")))
    return summary.groupBy("outcome").agg(F.count(F.lit(1)).alias("documents"))


def scan_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every crawled item as a document with all its fields, and read
    the whole collection back as typed rows."""
    docs = crawl_items(spark, folder).withColumnRenamed("doc_id", "_id")
    coll = sinks.DocumentCollection(target or run_dir(spark, "documents"))
    coll.write(docs)
    return connectors.scan_documents(spark, coll.path, schema=docs.schema).withColumnRenamed("_id", "doc_id")


def fan_out_sinks(spark: SparkSession, folder: str, target: str | None = None,
                  collection: sinks.DocumentCollection | None = None) -> DataFrame:
    """Send each validated item to JSON lines, CSV and the document store in
    that order, computing the input once; rows written per sink."""
    root = target or run_dir(spark, "fan_out")
    items = _valid_items(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    n = items.count()
    sinks.append_jsonl(items, f"{root}/jsonl")
    sinks.append_csv(items, f"{root}/csv")
    coll = collection or sinks.DocumentCollection(f"{root}/documents")
    written, refused = sinks.sink_documents(items, coll)
    docs = written.count()
    items.unpersist()
    return spark.createDataFrame([("jsonl", n), ("csv", n), ("documents", docs)],
                                 "sink string, written bigint")


def _write_tables(cleaned: DataFrame, database: str, root: str, **others: list[str]) -> tuple[str, int]:
    """Write cleaned rows to a new run of the four tables, and ``others``
    beside them; returns its name and the number of rows."""
    spark = cleaned.sparkSession
    # Clean once; the projections are then written as concurrent jobs that all
    # read the cached rows, each part of which is one bucket.
    cleaned = cleaned.repartition(warehouse_store.bucket_count(spark, database), "game_id") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    rows = cleaned.count()
    warehouse_store.open_warehouse(spark, database, root)
    tables = {name: cleaned.select(*cols) for name, cols in {**WAREHOUSE_COLUMNS, **others}.items()}
    run = warehouse_store.write_run(tables, database, root)
    cleaned.unpersist()
    return run, rows


def _replaced(spark: SparkSession, items: DataFrame, database: str, run: str, rows: int, tables) -> warehouse_store.Version:
    """The version in which ``tables`` show ``run`` alone. Daily loads can go
    on from it: it knows the days of ``items``."""
    now = warehouse_store.current_version(spark, database)
    days = [r[0] for r in items.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day").collect()]
    return warehouse_store.Version(now.number + 1, {**now.runs, **{name: [run] for name in tables}}, days, rows - 1)


def refresh_warehouse(spark: SparkSession, folder: str, target: str | None = None,
                      database: str = WAREHOUSE_DB) -> DataFrame:
    """Replace the four warehouse tables with the daily clean-up's output;
    one row per table with its row count after writing."""
    root = target or run_dir(spark, "warehouse")
    items = crawl_items(spark, folder)
    run, rows = _write_tables(run_etl(items)["cleaned"], database, root)
    warehouse_store.publish(spark, database, root, _replaced(spark, items, database, run, rows, WAREHOUSE_COLUMNS))
    rows = [(name, spark.table(f"{database}.{name}").count()) for name in WAREHOUSE_COLUMNS]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def append_to_warehouse(spark: SparkSession, folder: str, target: str | None = None,
                        database: str = "shelfscope_daily_warehouse") -> DataFrame:
    """Add the documents of each day that is not in the warehouse yet, keeping
    all earlier rows and game ids; the documents loaded so far with their games.

    Several missing days are loaded in one go and get the ids that loading them
    one by one gives. A day counts as loaded once, so load it when it is over.
    """
    root = target or run_dir(spark, "daily_warehouse")
    now = warehouse_store.current_version(spark, database)
    new = crawl_items(spark, folder).withColumn("loaded_on", F.to_date("loaded_at")).where(~F.col("loaded_on").isin(now.days))
    days = [r[0] for r in new.select("loaded_on").distinct().orderBy("loaded_on").collect()]
    if days or not now.runs:
        run, rows = _write_tables(number_new_items(new, now.last_number + 1), database, root,
                                  loaded_documents=["doc_id", "game_id", "loaded_on"])
        runs = {name: [*now.runs.get(name, []), run] for name in (*WAREHOUSE_COLUMNS, "loaded_documents")}
        warehouse_store.publish(spark, database, root, warehouse_store.Version(
            now.number + 1, {**now.runs, **runs}, now.days + days, now.last_number + rows))
    games = spark.table(f"{database}.games").select("game_id", "name", "release_date")
    return (spark.table(f"{database}.loaded_documents").join(games, "game_id")
            .select("doc_id", "game_id", "loaded_on", "name", "release_date"))


def write_keyed_layout(spark: SparkSession, folder: str, name: str = "games_full_by_id",
                       target: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store the analytic rows bucketed and sorted by game_id in table
    ``name`` (replacing an earlier one); return the stored table."""
    t = warehouse(spark, folder)
    full = view_ops.games_full(t["games"], t["game_companies"], t["game_details"],
                               t["system_requirements"])
    root = target or run_dir(spark, "keyed")
    sinks.publish_table(full, name, root, bucket_by="game_id", buckets=buckets)
    return spark.table(name).select(*GAMES_FULL_COLUMNS)


def define_views(spark: SparkSession, tables: dict) -> dict:
    """(Re)define ``vw_games_full``, ``vw_game_clustering`` and
    ``vw_game_dashboard`` as temporary views over the given tables."""
    full = view_ops.games_full(tables["games"], tables["game_companies"],
                               tables["game_details"], tables["system_requirements"])
    full.createOrReplaceTempView("vw_games_full")
    view_ops.clustering_view(spark.table("vw_games_full")).createOrReplaceTempView("vw_game_clustering")
    view_ops.tag_year_dashboard(spark.table("vw_game_clustering")).createOrReplaceTempView("vw_game_dashboard")
    return {v: v for v in ("vw_games_full", "vw_game_clustering", "vw_game_dashboard")}


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Define the analytic views by name; one row per view with the row
    count a SQL query of it returns."""
    views = define_views(spark, warehouse(spark, folder))
    rows = [(v, spark.sql(f"SELECT count(*) AS n FROM {v}").first()["n"]) for v in views]
    return spark.createDataFrame(rows, "view_name string, rows bigint")


def run_daily_refresh(spark: SparkSession, folder: str, target: str | None = None,
                      database: str = WAREHOUSE_DB) -> DataFrame:
    """The daily job: clean the collection into the warehouse, segment the
    catalog on the fresh tables and store the assignments. The four tables and
    the assignments appear together; a rerun leaves the same tables."""
    root = target or run_dir(spark, "daily")
    items = crawl_items(spark, folder)
    run, rows = _write_tables(run_etl(items)["cleaned"], database, root)
    games, details = (warehouse_store.read_run(spark, database, name, run) for name in ("games", "game_details"))
    feats = segmentation.cluster_features(games, details)
    seg = segmentation.fit_segments(feats, ["price_original", "discount_percent"])
    cols = ["game_id", "name", "game_tag", "price_original", "price_discount",
            "discount_percent", "cluster", "review_summary"]
    assignments = seg.assignments.select(*cols).repartition(warehouse_store.bucket_count(spark, database), "game_id")
    warehouse_store.write_run({"ml_game_clusters": assignments}, database, root, run)
    warehouse_store.publish(spark, database, root, _replaced(
        spark, items, database, run, rows, [*WAREHOUSE_COLUMNS, "ml_game_clusters"]))
    segmentation.report_segments(seg)
    return spark.table(f"{database}.ml_game_clusters")


# Reference SQL (DuckDB) for what the sinks must hand back.
EXPORTED_JSONL_SQL = VALID_ITEMS_SQL

EXPORTED_CSV_SQL = f"""
SELECT NULLIF(name, '') AS name, NULLIF(release_date, '') AS release_date,
       final_price_number_discount, final_price_number_original,
       NULLIF(review_summary, '') AS review_summary, NULLIF(developer, '') AS developer,
       NULLIF(publisher, '') AS publisher, NULLIF(description, '') AS description,
       NULLIF(game_tag, '') AS game_tag, NULLIF(minimum_ram, '') AS minimum_ram,
       NULLIF(minimum_rom, '') AS minimum_rom, NULLIF(minimum_cpu, '') AS minimum_cpu
FROM ({VALID_ITEMS_SQL}) v
"""

FAN_OUT_COUNTS_SQL = f"""
WITH v AS ({VALID_ITEMS_SQL}), n AS (SELECT count(*) AS c FROM v)
SELECT sink, c AS written FROM n, (VALUES ('jsonl'), ('csv'), ('documents')) s(sink)
"""

WAREHOUSE_COUNTS_SQL = f"""
WITH s AS ({CLEANED_TEXT_FIELDS_SQL}), n AS (SELECT count(*) AS c FROM s)
SELECT table_name, c AS rows FROM n,
  (VALUES ('games'), ('game_companies'), ('game_details'), ('system_requirements')) t(table_name)
"""

KEYED_LAYOUT_SQL = GAMES_FULL_SQL

REGISTERED_VIEW_COUNTS_SQL = f"""
SELECT 'vw_games_full' AS view_name, (SELECT count(*) FROM ({GAMES_FULL_SQL}) f) AS rows
UNION ALL
SELECT 'vw_game_clustering', (SELECT count(*) FROM ({CLUSTERING_VIEW_SQL}) c)
UNION ALL
SELECT 'vw_game_dashboard', (SELECT count(*) FROM ({TAG_YEAR_DASHBOARD_SQL}) d)
"""

STORED_DOCUMENTS_SQL = "SELECT * FROM crawl_items"
