"""Streams over input split into several files give the batch answers, also
across a restart and when a batch is replayed."""

import os

import duckdb
import pytest
from pyspark.sql import Window, functions as F
from shelfscope.plans import collection, streams
from shelfscope.sources.catalog_store import compact_catalog, merge_batch, read_catalog
from shelfscope.sources.tables import crawl_items, item_feed
from shelfscope.streaming import catalog, counts, dashboard, feeds
from shelfscope.streaming.common import table_stream
from tests.compare import assert_same_rows


def split_table(df, folder, name, parts, order):
    """Write ``df`` as ``parts`` parquet files in ``order``, one per slice."""
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    size = -(-n // parts)
    for i in range(parts):
        part = ranked.filter((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r")
        part.coalesce(1).write.parquet(f"{folder}/tmp_{i}")
        src = [f for f in os.listdir(f"{folder}/tmp_{i}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/tmp_{i}/{src}", f"{folder}/{name}_{i:03d}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(crawl_items(spark, sf001), src, "crawl_items", 4, ["loaded_at", "doc_id"])
    schema = crawl_items(spark, sf001).schema
    first = catalog.catalog_upsert_stream(
        spark, table_stream(spark, src, "crawl_items", schema, files_per_batch=1), f"{scratch}/out")
    batch = collection.upsert_catalog(spark, sf001, catalog_root=f"{scratch}/batch")
    assert rows(first) == rows(batch)
    again = catalog.catalog_upsert_stream(
        spark, table_stream(spark, src, "crawl_items", schema, files_per_batch=1), f"{scratch}/out")
    assert rows(again) == rows(batch)


def test_catalog_merge_replay_and_order(spark, sf001, scratch):
    items = crawl_items(spark, sf001)
    halves = items.randomSplit([0.5, 0.5], seed=3)
    root = f"{scratch}/cat"
    assert merge_batch(spark, root, halves[1])
    assert merge_batch(spark, root, halves[0])
    assert not merge_batch(spark, root, halves[0])
    want = collection.upsert_catalog(spark, sf001, catalog_root=f"{scratch}/whole")
    assert rows(read_catalog(spark, root)) == rows(want)


@pytest.mark.parametrize("order", [["loaded_at", "doc_id"], ["doc_hash"]])
def test_dashboard_equals_a_recount_after_each_batch(spark, sf001, scratch, order):
    """In load order and in random order; stopped after some batches."""
    items = crawl_items(spark, sf001)
    split_table(items.withColumn("doc_hash", F.xxhash64("doc_id")), f"{scratch}/all", "crawl_items", 3, order)
    os.makedirs(f"{scratch}/src")
    for done in (1, 3):
        for part in range(3):
            target = f"{scratch}/src/crawl_items_{part:03d}.parquet"
            if part < done and not os.path.exists(target):
                os.link(f"{scratch}/all/crawl_items_{part:03d}.parquet", target)
        source = table_stream(spark, f"{scratch}/src", "crawl_items", items.schema, files_per_batch=1)
        got = dashboard.dashboard_stream(spark, source, f"{scratch}/out")
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW crawl_items AS SELECT * FROM read_parquet('{scratch}/src/*.parquet')")
        assert_same_rows(got, con, streams.STREAMED_DASHBOARD_SQL)


def test_daily_counts_stream(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(crawl_items(spark, sf001), src, "crawl_items", 3, ["loaded_at", "doc_id"])
    got = counts.daily_counts_stream(
        spark, table_stream(spark, src, "crawl_items", crawl_items(spark, sf001).schema, files_per_batch=1),
        f"{scratch}/out")
    import duckdb
    want = duckdb.connect().execute(f"""
        SELECT CAST(timezone('UTC', crawled_at) AS DATE), count(*),
               count(DISTINCT CASE WHEN link IS NULL THEN NULL ELSE
                     lower(regexp_extract(link, '^[^:/?#]+://[^/?#]*', 0)) ||
                     regexp_extract(link, '^[^:/?#]+://[^/?#]*([^?#]*)', 1) END)
        FROM '{sf001}/crawl_items.parquet' GROUP BY 1""").fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_csv_record_split_across_batches(spark, scratch):
    # Feed lines made up for the test; the second record's quoted
    # description spans three lines that arrive in three different batches.
    lines = [
        ("f.csv", 1, 'A,,1,2,R,D,P,plain,T,RAM,ROM,CPU'),
        ("f.csv", 2, 'B,,1,2,R,D,P,"first'),
        ("f.csv", 3, 'second'),
        ("f.csv", 4, 'third",T,RAM,ROM,CPU'),
        ("f.csv", 5, 'C,,1,2,R,D,P,"never closed'),
        ("g.jl", 1, '{"name": "J"}'),
    ]
    src = f"{scratch}/src"
    schema = "line_id long, file string, line_no long, line string"
    for i, batch in enumerate([lines[:2], lines[2:3], lines[3:]]):
        rows = [(j, f, n, t) for j, (f, n, t) in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/part{i}")
        name = [x for x in os.listdir(f"{src}/part{i}") if x.endswith(".parquet")][0]
        os.link(f"{src}/part{i}/{name}", f"{src}/item_feed_{i:03d}.parquet")
    out = feeds.feed_ingest_stream(
        spark, table_stream(spark, src, "item_feed", spark.createDataFrame([], schema).schema,
                            files_per_batch=1), f"{scratch}/out")
    got = {(r["file"], r["line_no"]): r for r in out.collect()}
    assert set(got) == {("f.csv", 1), ("f.csv", 2), ("g.jl", 1)}
    assert got[("f.csv", 2)]["description"] == "first\nsecond\nthird"
    rejected = feeds.feed_rows(spark, f"{scratch}/out").filter("reason IS NOT NULL").collect()
    assert [(r["file"], r["line_no"], r["reason"]) for r in rejected] == [("f.csv", 5, "unclosed_quote")]


def test_continuous_catalog_merge(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(crawl_items(spark, sf001), src, "crawl_items", 2, ["loaded_at", "doc_id"])
    q = catalog.start_catalog_upsert(
        table_stream(spark, src, "crawl_items", crawl_items(spark, sf001).schema, 1), f"{scratch}/out",
        every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = read_catalog(spark, f"{scratch}/out/catalog")
    assert rows(got) == rows(collection.upsert_catalog(spark, sf001, catalog_root=f"{scratch}/whole"))


def test_catalog_merge_recovers_from_a_crash_mid_batch(spark, sf001, scratch):
    items = crawl_items(spark, sf001)
    first, second = items.randomSplit([0.5, 0.5], seed=11)
    root = f"{scratch}/cat"
    merge_batch(spark, root, first)
    # A crash after the ledger of the second batch was written and while its
    # summary was half written (no commit marker).
    second.select("doc_id", "loaded_at").write.parquet(f"{root}/ledger/broken")
    os.makedirs(f"{root}/summary/broken")
    open(f"{root}/summary/broken/part-partial.parquet", "w").close()
    assert merge_batch(spark, root, second)
    want = collection.upsert_catalog(spark, sf001, catalog_root=f"{scratch}/whole")
    assert rows(read_catalog(spark, root)) == rows(want)
    compact_catalog(spark, root, f"{scratch}/compact")
    assert not merge_batch(spark, f"{scratch}/compact", second)
    assert rows(read_catalog(spark, f"{scratch}/compact")) == rows(want)


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    crawl_items(spark, sf001).repartition(3).write.parquet(f"{scratch}/src/crawl_items.parquet")
    got = catalog.stream_catalog_upsert(spark, f"{scratch}/src", f"{scratch}/cat")
    assert rows(got) == rows(collection.upsert_catalog(spark, sf001))
    days = counts.stream_daily_crawl_counts(spark, f"{scratch}/src", f"{scratch}/days")
    assert days.agg(F.sum("documents")).first()[0] == crawl_items(spark, sf001).count()


def test_a_document_counts_however_late(spark, scratch):
    rows_ = [("2026-03-23 01:00:00", "https://s.com/a"), ("2026-01-01 01:00:00", "https://s.com/b")]
    for i, (at, link) in enumerate(rows_):
        spark.createDataFrame([(at, link)], "crawled_at string, link string").withColumn(
            "crawled_at", F.to_timestamp("crawled_at")).write.parquet(f"{scratch}/src/crawl_items_{i}.parquet")
    schema = spark.read.parquet(f"{scratch}/src/crawl_items_0.parquet").schema
    got = counts.daily_counts_stream(spark, table_stream(spark, f"{scratch}/src", "crawl_items", schema, 1), f"{scratch}/o")
    assert sorted(str(r.crawl_day) for r in got.collect()) == ["2026-01-01", "2026-03-23"]
