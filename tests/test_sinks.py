"""Sinks: written files read back equal to the input; table refreshes are
repeatable."""

import json

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import publishing
from shelfscope.schemas import CSV_FEED_ORDER, ITEM_FIELDS
from shelfscope.sources import sinks


def items(spark):
    # Items made up for the test: commas, quotes, line breaks, outer spaces,
    # non-ASCII text, empty and NULL values.
    rows = [
        ("d1", "Café, \"Deluxe\"", " 5 Mar, 2020 ", 1.5, 2.0, "Very Positive", "Dev\nTwo lines", "株式会社",
         " RPG ", "Desc", "8 GB RAM", "1 GB", "Intel Core i5"),
        ("d2", "", None, None, 3.25, "Mix", "\t", None, None, "", "RAM", "ROM", "CPU"),
    ]
    schema = "doc_id string, " + ", ".join(
        f"{f} {'double' if f.startswith('final_price') else 'string'}" for f in ITEM_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_jsonl_round_trip_keeps_nulls_and_text(spark, scratch):
    df = items(spark)
    sinks.append_jsonl(df, f"{scratch}/j")
    back = sinks.read_jsonl(spark, f"{scratch}/j", sinks.item_schema_with_key())
    assert sorted(back.collect()) == sorted(df.collect())
    raw = "".join(r[0] for r in spark.read.text(f"{scratch}/j").collect())
    assert '"publisher":null' in raw and "株式会社" in raw
    sinks.append_jsonl(df, f"{scratch}/j")
    assert sinks.read_jsonl(spark, f"{scratch}/j", sinks.item_schema_with_key()).count() == 4


def test_csv_round_trip(spark, scratch):
    df = items(spark)
    sinks.append_csv(df, f"{scratch}/c")
    back = sinks.read_csv(spark, f"{scratch}/c").collect()
    want = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if not c.startswith("final")
                       else F.col(c) for c in CSV_FEED_ORDER]).collect()
    assert sorted(back, key=str) == sorted(want, key=str)


def test_exports_write_nothing_for_empty_input(spark, scratch):
    empty = items(spark).limit(0)
    assert not sinks.export_csv(empty, f"{scratch}/e")
    assert not sinks.export_json_arrays(empty, f"{scratch}/a")
    assert sinks.data_files(spark, f"{scratch}/e") == 0 and sinks.data_files(spark, f"{scratch}/a") == 0


@pytest.mark.parametrize("files", [1, 2, 3, 40])
def test_json_arrays_hold_every_item(spark, scratch, files):
    df = items(spark)
    many = df.unionByName(df).unionByName(df).repartition(3)
    assert sinks.export_json_arrays(many, f"{scratch}/a", files=files)
    back = spark.read.schema(sinks.ITEM_SCHEMA).option("multiLine", "true").json(f"{scratch}/a")
    assert sorted(back.collect(), key=str) == sorted(many.select(*ITEM_FIELDS).collect(), key=str)
    arrays = [json.loads(r[0]) for r in spark.read.text(f"{scratch}/a", wholetext=True).collect()]
    assert len(arrays) == min(files, 6) and sum(map(len, arrays)) == 6


def test_documents_refuse_duplicates(spark, scratch):
    coll = sinks.DocumentCollection(f"{scratch}/docs")
    df = items(spark)
    written, refused = sinks.sink_documents(df, coll)
    assert written.count() == 2 and refused.count() == 0
    again = df.unionByName(df.limit(1).withColumn("doc_id", F.lit("d3")))
    written, refused = sinks.sink_documents(again, coll)
    assert written.count() == 1
    assert {r["reason"] for r in refused.collect()} == {"duplicate_id"}
    assert coll.read(spark).count() == 3


def test_refresh_is_repeatable(spark, sf001, scratch):
    first = publishing.refresh_warehouse(spark, sf001, target=f"{scratch}/w", database="wh_test")
    snap = {n: sorted(map(tuple, spark.table(f"wh_test.{n}").collect())) for n in
            ("games", "game_companies", "game_details", "system_requirements")}
    spark.sql("CREATE TABLE IF NOT EXISTS wh_test.other (x int) USING parquet")
    second = publishing.refresh_warehouse(spark, sf001, target=f"{scratch}/w", database="wh_test")
    assert sorted(first.collect()) == sorted(second.collect())
    for n, rows in snap.items():
        assert sorted(map(tuple, spark.table(f"wh_test.{n}").collect())) == rows
    assert spark.catalog.tableExists("wh_test.other")


def test_keyed_layout_is_bucketed(spark, sf001, scratch):
    out = publishing.write_keyed_layout(spark, sf001, name="keyed_test", target=scratch, buckets=4)
    desc = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED keyed_test").collect()}
    assert "game_id" in desc.get("Bucket Columns", "") and "game_id" in desc.get("Sort Columns", "")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        map(tuple, spark.table("keyed_test").collect()), key=str)


def test_register_views_are_queryable(spark, sf001):
    counts = {r["view_name"]: r["rows"] for r in publishing.register_views(spark, sf001).collect()}
    assert counts["vw_games_full"] == spark.sql("SELECT * FROM vw_games_full").count()
    assert set(counts) == {"vw_games_full", "vw_game_clustering", "vw_game_dashboard"}


def test_daily_refresh_rerun_gives_same_tables(spark, sf001, scratch):
    first = sorted(map(tuple, publishing.run_daily_refresh(
        spark, sf001, target=f"{scratch}/a", database="daily_test").collect()), key=str)
    games = sorted(map(tuple, spark.table("daily_test.games").collect()), key=str)
    second = sorted(map(tuple, publishing.run_daily_refresh(
        spark, sf001, target=f"{scratch}/b", database="daily_test").collect()), key=str)
    assert first == second
    assert sorted(map(tuple, spark.table("daily_test.games").collect()), key=str) == games


def test_export_feeds_job_reads_back_every_item(spark, sf001, scratch):
    from shelfscope.operators.cleaning import validate_items
    from shelfscope.sources.tables import crawl_items
    n = validate_items(crawl_items(spark, sf001)).count()
    out = {r["format"]: (r["items"], r["files"]) for r in
           publishing.export_feeds(spark, sf001, target=f"{scratch}/x").collect()}
    assert out["csv"][0] == n and out["json"][0] == n
    assert out["csv"][1] >= 1 and out["json"][1] >= 1


def test_sink_documents_job_accounts_for_every_item(spark, sf001, scratch):
    from shelfscope.operators.cleaning import validate_items
    from shelfscope.sources.tables import crawl_items
    n = validate_items(crawl_items(spark, sf001)).count()
    coll = sinks.DocumentCollection(f"{scratch}/docs")
    first = {r["outcome"]: r["documents"] for r in publishing.sink_documents(spark, sf001, coll).collect()}
    assert first == {"written": n}
    again = {r["outcome"]: r["documents"] for r in publishing.sink_documents(spark, sf001, coll).collect()}
    assert again == {"duplicate_id": n}
