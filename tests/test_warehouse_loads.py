"""The warehouse grows by days without touching earlier rows, and readers see
one run of all tables."""

from pyspark.sql import functions as F

from shelfscope.operators.cleaning import clean_text_fields
from shelfscope.operators.etl import run_etl
from shelfscope.plans import publishing
from shelfscope.schemas import WAREHOUSE_COLUMNS
from shelfscope.sources import warehouse_store
from shelfscope.sources.tables import crawl_items


def store_items(items, folder):
    items.coalesce(2).write.parquet(f"{folder}/crawl_items.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def survivors(items):
    return sorted(r.doc_id for r in clean_text_fields(items).select("doc_id").collect())


def test_days_are_added_and_earlier_rows_stay(spark, sf001, scratch):
    items = crawl_items(spark, sf001)
    days = [r[0] for r in items.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day").collect()]
    first = store_items(items.where(F.to_date("loaded_at") < days[-3]), f"{scratch}/first")
    early = rows(publishing.append_to_warehouse(spark, first, f"{scratch}/w", "appended"))
    tables = {name: rows(spark.table(f"appended.{name}")) for name in WAREHOUSE_COLUMNS}
    assert rows(publishing.append_to_warehouse(spark, first, f"{scratch}/w", "appended")) == early

    everything = rows(publishing.append_to_warehouse(spark, sf001, f"{scratch}/w", "appended"))
    assert len(everything) > len(early) and set(early) < set(everything)
    assert sorted(r[0] for r in everything) == survivors(items)
    assert len({r[1] for r in everything}) == len(everything)
    for name, before in tables.items():
        now = rows(spark.table(f"appended.{name}"))
        assert set(before) <= set(now) and {r[0] for r in now} == {r[1] for r in everything} and len(now) == len(everything)
    # One load of all days gives the ids that loads day by day give.
    assert rows(publishing.append_to_warehouse(spark, sf001, f"{scratch}/other", "at_once")) == everything


def test_repeated_documents_count_each(spark, odd, scratch):
    got = publishing.append_to_warehouse(spark, odd, scratch, "appended_odd")
    want = survivors(crawl_items(spark, odd))
    assert sorted(r.doc_id for r in got.collect()) == want
    assert got.select("game_id").distinct().count() == len(want)


def test_daily_loads_go_on_from_a_refresh(spark, sf001, scratch):
    items = crawl_items(spark, sf001)
    last = items.agg(F.max(F.to_date("loaded_at"))).first()[0]
    first = store_items(items.where(F.to_date("loaded_at") < last), f"{scratch}/first")
    publishing.refresh_warehouse(spark, first, f"{scratch}/w", "continued")
    before = rows(spark.table("continued.games"))
    publishing.append_to_warehouse(spark, sf001, f"{scratch}/w", "continued")
    after = rows(spark.table("continued.games"))
    assert set(before) < set(after) and len({r[0] for r in after}) == len(after)
    assert len(after) == run_etl(items)["cleaned"].count()


def test_a_join_sees_one_run_while_the_next_is_written(spark, scratch):
    def tables(run, count):
        return {name: spark.range(count).select(F.concat(F.lit("g"), "id").alias("game_id"), F.lit(run).alias(name))
                for name in ("prices", "tags")}

    def joined():
        return {tuple(r) for r in spark.sql("SELECT p.prices, t.tags FROM one_run.prices p JOIN one_run.tags t USING (game_id)").collect()}

    warehouse_store.open_warehouse(spark, "one_run", scratch)
    for number, run in enumerate(["old", "new"], 1):
        name = warehouse_store.write_run(tables(run, 5), "one_run", scratch)
        if number > 1:
            assert joined() == {("old", "old")}
        warehouse_store.publish(spark, "one_run", scratch, warehouse_store.Version(number, {"prices": [name], "tags": [name]}))
        assert joined() == {(run, run)}
        assert spark.table("one_run.prices").count() == 5
