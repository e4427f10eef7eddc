"""Properties of the daily clean-up and the shape of the plans."""

from pyspark.sql import functions as F

from shelfscope.operators.etl import run_etl
from shelfscope.sources.tables import crawl_items


def tables_as_sets(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def test_clean_up_is_independent_of_partitioning(spark, odd):
    items = crawl_items(spark, odd)
    a = tables_as_sets(run_etl(items))
    b = tables_as_sets(run_etl(items.repartition(11, F.rand(5))))
    assert a == b


def test_split_tables_join_back_without_loss(spark, sf001):
    t = run_etl(crawl_items(spark, sf001))
    cleaned = t["cleaned"]
    n = cleaned.count()
    ids = cleaned.select("game_id")
    assert ids.distinct().count() == n
    joined = t["games"].join(t["game_companies"], "game_id").join(t["game_details"], "game_id") \
        .join(t["system_requirements"], "game_id")
    assert joined.count() == n
    assert all(t[name].count() == n for name in ("games", "game_companies", "game_details",
                                                 "system_requirements"))


def test_filled_values_stay_in_range(spark, sf001):
    from shelfscope.operators.etl import clean_items
    c = clean_items(crawl_items(spark, sf001), imputed_flags=True)
    r = c.agg(
        F.min(F.when(F.col("ram_imputed"), F.col("minimum_ram_gb"))).alias("ram_lo"),
        F.max(F.when(F.col("ram_imputed"), F.col("minimum_ram_gb"))).alias("ram_hi"),
        F.min(F.when(F.col("rom_imputed"), F.col("minimum_rom_gb"))).alias("rom_lo"),
        F.max(F.when(F.col("rom_imputed"), F.col("minimum_rom_gb"))).alias("rom_hi"),
        F.min(F.when(F.col("discount_imputed"), F.col("final_price_number_discount"))).alias("d_lo"),
        F.max(F.when(F.col("discount_imputed"), F.col("final_price_number_discount"))).alias("d_hi"),
        F.min(F.when(F.col("original_imputed"), F.col("final_price_number_original"))).alias("o_lo"),
        F.max(F.when(F.col("original_imputed"), F.col("final_price_number_original"))).alias("o_hi"),
        F.count(F.when(F.col("game_tag").isNull(), 1)).alias("null_tags"),
    ).first()
    assert 4 <= r["ram_lo"] <= r["ram_hi"] <= 16
    assert 10 <= r["rom_lo"] <= r["rom_hi"] <= 110
    assert 5 <= r["d_lo"] <= r["d_hi"] <= 44
    assert 20 <= r["o_lo"] <= r["o_hi"] <= 79
    assert r["null_tags"] == 0


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_cleaning_runs_without_python(spark, sf001):
    plan = plan_of(run_etl(crawl_items(spark, sf001))["cleaned"])
    assert not any(node in plan for node in PYTHON_NODES)
