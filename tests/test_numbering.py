"""Dense numbering: gapless, in sort order, independent of partitioning."""

from pyspark.sql import functions as F

from shelfscope.operators.cleaning import assign_game_ids, publisher_ids
from shelfscope.operators.numbering import dense_number, padded_id


def test_dense_number_matches_sort_order(spark):
    keys = [f"k{i:05d}" for i in range(0, 3000, 3)] + ["", "Z", "a", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for parts in (1, 3, 17):
        got = dense_number(df.repartition(parts), "k", "n", partitions=5).collect()
        by_key = {r["k"]: r["n"] for r in got}
        assert sorted(by_key.values()) == list(range(len(keys)))
        assert [k for k, _ in sorted(by_key.items(), key=lambda kv: kv[1])] == sorted(keys, key=lambda s: s.encode())


def test_padded_ids_are_never_cut(spark):
    df = spark.createDataFrame([(0,), (42,), (1234567890,)], "n long")
    assert [r[0] for r in df.select(padded_id("GM", "n")).collect()] == \
        ["GM00000000", "GM00000042", "GM1234567890"]


def test_game_ids_follow_doc_id(spark):
    rows = [("b", "dev"), ("a", "dev"), ("c", "dev")]
    out = assign_game_ids(spark.createDataFrame(rows, "doc_id string, developer string"))
    got = {r["doc_id"]: (r["game_id"], r["publisher_id"]) for r in out.collect()}
    assert got == {"a": ("GM00000000", "PB00000000"), "b": ("GM00000001", "PB00000001"),
                   "c": ("GM00000002", "PB00000002")}


def test_publisher_ids_count_repeats_and_case(spark):
    rows = [("1", "Acme"), ("2", "Acme"), ("3", "acme"), ("4", None), ("5", "Acme ")]
    out = publisher_ids(spark.createDataFrame(rows, "doc_id string, publisher string"))
    got = sorted((r["publisher"], r["publisher_id"], r["games"]) for r in out.collect())
    assert got == [("Acme", "PB00000000", 2), ("Acme ", "PB00000001", 1), ("acme", "PB00000002", 1)]


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    from shelfscope.sources.tables import crawl_items
    items = crawl_items(spark, sf001).select("doc_id", "developer")
    a = {tuple(r) for r in assign_game_ids(items).collect()}
    b = {tuple(r) for r in assign_game_ids(items.repartition(13, F.rand(7))).collect()}
    assert a == b


def test_clean_up_can_keep_one_item_per_link(spark, odd):
    from shelfscope.operators.etl import clean_items
    from shelfscope.sources.tables import crawl_items
    items = crawl_items(spark, odd)
    once = clean_items(items, dedup_on=["link"])
    kept = [r["link"] for r in once.select("link").collect() if r["link"] is not None]
    assert len(kept) == len(set(kept))
    survivors_without_link = clean_items(items).filter("link IS NULL").count()
    assert once.filter("link IS NULL").count() == survivors_without_link
    assert once.count() <= clean_items(items).count()
