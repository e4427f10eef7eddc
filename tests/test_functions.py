"""Cleaning rules on small hand-built rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from shelfscope import functions as fx
from shelfscope.functions.prices import clean_number_text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_parse_price(spark):
    got = one_col(spark, ["19,99€", "1.234,56€", "250.000₫", "$19.99", "Free", "", None, "1,234,567", ",5"],
                  fx.parse_price)
    assert got == [19.99, 1234.56, 250000.0, 1999.0, None, None, None, None, 0.5]


def test_parse_price_options(spark):
    assert one_col(spark, ["$19.99", "Free"], lambda c: fx.parse_price(c, decimal_mark=".", keep_free=True)) \
        == [19.99, 0.0]


def test_clean_number_text(spark):
    assert one_col(spark, ["$1,299.50", "1.2.3", None], clean_number_text) == [1299.5, None, None]


def test_strip_symbols(spark):
    got = one_col(spark, ["Star-Field™: II", "Café", "株式会社", "\tTab", None], fx.strip_symbols)
    assert got == ["StarField II", "Caf", "", "\tTab", None]
    assert one_col(spark, ["Café™"], lambda c: fx.strip_symbols(c, unicode=True)) == ["Café"]


def test_blank_developer(spark):
    got = one_col(spark, [None, "", "   ", "\t", "a"], fx.is_blank)
    assert got == [True, True, True, False, False]


def test_cpu_tier(spark):
    got = one_col(spark, ["Intel Core i7-8700K", "AMD Ryzen 7 2700 or Intel Core i5",
                          "Ryzen 9 3900X / Core i7", "(i9) Ryzen 5, Core i5", None, "", "i9 (unclosed"],
                  fx.cpu_tier)
    assert got == ["Intel Core i5", "Intel Core i7", "Intel Core i9", "Intel Core i5",
                   "Intel Core i5", "Intel Core i5", "Intel Core i9"]
    assert one_col(spark, ["Intel Core i7-8700K"], lambda c: fx.cpu_tier(c, whole_word=True)) \
        == ["Intel Core i7"]


def test_reviews(spark):
    texts = ["7 user reviews", "Mix", None, "mixed", "1 user review", "", "Overwhelmingly Positive",
             "very positive", "Mostly Positive", "Positive", "Overwhelmingly Negative"]
    norm = one_col(spark, texts, fx.normalize_review)
    assert norm == ["Mixed", "Mixed", "Mixed", "mixed", "1 user review", "", "Overwhelmingly Positive",
                    "very positive", "Mostly Positive", "Positive", "Overwhelmingly Negative"]
    assert one_col(spark, norm, fx.review_score) == [2, 2, 2, 2, 1, 1, 5, 4, 3, 1, 1]


def test_release_dates(spark):
    texts = ["5 Mar, 2020", "05 mar, 2020", "Aug 21, 2012", "Coming soon", None, "30 Feb, 2019",
             "5 March, 2020", " 5 Mar, 2020", "5 Mar, 2020\n", "29 Feb, 2020", ""]
    got = one_col(spark, texts, fx.normalize_release_date)
    assert got == ["05/03/2020", "05/03/2020", "01/01/2025", "01/01/2025", "01/01/2025",
                   "01/01/2025", "01/01/2025", "01/01/2025", "01/01/2025", "29/02/2020", "01/01/2025"]
    assert one_col(spark, got[:3], fx.release_year) == [2020, 2020, 2025]
    assert one_col(spark, ["31/02/2020", "bad", None], fx.release_year) == [None, None, None]


def test_extract_quantity(spark):
    texts = ["1.5 GB RAM", "1,5 GB RAM", "512 MB RAM", "DDR4 8 GB RAM", "8GB RAM", "1 TB available space",
             "RAM", None, "  16 GB RAM "]
    assert one_col(spark, texts, fx.extract_quantity) == [1.5, 1.0, 512.0, 4.0, 8.0, 1.0, None, None, 16.0]
    assert one_col(spark, ["512 MB RAM", "1 TB available space"], lambda c: fx.extract_quantity(c, units=True)) \
        == [0.5, 1024.0]


def test_discount_ratio_and_clamp(spark):
    df = spark.createDataFrame([(20.0, 15.0), (20.0, None), (20.0, 30.0), (20.0, 0.0), (0.0, None), (0.0, 5.0)],
                               "o double, f double")
    got = [r[0] for r in df.select(fx.clamp(fx.discount_ratio(F.col("o"), F.col("f")))).collect()]
    assert got == [0.25, 0.0, 0.0, 1.0, 0.0, None]


def test_links(spark):
    links = ["HTTPS://Store.Example.com/app/1/X/?snr=1#reviews", "https://store.example.com/app/1/X/?b=2&a=1",
             "https://store.example.com/app/1/X/?", None, "/app/2/rooted?x=1"]
    assert one_col(spark, links, fx.link_key) == [
        "https://store.example.com/app/1/X/", "https://store.example.com/app/1/X/",
        "https://store.example.com/app/1/X/", None, "/app/2/rooted"]
    assert one_col(spark, links, fx.canonical_link) == [
        "https://store.example.com/app/1/X/?snr=1", "https://store.example.com/app/1/X/?a=1&b=2",
        "https://store.example.com/app/1/X/", None, "/app/2/rooted?x=1"]
    hosts = one_col(spark, ["https://user@Shop.STORE.example.com:443/x", "https://evil-store.example.com/",
                            "/rooted"], fx.url_host)
    assert hosts == ["shop.store.example.com", "evil-store.example.com", None]


def test_keyed_draws_are_repeatable_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    draws = df.select(fx.keyed_uniform(F.col("k"), "minimum_ram_gb", 4, 16, 1).alias("d"),
                      fx.keyed_choice(F.col("k"), "game_tag", ["a", "b", "c"]).alias("t"))
    first = draws.collect()
    again = df.repartition(7).select(fx.keyed_uniform(F.col("k"), "minimum_ram_gb", 4, 16, 1).alias("d"),
                                     fx.keyed_choice(F.col("k"), "game_tag", ["a", "b", "c"]).alias("t"))
    assert sorted(first) == sorted(again.collect())
    values = [r["d"] for r in first]
    assert min(values) >= 4 and max(values) <= 16
    assert all(abs(v * 10 - round(v * 10)) < 1e-9 for v in values)
    assert {r["t"] for r in first} == {"a", "b", "c"}


def test_release_dates_with_extra_formats(spark):
    texts = ["Aug 21, 2012", "5 March, 2020", "5 Mar, 2020", "Coming soon", "Feb 30, 2019"]
    got = one_col(spark, texts, lambda c: fx.normalize_release_date(
        c, formats=["MMM d, yyyy", "d MMMM, yyyy"]))
    assert got == ["21/08/2012", "05/03/2020", "05/03/2020", "01/01/2025", "01/01/2025"]
    assert one_col(spark, ["Coming soon"], lambda c: fx.normalize_release_date(c, default=None)) == [None]
