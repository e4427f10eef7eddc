"""Overview reports on the item collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.functions import (
    is_unicode_blank, link_key, normalize_review, review_score,
)
from shelfscope.schemas import ITEM_FIELDS, PRICE_FIELDS


def approx_distinct_games_per_publisher(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per publisher (NULL is a group): exact documents and a HyperLogLog
    estimate of distinct link keys. The sketches merge map-side, so the cost
    stays flat however many rows a publisher holds."""
    return items.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct(link_key(F.col("link")), rsd).alias("approx_games"))


def top_publishers(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` publishers with most documents (ties by name), with their
    distinct link keys."""
    per = (items.filter(F.col("publisher").isNotNull())
           .groupBy("publisher").agg(
               F.count(F.lit(1)).alias("documents"),
               F.countDistinct(link_key(F.col("link"))).alias("distinct_links")))
    top = per.orderBy(F.col("documents").desc(), F.col("publisher").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("documents").desc(), F.col("publisher").asc()))
    return top.select(rank.cast("int").alias("rank"), "publisher", "documents", "distinct_links")


def field_change_history(items: DataFrame, field: str, previous: str, new: str) -> DataFrame:
    """Every change of ``field`` between consecutive crawls of a game's link
    key (ordered by crawl time, ties by doc_id); NULL against a value is a
    change, NULL against NULL is not.

    Consecutive rows are compared within (link, crawl hour) windows, so a
    link crawled very often is spread over its hours; the first crawl of an
    hour is compared with the last crawl of the link's previous crawl hour,
    taken from a per-hour summary (one row per link and hour, so a link's
    summary rows are bounded by the hours its crawls span).
    """
    hour = F.floor(F.unix_micros(F.col("crawled_at")) / F.lit(3_600_000_000))
    rows = items.filter(F.col("link").isNotNull()).select(
        link_key(F.col("link")).alias("link"), "doc_id", "crawled_at",
        hour.alias("_slot"), F.col(field).alias(new))
    in_slot = Window.partitionBy("link", "_slot").orderBy("crawled_at", "doc_id")
    staged = rows.select("*", F.lag(new).over(in_slot).alias("_prev_in_slot"),
                         F.row_number().over(in_slot).alias("_i"))
    last_of_slot = rows.groupBy("link", "_slot").agg(
        F.max_by(F.struct(F.col(new).alias("v")), F.struct("crawled_at", "doc_id")).alias("_last"))
    by_slot = Window.partitionBy("link").orderBy("_slot")
    carried = last_of_slot.select(
        "link", "_slot", F.lag(F.col("_last.v")).over(by_slot).alias("_carried"),
        F.lag("_slot").over(by_slot).isNotNull().alias("_has_prev_slot"))
    joined = staged.join(carried, ["link", "_slot"])
    prev = F.when(F.col("_i") > 1, F.col("_prev_in_slot")).otherwise(F.col("_carried"))
    has_previous = (F.col("_i") > 1) | F.col("_has_prev_slot")
    return joined.select("link", "doc_id", "crawled_at", prev.alias(previous), new,
                         has_previous.alias("_has")) \
        .filter(F.col("_has") & ~F.col(previous).eqNullSafe(F.col(new))) \
        .select("link", "doc_id", "crawled_at", previous, new)


def price_change_history(items: DataFrame) -> DataFrame:
    """Every change of a game's listed final price between consecutive crawls."""
    return field_change_history(items, "final_price_number_discount", "previous_price", "new_price")


def review_change_history(items: DataFrame) -> DataFrame:
    """Every change of a game's review summary between consecutive crawls,
    with the 1-5 score before and after (a popularity trend per game)."""
    changes = field_change_history(items, "review_summary", "previous_review", "new_review")
    return changes.withColumns({
        "previous_score": review_score(normalize_review(F.col("previous_review"))),
        "new_score": review_score(normalize_review(F.col("new_review"))),
    })


def field_quality_profile(items: DataFrame, fields=None) -> DataFrame:
    """Per item field: rows, NULLs, blank texts (Unicode white space) and
    distinct non-NULL values.

    The fields are unpivoted into (field, value) rows and counted per
    distinct value first, so each value's duplicates collapse map-side; the
    second aggregation sees one row per distinct value.
    """
    fields = fields or (ITEM_FIELDS + ["link"])
    numeric = set(PRICE_FIELDS)
    # Values are compared through a SHA-256 of their text so that long
    # descriptions do not travel through the shuffle; a double's shortest
    # text form is unique per value (-0.0 is folded into 0.0 first).
    def value(f):
        c = F.col(f)
        if f in numeric:
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return F.sha2(c.cast("string"), 256)

    structs = [F.struct(F.lit(f).alias("field"),
                        value(f).alias("value"),
                        (F.lit(False) if f in numeric else F.coalesce(is_unicode_blank(F.col(f)), F.lit(False))).alias("blank"))
               for f in fields]
    long = items.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    per_value = long.groupBy("field", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    # Every field has a row, also when there are no items.
    names = items.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, fields))).alias("field"))
    counted = per_value.groupBy("field").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    return names.join(counted, "field", "left").select(
        "field", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("total", "nulls", "blanks", "distinct_values")))
