"""Games followed over their crawls: price drops, sales per genre and day, and
the games that unlinked documents belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.functions import link_key, utc_day


def price_drop_alerts(items: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Games whose final price fell by more than ``threshold`` (a share of the
    previous price) between their two latest crawls.

    Documents of one crawl time count as one crawl, the one with the largest
    doc_id, so an item inserted twice does not hide a drop. A crawl without a
    price gives no alert, and no older price takes its place.
    """
    crawls = (items.where("link IS NOT NULL").groupBy(link_key(F.col("link")).alias("link"), "crawled_at")
              .agg(F.max(F.struct("doc_id", F.col("final_price_number_discount").alias("price"))).alias("w"))
              .select("link", "crawled_at", "w.doc_id", "w.price"))
    # Spark keeps the two latest per map task before it shuffles by link.
    age = F.row_number().over(Window.partitionBy("link").orderBy(F.col("crawled_at").desc()))
    pairs = crawls.withColumn("age", age).where("age <= 2").groupBy("link").agg(
        F.max_by("doc_id", "crawled_at").alias("doc_id"), F.max("crawled_at").alias("crawled_at"),
        F.max(F.when(F.col("age") == 2, F.col("price"))).alias("previous_price"),
        F.max(F.when(F.col("age") == 1, F.col("price"))).alias("latest_price"))
    share = (F.col("previous_price") - F.col("latest_price")) / F.col("previous_price")
    return pairs.where("previous_price > 0").withColumn("drop_share", share).where(F.col("drop_share") > threshold)


def daily_genre_discounts(items: DataFrame) -> DataFrame:
    """Games and games on sale per day and genre, each game counted by its
    latest crawl known at the end of the day.

    A game enters its genre's count on the day of a crawl and leaves it on the
    day of its next one. Only these changes are summed, so games are not
    repeated for every day.
    """
    rows = items.where("link IS NOT NULL")
    last_day = rows.agg(F.max(utc_day(F.col("crawled_at")))).first()[0]
    on_sale = F.coalesce(F.col("final_price_number_discount") < F.col("final_price_number_original"), F.lit(False))
    state = F.struct(F.trim("game_tag").alias("game_tag"), on_sale.cast("long").alias("on_sale"))
    states = (rows.groupBy(link_key(F.col("link")).alias("link"), utc_day(F.col("crawled_at")).alias("day"))
              .agg(F.max_by(state, F.struct("crawled_at", "doc_id")).alias("s"))
              .withColumn("until", F.lead("day").over(Window.partitionBy("link").orderBy("day"))))
    changes = (states.select("s.*", F.explode(F.array(
                   F.struct(F.col("day"), F.lit(1).alias("sign")),
                   F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))).alias("c"))
               .where("c.day IS NOT NULL").groupBy("game_tag", "c.day")
               .agg(F.sum("c.sign").alias("games"), F.sum(F.col("c.sign") * F.col("on_sale")).alias("on_sale")))
    by_day = Window.partitionBy("game_tag").orderBy("day")
    spans = changes.select(
        "game_tag", F.sum("games").over(by_day).alias("games"), F.sum("on_sale").over(by_day).alias("on_sale"), "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date")).alias("last"))
    return (spans.where("games > 0")
            .select(F.explode(F.sequence("day", "last")).alias("day"), "game_tag", "games", "on_sale")
            .withColumn("share_on_sale", F.col("on_sale") / F.col("games")))


def attribute_unlinked_items(items: DataFrame) -> DataFrame:
    """The game of every document stored without a link: the one whose linked
    documents have the same name (outer spaces aside) and description.

    ``candidates`` counts such games; ``link`` is NULL unless there is exactly
    one. Documents without a name or description match nothing.
    """
    name = F.trim("name")
    # Digests are compared, so descriptions stay out of the shuffle.
    text = F.when((name != "") & (F.col("description") != ""),
                  F.sha2(F.to_json(F.struct(name.alias("name"), "description")), 256))
    games = (items.where("link IS NOT NULL").select(text.alias("text"), link_key(F.col("link")).alias("link"))
             .where("text IS NOT NULL").distinct()
             .groupBy("text").agg(F.count(F.lit(1)).alias("candidates"), F.min("link").alias("link")))
    # Documents that match nothing keep apart instead of meeting in one task.
    unlinked = items.where("link IS NULL").select("doc_id", F.coalesce(text, "doc_id").alias("text"))
    return unlinked.join(games, "text", "left").select(
        "doc_id", F.when(F.col("candidates") == 1, F.col("link")).alias("link"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
