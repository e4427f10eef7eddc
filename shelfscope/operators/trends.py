"""Business trend labels on top of the segments, and the trend reports."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.functions import release_year, rounded_mean

# Trend label of each segment number; any other segment is "Other".
TREND_LABELS = {0: "Popular & Cheap", 1: "Premium / Hardcore", 2: "Sale Driven"}
OTHER_LABEL = "Other"


def renumber_by_centers(centers) -> dict:
    """Segment renumbering that makes the labels describe their segments.

    ``centers`` are (price, discount) points, one per segment number. The
    segment with the highest price becomes 1 (premium); of the rest, the
    one with the highest discount becomes 2 (sale driven); of the rest, the
    one with the lowest price becomes 0 (popular and cheap); any others keep
    the remaining numbers in their original order. Returns {old: new}.
    """
    left = list(range(len(centers)))
    mapping = {}
    if not left:
        return mapping
    premium = max(left, key=lambda i: (centers[i][0], -i))
    mapping[premium] = 1
    left.remove(premium)
    if left:
        sale = max(left, key=lambda i: (centers[i][1], -i))
        mapping[sale] = 2
        left.remove(sale)
    if left:
        cheap = min(left, key=lambda i: (centers[i][0], i))
        mapping[cheap] = 0
        left.remove(cheap)
    free = [n for n in range(len(centers)) if n not in mapping.values()]
    for old, new in zip(sorted(left), free):
        mapping[old] = new
    return mapping


def label_trends(segments: DataFrame, labels=None, cluster: str = "cluster",
                 renumber: dict | None = None) -> DataFrame:
    """Add ``trend_label``, a function of the segment number alone.

    By default the label follows the segment number as the business has
    always mapped it, whatever the segment holds. Pass ``renumber`` (see
    ``renumber_by_centers``) to renumber segments by their centers first.
    """
    labels = labels or TREND_LABELS
    if renumber:
        remap = F.create_map(*[x for k, v in renumber.items() for x in (F.lit(k), F.lit(v))])
        segments = segments.withColumn(cluster, F.coalesce(F.try_element_at(remap, F.col(cluster)),
                                                           F.col(cluster)).cast("int"))
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return segments.withColumn(
        "trend_label", F.coalesce(F.try_element_at(mapping, F.col(cluster)), F.lit(OTHER_LABEL)))


def segment_migration(history: DataFrame, days=None, segments: int = 4) -> DataFrame:
    """Games whose segment differs between two stored days, by default the two
    latest.

    Every day's fit numbers its segments afresh. The earlier numbers are first
    translated by the one-to-one mapping under which most games keep their
    segment; of equally good ones, the first in order counts. A game is a
    (game_id, name) pair; one with several segments on a day is left out. With
    fewer than two days there are no rows.
    """
    if days is None:
        days = [r[0] for r in history.select("segmented_on").distinct()
                .orderBy(F.col("segmented_on").desc()).limit(2).collect()]
    earlier, later = (min(days), max(days)) if len(days) == 2 else (None, None)

    def only(day):
        cluster = F.when(F.col("segmented_on") == F.lit(day).cast("date"), F.col("cluster"))
        return F.when(F.min(cluster) == F.max(cluster), F.min(cluster))

    followed = (history.groupBy("game_id", "name").agg(only(earlier).alias("previous_cluster"), only(later).alias("cluster"))
                .where("previous_cluster IS NOT NULL AND cluster IS NOT NULL"))
    kept = {(r[0], r[1]): r[2] for r in followed.groupBy("previous_cluster", "cluster").count().collect()}
    best = max(permutations(range(segments)), key=lambda p: sum(kept.get(pair, 0) for pair in enumerate(p)))
    before = label_trends(followed, cluster="previous_cluster", renumber=dict(enumerate(best))) \
        .withColumnRenamed("trend_label", "previous_trend")
    return (label_trends(before.where("previous_cluster <> cluster")).withColumnRenamed("trend_label", "trend")
            .select("game_id", "name", "previous_cluster", "cluster", "previous_trend", "trend"))


def games_per_trend(trends: DataFrame) -> DataFrame:
    return trends.groupBy("trend_label").agg(F.count(F.lit(1)).alias("games"))


def trend_by_genre(trends: DataFrame) -> DataFrame:
    """Games per genre and trend with the trend's share of the genre."""
    per = trends.groupBy("game_tag", "trend_label").agg(F.count(F.lit(1)).alias("games"))
    return per.withColumn("share_of_tag",
                          F.col("games") / F.sum("games").over(Window.partitionBy("game_tag")))


def trend_by_year(trends: DataFrame, games: DataFrame) -> DataFrame:
    """Games per release year and trend, share of the year, and the change
    from the same trend's count in the year before."""
    joined = trends.select("game_id", "trend_label").join(
        games.select("game_id", release_year(F.col("release_date")).alias("release_year")), "game_id")
    per = joined.groupBy("release_year", "trend_label").agg(F.count(F.lit(1)).alias("games"))
    share = F.col("games") / F.sum("games").over(Window.partitionBy("release_year"))
    previous = F.sum("games").over(
        Window.partitionBy("trend_label").orderBy("release_year").rangeBetween(-1, -1))
    return per.select(
        "release_year", "trend_label", "games", share.alias("share_of_year"),
        F.when(F.col("release_year").isNotNull(), F.col("games") - previous)
        .cast("long").alias("change_from_previous_year"))


def trend_by_publisher(trends: DataFrame, companies: DataFrame) -> DataFrame:
    """Games per publisher and trend, share and dense rank within the publisher."""
    joined = trends.select("game_id", "trend_label").join(
        companies.select("game_id", "publisher"), "game_id")
    per = joined.groupBy("publisher", "trend_label").agg(F.count(F.lit(1)).alias("games"))
    by_pub = Window.partitionBy("publisher")
    return per.select(
        "publisher", "trend_label", "games",
        (F.col("games") / F.sum("games").over(by_pub)).alias("share_of_publisher"),
        F.dense_rank().over(by_pub.orderBy(F.col("games").desc())).cast("int").alias("trend_rank"))


def game_clusters(trends: DataFrame) -> DataFrame:
    """Segment assignments as the dashboards name them."""
    return trends.select("game_id", F.col("cluster").alias("cluster_id"),
                         F.col("trend_label").alias("cluster_label"))


def cluster_dashboard(clusters: DataFrame, view: DataFrame) -> DataFrame:
    """Per segment, label, genre and year: games and rounded means."""
    joined = clusters.join(view, "game_id")
    return joined.groupBy("cluster_id", "cluster_label", "game_tag", "release_year").agg(
        F.count(F.lit(1)).alias("total_games"),
        rounded_mean(F.col("price"), 2).alias("avg_price"),
        rounded_mean(F.col("review_score"), 2).alias("avg_review_score"),
        rounded_mean(F.col("minimum_ram_gb"), 1).alias("avg_ram"),
        rounded_mean(F.col("minimum_rom_gb"), 1).alias("avg_storage"),
    )
