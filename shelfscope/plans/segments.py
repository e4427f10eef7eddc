"""Segmentation jobs over the warehouse snapshot: features, the k-means fit,
its stored assignments, trend labels and the trend reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.operators import segmentation as seg_ops, trends as trend_ops, views as view_ops
from shelfscope.session import run_dir
from shelfscope.sources.model_store import stored_model
from shelfscope.sources.sinks import publish_table
from shelfscope.sources.tables import read_table, warehouse

# Fixed segment centers in original units: (original price, discount ratio).
FIXED_CENTERS = [(5.0, 0.05), (70.0, 0.05), (30.0, 0.80), (35.0, 0.30)]

SEGMENT_COLUMNS = ["game_id", "name", "game_tag", "price_original", "price_discount",
                   "discount_percent", "cluster", "review_summary"]


SEGMENT_FEATURES = ("price_original", "discount_percent")


def _features(spark: SparkSession, folder: str) -> DataFrame:
    t = warehouse(spark, folder)
    return seg_ops.cluster_features(t["games"], t["game_details"])


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    """Original price and discount ratio per game, the segmentation input."""
    return _features(spark, folder)


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """The two segmentation features as z-scores (sample deviation)."""
    scaled, _ = seg_ops.standardize(_features(spark, folder),
                                    ["price_original", "discount_percent"],
                                    ["z_price", "z_discount"])
    return scaled.select("game_id", "price_original", "discount_percent", "z_price", "z_discount")


def _fit(spark: SparkSession, feats: DataFrame, columns=SEGMENT_FEATURES, k: int = 4, seed: int = 42) -> seg_ops.Segmentation:
    """Segments of ``feats``. The model is stored, so all jobs on the same
    snapshot share one fit and its segment numbers."""
    points = seg_ops.distinct_points(feats, columns)
    text = stored_model(spark, f"segments-{'-'.join(columns)}-{k}-{seed}-{points.digest}",
                        lambda: seg_ops.fit_model(points, k, seed).to_json())
    points.release()
    model = seg_ops.SegmentModel.from_json(text)
    return seg_ops.Segmentation(model.assign(feats), model)


def segment_catalog(spark: SparkSession, folder: str, target: str | None = None,
                    k: int = 4, seed: int = 42, table: str = "ml_game_clusters") -> DataFrame:
    """Fit four segments on price and discount, replace the ``table`` of
    each game's segment and report centers and sizes."""
    seg = _fit(spark, _features(spark, folder), k=k, seed=seed)
    publish_table(seg.assignments.select(*SEGMENT_COLUMNS), table,
                  target or run_dir(spark, "segments"))
    stored = spark.table(table)
    seg.assignments = stored
    seg_ops.report_segments(seg)
    return stored


def cluster_centers(spark: SparkSession, folder: str, k: int = 4, seed: int = 42) -> DataFrame:
    """The fitted centers in scaled and original units."""
    model = _fit(spark, _features(spark, folder), k=k, seed=seed).model
    sc = model.scaling
    rows = [(i, c[0], c[1],
             float(sc.unscale("price_original", c[0])), float(sc.unscale("discount_percent", c[1])))
            for i, c in enumerate(model.centers)]
    return spark.createDataFrame(
        rows, "cluster int, z_price double, z_discount double, price_original double, "
              "discount_percent double")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Games per segment in segment order, as reported after fitting."""
    stored = segment_catalog(spark, folder)
    return (stored.groupBy("cluster").agg(F.count(F.lit(1)).alias("games"))
            .orderBy("cluster").limit(20))


def assign_nearest_center(spark: SparkSession, folder: str, centers=None) -> DataFrame:
    """Each game's nearest fixed center, both scaled with the data's own
    statistics; no fit."""
    feats = _features(spark, folder)
    out = seg_ops.assign_fixed_centers(feats, ["price_original", "discount_percent"],
                                       centers or FIXED_CENTERS)
    return out.select("game_id", "price_original", "discount_percent", "cluster")


def price_review_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Segments on original price, final price and review score."""
    t = warehouse(spark, folder)
    feats = seg_ops.price_review_features(t["games"], t["game_details"])
    seg = _fit(spark, feats, ("price_original", "price_discount", "review_score"), k, seed)
    return seg.assignments.select("game_id", "price_original", "price_discount", "review_score", "cluster")


def label_trends(spark: SparkSession, folder: str, target: str | None = None,
                 table: str = "game_trends") -> DataFrame:
    """Segment assignments with their business trend label, stored as the
    ``table`` of game trends (replacing an earlier one)."""
    labelled = trend_ops.label_trends(segment_catalog(spark, folder))
    publish_table(labelled, table, target or run_dir(spark, "trends"))
    return spark.table(table)


def _trends(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled segments for the trend reports, all by the snapshot's one
    model. Reports leave the stored assignments alone."""
    return trend_ops.label_trends(_fit(spark, _features(spark, folder)).assignments.select(*SEGMENT_COLUMNS))


def games_per_trend(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: games per trend label."""
    return trend_ops.games_per_trend(_trends(spark, folder))


def trend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Games per genre and trend with the trend's share of the genre."""
    return trend_ops.trend_by_genre(_trends(spark, folder))


def trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Games per release year and trend, with share and yearly change."""
    return trend_ops.trend_by_year(_trends(spark, folder), warehouse(spark, folder)["games"])


def trend_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Games per publisher and trend, with share and rank."""
    return trend_ops.trend_by_publisher(_trends(spark, folder),
                                        warehouse(spark, folder)["game_companies"])


def cluster_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Segment dashboard table, also registered as ``vw_game_clusters_dashboard``."""
    t = warehouse(spark, folder)
    view = view_ops.clustering_view(view_ops.games_full(
        t["games"], t["game_companies"], t["game_details"], t["system_requirements"]))
    clusters = trend_ops.game_clusters(_trends(spark, folder))
    dash = trend_ops.cluster_dashboard(clusters, view)
    dash.createOrReplaceTempView("vw_game_clusters_dashboard")
    return spark.table("vw_game_clusters_dashboard")


def compare_segment_counts(spark: SparkSession, folder: str, counts=range(2, 9), seed: int = 42) -> DataFrame:
    """Centers, cost and silhouette of a fit per number of segments."""
    rows = []
    points = seg_ops.distinct_points(_features(spark, folder), SEGMENT_FEATURES)
    for k in counts:
        model = seg_ops.fit_model(points, k, seed)
        rows.append((k, model.centers, *seg_ops.segmentation_quality(points, model)))
    points.release()
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, cost double, silhouette double")


def segment_migration(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Games that changed segment between the two latest stored days."""
    return trend_ops.segment_migration(read_table(spark, folder, "segment_history"), days)


def publish_dashboards(spark: SparkSession, folder: str, target: str | None = None,
                       database: str = "shelfscope_dashboards") -> DataFrame:
    """Replace every dashboard table, all trend reports from one segmentation;
    one row per table with its rows and the games they count."""
    root = target or run_dir(spark, "dashboards")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_database'")
    t = warehouse(spark, folder)
    trends = _trends(spark, folder)
    full = view_ops.games_full(t["games"], t["game_companies"], t["game_details"],
                               t["system_requirements"]).persist(StorageLevel.MEMORY_AND_DISK)
    view = view_ops.clustering_view(full)
    tables = {
        "games_per_trend": trend_ops.games_per_trend(trends),
        "trend_by_genre": trend_ops.trend_by_genre(trends),
        "trend_by_year": trend_ops.trend_by_year(trends, t["games"]),
        "trend_by_publisher": trend_ops.trend_by_publisher(trends, t["game_companies"]),
        "cluster_dashboard": trend_ops.cluster_dashboard(trend_ops.game_clusters(trends), view),
        "tag_year_dashboard": view_ops.tag_year_dashboard(view),
        "price_vs_popularity": view_ops.price_vs_popularity(view),
        "price_segments": view_ops.price_segments(full),
    }
    rows = []
    for name, table in tables.items():
        publish_table(table, f"{database}.{name}", root)
        games = "games" if "games" in table.columns else "total_games"
        stored = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)), F.coalesce(F.sum(games), F.lit(0))).first()
        rows.append((name, *stored))
    full.unpersist()
    return spark.createDataFrame(rows, "table_name string, rows bigint, games bigint")


# Reference SQL (DuckDB) for the segmentation inputs and the fixed-center scoring.

CLUSTER_FEATURES_SQL = """
WITH j AS (
  SELECT g.game_id, g.name, g.game_tag, d.final_price_number_original AS price_original,
         d.final_price_number_discount AS price_discount, d.review_summary
  FROM wh_games g JOIN wh_game_details d ON d.game_id = g.game_id
  WHERE d.final_price_number_original IS NOT NULL),
r AS (
  SELECT *, CASE WHEN price_discount IS NULL THEN 0.0
                 WHEN price_original = 0 THEN NULL
                 ELSE (price_original - price_discount) / price_original END AS raw
  FROM j)
SELECT game_id, name, game_tag, price_original, price_discount,
       CASE WHEN raw < 0 THEN 0.0 WHEN raw > 1 THEN 1.0 ELSE raw END AS discount_percent,
       review_summary
FROM r WHERE raw IS NOT NULL AND NOT isnan(price_original)
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH f AS ({CLUSTER_FEATURES_SQL}),
s AS (SELECT count(*) AS n, avg(price_original) AS mp, stddev_samp(price_original) AS sp,
             avg(discount_percent) AS md, stddev_samp(discount_percent) AS sd FROM f)
SELECT game_id, price_original, discount_percent,
  CASE WHEN n < 2 OR sp = 0 OR sp IS NULL THEN 0.0 ELSE (price_original - mp) / sp END AS z_price,
  CASE WHEN n < 2 OR sd = 0 OR sd IS NULL THEN 0.0 ELSE (discount_percent - md) / sd END AS z_discount
FROM f, s
"""

NEAREST_FIXED_CENTER_SQL = f"""
WITH z AS (SELECT *, row_number() OVER () AS rid FROM ({STANDARDIZED_FEATURES_SQL}) q),
s AS (SELECT count(*) AS n, avg(price_original) AS mp, stddev_samp(price_original) AS sp,
             avg(discount_percent) AS md, stddev_samp(discount_percent) AS sd
      FROM ({CLUSTER_FEATURES_SQL}) f),
c AS (SELECT i, CASE WHEN n < 2 OR sp = 0 OR sp IS NULL THEN 0.0 ELSE (p - mp) / sp END AS cp,
                CASE WHEN n < 2 OR sd = 0 OR sd IS NULL THEN 0.0 ELSE (d - md) / sd END AS cd
      FROM (VALUES (0, 5.0, 0.05), (1, 70.0, 0.05), (2, 30.0, 0.80), (3, 35.0, 0.30)) v(i, p, d), s),
d AS (SELECT z.rid, z.game_id, z.price_original, z.discount_percent, c.i,
             (z.z_price - c.cp) * (z.z_price - c.cp) + (z.z_discount - c.cd) * (z.z_discount - c.cd) AS dist,
             z.z_price, z.z_discount
      FROM z, c)
SELECT game_id, price_original, discount_percent, CAST(arg_min(i, (dist, i)) AS INTEGER) AS cluster
FROM d GROUP BY rid, game_id, price_original, discount_percent
"""

SEGMENT_MIGRATION_SQL = """
WITH days AS (SELECT DISTINCT segmented_on AS day FROM segment_history ORDER BY day DESC LIMIT 2),
f AS (SELECT game_id, name, min(cluster) FILTER (WHERE segmented_on = (SELECT min(day) FROM days)) AS a,
             min(cluster) FILTER (WHERE segmented_on = (SELECT max(day) FROM days)) AS b
      FROM segment_history WHERE segmented_on IN (SELECT day FROM days) AND (SELECT count(*) FROM days) = 2
      GROUP BY game_id, name
      HAVING count(DISTINCT cluster) FILTER (WHERE segmented_on = (SELECT min(day) FROM days)) = 1
         AND count(DISTINCT cluster) FILTER (WHERE segmented_on = (SELECT max(day) FROM days)) = 1),
n AS (SELECT unnest([0, 1, 2, 3]) AS i),
m AS (SELECT [p.i, q.i, r.i, s.i] AS image FROM n p, n q, n r, n s
      WHERE len(list_distinct([p.i, q.i, r.i, s.i])) = 4),
best AS (SELECT image FROM m, f GROUP BY image ORDER BY count(*) FILTER (WHERE image[a + 1] = b) DESC, image LIMIT 1)
SELECT game_id, name, image[a + 1] AS previous_cluster, b AS cluster,
       ['Popular & Cheap', 'Premium / Hardcore', 'Sale Driven', 'Other'][image[a + 1] + 1] AS previous_trend,
       ['Popular & Cheap', 'Premium / Hardcore', 'Sale Driven', 'Other'][b + 1] AS trend
FROM f, best WHERE image[a + 1] <> b
"""
