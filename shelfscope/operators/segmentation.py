"""Catalog segmentation: price and discount features, z-scores and k-means.

Prices repeat, so a catalog holds far fewer different points than games. The
fit therefore works on the distinct points, each weighted by its games; only
counting them and scoring the games passes over all rows. Points are laid out
by their values alone, so k-means|| starts alike whatever the partitioning of
the input, and the fit is repeatable for a seed.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from shelfscope.functions import clamp, discount_ratio, review_score

log = logging.getLogger(__name__)

CLUSTER_FEATURE_COLUMNS = ["game_id", "name", "game_tag", "price_original",
                           "price_discount", "discount_percent", "review_summary"]


def cluster_features(games: DataFrame, details: DataFrame) -> DataFrame:
    """Original price and clamped discount ratio per game.

    Rows without an original price, or whose ratio is undefined (original
    price 0), are dropped, as are NaN prices."""
    joined = games.select("game_id", "name", "game_tag").join(
        details.select("game_id", F.col("final_price_number_original").alias("price_original"),
                       F.col("final_price_number_discount").alias("price_discount"),
                       "review_summary"), "game_id")
    ratio = clamp(discount_ratio(F.col("price_original"), F.col("price_discount")))
    return (joined.filter(F.col("price_original").isNotNull())
            .withColumn("discount_percent", ratio)
            .filter(F.col("discount_percent").isNotNull() & ~F.isnan("price_original"))
            .select(*CLUSTER_FEATURE_COLUMNS))


@dataclass
class Scaling:
    """Mean and sample standard deviation of each feature, and the row count."""
    count: int
    means: dict
    stddevs: dict

    def z(self, column: str, value=None):
        """z-score expression (0 when the deviation is 0 or undefined)."""
        c = F.col(column) if value is None else value
        s = self.stddevs.get(column)
        if not s or s == 0.0 or self.count < 2 or s != s:
            return F.lit(0.0)
        return (c - F.lit(self.means[column])) / F.lit(s)

    def unscale(self, column: str, z: float) -> float:
        s = self.stddevs.get(column)
        if not s or s != s or self.count < 2:
            return self.means.get(column)
        return z * s + self.means[column]


def fit_scaling(df: DataFrame, columns, weight: str | None = None) -> Scaling:
    """The row count, means and sample deviations; the result is a single row
    whatever the input size. With ``weight`` each row stands for that many."""
    if weight:
        w = F.col(weight)
        count, *means = df.agg(F.sum(w), *(F.sum(F.col(c) * w) / F.sum(w) for c in columns)).first()
        squares = df.agg(*(F.sum((F.col(c) - F.lit(m)) ** 2 * w) for c, m in zip(columns, means))).first()
        return Scaling(count or 0, dict(zip(columns, means)), {
            c: math.sqrt(v / (count - 1)) if count and count > 1 else None for c, v in zip(columns, squares)})
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Scaling(row["_n"], {c: row[f"m_{c}"] for c in columns},
                   {c: row[f"s_{c}"] for c in columns})


def standardize(df: DataFrame, columns, out_columns, scaling: Scaling | None = None):
    """(frame with z columns, scaling used)."""
    scaling = scaling or fit_scaling(df, columns)
    return df.withColumns({o: scaling.z(c) for c, o in zip(columns, out_columns)}), scaling


#: Distinct points that one task of a fit works on.
POINTS_PER_TASK = 500_000


@dataclass
class Points:
    """The distinct points of a frame and how many ``rows`` each has, cached;
    their number, and a digest that equal inputs have in common."""
    frame: DataFrame
    columns: list
    count: int
    digest: str

    def release(self) -> None:
        self.frame.unpersist()


def distinct_points(df: DataFrame, columns) -> Points:
    """Count the rows of every distinct point; rows with a NULL or NaN in
    ``columns`` are left out."""
    columns = list(columns)
    counted = df.where(_complete(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    hashes = F.xxhash64(*columns, "rows").cast("decimal(20,0)")
    count, total, mixed = counted.agg(F.count(F.lit(1)), F.sum(hashes), F.sum(F.pmod(hashes * 31, F.lit(1_000_003)))).first()
    tasks = max(1, -(-count // POINTS_PER_TASK))
    frame = counted.repartition(tasks, *columns).sortWithinPartitions(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    frame.count()
    counted.unpersist()
    return Points(frame, columns, count, f"{count}-{total}-{mixed}")


def _complete(columns):
    """No column is NULL or NaN."""
    return reduce(and_, (F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in columns))


@dataclass
class SegmentModel:
    """Fitted centers as z-scores, and the scaling that leads there."""
    features: list
    centers: list
    scaling: Scaling

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        """``df`` with ``out``: the nearest center (ties to the lower index).
        Rows with a NULL or NaN feature are left out."""
        nearest = nearest_center([self.scaling.z(c) for c in self.features], self.centers) if self.centers \
            else F.lit(None).cast("int")
        return df.where(_complete(self.features)).withColumn(out, nearest)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> SegmentModel:
        fields = json.loads(text)
        return cls(**{**fields, "scaling": Scaling(**fields["scaling"])})


def fit_model(points: Points, k: int = 4, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> SegmentModel:
    """Fit Euclidean k-means (k-means|| start) to the z-scored points. Up to
    ``k`` distinct points are centers themselves; no points give no centers."""
    columns = points.columns
    scaling = fit_scaling(points.frame, columns, "rows")
    z_cols = [f"_z_{c}" for c in columns]
    scaled, _ = standardize(points.frame, columns, z_cols, scaling)
    if points.count <= k:
        return SegmentModel(columns, [list(row) for row in scaled.orderBy(*columns).select(*z_cols).collect()], scaling)
    # k-means passes over the training frame once per iteration.
    training = VectorAssembler(inputCols=z_cols, outputCol="_features").transform(scaled) \
        .select("_features", F.col("rows").cast("double").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features", weightCol="rows",
                   initMode="k-means||", initSteps=2).fit(training)
    training.unpersist()
    return SegmentModel(columns, [list(map(float, c)) for c in model.clusterCenters()], scaling)


@dataclass
class Segmentation:
    assignments: DataFrame
    model: SegmentModel


def fit_segments(df: DataFrame, columns, k: int = 4, seed: int = 42, **options) -> Segmentation:
    """Fit ``k`` segments on the z-scored ``columns`` and add each row's
    ``cluster``. Cluster numbers are arbitrary; labels by number are a business
    convention on top."""
    points = distinct_points(df, columns)
    model = fit_model(points, k, seed, **options)
    points.release()
    return Segmentation(model.assign(df), model)


def segmentation_quality(points: Points, model: SegmentModel) -> tuple[float, float | None]:
    """Sum of squared distances to the nearest centers, and mean silhouette
    over all rows (squared Euclidean; None when only one segment has rows).

    The mean squared distance from a point to the rows of a segment follows
    from the segment's mean and mean squared length, so no pairs are formed.
    """
    z_cols = [model.scaling.z(c) for c in points.columns]
    length = sum(z * z for z in z_cols)
    rows = model.assign(points.frame)
    weight = F.col("rows")
    segments = rows.groupBy("cluster").agg(
        F.sum(weight).alias("n"), (F.sum(length * weight) / F.sum(weight)).alias("length"),
        *((F.sum(z * weight) / F.sum(weight)).alias(f"m{k}") for k, z in enumerate(z_cols))).collect()

    def mean_distance(segment):
        across = sum(z * F.lit(segment[f"m{k}"]) for k, z in enumerate(z_cols))
        return F.greatest(length - 2 * across + F.lit(segment["length"]), F.lit(0.0))

    cost = F.lit(None).cast("double")
    silhouette = F.lit(0.0)
    for number, center in enumerate(model.centers):
        distance = sum((z - v) * (z - v) for z, v in zip(z_cols, center))
        cost = F.when(F.col("cluster") == number, distance).otherwise(cost)
    for own in segments if len(segments) > 1 else []:
        others = [mean_distance(s) for s in segments if s["cluster"] != own["cluster"]]
        outside = F.least(*others) if len(others) > 1 else others[0]
        inside = mean_distance(own) * F.lit(own["n"] / max(own["n"] - 1, 1))
        value = F.when((F.lit(own["n"]) == 1) | (inside == outside), 0.0) \
            .otherwise((outside - inside) / F.greatest(inside, outside))
        silhouette = F.when(F.col("cluster") == own["cluster"], value).otherwise(silhouette)
    total, mean = rows.agg(F.sum(cost * weight), F.sum(silhouette * weight) / F.sum(weight)).first()
    return total or 0.0, mean if len(segments) > 1 else None


def report_segments(seg: Segmentation) -> None:
    """Log the fitted centers and cluster sizes, as the job reports them."""
    for i, c in enumerate(seg.model.centers):
        log.info("segment %d center (scaled) %s", i, c)
    sizes = seg.assignments.groupBy("cluster").count().orderBy("cluster").limit(20).collect()
    for r in sizes:
        log.info("segment %s holds %s games", r["cluster"], r["count"])


def nearest_center(columns_z, centers) -> "F.Column":
    """Index of the center nearest to the point (squared Euclidean distance,
    ties to the lowest index), as a native expression."""
    best = None
    for i, center in enumerate(centers):
        d = None
        for col, v in zip(columns_z, center):
            term = (col - F.lit(float(v))) * (col - F.lit(float(v)))
            d = term if d is None else d + term
        s = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = s if best is None else F.least(best, s)
    return best["i"].cast("int")


def assign_fixed_centers(df: DataFrame, columns, centers, scaling: Scaling | None = None,
                         out: str = "cluster") -> DataFrame:
    """Score rows against centers given in original units, scaling both with
    the data's own mean and sample deviation; no fit."""
    scaling = scaling or fit_scaling(df, columns)
    z_cols = [scaling.z(c) for c in columns]
    scaled_centers = []
    for center in centers:
        scaled = []
        for c, v in zip(columns, center):
            s = scaling.stddevs.get(c)
            ok = s and s == s and s != 0.0 and scaling.count >= 2
            scaled.append((v - scaling.means[c]) / s if ok else 0.0)
        scaled_centers.append(scaled)
    return df.withColumn(out, nearest_center(z_cols, scaled_centers))


def price_review_features(games: DataFrame, details: DataFrame) -> DataFrame:
    """Original price, final price and review score per game; rows with a
    NULL price are dropped."""
    return (games.select("game_id").join(details, "game_id")
            .select("game_id", F.col("final_price_number_original").alias("price_original"),
                    F.col("final_price_number_discount").alias("price_discount"),
                    review_score(F.col("review_summary")).alias("review_score"))
            .filter(F.col("price_original").isNotNull() & F.col("price_discount").isNotNull()))
