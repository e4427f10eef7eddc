"""Segmentation laws: planted groups come back, rows sit with their nearest
center, centers are the means of their rows, and partitioning does not
change the fit."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shelfscope.operators import segmentation as seg
from shelfscope.operators import trends
from shelfscope.plans import segments as plans
from shelfscope.sources import model_store
from shelfscope.sources.tables import warehouse

PLANTED = [(5.0, 0.05), (70.0, 0.05), (30.0, 0.80), (35.0, 0.30)]


def planted_frame(spark):
    rnd = random.Random(7)
    rows = []
    for g, (p, d) in enumerate(PLANTED):
        for i in range(50):
            rows.append((f"G{g}-{i:03d}", g, p + rnd.uniform(-1, 1), d + rnd.uniform(-0.02, 0.02)))
    return spark.createDataFrame(rows, "game_id string, planted int, price_original double, "
                                       "discount_percent double")


def test_planted_groups_are_recovered(spark):
    result = seg.fit_segments(planted_frame(spark), ["price_original", "discount_percent"])
    pairs = {(r["planted"], r["cluster"]) for r in result.assignments.collect()}
    assert len(pairs) == 4
    assert len({c for _, c in pairs}) == 4


def test_fit_does_not_depend_on_partitioning(spark):
    base = planted_frame(spark)
    outs = []
    for parts in (1, 3, 7):
        r = seg.fit_segments(base.repartition(parts, F.rand(parts)), ["price_original", "discount_percent"])
        outs.append(sorted((row["game_id"], row["cluster"]) for row in r.assignments.collect()))
    assert outs[0] == outs[1] == outs[2]


def test_segment_laws_on_tables(spark, sf001):
    stored = plans.segment_catalog(spark, sf001)
    feats = plans.standardized_features(spark, sf001)
    assert stored.count() == feats.count()
    centers = plans.cluster_centers(spark, sf001).collect()
    z = {r["cluster"]: (r["z_price"], r["z_discount"]) for r in centers}
    joined = stored.join(feats.select("game_id", "price_original", "discount_percent", "z_price", "z_discount"),
                         ["game_id", "price_original", "discount_percent"]).dropDuplicates(
        ["game_id", "price_original", "discount_percent", "cluster"]).collect()
    for r in joined:
        dist = {c: (r["z_price"] - p) ** 2 + (r["z_discount"] - d) ** 2 for c, (p, d) in z.items()}
        best = min(dist.values())
        assert dist[r["cluster"]] <= best + 1e-9
    sizes = {r["cluster"]: r["games"] for r in plans.cluster_sizes(spark, sf001).collect()}
    assert sum(sizes.values()) == feats.count()
    # Each center is (within tolerance) the mean of its rows' scaled features.
    means = feats.join(stored.select("game_id", "price_original", "discount_percent", "cluster"),
                       ["game_id", "price_original", "discount_percent"]) \
        .groupBy("cluster").agg(F.avg("z_price").alias("p"), F.avg("z_discount").alias("d")).collect()
    for m in means:
        p, d = z[m["cluster"]]
        assert math.hypot(m["p"] - p, m["d"] - d) < 0.05


def test_centers_in_original_units(spark, sf001):
    feats = plans.cluster_features(spark, sf001)
    stats = feats.agg(F.avg("price_original"), F.stddev_samp("price_original")).first()
    for r in plans.cluster_centers(spark, sf001).collect():
        assert abs(r["price_original"] - (r["z_price"] * stats[1] + stats[0])) < 1e-6


def test_reports_on_one_snapshot_share_one_fit(spark, sf001, monkeypatch, scratch):
    fits = []
    fit = seg.fit_model
    monkeypatch.setattr(seg, "fit_model", lambda *a, **k: fits.append(1) or fit(*a, **k))
    monkeypatch.setattr(model_store, "shared_dir", lambda spark: scratch)
    by_genre, by_trend = plans.trend_by_genre(spark, sf001), plans.games_per_trend(spark, sf001)
    assert len(fits) == 1
    games = by_genre.groupBy("trend_label").agg(F.sum("games").alias("games"))
    assert sorted(map(tuple, games.collect())) == sorted(map(tuple, by_trend.collect()))
    plans.compare_segment_counts(spark, sf001, counts=[2])
    assert len(fits) == 2


def test_price_review_segments_are_the_nearest(spark, sf001):
    columns = ["price_original", "price_discount", "review_score"]
    rows = [tuple(r) for r in plans.price_review_segments(spark, sf001).collect()]
    t = warehouse(spark, sf001)
    assert len(rows) == seg.price_review_features(t["games"], t["game_details"]).count()
    values = np.array([[float(v) for v in r[1:4]] for r in rows])
    deviation = values.std(axis=0, ddof=1)
    z = (values - values.mean(axis=0)) / np.where(deviation == 0, 1, deviation)
    clusters = np.array([r[4] for r in rows])
    centers = np.array([z[clusters == k].mean(axis=0) for k in sorted(set(clusters))])
    distance = ((z[:, None] - centers) ** 2).sum(axis=2)
    own = distance[np.arange(len(z)), np.searchsorted(sorted(set(clusters)), clusters)]
    # Centers may still be a little off the mean of their rows after 20 rounds.
    assert len(columns) == 3 and (own <= distance.min(axis=1) + 0.02).all()


def test_quality_matches_all_pairs(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1.0, 2.0, 9.0, 30.0]), rnd.choice([0.0, 0.5])) for _ in range(60)] + [(500.0, 0.9)]
    points = seg.distinct_points(spark.createDataFrame(rows, "a double, b double"), ["a", "b"])
    model = seg.fit_model(points, 3)
    z = np.array(rows)
    z = (z - z.mean(axis=0)) / z.std(axis=0, ddof=1)
    distance = ((z[:, None] - np.array(model.centers)) ** 2).sum(axis=2)
    own, pairs, values = distance.argmin(axis=1), ((z[:, None] - z) ** 2).sum(axis=2), []
    for i, cluster in enumerate(own):
        mates = (own == cluster) & (np.arange(len(z)) != i)
        if not mates.any():
            values.append(0.0)
            continue
        a, b = pairs[i][mates].mean(), min(pairs[i][own == c].mean() for c in set(own) - {cluster})
        values.append(0.0 if a == b else (b - a) / max(a, b))
    cost, silhouette = seg.segmentation_quality(points, model)
    assert math.isclose(cost, distance.min(axis=1).sum(), rel_tol=1e-9) and math.isclose(silhouette, np.mean(values), rel_tol=1e-9)


def test_few_and_no_points(spark):
    one = spark.createDataFrame([(1.0, 2.0)] * 3 + [(None, 1.0), (float("nan"), 1.0)], "a double, b double")
    result = seg.fit_segments(one, ["a", "b"])
    assert [tuple(r) for r in result.assignments.collect()] == [(1.0, 2.0, 0)] * 3
    assert seg.fit_segments(one.limit(0), ["a", "b"]).assignments.collect() == []


def test_fixed_centers_with_ties_and_constant_feature(spark):
    df = spark.createDataFrame([("a", 10.0, 0.5), ("b", 10.0, 0.5)], "game_id string, price_original double, discount_percent double")
    out = seg.assign_fixed_centers(df, ["price_original", "discount_percent"], [(5.0, 0.05), (70.0, 0.05)])
    # Both features are constant: every z value is 0, both centers tie, the
    # lower index wins.
    assert [r["cluster"] for r in out.collect()] == [0, 0]


def test_trend_labels_and_reports(spark):
    rows = [("g1", "RPG", 0), ("g2", "RPG", 1), ("g3", None, 2), ("g4", "", 3), ("g5", "RPG", 0)]
    df = spark.createDataFrame(rows, "game_id string, game_tag string, cluster int")
    labelled = trends.label_trends(df)
    assert [r["trend_label"] for r in labelled.orderBy("game_id").collect()] == \
        ["Popular & Cheap", "Premium / Hardcore", "Sale Driven", "Other", "Popular & Cheap"]
    by_genre = {(r["game_tag"], r["trend_label"]): (r["games"], r["share_of_tag"])
                for r in trends.trend_by_genre(labelled).collect()}
    assert by_genre[("RPG", "Popular & Cheap")] == (2, 2 / 3)
    assert by_genre[(None, "Sale Driven")] == (1, 1.0)
    games = spark.createDataFrame([("g1", "01/01/2020"), ("g2", "01/01/2021"), ("g5", "01/01/2021"),
                                   ("g3", "bad"), ("g4", "05/05/2021")], "game_id string, release_date string")
    by_year = {(r["release_year"], r["trend_label"]): (r["games"], r["change_from_previous_year"])
               for r in trends.trend_by_year(labelled, games).collect()}
    assert by_year[(2021, "Popular & Cheap")] == (1, 0)
    assert by_year[(2020, "Popular & Cheap")] == (1, None)
    assert by_year[(None, "Sale Driven")] == (1, None)
    companies = spark.createDataFrame([("g1", "P"), ("g2", "P"), ("g5", "P"), ("g3", None)],
                                      "game_id string, publisher string")
    by_pub = {(r["publisher"], r["trend_label"]): (r["games"], r["trend_rank"])
              for r in trends.trend_by_publisher(labelled, companies).collect()}
    assert by_pub[("P", "Popular & Cheap")] == (2, 1)
    assert by_pub[("P", "Premium / Hardcore")] == (1, 2)


def test_renumber_by_centers():
    # (price, discount) centers: 0 cheap, 1 premium, 2 sale, 3 middle.
    centers = [(5.0, 0.05), (70.0, 0.05), (30.0, 0.80), (35.0, 0.30)]
    assert trends.renumber_by_centers(centers) == {1: 1, 2: 2, 0: 0, 3: 3}
    shuffled = [centers[2], centers[0], centers[3], centers[1]]
    assert trends.renumber_by_centers(shuffled) == {3: 1, 0: 2, 1: 0, 2: 3}


def test_labels_after_renumbering(spark):
    df = spark.createDataFrame([("a", 0), ("b", 3)], "game_id string, cluster int")
    out = trends.label_trends(df, renumber={3: 1, 0: 2, 1: 0, 2: 3})
    assert {r["game_id"]: (r["cluster"], r["trend_label"]) for r in out.collect()} == \
        {"a": (2, "Sale Driven"), "b": (1, "Premium / Hardcore")}
