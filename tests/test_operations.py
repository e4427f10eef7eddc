"""Jobs that watch the crawl, the collection and the segments."""

import datetime

import numpy as np
import pytest

from shelfscope.operators import tracking
from shelfscope.plans import segments

PAGES = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
LISTING = "https://store.example.com/search/?filter=topsellers&page=500"
ENTRY = ('<a class="search_result_row" href="{}"><div class="search_name"><span class="title">Game</span></div>'
         '<div class="discount_final_price">9,99€</div></a>')


def at(day):
    return datetime.datetime(2026, 1, day)


def test_repeated_document_does_not_hide_a_price_drop(spark):
    items = spark.createDataFrame(
        [("a", "https://x.example/1", at(1), 10.0), ("b", "https://x.example/1?s=1", at(2), 5.0),
         ("c", "https://x.example/1", at(2), 5.0), ("d", "https://x.example/2", at(1), 10.0)],
        "doc_id string, link string, crawled_at timestamp, final_price_number_discount double")
    assert [tuple(r) for r in tracking.price_drop_alerts(items).collect()] == [
        ("https://x.example/1", "c", at(2), 10.0, 5.0, 0.5)]


def test_segment_counts_are_judged_by_their_centers(spark, sf001):
    rows = segments.compare_segment_counts(spark, sf001, counts=(2, 4)).collect()
    z = np.array(segments.standardized_features(spark, sf001).select("z_price", "z_discount").collect())
    for row in rows:
        distance = ((z[:, None] - np.array(row.centers)[None]) ** 2).sum(axis=2)
        assert np.isclose(row.cost, distance.min(axis=1).sum())
        group = distance.argmin(axis=1)
        pairs = ((z[:, None] - z[None]) ** 2).sum(axis=2)
        sums = np.stack([pairs[:, group == g].sum(axis=1) for g in range(row.k)], axis=1)
        sizes = np.bincount(group, minlength=row.k)
        index = np.arange(len(z))
        own = sums[index, group] / np.maximum(sizes[group] - 1, 1)
        others = sums / sizes
        others[index, group] = np.inf
        other = others.min(axis=1)
        score = np.where(sizes[group] > 1, (other - own) / np.maximum(np.maximum(own, other), 1e-300), 0)
        assert np.isclose(row.silhouette, score.mean())


def test_dashboards_share_one_segmentation(spark, sf001, scratch):
    def publish():
        return {r.table_name: (r.rows, r.games) for r in
                segments.publish_dashboards(spark, sf001, scratch, "dashboards_test").collect()}

    first = publish()
    assert len(first) == 8 and first == publish()
    assert first["games_per_trend"][1] == first["trend_by_genre"][1] == segments.cluster_features(spark, sf001).count()
    per_trend = "SELECT trend_label, sum(games) AS games FROM dashboards_test.{} GROUP BY trend_label"
    assert not spark.sql(per_trend.format("games_per_trend")).exceptAll(spark.sql(per_trend.format("trend_by_genre"))).count()
