"""Reports without an exact SQL statement: approximate answers within their
error bounds, and groupings checked by brute force."""

import math
from collections import defaultdict

import duckdb

from shelfscope.operators import dedup
from shelfscope.plans import collection
from shelfscope.schemas import ITEM_FIELDS


def link_key(link):
    if link is None:
        return None
    base = link.split("#", 1)[0].split("?", 1)[0]
    if "://" in base:
        scheme, rest = base.split("://", 1)
        host, slash, path = rest.partition("/")
        return f"{scheme.lower()}://{host.lower()}{slash}{path}"
    return base


def test_approx_distinct_within_bound(spark, sf001):
    rows = duckdb.connect().execute(f"SELECT publisher, link FROM '{sf001}/crawl_items.parquet'").fetchall()
    exact, docs = defaultdict(set), defaultdict(int)
    for pub, link in rows:
        docs[pub] += 1
        if link is not None:
            exact[pub].add(link_key(link))
    got = collection.approx_distinct_games_per_publisher(spark, sf001).collect()
    assert len(got) == len(docs)
    for r in got:
        n = len(exact[r["publisher"]])
        assert r["documents"] == docs[r["publisher"]]
        assert abs(r["approx_games"] - n) <= 0.05 * n + 2


def test_dedup_groups_by_brute_force(spark, odd):
    items = spark.read.parquet(f"{odd}/crawl_items.parquet")
    rows = items.collect()
    groups = defaultdict(list)
    for r in rows:
        key = ("link", link_key(r["link"])) if r["link"] is not None else \
            ("content", tuple(r[f] for f in ITEM_FIELDS))
        groups[key].append(r)
    want = {}
    for members in groups.values():
        best = max(members, key=lambda r: (r["crawled_at"], r["doc_id"]))
        want[best["doc_id"]] = (len(members), min(m["crawled_at"] for m in members))
    got = {r["doc_id"]: (r["copies"], r["first_crawled_at"]) for r in dedup.dedup_items(items).collect()}
    assert got == want
