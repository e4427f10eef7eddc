"""JDBC round trips against an in-memory Derby database inside the test's
own JVM (no server), and document scans of a JSON collection."""

import uuid

from shelfscope.operators.etl import run_etl
from shelfscope.sources import connectors, sinks
from shelfscope.sources.tables import crawl_items

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_warehouse_round_trip_over_jdbc(spark, sf001):
    url = f"jdbc:derby:memory:wh{uuid.uuid4().hex[:8]};create=true"
    games = run_etl(crawl_items(spark, sf001))["games"]
    connectors.sink_jdbc(games, url, "GAMES", DERBY, column_types="game_id VARCHAR(32)")
    connectors.sink_jdbc(games, url, "GAMES", DERBY, column_types="game_id VARCHAR(32)")
    back = connectors.scan_jdbc(spark, url, "GAMES", dict(DERBY, pushDownPredicate="false"),
                                predicates=connectors.game_id_predicates("\"game_id\"", 4))
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, games.collect()), key=str)


def test_game_id_predicates_cover_every_id():
    preds = connectors.game_id_predicates(splits=4)
    assert preds[0] == "game_id < 'GM25000000'" and preds[-1] == "game_id >= 'GM75000000'"
    assert len(preds) == 4


def test_scan_documents(spark, sf001, scratch):
    items = crawl_items(spark, sf001).select("doc_id", *sinks.ITEM_FIELDS).limit(50)
    coll = sinks.DocumentCollection(f"{scratch}/docs")
    sinks.sink_documents(items, coll)
    docs = connectors.documents_as_items(connectors.scan_documents(spark, f"{scratch}/docs"))
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(map(tuple, items.collect()), key=str)
