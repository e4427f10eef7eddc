"""Connected components of a graph given as edges, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.common import stored


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """(node, other, low): every pair with the smallest of the node and all
    its others."""
    low = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return pairs.join(low, "node")


def _two_each(rows: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """(node, other) from two pairs of columns of every row, in one pass: a
    union would double all that Spark has to plan for ``rows``."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
                                          for a, b in (first, second)))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of
    ``edges`` (a, b), which may hold either direction, repeats and loops.

    Alternates the large-star and small-star steps until every node hangs
    directly on its smallest one; the number of rounds grows with the
    logarithm of the graph. Each round is written to the shared folder.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    mark = None
    while True:
        both = _two_each(links, ("node", "other"), ("other", "node"))
        large = (_toward_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        small = _toward_smallest(large)
        links = stored(_two_each(small, ("other", "low"), ("node", "low")).where("node <> other").distinct(), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
