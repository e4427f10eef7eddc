"""Fixity audit of web archive replicas with Merkle trees.

Two copies of an archive are compared without sending records between them.
Records are hashed where they lie; the hashes of ordered offset ranges, of
whole files and of shelves of files are built on top of each other up to one
root. When the roots agree, so do the replicas. Otherwise only branches whose
hashes differ are followed down, to the records that are damaged or missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.common import stored

#: Bytes of the two sizes of offset range below a file.
LARGE_RANGE = 1 << 26
SMALL_RANGE = 1 << 20

#: What identifies a node of each level, from the root down.
LEVELS = [
    [],
    ["shelf"],
    ["shelf", "box"],
    ["shelf", "box", "file"],
    ["shelf", "box", "file", "large"],
    ["shelf", "box", "file", "large", "small"],
    ["shelf", "box", "file", "large", "small", "offset"],
]


def record_hashes(records: DataFrame) -> DataFrame:
    """The lowest level of the tree from ``records`` (file, offset, record).

    A NULL record counts as an empty one; rows without file or offset cannot
    be located and are left out; of rows that repeat a place, all enter its
    hash. Files are spread over 256 shelves of 256 boxes by name.
    """
    name = F.sha2(F.col("file").cast("string"), 256)
    return (records.where("file IS NOT NULL AND offset IS NOT NULL")
            .select(F.substring(name, 1, 2).alias("shelf"), F.substring(name, 3, 2).alias("box"), "file",
                    F.floor(F.col("offset") / LARGE_RANGE).alias("large"),
                    F.floor(F.col("offset") / SMALL_RANGE).alias("small"), F.col("offset").cast("long").alias("offset"),
                    F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary")), 256).alias("hash"))
            .groupBy(LEVELS[-1]).agg(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ""), 256).alias("hash")))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree of ``records``, one table of (node columns, hash) per level
    from the root down. A node hashes its children's places and hashes in
    order; it has as many children as its range or shelf can hold."""
    levels = [stored(record_hashes(records), "record_hashes")]
    for keys, below in zip(LEVELS[-2::-1], LEVELS[::-1]):
        child = F.struct(F.col(below[-1]), F.col("hash"))
        children = F.transform(F.sort_array(F.collect_list(child)),
                               lambda c: F.concat_ws(" ", c[below[-1]].cast("string"), c["hash"]))
        level = levels[0].groupBy(*keys).agg(F.sha2(F.array_join(children, "\n"), 256).alias("hash"))
        levels.insert(0, stored(level, "range_hashes"))
    return levels


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """(file, offset, status) of every record that differs between replicas.

    Both have file, offset and record. ``status`` is ``damaged`` where the
    records at a place differ, ``missing`` where only the first replica has
    one and ``added`` where only the second has. Equal replicas, empty ones
    too, give no rows.
    """
    differing = None
    for keys, left, right in zip(LEVELS, merkle_levels(one), merkle_levels(other)):
        if differing is not None and parent:
            left, right = (side.join(differing.select(parent), parent, "left_semi") for side in (left, right))
        a, b = left.alias("a"), right.alias("b")
        same_place = reduce(lambda x, y: x & y, (F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys), F.lit(True))
        if keys:
            pairs = a.join(b, same_place, "full_outer")
        else:
            pairs = a.crossJoin(b)  # one root each
        differing = stored(pairs.where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
                           .select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys),
                                   F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added")
                                   .otherwise("damaged").alias("status")), "differing_ranges")
        parent = keys
        if not keys and differing.isEmpty():
            break
    if not parent:
        return record_hashes(one).select("file", "offset", F.lit("").alias("status")).where(F.lit(False))
    return differing.select("file", "offset", "status")
