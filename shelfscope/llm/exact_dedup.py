"""Exact duplicate removal with a two-pass Bloom filter.

Most documents of a corpus are unique, so shuffling every digest to find the
repeated ones moves mostly useless rows. The first pass sets the bits of each
digest in a filter that remembers which bits were set more than once. The
second pass asks that filter: a digest whose bits were not all set twice is
unique and passes straight through; only the others are grouped. The filter
can only err by sending a unique document to the grouping, so results are
exact at every fill level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from shelfscope.llm.common import free_name, join_groups, joined, map_rows, stored

#: Bits of the filter: 16 MB. Beyond some 20 million documents more and more
#: unique digests reach the grouping; raise it to the memory that tasks have.
FILTER_BITS = 1 << 27
PAGE_BITS = 1 << 15
_PROBES = 4


def normalized_digest(text: str | None) -> bytes:
    """SHA-256 of the text's UTF-8 bytes with A-Z lower-cased; NULL is empty."""
    return hashlib.sha256((text or "").encode("utf-8", "surrogatepass").lower()).digest()


def _heads(digests: list[bytes]) -> np.ndarray:
    """The first 64 bits of every digest."""
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _slots(digests: np.ndarray, pages: int) -> np.ndarray:
    """The bits of every 64-bit digest (rows), all within one page."""
    mixed = (digests ^ (digests >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    bits = mixed[:, None] >> (np.arange(_PROBES, dtype=np.uint64) * np.uint64(15) + np.uint64(4))
    return (digests % np.uint64(pages) * np.uint64(PAGE_BITS))[:, None] + bits % np.uint64(PAGE_BITS)


def _bytes_of(bits: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())


def repeated_bits(rows: DataFrame, column: str, filter_bits: int = FILTER_BITS,
                  digests: Callable[[pa.Array], np.ndarray] = partial(joined, dtype=np.uint64)) -> np.ndarray:
    """The filter's bytes, with the bits that two or more digests set.

    ``digests`` gives the 64-bit digests of some values of ``column``; by
    default each value holds digests, one after another. Every task builds the
    touched pages of its own part, with one byte of memory for each bit; pages
    are merged by page number. At most ``filter_bits`` / 8 bytes reach the
    driver.
    """
    pages = max(1, filter_bits // PAGE_BITS)

    def build(batches):
        # How many digests set each bit: 0, 1, or 2 for more than one.
        uses = np.zeros(pages * PAGE_BITS, np.uint8)
        for batch in batches:
            found = digests(batch.column(0))
            for at in range(0, len(found), 1 << 17):
                slots = np.sort(_slots(found[at:at + (1 << 17)], pages), axis=None)
                uses[slots] = np.minimum(uses[slots] + 1, 2)
                uses[slots[1:][slots[1:] == slots[:-1]]] = 2
        uses = uses.reshape(pages, PAGE_BITS)
        touched = np.flatnonzero(uses.any(axis=1))
        for at in range(0, len(touched), 256):
            part = touched[at:at + 256]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), _bytes_of(uses[part] > 0), _bytes_of(uses[part] > 1)],
                names=["page", "once", "twice"])

    def merge(batches):
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for page, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                new = np.frombuffer(once, np.uint8)
                have = merged.setdefault(page, [np.zeros_like(new), np.zeros_like(new)])
                have[1] = have[1] | np.frombuffer(twice, np.uint8) | (have[0] & new)
                have[0] = have[0] | new
        if merged:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(merged), pa.int32()), pa.array([m[1].tobytes() for m in merged.values()], pa.binary())],
                names=["page", "twice"])

    parts = rows.select(column).mapInArrow(build, "page int, once binary, twice binary")
    filled = np.zeros((pages, PAGE_BITS // 8), np.uint8)
    for row in parts.repartition("page").mapInArrow(merge, "page int, twice binary").toLocalIterator():
        filled[row.page] = np.frombuffer(row.twice, np.uint8)
    return filled


def maybe_repeated(digests: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Which 64-bit digests may be repeated, by the filter of :func:`repeated_bits`."""
    slots = _slots(digests, len(filled))
    return ((filled.ravel()[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)


def duplicate_groups(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): doc_id, keep_id,
    group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; a NULL
    text is empty. The row with the largest doc_id stays, a NULL doc_id
    counting as smallest. Of rows that repeat both text and doc_id exactly one
    has ``kept``. An empty table gives no rows; other columns are ignored.
    """
    def digest(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(normalized_digest, batch.column(1).to_pylist()), pa.binary())],
                names=["doc_id", "digest"])

    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("digest", T.BinaryType())])
    rows = stored(docs.select("doc_id", "text").mapInArrow(digest, schema)
                  .withColumn("row", F.monotonically_increasing_id()), "document_digests")
    filled = docs.sparkSession.sparkContext.broadcast(
        repeated_bits(rows, "digest", filter_bits, lambda column: _heads(column.to_pylist())))

    def test(batches):
        for batch in batches:
            heads = _heads(batch.column(1).to_pylist())
            yield batch.append_column("maybe", pa.array(maybe_repeated(heads, filled.value)))

    rows = rows.mapInArrow(test, T.StructType([*rows.schema.fields, T.StructField("maybe", T.BooleanType())]))
    repeated = rows.where("maybe")
    groups = stored(repeated.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                   F.count(F.lit(1)).alias("group_size")), "duplicate_groups")
    found = join_groups(repeated, groups, "digest", "group_size").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    unique = rows.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    return found.unionByName(unique).select("doc_id", "keep_id", "group_size", "kept",
                                            F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row of every group of equal texts, columns unchanged.

    The rules are those of :func:`duplicate_groups`. Unique rows never leave
    their task; rows of repeated texts are joined to the narrow list of the
    rows that stay.
    """
    digest, flag = free_name(docs, "text_digest"), free_name(docs, "maybe_repeated")
    at = docs.columns.index("text")

    filled = docs.sparkSession.sparkContext.broadcast(
        repeated_bits(docs, "text", filter_bits, lambda column: _heads(list(map(normalized_digest, column.to_pylist())))))

    def add(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                digests = list(map(normalized_digest, batch.column(at).to_pylist()))
                yield (batch.append_column(digest, pa.array(digests, pa.binary()))
                       .append_column(flag, pa.array(maybe_repeated(_heads(digests), filled.value))))

    rows = map_rows(docs, add, T.StructType([*docs.schema.fields, T.StructField(digest, T.BinaryType()),
                                             T.StructField(flag, T.BooleanType())]))
    repeated = rows.where(F.col(flag))
    same, largest = free_name(docs, "same_digest"), free_name(docs, "largest_id")
    stays = repeated.groupBy(F.col(digest).alias(same)).agg(F.max("doc_id").alias(largest))
    kept = repeated.join(stays, (F.col(digest) == F.col(same)) & F.col("doc_id").eqNullSafe(F.col(largest)), "left_semi")
    return (kept.dropDuplicates([digest]).unionByName(rows.where(~F.col(flag)))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
