"""Passages that repeat within a corpus, by content-defined chunks.

A gear hash rolls over the text and ends a chunk wherever its upper bits are
zero. That depends on the last 16 bytes only, so a passage is cut alike
wherever it stands, and text inserted before it does not shift its chunks.
Chunks are compared by digest; a stretch of chunks that all occurred before is
a repeated passage. Only chunks that a Bloom filter holds for repeated are
shuffled.

The chunks at either end of a passage also hold text from around it. So a
stretch is compared byte by byte with the first occurrence of its longest
chunk, which gives the true ends, and only then is its length judged. A passage
without a whole chunk, rare from 50 words on, is not found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F, types as T

from shelfscope.llm.common import free_name, join_groups, joined, map_rows, stored
from shelfscope.llm.exact_dedup import FILTER_BITS, maybe_repeated, repeated_bits

#: A chunk ends at one of 2 ** CHUNK_BITS bytes on average.
CHUNK_BITS = 5
#: Bytes that the rolling hash looks back on.
_REACH = 16
#: Bytes of repeated text in a row that make a passage. Set phrases and
#: license lines stay below; passages of 50 words are well above.
PASSAGE = 120

_GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, np.uint16)


def chunk_ends(data: bytes) -> np.ndarray:
    """The end of every chunk of ``data``, the last one included; never within
    a UTF-8 character."""
    codes = np.frombuffer(data, np.uint8)
    if not len(codes):
        return np.zeros(0, np.int64)
    rolling = _GEAR[codes]
    for span in (1, 2, 4, 8):
        longer = rolling.copy()
        longer[span:] += rolling[:-span] << np.uint16(span)
        rolling = longer
    cut = rolling[:-1] >> np.uint16(16 - CHUNK_BITS) == 0
    cut &= (codes[1:] & 0xC0) != 0x80
    return np.append(np.flatnonzero(cut) + 1, len(codes))


def repeated_passages(docs: DataFrame, min_bytes: int = PASSAGE, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, start, length, first_doc_id): every passage of at least
    ``min_bytes`` that occurred before.

    Positions count bytes of the text's UTF-8. Occurrences are ordered by
    doc_id and position; the first stays unlisted, and ``first_doc_id`` holds
    an earlier occurrence: of the whole passage, or of its first chunk if the
    passage is put together from several documents. Passages can overlap. A
    text that repeats itself is listed too. ``doc_id`` must be a whole number; rows without one,
    and empty or NULL texts, have no passages. Rows that repeat a doc_id are
    one document.
    """
    def cut(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                lengths, digests = [], []
                for text in batch.column(1).to_pylist():
                    data = (text or "").encode("utf-8", "surrogatepass")
                    view, ends = memoryview(data), chunk_ends(data)
                    starts = np.append(0, ends[:-1])[:len(ends)]
                    lengths.append((ends - starts).astype(np.uint32).tobytes())
                    digests.append(b"".join([xxhash.xxh3_64_digest(view[a:b])
                                             for a, b in zip(starts.tolist(), ends.tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths, pa.binary()), pa.array(digests, pa.binary())],
                    names=["doc_id", "lengths", "digests"])

    chunks = stored(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(cut, "doc_id long, lengths binary, digests binary"), "text_chunks")
    filled = docs.sparkSession.sparkContext.broadcast(repeated_bits(chunks.select("digests"), "digests", filter_bits))

    def find(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                digest, length = joined(batch.column(2), np.uint64), joined(batch.column(1), np.uint32).astype(np.int64)
                count = np.array([len(d) // 8 for d in batch.column(2).to_pylist()])
                row, first = np.repeat(np.arange(len(count)), count), np.repeat(np.cumsum(count) - count, count)
                start = np.cumsum(length) - length
                # How far the repeated text can reach into the chunks next to each one.
                before = np.minimum(np.append(0, length)[:len(length)] + _REACH, start - start[first])
                after = np.where(np.append(row[1:], -1)[:len(row)] == row, np.append(length[1:], 0)[:len(row)], 0)
                at = np.flatnonzero(maybe_repeated(digest, filled.value))
                # Equal chunks of one document come together, in text order.
                order = np.lexsort((digest[at], row[at]))
                at = at[order]
                inside = np.zeros(len(at), bool)
                inside[1:] = (digest[at[1:]] == digest[at[:-1]]) & (row[at[1:]] == row[at[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest[at].view(np.int64)), batch.column(0).take(pa.array(row[at])),
                     pa.array((at - first[at]).astype(np.int32)), pa.array(start[at] - start[first[at]]),
                     pa.array(length[at]), pa.array(before[at]), pa.array(after[at]), pa.array(inside)],
                    names=["digest", "doc_id", "number", "start", "length", "before", "after", "inside"])

    # ``inside``: the chunk occurred before in its own document.
    maybe = chunks.mapInArrow(find, "digest long, doc_id long, number int, start long, length long, "
                                   "before long, after long, inside boolean")
    groups = stored(maybe.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("uses"))
                    .where("uses > 1").select("digest", F.col("first.doc_id").alias("first_doc_id"),
                                              F.col("first.start").alias("first_start"), "uses"), "repeated_chunks")
    # One shuffle by document serves all steps below.
    again = (join_groups(maybe, groups, "digest", "uses").where("inside OR doc_id != first_doc_id")
             .select("doc_id", "number", "start", "length", "before", "after", "first_doc_id", "first_start")
             .repartition("doc_id").distinct())
    # Chunks in a row keep the difference between number and rank.
    in_order = Window.partitionBy("doc_id").orderBy("number")
    stretches = (again.withColumn("stretch", F.col("number") - F.row_number().over(in_order))
                 .groupBy("doc_id", "stretch")
                 .agg(F.min("start").alias("start"), F.sum("length").alias("length"),
                      F.min_by("first_doc_id", "number").alias("first_doc_id"),
                      F.min_by("before", "number").alias("before"), F.max_by("after", "number").alias("after"),
                      F.max(F.struct("length", -F.col("number"), "start", "first_doc_id", "first_start")).alias("longest"))
                 .where(F.col("before") + F.col("length") + F.col("after") >= min_bytes)
                 .select("doc_id", "start", "length", "first_doc_id", "after", F.col("longest.start").alias("anchor"),
                         F.col("longest.first_doc_id").alias("source"),
                         (F.col("longest.first_start") - F.col("longest.start")).alias("shift"), "before")
                 .withColumn("begin", F.greatest(F.col("start") - F.col("before"), -F.col("shift")))
                 .withColumn("size", F.col("start") + F.col("length") + F.col("after") - F.col("begin")))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("text_id"), "text")

    def piece(begin: str):
        return F.expr(f"substring(CAST(text AS BINARY), CAST({begin} + 1 AS INT), CAST(size AS INT))")

    own = (stretches.join(texts, F.col("doc_id") == F.col("text_id"))
           .select("doc_id", "start", "length", "first_doc_id", "source", "anchor", "begin", "shift", "size",
                   piece("begin").alias("own")))
    both = (own.join(texts, F.col("source") == F.col("text_id"))
            .select("doc_id", "start", "length", "first_doc_id", "source", "anchor", "begin", "own",
                    piece("begin + shift").alias("earlier")))

    def extend(batches):
        for batch in batches:
            found = []
            for doc, start, length, first, source, anchor, begin, own, earlier in zip(*(c.to_pylist() for c in batch.columns)):
                low, high = common_run(own, earlier, anchor - begin)
                low, high, end = begin + low, begin + high, start + length
                if low <= start and end <= high:
                    first = source
                elif length >= min_bytes and low < high:
                    low, high = min(low, start), max(high, end)
                elif length >= min_bytes:
                    low, high = start, end
                else:
                    first = source
                if high - low >= min_bytes:
                    found.append((doc, low, high - low, first))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)],
                                             names=["doc_id", "start", "length", "first_doc_id"])

    return both.mapInArrow(extend, "doc_id long, start long, length long, first_doc_id long").distinct()


def common_run(one: bytes, other: bytes, at: int) -> tuple[int, int]:
    """The bounds of the longest run of equal bytes around position ``at``,
    without parts of UTF-8 characters."""
    size = min(len(one), len(other))
    codes = np.frombuffer(one, np.uint8)
    differ = np.flatnonzero(codes[:size] != np.frombuffer(other, np.uint8)[:size])
    k = int(np.searchsorted(differ, at))
    low, high = int(differ[k - 1]) + 1 if k else 0, int(differ[k]) if k < len(differ) else size
    while low < high and one[low] & 0xC0 == 0x80:
        low += 1
    while low < high < len(one) and one[high] & 0xC0 == 0x80:
        high -= 1
    return low, high


def drop_repeated_passages(docs: DataFrame, min_bytes: int = PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, other columns and
    all rows unchanged."""
    cuts, cut_id = free_name(docs, "cuts"), free_name(docs, "cut_id")
    spans = (repeated_passages(docs, min_bytes).groupBy(F.col("doc_id").alias(cut_id))
             .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias(cuts)))
    at = docs.columns.index("text")

    def cut(batches):
        for batch in batches:
            texts = []
            for text, found in zip(batch.column(at).to_pylist(), batch.column(len(docs_schema)).to_pylist()):
                if found:
                    data, end, kept = text.encode("utf-8", "surrogatepass"), 0, []
                    for span in found:
                        kept.append(data[end:span["start"]])
                        end = max(end, span["start"] + span["length"])
                    text = b"".join([*kept, data[end:]]).decode("utf-8", "surrogatepass")
                texts.append(text)
            columns = batch.columns[:len(docs_schema)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=list(docs_schema.names))

    docs_schema = T.StructType(docs.schema.fields)
    with_cuts = docs.join(spans, F.col("doc_id") == F.col(cut_id), "left").drop(cut_id)
    return map_rows(with_cuts, cut, docs_schema)
