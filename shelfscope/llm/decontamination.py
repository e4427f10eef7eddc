"""Benchmark passages in a corpus, found within a bounded edit distance.

Edit distance has no cheap hash, Hamming distance does. A CGK random walk
copies a text into a longer one, repeating characters by random bits that all
texts share; after an edit two walks soon fall into step again, so texts a few
edits apart end up a small Hamming distance apart. Hence the steps

1. windows as long as a benchmark item are cut from the documents where a
   short byte sequence of the item occurs, aligned with the item;
2. several walks embed every window and every item;
3. each walk's embedding is sampled at a few places several times; a window
   meets an item in an equi-join when one of the samples agrees;
4. the edit distance between the item and the best passage around the window
   decides. The window itself would not do: added text pushes the passage out
   of it, missing text draws in what stands next to the passage.

With the default ``WALKS`` and ``SAMPLES``, some nine tenths of windows at the
largest allowed distance agree with their item in some sample, and nearly
all closer ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.common import free_name, ranges, stored

#: Bytes of an item that a document must hold unchanged for a window to start.
#: Shorter items are set phrases rather than benchmark passages.
ANCHOR = 16
#: The same for items below ``SHORT`` bytes, where edits leave shorter runs.
SHORT_ANCHOR = 6
SHORT = 80
#: Bytes of item text in a block: a task's table of anchors takes 24 times as much.
ITEM_BYTES = 8_000_000
WALKS = 12
SAMPLES = 4
SAMPLED = 4

_PLAIN = bytes(32 if chr(b) in " \t\n\r\x0b\x0c" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_TABLE_BITS = 22


def plain_bytes(text: str | None) -> bytes:
    """UTF-8 with A-Z lower-cased and every white-space byte as a space."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)


def _anchors(data: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (up to 16) that start at each position."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if size < 8:
        first = np.ndarray(count, "<u8", data + bytes(8 - size), 0, (1,))
        return (first & np.uint64((1 << 8 * size) - 1)) * _MIX[0] * _MIX[1]
    hashes = np.ndarray(count, "<u8", data, 0, (1,)) * _MIX[0]
    hashes ^= np.ndarray(count, "<u8", data, size - 8, (1,))
    hashes *= _MIX[1]
    return hashes


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX[1]
    return (values ^ (values >> np.uint64(29))) * _MIX[2]


def sampled_walks(texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """(texts, WALKS * SAMPLES) keys: hashes of places sampled from each walk.

    ``sizes`` is the length of the item that each text is compared with; it
    sets the sampled places, so that a window and its item use the same ones.
    """
    if not texts:
        return np.zeros((0, WALKS * SAMPLES), np.int64)
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    starts = np.cumsum(lengths) - lengths
    steps = 2 * int(sizes.max())
    walks = np.arange(1, WALKS + 1, dtype=np.uint64)[:, None] * _MIX[0]
    sample = np.arange(1, WALKS * SAMPLES * SAMPLED + 1, dtype=np.uint64)
    share = (_mixed(sample) >> np.uint64(11)).astype(float) / 2 ** 53
    # place[walk, sample, k, text]: a step of the walk, below 1.8 x item size,
    # where a walk at one character in two steps still is inside the text.
    place = (share.reshape(WALKS, SAMPLES, SAMPLED, 1) * (1.8 * sizes)).astype(np.int64)
    at = np.zeros((WALKS, len(texts)), np.int64)
    seen = np.zeros((steps, WALKS, len(texts)), np.uint8)
    for step in range(steps):
        inside = at < lengths
        char = np.where(inside, data[np.minimum(starts + at, len(data) - 1)], 0)
        seen[step] = char
        bits = _mixed(walks + np.uint64(step << 8) + char.astype(np.uint64)) >> np.uint64(63)
        at += bits.astype(np.int64)
    chars = seen[place, np.arange(WALKS)[:, None, None, None], np.arange(len(texts))].astype(np.uint64)
    keys = np.zeros((WALKS, SAMPLES, len(texts)), np.uint64)
    for k in range(SAMPLED):
        keys = _mixed(keys * np.uint64(257) + chars[:, :, k] + np.uint64(1))
    return keys.reshape(WALKS * SAMPLES, len(texts)).T.view(np.int64)


def passage_edits(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any passage of ``text``.

    One bit per character of the item says whether the distance rises or falls
    there, so a character of the text costs a few operations on whole numbers.
    """
    if not item:
        return 0
    places: dict[str, int] = {}
    for at, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << at
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, edits = every, 0, len(item)
    best = edits
    for char in text:
        equal = places.get(char, 0)
        across = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (every & ~(across | rises)), rises & across
        if up & last:
            edits += 1
        elif down & last:
            edits -= 1
            best = min(best, edits)
        up, equal = up << 1, equal | falls
        rises, falls = every & (down << 1 | ~(equal | up)), every & up & equal
    return best


class _Anchors:
    """Where each anchor of some items occurs in them."""

    def __init__(self, size: int, texts: list[bytes], items: np.ndarray):
        self.size = size
        anchors = [_anchors(texts[at], size) for at in items]
        hashes = np.concatenate([*anchors, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(items, [len(a) for a in anchors])[order]
        self.offset = np.concatenate([*(np.arange(len(a)) for a in anchors), np.zeros(0, int)])[order]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def aligned(self, data: bytes) -> np.ndarray:
        """(item, start) columns of the windows of ``data`` that begin where an
        anchor aligns them with an item."""
        hashes = _anchors(data, self.size)
        hits = np.flatnonzero(self.known[hashes >> np.uint64(64 - _TABLE_BITS)])
        low = np.searchsorted(self.hashes, hashes[hits], "left")
        count = np.searchsorted(self.hashes, hashes[hits], "right") - low
        use = ranges(low, count)
        return np.stack([self.item[use], np.repeat(hits, count) - self.offset[use]])


class _Items:
    """The benchmark as a task needs it."""

    def __init__(self, rows: list[tuple], max_edit_percent: int):
        self.texts = [plain_bytes(row[1]) for row in rows]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        short = self.sizes < SHORT
        self.anchors = [_Anchors(size, self.texts, np.flatnonzero(chosen))
                        for size, chosen in ((SHORT_ANCHOR, short), (ANCHOR, ~short)) if chosen.any()]
        # Short anchors also occur by chance. An edit spoils at most as many as overlap its character,
        # so a passage within the limit has at least this many.
        chars = np.array([len(row[1]) for row in rows], np.int64)
        widest = np.array([max(len(c.encode("utf-8", "surrogatepass")) for c in row[1]) for row in rows], np.int64)
        spoilt = chars * max_edit_percent // 100 * (SHORT_ANCHOR + widest - 1)
        self.least = np.where(short, np.maximum(self.sizes - SHORT_ANCHOR + 1 - spoilt, 1), 1)

    def windows(self, data: bytes) -> list[tuple[int, int]]:
        """(item, start) of every window of ``data`` that an anchor aligns
        with an item; of starts close together the one with most anchors,
        the first and the last, which differ where text was added or left out."""
        found = [a.aligned(data) for a in self.anchors]
        item, start = np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1)
        if not len(item):
            return []
        # Starts can lie before the text.
        pairs, votes = np.unique((item << 40) + start + (1 << 39), return_counts=True)
        item, start = pairs >> 40, (pairs & ((1 << 40) - 1)) - (1 << 39)
        near = np.concatenate([[True], (np.diff(item) != 0) | (np.diff(start) > self.sizes[item[1:]] // 8)])
        group = np.cumsum(near) - 1
        best = np.lexsort((-votes, group))
        best = best[np.concatenate([[True], np.diff(group[best]) != 0])]
        ends = np.flatnonzero(near | np.append(near[1:], True))
        chosen = np.union1d(best, ends)
        chosen = chosen[np.bincount(group, votes)[group[chosen]] >= self.least[item[chosen]]]
        return list(zip(item[chosen].tolist(), start[chosen].tolist()))


def find_leaks(docs: DataFrame, items: DataFrame, max_edit_percent: int = 10) -> DataFrame:
    """(doc_id, item_id, edits) for every item that a document holds.

    A document holds an item when some passage, of whatever length, is at most
    ``max_edit_percent`` of the item's length away from it in characters
    inserted, deleted or replaced, case and kind of white space aside;
    ``edits`` is the smallest such distance. Items shorter than ``ANCHOR``
    bytes, and NULLs, are too short to tell and are never found. Repeated rows
    give one result; other columns are ignored. A benchmark of more than
    ``ITEM_BYTES`` is searched for in blocks of about that size, one after another.
    """
    size = items.select("item_id", "text").distinct().agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BYTES))
    if blocks == 1:
        return _find_block(docs, items, max_edit_percent)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    # Stored one by one, so that no task holds two blocks.
    return reduce(DataFrame.unionByName, [
        stored(_find_block(docs, items.where(block == k), max_edit_percent), "leaks") for k in range(blocks)]) \
        .groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _find_block(docs: DataFrame, items: DataFrame, max_edit_percent: int) -> DataFrame:
    """:func:`find_leaks` for items that every task can hold."""
    spark = docs.sparkSession
    rows = sorted({(r.item_id, r.text) for r in items.select("item_id", "text").where("text IS NOT NULL").collect()},
                  key=repr)
    rows = [r for r in rows if len(plain_bytes(r[1])) >= ANCHOR]
    shared = spark.sparkContext.broadcast(_Items(rows, max_edit_percent))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def embed(batches):
        for batch in batches:
            benchmark, found, texts, around = shared.value, [], [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                data = plain_bytes(text)
                for item, start in benchmark.windows(data):
                    found.append((at, item))
                    end = start + int(benchmark.sizes[item])
                    texts.append(data[max(0, start):max(0, end)])
                    # Each edit moves an end of the passage by one character, of four bytes at most.
                    spare = 4 * (len(benchmark.texts[item]) * max_edit_percent // 100)
                    around.append(data[max(0, start - spare):max(0, end + spare)])
            for start in range(0, len(texts), 2000):
                part = found[start:start + 2000]
                own = texts[start:start + 2000]
                keys = sampled_walks(own, benchmark.sizes[[item for _, item in part]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([at for at, _ in part])),
                     pa.array([item for _, item in part], pa.int32()),
                     pa.array([t.decode("utf-8", "ignore") for t in around[start:start + 2000]]),
                     pa.array(keys.tolist(), pa.list_(pa.int64()))], names=["doc_id", "place", "passage", "keys"])

    windows = (docs.select("doc_id", "text")
               .mapInArrow(embed, f"doc_id {id_type}, place int, passage string, keys array<bigint>")
               .select("doc_id", "place", "passage", F.posexplode("keys").alias("sample", "key")))
    item_type = items.schema["item_id"].dataType.simpleString()

    def embed_items(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                places = whole.column(0).slice(start, 500)
                texts = [shared.value.texts[at] for at in places.to_pylist()]
                keys = sampled_walks(texts, np.array([len(t) for t in texts]))
                yield pa.RecordBatch.from_arrays([places, pa.array(keys.tolist(), pa.list_(pa.int64()))],
                                                 names=["place", "keys"])

    item_keys = (spark.range(len(rows)).select(F.col("id").cast("int").alias("place"))
                 .mapInArrow(embed_items, "place int, keys array<bigint>")
                 .select("place", F.posexplode("keys").alias("sample", "key")))
    item_texts = spark.createDataFrame([(at, row[0], text.decode("utf-8", "ignore"))
                                        for at, (row, text) in enumerate(zip(rows, shared.value.texts))],
                                       f"place int, item_id {item_type}, item string")
    # Several samples of a window can agree; it is compared once.
    agreeing = windows.join(item_keys, ["place", "sample", "key"]).groupBy("doc_id", "place", "passage").count()
    limit = F.floor(F.length("item") * max_edit_percent / 100)

    def compare(batches):
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(4),
                 pa.array([passage_edits(item, passage) for item, passage in pairs], pa.int32())],
                names=["doc_id", "item_id", "limit", "edits"])

    compared = (agreeing.join(item_texts, "place").select("doc_id", "item_id", "item", "passage", limit.alias("limit"))
                .mapInArrow(compare, f"doc_id {id_type}, item_id {item_type}, limit bigint, edits int"))
    return compared.where("edits <= limit").groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_leaking(docs: DataFrame, items: DataFrame, max_edit_percent: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns
    unchanged. Rows without a doc_id stay."""
    leaking = free_name(docs, "leaking_id")
    leaks = find_leaks(docs, items, max_edit_percent).select(F.col("doc_id").alias(leaking)).distinct()
    return docs.join(leaks, F.col("doc_id") == F.col(leaking), "left_anti")
