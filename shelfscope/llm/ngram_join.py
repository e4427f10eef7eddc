"""Near-duplicate documents: an exact n-gram Jaccard join.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a bound. The document by n-gram incidence matrix is never multiplied
out as a whole:

1. Incidences are dealt into blocks of n-grams. An n-gram that only one
   document uses cannot add to any overlap and goes.
2. Overlap is at least ``min_percent`` of either set, so a document that
   shares less than that with the whole rest of the corpus goes too. What is
   left are documents with near copies. Those with equal sets are merged.
3. With n-grams ordered from rare to frequent, two linked documents share one
   of their first few. Documents connected that way form a cluster.
4. Each cluster is cut into tiles of bounded size; within a tile the sparse
   product adds up the overlap counts of all pairs, and pairs below the bound
   that their set sizes give are discarded. A tile returns a spanning forest
   of its links, not the links themselves.

No link between different sets is lost. A cluster of v incidences costs about
(v / ``TILE``) squared tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.common import binary_column, free_name, join_groups, joined, ranges, stored
from shelfscope.llm.components import connected_components
from shelfscope.session import shuffle_partitions

#: Incidences of a cluster that one block of a tile holds.
TILE = 400_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_ENTRIES = "part int, rows binary, sizes binary, counts binary, hashes binary, uses binary, ids binary"
#: Stands for a missing doc_id within binary columns.
_NO_ID = -2 ** 63


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word n-grams.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words has its whole word sequence as its only n-gram; one without words,
    or NULL, has none.
    """
    known, sets = _WordHashes(), []
    factors = _FACTORS[:words]
    for text in texts:
        tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
        hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        if not len(hashes):
            sets.append(hashes)
            continue
        count = max(1, len(hashes) - words + 1)
        total = np.full(count, min(len(hashes), words), np.uint64)
        for at in range(min(words, len(hashes))):
            total += hashes[at:at + count] * factors[at]
        total ^= total >> np.uint64(32)
        total *= _FACTORS[1]
        total ^= total >> np.uint64(29)
        total.sort()
        sets.append(total[np.concatenate([[True], total[1:] != total[:-1]])])
    return sets


def _part(values: np.ndarray, parts: int) -> np.ndarray:
    """A part below ``parts`` from the upper half of 64-bit hashes."""
    return ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _entry_rows(part, rows, sizes, counts, hashes, uses, ids) -> pa.RecordBatch:
    """One row per part: its entries (row number of the document, set size,
    number of hashes), their hashes, and a doc_id for each entry without
    hashes. The entries must be sorted by part."""
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]) if len(part) else np.zeros(1, int)
    inner = np.concatenate([[0], np.cumsum(counts)])[cuts]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]], pa.int32()), binary_column(rows.astype(np.int64), cuts),
         binary_column(sizes.astype(np.int32), cuts), binary_column(counts.astype(np.int32), cuts),
         binary_column(hashes.astype(np.uint64), inner),
         binary_column(uses.astype(np.int32), inner if len(uses) else np.zeros_like(cuts)),
         binary_column(ids.astype(np.int64), np.concatenate([[0], np.cumsum(counts == 0)])[cuts])],
        names=["part", "rows", "sizes", "counts", "hashes", "uses", "ids"])


def _entries(batches):
    """All entries of a partition as flat arrays."""
    types = (np.int64, np.int32, np.int32, np.uint64, np.int32, np.int64)
    columns = [[] for _ in types]
    for batch in batches:
        for at, dtype in enumerate(types):
            columns[at].append(joined(batch.column(at + 1), dtype))
    return [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(columns, types)]


def _document_sets(docs: DataFrame, words: int, min_percent: int, parts: int) -> DataFrame:
    """(row, doc_id, n_shingles, same, hashes) for every row of ``docs``, under
    a number of its own; ``hashes`` holds the shared n-grams from rare to
    frequent, and ``same`` a digest that equal sets have in common. Both are
    NULL for documents that cannot have a link."""
    def deal(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                rows, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                sets = shingle_sets(batch.column(2).to_pylist(), words)
                sizes = np.array([len(s) for s in sets])
                hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                part = _part(hashes, parts)
                order = np.argsort(part, kind="stable")
                hashes, owner, part = hashes[order], owner[order], part[order]
                first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
                                       if len(part) else np.zeros(0, bool))
                counts = np.diff(np.append(first, len(part)))
                yield _entry_rows(part[first], rows[owner[first]], sizes[owner[first]], counts, hashes, hashes[:0], ids[:0])
                # Every document once without hashes, so that none is lost.
                to = np.repeat(_part(rows[:1].astype(np.uint64) * _FACTORS[1], parts), len(rows))
                yield _entry_rows(to, rows, sizes, np.zeros(len(rows), int), hashes[:0], hashes[:0], ids)

    def drop_unique(batches):
        rows, sizes, counts, hashes, _, ids = _entries(batches)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else order
        runs = np.diff(np.append(first, len(ranked)))
        uses = np.empty(len(ranked), np.int64)
        uses[order] = np.repeat(runs, runs)
        shared = uses > 1
        left = np.bincount(np.repeat(np.arange(len(rows)), counts)[shared], minlength=len(rows))
        entries = np.flatnonzero((left > 0) | (counts == 0))
        to = _part(rows.astype(np.uint64) * _FACTORS[0], parts)
        entries = entries[np.argsort(to[entries], kind="stable")]
        inner = ranges((np.cumsum(left) - left)[entries], left[entries])
        named = entries[left[entries] == 0]
        yield _entry_rows(to[entries], rows[entries], sizes[entries], left[entries], hashes[shared][inner],
                          uses[shared][inner], ids[(np.cumsum(counts == 0) - 1)[named]])

    def gather(batches):
        entry_rows, sizes, counts, hashes, uses, ids = _entries(batches)
        # Every row has one entry without hashes, which holds its doc_id.
        own = np.flatnonzero(counts == 0)
        order = np.argsort(entry_rows[own])
        rows, ids, total = entry_rows[own][order], ids[order], sizes[own][order].astype(np.int64)
        entry = np.searchsorted(rows, entry_rows)
        owner = np.repeat(entry, counts)
        order = np.lexsort((hashes, uses, owner))
        hashes = hashes[order]
        shared = np.bincount(owner, minlength=len(rows))
        ends = np.cumsum(shared)
        near = (shared * 100 >= total * min_percent) & (total > 0)
        for start in range(0, len(rows), 5000):
            same, values = [], []
            for at in range(start, min(start + 5000, len(rows))):
                value = hashes[ends[at] - shared[at]:ends[at]].tobytes() if near[at] else None
                values.append(value)
                own = b"" if shared[at] == total[at] else rows[at].tobytes()
                same.append(xxhash.xxh3_128_digest(value + own) if near[at] else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[start:start + 5000]), pa.array(ids[start:start + 5000]), pa.array(total[start:start + 5000]),
                 pa.array(same, pa.binary()), pa.array(values, pa.binary())],
                names=["row", "doc_id", "n_shingles", "same", "hashes"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    return (docs.select(F.monotonically_increasing_id().alias("row"), doc_id, "text").mapInArrow(deal, _ENTRIES)
            .repartitionById(parts, F.col("part")).mapInArrow(drop_unique, _ENTRIES)
            .repartitionById(parts, F.col("part"))
            .mapInArrow(gather, "row long, doc_id long, n_shingles long, same binary, hashes binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))


def _clusters(sets: DataFrame, min_percent: int) -> DataFrame:
    """(node, component) of documents that share one of their rarest n-grams."""
    def rarest(batches):
        for batch in batches:
            ids, total = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            values = batch.column(2).to_pylist()
            shared = np.array([len(v) // 8 for v in values], np.int64)
            first = shared - (total * min_percent + 99) // 100 + 1
            hashes = [np.frombuffer(v, np.int64, count) for v, count in zip(values, first)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, first)), pa.array(
                np.concatenate(hashes) if hashes else np.zeros(0, np.int64))], names=["row", "hash"])

    uses = sets.select("row", "n_shingles", "hashes").mapInArrow(rarest, "row long, hash long")
    lowest = uses.groupBy("hash").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    return connected_components(uses.join(lowest, "hash").where("row <> low")
                                .select(F.col("row").alias("a"), F.col("low").alias("b")))


def _links(sets: DataFrame, clusters: DataFrame, min_percent: int, parts: int) -> DataFrame:
    """(a, b): a spanning forest of the links within every tile."""
    volume = F.length("hashes") / 8
    members = sets.join(clusters, sets.row == clusters.node)
    blocks = (sets.select("row", volume.alias("v")).join(clusters, F.col("row") == F.col("node"))
              .groupBy("component").agg(F.ceil(F.sum("v") / TILE).alias("blocks")))
    own = F.pmod(F.xxhash64("row"), "blocks")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("own")))
    tiles = (members.join(blocks, "component").withColumn("own", own).withColumn("other", F.explode(others))
             .withColumn("tile", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
             .select("tile", "row", "n_shingles", "hashes"))

    def multiply(_, table):
        tile = table.column("tile").to_numpy()
        order = np.lexsort((table.column("row").to_numpy(), tile))
        ids, sizes = table.column("row").to_numpy()[order], table.column("n_shingles").to_numpy()[order]
        values = table.column("hashes").to_pylist()
        sets = [np.frombuffer(values[at], np.uint64) for at in order]
        counts = np.array([len(s) for s in sets])
        # Tiles that share a task keep apart: their numbers enter the hashes.
        hashes = np.concatenate(sets) ^ np.repeat(tile[order].view(np.uint64) * _FACTORS[2], counts)
        ranking = np.argsort(hashes, kind="stable")
        ranked = hashes[ranking]
        users = np.repeat(np.arange(len(ids)), counts)[ranking]
        runs = np.diff(np.append(np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])), len(ranked)))
        place = np.empty(len(ranked), np.int64)
        place[ranking] = np.arange(len(ranked))
        later = np.empty(len(ranked), np.int64)
        later[ranking] = np.repeat(np.cumsum(runs), runs) - np.arange(len(ranked)) - 1
        starts, group = np.cumsum(counts) - counts, np.arange(len(ids))
        for at in range(len(ids)):
            own = slice(starts[at], starts[at] + counts[at])
            partners = users[ranges(place[own] + 1, later[own])]
            if not len(partners):
                continue
            overlap = np.bincount(partners - at)
            found = np.flatnonzero(overlap)
            common = overlap[found]
            linked = found[common * 100 >= (sizes[at] + sizes[found + at] - common) * min_percent] + at
            apart = np.unique(group[linked])
            apart = apart[apart != group[at]]
            if len(apart):
                group[np.isin(group, apart)] = group[at]
        _, head, member = np.unique(group, return_index=True, return_inverse=True)
        return pa.table({"a": ids, "b": ids[head[member]]}).filter(pa.array(ids != ids[head[member]]))

    return (tiles.withColumn("bundle", F.pmod(F.col("tile"), F.lit(4 * parts))).groupBy("bundle")
            .applyInArrow(multiply, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, min_percent: int = 75, parts: int | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Documents link when 100 * |intersection| >= ``min_percent``
    * |union| of their sets of word n-grams; a document without words links
    with nothing. ``doc_id`` must be a whole number. Rows that repeat one are
    documents of their own; a row without one takes part too, and
    ``component_id`` is NULL if its component has no doc_id at all. Other
    columns are ignored. ``parts`` defaults to the shuffle partitions.
    """
    parts = parts or shuffle_partitions(docs.sparkSession)
    every = stored(_document_sets(docs, words, min_percent, parts), "document_sets")
    near = every.where("same IS NOT NULL")
    sets = stored(near.groupBy("same").agg(F.min(F.struct("row", "n_shingles", "hashes")).alias("first"),
                                           F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
                  .select("same", "lowest", "copies", "first.*"), "distinct_sets")
    links = _links(sets, _clusters(sets, min_percent), min_percent, parts)
    found = connected_components(links)
    classes = stored(sets.select("same", "lowest", "copies", "row").join(found, F.col("row") == F.col("node"), "left")
                     .select("same", "lowest", "copies", F.coalesce("component", "row").alias("component")), "classes")
    names = stored(classes.groupBy("component").agg(F.min("lowest").alias("component_id"), F.count(F.lit(1)).alias("sets")),
                   "component_names")
    named = stored(join_groups(classes, names, "component", "sets").select("same", "copies", "component_id"), "named_classes")
    return (join_groups(near.select("same", "doc_id", "n_shingles"), named, "same", "copies")
            .select("doc_id", "n_shingles", "component_id")
            .unionByName(every.where("same IS NULL").select("doc_id", "n_shingles",
                                                            F.col("doc_id").alias("component_id"))))


def keep_one_per_group(docs: DataFrame, words: int = 5, min_percent: int = 75) -> DataFrame:
    """``docs`` without the documents whose component has a smaller doc_id.

    Documents without words and rows without a doc_id stay. Rows that repeat a
    doc_id go only if all of them would, so that none is lost for a text that
    merely has its id. Columns are unchanged.
    """
    dropped = free_name(docs, "dropped_id")
    gone = (near_duplicates(docs, words, min_percent).groupBy(F.col("doc_id").alias(dropped))
            .agg(F.bool_and(F.col("doc_id") > F.col("component_id")).alias("gone")).where("gone").select(dropped))
    return docs.join(gone, F.col("doc_id") == F.col(dropped), "left_anti")
