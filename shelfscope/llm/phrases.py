"""Phrases whose words stand together more often than apart, per language.

Phrases are counted in a trie. Its nodes are numbered: a word has its place in
the table of words, a longer phrase its place in the table of phrases of that
length, and the key of a phrase is made of the number of all but its last word
and the number of the last. Only phrases whose parts are frequent can be
frequent themselves, so one pass per length suffices and rare phrases are
never counted.

A task counts in hash containers below a shallow trie over the leading digits
of the keys. A container that grows too large bursts into one for each value
of the next digit. When memory runs short, whole subtrees leave as sorted
runs, and the runs of all tasks are merged by their leading digits. Keys are
scattered evenly, so a word that starts a large share of all phrases still
fills no partition.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.llm.common import stored
from shelfscope.llm.hash_arrays import (
    HashArrays, file_count, pair_keys, pairs_of, run_schema, sorted_run, store_sums)
from shelfscope.session import shuffle_partitions

#: Entries that a container holds before it bursts, and that a task holds in all.
BURST = 100_000
HELD = 1_500_000
#: Bits of a trie digit.
_DIGIT = 4

_MARKS = b".,;:!?"
_PLAIN = bytes(10 if b in _MARKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BREAK = np.isin(np.arange(256), [10, 11, 12, 13])


def _by_digit(keys: np.ndarray, shift: int):
    """(digit, keys) for each digit at ``shift`` that ascending keys have."""
    digits = (keys >> np.uint64(shift)) & np.uint64((1 << _DIGIT) - 1)
    cuts = np.searchsorted(digits, np.arange((1 << _DIGIT) + 1))
    return [(int(d), keys[cuts[d]:cuts[d + 1]]) for d in np.flatnonzero(np.diff(cuts))]


class PhraseTrie:
    """Counts 64-bit keys in hash containers below a shallow trie.

    A node is a container (Counter) or a list of nodes, one for each digit.
    """

    def __init__(self, files: int, burst: int = BURST, held: int = HELD):
        self.files, self.burst, self.held = files, burst, held
        self.roots: list[Counter | list] = [Counter() for _ in range(1 << _DIGIT)]
        self.sizes = np.zeros(1 << _DIGIT, np.int64)

    def add(self, keys: np.ndarray):
        """Count the keys; yields the subtrees that have to leave."""
        shift = 64 - _DIGIT
        for digit, own in _by_digit(np.sort(keys), shift):
            self.roots[digit], new = self._count(self.roots[digit], own, shift - _DIGIT)
            self.sizes[digit] += new
        while self.sizes.sum() > self.held:
            yield self._leave(int(self.sizes.argmax()))

    def rest(self):
        """The subtrees that are still held."""
        for root in np.flatnonzero(self.sizes):
            yield self._leave(int(root))

    def _count(self, node: Counter | list, keys: np.ndarray, shift: int) -> tuple[Counter | list, int]:
        """The node with the keys counted, and how many were new."""
        if isinstance(node, list):
            grown = 0
            for digit, own in _by_digit(keys, shift):
                node[digit], new = self._count(node[digit], own, shift - _DIGIT)
                grown += new
            return node, grown
        before = len(node)
        node.update(keys.tolist())
        grown = len(node) - before
        if len(node) <= self.burst or shift < 0:
            return node, grown
        children = [Counter() for _ in range(1 << _DIGIT)]
        for key, count in node.items():
            children[key >> shift & (1 << _DIGIT) - 1][key] = count
        return children, grown

    def _leave(self, root: int) -> pa.RecordBatch:
        """A subtree as a sorted run; an empty container takes its place."""
        containers, nodes = [], [self.roots[root]]
        while nodes:
            node = nodes.pop()
            if isinstance(node, list):
                nodes += node
            else:
                containers.append(node)
        keys = np.concatenate([np.fromiter(c.keys(), np.uint64, len(c)) for c in containers])
        counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in containers])
        self.roots[root], self.sizes[root] = Counter(), 0
        order = np.argsort(keys)
        return sorted_run(self.files, keys[order], counts[order])


def _pieces(batches, lang_at: int = 0, text_at: int = 1):
    """(language, words, piece of each word) for the texts of each language
    that some rows hold. Texts are cut into pieces at . , ; : ! ? and line
    ends; A-Z are lower-cased."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows, texts = batch.slice(start, 500), {}
            for lang, text in zip(rows.column(lang_at).to_pylist(), rows.column(text_at).to_pylist()):
                texts.setdefault(lang, []).append((text or "").encode("utf-8", "surrogatepass"))
            for lang, parts in texts.items():
                data = b"\n".join(parts).translate(_PLAIN)
                codes = np.frombuffer(data, np.uint8)
                inside = ~_SPACE[codes]
                first = np.flatnonzero(inside & ~np.append(False, inside[:-1])) if len(codes) else codes
                yield lang, data.split(), np.cumsum(_BREAK[codes], dtype=np.int32)[first]


class _Numbers(dict):
    """The hash of each word of a language."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"))

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word, self.seed)
        return value


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, key, uses) of every word of ``docs`` (lang, text), stored."""
    def tally(batches):
        held: dict[str, Counter] = {}
        for lang, words, _ in _pieces(batches):
            held.setdefault(lang, Counter()).update(words)
            if sum(map(len, held.values())) > HELD // 2:
                yield from rows(held)
                held = {}
        yield from rows(held)

    def rows(held):
        for lang, counts in held.items():
            hashes, words = _Numbers(lang), list(counts)
            for at in range(0, len(words), 50_000):
                part = words[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array(np.array([hashes[w] for w in part], np.uint64).view(np.int64)),
                     pa.array([counts[w] for w in part], pa.int64())], names=["lang", "word", "key", "uses"])

    return stored(docs.select(F.coalesce("lang", F.lit("und")), "text")
                  .mapInArrow(tally, "lang string, word string, key long, uses long")
                  .groupBy("lang", "word", "key").agg(F.sum("uses").alias("uses")), "words")


def phrase_tables(docs: DataFrame, words: DataFrame, longest: int, least: int) -> list[HashArrays]:
    """Frequent words (``uses`` and a hash of their ``lang``), then frequent
    phrases of two words and so on with their ``uses``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")), "text")
    files = file_count(spark, 0)

    def entries(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            order = np.argsort(keys)
            yield sorted_run(files, keys[order], *(batch.column(k).to_numpy()[order] for k in (1, 2)))

    tables = [store_sums(words.where(F.col("uses") >= least).select("key", "uses", F.xxhash64("lang"))
                         .mapInArrow(entries, run_schema(2)), "frequent_words", files, {"uses": "i8", "lang": "i8"})]
    total = words.agg(F.sum("uses")).first()[0] or 0
    files = file_count(spark, total // 2)

    def count(batches):
        trie, hashes = PhraseTrie(files), {}
        for lang, found, piece in _pieces(batches):
            known = hashes.setdefault(lang, _Numbers(lang))
            numbers = tables[0].find(np.fromiter(map(known.__getitem__, found), np.uint64, len(found)))
            phrases = numbers
            for size in range(2, len(tables) + 2):
                # A phrase needs its first and its last words frequent, and no break between them.
                last, piece_ends = numbers[size - 1:], piece[size - 1:]
                usable = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0) & (piece[:len(last)] == piece_ends))
                keys = pair_keys(phrases[usable], last[usable])
                if size > len(tables):
                    yield from trie.add(keys)
                else:
                    phrases = np.full(len(last), -1)
                    phrases[usable] = tables[size - 1].find(keys)
            if sum(map(len, hashes.values())) > 1_000_000:
                hashes.clear()
        yield from trie.rest()

    while len(tables) < longest:
        tables.append(store_sums(texts.mapInArrow(count, run_schema(1)), "frequent_phrases", files, {"uses": "i8"}, least))
    if max(map(len, tables)) >= 1 << 32:
        raise ValueError("more than 2 ** 32 frequent phrases of one length")
    return tables


def _candidates(tables: list[HashArrays], size: int, cover_percent: int, spark) -> DataFrame:
    """Every frequent phrase of ``size`` words with its weakest cut: (lang_key,
    size, number, words, uses, left_uses, right_uses, score, covers). ``covers`` has
    the numbers of the phrases one word shorter that it makes superfluous."""
    def number(words: list[np.ndarray]) -> np.ndarray:
        found = words[0]
        for table, word in zip(tables[1:], words[1:]):
            found = table.find(pair_keys(found, word))
        return found

    def judge(arrays, start):
        for at in range(0, len(arrays["key"]), 100_000):
            keys, uses = arrays["key"][at:at + 100_000], arrays["uses"][at:at + 100_000]
            first, *words = pairs_of(keys)
            for table in tables[size - 2:0:-1]:
                first, last = pairs_of(table.take(first, "key")[0])
                words.insert(0, last)
            words.insert(0, first)
            best = None
            for cut in range(1, size):
                left, = tables[cut - 1].take(number(words[:cut]), "uses")
                right, = tables[size - cut - 1].take(number(words[cut:]), "uses")
                scores = np.array([1_000_000 * a * a // (b * c)
                                   for a, b, c in zip(uses.tolist(), left.tolist(), right.tolist())], np.int64)
                if best is None:
                    best = [scores, left, right]
                else:
                    lower = scores < best[0]
                    best = [np.where(lower, new, old) for new, old in zip((scores, left, right), best)]
            covered = []
            for part in (words[:-1], words[1:]):
                shorter = number(part)
                inside = uses * 100 >= tables[size - 2].take(shorter, "uses")[0] * cover_percent
                covered.append(np.where(inside, shorter, -1))
            heads = [tables[0].take(w, "key")[0].view(np.int64) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tables[0].take(words[0], "lang")[0]), pa.array(np.full(len(keys), size, np.int32)), pa.array(np.arange(len(keys)) + start + at),
                 _rows_of(heads), pa.array(uses), pa.array(best[1]), pa.array(best[2]), pa.array(best[0]), _rows_of(covered)],
                names=["lang_key", "size", "number", "words", "uses", "left_uses", "right_uses", "score", "covers"])

    return tables[size - 1].over_files(
        spark, judge, "lang_key long, size int, number long, words array<long>, uses long, left_uses long, right_uses long, "
                      "score long, covers array<long>")


def _rows_of(columns: list[np.ndarray]) -> pa.Array:
    """One list per row out of equally long columns."""
    flat = np.stack(columns, 1).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(columns)), pa.int32()), pa.array(flat))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, cover_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, uses, left_uses, right_uses, words, score): the
    ``top`` phrases of each language, strongest first.

    ``docs`` has lang (NULL counts as und) and text; other columns are ignored
    and repeated rows count again. A-Z are lower-cased; phrases do not reach
    across . , ; : ! ? or line ends. A phrase has 2 to ``longest`` words and at
    least ``least`` uses. Its score compares these with what its two halves
    have: floor(1000000 * uses ** 2 / (left uses * right uses)) at the cut
    where that is lowest. A phrase is left out if a longer one contains it and
    has ``cover_percent`` of its uses. ``words`` is the number of words of the
    language. Ties are broken by uses, then by the phrase itself.
    """
    spark = docs.sparkSession
    words = count_words(docs)
    tables = phrase_tables(docs, words, longest, least)
    found = _candidates(tables, 2, cover_percent, spark)
    for size in range(3, longest + 1):
        found = found.unionByName(_candidates(tables, size, cover_percent, spark))
    found = stored(found, "phrases")
    covered = found.select((F.col("size") - 1).alias("size"), F.explode("covers").alias("number")).distinct()
    langs = words.groupBy("lang").agg(F.sum("uses").alias("words")).withColumn("lang_key", F.xxhash64("lang"))
    kept = found.join(covered, ["size", "number"], "left_anti").drop("covers")
    by_strength = [F.col("score").desc(), F.col("uses").desc()]
    # The strongest of each part, then of these. Ties at the end stay until the phrases are spelled out.
    strong = kept.withColumn("part", F.pmod(F.xxhash64("size", "number"), F.lit(shuffle_partitions(spark))))
    for group in (["lang_key", "part"], ["lang_key"]):
        strong = (strong.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*by_strength)))
                  .where(F.col("place") <= top))
    strong = stored(strong, "strong_phrases")
    spelled = (strong.select("size", "number", F.posexplode("words").alias("at", "key"))
               .join(words.where(F.col("uses") >= least).select("key", "word"), "key")
               .groupBy("size", "number").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled")))
    phrase = F.array_join(F.col("spelled.word"), " ")
    return (strong.drop("words", "place", "part").join(spelled, ["size", "number"]).withColumn("phrase", phrase)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang_key").orderBy(*by_strength, "phrase")))
            .where(F.col("rank") <= top).join(langs, "lang_key")
            .select("lang", "rank", "phrase", "uses", "left_uses", "right_uses", "words", "score"))
