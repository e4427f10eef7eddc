"""Perplexity of documents under an interpolated modified Kneser-Ney model.

The model knows words and pairs of neighbouring words. Spark counts both over
all training texts:

1. the distinct words are counted by hash; a word's place in the sorted table
   is its number from then on;
2. pairs of numbers are counted the same way;
3. one pass over the stored pairs gives what smoothing needs of each word: how
   many different words follow it once, twice or more often, and how many
   different words stand before it.

The tables are stored as sorted hash arrays, and the tasks that score texts
map them into memory. Every pair counts, so the model grows with the corpus.
Texts are read three times in all, and only counts are shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from shelfscope.llm.hash_arrays import (
    HashArrays, file_count, pair_keys, pairs_of, run_schema, sorted_run, store_sums, summed)

#: Tokens that a task counts before it hands them on.
_RUN = 4_000_000
#: Discounts of counts 1, 2 and more where a corpus is too small to tell them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
#: Hash of the token that ends a text and stands before its first word; no
#: word is empty.
_END = xxhash.xxh3_64_intdigest(b"")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def token_hashes(batches, texts: int = 2000):
    """(rows, hashes, tokens) for every ``texts`` rows (..., text) at most:
    the hashes of their tokens one after another, and how many each text has.

    A-Z are lower-cased, words end at ASCII white space, and one end token
    follows each text. NULL is an empty text.
    """
    known = _WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, texts):
            rows, found = batch.slice(start, texts), []
            for text in rows.column(rows.num_columns - 1).to_pylist():
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(b"")
                found.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            yield rows, np.concatenate(found), np.array([len(f) for f in found])
            if len(known) > 1_000_000:
                known.clear()


def counted_runs(arrays, files: int):
    """The keys in ``arrays`` with their counts, as rows of sorted runs."""
    held, size = [], 0
    for keys in arrays:
        held.append(keys)
        size += len(keys)
        if size >= _RUN:
            yield sorted_run(files, *np.unique(np.concatenate(held), return_counts=True))
            held, size = [], 0
    if held:
        yield sorted_run(files, *np.unique(np.concatenate(held), return_counts=True))


def _before(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """What stands before each token: the end token before a first word."""
    before = np.roll(hashes, 1)
    before[np.cumsum(tokens) - tokens] = _END
    return before


def discounts(kinds: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and more, from the numbers of
    entries with count 1, 2, 3 and 4."""
    one, two, three, four = kinds
    if not (one and two and three):
        return np.array([0.0, *_DEFAULT_DISCOUNTS])
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0, *np.clip(found, 0.0, (1, 2, 3))])


@dataclass
class LanguageModel:
    """Counts of words and pairs, and the discounts of both levels.

    ``words`` has, for each word: its tokens, the different words that follow
    it once, twice and more often, and the different words before it.
    """
    words: HashArrays
    pairs: HashArrays
    tokens: int
    kinds_of_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen_share: float

    def score(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count in training, log10 probability) of every token after the
        one before it; both given by hash."""
        places, previous = self.words.find(hashes), self.words.find(before)
        count, preceding = self.words.take(places, "tokens", "before")
        total, once, twice, often = self.words.take(previous, "tokens", "once", "twice", "often")
        preceding = preceding.astype(np.int64)
        # How readily a word follows any word, mixed with an even share of each word and one unknown.
        word = np.full(len(hashes), self.unseen_share / (len(self.words) + 1))
        if self.kinds_of_pairs:
            word += (preceding - self.word_discounts[np.minimum(preceding, 3)]) / self.kinds_of_pairs
        known = np.flatnonzero((places >= 0) & (previous >= 0))
        seen = np.zeros(len(hashes))
        found = self.pairs.find(pair_keys(previous[known], places[known]))
        seen[known] = self.pairs.take(found, "count")[0]
        left = np.ones(len(hashes))
        np.divide(np.stack([once, twice, often], 1) @ self.pair_discounts[1:], total, out=left, where=total > 0)
        pair = seen - self.pair_discounts[np.minimum(seen, 3).astype(np.int64)]
        np.divide(pair, total, out=pair, where=total > 0)
        return count, np.log10(pair + left * word)


def _kinds(table: HashArrays, spark, column: str) -> list[int]:
    """How many entries of the table have 1, 2, 3 and 4 in ``column``."""
    def tally(arrays, _):
        kinds = np.bincount(np.minimum(arrays[column], 5).astype(np.int64), minlength=6)
        yield pa.RecordBatch.from_arrays([pa.array([int(k)]) for k in kinds[1:5]], names=["a", "b", "c", "d"])

    sums = table.over_files(spark, tally, "a long, b long, c long, d long").agg(*(F.sum(c) for c in "abcd")).first()
    return [int(s or 0) for s in sums]


def train_model(texts: DataFrame) -> LanguageModel:
    """The model of all ``texts`` (a column text; others are ignored).

    NULL and empty texts count as an end token each. Without any text every
    token is unknown. A vocabulary can hold up to 2 ** 32 words.
    """
    spark, texts = texts.sparkSession, texts.select("text")
    files = file_count(spark, 0)

    def list_words(batches):
        yield from counted_runs((hashes for _, hashes, _ in token_hashes(batches)), files)

    words = store_sums(texts.mapInArrow(list_words, run_schema(1)), "words", files, {"tokens": "i8"})
    if len(words) >= 1 << 32:
        raise ValueError("more than 2 ** 32 different words")
    tokens = int(words.over_files(spark, lambda arrays, _: iter([pa.record_batch({"n": [int(arrays["tokens"].sum())]})]),
                                  "n long").agg(F.sum("n")).first()[0])
    pair_files = file_count(spark, tokens)

    def list_pairs(batches):
        yield from counted_runs(
            (pair_keys(words.find(_before(hashes, counts)), words.find(hashes))
             for _, hashes, counts in token_hashes(batches)), pair_files)

    pairs = store_sums(texts.mapInArrow(list_pairs, run_schema(1)), "word_pairs", pair_files, {"count": "i8"})

    columns = {"tokens": "i8", "once": "u4", "twice": "u4", "often": "u4", "before": "u4"}

    def around(arrays, _):
        for at in range(0, len(arrays["key"]), _RUN // 4):
            part = slice(at, at + _RUN // 4)
            first, second = pairs_of(arrays["key"][part])
            count, none = arrays["count"][part], np.zeros(len(first), np.int64)
            place, *sums = summed(np.concatenate([first, second]), *(np.concatenate(v) for v in (
                (count, none), (count == 1, none), (count == 2, none), (count > 2, none), (none, none + 1))))
            keys = words.take(place, "key")[0]
            yield sorted_run(files, keys, *(s.astype(t) for s, t in zip(sums, columns.values())))

    model_words = store_sums(pairs.over_files(spark, around, run_schema(5)), "model_words", files, columns)
    word_kinds = _kinds(model_words, spark, "before")
    word_discounts = discounts(word_kinds)
    rest = len(model_words) - word_kinds[0] - word_kinds[1]
    taken = float(np.dot(word_discounts[1:], [word_kinds[0], word_kinds[1], rest]))
    return LanguageModel(model_words, pairs, tokens, len(pairs), discounts(_kinds(pairs, spark, "count")),
                         word_discounts, taken / len(pairs) if len(pairs) else 1.0)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every
    row of ``docs`` (doc_id, text; other columns are ignored).

    ``score`` is the log10 probability of the text with its end token, so the
    perplexity is 10 ** (-score / n_tokens). ``n_known`` counts the tokens that
    the model's texts have, and ``base_score`` is what single words alone give,
    half a token added to each. NULL is an empty text; repeated rows and rows
    without a doc_id stay.
    """
    def score(batches):
        for rows, hashes, tokens in token_hashes(batches):
            count, chance = model.score(hashes, _before(hashes, tokens))
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (len(model.words) + 1)))
            first = np.cumsum(tokens) - tokens
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(tokens, pa.int64()), pa.array(np.add.reduceat(count > 0, first, dtype=np.int64)),
                 pa.array(np.full(len(tokens), model.tokens), pa.int64()), pa.array(np.add.reduceat(base, first)),
                 pa.array(np.add.reduceat(chance, first))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(score, schema)
