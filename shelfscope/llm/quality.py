"""Document grades from an ordinal regression on hashed text features.

Raters grade documents on an ordered scale. A cumulative-link model fits that:
one weight per hashed feature, shared by all grades, and ordered thresholds
between neighbouring grades, so that

    P(grade <= k) = sigmoid(threshold[k] - score).

From it come the expected grade and the probability of the top grade, by which
documents are selected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from shelfscope.llm.common import free_name, map_rows

#: Rated documents that a fit uses at most; they bound the driver's memory.
SAMPLE = 10_000
#: Documents whose features a step of the fit works on at a time.
BLOCK = 1000

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_REPEATS = 0


def _slot(kind: str, text: str) -> int:
    return xxhash.xxh32_intdigest(f"{kind}\n{text}".encode("utf-8", "surrogatepass")) | 1


class _Words(dict):
    """Numbers words as they come; ``slots`` has the slots of the word's
    letters and of its shape (letters as a, digits as 0) by that number."""

    def __init__(self):
        super().__init__()
        self.slots: list[tuple[int, int]] = []

    def __missing__(self, word: str) -> int:
        shape = _DIGITS.sub("0", _LETTERS.sub("a", word))[:12]
        upper = "upper " if len(word) > 1 and word.isupper() else ""
        self.slots.append((_slot("word", "".join(_LETTERS.findall(word)).lower()), _slot("shape", upper + shape)))
        self[word] = number = len(self)
        return number


def text_features(texts: list[str | None]):
    """(slots, values) of each text: 1 for every distinct word, and the square
    root of the share that each word shape, and words repeating the one
    before, have in the text. The whole text counts; without words there are
    no features."""
    known = _Words()
    numbered = []
    for text in texts:
        words = (text or "").split()
        numbered.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    slots = np.array(known.slots, np.int64).reshape(-1, 2)
    for numbers in numbered:
        if not len(numbers):
            yield np.zeros(0, np.int64), np.zeros(0)
            continue
        words = np.unique(slots[np.unique(numbers), 0])
        shapes, counts = np.unique(slots[numbers, 1], return_counts=True)
        repeats = np.count_nonzero(numbers[1:] == numbers[:-1])
        shares = 4 * np.sqrt(np.append(counts, repeats) / len(numbers))
        yield np.concatenate([words, shapes, [_REPEATS]]), np.concatenate([np.ones(len(words)), shares])


@dataclass(frozen=True)
class GradeModel:
    """Weights by sorted slot, and the ordered thresholds between grades."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        if not len(self.slots):
            return 0.0
        at = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
        return float(np.sum(np.where(self.slots[at] == slots, self.weights[at], 0.0) * values))

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score (rows) and threshold k (columns)."""
        return _sigmoid(np.asarray(score)[:, None] - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _block(features: list[tuple[np.ndarray, np.ndarray]], slots: np.ndarray):
    """(row, column, value) of each feature that is in the sorted ``slots``,
    and the number of rows."""
    found, value = (np.concatenate(part) for part in zip(*features))
    row = np.repeat(np.arange(len(features), dtype=np.int32), [len(s) for s, _ in features])
    used = np.isin(found, slots)
    return row[used], np.searchsorted(slots, found[used]).astype(np.int32), value[used], len(features)


def fit_grades(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int,
               penalty: float = 0.3, rounds: int = 250, min_documents: int = 3) -> GradeModel:
    """Maximum likelihood with an L1 ``penalty`` (a Laplace prior, so it weighs
    less the more documents there are), by proximal adaptive gradient steps.
    Features of fewer than ``min_documents`` documents are left out. Steps go
    through the documents in blocks, so that memory is needed for little more
    than the features themselves."""
    grades = np.asarray(grades, np.int64)
    count = len(features)
    if not count:
        return GradeModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(n_grades - 1))
    slots, documents = np.unique(np.concatenate([s for s, _ in features]), return_counts=True)
    slots = slots[documents >= min_documents]
    blocks = [_block(features[start:start + BLOCK], slots) for start in range(0, count, BLOCK)]
    weights, squares = np.zeros(len(slots)), np.full(len(slots), 1e-8)
    cuts, cut_squares = np.linspace(-1.0, 1.0, n_grades - 1) if n_grades > 2 else np.zeros(1), np.full(n_grades - 1, 1e-8)
    for _ in range(rounds):
        score = np.concatenate([np.bincount(row, weights[column] * value, size) for row, column, value, size in blocks])
        # P(grade <= k) with the outer grades' fixed 0 and 1 at both ends.
        upto = np.hstack([np.zeros((count, 1)), _sigmoid(cuts - score[:, None]), np.ones((count, 1))])
        low, high = upto[np.arange(count), grades], upto[np.arange(count), grades + 1]
        likelihood = np.maximum(high - low, 1e-9)
        slope, pull = np.zeros(len(slots)), high + low - 1
        for start, (row, column, value, _) in zip(range(0, count, BLOCK), blocks):
            np.add.at(slope, column.astype(np.intp), pull[start:start + BLOCK][row] * value)
        slope /= -count
        squares += slope ** 2
        step = 0.5 / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty / count, 0)
        push = (np.bincount(grades, high * (1 - high) / likelihood, n_grades)[:-1]
                - np.bincount(grades, low * (1 - low) / likelihood, n_grades)[1:]) / count
        cut_squares += push ** 2
        cuts = np.sort(cuts + 0.3 * push / np.sqrt(cut_squares))
    kept = weights != 0
    return GradeModel(slots[kept].astype(np.int64), weights[kept], cuts)


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE) -> GradeModel:
    """Fit on the rated documents of ``docs``; ``ratings`` has doc_id and grade
    (0 is worst).

    At most ``sample`` ratings are used, chosen by a hash of doc_id, so they
    are broadcast to the documents and only their features reach the driver.
    Ratings without a grade or doc_id are ignored.
    """
    chosen = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", "grade")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))

    def extract(batches):
        for batch in batches:
            pairs = list(text_features(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([s.astype(np.uint32).tobytes() for s, _ in pairs], pa.binary()),
                 pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary())],
                names=["grade", "slots", "share"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("grade").cast("int").alias("grade"))
            .mapInArrow(extract, "grade int, slots binary, share binary").collect())
    rows.sort(key=lambda r: (r.slots, r.share, r.grade))
    features = [(np.frombuffer(r.slots, np.uint32), np.frombuffer(r.share, np.float32)) for r in rows]
    return fit_grades(features, np.array([r.grade for r in rows], np.int64), n_grades)


def grade_documents(docs: DataFrame, model: GradeModel, expected: str = "expected_grade",
                    top: str = "top_probability") -> DataFrame:
    """``docs`` with the expected grade and the probability of the top grade.

    A text without words, or NULL, is graded by the thresholds alone. An extra
    column named like a result gets the result under a name with ``_`` before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    expected = free_name(docs, expected)
    top, at = free_name(docs, top), docs.columns.index("text")

    def grade(batches):
        # Small parts keep the words known at a time, and so memory, few.
        for batch in (whole.slice(start, 2000) for whole in batches for start in range(0, whole.num_rows, 2000)):
            scores = [shared.value.score(*pair) for pair in text_features(batch.column(at).to_pylist())]
            above = shared.value.above(np.array(scores))
            yield (batch.append_column(expected, pa.array(above.sum(axis=1)))
                   .append_column(top, pa.array(above[:, -1])))

    return map_rows(docs, grade, T.StructType([*docs.schema.fields, T.StructField(expected, T.DoubleType()),
                                               T.StructField(top, T.DoubleType())]))


def keep_top_grade(docs: DataFrame, model: GradeModel, at_least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that have the top grade with a probability of
    ``at_least``, columns unchanged."""
    top = free_name(docs, "top_probability")
    graded = grade_documents(docs, model, free_name(docs, "expected_grade"), top)
    return graded.where(F.col(top) >= at_least).select(*(F.col(f"`{c}`") for c in docs.columns))


def safe_quality_grade(quality: Column, toxic: Column) -> Column:
    """Grade 2 for good and harmless documents, 1 with one fault, 0 with both."""
    return quality.cast("int") + 1 - toxic.cast("int")
