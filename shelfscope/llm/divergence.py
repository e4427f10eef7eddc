"""How far the vocabularies of a corpus' sources are apart.

Comparing the term counts of every two sources term by term costs the whole
vocabulary for each pair. But most terms are rare and share their counts with
many others. So the vocabulary is ordered by its counts, which puts equal ones
side by side, and each source's column of counts is stored as runs. For a pair
of sources the run boundaries are intersected: between two of them neither
count changes, so what one term adds is computed once and multiplied by the
length of the stretch.

Shares are whole numbers, billionths of all counted terms with one added to
each term, so all results are exact.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfscope.llm.common import stored

#: Distinct terms that a task counts before it hands them on.
HELD = 500_000

_SCALE = 1_000_000_000
#: Letters stay, A-Z in lower case; all other ASCII characters end a term.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs): the occurrences of each term in a
    source and the documents that have it. Each source also has one row with
    an empty term."""
    def rows(held):
        for (lang, source), (uses, within) in held.items():
            terms = list(uses)
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                     pa.array(part, pa.binary()).cast(pa.string()), pa.array([uses[t] for t in part], pa.int64()),
                     pa.array([within[t] for t in part], pa.int64())], names=["lang", "source", "term", "uses", "docs"])

    def tally(batches):
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split(b" ")
                uses, within = held.setdefault((lang, source), (Counter(), Counter()))
                uses.update(terms)
                within.update(set(terms))
                uses[b""] = 0
            if sum(len(uses) for uses, _ in held.values()) > HELD:
                yield from rows(held)
                held = {}
        yield from rows(held)

    texts = docs.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), "text")
    return (texts.mapInArrow(tally, "lang string, source string, term string, uses long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (uses + 1) / (total + terms)), exactly."""
    wide = (uses + 1).cast("decimal(28,0)") * F.lit(_SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + terms).cast("decimal(20,0)"))


def distance(own: Column, other: Column) -> Column:
    """floor((own - other)^2 / other)."""
    return F.call_function("div", (own - other) * (own - other), other)


def _shares(uses: np.ndarray, total: int, terms: int) -> np.ndarray:
    """:func:`share` of an array; long division, three digits at a time,
    keeps every step within 64 bits."""
    below = total + terms
    result, rest = np.divmod(uses + 1, below)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        result = result * 1000 + digits
    return result + 1


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the runs of equal values, and their values."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column))
    return ends, column[ends - 1]


def _pair_values(counts: np.ndarray, weights: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """What the terms add to each pair of sources: ``counts`` has one row for
    each distinct set of counts, which ``weights`` terms share."""
    before = np.append(0, np.cumsum(weights))
    columns = []
    for at, total in enumerate(totals):
        ends, uses = _runs(counts[:, at])
        columns.append((ends, _shares(uses, total, terms)))
    values = np.zeros((len(totals), len(totals)), np.int64)
    for a, (ends, own) in enumerate(columns):
        for b, (other_ends, other) in enumerate(columns[:a]):
            cuts = np.union1d(ends, other_ends)
            p, q = own[np.searchsorted(ends, cuts)], other[np.searchsorted(other_ends, cuts)]
            length = np.diff(before[np.append(0, cuts)])
            squares = (p - q) ** 2
            values[a, b] = (squares // q * length).sum()
            values[b, a] = (squares // p * length).sum()
    return values


def _pairs(kept: DataFrame, sources: dict[str, dict[str, int]], sizes: dict[str, int]) -> DataFrame:
    """(lang, source, item, value) of every two sources with counted terms."""
    shared = kept.sparkSession.sparkContext.broadcast((sources, sizes))

    def compare(batches):
        (totals, terms), sums = shared.value, {}
        for batch in batches:
            langs, weights = batch.column(0).to_pylist(), batch.column(3).to_numpy()
            starts = [at for at in range(len(langs)) if not at or langs[at] != langs[at - 1]]
            for start, end in zip(starts, [*starts[1:], len(langs)]):
                lang = langs[start]
                places = {source: at for at, source in enumerate(totals[lang])}
                step = max(1, 4_000_000 // len(places))
                for at in range(start, end, step):
                    names, uses = (batch.column(k).slice(at, min(step, end - at)) for k in (1, 2))
                    counts = np.zeros((len(names), len(places)), np.int64)
                    row = np.repeat(np.arange(len(names)), names.value_lengths().to_numpy())
                    counts[row, [places[s] for s in names.flatten().to_pylist()]] = uses.flatten().to_numpy()
                    found = _pair_values(counts, weights[at:at + len(names)], list(totals[lang].values()), terms[lang])
                    sums[lang] = sums.get(lang, 0) + found
        for lang, values in sums.items():
            names = list(totals[lang])
            for source, row in zip(names, values):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names), pa.string()), pa.array([source] * len(names), pa.string()),
                     pa.array(names, pa.string()), pa.array(row)], names=["lang", "source", "item", "value"])

    alike = kept.groupBy("lang", "sources", "uses").agg(F.count(F.lit(1)).alias("terms"))
    return (alike.sortWithinPartitions("lang", "uses", "sources").select("lang", "sources", "uses", "terms")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language
    differs from the others and from the whole language.

    ``docs`` has lang, source (NULL is an empty name) and text; other columns
    are ignored and repeated rows count again. Terms are runs of letters, any
    non-ASCII character being one, with A-Z lower-cased; those in fewer than
    ``least_docs`` documents of their language are left out. With p and q the
    shares of a term in two texts (see :func:`share`), it adds
    floor((p - q)^2 / q).

    Part ``pair`` has a row for each other source of the language, with the sum
    over all terms. Part ``term`` has the ``top_terms`` terms of the source that
    are more frequent there than in the language. Ranks go by falling value,
    then by item. The result has a row for every two sources, which also
    bounds what is sent to tasks: one number for each source.
    """
    counts = stored(term_counts(docs), "term_counts")
    kept = stored(counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("total"),
        F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("by_source"))
        .where(F.col("docs") >= least_docs)
        .select("lang", "term", "total", F.col("by_source.source").alias("sources"), F.col("by_source.uses").alias("uses")),
        "kept_terms")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    by_source = kept.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "uses")).alias("own")).select(
        "lang", F.col("own.sources").alias("source"), "term", "total", F.col("own.uses").alias("uses"))
    totals = stored(counts.where("term = ''").select("lang", "source")
                    .join(by_source.groupBy("lang", "source").agg(F.sum("uses").alias("source_total")), ["lang", "source"], "left")
                    .join(sizes, "lang", "left").na.fill(0), "source_totals")

    known: dict[str, dict[str, int]] = {}
    terms = {}
    for row in totals.orderBy("lang", "source").toLocalIterator():
        known.setdefault(row.lang, {})[row.source] = row.source_total
        terms[row.lang] = row.terms
    names = totals.select("lang", "source")
    pairs = (names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(_pairs(kept, known, terms), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    own = share(F.col("uses"), F.col("source_total"), F.col("terms"))
    whole = share(F.col("total"), F.col("lang_total"), F.col("terms"))
    marked = (by_source.where("uses > 0").join(totals, ["lang", "source"]).withColumn("own", own).withColumn("whole", whole)
              .where("own > whole").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           distance(F.col("own"), F.col("whole")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
