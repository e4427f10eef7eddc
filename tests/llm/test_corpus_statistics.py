"""Source divergence, the language model and phrases against brute force on
invented texts."""

import collections
import functools
import math
import random
import re

import numpy as np
import pytest

from shelfscope.llm import divergence, hash_arrays, language_model, phrases

SCHEMA = "doc_id long, lang string, source string, text string, uses string"


def corpus():
    """Made-up texts in two languages, with odd rows and repeats."""
    rnd = random.Random(11)
    known = ["the", "of", "New", "york", "city", "état", "x1y", "日本", "a", "Sun", "set", "don't"]
    rows = []
    for i in range(240):
        own = rnd.choices(known, range(12, 0, -1), k=rnd.randint(0, 60))
        for at in range(0, len(own) - 4, 7):
            own[at:at + 3] = ["New", "York", "City"]
        text = "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in own)
        rows.append((i, rnd.choice(["en", "en", "fr"]), rnd.choice(["a", "b", "b", "é", None]), text))
    rows += [(240, None, "x", None), (241, "en", "only", ""), (242, "de", "b", "Wort"), (243, "de", None, "..."),
             (None, None, None, "the of"), (5, *rows[5][1:]), (5, *rows[5][1:]), (244, "und", "a", "the of " * 9000)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "taken") for r in rows], SCHEMA).repartition(3)


def lower(text):
    return (text or "").encode().lower().decode()


def expected_divergence(rows):
    uses, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for (lang, source) in uses:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        whole = collections.Counter()
        for (other, _), counts in uses.items():
            if other == lang:
                whole.update(counts)

        def shares(counts):
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}

        p, parts = shares(uses[lang, source]), {"pair": [], "term": []}
        for other in (s for at, s in uses if at == lang and s != source):
            q = shares(uses[lang, other])
            parts["pair"].append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        q = shares(whole)
        parts["term"] = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if uses[lang, source][t] and p[t] > q[t]]
        for part, found in parts.items():
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)}
    return out


def test_divergence_matches_a_count_of_all_terms(spark):
    rows = corpus()
    got = divergence.source_divergence(frame(spark, rows))
    assert {tuple(r) for r in got.collect()} == expected_divergence(rows)
    assert divergence.source_divergence(frame(spark, rows[:0])).collect() == []


def test_shares_stay_exact_for_large_counts():
    uses, total, terms = [0, 7, 3 * 10 ** 12, 9 * 10 ** 14], 10 ** 15, 12345
    assert divergence._shares(np.array(uses), total, terms).tolist() == [
        1 + 10 ** 9 * (u + 1) // (total + terms) for u in uses]


def expected_phrases(rows, top):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, _, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(own[k:k + size]) for k in range(len(own) - size + 1))
    out = []
    for lang, uses in counts.items():
        found = []
        for phrase, a in uses.items():
            if len(phrase) == 1 or a < 10 or any(
                    len(p) > len(phrase) and n >= 10 and 100 * n >= 50 * a and phrase in (p[:2], p[1:]) for p, n in uses.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (uses[phrase[:k]] * uses[phrase[k:]]), k, uses[phrase[:k]], uses[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_match_a_count_of_all(spark, top):
    rows = corpus()
    got = phrases.collocations(frame(spark, rows), top=top)
    want = expected_phrases(rows, top)
    assert len(want) > 5 and sorted(map(tuple, got.collect())) == want


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(frame(spark, [])).collect() == []


def test_a_small_trie_counts_like_a_dictionary():
    keys = np.random.default_rng(1).integers(0, 400, 20_000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    trie, got, runs = phrases.PhraseTrie(3, burst=5, held=100), collections.Counter(), 0
    for part in np.split(keys, 40):
        for run in trie.add(part):
            runs += 1
            for found, counts in zip(run.column(1).to_pylist(), run.column(2).to_pylist()):
                assert (np.diff(np.frombuffer(found, np.uint64).astype(object)) > 0).all()
                got.update(dict(zip(np.frombuffer(found, np.uint64).tolist(), np.frombuffer(counts, np.int64).tolist())))
    for run in trie.rest():
        for found, counts in zip(run.column(1).to_pylist(), run.column(2).to_pylist()):
            got.update(dict(zip(np.frombuffer(found, np.uint64).tolist(), np.frombuffer(counts, np.int64).tolist())))
    assert runs and got == collections.Counter(keys.tolist())


def test_pair_keys_can_be_read_back():
    first, second = np.array([0, 1, 2 ** 32 - 1, 7]), np.array([0, 2 ** 32 - 1, 5, 7])
    assert [p.tolist() for p in hash_arrays.pairs_of(hash_arrays.pair_keys(first, second))] == [first.tolist(), second.tolist()]


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


class Smoothed:
    """The same model from dictionaries."""

    def __init__(self, texts):
        self.pairs, self.uses = collections.Counter(), collections.Counter()
        for text in texts:
            own = tokens(text)
            self.uses.update(own)
            self.pairs.update(zip([b"", *own], own))
        self.before = collections.Counter(w for _, w in self.pairs)
        self.cut = language_model.discounts([list(self.pairs.values()).count(k) for k in (1, 2, 3, 4)])
        self.word_cut = language_model.discounts([list(self.before.values()).count(k) for k in (1, 2, 3, 4)])

    def word(self, w):
        free = sum(self.word_cut[min(n, 3)] for n in self.before.values()) / len(self.pairs)
        return (self.before[w] - self.word_cut[min(self.before[w], 3)]) / len(self.pairs) + free / (len(self.uses) + 1)

    def chance(self, v, w):
        if not self.uses[v]:
            return self.word(w)
        free = sum(self.cut[min(n, 3)] for (a, _), n in self.pairs.items() if a == v) / self.uses[v]
        return (self.pairs[v, w] - self.cut[min(self.pairs[v, w], 3)]) / self.uses[v] + free * self.word(w)


def test_scores_match_a_model_of_dictionaries(spark):
    rows = corpus()
    train, docs = rows[:150], rows[100:]
    model = language_model.train_model(frame(spark, train))
    want = Smoothed([r[3] for r in train])
    total, different = sum(want.uses.values()), len(want.uses)
    assert model.tokens == total and len(model.words) == different
    for v in (b"the", b"", b"never seen"):
        assert sum(want.chance(v, w) for w in [*want.uses, b"unknown"]) == pytest.approx(1)
    got = language_model.score_documents(frame(spark, docs), model).collect()
    assert len(got) == len(docs)
    texts = {r[0]: r[3] for r in docs}
    known = functools.cache(want.chance)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(want.uses[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((want.uses[w] + .5) / (total + .5 * (different + 1))) for w in own))
        assert r.score == pytest.approx(sum(math.log10(known(v, w)) for v, w in zip([b"", *own], own)))


def test_held_out_texts_of_the_same_kind_are_likelier(spark):
    rnd = random.Random(3)
    follows = {w: rnd.sample(range(50), 3) for w in range(50)}

    def text():
        own = [rnd.randrange(50)]
        for _ in range(80):
            own.append(rnd.choice(follows[own[-1]]))
        return " ".join(f"w{w}" for w in own)

    rows = [(i, None, None, text()) for i in range(200)]
    shuffled = [(i + 1000, None, None, " ".join(rnd.sample(t.split(), 81))) for i, _, _, t in rows[150:]]
    model = language_model.train_model(frame(spark, rows[:150]))
    got = {r.doc_id: r.score / r.n_tokens for r in language_model.score_documents(frame(spark, rows[150:] + shuffled), model).collect()}
    assert all(got[i] > got[i + 1000] + 0.5 for i in range(150, 200))


def test_a_model_of_no_texts_scores_every_text(spark):
    model = language_model.train_model(frame(spark, []))
    got = language_model.score_documents(frame(spark, [(1, None, None, "a b"), (2, None, None, None)]), model).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got} == {
        (1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)}
    assert language_model.score_documents(frame(spark, []), model).collect() == []
