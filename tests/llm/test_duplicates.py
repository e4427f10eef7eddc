"""Exact, near and passage duplicates against brute force on invented text."""

import hashlib
import random

from shelfscope.llm import common, components, exact_dedup, ngram_join, substring_dedup
from shelfscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string"


def words(rnd, count):
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(count))


def corpus():
    """Documents with copies, near copies and a shared passage (made up for
    these tests), and rows that are empty, NULL, short or very long."""
    rnd = random.Random(5)
    texts = [words(rnd, rnd.randint(30, 90)) for _ in range(12)]
    for base in texts[:4]:
        for _ in range(6):
            own = base.split()
            for _ in range(rnd.randint(0, 2)):
                own[rnd.randrange(len(own))] = words(rnd, 1)
            texts.append(" ".join(own))
    texts += [texts[0].upper(), texts[0], None, "", "  \n ", "one two", "ONE\ttwo", "ÉÀ ée", words(rnd, 30_000)]
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "taken") for i, t in rows], SCHEMA)


def test_exact_groups_match_a_dictionary(spark):
    rows = corpus()
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(data).hexdigest())
            for data, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(frame(spark, rows)).collect()} == want


def test_a_full_filter_changes_no_result(spark):
    df = frame(spark, corpus())
    want = {tuple(r) for r in exact_dedup.duplicate_groups(df).collect()}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(df, filter_bits=1 << 15).collect()} == want


def test_one_row_of_equal_texts_stays(spark):
    rows = [(1, "A b"), (2, "a B"), (2, "a B"), (None, "a b"), (None, None), (None, ""), (7, "other")]
    kept = exact_dedup.drop_exact_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect()) == [(0, ""), (2, "a b"), (7, "other")]
    assert sum(r.kept for r in exact_dedup.duplicate_groups(frame(spark, rows)).collect()) == 3


def shingles(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def test_near_copies_match_all_pairs(spark):
    rows = corpus()
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root) - 8


def test_small_tiles_lose_no_link(spark, monkeypatch):
    df = frame(spark, corpus())
    want = sorted(map(tuple, ngram_join.near_duplicates(df).collect()))
    monkeypatch.setattr(ngram_join, "TILE", 150)
    assert sorted(map(tuple, ngram_join.near_duplicates(df).collect())) == want


def test_near_copies_of_repeated_and_missing_ids(spark):
    text, other = "a b c d e f g h", "q r s t u v"
    df = frame(spark, [(3, text), (3, text), (5, text), (None, text), (9, None), (5, other), (None, other[2:]), (None, other[2:])])
    got = [tuple(r) for r in ngram_join.near_duplicates(df).collect()]
    assert sorted(got, key=repr) == sorted([(3, 4, 3), (3, 4, 3), (5, 4, 3), (None, 4, 3), (9, 0, 9), (5, 2, 5),
                                            (None, 1, None), (None, 1, None)], key=repr)
    # One text of document 5 is a near copy, the other is not, so both stay.
    assert sorted(r.doc_id or 0 for r in ngram_join.keep_one_per_group(df).collect()) == [0, 0, 0, 3, 3, 5, 5, 9]


def test_a_round_of_components_reads_its_links_few_times(spark, monkeypatch):
    reads = []

    def stored(df, name):
        reads.append(df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet"))
        return common.stored(df, name)

    monkeypatch.setattr(components, "stored", stored)
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 4)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert 0 < max(reads) <= 4


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60)]
    random.Random(1).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_a_shared_passage_is_found_and_cut(spark):
    rnd = random.Random(9)
    passage = words(rnd, 60)
    rows = [(i, f"{words(rnd, 50)} {passage} {words(rnd, 50)}" if i in (2, 6, 7) else words(rnd, 100))
            for i in range(10)] + [(10, None), (11, ""), (None, passage)]
    found = substring_dedup.repeated_passages(frame(spark, rows)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(6, 2), (7, 2)}
    texts = dict(rows)
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.start + r.length].decode() in f" {passage} "
    cut = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(frame(spark, rows)).collect()}
    assert len(cut) == 13 and cut[2].text == texts[2] and cut[10].text is None and cut[6].digest == "taken"
    assert len(cut[6].text) < len(texts[6]) - substring_dedup.PASSAGE + 1


def test_short_passages_are_found_up_to_their_ends(spark):
    """Each made-up passage of 51 words stands in two documents."""
    rnd = random.Random(21)
    shared = [words(rnd, 51) for _ in range(150)]
    rows = [(i, f"{words(rnd, 40)} <{i}<{shared[i % 150]}>{i}> {words(rnd, 40)}") for i in range(300)]
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(frame(spark, rows)).collect()}
    assert set(found) == set(range(150, 300))
    for i, r in found.items():
        assert r.first_doc_id == i - 150
        assert rows[i][1][r.start:r.start + r.length].strip("<>0123456789") == shared[i % 150]


def test_chunks_never_split_a_character():
    data = ("日本語のテキスト、" * 200).encode()
    ends = substring_dedup.chunk_ends(data).tolist()
    assert b"".join(data[a:b] for a, b in zip([0, *ends], ends)) == data
    for a, b in zip([0, *ends], ends):
        data[a:b].decode()


def test_empty_tables_give_no_rows(spark):
    empty = frame(spark, [])
    for job in (exact_dedup.duplicate_groups, exact_dedup.drop_exact_duplicates, ngram_join.near_duplicates,
                ngram_join.keep_one_per_group, substring_dedup.repeated_passages,
                substring_dedup.drop_repeated_passages):
        assert job(empty).collect() == []
