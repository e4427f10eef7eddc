"""Tokenising against the tokeniser library, and the training order."""

import glob
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from shelfscope.llm import bpe, training_order


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def texts():
    """Made-up texts with every kind of white space, digits, marks and scripts."""
    rnd = random.Random(3)
    parts = ["a", "It's", "we'll", " ", "  ", "\n", "\n\n", "\t", "\r\n", "42", "x9", "!?", "é", "日本", " ", " ",
             "\x1c", "\x00", "🙂", "'", "WORD", "́", "²"]
    return [None, "", " ", "\n", " a", "a ", "a  b", "a \n b", "a" * 30_000, *(
        "".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(400))]


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_by string").repartition(3)
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert list(got[i].token_ids) == encoding.encode_ordinary(text or ""), repr(text)
        assert bytes(got[i].decoded) == (text or "").encode()


def test_repeated_rows_and_missing_ids_stay(spark, ranks):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (None, None)], "doc_id long, text string")
    got = bpe.encode_documents(docs, ranks).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids)) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert bpe.encode_documents(docs.limit(0), ranks).collect() == []


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_the_order_is_a_permutation(count):
    places = training_order.permuted(np.arange(count), count, key=7)
    assert sorted(places.tolist()) == list(range(count))
    if count > 100:
        assert (places != training_order.permuted(np.arange(count), count, key=8)).mean() > 0.9
        assert abs(np.corrcoef(places, np.arange(count))[0, 1]) < 0.15


def test_shards_hold_every_document_at_fixed_places(spark, ranks, scratch):
    rows = [(i, t) for i, t in enumerate(texts()) if t is None or len(t) < 20_000]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    length, shard, end = 16, 50, len(ranks)
    sequences = training_order.token_sequences(docs, ranks, bpe.SPLIT_PATTERN, end, length)
    ordered = training_order.training_order(sequences, key=5, shard=shard)
    places = ordered.select("slot", "shard", "source", "number").collect()
    assert [r.slot for r in places] == list(range(len(places)))
    assert all(r.shard == r.slot // shard for r in places)
    training_order.write_shards(ordered, f"{scratch}/shards")
    files = sorted(glob.glob(f"{scratch}/shards/part-*"))
    assert len(files) == -(-len(places) // shard)
    stride, ids = 2 * length + 1, {}
    for r in places:
        with open(files[r.shard], "rb") as data:
            data.seek(r.slot % shard * stride)
            ids[r.source, r.number] = np.frombuffer(data.read(2 * length), "<u2").tolist()
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter(tuple(encoding.encode_ordinary(text or "")) for _, text in rows)
    got, sources = Counter(), {source for source, _ in ids}
    for source in sources:
        own = []
        for token in sum((ids[at] for at in sorted(ids) if at[0] == source), []):
            if token == end:
                got[tuple(own)] += 1
                own = []
            else:
                own.append(token)
        assert not own
    # Padding looks like empty documents at the end of each source.
    assert 0 <= got.pop(()) - want.pop(()) < length * len(sources)
    assert got == want


def processor_seconds(work):
    start = time.process_time()
    work()
    return time.process_time() - start


def test_words_are_encoded_without_a_thread_for_each(ranks):
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = [f"word{i}" for i in range(30_000)]
    batch = processor_seconds(lambda: encoding.encode_ordinary_batch(words, num_threads=1))
    assert 2 * processor_seconds(lambda: bpe._word_ids(words, encoding)) < batch


def test_sequences_travel_compressed(spark, ranks):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    sequences = training_order.token_sequences(docs, ranks, bpe.SPLIT_PATTERN, len(ranks), 16)
    plan = training_order.training_order(sequences, key=1)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = next(at for at, line in enumerate(plan) if "Repartition" in line) + 1
    assert "MapInArrow place" in plan[dealt] and "[shard#" in plan[dealt] and "rows#" in plan[dealt]


def test_reading_goes_on_from_any_sequence(spark, ranks, scratch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts()) if t is None or len(t) < 20_000], "doc_id long, text string")
    ordered = training_order.training_order(
        training_order.token_sequences(docs, ranks, bpe.SPLIT_PATTERN, len(ranks), 16), key=3, shard=50)
    training_order.write_shards(ordered, f"{scratch}/shards")
    want = [(r.shard, r.slot, bytes(r.tokens)) for r in ordered.collect()]
    for start in (0, 1, 49, 50, 137, len(want) - 1, len(want)):
        got = training_order.read_shards(spark, f"{scratch}/shards", 16, start).collect()
        assert sorted((r.shard, r.slot, bytes(r.tokens)) for r in got) == want[start:]


def test_no_documents_give_no_sequences(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sequences = training_order.token_sequences(docs, ranks, bpe.SPLIT_PATTERN, len(ranks))
    assert training_order.training_order(sequences, key=1).collect() == []
