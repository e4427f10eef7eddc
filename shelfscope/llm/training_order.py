"""Token sequences in a fixed random training order.

Shuffling a corpus by random sort keys must keep the keys to be repeatable.
Here a keyed permutation of 0 .. n - 1 computes the place of every sequence:
a Feistel network permutes the next power of four, and results beyond n are
permuted again until they fall below n. The inverse needs no table either.
Sequences are then dealt into shards of equal size by place; a reader that
stopped after k sequences goes on at byte k * stride of the order.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfscope.llm.common import binary_column, packed, stored, unpacked

#: Tokens of a sequence, and sequences of a shard (16 MB of 16-bit ids).
SEQUENCE = 512
SHARD = 16_384

#: Bytes of sequences that a task deals to the shards at a time.
DEALT_BYTES = 32_000_000

_ROUNDS = 6


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each ``index`` in a permutation of 0 .. ``count`` - 1."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    place = np.asarray(index, np.uint64).copy()
    walking = np.arange(len(place))
    while len(walking):
        left, right = place[walking] >> shift, place[walking] & mask
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xBF58476D1CE4E5B9) % 2 ** 64))
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        place[walking] = (left << shift) | right
        walking = walking[place[walking] >= count]
    return place.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], pattern: str, end_id: int,
                    length: int = SEQUENCE) -> DataFrame:
    """(source, number, tokens): the 16-bit ids of all documents, ``length`` to
    a sequence.

    Documents follow one another, each ended by ``end_id``, and are cut
    wherever a sequence is full, so padding only fills the last sequence of
    each task. ``source`` is the task that read the documents and ``number``
    counts its sequences. An empty or NULL text is an ``end_id`` alone; columns
    other than ``text`` are ignored. The result is stored, which fixes the numbers.
    """
    if max(end_id, *ranks.values()) >= 1 << 16:
        raise ValueError("the ids do not fit in 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))

    def encode(batches):
        import tiktoken
        known, split = shared.value
        encoding = tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=known, special_tokens={})
        source, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")

        def sequences(ids):
            count = len(ids) // length
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, source), pa.int64()), pa.array(np.arange(number, number + count), pa.int64()),
                 binary_column(ids[:count * length], np.arange(count + 1) * length)], names=["source", "number", "tokens"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                texts = [t or "" for t in batch.column(0).slice(start, 1000).to_pylist()]
                # One by one: the library's batch call pays for a thread at every text.
                lists = [encoding.encode_ordinary(text) for text in texts]
                for ids in lists:
                    ids.append(end_id)
                rest = np.concatenate([rest, np.fromiter(chain.from_iterable(lists), "<u2", sum(map(len, lists)))])
                yield sequences(rest)
                number += len(rest) // length
                rest = rest[len(rest) // length * length:]
        if len(rest):
            yield sequences(np.append(rest, np.full(length - len(rest), end_id, "<u2")))

    return stored(docs.select("text").mapInArrow(encode, "source long, number long, tokens binary"), "token_sequences",
                  **{"compression": "zstd", "parquet.compression.codec.zstd.level": 3})


def training_order(sequences: DataFrame, key: int, shard: int = SHARD) -> DataFrame:
    """(shard, slot, source, number, tokens): every sequence in training order.

    ``sequences`` comes from :func:`token_sequences`. Slots are 0 .. n - 1
    without gaps. Each partition of the result is one shard, sorted by slot.
    No sequences give no rows.
    """
    spark = sequences.sparkSession
    # One row for each task that wrote the table.
    sums = sorted(map(tuple, sequences.groupBy("source").count().collect()))
    offsets, total = {}, 0
    for source, count in sums:
        offsets[source], total = total, total + count
    shared = spark.sparkContext.broadcast(offsets)

    def deal(batches):
        rows = pa.Table.from_batches(batches).combine_chunks()
        before = np.array([shared.value[s] for s in rows["source"].to_pylist()], np.int64)
        slot = permuted(before + rows["number"].to_numpy(), total, key)
        order = np.argsort(slot)
        slot = slot[order]
        rows = rows.take(pa.array(order)).add_column(0, "slot", pa.array(slot)).combine_chunks().to_batches()[0]
        bounds = np.flatnonzero(np.diff(slot // shard, prepend=-1, append=-1))
        return pa.record_batch({
            "shard": pa.array(slot[bounds[:-1]] // shard, pa.int32()),
            "rows": pa.array([packed(rows.slice(a, b - a), 3) for a, b in zip(bounds, bounds[1:])], pa.binary())})

    def place(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= DEALT_BYTES:
                yield deal(held)
                held = []
        if sum(b.num_rows for b in held):
            yield deal(held)

    def put_in_order(batches):
        found = [unpacked(data) for batch in batches for data in batch.column("rows").to_pylist()]
        if found:
            rows = pa.concat_tables(found).sort_by("slot")
            yield from rows.add_column(0, "shard", pa.array((rows["slot"].to_numpy() // shard).astype(np.int32))
                                       ).to_batches(max_chunksize=1000)

    # Sequences travel compressed, all of a shard together: one by one they hardly shrink.
    return (sequences.mapInArrow(place, "shard int, rows binary")
            .repartitionById(max(1, -(-total // shard)), F.col("shard"))
            .mapInArrow(put_in_order, "shard int, slot long, source long, number long, tokens binary"))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard of :func:`training_order` as one file of raw ids.

    Every sequence takes its 16-bit little-endian ids and one line break, so
    sequence k of a shard starts at k * (2 * length + 1). File names sort in
    shard order. ``path`` must not exist yet.
    """
    (ordered.select(F.col("tokens").cast("string").alias("value")).write.mode("errorifexists")
     .option("lineSep", "\n").option("compression", "none").text(path))


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE, start: int = 0) -> DataFrame:
    """(shard, slot, tokens) of the sequences from slot ``start`` on, read from
    the files of :func:`write_shards` at their fixed stride.

    Shards before the one that holds ``start`` are not opened, so a training
    run that stopped after k sequences goes on with ``start`` = k. Each
    partition holds whole shards, sorted by slot.
    """
    stride = 2 * length + 1
    found = sorted((_shard_number(r.path), r.path, r.length // stride)
                   for r in spark.read.format("binaryFile").load(path).select("path", "length").collect() if r.length)
    firsts, total = {}, 0
    for shard, file, count in found:
        firsts[shard], total = total, total + count
    left = [file for shard, file, count in found if firsts[shard] + count > start]
    schema = "shard int, slot long, tokens binary"
    if not left:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(firsts)

    def cut(batches):
        for batch in batches:
            for file, data in zip(*(column.to_pylist() for column in batch.columns)):
                shard = _shard_number(file)
                first = shared.value[shard]
                for at in range(max(0, start - first), len(data) // stride, 1000):
                    slots = range(at, min(at + 1000, len(data) // stride))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(slots), pa.int32()), pa.array([first + k for k in slots], pa.int64()),
                         pa.array([data[k * stride:(k + 1) * stride - 1] for k in slots], pa.binary())],
                        names=["shard", "slot", "tokens"])

    return spark.read.format("binaryFile").load(left).select("path", "content").mapInArrow(cut, schema)


def _shard_number(file: str) -> int:
    return int(file.rsplit("/", 1)[1].split("-")[1])
