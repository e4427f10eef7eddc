"""Byte-level BPE over a corpus: every distinct word is encoded once.

Text is cut before the white space in front of each word, where no match of
the split pattern can reach across, so a word's ids do not depend on its
neighbours. The steps are

1. documents are dealt into blocks, compressed;
2. every block lists its distinct words, which are shuffled by word;
3. each distinct word is encoded once and its ids go back to the blocks that
   hold it;
4. every block puts the ids of its documents together by word position.

Decoding looks the ids up in the token-byte table, which the vocabulary bounds.
"""

from __future__ import annotations

import base64
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from shelfscope.llm.common import binary_column, map_rows, packed, ranges, unpacked
from shelfscope.session import shuffle_partitions

#: The split pattern that belongs to the rank files of this vocabulary family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES = re.compile(r"\s\s")
#: The white space of the split pattern; Python's has more.
_WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

#: Bytes of text in a block; a task holds one at a time.
BLOCK_BYTES = 32_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def words_of(text: str) -> list[str]:
    """Words whose ids, one after another, are those of a line break and the
    text.

    A word goes with the white space before it, since the split pattern looks
    at no more than that. Most words follow one space, which is left out; a
    word that starts with a line break stands for itself, and one that starts
    with a space for what comes after it.
    """
    if not _SPACES.search("\n" + text):
        return ("\n" + text).replace("\n", " \n").split(" ")[1:]
    return ["\n", *(piece if piece[0] == "\n" else piece[1:] if piece[0] == " " and piece[1:2] not in _WHITE else " " + piece
                    for piece in _PIECES.findall(text))]


def _word_ids(words: list[str], encoding) -> list[list[int]]:
    """The ids of each word with the white space before it.

    Words go to the library one by one, since its batch call pays for a thread
    at every item, which takes many times as long as encoding a word.
    """
    return [encoding.encode_ordinary(w if w[:1] == "\n" else w[1:] if w[:1] == " " else " " + w) for w in words]


def _encoder(ranks: dict[bytes, int], pattern: str):
    import tiktoken
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _distinct_words(packed_texts: list[bytes], parts: int) -> tuple[list[str], np.ndarray]:
    """A block's distinct words ordered by hash, and the bounds of the parts
    that the hashes fall into. The order is the same each time, so a block
    need not be told again which words it asked for."""
    found = set()
    for data in packed_texts:
        for text in unpacked(data).column(1).to_pylist():
            found.update(words_of(text or ""))
    words = list(found)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    order = np.argsort(hashes)
    hashes, words = hashes[order], [words[at] for at in order.tolist()]
    if (hashes[1:] == hashes[:-1]).any():
        words.sort(key=lambda w: (xxhash.xxh3_64_intdigest(w), w))
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return words, np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _int_lists(flat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32)))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                     blocks: int | None = None) -> DataFrame:
    """(doc_id, token_ids array<int>) for every row of ``docs`` (doc_id, text).

    The ids are those of the whole text without special tokens; NULL and empty
    texts have no ids. Repeated rows stay repeated, a NULL doc_id is kept and
    other columns are ignored. The number of ``blocks`` follows from the size
    of the texts unless it is given.
    """
    spark = docs.sparkSession
    if not blocks:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        blocks = max(shuffle_partitions(spark), -(-size // BLOCK_BYTES))
    count = blocks
    shared = spark.sparkContext.broadcast((ranks, pattern))
    id_type = docs.schema["doc_id"].dataType

    def deal(batches):
        for batch in batches:
            block = batch.column(2).to_numpy()
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order])) + 1
            parts = np.split(order, cuts) if len(order) else []
            rows = batch.select([0, 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block[p[0]] for p in parts], pa.int32()),
                 pa.array([packed(rows.take(pa.array(p))) for p in parts], pa.binary())], names=["block", "packed"])

    def list_words(key, table):
        words, cuts = _distinct_words(table.column("packed").to_pylist(), count)
        parts = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "part": pa.array(parts, pa.int32()), "block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "packed": pa.array([packed(pa.record_batch({"word": pa.array(words[cuts[p]:cuts[p + 1]], pa.string())}))
                                for p in parts], pa.binary())})

    def encode(key, table):
        lists = [unpacked(data).column(0).combine_chunks() for data in table.column("packed").to_pylist()]
        words = pa.concat_arrays(lists).dictionary_encode()
        ids = _word_ids(words.dictionary.to_pylist(), _encoder(*shared.value))
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        tokens = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        starts, places, done, answers = np.cumsum(sizes) - sizes, words.indices.to_numpy(), 0, []
        for asked in map(len, lists):
            own = places[done:done + asked]
            done += asked
            answers.append(packed(pa.record_batch({"ids": _int_lists(tokens[ranges(starts[own], sizes[own])], sizes[own])})))
        return pa.table({"part": pa.array([key[0].as_py()] * len(answers), pa.int32()), "block": table.column("block"),
                         "packed": pa.array(answers, pa.binary())})

    def reassemble(texts, dictionary):
        index = {word: at for at, word in enumerate(_distinct_words(texts.column("packed").to_pylist(), count)[0])}
        lists = pa.concat_arrays([unpacked(data).column(0).combine_chunks()
                                  for data in dictionary.sort_by("part").column("packed").to_pylist()])
        tokens, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        out = []
        for data in texts.column("packed").to_pylist():
            rows = unpacked(data)
            for batch in rows.to_batches(max_chunksize=512):
                words = [words_of(text or "") for text in batch.column(1).to_pylist()]
                places = np.fromiter((index[w] for doc in words for w in doc), np.int64, sum(map(len, words)))
                per_word = sizes[places]
                ids = tokens[ranges(starts[places], per_word)]
                firsts = np.cumsum([0, *map(len, words)])
                bounds = np.concatenate([[0], np.cumsum(per_word)])[firsts]
                keep = np.ones(len(ids), bool)
                keep[bounds[:-1]] = False  # the line break that words_of puts in front
                out.append(pa.record_batch([batch.column(0), _int_lists(ids[keep], np.diff(bounds) - 1)],
                                           names=["doc_id", "token_ids"]))
        return pa.Table.from_batches(out)

    dealt = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int"))
             .mapInArrow(deal, "block int, packed binary"))
    words = dealt.groupBy("block").applyInArrow(list_words, "part int, block int, packed binary")
    encoded = words.groupBy("part").applyInArrow(encode, "part int, block int, packed binary")
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return dealt.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(reassemble, schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes of its ``token_ids``.

    The token-byte table is sent to every executor; the vocabulary bounds it.
    NULL ids give NULL. An id outside the vocabulary raises an error.
    """
    tokens = sorted(ranks, key=ranks.get)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), sizes))
    at = encoded.columns.index("token_ids")

    def decode(batches):
        data, sizes = shared.value
        starts = np.cumsum(sizes) - sizes
        for whole in batches:
            for begin in range(0, whole.num_rows, 128):
                batch = whole.slice(begin, 128)
                lists = batch.column(at)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                bounds = np.append(0, np.cumsum(sizes[ids]))[np.append(0, ends)]
                values = binary_column(data[ranges(starts[ids], sizes[ids])], bounds)
                yield batch.append_column("decoded", pc.if_else(lists.is_valid(), values, None))

    return map_rows(encoded, decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
