"""Tables of sorted 64-bit hashes that workers map into memory.

A table lies in the shared folder as files of plain arrays: the keys in
ascending order, then one array for each column. The leading bits of a key
tell its file, so the files follow each other in key order and a key's place
in the whole table can serve as its number. Looking up sorted keys touches
only the pages that hold them, however large the table is.

Where the shared folder is mounted on the workers, they map its files. Files
in other stores are first copied to every executor.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from shelfscope.llm.common import binary_column, joined
from shelfscope.session import run_dir, shuffle_partitions

#: Keys of a file at most, on average.
FILE_KEYS = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_HALF = np.uint64(32)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """An evenly scattered key for every pair of numbers below 2 ** 32; no two
    pairs share one."""
    keys = ((first.astype(np.uint64) << _HALF) | second.astype(np.uint64)) * _ODD
    return (keys ^ (keys >> _HALF)) * _ODD


def pairs_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that :func:`pair_keys` made the keys of."""
    pairs = keys * _ODD_INVERSE
    pairs = (pairs ^ (pairs >> _HALF)) * _ODD_INVERSE
    return (pairs >> _HALF).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def file_count(spark, keys: int) -> int:
    """Files for a table of up to ``keys`` keys."""
    return max(shuffle_partitions(spark), -(-keys // FILE_KEYS))


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in ascending order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)]


def sorted_run(files: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Ascending keys and their values, as one row for each file they go to."""
    goes = ((keys >> _HALF) * np.uint64(files) >> _HALF).astype(np.int64)
    cuts = np.searchsorted(goes, np.arange(files + 1))
    used = np.flatnonzero(np.diff(cuts))
    bounds = np.append(cuts[used], cuts[-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(binary_column(column, bounds) for column in (keys, *values))],
        names=["file", "keys", *(f"v{k}" for k in range(len(values)))])


def run_schema(values: int) -> str:
    """The schema of :func:`sorted_run`."""
    return ", ".join(["file int", "keys binary", *(f"v{k} binary" for k in range(values))])


class HashArrays:
    """A stored table of sorted keys: ``find`` gives places, ``take`` values."""

    def __init__(self, files: list[str], sizes: list[int], columns: dict[str, str], copied: bool):
        self.files, self.columns, self.copied = files, {"key": "u8", **columns}, copied
        width = sum(np.dtype(t).itemsize for t in self.columns.values())
        self.starts = np.cumsum([0, *((size - 1) // width for size in sizes)])
        self._open = {}

    def __len__(self) -> int:
        return int(self.starts[-1])

    def __getstate__(self):
        return {**self.__dict__, "_open": {}}

    def arrays(self, file: int) -> dict[str, np.ndarray]:
        """The mapped arrays of one file."""
        if file not in self._open:
            count = int(self.starts[file + 1] - self.starts[file])
            path = SparkFiles.get(os.path.basename(self.files[file])) if self.copied else self.files[file]
            data, at, found = np.asarray(np.memmap(path, np.uint8, "r")) if count else np.zeros(0, np.uint8), 0, {}
            for name, dtype in self.columns.items():
                end = at + count * np.dtype(dtype).itemsize
                found[name], at = data[at:end].view(dtype), end
            self._open[file] = found
        return self._open[file]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key in the table, -1 where it is missing."""
        wanted, inverse = np.unique(keys, return_inverse=True)
        places = np.full(len(wanted), -1)
        count = len(self.files)
        cuts = np.searchsorted((wanted >> _HALF) * np.uint64(count) >> _HALF, np.arange(count + 1, dtype=np.uint64))
        for file in np.flatnonzero(np.diff(cuts)):
            own, asked = self.arrays(file)["key"], wanted[cuts[file]:cuts[file + 1]]
            if len(own):
                at = np.minimum(np.searchsorted(own, asked), len(own) - 1)
                places[cuts[file]:cuts[file + 1]] = np.where(own[at] == asked, at + self.starts[file], -1)
        return places[inverse]

    def take(self, places: np.ndarray, *names: str) -> list[np.ndarray]:
        """The values of each named column at the places; 0 at place -1."""
        wanted, inverse = np.unique(places, return_inverse=True)
        found = [np.zeros(len(wanted), self.columns[name]) for name in names]
        cuts = np.searchsorted(wanted, self.starts)
        for file in np.flatnonzero(np.diff(cuts)):
            own, at = self.arrays(file), slice(cuts[file], cuts[file + 1])
            for values, name in zip(found, names):
                values[at] = own[name][wanted[at] - self.starts[file]]
        return [values[inverse] for values in found]

    def over_files(self, spark, work: Callable[[dict[str, np.ndarray], int], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
        """The rows that ``work`` makes of each file's arrays and the place of
        its first key, one task for each file."""
        def visit(batches):
            for batch in batches:
                for file in batch.column(0).to_pylist():
                    yield from work(self.arrays(file), int(self.starts[file]))

        return spark.range(0, len(self.files), 1, len(self.files)).mapInArrow(visit, schema)


def store_sums(runs: DataFrame, name: str, files: int, columns: dict[str, str], least: int = 0) -> HashArrays:
    """Merge rows of :func:`sorted_run` into a stored table.

    Values of equal keys are added up. Keys whose first value stays below
    ``least`` are left out. ``columns`` names the values and their types.
    """
    spark = runs.sparkSession
    types = list(columns.values())

    def merge(batches):
        parts = [[np.zeros(0, t)] for t in ("u8", *types)]
        for batch in batches:
            for at, (part, dtype) in enumerate(zip(parts, ("u8", *types)), 1):
                part.append(joined(batch.column(at), dtype))
        keys, *values = summed(*(np.concatenate(part) for part in parts))
        if least and values:
            stay = values[0] >= least
            keys, values = keys[stay], [v[stay] for v in values]
        data = b"".join([keys.tobytes(), *(v.astype(t).tobytes() for v, t in zip(values, types))])
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])

    path = run_dir(spark, name)
    (runs.repartitionById(files, F.col("file")).mapInArrow(merge, "data binary")
     .select(F.col("data").cast("string")).write.option("compression", "none").text(path))
    places, sizes, copied = [""] * files, [1] * files, False
    for uri, size in spark.read.format("binaryFile").load(path).select("path", "length").collect():
        place = urlparse(uri)
        file = int(os.path.basename(place.path).split("-")[1])
        places[file], sizes[file] = unquote(place.path), size
        if place.scheme not in ("", "file"):
            copied = True
            spark.sparkContext.addFile(uri)
    return HashArrays(places, sizes, columns, copied)
