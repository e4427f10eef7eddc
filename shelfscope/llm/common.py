"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import run_dir, shuffle_partitions


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so
    that several consumers see the same rows and a lost executor costs no
    recomputation. ``options`` are those of Spark's Parquet writer."""
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of rows to one fact row per ``key``, spread for hot groups.

    ``size`` is a column of ``groups`` with the number of rows of each. Groups
    with a thousandth of all rows are a thousand at most; only their keys are
    broadcast, and their rows and a copy of their facts are spread over as
    many parts as there are shuffle partitions. ``groups`` is read three
    times, so it should be a stored table.
    """
    parts = shuffle_partitions(rows.sparkSession)
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * 1000 >= total
    keys = groups.where(hot).select(F.col(key).alias("_key"), F.lit(True).alias("_hot"))
    spread = (rows.join(F.broadcast(keys), F.col(key) == F.col("_key"), "left")
              .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(0).cast("int"))
              .drop("_key", "_hot"))
    copies = groups.withColumn("_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(parts - 1)))
                                                  .otherwise(F.array(F.lit(0)))))
    return spread.join(copies, [key, "_salt"]).drop("_salt")


def map_rows(df: DataFrame, work: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` for work that goes by the position of columns, whose
    names may then hold dots."""
    return df.toDF(*(f"c{at}" for at in range(len(df.columns)))).mapInArrow(work, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per slice ``bounds[i]:bounds[i + 1]`` of ``flat``."""
    offsets = (bounds * flat.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
                                 ).cast(pa.binary())


def joined(column, dtype) -> np.ndarray:
    """The numbers held by a column of binary values, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def packed(batch: pa.RecordBatch, level: int = 1) -> bytes:
    """The rows of a batch, compressed; :func:`unpacked` reads them."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()
