"""Dense, gapless row numbers in a global sort order without a single-task
window.

A global ``row_number()`` sends every row to one task. Instead only the sort
key is range-partitioned and sorted within each range; each range is counted
(one small aggregate, one row per range), the running offsets are broadcast
back (their size is bounded by the number of ranges), and a key's number is
its range offset plus its position inside the range. Positions come from
``monotonically_increasing_id``, whose low 33 bits count rows within a
partition. The (key, range, position) rows are checkpointed once to the
shared checkpoint folder, so counting and numbering read the same
materialized ranges and agree by construction, also when executors are lost;
the numbers are then joined back to the rows on the key. The result is the key's rank in the global order, independent of how
the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.session import ensure_checkpoint_dir, run_dir, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def number_keys(keys: DataFrame, key: str, out: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """``(key, out)`` for a frame of unique keys: 0, 1, 2, ... in ascending
    key order (binary order for text)."""
    spark = keys.sparkSession
    n = partitions or shuffle_partitions(spark)
    ensure_checkpoint_dir(spark)
    ranged = (keys.select(key).repartitionByRange(n, F.col(key))
              .sortWithinPartitions(key)
              .select(key, F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part", "left").select(
        key, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).alias(out))


def number_rows(df: DataFrame, order_by: list[str], out: str = "row_number", start: int = 0) -> DataFrame:
    """Add ``out``: start, start + 1, ... in ascending ``order_by`` order.

    Unlike :func:`dense_number` this also numbers rows that repeat a key, in
    any order among themselves. The sorted rows are stored, which fixes the
    numbers, and nothing has to be joined back.
    """
    spark = df.sparkSession
    path = run_dir(spark, "numbered_rows")
    (df.repartitionByRange(shuffle_partitions(spark), *order_by).sortWithinPartitions(*order_by)
     .withColumns({"_part": F.spark_partition_id(),
                   "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))}).write.parquet(path))
    ranged = spark.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.lit(start) + F.col("_offset") + F.col("_pos")).drop("_part", "_pos", "_offset"))


def dense_number(df: DataFrame, order_by: str, out: str = "row_number",
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... in ascending ``order_by``, which must be
    unique and not NULL."""
    return df.join(number_keys(df, order_by, out, partitions), order_by)


def padded_id(prefix: str, number, width: int = 8):
    """``prefix`` + number zero-padded to at least ``width`` digits, never cut
    (0 gives GM00000000, 1234567890 gives GM1234567890)."""
    num = F.col(number) if isinstance(number, str) else number
    text = num.cast("string")
    return F.concat(F.lit(prefix),
                    F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0")))
