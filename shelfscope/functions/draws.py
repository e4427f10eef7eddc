"""Repeatable pseudo-random draws keyed by a row's own identity.

``rand()`` depends on partitioning and task order; these draws depend only on
a seed, the column being filled and the row's key, so reruns and any
partitioning give the same values."""

from pyspark.sql import Column, functions as F


def keyed_hash(key: Column, column: str, seed: int = 42) -> Column:
    """An integer in [0, 2^32) from the first 8 hex digits of
    md5("seed|column|key")."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(column), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_uniform(key: Column, column: str, low: float, high: float,
                  scale: int, seed: int = 42) -> Column:
    """A draw from low..high in steps of 10^-scale."""
    unit = 10 ** scale
    lo, span = round(low * unit), round((high - low) * unit)
    steps = F.lit(lo) + F.pmod(keyed_hash(key, column, seed), F.lit(span + 1))
    return (steps / F.lit(float(unit))).cast("double")


def keyed_choice(key: Column, column: str, choices, seed: int = 42) -> Column:
    """One of ``choices`` picked by the keyed hash."""
    arr = F.array(*[F.lit(x) for x in choices])
    return F.element_at(arr, (F.pmod(keyed_hash(key, column, seed), F.lit(len(choices))) + 1).cast("int"))
