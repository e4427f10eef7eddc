"""From raw documents to clean, tokenised training text.

Each stage takes (spark, docs, folder): the documents that the stage before
kept, and the folder with the tables that steer it. All but the last return
documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import jobs
from shelfscope.llm.common import stored
from shelfscope.sources.tables import read_table

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good and harmless documents", jobs.keep_good),
    ("one of equal texts", jobs.keep_distinct),
    ("one of near copies", jobs.keep_one_near_copy),
    ("no benchmark passages", jobs.keep_unleaked),
    ("token ids", jobs.tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored for the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
