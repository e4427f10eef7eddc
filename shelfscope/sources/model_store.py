"""Fitted models, kept by what they were fitted on.

A model is stored below the shared folder under a key made of its input's
digest and its settings. Jobs that need the same model later, also in another
session, read it instead of fitting again, and so agree on its numbering.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from shelfscope.session import shared_dir
from shelfscope.sources.catalog_store import complete_folders


def stored_model(spark: SparkSession, key: str, fit: Callable[[], str]) -> str:
    """The model text stored under ``key``; ``fit`` makes it the first time."""
    folder = f"{shared_dir(spark)}/shelfscope/models/{key}"
    if not complete_folders(spark, folder):
        spark.createDataFrame([(fit(),)], "model string").coalesce(1).write.text(f"{folder}/{uuid.uuid4().hex}")
    # Of models that several sessions stored at once, all read the first.
    return spark.read.text(f"{folder}/{complete_folders(spark, folder)[0]}", wholetext=True).first()[0].strip()
