"""Keep the genre and release-year dashboard current while documents arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfscope.functions import (
    extract_quantity, is_blank, link_key, normalize_release_date, normalize_review, release_year, review_score,
    strip_symbols)
from shelfscope.streaming.common import batch_folders, run_available, run_continuously, table_stream, write_once

#: What a game adds to its group. Sums are kept as decimals, so taking a game
#: out again leaves no rounding error behind.
_MEASURES = {"price": "avg_price", "score": "avg_review_score", "ram": "avg_ram_required", "storage": "avg_storage_required"}
_SHARE = "game_tag string, release_year int, " + ", ".join(f"{m} double" for m in _MEASURES)
_SUMS = ("game_tag string, release_year int, total_games bigint, "
         + ", ".join(f"{m}_sum decimal(38,10), {m}_count bigint" for m in _MEASURES))


def dashboard_stream(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Games and unrounded means per genre and release year, each game counted
    with its latest crawl.

    A stateful step remembers the latest crawl of every game link. When a newer
    one arrives, it emits the old share of the game to be taken out and the new
    one to be added; after each batch the stored dashboard is the previous one
    with these changes. Late documents change nothing, and a restart goes on
    from the last finished batch. Documents without a link are left out, games
    whose latest crawl names no developer are not counted.
    """
    run_available(_writer(documents, root), f"{root}/_checkpoint")
    return current_dashboard(spark, root)


def game_shares(documents: DataFrame) -> DataFrame:
    """(link, crawled, doc_id, share): what each document would add to the
    dashboard as JSON, empty when it does not count."""
    share = F.struct(
        F.trim("game_tag").alias("game_tag"),
        release_year(normalize_release_date(F.col("release_date"))).alias("release_year"),
        F.col("final_price_number_discount").alias("price"),
        review_score(normalize_review(F.col("review_summary"))).alias("score"),
        extract_quantity(F.col("minimum_ram")).alias("ram"), extract_quantity(F.col("minimum_rom")).alias("storage"))
    return documents.where("link IS NOT NULL").select(
        link_key(F.col("link")).alias("link"), F.unix_micros("crawled_at").alias("crawled"), "doc_id",
        F.when(is_blank(strip_symbols(F.col("developer"))), "").otherwise(F.to_json(share)).alias("share"))


def _replace_shares(_, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a game's latest crawl; emit its share, and the replaced one with
    weight -1."""
    known = tuple(state.get) if state.exists else None
    latest = known
    for frame in frames:
        for row in zip(frame["crawled"].tolist(), frame["doc_id"], frame["share"]):
            if latest is None or row[:2] > latest[:2]:
                latest = row
    if latest != known:
        state.update(latest)
        changes = [(1, latest[2])] + ([(-1, known[2])] if known else [])
        yield pd.DataFrame([c for c in changes if c[1]], columns=["weight", "share"])


def _sums(changes: DataFrame) -> DataFrame:
    """The changes of each group's sums."""
    rows = changes.select("weight", F.from_json("share", _SHARE).alias("s")).select("weight", "s.*")
    amount = {m: F.col(m).cast("decimal(27,10)") * F.col("weight") for m in _MEASURES}
    return rows.groupBy("game_tag", "release_year").agg(
        F.sum("weight").alias("total_games"),
        *(c for m in _MEASURES for c in (
            F.sum(amount[m]).cast("decimal(38,10)").alias(f"{m}_sum"),
            F.sum(F.when(F.col(m).isNotNull(), F.col("weight")).otherwise(0)).alias(f"{m}_count"))))


def _stored_sums(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    batches = batch_folders(spark, f"{root}/dashboard", below)
    return spark.read.schema(_SUMS).parquet(batches[-1][1]) if batches else spark.createDataFrame([], _SUMS)


def _writer(documents: DataFrame, root: str):
    def store(changes: DataFrame, batch_id: int) -> None:
        both = _stored_sums(changes.sparkSession, root, batch_id).unionByName(_sums(changes))
        merged = both.groupBy("game_tag", "release_year").agg(
            *(F.sum(name).cast(kind).alias(name) for name, kind in both.dtypes[2:])).where("total_games > 0")
        write_once(merged, f"{root}/dashboard/batch={batch_id}")

    changes = game_shares(documents).groupBy("link").applyInPandasWithState(
        _replace_shares, "weight int, share string", "crawled long, doc_id string, share string", "update",
        GroupStateTimeout.NoTimeout)
    return changes.writeStream.outputMode("update").foreachBatch(store)


def current_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard after the last finished batch."""
    return _stored_sums(spark, root).select(
        "game_tag", "release_year", "total_games",
        *((F.col(f"{m}_sum").cast("double") / F.nullif(f"{m}_count", F.lit(0))).alias(name) for m, name in _MEASURES.items()))


def start_dashboard(documents: DataFrame, root: str, every: str = "1 minute"):
    """Update the dashboard continuously; read it with
    ``current_dashboard(spark, root)``."""
    return run_continuously(_writer(documents, root), f"{root}/_checkpoint", every)


def stream_tag_year_dashboard(spark: SparkSession, folder: str, root: str,
                              files_per_batch: int | None = None) -> DataFrame:
    return dashboard_stream(
        spark, table_stream(spark, folder, "crawl_items", files_per_batch=files_per_batch), root)
