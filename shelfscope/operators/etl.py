"""The daily clean-up: the item collection into four warehouse tables.

Order matters and follows the warehouse's long-standing rules: symbols are
stripped before blank developers are dropped, ids are assigned to the
survivors, then processor tiers, reviews, dates, sizes, prices and tags are
normalized and filled, and the wide row is split into four tables that share
``game_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfscope.operators.cleaning import (
    assign_game_ids, clean_text_fields, impute_missing, with_cpu_tier,
    with_hardware_sizes, with_normalized_date,
)
from shelfscope.functions import normalize_review
from shelfscope.operators.numbering import number_rows, padded_id
from shelfscope.schemas import WAREHOUSE_COLUMNS


def clean_items(items: DataFrame, key: str = "doc_id", seed: int = 42,
                unicode: bool = False, cpu_whole_word: bool = False,
                date_default: str | None = "01/01/2025", units: bool = False,
                publisher_ids: str = "row", imputed_flags: bool = False,
                dedup_on=None, date_formats=()) -> DataFrame:
    """One wide, cleaned row per surviving item, with ``game_id``.

    Options keep the warehouse's rules by default and offer corrections:
    ``unicode`` keeps non-Latin letters, ``cpu_whole_word`` cuts processor
    lines only at the word ``or``, ``units`` converts MB/TB sizes,
    ``publisher_ids="publisher"`` gives one id per publisher, and
    ``dedup_on`` (a list of columns) keeps one item per value of those
    columns, the one with the largest key, since a repeated crawl appends
    every game again; items with a NULL in those columns are all kept. By
    default nothing is de-duplicated. ``date_formats`` adds release-date
    patterns read before the unknown-date default applies.
    """
    if dedup_on:
        rest = [c for c in items.columns if c not in dedup_on]
        complete = F.lit(True)
        for c in dedup_on:
            complete = complete & F.col(c).isNotNull()
        kept = items.filter(complete).groupBy(*dedup_on).agg(
            F.max_by(F.struct(*rest), F.col(key)).alias("_kept")) \
            .select(*dedup_on, "_kept.*").select(*items.columns)
        items = kept.unionByName(items.filter(~complete))
    survivors = clean_text_fields(items, unicode=unicode)
    keyed = assign_game_ids(survivors, order_by=key, per=publisher_ids)
    return normalize_items(keyed, key, seed, cpu_whole_word, date_default, units, imputed_flags, date_formats)


def normalize_items(items: DataFrame, key: str = "doc_id", seed: int = 42, cpu_whole_word: bool = False,
                    date_default: str | None = "01/01/2025", units: bool = False,
                    imputed_flags: bool = False, date_formats=()) -> DataFrame:
    """The rules that look at one item at a time, once it has its ids."""
    cleaned = with_cpu_tier(items, cpu_whole_word)
    cleaned = cleaned.withColumn("review_summary", normalize_review(F.col("review_summary")))
    cleaned = with_normalized_date(cleaned, date_default, date_formats)
    cleaned = with_hardware_sizes(cleaned, units)
    cleaned = impute_missing(cleaned, key=key, seed=seed, flags=imputed_flags)
    return cleaned


def number_new_items(items: DataFrame, start: int) -> DataFrame:
    """The surviving items of some days (column ``loaded_on``), cleaned, with
    game ids from ``start`` on in the order of day and ``doc_id``. The ids of a
    day therefore do not depend on whether later days are loaded with it."""
    numbered = number_rows(clean_text_fields(items), ["loaded_on", "doc_id"], "_n", start)
    return normalize_items(numbered.withColumns({"game_id": padded_id("GM", "_n"), "publisher_id": padded_id("PB", "_n")}))


def split_tables(cleaned: DataFrame) -> dict:
    """The four warehouse tables as projections of the cleaned rows."""
    return {name: cleaned.select(*cols) for name, cols in WAREHOUSE_COLUMNS.items()}


def wide_columns(imputed_flags: bool = False):
    cols = ["game_id", "publisher_id", "name", "game_tag", "release_date",
            "description", "developer", "publisher", "final_price_number_discount",
            "final_price_number_original", "review_summary", "cleaned_cpu",
            "minimum_ram_gb", "minimum_rom_gb"]
    if imputed_flags:
        cols += ["ram_imputed", "rom_imputed", "discount_imputed",
                 "original_imputed", "tag_imputed"]
    return cols


def run_etl(items: DataFrame, **options) -> dict:
    """Clean the collection and split it; returns the four tables plus
    ``"cleaned"``, the wide frame they are projected from."""
    cleaned = clean_items(items, **options).select(
        *wide_columns(options.get("imputed_flags", False)))
    tables = split_tables(cleaned)
    tables["cleaned"] = cleaned
    return tables
