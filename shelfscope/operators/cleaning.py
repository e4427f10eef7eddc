"""Cleaning of the crawler's item collection, one rule per operator.

Each operator takes the collection (or any frame with the item columns and a
key) and returns a frame; they compose in the daily clean-up (``etl``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfscope.functions import (
    cpu_tier as cpu_tier_expr, extract_quantity, is_blank, keyed_choice,
    keyed_uniform, normalize_release_date, normalize_review, release_year,
    review_score, strip_symbols,
)
from shelfscope.functions.prices import clean_number
from shelfscope.operators.numbering import dense_number, padded_id

TEXT_COLUMNS_TO_STRIP = ["name", "developer", "publisher", "description"]

# Tags a missing genre is filled from.
FILL_TAGS = ["Action", "Adventure", "RPG", "Strategy", "Simulation", "Indie",
             "Racing", "Horror", "Open World", "Puzzle", "Shooter", "Survival"]

# Ranges of the repeatable draws that fill missing values:
# (column, low, high, decimals).
FILL_RANGES = {
    "minimum_ram_gb": (4, 16, 1),
    "minimum_rom_gb": (10, 110, 1),
    "final_price_number_discount": (5, 44, 2),
    "final_price_number_original": (20, 79, 2),
}


def strip_text_fields(items: DataFrame, columns=None, unicode: bool = False) -> DataFrame:
    """Delete symbols from names, companies and descriptions (no trimming)."""
    cols = [c for c in (columns or TEXT_COLUMNS_TO_STRIP) if c in items.columns]
    return items.withColumns({c: strip_symbols(F.col(c), unicode) for c in cols})


def drop_blank_developer(items: DataFrame) -> DataFrame:
    """Drop rows whose developer is NULL, empty or only spaces."""
    return items.filter(~is_blank(F.col("developer")))


def clean_text_fields(items: DataFrame, unicode: bool = False) -> DataFrame:
    """Strip symbols, then drop items left without a developer. Wholly
    non-Latin developers therefore drop out (unless ``unicode=True``)."""
    return drop_blank_developer(strip_text_fields(items, unicode=unicode))


def assign_game_ids(items: DataFrame, order_by: str = "doc_id",
                    per: str = "row") -> DataFrame:
    """Add ``game_id`` (``GM`` + dense number in ``order_by`` order) and
    ``publisher_id``.

    With ``per="row"`` the publisher id carries the same number, so it names
    the row rather than the publisher (as the warehouse has always done);
    ``per="publisher"`` gives every distinct publisher one id instead.
    """
    numbered = dense_number(items, order_by, "_n")
    out = numbered.withColumn("game_id", padded_id("GM", "_n"))
    if per == "publisher":
        ids = publisher_ids(items).select("publisher", "publisher_id")
        out = out.join(ids, "publisher", "left")
    else:
        out = out.withColumn("publisher_id", padded_id("PB", "_n"))
    return out.drop("_n")


def publisher_ids(items: DataFrame) -> DataFrame:
    """One id per distinct non-NULL publisher (binary text order) with its
    row count. The distinct step aggregates map-side first, so a publisher
    holding a large share of rows does not load one task."""
    pubs = (items.filter(F.col("publisher").isNotNull())
            .groupBy("publisher").agg(F.count(F.lit(1)).alias("games")))
    numbered = dense_number(pubs, "publisher", "_n")
    return numbered.select("publisher", padded_id("PB", "_n").alias("publisher_id"), "games")


def with_cpu_tier(items: DataFrame, whole_word: bool = False) -> DataFrame:
    return items.withColumn("cleaned_cpu", cpu_tier_expr(F.col("minimum_cpu"), whole_word))


def with_normalized_review(items: DataFrame) -> DataFrame:
    norm = normalize_review(F.col("review_summary"))
    return items.withColumns({"review_summary": norm, "review_score": review_score(norm)})


def with_normalized_date(items: DataFrame, default: str | None = "01/01/2025",
                         formats=()) -> DataFrame:
    norm = normalize_release_date(F.col("release_date"), default, formats)
    return items.withColumns({"release_date": norm, "release_year": release_year(norm)})


def with_hardware_sizes(items: DataFrame, units: bool = False) -> DataFrame:
    return items.withColumns({
        "minimum_ram_gb": extract_quantity(F.col("minimum_ram"), units),
        "minimum_rom_gb": extract_quantity(F.col("minimum_rom"), units),
    })


def impute_missing(items: DataFrame, key: str = "doc_id", seed: int = 42,
                   flags: bool = True) -> DataFrame:
    """Fill missing sizes, prices and tags with draws keyed by ``key``.

    Expects ``minimum_ram_gb``/``minimum_rom_gb`` (see ``with_hardware_sizes``).
    Prices lose their sign, the tag loses outer spaces (``""`` stays), and
    every NULL takes a repeatable draw in the column's range. With ``flags``
    a ``*_imputed`` column marks each filled value, since filled values feed
    the dashboard means.
    """
    k = F.col(key)
    base = items.withColumns({
        "final_price_number_discount": clean_number(F.col("final_price_number_discount")),
        "final_price_number_original": clean_number(F.col("final_price_number_original")),
        "game_tag": F.trim(F.col("game_tag")),
    })
    flag_names = {
        "minimum_ram_gb": "ram_imputed", "minimum_rom_gb": "rom_imputed",
        "final_price_number_discount": "discount_imputed",
        "final_price_number_original": "original_imputed", "game_tag": "tag_imputed",
    }
    # All expressions read ``base``, so the flags see the values before filling.
    updates = {flag: F.col(c).isNull() for c, flag in flag_names.items()} if flags else {}
    for c, (low, high, scale) in FILL_RANGES.items():
        updates[c] = F.coalesce(F.col(c), keyed_uniform(k, c, low, high, scale, seed))
    updates["game_tag"] = F.coalesce(F.col("game_tag"), keyed_choice(k, "game_tag", FILL_TAGS, seed))
    return base.withColumns(updates)


# Completeness rules of the crawler, in the order they are checked.
REQUIRED_TEXT = [("review_summary", "missing_review"), ("minimum_cpu", "missing_cpu"),
                 ("minimum_rom", "missing_rom"), ("minimum_ram", "missing_ram")]


def _with_backfill(items: DataFrame) -> DataFrame:
    return items.withColumns({
        "final_price_number_original": F.coalesce(
            F.col("final_price_number_original"), F.col("final_price_number_discount")),
        "review_summary": F.coalesce(F.col("review_summary"), F.lit("Mix")),
    })


def rejection_reason():
    """The first completeness rule a (backfilled) item fails, or NULL."""
    expr = None
    for c, reason in REQUIRED_TEXT:
        cond = F.col(c).isNull() | (F.col(c) == "")
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    both_missing = (F.col("final_price_number_discount").isNull()
                    & F.col("final_price_number_original").isNull())
    return expr.when(both_missing, F.lit("missing_price"))


def validate_items(items: DataFrame) -> DataFrame:
    """Backfill the original price from the final one, default a missing
    review to ``Mix``, then drop items missing a review, CPU, storage or
    memory line (white space passes) or both prices."""
    return _with_backfill(items).filter(rejection_reason().isNull())


def split_valid_invalid(items: DataFrame):
    """(valid items, rejected items with their ``reason``) from one pass."""
    b = _with_backfill(items).withColumn("reason", rejection_reason())
    return b.filter(F.col("reason").isNull()).drop("reason"), b.filter(F.col("reason").isNotNull())
