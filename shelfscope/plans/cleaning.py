"""Jobs over the crawler's item collection (``crawl_items``): the cleaning
rules one by one, the crawler's completeness rules, and the daily clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import cleaning as ops
from shelfscope.operators.etl import run_etl as etl
from shelfscope.schemas import ITEM_FIELDS
from shelfscope.session import run_dir
from shelfscope.sources.tables import crawl_items


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Items with symbols stripped from text fields and a usable developer."""
    return ops.clean_text_fields(crawl_items(spark, folder)).select(
        "doc_id", "name", "developer", "publisher", "description")


def assign_game_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, collision-free game ids for the surviving items, in doc_id order."""
    survivors = ops.clean_text_fields(crawl_items(spark, folder).select("doc_id", "developer"))
    return ops.assign_game_ids(survivors).select("doc_id", "game_id", "publisher_id")


def cpu_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Processor tier of every item's processor line."""
    return ops.with_cpu_tier(crawl_items(spark, folder)).select(
        "doc_id", "minimum_cpu", "cleaned_cpu")


def normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized review text and its 1-5 score for every item."""
    return ops.with_normalized_review(crawl_items(spark, folder)).select(
        "doc_id", "review_summary", "review_score")


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release dates as dd/MM/yyyy (01/01/2025 when unknown) with the year."""
    return ops.with_normalized_date(crawl_items(spark, folder)).select(
        "doc_id", "release_date", "release_year")


def hardware_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Memory and storage sizes read from the requirement lines (units ignored)."""
    return ops.with_hardware_sizes(crawl_items(spark, folder)).select(
        "doc_id", "minimum_ram_gb", "minimum_rom_gb")


def impute_missing_values(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Sizes, prices and tags with every gap filled by a repeatable draw, and
    flags marking what was filled."""
    sized = ops.with_hardware_sizes(crawl_items(spark, folder))
    return ops.impute_missing(sized, key="doc_id", seed=seed, flags=True).select(
        "doc_id", "minimum_ram_gb", "minimum_rom_gb", "final_price_number_discount",
        "final_price_number_original", "game_tag", "ram_imputed", "rom_imputed",
        "discount_imputed", "original_imputed", "tag_imputed")


def publisher_ids_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """One id per distinct cleaned publisher with its number of items."""
    survivors = ops.clean_text_fields(
        crawl_items(spark, folder).select("doc_id", "developer", "publisher"))
    return ops.publisher_ids(survivors)


def validate_raw_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items that pass the crawler's completeness rules, after backfill."""
    return ops.validate_items(crawl_items(spark, folder)).select("doc_id", *ITEM_FIELDS)


def quarantine_invalid_items(spark: SparkSession, folder: str,
                             target: str | None = None) -> DataFrame:
    """Write the items the completeness rules drop, with the first rule each
    fails, to a quarantine table; return that table's (doc_id, reason)."""
    _, rejected = ops.split_valid_invalid(crawl_items(spark, folder))
    path = target or run_dir(spark, "quarantine")
    rejected.select("doc_id", "reason", *ITEM_FIELDS, "crawled_at", "loaded_at", "link") \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("doc_id", "reason")


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The daily clean-up's wide rows: every warehouse column per game."""
    return etl(crawl_items(spark, folder))["cleaned"]


# Reference SQL (DuckDB) over the crawl_items table, one statement per job,
# stating each job's result independently of the Spark code.

_STRIP = "regexp_replace({c}, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')"

CLEANED_TEXT_FIELDS_SQL = f"""
WITH s AS (
  SELECT doc_id, {_STRIP.format(c='name')} AS name,
         {_STRIP.format(c='developer')} AS developer,
         {_STRIP.format(c='publisher')} AS publisher,
         {_STRIP.format(c='description')} AS description
  FROM crawl_items)
SELECT * FROM s WHERE developer IS NOT NULL AND length(trim(developer, ' ')) > 0
"""

GAME_IDS_SQL = f"""
WITH s AS (
  SELECT doc_id FROM crawl_items
  WHERE {_STRIP.format(c='developer')} IS NOT NULL
    AND length(trim({_STRIP.format(c='developer')}, ' ')) > 0),
n AS (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::VARCHAR AS k FROM s)
SELECT doc_id,
       'GM' || CASE WHEN length(k) >= 8 THEN k ELSE lpad(k, 8, '0') END AS game_id,
       'PB' || CASE WHEN length(k) >= 8 THEN k ELSE lpad(k, 8, '0') END AS publisher_id
FROM n
"""

CPU_TIERS_SQL = """
WITH s AS (
  SELECT doc_id, minimum_cpu,
         lower(regexp_replace(minimum_cpu, '\\(.*?\\)|or.*|,', '', 'g')) AS c
  FROM crawl_items)
SELECT doc_id, minimum_cpu,
  CASE WHEN coalesce(contains(c, 'i9') OR contains(c, 'ryzen 9'), false) THEN 'Intel Core i9'
       WHEN coalesce(contains(c, 'i7') OR contains(c, 'ryzen 7'), false) THEN 'Intel Core i7'
       ELSE 'Intel Core i5' END AS cleaned_cpu
FROM s
"""

NORMALIZED_REVIEWS_SQL = """
WITH s AS (
  SELECT doc_id,
    CASE WHEN review_summary IS NULL OR contains(review_summary, 'user reviews')
              OR contains(review_summary, 'Mix') THEN 'Mixed'
         ELSE review_summary END AS review_summary
  FROM crawl_items)
SELECT doc_id, review_summary,
  CAST(CASE WHEN lower(review_summary) LIKE '%overwhelmingly positive%' THEN 5
       WHEN lower(review_summary) LIKE '%very positive%' THEN 4
       WHEN lower(review_summary) LIKE '%mostly positive%' THEN 3
       WHEN lower(review_summary) LIKE '%mixed%' THEN 2 ELSE 1 END AS INTEGER) AS review_score
FROM s
"""

NORMALIZED_RELEASE_DATES_SQL = """
WITH p AS (
  SELECT doc_id, release_date AS r,
         regexp_full_match(coalesce(release_date, ''), '[0-9]{1,2} [A-Za-z]+, [0-9]{4}') AS shaped
  FROM crawl_items),
d AS (
  SELECT doc_id,
    CASE WHEN shaped THEN TRY_CAST(
      regexp_extract(r, ', ([0-9]{4})$', 1) || '-' ||
      lpad(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(regexp_extract(r, ' ([A-Za-z]+),', 1)))::VARCHAR, 2, '0') || '-' ||
      lpad(regexp_extract(r, '^([0-9]+)', 1), 2, '0') AS DATE) END AS dt
  FROM p)
SELECT doc_id, coalesce(strftime(dt, '%d/%m/%Y'), '01/01/2025') AS release_date,
       CAST(coalesce(year(dt), 2025) AS INTEGER) AS release_year
FROM d
"""

HARDWARE_SIZES_SQL = """
SELECT doc_id,
  TRY_CAST(NULLIF(regexp_extract(minimum_ram, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS minimum_ram_gb,
  TRY_CAST(NULLIF(regexp_extract(minimum_rom, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS minimum_rom_gb
FROM crawl_items
"""


def _draw_sql(col: str, low: float, high: float, scale: int) -> str:
    unit = 10 ** scale
    return (f"(({round(low * unit)} + ('0x' || substr(md5('42|{col}|' || doc_id), 1, 8))::BIGINT"
            f" % {round((high - low) * unit) + 1}) / {float(unit)})")


IMPUTED_VALUES_SQL = f"""
WITH h AS (
  SELECT doc_id,
    TRY_CAST(NULLIF(regexp_extract(minimum_ram, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS ram,
    TRY_CAST(NULLIF(regexp_extract(minimum_rom, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS rom,
    abs(final_price_number_discount) AS disc, abs(final_price_number_original) AS orig,
    trim(game_tag, ' ') AS tag
  FROM crawl_items)
SELECT doc_id,
  coalesce(ram, {_draw_sql('minimum_ram_gb', 4, 16, 1)}) AS minimum_ram_gb,
  coalesce(rom, {_draw_sql('minimum_rom_gb', 10, 110, 1)}) AS minimum_rom_gb,
  coalesce(disc, {_draw_sql('final_price_number_discount', 5, 44, 2)}) AS final_price_number_discount,
  coalesce(orig, {_draw_sql('final_price_number_original', 20, 79, 2)}) AS final_price_number_original,
  coalesce(tag, ['Action','Adventure','RPG','Strategy','Simulation','Indie','Racing','Horror',
                 'Open World','Puzzle','Shooter','Survival'][
                 1 + ('0x' || substr(md5('42|game_tag|' || doc_id), 1, 8))::BIGINT % 12]) AS game_tag,
  ram IS NULL AS ram_imputed, rom IS NULL AS rom_imputed, disc IS NULL AS discount_imputed,
  orig IS NULL AS original_imputed, tag IS NULL AS tag_imputed
FROM h
"""

PUBLISHER_IDS_SQL = f"""
WITH s AS (
  SELECT {_STRIP.format(c='publisher')} AS publisher FROM crawl_items
  WHERE {_STRIP.format(c='developer')} IS NOT NULL
    AND length(trim({_STRIP.format(c='developer')}, ' ')) > 0),
g AS (SELECT publisher, count(*) AS games FROM s WHERE publisher IS NOT NULL GROUP BY publisher),
n AS (SELECT *, (row_number() OVER (ORDER BY publisher) - 1)::VARCHAR AS k FROM g)
SELECT publisher, 'PB' || CASE WHEN length(k) >= 8 THEN k ELSE lpad(k, 8, '0') END AS publisher_id,
       games
FROM n
"""

_BACKFILLED = """
  SELECT doc_id, name, release_date, final_price_number_discount,
    coalesce(final_price_number_original, final_price_number_discount) AS final_price_number_original,
    coalesce(review_summary, 'Mix') AS review_summary, developer, publisher, game_tag,
    description, minimum_ram, minimum_rom, minimum_cpu
  FROM crawl_items"""

_REASON = """CASE WHEN review_summary = '' THEN 'missing_review'
       WHEN minimum_cpu IS NULL OR minimum_cpu = '' THEN 'missing_cpu'
       WHEN minimum_rom IS NULL OR minimum_rom = '' THEN 'missing_rom'
       WHEN minimum_ram IS NULL OR minimum_ram = '' THEN 'missing_ram'
       WHEN final_price_number_discount IS NULL AND final_price_number_original IS NULL
         THEN 'missing_price' END"""

VALID_ITEMS_SQL = f"""
WITH b AS ({_BACKFILLED})
SELECT * FROM b WHERE {_REASON} IS NULL
"""

REJECTED_ITEMS_SQL = f"""
WITH b AS ({_BACKFILLED})
SELECT doc_id, {_REASON} AS reason FROM b WHERE {_REASON} IS NOT NULL
"""
