"""Jobs over the item collection: duplicates, the catalog merge and
overview reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import dedup, profiling, tracking
from shelfscope.session import run_dir
from shelfscope.sources.catalog_store import merge_batch, read_catalog
from shelfscope.sources.tables import crawl_items


def dedup_crawl_items(spark: SparkSession, folder: str) -> DataFrame:
    """The latest crawl of each game (canonical link, or content when the
    link is missing), with copies and first crawl time."""
    return dedup.dedup_items(crawl_items(spark, folder))


def drop_repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per group of rerun inserts with identical content."""
    return dedup.drop_repeated(crawl_items(spark, folder))


def upsert_catalog(spark: SparkSession, folder: str, catalog_root: str | None = None) -> DataFrame:
    """Merge the collection into the catalog table keyed by link and return
    the catalog's current state."""
    root = catalog_root or run_dir(spark, "catalog")
    merge_batch(spark, root, crawl_items(spark, folder))
    return read_catalog(spark, root)


def approx_distinct_games_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and approximate distinct games per publisher."""
    return profiling.approx_distinct_games_per_publisher(crawl_items(spark, folder))


def top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten publishers with most documents."""
    return profiling.top_publishers(crawl_items(spark, folder))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every final-price change between consecutive crawls of a game."""
    return profiling.price_change_history(crawl_items(spark, folder))


def review_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every review-summary change between consecutive crawls of a game."""
    return profiling.review_change_history(crawl_items(spark, folder))


def field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank and distinct values per item field."""
    return profiling.field_quality_profile(crawl_items(spark, folder))


def price_drop_alerts(spark: SparkSession, folder: str, threshold: float = 0.15) -> DataFrame:
    """Games whose latest price fell by more than ``threshold``."""
    return tracking.price_drop_alerts(crawl_items(spark, folder), threshold)


def daily_genre_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Games on sale per day and genre."""
    return tracking.daily_genre_discounts(crawl_items(spark, folder))


def attribute_unlinked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The game that each document without a link belongs to."""
    return tracking.attribute_unlinked_items(crawl_items(spark, folder))


# Reference SQL (DuckDB) over crawl_items.

LINK_KEY_SQL = """CASE WHEN link IS NULL THEN NULL ELSE
  lower(regexp_extract(regexp_extract(link, '^[^?#]*', 0), '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', 0)) ||
  substr(regexp_extract(link, '^[^?#]*', 0),
         length(regexp_extract(regexp_extract(link, '^[^?#]*', 0), '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', 0)) + 1)
  END"""

LINK_DEDUP_SQL = f"""
WITH k AS (
  SELECT CASE WHEN link IS NOT NULL THEN 'link:' || ({LINK_KEY_SQL})
              ELSE 'content:' || md5(to_json([name, release_date, final_price_number_discount::VARCHAR,
                   final_price_number_original::VARCHAR, review_summary, developer, publisher, game_tag,
                   description, minimum_ram, minimum_rom, minimum_cpu])) END AS item_key,
         doc_id, crawled_at
  FROM crawl_items)
SELECT CASE WHEN item_key LIKE 'content:%' THEN 'content:' ELSE item_key END AS item_key,
       arg_max(doc_id, (crawled_at, doc_id)) AS doc_id,
       max(crawled_at) AS crawled_at, min(crawled_at) AS first_crawled_at, count(*) AS copies
FROM k GROUP BY k.item_key
"""

REPEATED_DOCUMENTS_SQL = """
SELECT arg_min(doc_id, (loaded_at, doc_id)) AS doc_id, min(loaded_at) AS loaded_at, count(*) AS repeats
FROM crawl_items
GROUP BY crawled_at, link, name, release_date, final_price_number_discount,
         final_price_number_original, review_summary, developer, publisher, game_tag,
         description, minimum_ram, minimum_rom, minimum_cpu
"""

CATALOG_STATE_SQL = f"""
WITH r AS (SELECT ({LINK_KEY_SQL}) AS link, doc_id, crawled_at, name, final_price_number_discount,
                  final_price_number_original, review_summary, publisher
           FROM crawl_items WHERE link IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY link ORDER BY crawled_at DESC, doc_id DESC) AS i,
             min(crawled_at) OVER (PARTITION BY link) AS first_seen,
             count(*) OVER (PARTITION BY link) AS times_seen
      FROM r)
SELECT link, doc_id, crawled_at, first_seen, times_seen, name, final_price_number_discount,
       final_price_number_original, review_summary, publisher
FROM w WHERE i = 1
"""

TOP_PUBLISHERS_SQL = f"""
WITH p AS (SELECT publisher, count(*) AS documents, count(DISTINCT ({LINK_KEY_SQL})) AS distinct_links
           FROM crawl_items WHERE publisher IS NOT NULL GROUP BY publisher),
r AS (SELECT CAST(row_number() OVER (ORDER BY documents DESC, publisher ASC) AS INTEGER) AS rank, *
      FROM p)
SELECT rank, publisher, documents, distinct_links FROM r WHERE rank <= 10
"""

PRICE_CHANGES_SQL = f"""
WITH r AS (SELECT ({LINK_KEY_SQL}) AS link, doc_id, crawled_at, final_price_number_discount AS new_price
           FROM crawl_items WHERE link IS NOT NULL),
w AS (SELECT *, lag(new_price) OVER (PARTITION BY link ORDER BY crawled_at, doc_id) AS previous_price,
             row_number() OVER (PARTITION BY link ORDER BY crawled_at, doc_id) AS i
      FROM r)
SELECT link, doc_id, crawled_at, previous_price, new_price
FROM w WHERE i > 1 AND previous_price IS DISTINCT FROM new_price
"""


REVIEW_CHANGES_SQL = f"""
WITH r AS (SELECT ({LINK_KEY_SQL}) AS link, doc_id, crawled_at, review_summary AS new_review
           FROM crawl_items WHERE link IS NOT NULL),
w AS (SELECT *, lag(new_review) OVER (PARTITION BY link ORDER BY crawled_at, doc_id) AS previous_review,
             row_number() OVER (PARTITION BY link ORDER BY crawled_at, doc_id) AS i
      FROM r),
c AS (SELECT link, doc_id, crawled_at, previous_review, new_review
      FROM w WHERE i > 1 AND previous_review IS DISTINCT FROM new_review)
SELECT *,
  CAST(CASE WHEN previous_review IS NULL OR contains(previous_review, 'user reviews') OR contains(previous_review, 'Mix') THEN 2
       WHEN lower(previous_review) LIKE '%overwhelmingly positive%' THEN 5
       WHEN lower(previous_review) LIKE '%very positive%' THEN 4
       WHEN lower(previous_review) LIKE '%mostly positive%' THEN 3
       WHEN lower(previous_review) LIKE '%mixed%' THEN 2 ELSE 1 END AS INTEGER) AS previous_score,
  CAST(CASE WHEN new_review IS NULL OR contains(new_review, 'user reviews') OR contains(new_review, 'Mix') THEN 2
       WHEN lower(new_review) LIKE '%overwhelmingly positive%' THEN 5
       WHEN lower(new_review) LIKE '%very positive%' THEN 4
       WHEN lower(new_review) LIKE '%mostly positive%' THEN 3
       WHEN lower(new_review) LIKE '%mixed%' THEN 2 ELSE 1 END AS INTEGER) AS new_score
FROM c
"""

PRICE_DROPS_SQL = f"""
WITH r AS (SELECT ({LINK_KEY_SQL}) AS link, doc_id, crawled_at, final_price_number_discount AS price
           FROM crawl_items WHERE link IS NOT NULL),
a AS (SELECT *, dense_rank() OVER (PARTITION BY link ORDER BY crawled_at DESC) AS age,
             row_number() OVER (PARTITION BY link, crawled_at ORDER BY doc_id DESC) AS copy FROM r),
p AS (SELECT l.link, l.doc_id, l.crawled_at, b.price AS previous_price, l.price AS latest_price,
             (b.price - l.price) / b.price AS drop_share
      FROM a l JOIN a b ON b.link = l.link AND l.age = 1 AND b.age = 2 AND l.copy = 1 AND b.copy = 1
      WHERE b.price > 0)
SELECT * FROM p WHERE drop_share > 0.15
"""

GENRE_DISCOUNTS_SQL = f"""
WITH r AS (SELECT ({LINK_KEY_SQL}) AS link, doc_id, crawled_at, trim(game_tag, ' ') AS game_tag,
                  coalesce(final_price_number_discount < final_price_number_original, false) AS sale
           FROM crawl_items WHERE link IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(crawled_at)::DATE, max(crawled_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
      FROM r),
s AS (SELECT day, link, arg_max({{'tag': game_tag, 'sale': sale}}, (crawled_at, doc_id)) AS s
      FROM d JOIN r ON r.crawled_at::DATE <= d.day GROUP BY day, link)
SELECT day, s.tag AS game_tag, count(*) AS games, count(*) FILTER (WHERE s.sale) AS on_sale,
       count(*) FILTER (WHERE s.sale) / count(*) AS share_on_sale
FROM s GROUP BY ALL
"""

UNLINKED_ITEMS_SQL = f"""
WITH r AS (SELECT ({LINK_KEY_SQL}) AS link, doc_id, nullif(trim(name, ' '), '') AS name,
                  nullif(description, '') AS description FROM crawl_items)
SELECT u.doc_id, CASE WHEN count(DISTINCT g.link) = 1 THEN min(g.link) END AS link,
       count(DISTINCT g.link) AS candidates
FROM r u LEFT JOIN r g ON g.link IS NOT NULL AND g.name = u.name AND g.description = u.description
WHERE u.link IS NULL GROUP BY u.doc_id
"""


def _profile_sql(field: str, numeric: bool) -> str:
    blank = "0" if numeric else f"count(*) FILTER (WHERE regexp_full_match({field}, '\\s*'))"
    return (f"SELECT '{field}' AS field, count(*) AS total, count(*) - count({field}) AS nulls, "
            f"{blank} AS blanks, count(DISTINCT {field}) AS distinct_values FROM crawl_items")


FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(f, f.startswith("final_price")) for f in [
        "name", "release_date", "final_price_number_discount", "final_price_number_original",
        "review_summary", "developer", "publisher", "game_tag", "description", "minimum_ram",
        "minimum_rom", "minimum_cpu", "link"])
