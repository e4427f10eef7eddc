"""Column -> Column rules used by the cleaning, extraction and report jobs.

Every function returns a native Spark expression, so the rules run inside
whole-stage code generation with no Python on the executors."""

from shelfscope.functions.text import strip_symbols, is_blank, is_unicode_blank
from shelfscope.functions.links import link_key, canonical_link, url_host, url_path, on_domain
from shelfscope.functions.prices import parse_price, clean_number, clean_number_text, discount_ratio, clamp
from shelfscope.functions.reviews import normalize_review, review_score
from shelfscope.functions.dates import normalize_release_date, release_year, store_date, utc_day
from shelfscope.functions.hardware import scrub_cpu, cpu_tier, extract_quantity
from shelfscope.functions.draws import keyed_hash, keyed_uniform, keyed_choice

__all__ = [
    "strip_symbols", "is_blank", "is_unicode_blank", "link_key",
    "canonical_link", "url_host", "url_path", "on_domain", "parse_price", "clean_number",
    "clean_number_text", "store_date",
    "discount_ratio", "clamp", "normalize_review", "review_score",
    "normalize_release_date", "release_year", "utc_day", "scrub_cpu",
    "cpu_tier", "extract_quantity", "keyed_hash", "keyed_uniform",
    "keyed_choice",
]
