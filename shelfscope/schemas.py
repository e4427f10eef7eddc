"""Column lists and schemas of the catalog's tables."""

from pyspark.sql import types as T

# The twelve fields of a crawled item, in the order items are declared.
ITEM_FIELDS = [
    "name", "release_date", "final_price_number_discount",
    "final_price_number_original", "review_summary", "developer", "publisher",
    "game_tag", "description", "minimum_ram", "minimum_rom", "minimum_cpu",
]

PRICE_FIELDS = ["final_price_number_discount", "final_price_number_original"]

TEXT_ITEM_FIELDS = [f for f in ITEM_FIELDS if f not in PRICE_FIELDS]

# Column order of the crawler's headerless CSV feed and CSV sink.
CSV_FEED_ORDER = [
    "name", "release_date", "final_price_number_discount",
    "final_price_number_original", "review_summary", "developer", "publisher",
    "description", "game_tag", "minimum_ram", "minimum_rom", "minimum_cpu",
]

# Field order of the crawler's JSON-lines feed objects.
JSON_FEED_ORDER = [
    "name", "release_date", "final_price_number_original",
    "final_price_number_discount", "description", "review_summary",
    "developer", "publisher", "game_tag", "minimum_ram", "minimum_rom",
    "minimum_cpu",
]

ITEM_SCHEMA = T.StructType([
    T.StructField(f, T.DoubleType() if f in PRICE_FIELDS else T.StringType())
    for f in ITEM_FIELDS
])

# Warehouse tables written by the daily clean-up, with their columns in order.
WAREHOUSE_COLUMNS = {
    "games": ["game_id", "name", "game_tag", "release_date", "description"],
    "game_companies": ["game_id", "publisher_id", "developer", "publisher"],
    "game_details": ["game_id", "final_price_number_discount",
                     "final_price_number_original", "review_summary"],
    "system_requirements": ["game_id", "cleaned_cpu", "minimum_ram_gb",
                            "minimum_rom_gb"],
}

GAMES_FULL_COLUMNS = [
    "game_id", "name", "game_tag", "release_date", "release_year", "developer",
    "publisher", "original_price", "discount_price", "review_score",
    "review_summary", "cleaned_cpu", "minimum_ram_gb", "minimum_rom_gb",
]
