"""Declared schemas and readers for the bookseller's stored tables.

Every table is read with an explicit schema so that types never depend on
inference, identifiers such as ISBNs stay text, and Parquet column pruning and
filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "book_sales": (
        "sale_id bigint, trandate date, location string, product string, channel string, "
        "clients string, quantity bigint, price double, discount double, amount double, "
        "entered_at timestamp"
    ),
    "book_products": (
        "product string, title string, price double, book_original_price double, "
        "barcode string, barcode2 string"
    ),
    "purchases": "product string, quantity bigint, amount double",
    "shop_list": "location string, shopname string",
    "holiday_calendar": "Date date, Holiday string",
    "publisher_groups": "pattern string, publisher_group string, priority bigint",
    "fetch_log": (
        "query string, url string, html string, modal_html string, title string, "
        "status string, fetched_at timestamp"
    ),
    "raw_catalog": (
        "barcode string, product_url string, product_name string, book_format string, "
        "price string, rating string, number_of_reviews string, availability string, "
        "description string, features string, isbn_10 string, isbn_13 string, "
        "publisher string, publication_date string, language string, dimensions string, "
        "item_weight string, print_length string, reading_age string, edition string, "
        "author string, asin string, part_of_series string, best_sellers_rank string, "
        "customer_reviews string"
    ),
    "secondary_catalog": "isbn string, page_count int, description string",
    "image_urls": "isbn string, thumbnail string",
    "cover_images": "isbn string, path string, content binary",
}

RAW_CATALOG_COLUMNS: list[str] = [
    c.strip().split(" ")[0] for c in SCHEMAS["raw_catalog"].split(",")
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
