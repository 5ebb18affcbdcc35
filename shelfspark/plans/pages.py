"""Jobs over stored product pages in the fetch log: one parse per page, typed records after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import pages as P
from ..sources.tables import read_table

KEYS = ["query", "fetched_at"]


def stored_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log").filter(F.col("html").isNotNull())


def extracted(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """The keys and the raw ``fields`` of every stored page."""
    return P.extract_pages(stored_pages(spark, root), KEYS, fields=list(fields))


def canonical_links(spark: SparkSession, root: str) -> DataFrame:
    """Canonical product link of each stored page and the item id after '/dp/'."""
    e = extracted(spark, root, "link")
    item = F.regexp_extract(F.col("link"), r"/dp/([^/?#]+)", 1)
    return e.select(*KEYS, "link", F.when(F.length(item) > 0, item).alias("item_id"))


def page_detail_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Label/value pairs of each page's details section, whichever layout it uses."""
    e = extracted(spark, root, "details")
    return e.select(*KEYS, F.explode("details").alias("label", "value"))


def format_and_price(spark: SparkSession, root: str) -> DataFrame:
    """Book format and price text of the selected format option (or the subtitle)."""
    return extracted(spark, root, "book_format", "price_text")


def page_core_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, rating, review count, availability and description text of each page."""
    return extracted(spark, root, "title", "rating_text", "reviews_text", "availability", "description")


def page_lists(spark: SparkSession, root: str) -> DataFrame:
    """Feature bullets and author names of each page, in page order."""
    return extracted(spark, root, "features", "authors")


def best_image_url(spark: SparkSession, root: str) -> DataFrame:
    """Highest-resolution cover image link of each page, with its size score."""
    return extracted(spark, root, "image_url", "image_score")


def first_product_link(spark: SparkSession, root: str) -> DataFrame:
    """First product link among the search results of each stored page (NULL on product pages)."""
    return extracted(spark, root, "result_link").select(*KEYS, F.col("result_link").alias("link"))


def _field(name: str) -> F.Column:
    return F.element_at(F.col("fields"), F.lit(name))


def product_records(pages: DataFrame) -> DataFrame:
    """Typed product record per fetched page, with a success/fail status and error text."""
    e = P.extract_pages(pages, [*KEYS, "url", "status"])
    pub = C.split_publisher(_field("publisher"))
    dims = C.dimensions_inches(F.coalesce(_field("dimensions"), _field("productdimensions")))
    rating = C.rating_value(F.col("rating_text"))
    reviews = C.first_count(F.col("reviews_text"))
    isbn13 = C.normalize_isbn(F.coalesce(_field("isbn13"), _field("isbn")))
    asin = _field("asin")
    host = F.regexp_extract(F.col("url"), r"^(https?://[^/]+)", 1)
    built = F.when(asin.isNotNull() & (F.length(host) > 0), F.concat(host, F.lit("/dp/"), asin))
    errors = F.array_compact(
        F.array(
            F.col("parse_error"),
            F.when(F.col("status") != "success", F.lit("fetch failed")),
            F.when(isbn13.isNull(), F.lit("no ISBN")),
            F.when(F.col("title").isNull(), F.lit("no title")),
        )
    )
    return e.select(
        *KEYS,
        isbn13.alias("isbn"),
        "title",
        pub["publisher"].alias("publisher"),
        _field("series").alias("series_name"),
        "book_format",
        _field("language").alias("language"),
        C.normalize_isbn(_field("isbn10")).alias("isbn_10"),
        isbn13.alias("isbn_13"),
        "availability",
        F.coalesce(_field("edition"), pub["edition"]).alias("edition"),
        C.clean_authors(F.col("authors")).alias("author"),
        asin.alias("asin"),
        "description",
        F.coalesce(F.col("link"), built).alias("product_url"),
        F.coalesce(C.parse_date_text(_field("publicationdate")), pub["publication_date"]).alias("publication_date"),
        C.first_count(_field("printlength")).cast("int").alias("print_length"),
        reviews.cast("int").alias("number_of_reviews"),
        C.sales_rank(_field("bestsellersrank")).cast("int").alias("best_sellers_rank"),
        C.weight_ounces(_field("itemweight")).alias("item_weight"),
        dims["length"].alias("length"),
        dims["width"].alias("width"),
        dims["height"].alias("height"),
        rating.alias("rating"),
        C.price_usd(F.col("price_text")).alias("price"),
        F.when((rating != 0) & (reviews != 0), rating).alias("customer_reviews"),
        C.reading_age(_field("readingage")).alias("reading_age"),
        F.when(F.size(errors) == 0, F.lit("success")).otherwise(F.lit("fail")).alias("scrape_status"),
        F.when(F.size(errors) > 0, F.array_join(errors, "; ")).alias("error_message"),
    )


def product_page_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every stored product page as one typed product record with status and error text."""
    return product_records(stored_pages(spark, root))
