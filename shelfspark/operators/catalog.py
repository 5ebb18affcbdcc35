"""Scraped-catalog jobs: record de-duplication, field cleaning, backfill, canonical
categories and imputation.

Per-key choices use ``min_by`` over an ordering struct, a partially
aggregated reduction, so a barcode scraped many times never sends all its
copies to one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..sources.tables import RAW_CATALOG_COLUMNS

# Canonical publisher groups: (substring of the normalised name, group).
# Names are lower-cased with spaces as '_' before matching, and the rules are
# normalised the same way; the last matching rule wins and a miss keeps the name.
PUBLISHER_RULES: list[tuple[str, str]] = [
    ("egmont", "egmont"),
    ("parragon", "parragon"),
    ("paragon", "parragon"),
    ("scholastic", "scholastic"),
    ("ladybird", "ladybird"),
    ("random house", "random_house"),
    ("kumon", "kumon"),
    ("igloo", "igloo"),
    ("hinkler", "hinkler"),
    ("alligator", "alligator"),
    ("autumn", "autumn"),
    ("rh", "penguin_random_house"),
    ("creative teaching", "creative_teaching"),
    ("edc pub", "edc_publishing"),
    ("national geographic", "national_geographic"),
    ("makebelieveideas", "make_believe_ideas"),
    ("make believe", "make_believe_ideas"),
    ("macmillan", "macmillan_childrens"),
    ("harper", "harper_collins"),
    ("henry holt", "henry_holt"),
    ("guinness", "guinness_world_records"),
    ("five mile", "five_mile_press"),
    ("penguin", "penguin_random_house"),
    ("phidal", "phidal"),
    ("pi kids", "phoenix_international"),
    ("phoenix", "phoenix_international"),
    ("publications international", "publications_international"),
    ("puffin", "puffin"),
    ("qed", "qed_publishing"),
    ("shree book", "shree_book_centre"),
    ("simon spotlight", "simon_spotlight"),
    ("turtleback", "turtleback"),
    ("usborne", "usborne"),
    ("workman", "workman"),
]

# Reading-age bands by title keyword (the first band with a match counts), canonical format and publisher group.
TITLE_AGE_RULES: dict[str, list[str]] = {
    "toddler": [
        "peppa pig", "busy book", "my busy books", "lift-the-flap", "lift the flap", "that's not my", "touch and feel",
        "finger puppet", "my first library", "touchy-feely", "usborne lift", "usborne flap", "baby einstein",
        "board book", "thomas", "frozen",
    ],
    "baby": ["baby einstein", "my first library", "touch and feel", "baby's first"],
    "preschool": [
        "mr. men", "little miss", "barney", "disney princess", "sofia the first", "mickey mouse clubhouse", "pj masks",
        "step into reading", "kumon", "brain quest",
    ],
    "preadolescence": [
        "dog man", "captain underpants", "diary of a wimpy kid", "geronimo stilton", "thea stilton", "treehouse",
        "big nate", "guinness world records",
    ],
}
FORMAT_AGE_RULES: dict[str, str] = {
    "board_book": "toddler",
    "hardcover": "toddler",
    "paperback": "preschool",
    "cards": "preschool",
    "library_binding": "preschool",
}
PUBLISHER_AGE_RULES: dict[str, str] = {
    "phidal": "toddler",
    "make_believe_ideas": "toddler",
    "ladybird": "toddler",
    "usborne": "toddler",
    "parragon": "toddler",
    "hinkler": "toddler",
    "kumon": "preschool",
    "graphix": "preadolescence",
    "scholastic": "preadolescence",
}


def record_key(barcode: Column) -> Column:
    """Book key of a scraped record: its barcode with everything but digits deleted."""
    return C.digits_only(barcode)


def filled_fields(cols: list[str]) -> Column:
    """Number of non-null, non-blank fields."""
    return sum(
        (F.col(c).isNotNull() & (F.length(C.strip_ws(F.col(c))) > 0)).cast("int") for c in cols
    )


def dedupe_records(raw: DataFrame, cols: list[str] = RAW_CATALOG_COLUMNS) -> DataFrame:
    """One record per barcode digits: most filled fields, then longest description, then smallest URL."""
    order = F.struct(
        (-filled_fields(cols)).alias("a"),
        (-F.coalesce(F.length("description"), F.lit(-1))).alias("b"),
        F.col("product_url").isNull().alias("c"),
        F.col("product_url").alias("d"),
        *[e for c in cols for e in (F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}"))],
    )
    row = F.struct(*[F.col(c) for c in cols])
    return (
        raw.withColumn("key", record_key(F.col("barcode")))
        .groupBy("key")
        .agg(F.min_by(row, order).alias("r"))
        .select("key", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def clean_catalog(df: DataFrame) -> DataFrame:
    """Typed catalog: every present field cleaned, dimensions split into length, width, height."""
    present = set(df.columns)
    # Descriptions keep their no-break spaces until they are cleaned, so that no words are joined.
    text_cols = [c for c in df.columns if dict(df.dtypes)[c] == "string" and c != "description"]
    out = df.withColumns({c: F.nullif(C.strip_invisible(F.col(c)), F.lit("")) for c in text_cols})
    if "description" in present:
        out = out.withColumn("description", F.when(C.strip_invisible(F.col("description")) != "", F.col("description")))
    rules: dict[str, Column] = {
        "price": C.price_usd(F.col("price")),
        "rating": C.rating_value(F.col("rating")),
        "customer_reviews": C.rating_value(F.col("customer_reviews")),
        "number_of_reviews": C.first_count(F.col("number_of_reviews")),
        "print_length": C.first_count(F.col("print_length")).cast("int"),
        "isbn_10": C.normalize_isbn(F.col("isbn_10")),
        "isbn_13": C.normalize_isbn(F.col("isbn_13")),
        "publication_date": C.parse_date_text(F.col("publication_date")),
        "item_weight": C.weight_ounces(F.col("item_weight")),
        "reading_age": C.reading_age(F.col("reading_age")),
        "best_sellers_rank": C.sales_rank(F.col("best_sellers_rank")),
        "author": C.clean_authors(F.col("author")),
    }
    out = out.withColumns({c: e for c, e in rules.items() if c in present})
    if "description" in present:
        out = out.withColumn("description", C.clean_description(F.col("description")))
    if "dimensions" in present:
        d = C.dimensions_inches(F.col("dimensions"))
        out = out.withColumns({"length": d["length"], "width": d["width"], "height": d["height"]}).drop("dimensions")
    return out


def backfill_from(records: DataFrame, secondary: DataFrame) -> DataFrame:
    """Fill missing page counts and descriptions from a second source keyed by ISBN."""
    sec = secondary.select(
        F.col("isbn").alias("_isbn"), F.col("page_count").alias("_pages"), F.col("description").alias("_desc")
    )
    rec = records.withColumn("isbn", C.digits_only(F.col("isbn_13")))
    own_desc = F.when(F.length(C.strip_ws(F.col("description"))) > 0, F.col("description"))
    return rec.join(sec, rec["isbn"] == sec["_isbn"], "left").select(
        "key",
        "isbn",
        F.coalesce(
            C.first_count(F.col("print_length")).cast("int"),
            F.when(F.col("_pages") != 0, F.col("_pages")),
        ).alias("print_length"),
        F.coalesce(own_desc, F.col("_desc")).alias("description"),
    )


def normalized_publisher(c: Column) -> Column:
    """Publisher name without edition/date tails, lower-cased and trimmed."""
    return F.lower(C.strip_ws(C.split_publisher(c)["publisher"]))


def canonical_publisher(name: Column, rules: list[tuple[str, str]] = PUBLISHER_RULES) -> Column:
    """Lower-case, spaces to '_', then substring rules where the last match wins; a miss keeps the value."""
    norm = F.regexp_replace(F.lower(C.strip_ws(name)), " ", "_")
    out = norm
    for sub, group in rules:
        key = sub.lower().strip().replace(" ", "_")
        out = F.when(norm.contains(key), F.lit(group)).otherwise(out)
    return out


def with_publisher_group(records: DataFrame, groups: DataFrame) -> DataFrame:
    """``records`` with ``publisher_group``, by the patterns of a table of groups.

    Of the patterns that the lower-cased publisher contains, the one with the
    highest priority counts. Without one the group is the publisher's
    normalised name, and NULL without a publisher. ``groups`` is a short,
    fixed list, so it is folded into one row beside every record.
    """
    rule = F.struct("priority", F.lower("pattern").alias("pattern"), "publisher_group")
    rules = groups.agg(F.array_sort(F.collect_list(rule)).alias("_rules"))
    fitting = F.filter("_rules", lambda r: F.contains(F.lower(F.col("publisher")), r["pattern"]))
    name = canonical_publisher(normalized_publisher(F.col("publisher")), [])
    group = F.coalesce(F.try_element_at(fitting, F.lit(-1))["publisher_group"], name)
    return records.crossJoin(rules).withColumn("publisher_group", group).drop("_rules")


def impute_group_mode(df: DataFrame, col: str, by: str, when: Column) -> DataFrame:
    """Fill ``col`` with its most frequent value within ``by`` (ties: smallest) where ``when`` holds."""
    modes = (
        df.filter(F.col(by).isNotNull() & F.col(col).isNotNull())
        .groupBy(by)
        .agg(F.mode(col, True).alias("_mode"))
    )
    j = df.join(modes, by, "left")
    fill = F.coalesce(when & F.col(col).isNull() & F.col("_mode").isNotNull(), F.lit(False))
    return j.withColumn("imputed", fill).withColumn(col, F.when(fill, F.col("_mode")).otherwise(F.col(col))).drop("_mode")


def _rule_match(value: Column, rules: dict[str, list[str]]) -> Column:
    """The first band with a keyword that the lower-cased value contains."""
    bands = [
        F.when(F.lower(value).rlike("|".join(re.escape(word.lower()) for word in words)), F.lit(band))
        for band, words in rules.items()
    ]
    return F.coalesce(*bands, F.lit(None).cast("string"))


def impute_reading_age(
    df: DataFrame,
    band: str = "reading_age",
    title_rules: dict[str, list[str]] = TITLE_AGE_RULES,
    format_rules: dict[str, str] = FORMAT_AGE_RULES,
    publisher_rules: dict[str, str] = PUBLISHER_AGE_RULES,
) -> DataFrame:
    """Fill a missing age band from publisher, then format, then title rules.

    Only rows missing a band at the start are filled; the publisher rule
    beats the format rule, which beats the title rule.
    """
    by_pub = F.element_at(F.create_map(*[F.lit(x) for kv in publisher_rules.items() for x in kv]), F.col("publisher")) if publisher_rules else F.lit(None)
    by_fmt = F.element_at(F.create_map(*[F.lit(x) for kv in format_rules.items() for x in kv]), F.col("book_format")) if format_rules else F.lit(None)
    by_title = _rule_match(F.col("title"), title_rules)
    missing = F.col(band).isNull()
    filled = F.coalesce(F.col(band), by_pub, by_fmt, by_title)
    return df.withColumn("age_imputed", missing & filled.isNotNull()).withColumn(band, filled)


def keep_frequent(df: DataFrame, col: str, min_count: int = 5) -> DataFrame:
    """Rows whose ``col`` value occurs at least ``min_count`` times, with that count; NULL drops out."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("book_count"))
    return df.join(counts.filter(F.col("book_count") >= min_count), col, "inner")
