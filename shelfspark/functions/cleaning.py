"""Column functions that turn scraped catalog text into typed values.

Every function maps Column -> Column with native Spark expressions (no Python
UDF), so whole tables are cleaned inside whole-stage code generation. Blank
or unparseable input gives NULL unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from every text field: no-break space and all Unicode
# "other" characters (controls, format marks such as U+200E, unassigned).
INVISIBLE = r"[\x{00A0}\p{C}]"

# English month names accepted by the long date format, matched ignoring case.
DATE_FORMATS = ["MMMM d, yyyy", "d MMM yyyy", "yyyy-M-d", "d/M/yyyy"]

# Placeholder author names that mean "no author".
AUTHOR_PLACEHOLDERS = ["unknown author", "n/a", "na", "various"]

# Canonical book formats kept after normalisation.
CANONICAL_FORMATS = ["board_book", "cards", "paperback", "hardcover", "library_binding"]

# Reading-age bands, left-closed: [0,2) baby ... [10,1000) adolescence or above.
AGE_EDGES = [0, 2, 5, 7, 10, 1000]
AGE_LABELS = ["baby", "toddler", "preschool", "preadolescence", "adolescence or above"]

EURO_RATE = 1.08

NUMBER = r"([0-9][0-9,]*(?:\.[0-9]+)?)"


def blank_to_null(c: Column) -> Column:
    return F.when(F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) == 0, F.lit(None)).otherwise(c)


def strip_ws(c: Column) -> Column:
    """Trim all white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_invisible(c: Column) -> Column:
    """Delete no-break spaces and Unicode category C characters, then trim spaces."""
    return F.trim(F.regexp_replace(c, INVISIBLE, ""))


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def parse_date_text(c: Column) -> Column:
    """First of the accepted formats that fits the whole (trimmed) text; else NULL.

    A dot after a three-letter month ('5 Mar. 2021') is accepted; 'Sept.' is not.
    """
    t = strip_ws(c)
    t = F.regexp_replace(t, r"^([0-9]{1,2} [A-Za-z]{3})\. ", "$1 ")
    return F.coalesce(*[F.try_to_date(t, f) for f in DATE_FORMATS])


def normalize_isbn(c: Column, keep_x: bool = True) -> Column:
    """Canonical ISBN text: exponent notation printed as an integer, '.0' dropped, digits kept.

    An 'X' check character in last place is kept upper-cased when ``keep_x``.
    """
    t = strip_ws(c)
    is_exp = t.rlike(r"^[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$")
    as_int = t.try_cast("double").try_cast("decimal(38,0)").cast("string")
    t = F.when(is_exp, as_int).otherwise(t)
    t = F.regexp_replace(t, r"\.0$", "")
    d = digits_only(t)
    if keep_x:
        d = F.concat(d, F.when(F.upper(t).rlike(r"X$"), F.lit("X")).otherwise(F.lit("")))
    return F.when(F.length(d) == 0, F.lit(None)).otherwise(d)


def first_count(c: Column) -> Column:
    """First run of digits (with thousands commas) as an integer."""
    s = F.regexp_extract(c, r"([0-9][0-9,]*)", 1)
    return F.regexp_replace(s, ",", "").try_cast("bigint")


def rating_value(c: Column) -> Column:
    """The number just before 'out of', to one decimal."""
    s = F.regexp_extract(c, r"([0-9]+(?:\.[0-9]+)?)\s*out of", 1)
    return F.round(s.try_cast("double"), 1)


def first_number(c: Column) -> Column:
    """First number with optional thousands commas and decimals, commas removed."""
    s = F.regexp_extract(c, NUMBER, 1)
    return F.regexp_replace(s, ",", "").try_cast("double")


def price_usd(c: Column, euro_rate: float = EURO_RATE) -> Column:
    """Price in dollars; euro amounts (EUR or the euro sign) converted and rounded to cents."""
    v = first_number(c)
    is_euro = c.contains("EUR") | c.contains("€")
    return F.when(is_euro, F.round(v * F.lit(euro_rate), 2)).otherwise(v)


def weight_ounces(c: Column) -> Column:
    """Weight in ounces from ounces, pounds, 'a pounds, b ounces', grams or kilograms."""
    low = F.lower(c)
    mixed = NUMBER + r"\s*pounds?\s*,\s*" + NUMBER + r"\s*ounces?"

    def number(pattern: str, group: int) -> Column:
        return F.replace(F.regexp_extract(low, pattern, group), F.lit(","), F.lit("")).try_cast("double")

    lb, oz = number(mixed, 1), number(mixed, 2)
    single = NUMBER + r"\s*(ounces|ounce|oz|pounds|pound|lbs|lb|kilograms|kilogram|kg|grams|gram|g)\b"
    v = number(single, 1)
    unit = F.regexp_extract(low, single, 2)
    factor = (
        F.when(unit.isin("ounces", "ounce", "oz"), F.lit(1.0))
        .when(unit.isin("pounds", "pound", "lbs", "lb"), F.lit(16.0))
        .when(unit.isin("grams", "gram", "g"), F.lit(0.035274))
        .when(unit.isin("kilograms", "kilogram", "kg"), F.lit(35.274))
    )
    value = F.when(low.rlike(mixed), lb * 16.0 + oz).otherwise(v * factor)
    value = F.round(value, 2)
    return F.when(value == 0, F.lit(None)).otherwise(value)


DIMENSIONS = (
    r"(?i)^\s*([0-9]+(?:\.[0-9]+)?)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*"
    r"(cm|centimeters|centimetres|inches|inch|in)?\s*$"
)


def dimensions_inches(c: Column) -> Column:
    """Struct(length, width, height) in inches from 'a x b x c [unit]'; anything else all NULL."""
    ok = c.rlike(DIMENSIONS)
    unit = F.lower(F.regexp_extract(c, DIMENSIONS, 4))
    factor = F.when(unit.isin("cm", "centimeters", "centimetres"), F.lit(0.393701)).otherwise(F.lit(1.0))

    def part(i: int) -> Column:
        return F.when(ok, F.round(F.regexp_extract(c, DIMENSIONS, i).try_cast("double") * factor, 2))

    return F.struct(part(1).alias("length"), part(2).alias("width"), part(3).alias("height"))


def reading_age(c: Column) -> Column:
    """Mean of the first two integers in the text, or the only one."""
    nums = F.regexp_extract_all(c, F.lit(r"([0-9]+)"), 1)
    a = F.try_element_at(nums, F.lit(1)).try_cast("double")
    b = F.try_element_at(nums, F.lit(2)).try_cast("double")
    return F.when(b.isNotNull(), (a + b) / 2).otherwise(a)


def age_band(age: Column, edges: list[float] = AGE_EDGES, labels: list[str] = AGE_LABELS) -> Column:
    """Left-closed band label of a numeric age; outside the edges gives NULL."""
    expr = None
    for lo, hi, name in zip(edges[:-1], edges[1:], labels):
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def sales_rank(c: Column) -> Column:
    """Rank in the books list from '#n in Books'; other lists give NULL."""
    s = F.regexp_extract(c, r"#([0-9][0-9,]*) in Books", 1)
    return F.regexp_replace(s, ",", "").try_cast("bigint")


PUBLISHER_WITH_EDITION = r"^(.*?);\s*(.*?)\s*\(([^()]*)\)\s*$"
PUBLISHER_WITH_DATE = r"^(.*?)\s*\(([^()]*)\)\s*$"


def split_publisher(c: Column) -> Column:
    """Struct(publisher, edition, publication_date) from 'Name; Edition (Date)' or 'Name (Date)'.

    Only when the parenthesised part parses as a date; otherwise the text is kept as is.
    """
    first = c.rlike(PUBLISHER_WITH_EDITION)
    d1 = parse_date_text(F.regexp_extract(c, PUBLISHER_WITH_EDITION, 3))
    d2 = parse_date_text(F.regexp_extract(c, PUBLISHER_WITH_DATE, 2))
    second = c.rlike(PUBLISHER_WITH_DATE)
    use1 = first & d1.isNotNull()
    use2 = ~use1 & second & d2.isNotNull()
    name = (
        F.when(use1, F.trim(F.regexp_extract(c, PUBLISHER_WITH_EDITION, 1)))
        .when(use2, F.trim(F.regexp_extract(c, PUBLISHER_WITH_DATE, 1)))
        .otherwise(c)
    )
    edition = F.when(use1, F.nullif(F.trim(F.regexp_extract(c, PUBLISHER_WITH_EDITION, 2)), F.lit("")))
    date = F.when(use1, d1).when(use2, d2)
    return F.struct(name.alias("publisher"), edition.alias("edition"), date.alias("publication_date"))


def clean_authors(c: Column, placeholders: list[str] = AUTHOR_PLACEHOLDERS) -> Column:
    """Author list without parenthesised roles, stray commas or extra spaces; placeholders give NULL."""
    s = F.regexp_replace(c, r"\([^)]*\)", "")
    s = F.regexp_replace(s, r"\s+", " ")
    names = F.filter(F.transform(F.split(s, ","), lambda x: F.trim(x)), lambda x: F.length(x) > 0)
    out = F.array_join(names, ", ")
    return F.when((F.length(out) == 0) | F.lower(out).isin(*placeholders), F.lit(None)).otherwise(out)


def clean_description(c: Column, min_chars: int = 100) -> Column:
    """No-break space to space, format/control characters and read-more markers removed,
    white space collapsed; text under ``min_chars`` characters becomes ''."""
    s = F.regexp_replace(c, r"\x{00A0}", " ")
    s = F.regexp_replace(s, r"[\p{Cc}\p{Cf}]", "")
    s = F.regexp_replace(s, r"(?i)read more|read less", "")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    return F.when(F.length(s) < min_chars, F.lit("")).otherwise(s)


def canonical_format(c: Column, keep: list[str] = CANONICAL_FORMATS) -> Column:
    """kindle / cards / paperback collapsed, spaces and hyphens to '_', only canonical values kept."""
    low = strip_ws(F.lower(c))
    s = (
        F.when(low.contains("kindle"), F.lit("kindle"))
        .when(low.contains("card"), F.lit("cards"))
        .when(low.contains("paperback"), F.lit("paperback"))
        .otherwise(low)
    )
    s = F.regexp_replace(s, r"[ \-]", "_")
    return F.when(s.isin(*keep), s)


def safe_key(c: Column, max_length: int = 200) -> Column:
    """Path-safe key: reserved and control characters to '_', space runs collapsed, leading and
    trailing spaces and dots stripped, cut to ``max_length``; nothing left gives 'unnamed'."""
    s = F.regexp_replace(c, r'[<>:"/\\|?*\p{Cc}]', "_")
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.regexp_replace(s, r"^[ .]+|[ .]+$", "")
    s = F.substring(s, 1, max_length)
    return F.when(F.length(s) > 0, s).otherwise(F.lit("unnamed"))
