"""Catalog jobs over the scraped records, the second catalog source and the fetch log.

Field parsers are applied to the distinct raw values of a column (a small
set even for a large catalog) and reported as (raw, parsed) rows; whole-table
jobs apply the same column functions to every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import catalog, profile, tables, text
from ..session import materialize, new_folder
from ..sources.tables import RAW_CATALOG_COLUMNS, read_table

WS_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _distinct(spark: SparkSession, root: str, col: str, keep_null: bool = False) -> DataFrame:
    raw = read_table(spark, root, "raw_catalog").select(F.col(col).alias("raw")).distinct()
    return raw if keep_null else raw.filter(F.col("raw").isNotNull())


def _sql_date(x: str) -> str:
    """SQL for the accepted date formats applied to expression ``x``."""
    s = f"regexp_replace({WS_TRIM.format(x=x)}, '^([0-9]{{1,2}} [A-Za-z]{{3}})\\. ', '\\1 ')"
    return (
        f"CAST(COALESCE(try_strptime({s}, '%B %d, %Y'), try_strptime({s}, '%d %b %Y'), "
        f"try_strptime({s}, '%Y-%m-%d'), try_strptime({s}, '%d/%m/%Y')) AS DATE)"
    )


# single-field parsers ----------------------------------------------------------------

def parse_publication_dates(spark: SparkSession, root: str) -> DataFrame:
    """Publication dates parsed from several text formats; impossible dates NULL."""
    return _distinct(spark, root, "publication_date").select("raw", C.parse_date_text(F.col("raw")).alias("publication_date"))


PARSE_PUBLICATION_DATES_SQL = f"""SELECT raw, {_sql_date('raw')} AS publication_date
FROM (SELECT DISTINCT publication_date AS raw FROM raw_catalog WHERE publication_date IS NOT NULL)"""


def normalize_isbns(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ISBN text for every distinct barcode and scraped ISBN value."""
    p = read_table(spark, root, "book_products").select(F.col("barcode").alias("raw"))
    r = read_table(spark, root, "raw_catalog")
    raw = p.unionByName(r.select(F.col("isbn_13").alias("raw"))).unionByName(r.select(F.col("isbn_10").alias("raw")))
    return raw.filter(F.col("raw").isNotNull()).distinct().select("raw", C.normalize_isbn(F.col("raw")).alias("isbn"))


NORMALIZE_ISBNS_SQL = f"""WITH r AS (SELECT barcode AS raw FROM book_products UNION SELECT isbn_13 FROM raw_catalog
                   UNION SELECT isbn_10 FROM raw_catalog),
t AS (SELECT raw, {WS_TRIM.format(x='raw')} AS s FROM r WHERE raw IS NOT NULL),
e AS (SELECT raw, CASE WHEN regexp_matches(s, '^[0-9]+(\\.[0-9]+)?[eE][+-]?[0-9]+$')
                       THEN CAST(CAST(TRY_CAST(s AS DOUBLE) AS DECIMAL(38, 0)) AS VARCHAR) ELSE s END AS s FROM t),
f AS (SELECT raw, regexp_replace(s, '\\.0$', '') AS s FROM e),
g AS (SELECT raw, regexp_replace(s, '[^0-9]', '', 'g') || CASE WHEN regexp_matches(upper(s), 'X$') THEN 'X' ELSE '' END AS d
      FROM f)
SELECT raw, CASE WHEN length(d) = 0 THEN NULL ELSE d END AS isbn FROM g"""


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Numeric dollar prices from price text; euro amounts converted."""
    return _distinct(spark, root, "price").select("raw", C.price_usd(F.col("raw")).alias("price"))


PARSE_PRICES_SQL = """WITH r AS (SELECT DISTINCT price AS raw FROM raw_catalog WHERE price IS NOT NULL),
t AS (SELECT raw, TRY_CAST(replace(regexp_extract(raw, '([0-9][0-9,]*(?:\\.[0-9]+)?)', 1), ',', '') AS DOUBLE) AS v FROM r)
SELECT raw, CASE WHEN contains(raw, 'EUR') OR contains(raw, '€') THEN round(v * 1.08, 2) ELSE v END AS price FROM t"""


def parse_weights(spark: SparkSession, root: str) -> DataFrame:
    """Item weights in ounces from ounce, pound, mixed, gram or kilogram text."""
    return _distinct(spark, root, "item_weight").select("raw", C.weight_ounces(F.col("raw")).alias("weight_oz"))


_MIXED = "([0-9]+(?:\\.[0-9]+)?)\\s*pounds?\\s*,\\s*([0-9]+(?:\\.[0-9]+)?)\\s*ounces?"
_SINGLE = "([0-9]+(?:\\.[0-9]+)?)\\s*(ounces|ounce|oz|pounds|pound|lbs|lb|kilograms|kilogram|kg|grams|gram|g)\\b"

PARSE_WEIGHTS_SQL = f"""WITH r AS (SELECT DISTINCT item_weight AS raw FROM raw_catalog WHERE item_weight IS NOT NULL),
m AS (SELECT raw, regexp_matches(lower(raw), '{_MIXED}') AS is_mixed,
             TRY_CAST(regexp_extract(lower(raw), '{_MIXED}', 1) AS DOUBLE) AS lb,
             TRY_CAST(regexp_extract(lower(raw), '{_MIXED}', 2) AS DOUBLE) AS oz,
             TRY_CAST(regexp_extract(lower(raw), '{_SINGLE}', 1) AS DOUBLE) AS v,
             regexp_extract(lower(raw), '{_SINGLE}', 2) AS unit FROM r),
w AS (SELECT raw, round(CASE WHEN is_mixed THEN lb * 16.0 + oz ELSE v * CASE
          WHEN unit IN ('ounces', 'ounce', 'oz') THEN 1.0 WHEN unit IN ('pounds', 'pound', 'lbs', 'lb') THEN 16.0
          WHEN unit IN ('grams', 'gram', 'g') THEN 0.035274 WHEN unit IN ('kilograms', 'kilogram', 'kg') THEN 35.274 END
        END, 2) AS x FROM m)
SELECT raw, CASE WHEN x = 0 THEN NULL ELSE x END AS weight_oz FROM w"""


def parse_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Length, width and height in inches from 'a x b x c [unit]' text."""
    d = C.dimensions_inches(F.col("raw"))
    return _distinct(spark, root, "dimensions").select("raw", d["length"].alias("length"), d["width"].alias("width"), d["height"].alias("height"))


PARSE_DIMENSIONS_SQL = f"""WITH r AS (SELECT DISTINCT dimensions AS raw FROM raw_catalog WHERE dimensions IS NOT NULL),
m AS (SELECT raw, regexp_matches(raw, '{C.DIMENSIONS}') AS ok,
             CASE WHEN lower(regexp_extract(raw, '{C.DIMENSIONS}', 4)) IN ('cm', 'centimeters', 'centimetres')
                  THEN 0.393701 ELSE 1.0 END AS f,
             TRY_CAST(regexp_extract(raw, '{C.DIMENSIONS}', 1) AS DOUBLE) AS a,
             TRY_CAST(regexp_extract(raw, '{C.DIMENSIONS}', 2) AS DOUBLE) AS b,
             TRY_CAST(regexp_extract(raw, '{C.DIMENSIONS}', 3) AS DOUBLE) AS c FROM r)
SELECT raw, CASE WHEN ok THEN round(a * f, 2) END AS length, CASE WHEN ok THEN round(b * f, 2) END AS width,
       CASE WHEN ok THEN round(c * f, 2) END AS height FROM m"""


def split_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Publisher name, edition and date split out of publisher text when it carries a date."""
    s = C.split_publisher(F.col("raw"))
    return _distinct(spark, root, "publisher").select("raw", s["publisher"].alias("publisher"), s["edition"].alias("edition"), s["publication_date"].alias("publication_date"))


_PUB1 = C.PUBLISHER_WITH_EDITION
_PUB2 = C.PUBLISHER_WITH_DATE

SPLIT_PUBLISHER_CTE = f"""m AS (SELECT raw, regexp_matches(raw, '{_PUB1}') AS f1, regexp_matches(raw, '{_PUB2}') AS f2,
             regexp_extract(raw, '{_PUB1}', 1) AS n1, regexp_extract(raw, '{_PUB1}', 2) AS e1,
             regexp_extract(raw, '{_PUB1}', 3) AS d1, regexp_extract(raw, '{_PUB2}', 1) AS n2,
             regexp_extract(raw, '{_PUB2}', 2) AS d2 FROM pubs),
p AS (SELECT *, {_sql_date('d1')} AS pd1, {_sql_date('d2')} AS pd2 FROM m),
q AS (SELECT *, f1 AND pd1 IS NOT NULL AS u1 FROM p),
sp AS (SELECT raw,
              CASE WHEN u1 THEN trim(n1) WHEN f2 AND pd2 IS NOT NULL THEN trim(n2) ELSE raw END AS publisher,
              CASE WHEN u1 THEN NULLIF(trim(e1), '') END AS edition,
              CASE WHEN u1 THEN pd1 WHEN f2 AND pd2 IS NOT NULL THEN pd2 END AS publication_date FROM q)"""

SPLIT_PUBLISHER_SQL = f"""WITH pubs AS (SELECT DISTINCT publisher AS raw FROM raw_catalog WHERE publisher IS NOT NULL),
{SPLIT_PUBLISHER_CTE}
SELECT * FROM sp"""


def clean_authors(spark: SparkSession, root: str) -> DataFrame:
    """Author lists without roles, stray commas, extra spaces or placeholder names."""
    return _distinct(spark, root, "author").select("raw", C.clean_authors(F.col("raw")).alias("author"))


CLEAN_AUTHORS_SQL = """WITH r AS (SELECT DISTINCT author AS raw FROM raw_catalog WHERE author IS NOT NULL),
t AS (SELECT raw, regexp_replace(regexp_replace(raw, '\\([^)]*\\)', '', 'g'), '\\s+', ' ', 'g') AS s FROM r),
u AS (SELECT raw, array_to_string(list_filter(list_transform(string_split(s, ','), lambda x: trim(x)), lambda x: length(x) > 0), ', ')
        AS a FROM t)
SELECT raw, CASE WHEN length(a) = 0 OR lower(a) IN ('unknown author', 'n/a', 'na', 'various') THEN NULL ELSE a END AS author
FROM u"""


def clean_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions without invisible characters or read-more markers; short texts become ''."""
    return _distinct(spark, root, "description", keep_null=True).select("raw", C.clean_description(F.col("raw")).alias("description"))


CLEAN_DESCRIPTIONS_SQL = """WITH r AS (SELECT DISTINCT description AS raw FROM raw_catalog),
t AS (SELECT raw, trim(regexp_replace(regexp_replace(regexp_replace(replace(raw, chr(160), ' '),
        '[\\p{Cc}\\p{Cf}]', '', 'g'), '(?i)read more|read less', '', 'g'), '\\s+', ' ', 'g')) AS s FROM r)
SELECT raw, CASE WHEN s IS NULL THEN NULL WHEN length(s) < 100 THEN '' ELSE s END AS description FROM t"""


def canonical_formats(spark: SparkSession, root: str) -> DataFrame:
    """Scraped book formats mapped to five canonical values."""
    return _distinct(spark, root, "book_format", keep_null=True).select("raw", C.canonical_format(F.col("raw")).alias("book_format"))


CANONICAL_FORMAT_SQL_EXPR = f"""CASE WHEN regexp_replace(CASE WHEN contains(l, 'kindle') THEN 'kindle' WHEN contains(l, 'card') THEN 'cards'
     WHEN contains(l, 'paperback') THEN 'paperback' ELSE l END, '[ \\-]', '_', 'g')
     IN ('board_book', 'cards', 'paperback', 'hardcover', 'library_binding')
  THEN regexp_replace(CASE WHEN contains(l, 'kindle') THEN 'kindle' WHEN contains(l, 'card') THEN 'cards'
     WHEN contains(l, 'paperback') THEN 'paperback' ELSE l END, '[ \\-]', '_', 'g') END"""

CANONICAL_FORMATS_SQL = f"""WITH r AS (SELECT DISTINCT book_format AS raw FROM raw_catalog),
t AS (SELECT raw, {WS_TRIM.format(x='lower(raw)')} AS l FROM r)
SELECT raw, {CANONICAL_FORMAT_SQL_EXPR} AS book_format FROM t"""


def reading_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Numeric reading age and its age band from reading-age text."""
    age = C.reading_age(F.col("raw"))
    return _distinct(spark, root, "reading_age").select("raw", age.alias("age"), C.age_band(age).alias("band"))


AGE_SQL_EXPR = """CASE WHEN TRY_CAST(regexp_extract_all({x}, '([0-9]+)', 1)[2] AS DOUBLE) IS NOT NULL
  THEN (TRY_CAST(regexp_extract_all({x}, '([0-9]+)', 1)[1] AS DOUBLE)
        + TRY_CAST(regexp_extract_all({x}, '([0-9]+)', 1)[2] AS DOUBLE)) / 2
  ELSE TRY_CAST(regexp_extract_all({x}, '([0-9]+)', 1)[1] AS DOUBLE) END"""

BAND_SQL_EXPR = """CASE WHEN {a} >= 0 AND {a} < 2 THEN 'baby' WHEN {a} >= 2 AND {a} < 5 THEN 'toddler'
  WHEN {a} >= 5 AND {a} < 7 THEN 'preschool' WHEN {a} >= 7 AND {a} < 10 THEN 'preadolescence'
  WHEN {a} >= 10 AND {a} < 1000 THEN 'adolescence or above' END"""

READING_AGE_BANDS_SQL = f"""WITH r AS (SELECT DISTINCT reading_age AS raw FROM raw_catalog WHERE reading_age IS NOT NULL),
a AS (SELECT raw, {AGE_SQL_EXPR.format(x='raw')} AS age FROM r)
SELECT raw, age, {BAND_SQL_EXPR.format(a='age')} AS band FROM a"""


def parse_counts_and_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Review and page counts as integers and ratings as numbers, per field and raw text."""
    parts = []
    for field in ["number_of_reviews", "print_length"]:
        parts.append(_distinct(spark, root, field).select(F.lit(field).alias("field"), "raw", C.first_count(F.col("raw")).cast("double").alias("value")))
    for field in ["rating", "customer_reviews"]:
        parts.append(_distinct(spark, root, field).select(F.lit(field).alias("field"), "raw", C.rating_value(F.col("raw")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PARSE_COUNTS_AND_RATINGS_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{f}' AS field, raw, CAST(TRY_CAST(replace(regexp_extract(raw, '([0-9][0-9,]*)', 1), ',', '') AS BIGINT) AS DOUBLE) AS value
FROM (SELECT DISTINCT {f} AS raw FROM raw_catalog WHERE {f} IS NOT NULL)"""
        for f in ["number_of_reviews", "print_length"]
    ]
    + [
        f"""SELECT '{f}' AS field, raw, round(TRY_CAST(regexp_extract(raw, '([0-9]+(?:\\.[0-9]+)?)\\s*out of', 1) AS DOUBLE), 1) AS value
FROM (SELECT DISTINCT {f} AS raw FROM raw_catalog WHERE {f} IS NOT NULL)"""
        for f in ["rating", "customer_reviews"]
    ]
)


def parse_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Best-seller rank in the books list from rank text."""
    return _distinct(spark, root, "best_sellers_rank").select("raw", C.sales_rank(F.col("raw")).alias("rank"))


PARSE_SALES_RANK_SQL = """SELECT raw, TRY_CAST(replace(regexp_extract(raw, '#([0-9][0-9,]*) in Books', 1), ',', '') AS BIGINT) AS rank
FROM (SELECT DISTINCT best_sellers_rank AS raw FROM raw_catalog WHERE best_sellers_rank IS NOT NULL)"""


def strip_invisible_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct catalog text value without no-break spaces or invisible characters."""
    r = read_table(spark, root, "raw_catalog")
    vals = r.select(F.explode(F.array(*[F.col(c) for c in RAW_CATALOG_COLUMNS])).alias("raw"))
    return vals.filter(F.col("raw").isNotNull()).distinct().select("raw", C.strip_invisible(F.col("raw")).alias("clean"))


STRIP_INVISIBLE_TEXT_SQL = f"""WITH v AS ({' UNION '.join(f'SELECT {c} AS raw FROM raw_catalog' for c in RAW_CATALOG_COLUMNS)})
SELECT raw, trim(regexp_replace(raw, '[\\x{{00A0}}\\p{{C}}]', '', 'g')) AS clean FROM v WHERE raw IS NOT NULL"""


# records ---------------------------------------------------------------------------------

def scraped_records(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dedupe_records(read_table(spark, root, "raw_catalog"))


def dedupe_scraped_records(spark: SparkSession, root: str) -> DataFrame:
    """One scraped record per barcode: the most complete one."""
    return scraped_records(spark, root)


_FILLED = " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND length({WS_TRIM.format(x=c)}) > 0 THEN 1 ELSE 0 END" for c in RAW_CATALOG_COLUMNS
)

_TIEBREAK = ", ".join(f"{c} IS NULL, {c}" for c in RAW_CATALOG_COLUMNS)

DEDUPE_CTE = f"""rk AS (SELECT *, regexp_replace(barcode, '[^0-9]', '', 'g') AS key, {_FILLED} AS filled FROM raw_catalog),
rq AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY filled DESC, COALESCE(length(description), -1) DESC,
                                     product_url IS NULL, product_url, {_TIEBREAK}) AS rn FROM rk),
d AS (SELECT key, {', '.join(RAW_CATALOG_COLUMNS)} FROM rq WHERE rn = 1)"""

DEDUPE_SCRAPED_RECORDS_SQL = f"WITH {DEDUPE_CTE} SELECT * FROM d"


def backfill_from_secondary(spark: SparkSession, root: str) -> DataFrame:
    """Scraped records with missing page counts and descriptions filled from the second source."""
    return catalog.backfill_from(scraped_records(spark, root), read_table(spark, root, "secondary_catalog"))


BACKFILL_FROM_SECONDARY_SQL = f"""WITH {DEDUPE_CTE},
b AS (SELECT d.key, regexp_replace(d.isbn_13, '[^0-9]', '', 'g') AS isbn, d.print_length AS pl, d.description AS dd FROM d)
SELECT b.key, b.isbn,
       CAST(COALESCE(TRY_CAST(replace(regexp_extract(pl, '([0-9][0-9,]*)', 1), ',', '') AS BIGINT),
                     CASE WHEN sc.page_count <> 0 THEN sc.page_count END) AS INTEGER) AS print_length,
       COALESCE(CASE WHEN length({WS_TRIM.format(x='dd')}) > 0 THEN dd END, sc.description) AS description
FROM b LEFT JOIN secondary_catalog sc ON b.isbn = sc.isbn"""


def catalog_features(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated records with canonical format, normalised publisher and numeric age."""
    rec = scraped_records(spark, root)
    return rec.select(
        "key",
        catalog.normalized_publisher(F.col("publisher")).alias("publisher"),
        C.canonical_format(F.col("book_format")).alias("book_format"),
        C.reading_age(F.col("reading_age")).alias("age"),
    )


def impute_format_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Missing formats filled with the publisher's most common format when age is missing too."""
    f = catalog_features(spark, root)
    return catalog.impute_group_mode(f, "book_format", "publisher", F.col("age").isNull()).select(
        "key", "publisher", "book_format", "imputed"
    )


PUBLISHER_FEATURES_CTE = f"""{DEDUPE_CTE},
pubs AS (SELECT DISTINCT publisher AS raw FROM d WHERE publisher IS NOT NULL),
{SPLIT_PUBLISHER_CTE},
ff AS (SELECT d.key, lower({WS_TRIM.format(x='sp.publisher')}) AS publisher,
              {WS_TRIM.format(x='lower(d.book_format)')} AS l, {AGE_SQL_EXPR.format(x='d.reading_age')} AS age
       FROM d LEFT JOIN sp ON d.publisher = sp.raw),
feat AS (SELECT key, publisher, {CANONICAL_FORMAT_SQL_EXPR} AS book_format, age FROM ff)"""

IMPUTE_FORMAT_BY_PUBLISHER_SQL = f"""WITH {PUBLISHER_FEATURES_CTE},
cnt AS (SELECT publisher, book_format, COUNT(*) AS n FROM feat
        WHERE publisher IS NOT NULL AND book_format IS NOT NULL GROUP BY 1, 2),
mode AS (SELECT publisher, book_format AS m FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY publisher ORDER BY n DESC, book_format) AS rn FROM cnt) WHERE rn = 1)
SELECT key, feat.publisher,
       CASE WHEN feat.book_format IS NULL AND age IS NULL AND mode.m IS NOT NULL THEN mode.m ELSE feat.book_format END
         AS book_format,
       COALESCE(feat.book_format IS NULL AND age IS NULL AND mode.m IS NOT NULL, false) AS imputed
FROM feat LEFT JOIN mode ON feat.publisher = mode.publisher"""


def frequent_publishers(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Records whose publisher has at least five books, with the book count."""
    return catalog.keep_frequent(catalog_features(spark, root), "publisher", min_count).select("key", "publisher", "book_count")


FREQUENT_PUBLISHERS_SQL = f"""WITH {PUBLISHER_FEATURES_CTE},
c AS (SELECT publisher, COUNT(*) AS book_count FROM feat WHERE publisher IS NOT NULL GROUP BY 1)
SELECT key, feat.publisher, book_count FROM feat JOIN c ON feat.publisher = c.publisher WHERE book_count >= 5"""


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per scraped-catalog column, with fill rate and mean text length."""
    return profile.quality_report(read_table(spark, root, "raw_catalog"))


CATALOG_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(SUM(CASE WHEN {c} IS NULL OR length({WS_TRIM.format(x=c)}) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missing,
       round(SUM(CASE WHEN {c} IS NULL OR length({WS_TRIM.format(x=c)}) = 0 THEN 1 ELSE 0 END) * 100.0 / COUNT(*), 2) AS missing_pct,
       100 - round(SUM(CASE WHEN {c} IS NULL OR length({WS_TRIM.format(x=c)}) = 0 THEN 1 ELSE 0 END) * 100.0 / COUNT(*), 2) AS fill_rate,
       AVG(CASE WHEN NOT ({c} IS NULL OR length({WS_TRIM.format(x=c)}) = 0) THEN length({c}) END) AS mean_length
FROM raw_catalog"""
    for c in RAW_CATALOG_COLUMNS
)


# keywords ----------------------------------------------------------------------------------

def term_frequencies(spark: SparkSession, root: str, stop_words: list[str] | None = None) -> DataFrame:
    """Per record description, each kept word's count and share of kept words."""
    return text.term_frequencies(scraped_records(spark, root), "key", "description", stop_words).select(
        "key", "term", "count", "tf"
    )


TERMS_CTE = f"""{DEDUPE_CTE},
tok AS (SELECT key, regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}_]+') AS l FROM d),
pos AS (SELECT key, unnest(l) AS term, unnest(range(0, len(l))) AS p FROM tok),
kept AS (SELECT * FROM pos WHERE length(term) > 2 AND NOT regexp_matches(term, '\\p{{Nd}}')),
tc AS (SELECT key, term, COUNT(*) AS count, MIN(p) AS first_pos FROM kept GROUP BY 1, 2),
tf AS (SELECT *, count / SUM(count) OVER (PARTITION BY key) AS tf FROM tc)"""

TERM_FREQUENCIES_SQL = f"WITH {TERMS_CTE} SELECT key, term, count, tf FROM tf"


def inverse_doc_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and inverse document frequency ln(N / (df + 1)) of every kept description word."""
    return text.inverse_doc_frequencies(scraped_records(spark, root), "key", "description")


INVERSE_DOC_FREQUENCIES_SQL = f"""WITH {TERMS_CTE},
n AS (SELECT COUNT(*) AS n FROM d)
SELECT term, COUNT(*) AS df, ln(MAX(n.n) / (COUNT(*) + 1)) AS idf FROM tf, n GROUP BY term"""


def _tfidf_sql(docs_cte: str, top_n: int) -> str:
    return f"""{docs_cte},
tok AS (SELECT key, regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}_]+') AS l FROM docs),
pos AS (SELECT key, unnest(l) AS term, unnest(range(0, len(l))) AS p FROM tok),
kept AS (SELECT * FROM pos WHERE length(term) > 2 AND NOT regexp_matches(term, '\\p{{Nd}}')),
tc AS (SELECT key, term, COUNT(*) AS count, MIN(p) AS first_pos FROM kept GROUP BY 1, 2),
tf AS (SELECT *, count / SUM(count) OVER (PARTITION BY key) AS tf FROM tc),
dfq AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM docs),
sc AS (SELECT tf.key, tf.term, tf.first_pos, tf.tf * ln(n.n / (dfq.df + 1)) AS score FROM tf JOIN dfq ON tf.term = dfq.term, n),
rnk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY score DESC, first_pos) AS r FROM sc),
kw AS (SELECT key, string_agg(term, ', ' ORDER BY r) AS keywords FROM rnk WHERE r <= {top_n} GROUP BY key),
tfidf AS (SELECT docs.key, COALESCE(kw.keywords, '') AS keywords FROM docs LEFT JOIN kw ON docs.key = kw.key)"""


def tfidf_keywords(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """Top TF-IDF keywords of each record description, joined by commas."""
    return text.tfidf_keywords(materialize(scraped_records(spark, root)), "key", "description", top_n)


TFIDF_CTE = _tfidf_sql(f"{DEDUPE_CTE},\ndocs AS (SELECT key, description FROM d)", 5)

TFIDF_KEYWORDS_SQL = f"WITH {TFIDF_CTE} SELECT * FROM tfidf"


def merged_keywords(spark: SparkSession, root: str) -> DataFrame:
    rec = materialize(scraped_records(spark, root))
    kw = text.tfidf_keywords(rec, "key", "description", 5)
    return rec.select("key", "features").join(kw, "key", "left").select(
        "key", text.merge_keyword_lists(F.col("keywords"), F.split(F.col("features"), r"\|")).alias("keywords")
    )


def merge_keyword_lists(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF keywords merged with the scraped feature list, repeats dropped ignoring case."""
    return merged_keywords(spark, root)


MERGE_CTE = f"""{TFIDF_CTE},
mi AS (SELECT d.key, list_filter(list_transform(list_concat(string_split(COALESCE(t.keywords, ''), ','),
              flatten(list_transform(COALESCE(string_split(d.features, '|'), []), lambda x: string_split(x, ',')))),
              lambda x: trim(x)), lambda x: length(x) > 0) AS items FROM d LEFT JOIN tfidf t ON d.key = t.key),
merged AS (SELECT key, array_to_string(list_filter(items,
              lambda x, i: list_position(list_transform(items, lambda y: lower(y)), lower(x)) = i), ', ') AS keywords FROM mi)"""

MERGE_KEYWORD_LISTS_SQL = f"WITH {MERGE_CTE} SELECT * FROM merged"


def keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    """Keyword coverage, mean keywords per book and the twenty commonest keywords."""
    return text.keyword_stats(materialize(merged_keywords(spark, root)), "keywords", 20)


KEYWORD_STATS_SQL = f"""WITH {MERGE_CTE},
it AS (SELECT key, list_filter(list_transform(string_split(keywords, ','), lambda x: trim(x)), lambda x: length(x) > 0) AS items
       FROM merged),
terms AS (SELECT DISTINCT key, lower(unnest(items)) AS term FROM it),
tcount AS (SELECT term, COUNT(*) AS c FROM terms GROUP BY term),
top AS (SELECT term, c, ROW_NUMBER() OVER (ORDER BY c DESC, term) AS r FROM tcount)
SELECT 'coverage' AS kind, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS term,
       AVG(CASE WHEN len(items) > 0 THEN 1.0 ELSE 0.0 END) * 100 AS value FROM it
UNION ALL SELECT 'mean', NULL, NULL, AVG(CAST(len(items) AS DOUBLE)) FROM it
UNION ALL SELECT 'top', CAST(r AS INTEGER), term, CAST(c AS DOUBLE) FROM top WHERE r <= 20"""


def keyword_enriched_catalog(
    spark: SparkSession, root: str, top_n: int = 5, rate: float = 7.8, out: str | None = None
) -> DataFrame:
    """Product master with TF-IDF keywords of each book's description and converted prices.

    The table is stored at ``out``, by default a new shared folder.
    """
    raw = read_table(spark, root, "raw_catalog").withColumn("key", C.digits_only(F.col("barcode")))
    order = F.struct(
        (-F.coalesce(F.length("description"), F.lit(-1))).alias("a"),
        F.col("description").isNull().alias("b"),
        F.col("description").alias("c"),
        F.col("price").isNull().alias("d"),
        F.col("price").alias("e"),
    )
    recs = raw.groupBy("key").agg(
        F.min_by(F.struct("description", "price"), order).alias("r")
    ).select("key", "r.description", "r.price")
    recs = materialize(recs)
    kw = text.tfidf_keywords(recs, "key", "description", top_n)
    recs = recs.join(kw, "key", "left").select(
        "key", "keywords", (C.first_number(F.col("price")) * F.lit(rate)).alias("scraped_price_hkd")
    )
    p = read_table(spark, root, "book_products")
    enriched = p.join(recs, p["barcode2"] == recs["key"], "left").select(
        "product",
        "barcode2",
        "title",
        F.col("price").alias("price_hkd"),
        F.col("book_original_price").alias("original_price_hkd"),
        "keywords",
        "scraped_price_hkd",
    )
    out = out or new_folder(spark, "enriched-catalog")
    enriched.write.parquet(out)
    return spark.read.schema(enriched.schema).parquet(out)


KEYWORD_ENRICHED_CATALOG_SQL = "WITH " + _tfidf_sql(
    """rk0 AS (SELECT *, regexp_replace(barcode, '[^0-9]', '', 'g') AS key,
                ROW_NUMBER() OVER (PARTITION BY regexp_replace(barcode, '[^0-9]', '', 'g')
                                   ORDER BY COALESCE(length(description), -1) DESC, description NULLS LAST,
                                            price NULLS LAST) AS rn
         FROM raw_catalog),
docs AS (SELECT key, description, price FROM rk0 WHERE rn = 1)""",
    5,
) + """
SELECT p.product, p.barcode2, p.title, p.price AS price_hkd, p.book_original_price AS original_price_hkd, t.keywords,
       TRY_CAST(replace(regexp_extract(docs.price, '([0-9][0-9,]*(?:\\.[0-9]+)?)', 1), ',', '') AS DOUBLE) * 7.8
         AS scraped_price_hkd
FROM book_products p LEFT JOIN docs ON p.barcode2 = docs.key LEFT JOIN tfidf t ON docs.key = t.key"""


# fetch log -----------------------------------------------------------------------------------

def fetched_keys(log: DataFrame) -> DataFrame:
    return log.select(C.digits_only(F.col("query")).alias("key"))


def pending_barcodes(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Book keys of the product master with no fetch yet (failed fetches count as done)."""
    keys = read_table(spark, root, "book_products").filter(F.col("barcode2").isNotNull()).select("barcode2").distinct()
    done = fetched_keys(read_table(spark, root, "fetch_log"))
    out = keys.join(done, keys["barcode2"] == done["key"], "left_anti")
    return out.orderBy("barcode2").limit(limit) if limit is not None else out


PENDING_BARCODES_SQL = """SELECT DISTINCT barcode2 FROM book_products WHERE barcode2 IS NOT NULL
  AND barcode2 NOT IN (SELECT regexp_replace(query, '[^0-9]', '', 'g') FROM fetch_log)"""


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded, failed, total and success rate over all fetches and over each key's latest fetch."""
    log = read_table(spark, root, "fetch_log")

    def counts(df: DataFrame, scope: str) -> DataFrame:
        return df.agg(
            F.count_if(F.col("status") == "success").alias("succeeded"),
            F.count_if(F.col("status") == "fail").alias("failed"),
            F.count("*").alias("total"),
        ).select(
            F.lit(scope).alias("scope"), "succeeded", "failed", "total",
            (F.try_divide(F.col("succeeded").cast("double"), F.col("total").cast("double")) * 100.0).alias(
                "success_rate"
            ),
        )

    latest = log.groupBy(C.digits_only(F.col("query")).alias("key")).agg(
        F.max_by("status", F.struct("fetched_at", "url")).alias("status")
    )
    return counts(log, "rows").unionByName(counts(latest, "keys"))


FETCH_STATUS_SUMMARY_SQL = """WITH k AS (SELECT regexp_replace(query, '[^0-9]', '', 'g') AS key, status,
                  ROW_NUMBER() OVER (PARTITION BY regexp_replace(query, '[^0-9]', '', 'g') ORDER BY fetched_at DESC, url DESC) AS rn
           FROM fetch_log)
SELECT 'rows' AS scope, COUNT(*) FILTER (WHERE status = 'success') AS succeeded, COUNT(*) FILTER (WHERE status = 'fail') AS failed,
       COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'success') * 100.0 / COUNT(*) AS success_rate FROM fetch_log
UNION ALL
SELECT 'keys', COUNT(*) FILTER (WHERE status = 'success'), COUNT(*) FILTER (WHERE status = 'fail'), COUNT(*),
       COUNT(*) FILTER (WHERE status = 'success') * 100.0 / COUNT(*) FROM k WHERE rn = 1"""


def blocked_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each stored page labelled as a robot check, a continue-button page or a normal page."""
    log = read_table(spark, root, "fetch_log").filter(F.col("html").isNotNull())
    low = F.lower(F.col("html"))
    label = (
        F.when(F.lower(F.col("url")).contains("validatecaptcha") | low.contains("type the characters you see"), F.lit("image_captcha"))
        .when(low.contains("continue shopping"), F.lit("continue_button"))
        .otherwise(F.lit("none"))
    )
    return log.select("query", "fetched_at", label.alias("challenge"))


BLOCKED_PAGES_SQL = """SELECT query, fetched_at,
  CASE WHEN contains(lower(url), 'validatecaptcha') OR contains(lower(html), 'type the characters you see') THEN 'image_captcha'
       WHEN contains(lower(html), 'continue shopping') THEN 'continue_button' ELSE 'none' END AS challenge
FROM fetch_log WHERE html IS NOT NULL"""

# Marker line placed between a page and its pop-up markup in archived content.
MODAL_SEPARATOR = "<!-- ========== FORMATS MODAL HTML BELOW ========== -->"


def page_archive_rows(log: DataFrame) -> DataFrame:
    modal = F.col("modal_html").isNotNull() & (F.length("modal_html") > 0)
    content = F.when(modal, F.concat(F.col("html"), F.lit("\n\n" + MODAL_SEPARATOR + "\n\n"), F.col("modal_html"))).otherwise(F.col("html"))
    return log.select(
        F.col("status").alias("outcome"),
        F.substring(F.regexp_replace(F.col("query"), " ", "_"), 1, 30).alias("key"),
        "fetched_at",
        F.when(F.col("status") == "fail", F.lit(None).cast("string")).otherwise(content).alias("content"),
    )


def page_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fetched pages keyed by query, stored in one folder per outcome under ``out``; failures keep no HTML.

    Pages are added to those already stored there. By default ``out`` is a
    new shared folder.
    """
    pages = page_archive_rows(read_table(spark, root, "fetch_log"))
    out = out or new_folder(spark, "page-archive")
    pages.write.mode("append").partitionBy("outcome").parquet(out)
    return spark.read.schema(pages.schema).parquet(out).select(pages.columns)


PAGE_ARCHIVE_SQL = f"""SELECT status AS outcome, substring(replace(query, ' ', '_'), 1, 30) AS key, fetched_at,
  CASE WHEN status = 'fail' THEN NULL
       WHEN modal_html IS NOT NULL AND length(modal_html) > 0
         THEN html || chr(10) || chr(10) || '{MODAL_SEPARATOR}' || chr(10) || chr(10) || modal_html
       ELSE html END AS content
FROM fetch_log"""


def source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Books whose title or page count differs between or within the three catalog sources, with every value found."""

    def found(table: str, source: str, key: str, **fields: Column) -> DataFrame:
        isbn = F.regexp_replace(F.regexp_replace(key, r"\.0$", ""), "[^0-9]", "")
        values = [F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in fields.items()]
        rows = read_table(spark, root, table).select(isbn.alias("isbn"), F.inline(F.array(*values)))
        return rows.withColumn("source", F.lit(source))

    def title(name: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(name, r"[\s\p{Z}]+", " ")))

    def pages(count: Column) -> Column:
        return F.when(count != 0, count.cast("string"))

    rows = (
        found("book_products", "master", "barcode2", title=title("title"))
        .union(
            found("raw_catalog", "scraped", "barcode", title=title("product_name"), page_count=pages(C.first_count(F.col("print_length"))))
        )
        .union(found("secondary_catalog", "secondary", "isbn", page_count=pages(F.col("page_count"))))
    )
    counted = (
        rows.filter("isbn <> '' AND value <> ''")
        .groupBy("isbn", "field", "source", "value")
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    same = Window.partitionBy("isbn", "field")
    differs = F.min("value").over(same) != F.max("value").over(same)
    return counted.withColumn("differs", differs).filter("differs").drop("differs")


SOURCE_CONFLICTS_SQL = r"""WITH v AS (
  SELECT barcode2 AS isbn, 'title' AS field, 'master' AS source, title AS value FROM book_products
  UNION ALL SELECT barcode, 'title', 'scraped', product_name FROM raw_catalog
  UNION ALL SELECT barcode, 'page_count', 'scraped',
                   replace(regexp_extract(print_length, '([0-9][0-9,]*)', 1), ',', '') FROM raw_catalog
  UNION ALL SELECT isbn, 'page_count', 'secondary', CAST(page_count AS VARCHAR) FROM secondary_catalog),
n AS (
  SELECT regexp_replace(regexp_replace(isbn, '\.0$', ''), '[^0-9]', '', 'g') AS isbn, field, source,
         CASE field WHEN 'title' THEN lower(trim(regexp_replace(value, '[\s\p{Z}]+', ' ', 'g')))
                    ELSE CAST(nullif(TRY_CAST(value AS BIGINT), 0) AS VARCHAR) END AS value FROM v),
c AS (SELECT isbn, field, source, value, count(*) AS source_rows FROM n WHERE isbn <> '' AND value <> '' GROUP BY ALL)
SELECT * FROM c SEMI JOIN (SELECT isbn, field FROM c GROUP BY ALL HAVING count(DISTINCT value) > 1) USING (isbn, field)"""


#: Format names of the shop system.
SHOP_FORMATS = {"Paperback": "PB", "Hardcover": "HB", "Board book": "BB", "Kindle": "EB", "Kindle Edition": "EB"}


def shop_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Scraped records as the shop system takes them, key first.

    Records need a name and a page count to read as a number. Formats get the
    system's short names where it has one, and ``folder`` is the book's name
    made safe for a path.
    """
    records = scraped_records(spark, root).select("product_name", "print_length", "book_format", "publisher", "barcode", "key")
    pages = records.withColumn("print_length", C.first_count(F.col("print_length")))
    valid = tables.valid_rows(pages, positive=["print_length"], not_null=["product_name"])
    named = tables.remap_values(valid, "book_format", SHOP_FORMATS).withColumn("folder", C.safe_key(F.col("product_name")))
    names = {"product_name": "title", "print_length": "pages"}
    return tables.conform_columns(named, ["key", "title"], names, ["barcode"], required=["key", "product_name"])


def shop_catalog_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first records of the shop catalog by key, to look at before an upload."""
    return tables.head_rows(shop_catalog(spark, root), rows, ["key"])


SHOP_CATALOG_SQL = rf"""WITH {DEDUPE_CTE},
p AS (SELECT *, TRY_CAST(replace(regexp_extract(print_length, '([0-9][0-9,]*)', 1), ',', '') AS BIGINT) AS pages FROM d)
SELECT key, product_name AS title, pages,
       CASE trim(book_format) WHEN 'Paperback' THEN 'PB' WHEN 'Hardcover' THEN 'HB' WHEN 'Board book' THEN 'BB'
            WHEN 'Kindle' THEN 'EB' WHEN 'Kindle Edition' THEN 'EB' ELSE book_format END AS book_format,
       publisher,
       coalesce(nullif(substr(regexp_replace(regexp_replace(regexp_replace(
           product_name, '[<>:"/\\|?*[:cntrl:]]', '_', 'g'), '\s+', ' ', 'g'), '^[ .]+|[ .]+$', '', 'g'), 1, 200), ''), 'unnamed') AS folder
FROM p WHERE pages > 0 AND product_name IS NOT NULL"""

SHOP_CATALOG_PREVIEW_SQL = f"SELECT * FROM ({SHOP_CATALOG_SQL}) ORDER BY key LIMIT 20"
