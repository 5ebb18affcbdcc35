"""Column cleaners and keyword functions on hand-worked values (all inputs made up for the test)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import cleaning as C
from shelfspark.operators import sales as S


def one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_dates(spark):
    got = one(spark, C.parse_date_text, ["March 5, 2021", "5 Mar. 2021", "05/03/2021", "2021-03-05", "31/2/2021", "5 Sept. 2021", None])
    assert got == [dt.date(2021, 3, 5)] * 4 + [None, None, None]


def test_invisible_text_and_isbns(spark):
    assert one(spark, C.strip_invisible, ["a‎b c\nd", "  x  "]) == ["abcd", "x"]
    got = one(spark, C.normalize_isbn, ["978-0-00-000001-9", "9780000000019.0", "0-00-000006-X", "9.780000000019e+12", "--"])
    assert got == ["9780000000019", "9780000000019", "000000006X", "9780000000019", None]


def test_counts_ratings_prices(spark):
    assert one(spark, C.first_count, ["1,234 ratings", "none", "661 pages"]) == [1234, None, 661]
    assert one(spark, C.rating_value, ["4.7 out of 5 stars", "none", "3.95 out of 5"]) == [4.7, None, 4.0]
    assert one(spark, C.price_usd, ["$1,299.50", "EUR 10.00", "Currently unavailable.", "€5"]) == [1299.5, 10.8, None, 5.4]


def test_weights_dimensions_ages_ranks(spark):
    got = one(spark, C.weight_ounces, ["1 pound, 4 ounces", "2 kilograms", "367 g", "3.00 pounds", "0 ounces", "heavy"])
    assert got == [20.0, 70.55, 12.95, 48.0, None, None]
    df = spark.createDataFrame([("20 x 10 x 2 cm",), ("8 x 5 inches",), ("9.9 x 7.9 x 1 inches",)], "x string")
    dims = [tuple(r[0]) for r in df.select(C.dimensions_inches(F.col("x"))).collect()]
    assert dims == [(7.87, 3.94, 0.79), (None, None, None), (9.9, 7.9, 1.0)]
    ages = one(spark, C.reading_age, ["3 - 6 years", "8 years and up", "none"])
    assert ages == [4.5, 8.0, None]
    bands = one(spark, C.age_band, [0.0, 2.0, 5.0, 7.0, 10.0, 1000.0, None], "double")
    assert bands == ["baby", "toddler", "preschool", "preadolescence", "adolescence or above", None, None]
    assert one(spark, C.sales_rank, ["#12,345 in Books (See Top 100)", "#3 in Toys & Games"]) == [12345, None]


def test_publishers_authors_descriptions_formats(spark):
    df = spark.createDataFrame([("Acme; 2nd edition (March 5, 2021)",), ("Acme (UK)",), ("Beta (19/10/2024)",)], "x string")
    got = [tuple(r[0]) for r in df.select(C.split_publisher(F.col("x"))).collect()]
    assert got == [("Acme", "2nd edition", dt.date(2021, 3, 5)), ("Acme (UK)", None, None), ("Beta", None, dt.date(2024, 10, 19))]
    authors = one(spark, C.clean_authors, ["Ann Lee (Author),, Bo Wu (Illustrator),", "n/a", " Various ", "A  B"])
    assert authors == ["Ann Lee, Bo Wu", None, None, "A B"]
    long_text = "word " * 30 + "Read more"
    desc = one(spark, C.clean_description, [long_text, "short Read less", None])
    assert desc == [("word " * 30).strip(), "", None]
    formats = one(spark, C.canonical_format, ["Kindle Edition", "Cards", "Board book", "Paperback, Large Print", "Spiral-bound", None])
    assert formats == [None, "cards", "board_book", "paperback", None, None]
