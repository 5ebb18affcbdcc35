"""Inputs at the edge of what a formula allows, and texts that once lost information."""

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import cleaning as C
from shelfspark.operators.catalog import clean_catalog
from shelfspark.operators.pages import best_image
from shelfspark.operators.power import yeo_johnson_apply, yeo_johnson_fit
from shelfspark.operators.profile import normal_fit


def test_equal_amounts_have_no_normal_density(spark):
    rows = normal_fit(spark.createDataFrame([(5.0,)] * 4, "amount double"), "amount").collect()
    assert {r.std for r in rows} == {0.0} and {r.normal_density for r in rows} == {None}


def test_a_group_with_one_distinct_value_keeps_its_rows(spark):
    rows = [("a", 3.0), ("a", 3.0), ("b", 1.0), ("b", 2.0), ("b", 9.0)]
    df = spark.createDataFrame(rows, "channel string, v double")
    out = yeo_johnson_apply(df, "v", yeo_johnson_fit(df, "v", ["channel"]), ["channel"], "t").collect()
    assert len(out) == 5 and {r.t for r in out if r.channel == "a"} == {None}
    assert all(r.t is not None for r in out if r.channel == "b")


@pytest.mark.parametrize(
    "text, ounces", [("1,200 grams", 42.33), ("1 pound, 4 ounces", 20.0), ("1,000 pounds, 2 ounces", 16002.0), ("8 oz", 8.0)]
)
def test_weights_with_thousands_commas(spark, text, ounces):
    assert spark.range(1).select(C.weight_ounces(F.lit(text)).alias("w")).first().w == ounces


def test_no_break_spaces_separate_words_of_descriptions(spark):
    rows = [("Once\u00a0upon a time " * 9,), ("\u00a0",)]
    found = [r.description for r in clean_catalog(spark.createDataFrame(rows, "description string")).collect()]
    assert found == [("Once upon a time " * 9).strip(), None]


def test_thumbnails_with_longer_size_tokens_lose(spark):
    urls = ["https://i/a._AC_UL320_.jpg", "https://i/b._SL900_.jpg"]
    assert best_image(urls) == ("https://i/b._SL1500_.jpg", 900)
    assert best_image(urls[:1]) == ("https://i/a._SL1500_.jpg", 320)
