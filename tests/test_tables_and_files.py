"""Table operators and file sources on small rows built here."""

import os
import tempfile

import numpy as np
import pytest
from shelfspark.plans import regression as q
from shelfspark.sources import files


def test_csv_round_trip_with_quotes_and_newlines(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    df = spark.createDataFrame([("0012", 'say "hi"\nthere'), ("9780000000019", None)], "isbn string, note string")
    files.write_csv(df, f"{folder}/out", columns=["isbn", "note", "extra"])
    back = files.read_csv(spark, f"{folder}/out", "isbn string, note string, extra string")
    got = sorted((r["isbn"], r["note"]) for r in back.collect())
    assert got == [("0012", 'say "hi"\nthere'), ("9780000000019", None)]


def test_read_pages_keeps_product_files(spark):
    folder = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    os.makedirs(f"{folder}/a")
    for name, body in [("9780000000019.html", "<p>x</p>"), ("product_9780000000026.html", "<p>y</p>"),
                       ("index.html", "<p>z</p>"), ("9780000000033.html", "")]:
        with open(f"{folder}/a/{name}", "w") as fh:
            fh.write(body)
    keys = sorted(r["key"] for r in files.read_pages(spark, folder).collect())
    assert keys == ["9780000000019", "product_9780000000026"]


def test_polynomial_trend_matches_polyfit(spark, sf001):
    pdf = q.model_rows(spark, sf001).toPandas()
    got = {(r["predictor"], r["term"]): r["coef"] for r in q.polynomial_trend(spark, sf001).collect()}
    c = np.polyfit(pdf["quantity"], pdf["amount"], 2)
    assert got[("quantity", "quantity_pow2")] == pytest.approx(c[0], rel=1e-6)
    assert got[("quantity", "quantity")] == pytest.approx(c[1], rel=1e-6)
    assert got[("quantity", "intercept")] == pytest.approx(c[2], rel=1e-6, abs=1e-6)


def test_safe_key_and_slices(spark):
    from pyspark.sql import functions as F

    from shelfspark.functions import cleaning as C
    from shelfspark.operators import sales as S

    df = spark.createDataFrame([('a/b:c  d.',), ('...',), ("x" * 300,)], "k string")
    got = [r[0] for r in df.select(C.safe_key(df["k"])).collect()]
    assert got == ["a_b_c d", "unnamed", "x" * 200]
    lines = spark.createDataFrame(
        [(1, "Retail", "P1", "2023-12-31"), (2, "Retail", "P1", "2024-01-01"), (3, "Wholesale", "P2", "2022-06-01")],
        "sale_id int, channel string, product string, trandate string",
    ).withColumn("trandate", F.to_date("trandate"))
    assert [r["sale_id"] for r in S.slice_sales(lines, channel="Retail", after="2023-12-31").collect()] == [2]
    assert sorted(r["sale_id"] for r in S.slice_sales(lines, from_year=2023).collect()) == [1, 2]


def test_density_integrates_to_one_and_profile_approximate(spark, sf001):
    from shelfspark.operators import profile
    from shelfspark.plans import sales

    rows = sales.amount_density(spark, sf001).collect()
    xs = np.array([r["x"] for r in rows])
    ds = np.array([r["density"] for r in rows])
    assert np.trapezoid(ds, xs) == pytest.approx(1.0, abs=0.02)
    exact = {r["column"]: r["p50"] for r in profile.profile_table(sales.sale_lines(spark, sf001, ["quantity"])).collect()}
    approx = {r["column"]: r["p50"] for r in profile.profile_table(sales.sale_lines(spark, sf001, ["quantity"]), approximate=True).collect()}
    assert approx["quantity"] == pytest.approx(exact["quantity"], rel=0.05)
