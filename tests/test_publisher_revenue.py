"""Revenue by publisher group: the groups add up to all sales, and each group matches a pandas rebuild."""

import os

import pytest
from compare import duckdb_frame
from pyspark.sql import functions as F

from shelfspark.operators import catalog
from shelfspark.plans import catalog_models as m
from shelfspark.plans.catalog import scraped_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_add_up_and_match_a_rebuild(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = m.publisher_revenue(spark, root).toPandas()
    totals = duckdb_frame(
        root, "SELECT COALESCE(SUM(amount), 0) AS revenue, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM book_sales)"
    ).iloc[0]
    assert got["revenue"].sum() == pytest.approx(float(totals["revenue"]), rel=1e-9)
    assert got["units"].sum() == int(totals["units"])
    assert got["revenue_pct"].sum() == pytest.approx(100.0, rel=1e-9)
    assert got["publisher_group"].is_unique

    # Rebuild from per-product totals, the product master and the group of each record key.
    lines = duckdb_frame(root, "SELECT product, SUM(quantity) AS units, COALESCE(SUM(amount), 0) AS revenue "
                               "FROM (SELECT DISTINCT * FROM book_sales) GROUP BY product")
    products = duckdb_frame(root, "SELECT product, barcode2 FROM book_products")
    rules = duckdb_frame(root, "SELECT pattern, publisher_group FROM publisher_groups ORDER BY priority DESC").to_numpy().tolist()
    keyed = scraped_records(spark, root).select(
        "key", F.lower("publisher").alias("name"), catalog.normalized_publisher(F.col("publisher")).alias("plain")
    ).toPandas()
    keyed["group"] = [
        None if name is None else next((g for pattern, g in rules if pattern in name), plain.replace(" ", "_"))
        for name, plain in zip(keyed["name"], keyed["plain"])
    ]
    book = lines.merge(products, on="product", how="left").merge(keyed[["key", "group"]], left_on="barcode2", right_on="key", how="left")
    want = book.groupby(book["group"].fillna("<none>"), dropna=False).agg(revenue=("revenue", "sum"), books=("barcode2", "nunique"))
    have = got.assign(g=got["publisher_group"].fillna("<none>")).set_index("g")
    assert set(want.index) == set(have.index)
    for g, row in want.iterrows():
        assert have.loc[g, "revenue"] == pytest.approx(row["revenue"], rel=1e-9, abs=1e-9)
        assert have.loc[g, "books"] == row["books"]
