"""Checked sale lines are written apart, each exactly once."""

import tempfile

from shelfspark.operators.sales import checked_lines, write_checked_lines
from shelfspark.plans.sales import sales_load_check


def test_valid_and_faulty_lines_are_written_apart(spark):
    lines = spark.createDataFrame(
        [(1, " s01", "a", 1, 5.0), (2, None, "b", 0, None), (3, "S99", "x", 2, 1.0)],
        "sale_id bigint, location string, product string, quantity bigint, amount double",
    )
    products = spark.createDataFrame([("a", 9.0, "978"), ("b", 0.0, None)], "product string, price double, barcode2 string")
    shops = spark.createDataFrame([("S01", "Main"), ("S01", "Main St")], "location string, shopname string")
    folder = tempfile.mkdtemp(prefix="check-") + "/out"
    write_checked_lines(checked_lines(lines, products, shops), folder)
    assert [(r.sale_id, r.location) for r in spark.read.parquet(f"{folder}/valid").collect()] == [(1, "S01")]
    faults = {r.sale_id: r.faults for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert faults == {
        2: "no_amount, no_book_key, no_list_price, unknown_shop, zero_quantity",
        3: "unknown_product, unknown_shop",
    }
    counts = {r.fault: r.lines for r in spark.read.parquet(f"{folder}/fault_counts").collect()}
    assert counts["unknown_shop"] == 2 and counts["no_amount"] == 1


def test_checked_lines_are_not_joined_again_after_they_are_written(spark, sf001):
    checked = sales_load_check(spark, sf001)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert checked.count() == checked.select("sale_id").distinct().count() > 0
