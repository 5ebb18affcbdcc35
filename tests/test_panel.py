"""Demand panel and launch summary on a hand-worked book, plus panel properties."""

import datetime as dt

import pytest
from shelfspark.operators import holidays as H

D = dt.date


@pytest.fixture(scope="module")
def one_book(spark):
    # one retail book, list price 100
    sales = spark.createDataFrame(
        [
            (1, D(2023, 1, 31), "B1", "Retail", "Walk-in", 2, 180.0),
            (2, D(2023, 2, 7), "B1", "Retail", "Walk-in", 3, 240.0),
            (3, D(2023, 2, 8), "B1", "Retail", "Walk-in", 1, 100.0),
            (4, D(2023, 7, 1), "B1", "Retail", "Walk-in", 4, 200.0),
        ],
        "sale_id long, trandate date, product string, channel string, clients string, quantity long, amount double",
    )
    products = spark.createDataFrame([("B1", "Dragon Adventures 1", 100.0, "9780000000019")], "product string, title string, price double, barcode2 string")
    return sales, products


def test_holiday_uplift_hand_worked(spark):
    daily = spark.createDataFrame([(D(2024, 1, 1), 100.0), (D(2024, 1, 2), 100.0), (D(2024, 1, 3), 400.0)], "trandate date, amount double")
    cal = spark.createDataFrame([(D(2024, 1, 3), "Feast"), (D(2024, 1, 3), "Another")], "Date date, Holiday string")
    rows = {r["trandate"]: r for r in H.daily_uplift(daily, cal).collect()}
    h = rows[D(2024, 1, 3)]
    assert h["uplift_vs_ordinary"] == pytest.approx(300.0) and h["uplift_vs_rolling"] == pytest.approx(100.0)
    assert h["holiday_names"] == "Another, Feast"
    assert rows[D(2024, 1, 1)]["uplift_vs_ordinary"] == 0.0
    impact = {r["Holiday"]: r["days"] for r in H.holiday_impact(daily, cal).collect()}
    assert impact == {"Feast": 1, "Another": 1}
