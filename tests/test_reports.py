"""Hand-worked reports over a few sale lines made up for the test."""

import datetime as dt

from shelfspark.operators import reports

SALES = "trandate date, channel string, clients string, location string, quantity bigint, amount double"


def day(quarter):
    return dt.date(2024, 3 * quarter - 2, 1)


def lines(spark):
    rows = [
        (day(1), "Wholesale", "A", "S1", 1, 10.0),
        (day(1), "Wholesale", "B", "S2", 1, 7.0),
        (day(2), "Wholesale", None, "S1", 2, 99.0),  # names no client, but the quarter counts
        (day(4), "Wholesale", "A", "S1", 1, None),
        (day(4), "Wholesale", "C", None, 1, 1.0),
        (None, "Wholesale", "B", "S2", 1, 5.0),
        (day(3), "Retail", "D", "S3", 4, 50.0),
    ]
    return spark.createDataFrame(rows, SALES)


def test_client_trend_fills_every_quarter_of_the_channel(spark):
    found = {(r.clients, r.quarter): r.revenue for r in reports.top_client_trend(lines(spark), k=2).collect()}
    assert found == {
        ("B", day(1)): 7.0, ("B", day(2)): 0.0, ("B", day(4)): 0.0,
        ("A", day(1)): 10.0, ("A", day(2)): 0.0, ("A", day(4)): 0.0,
    }


def test_shop_matrix_and_series(spark):
    matrix = {(r.location, r.quarter): r.revenue_k for r in reports.shop_quarter_matrix(lines(spark), k=2).collect()}
    assert matrix == {
        ("S1", day(1)): 0.01, ("S1", day(2)): 0.099, ("S1", day(3)): 0.0, ("S1", day(4)): 0.0,
        ("S3", day(1)): 0.0, ("S3", day(2)): 0.0, ("S3", day(3)): 0.05, ("S3", day(4)): 0.0,
    }
    series = [tuple(r) for r in reports.dense_quarter_series(lines(spark), "Retail").collect()]
    assert series == [(day(3), 50.0, 4)]
    whole = {r.quarter: (r.revenue, r.quantity) for r in reports.dense_quarter_series(lines(spark)).collect()}
    assert whole == {day(1): (17.0, 2), day(2): (99.0, 2), day(3): (50.0, 4), day(4): (1.0, 2)}


def test_channel_report_has_every_pair_and_empty_tables_work(spark):
    found = {(r.quarter, r.channel): (r.amount, r.quantity) for r in reports.channel_quarter_report(lines(spark)).collect()}
    assert len(found) == 8 and found[day(3), "Wholesale"] == (0.0, 0) and found[day(3), "Retail"] == (50.0, 4)
    none = lines(spark).limit(0)
    for report in (reports.top_client_trend, reports.shop_quarter_matrix, reports.dense_quarter_series):
        assert report(none).count() == 0
    assert reports.channel_quarter_report(none).count() == 0
