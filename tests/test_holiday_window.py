"""Holiday window uplift on hand-worked days: two names on one date, NULL amounts, days without sales."""

import datetime as dt

import pytest

from shelfspark.operators import holidays


def test_window_uplift_by_offset(spark):
    d = dt.date
    lines = spark.createDataFrame(
        [
            (1, d(2023, 12, 31), 30.0),
            (2, d(2024, 1, 1), 60.0),
            (3, d(2024, 1, 1), 40.0),
            (4, d(2024, 1, 2), 50.0),
            (5, d(2024, 1, 2), None),
            (6, d(2024, 1, 4), 20.0),
            (7, d(2024, 3, 1), 100.0),
        ],
        "sale_id bigint, trandate date, amount double",
    )
    calendar = spark.createDataFrame(
        [(d(2024, 1, 1), "New Year"), (d(2024, 1, 1), "Festival")], "Date date, Holiday string"
    )
    got = {
        (r["Holiday"], r["day_offset"]): r
        for r in holidays.holiday_window_uplift(lines, calendar, before=3, after=3).collect()
    }
    # Ordinary days: Dec 31 (30), Jan 2 (50), Jan 4 (20), Mar 1 (100) -> mean 50.
    want = {-1: (30.0, -40.0), 0: (100.0, 100.0), 1: (50.0, 0.0), 3: (20.0, -60.0)}
    assert set(got) == {(h, k) for h in ("New Year", "Festival") for k in want}
    for (h, k), r in got.items():
        assert r["days"] == 1
        assert r["mean_revenue"] == pytest.approx(want[k][0])
        assert r["uplift_vs_ordinary"] == pytest.approx(want[k][1])
