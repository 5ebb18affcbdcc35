"""Forecasts, tree importances and trend outliers against simple baselines and NumPy fits."""

import numpy as np
import pytest
from shelfspark.plans import regression
from shelfspark.plans.regression import PREDICTORS


def test_trend_outliers_match_a_polynomial_fit(spark, sf001):
    rows = regression.model_rows(spark, sf001).toPandas()
    got = regression.trend_outliers(spark, sf001).toPandas()
    for c in PREDICTORS:
        x, y = rows[c].to_numpy(), rows["amount"].to_numpy()
        residual = y - np.polynomial.Polynomial.fit(x, y, 2)(x)
        order = np.lexsort((rows["sale_id"], -np.abs(residual).round(6)))[:5]
        part = got[got["predictor"] == c].sort_values("rank")
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
        assert part["sale_id"].tolist() == rows["sale_id"].iloc[order].tolist()
        assert part["residual"].to_numpy() == pytest.approx(residual[order], rel=1e-6)


def test_fit_on_two_distinct_values_passes_through_their_means():
    x, y = np.array([0.0, 0.0, 1.0, 1.0]), np.array([1.0, 3.0, 10.0, 20.0])
    coef = regression._polynomial([float((x**p).sum()) for p in range(5)], [float((y * x**p).sum()) for p in range(3)])
    assert np.polynomial.Polynomial(coef)(np.array([0.0, 1.0])) == pytest.approx([2.0, 15.0])


def test_trees_see_more_than_the_linear_fit(spark, sf001):
    got = regression.tree_importances(spark, sf001).toPandas()
    linear = regression.regression_metrics(spark, sf001).filter("scope = 'test'").first()["r2"]
    assert sorted(got["predictor"]) == sorted(PREDICTORS) and got["rank"].tolist() == [1, 2, 3]
    assert got["importance"].sum() == pytest.approx(1.0) and (got["importance"] >= 0).all()
    assert (got["test_r2"] > linear).all() and (got["test_r2"] > 0.99).all()


def test_lines_with_alike_predictors_reach_the_trees_as_one_row(spark):
    lines = spark.range(4000).selectExpr(
        "id AS sale_id", "CAST(id % 3 AS DOUBLE) AS quantity", "id / 7D AS price", "5D AS discount", "CAST(id AS DOUBLE) AS amount"
    )
    binner = regression._bins(lines, PREDICTORS, most=10)
    assert [len(c) - 1 for c in binner.getSplitsArray()] == [3, 2, 10]
    rows = regression._alike(binner.transform(lines), binner.getOutputCols(), parts=2).toPandas()
    assert len(rows) == 3 * 10 * 2 and rows["discount_bin"].nunique() == 1
    assert rows["lines"].sum() == 4000 and (rows["lines"] * rows["amount"]).sum() == pytest.approx(4000 * 3999 / 2)
