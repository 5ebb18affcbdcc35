"""Exact order statistics and quantiles against sorting, with refinement forced through several passes."""

import numpy as np
import pytest

from shelfspark.operators import quantiles as Q


def _frame(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, n in (("a", 3000), ("b", 700), ("c", 1)):
        vals = np.concatenate([rng.exponential(50.0, n - n // 3), np.full(n // 3, 7.0)])[:n]
        rows += [(g, float(v) if i % 97 else -float(v)) for i, v in enumerate(vals)]
    rows += [("a", None), ("b", None)]
    return spark.createDataFrame(rows, "g string, v double"), rows


def test_order_statistics_match_sorting_with_many_passes(spark):
    df, rows = _frame(spark)
    by_group = {g: np.sort([v for gg, v in rows if gg == g and v is not None]) for g in ("a", "b", "c")}
    wanted = []
    for g, vals in by_group.items():
        for k in sorted({0, len(vals) // 4, len(vals) // 2, min(len(vals) // 2 + 1, len(vals) - 1), len(vals) - 1}):
            wanted.append((g, k, len(vals), float(vals.min()), float(vals.max())))
    ranks = spark.createDataFrame(wanted, "g string, _k long, _n long, _min double, _max double")
    got = Q.order_statistics(df, "v", ranks, ["g"], buckets=4, final_rows=10)
    found = {(r["g"], r["_k"]): r["_value"] for r in got.collect()}
    assert len(found) == len(wanted)
    for g, k, *_ in wanted:
        assert found[(g, k)] == by_group[g][k]


def test_exact_quantiles_interpolate_like_numpy(spark):
    df, rows = _frame(spark)
    got = Q.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], buckets=8, final_rows=50)
    for r in got.collect():
        vals = [v for g, v in rows if g == r["g"] and v is not None]
        assert r["value"] == pytest.approx(float(np.quantile(vals, r["p"])), rel=1e-12, abs=1e-12)
