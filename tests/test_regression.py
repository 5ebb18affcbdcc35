"""Regression jobs against brute-force NumPy on the same model rows, and hand-worked values."""

import math

import numpy as np
import pytest

from shelfspark.functions import distributions as D
from shelfspark.operators import power
from shelfspark.operators import regression as R
from shelfspark.plans import regression as q

XS = q.PREDICTORS


@pytest.fixture(scope="module")
def rows(spark, sf001):
    pdf = q.model_rows(spark, sf001).toPandas().sort_values("sale_id").reset_index(drop=True)
    x = np.column_stack([np.ones(len(pdf)), pdf[XS].to_numpy()])
    y = pdf["amount"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return pdf, x, y, beta


def as_dict(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_ols_matches_lstsq(spark, sf001, rows):
    pdf, x, y, beta = rows
    got = as_dict(q.ols_fit(spark, sf001), "term", "coef")
    for t, b in zip(["intercept", *XS], beta):
        assert got[t] == pytest.approx(b, rel=1e-7, abs=1e-6)
    e = y - x @ beta
    s2 = e @ e / (len(y) - 4)
    se = np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))
    got_se = as_dict(q.ols_fit(spark, sf001), "term", "std_err")
    for t, v in zip(["intercept", *XS], se):
        assert got_se[t] == pytest.approx(v, rel=1e-6)


def test_press_and_influence_match_hat_matrix(spark, sf001, rows):
    pdf, x, y, beta = rows
    xtx_inv = np.linalg.inv(x.T @ x)
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    e = y - x @ beta
    press = np.mean((e / (1 - h)) ** 2)
    got = q.press_statistic(spark, sf001).first()
    assert got["n"] == len(y)
    assert got["press"] == pytest.approx(press, rel=1e-6)
    top = q.influence_top(spark, sf001).filter("measure = 'leverage'").orderBy("rank").collect()
    order = np.lexsort((pdf["sale_id"].to_numpy(), -h))[:5]
    assert [r["sale_id"] for r in top] == list(pdf["sale_id"].to_numpy()[order])
    assert top[0]["value"] == pytest.approx(h[order[0]], rel=1e-6)


def test_leverages_sum_to_parameters(spark, sf001):
    df, g, f = q._fit(spark, sf001)
    total = df.agg({"*": "count"}).first()[0]
    s = df.select(f.leverage().alias("h")).agg({"h": "sum"}).first()[0]
    assert total == g.n
    assert s == pytest.approx(len(XS) + 1, rel=1e-6)


def test_ridge_and_lasso(spark, sf001, rows):
    pdf, x, y, beta = rows
    lam = 1.0
    rb = np.linalg.solve(x.T @ x + lam * np.eye(4), x.T @ y)
    got = as_dict(q.ridge_fit(spark, sf001, lam), "term", "coef")
    for t, b in zip(["intercept", *XS], rb):
        assert got[t] == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert got["rss"] == pytest.approx(float(np.sum((y - x @ rb) ** 2)), rel=1e-6)
    lb = np.array([as_dict(q.lasso_fit(spark, sf001, lam), "term", "coef")[t] for t in ["intercept", *XS]])

    def objective(b):
        return 0.5 * np.sum((y - x @ b) ** 2) + lam * np.sum(np.abs(b))

    best = objective(lb)
    rng = np.random.default_rng(0)
    for _ in range(50):
        assert objective(lb + rng.normal(scale=1e-3, size=4)) >= best * (1 - 1e-9)


def test_ridge_cv_leave_one_out_identity(spark, sf001, rows):
    pdf, x, y, beta = rows
    got = as_dict(q.ridge_cv(spark, sf001, (0.0, 10.0)), "lam", "score")
    for lam in (0.0, 10.0):
        a = np.linalg.inv(x.T @ x + lam * np.eye(4))
        h = np.einsum("ij,jk,ik->i", x, a, x)
        e = y - x @ (a @ x.T @ y)
        want = math.sqrt(np.mean((e / (1 - h)) ** 2)) / (1 - np.trace(a @ x.T @ x) / len(y))
        assert got[lam] == pytest.approx(want, rel=1e-6)


def test_box_cox_choice_is_grid_maximum(spark, sf001, rows):
    pdf, x, y, beta = rows
    keep = y > 0
    xk, yk = x[keep], y[keep]
    got = q.box_cox_fit(spark, sf001).collect()
    lam = got[0]["lambda"]
    grid = np.unique(np.concatenate([np.linspace(-10, 10, 1000), [0.0]]))

    def objective(lmb):
        z = np.log(yk) if lmb == 0 else (yk**lmb - 1) / lmb
        b, *_ = np.linalg.lstsq(xk, z, rcond=None)
        s2 = np.sum((z - xk @ b) ** 2) / len(yk)
        return -(len(yk) / 2) * math.log(s2) + (lmb - 1) * np.sum(np.log(yk))

    near = [v for v in grid if abs(v - lam) < 0.2]
    scores = {v: objective(v) for v in near}
    assert max(scores, key=scores.get) == pytest.approx(lam)
    assert got[0]["objective"] == pytest.approx(scores[max(scores, key=scores.get)], rel=1e-8)


def test_box_cox_of_a_wide_response_matches_numpy(spark):
    rng = np.random.default_rng(3)
    y, a, b = np.exp(rng.normal(1, 3, 400)), rng.normal(50, 2, 400), rng.integers(0, 4, 400).astype(float)
    y = np.round(y * (1 + b), 4) + 1e-4
    odd = [(0.0, 1.0, 1.0), (-3.0, 1.0, 1.0), (None, 1.0, 1.0)]
    rows = spark.createDataFrame([*zip(y.tolist(), a.tolist(), b.tolist()), *odd], "y double, a double, b double")
    x = np.column_stack([np.ones(400), a, b])

    def fit(lam):
        z = np.log(y) if lam == 0 else (y**lam - 1) / lam
        beta = np.linalg.lstsq(x, z, rcond=None)[0]
        return -200 * math.log(np.sum((z - x @ beta) ** 2) / 400) + (lam - 1) * np.sum(np.log(y)), beta

    for grid in (np.linspace(-1, 1, 41), np.array([0.0]), np.array([-1.5]), np.array([2.0])):
        got = power.box_cox_fit(rows, "y", ["a", "b"], grid)
        assert got["lambda"] == max(grid, key=lambda lam: fit(lam)[0])
        objective, beta = fit(got["lambda"])
        assert got["objective"] == pytest.approx(objective, rel=1e-9)
        assert [c for _, c in got["coef"]] == pytest.approx(beta, rel=1e-6)


def test_box_cox_reads_sums_of_bins_without_python(spark):
    rows = spark.range(1, 5001).selectExpr("double(id) y", "double(id % 7) x")
    bins = power.log_bins(rows, "y", ["x"], 0.03)
    assert "Pandas" not in bins._jdf.queryExecution().executedPlan().toString()
    assert bins.count() < 300
    for few in (rows.filter("y < 0"), rows.filter("y = 7").union(rows.filter("y = 7"))):
        with pytest.raises(ValueError, match="two different"):
            power.box_cox_fit(few, "y", ["x"])


def test_merged_grams_equal_the_gram_of_all_rows(spark):
    rows = spark.range(100).selectExpr("id % 3 part", "double(id * id) x", "double(id % 7) y")
    whole, merged = R.gram(rows, ["x", "y"]), R.merge_grams(list(R.grouped_grams(rows, "part", ["x", "y"]).values()))
    assert merged.n == whole.n == 100
    assert merged.mean == pytest.approx(whole.mean)
    assert merged.cross == pytest.approx(whole.cross)


def test_hand_worked_simple_regression(spark):
    # x = 1..5, y = 2, 4, 5, 4, 5
    df = spark.createDataFrame([(float(i), float(v)) for i, v in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double")
    g = R.gram(df, ["x", "y"])
    f = R.fit(g, ["x"], "y")
    assert f.coef[0] == pytest.approx(2.2)
    assert f.coef[1] == pytest.approx(0.6)
    assert f.sse == pytest.approx(2.4)
    assert f.r2 == pytest.approx(0.6)
    h = [r[0] for r in df.select(f.leverage()).collect()]
    assert h == pytest.approx([0.6, 0.3, 0.2, 0.3, 0.6])
    press = df.agg(q._press(f)).first()[0]
    assert press == pytest.approx(1.4564, abs=1e-4)


def test_distribution_tails():
    assert D.t_two_sided(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-7)
    assert D.f_sf(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-9)
    assert D.chi2_sf(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)
    assert D.normal_ppf(0.975) == pytest.approx(1.959963984540, rel=1e-10)


def test_vif_and_condition_indices(spark, sf001, rows):
    pdf, x, y, beta = rows
    got = as_dict(q.variance_inflation(spark, sf001), "term", "vif")
    raw = pdf[XS].to_numpy()
    for j, t in enumerate(XS):
        others = np.delete(raw, j, axis=1)
        b, *_ = np.linalg.lstsq(others, raw[:, j], rcond=None)
        sse = np.sum((raw[:, j] - others @ b) ** 2)
        assert got[t] == pytest.approx(np.sum(raw[:, j] ** 2) / sse, rel=1e-6)
    vals = sorted({r["eigenvalue"] for r in q.condition_indices(spark, sf001).collect()})
    want = np.linalg.eigvalsh(np.corrcoef(raw.T))
    assert vals == pytest.approx(sorted(want), rel=1e-6)


def test_selection_stops_cleanly(spark, sf001):
    fwd = q.forward_selection(spark, sf001).collect()
    assert len(fwd) <= len(q.CANDIDATES)
    assert [r["stage"] for r in fwd] == list(range(1, len(fwd) + 1))
    back = q.backward_elimination(spark, sf001).collect()
    assert {r["term"] for r in back} == set(q.CANDIDATES)


def test_split_is_stable_and_near_share(spark, sf001):
    a = q.train_test_split(spark, sf001)
    b = q.train_test_split(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / a.count()
    assert abs(share - 0.2) < 0.01


def _yj(x, lam):
    x = np.asarray(x, float)
    out = np.empty_like(x)
    p = x >= 0
    out[p] = np.log1p(x[p]) if lam == 0 else ((x[p] + 1) ** lam - 1) / lam
    out[~p] = -np.log1p(-x[~p]) if lam == 2 else -((1 - x[~p]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _yj_loglik(x, lam):
    t = _yj(x, lam)
    return -len(x) / 2 * math.log(t.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_yeo_johnson_lambda_is_the_maximum(spark, sf001):
    from shelfspark.operators import power
    from shelfspark.plans.sales import sale_lines

    lines = sale_lines(spark, sf001, ["channel", "quantity", "discount"])
    fitted = power.yeo_johnson_fit_columns(lines, ["quantity", "discount"], ["channel"]).collect()
    pdf = lines.toPandas()
    grid = np.linspace(-5, 5, 4001)
    for r in fitted:
        x = pdf.loc[pdf["channel"] == r["channel"], r["_column"]].dropna().to_numpy(float)
        best = max(_yj_loglik(x, v) for v in grid)
        got = _yj_loglik(x, r["lambda"])
        assert got >= best - 1e-6 * abs(best)
        t = _yj(x, r["lambda"])
        assert r["mean"] == pytest.approx(t.mean(), rel=1e-6, abs=1e-9)
        assert r["std"] == pytest.approx(t.std(), rel=1e-6)


def test_stepwise_on_a_hand_built_gram():
    rng = np.random.default_rng(5)
    n = 400
    a, b, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = 3 * a + 0.5 * b + rng.normal(size=n)
    cols = np.column_stack([a, b, noise, y])
    mean = cols.mean(0)
    cross = (cols - mean).T @ (cols - mean)
    g = R.Gram(["a", "b", "noise", "y"], n, mean, cross)
    steps = R.stepwise(g, ["a", "b", "noise"], "y", 0.1, 0.1)
    assert [(s[1], s[2]) for s in steps][:2] == [("a", 1), ("b", 1)]
    assert all(s[1] != "noise" or s[2] == -1 for s in steps) or "noise" not in [s[1] for s in steps]
    fwd = R.forward_selection(g, ["a", "b", "noise"], "y", 0.05)
    assert [t for _, t, _ in fwd][:2] == ["a", "b"]


@pytest.mark.parametrize(
    "job,sql",
    [
        (q.standardize_features, q.STANDARDIZE_FEATURES_SQL),
        (q.feature_interactions, q.FEATURE_INTERACTIONS_SQL),
        (q.one_hot_features, q.ONE_HOT_FEATURES_SQL),
    ],
    ids=["standardize_features", "feature_interactions", "one_hot_features"],
)
def test_feature_jobs_match_sql(spark, sf001, job, sql):
    from compare import assert_same, duckdb_frame

    assert_same(job(spark, sf001), duckdb_frame(sf001, sql), rtol=1e-7)
