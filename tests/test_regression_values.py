"""Diagnostics, model selection and predictions against plain NumPy over the same model rows."""

import itertools
import math

import numpy as np
import pytest

from shelfspark.plans import regression as q

XS, ALL = q.PREDICTORS, q.CANDIDATES


def design(pdf, xs):
    return np.column_stack([np.ones(len(pdf)), pdf[list(xs)].to_numpy(float)])


class Ols:
    def __init__(self, x, y):
        self.inverse = np.linalg.inv(x.T @ x)
        self.beta = np.linalg.lstsq(x, y, rcond=None)[0]
        self.fitted = x @ self.beta
        self.e = y - self.fitted
        self.h = np.einsum("ij,jk,ik->i", x, self.inverse, x)
        self.sse = float(self.e @ self.e)
        self.df = len(y) - x.shape[1]
        self.r2 = 1 - self.sse / float(np.sum((y - y.mean()) ** 2))
        self.t = self.beta / np.sqrt(self.sse / self.df * np.diag(self.inverse))


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return q.model_rows(spark, sf001).toPandas().sort_values("sale_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def full(lines):
    return Ols(design(lines, XS), lines["amount"].to_numpy())


def test_best_subsets_and_criteria(spark, sf001, lines):
    y, n = lines["amount"].to_numpy(), len(lines)
    biggest = Ols(design(lines, ALL), y)
    found = {r["subset"]: r for r in q.best_subsets(spark, sf001).collect()}
    subsets = [c for k in range(1, 5) for c in itertools.combinations(ALL, k)]
    assert set(found) == {"+".join(c) for c in subsets}
    for xs in subsets:
        f, r, p = Ols(design(lines, xs), y), found["+".join(xs)], len(xs)
        assert r["p"] == p and r["one_minus_r2"] == pytest.approx(1 - f.r2, rel=1e-6)
        assert r["one_minus_adj_r2"] == pytest.approx((1 - f.r2) * (n - 1) / (n - p - 1), rel=1e-6)
        assert r["cp"] == pytest.approx(f.sse / (biggest.sse / biggest.df) - n + 2 * (p + 1), rel=1e-5, abs=1e-3)
        assert r["press"] == pytest.approx(np.mean((f.e / (1 - f.h)) ** 2), rel=1e-6)
        assert r["aic"] == pytest.approx(n * math.log(f.sse / n) + 2 * (p + 1), rel=1e-8)
        assert r["bic"] == pytest.approx(n * math.log(f.sse / n) + math.log(n) * (p + 1), rel=1e-8)
    one, whole = Ols(design(lines, ["quantity"]), y), Ols(design(lines, XS), y)
    r = q.model_criteria(spark, sf001).first()
    assert (r["n"], r["p"]) == (n, 1) and r["sse"] == pytest.approx(one.sse, rel=1e-8)
    assert r["cp"] == pytest.approx(one.sse / (whole.sse / whole.df) - n + 4, rel=1e-6)


def test_metrics_and_predictions_per_split(spark, sf001, lines):
    y, x = lines["amount"].to_numpy(), design(lines, XS)
    test = (lines["sale_id"] % 5 == 0).to_numpy()
    pred = x @ Ols(x[~test], y[~test]).beta
    found = {r["scope"]: r for r in q.regression_metrics(spark, sf001).collect()}
    for scope, rows in {"train": ~test, "test": test, "all": np.ones(len(y), bool)}.items():
        e, own, r, n = (y - pred)[rows], y[rows], found[scope], int(rows.sum())
        r2 = 1 - e @ e / np.sum((own - own.mean()) ** 2)
        assert r["n"] == n and r["rmse"] == pytest.approx(math.sqrt(np.mean(e**2)), rel=1e-7)
        assert r["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-7) and r["r2"] == pytest.approx(r2, rel=1e-7)
        assert r["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - len(XS) - 1), rel=1e-7)
        assert r["mape"] == pytest.approx(100 * np.mean(np.abs(e[own != 0] / own[own != 0])), rel=1e-7)
    scored = q.revenue_predictions(spark, sf001).toPandas().sort_values("sale_id")
    assert np.allclose(scored["predicted"], pred, rtol=1e-7, atol=1e-6) and ((scored["split"] == "test") == test).all()


def test_variance_tests(spark, sf001, lines, full):
    x, y, p = design(lines, XS), lines["amount"].to_numpy(), len(XS)
    r2 = Ols(x, full.e**2).r2
    r = q.breusch_pagan(spark, sf001).first()
    assert r["lm"] == pytest.approx(len(y) * r2, rel=1e-5)
    assert r["f"] == pytest.approx((r2 / p) / ((1 - r2) / (len(y) - p - 1)), rel=1e-5)
    order = np.lexsort((lines["sale_id"], lines["quantity"]))
    low, high = (Ols(x[half], y[half]) for half in (order[: len(y) // 2], order[len(y) // 2 :]))
    r = q.goldfeld_quandt(spark, sf001).first()
    assert (r["df1"], r["df2"]) == (low.df, high.df)
    assert r["f"] == pytest.approx((high.sse / high.df) / (low.sse / low.df), rel=1e-6)


def test_residual_reports(spark, sf001, lines, full):
    s2 = (full.sse - full.e**2 / (1 - full.h)) / (full.df - 1)
    student = full.e / np.sqrt(s2 * (1 - full.h))
    top = np.lexsort((lines["sale_id"], -np.abs(student)))[:5]
    found = q.residual_outliers(spark, sf001).orderBy("rank").collect()
    assert [r["sale_id"] for r in found] == lines["sale_id"].to_numpy()[top].tolist()
    assert [r["student"] for r in found] == pytest.approx(student[top].tolist(), rel=1e-6)
    assert [r["fitted"] for r in found] == pytest.approx(full.fitted[top].tolist(), rel=1e-6)
    others = design(lines, [c for c in XS if c != "discount"])
    part = q.partial_residuals(spark, sf001).toPandas().sort_values("sale_id")
    d = lines["discount"].to_numpy()
    assert np.allclose(part["e_x"], Ols(others, d).e, atol=1e-6)
    assert np.allclose(part["e_y"], Ols(others, lines["amount"].to_numpy()).e, atol=1e-5)
    assert np.allclose(part["component"], full.e + full.beta[1 + XS.index("discount")] * d, atol=1e-5)


def test_component_scores(spark, sf001, lines):
    raw = lines[XS].to_numpy(float)
    z = (raw - raw.mean(0)) / raw.std(0)
    values, vectors = np.linalg.eigh(np.corrcoef(raw.T))
    wide = q.pca_scores(spark, sf001).toPandas().pivot(index="sale_id", columns="component", values="score")
    for name, k in zip(["P1", "P2", "P3"], np.argsort(-values)):
        v = vectors[:, k] * np.sign(vectors[np.argmax(np.abs(vectors[:, k])), k])
        assert np.allclose(wide[name], z @ v, atol=1e-6)


def test_stagewise_follows_the_residual(spark, sf001, lines):
    r = lines["amount"].to_numpy() - lines["amount"].mean()
    want = dict.fromkeys(["intercept", *ALL], 0.0) | {"intercept": lines["amount"].mean()}
    for _ in range(100):
        fits = {c: Ols(design(lines, [c]), r) for c in ALL}
        best = max(fits, key=lambda c: abs(fits[c].t[1]))
        if abs(fits[best].t[1]) < 1.96:  # p = 0.05 for thousands of rows
            break
        want["intercept"] += fits[best].beta[0]
        want[best] += fits[best].beta[1]
        r = fits[best].e
    found = {x["term"]: x["coef"] for x in q.stagewise_regression(spark, sf001).collect()}
    assert found == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_backward_elimination_drops_the_weakest_first(spark, sf001, lines):
    current, removed, y = list(ALL), {}, lines["amount"].to_numpy()
    while current:
        t = np.abs(Ols(design(lines, current), y).t[1:])
        if t.min() > 1.96:
            break
        removed[current.pop(int(t.argmin()))] = len(removed) + 1
    found = q.backward_elimination(spark, sf001).collect()
    assert {r["term"]: r["removed_stage"] for r in found} == {c: removed.get(c) for c in ALL}


def test_lasso_cv_refits_without_each_held_out_row(spark, sf001, lines):
    x, y, lam = design(lines, XS), lines["amount"].to_numpy(), 1.0
    r = q.lasso_cv(spark, sf001, lam).first()
    held = q.held_out_tenth(spark.createDataFrame(lines[["sale_id"]]), 42).toPandas()["sale_id"]
    rows = np.flatnonzero(lines["sale_id"].isin(held))
    signs = np.sign(np.linalg.lstsq(x, y, rcond=None)[0])
    errors = []
    for i in rows:
        # Without a change of sign the minimum solves a linear system.
        beta = np.linalg.solve(x.T @ x - np.outer(x[i], x[i]), x.T @ y - x[i] * y[i] - lam * signs)
        assert (np.sign(beta) == signs).all()
        errors.append(y[i] - x[i] @ beta)
    assert r["held_out"] == len(rows) and r["rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors))), rel=1e-6)
