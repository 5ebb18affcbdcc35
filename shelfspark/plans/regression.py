"""Regression, diagnostics, model selection and feature jobs on the sale lines.

Model rows are the de-duplicated sale lines with revenue (amount) as the
response and quantity, discount and list price as predictors; rows with a
NULL in any of them are dropped. Selection jobs add the hour of entry as a
noise candidate. Every fit starts from one Gram aggregation.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import distributions as D
from ..operators import features, power, quantiles
from ..operators import regression as R
from ..plans.sales import demand_panel, sale_lines
from ..session import materialize, new_folder

Y = "amount"
PREDICTORS = ["quantity", "discount", "price"]
CANDIDATES = ["quantity", "discount", "price", "hour"]


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated lines with amount, quantity, discount, price (and entry hour), no NULLs."""
    lines = sale_lines(spark, root, ["quantity", "discount", "price", "amount", "entered_at"])
    return lines.select(
        "sale_id",
        *[F.col(c).cast("double").alias(c) for c in ["amount", "quantity", "discount", "price"]],
        F.hour("entered_at").cast("double").alias("hour"),
    ).dropna(subset=["amount", "quantity", "discount", "price"])


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def reused_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows for jobs that read them more than once (a Gram pass, then per-row work).

    They are materialised once, so the de-duplication of the sale lines is
    not repeated for every pass.
    """
    return materialize(model_rows(spark, root))


def _fit(spark, root, xs=PREDICTORS, rows_again: bool = True):
    df = reused_model_rows(spark, root) if rows_again else model_rows(spark, root)
    g = R.gram(df, [*CANDIDATES, Y])
    return df, g, R.fit(g, xs, Y)


def ols_fit(spark: SparkSession, root: str, xs: list[str] = PREDICTORS) -> DataFrame:
    """OLS of revenue on the predictors: coefficients, standard errors, t and p-values."""
    _, _, f = _fit(spark, root, xs, rows_again=False)
    return _frame(spark, R.coefficient_rows(f), "term string, coef double, std_err double, t double, p_value double")


def model_criteria(spark: SparkSession, root: str, xs: list[str] = ("quantity",)) -> DataFrame:
    """SSE, R-squared, adjusted R-squared, AIC, BIC and Mallows Cp of a sub-model."""
    _, g, _ = _fit(spark, root, rows_again=False)
    c = R.criteria(g, list(xs), Y, PREDICTORS)
    return _frame(
        spark,
        [(c["n"], c["p"], c["sse"], c["r2"], c["adj_r2"], c["aic"], c["bic"], c["cp"])],
        "n bigint, p int, sse double, r2 double, adj_r2 double, aic double, bic double, cp double",
    )


def _press(f: R.Fit) -> F.Column:
    e, h = f.residual(), f.leverage()
    return F.when(F.count_if(h >= 1 - 1e-12) > 0, F.lit(None)).otherwise(F.avg(F.pow(F.try_divide(e, 1 - h), 2)))


def press_statistic(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared leave-one-out prediction error from leverages."""
    df, _, f = _fit(spark, root)
    return df.agg(F.count("*").alias("n"), _press(f).cast("double").alias("press"))


def influence_rows(df: DataFrame, f: R.Fit) -> DataFrame:
    e, h = f.residual(), f.leverage()
    return df.select("sale_id", h.alias("leverage"), e.alias("_e")).select(
        "sale_id",
        "leverage",
        f.studentized(F.col("_e"), F.col("leverage")).alias("student"),
        f.cooks(F.col("_e"), F.col("leverage")).alias("cooks"),
        "_e",
    )


def influence_top(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most influential lines by leverage, studentised residual and Cook's distance."""
    df, _, f = _fit(spark, root)
    rows = influence_rows(df, f)
    limits = {"leverage": 2 * (f.p + 1) / f.n, "student": 3.0, "cooks": 1.0}
    parts = []
    for m, lim in limits.items():
        size = F.abs(F.col(m)) if m == "student" else F.col(m)
        top = rows.orderBy(size.desc(), F.col("sale_id").asc()).limit(k)
        w = Window.orderBy(size.desc(), F.col("sale_id").asc())
        parts.append(
            top.select(
                F.lit(m).alias("measure"),
                F.row_number().over(w).alias("rank"),
                "sale_id",
                F.col(m).alias("value"),
                (size > F.lit(lim)).alias("flagged"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def residual_outliers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Lines with the largest absolute studentised residuals, with fitted values."""
    df, _, f = _fit(spark, root)
    rows = df.select("sale_id", f.fitted().alias("fitted"), f.residual().alias("_e"), f.leverage().alias("_h"))
    rows = rows.withColumn("student", f.studentized(F.col("_e"), F.col("_h")))
    order = [F.abs(F.col("student")).desc(), F.col("sale_id").asc()]
    w = Window.orderBy(*order)
    return rows.orderBy(*order).limit(k).select(F.row_number().over(w).alias("rank"), "sale_id", "fitted", "student")


def breusch_pagan(spark: SparkSession, root: str) -> DataFrame:
    """Breusch-Pagan test: squared residuals regressed on the predictors."""
    df, _, f = _fit(spark, root)
    e2 = df.select(*PREDICTORS, F.pow(f.residual(), 2).alias("e2"))
    g2 = R.gram(e2, [*PREDICTORS, "e2"])
    aux = R.fit(g2, PREDICTORS, "e2")
    p = len(PREDICTORS)
    r2 = aux.r2
    lm = g2.n * r2
    fstat = (r2 / p) / ((1 - r2) / (g2.n - p - 1))
    return _frame(
        spark,
        [(lm, D.chi2_sf(lm, p), fstat, D.f_sf(fstat, p, g2.n - p - 1))],
        "lm double, lm_p double, f double, f_p double",
    )


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Uncentred variance inflation factor per predictor, and their mean."""
    _, g, _ = _fit(spark, root, rows_again=False)
    rows = R.vif_uncentred(g, PREDICTORS)
    rows.append(("mean", float(np.mean([v for _, v in rows]))))
    return _frame(spark, rows, "term string, vif double")


def condition_indices(spark: SparkSession, root: str) -> DataFrame:
    """Correlation eigenvalues (ascending), condition indices and signed eigenvectors."""
    _, g, _ = _fit(spark, root, rows_again=False)
    vals, vecs = R.correlation_eigen(g, PREDICTORS)
    top = float(vals.max())
    rows = []
    for k, lam in enumerate(vals):
        idx = math.sqrt(top / lam) if lam > 0 else math.inf
        for j, term in enumerate(PREDICTORS):
            rows.append((k + 1, float(lam), idx, term, float(vecs[j, k])))
    return _frame(spark, rows, "component int, eigenvalue double, cond_index double, term string, loading double")


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """Principal component scores of each model row from population z-scores."""
    df, g, _ = _fit(spark, root)
    vals, vecs = R.correlation_eigen(g, PREDICTORS)
    order = np.argsort(-vals, kind="stable")
    ix = g.idx(PREDICTORS)
    sd = np.sqrt(np.diag(g.cross)[ix] / g.n)
    z = [(F.col(c) - F.lit(float(g.mean[i]))) / F.lit(float(s)) for c, i, s in zip(PREDICTORS, ix, sd)]
    comps = []
    for rank, k in enumerate(order):
        score = sum((F.lit(float(vecs[j, k])) * z[j] for j in range(len(PREDICTORS))), F.lit(0.0))
        comps.append(F.struct(F.lit(f"P{rank + 1}").alias("component"), score.alias("score")))
    return df.select("sale_id", F.explode(F.array(*comps)).alias("r")).select("sale_id", "r.component", "r.score")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE, R-squared, adjusted R-squared and MAPE, on train, test and all rows."""
    df = reused_model_rows(spark, root).withColumn(
        "split", F.when(F.pmod(F.col("sale_id"), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train"))
    )
    g = R.gram(df.filter(F.col("split") == "train"), [*PREDICTORS, Y])
    f = R.fit(g, PREDICTORS, Y)
    p = len(PREDICTORS)
    scored = df.withColumn("_err", F.col(Y) - f.fitted())
    agg = scored.rollup("split").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
        F.avg(F.abs("_err")).alias("mae"),
        (1 - F.sum(F.col("_err") * F.col("_err")) / (F.var_pop(Y) * F.count("*"))).alias("r2"),
        (F.avg(F.when(F.col(Y) != 0, F.abs(F.col("_err") / F.col(Y)))) * 100.0).alias("mape"),
    )
    return agg.select(
        F.coalesce(F.col("split"), F.lit("all")).alias("scope"),
        "n",
        "rmse",
        "mae",
        "r2",
        (1 - (1 - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - p - 1)).alias("adj_r2"),
        "mape",
    )


def best_subsets(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty subset of the candidates with its fit criteria (PRESS in one extra pass)."""
    df = reused_model_rows(spark, root)
    g = R.gram(df, [*CANDIDATES, Y])
    full = R.fit(g, CANDIDATES, Y)
    mse_full = full.sse / full.df_resid
    subsets = [list(c) for r in range(1, len(CANDIDATES) + 1) for c in itertools.combinations(CANDIDATES, r)]
    fits = [R.fit(g, s, Y) for s in subsets]
    press = df.agg(*[_press(f).cast("double").alias(f"p{i}") for i, f in enumerate(fits)]).first()
    rows = []
    for i, (s, f) in enumerate(zip(subsets, fits)):
        rows.append(
            (
                "+".join(s), f.p, 1 - f.r2, 1 - f.adj_r2, f.sse / mse_full - f.n + 2 * (f.p + 1),
                press[f"p{i}"], f.aic(), f.bic(),
            )
        )
    return _frame(
        spark, rows,
        "subset string, p int, one_minus_r2 double, one_minus_adj_r2 double, cp double, press double, aic double, bic double",
    )


def forward_selection(spark: SparkSession, root: str, sle: float = 0.05) -> DataFrame:
    """Forward selection by largest |t| while its p-value is at most sle."""
    g = R.gram(model_rows(spark, root), [*CANDIDATES, Y])
    return _frame(spark, R.forward_selection(g, CANDIDATES, Y, sle), "stage int, term string, p_value double")


def backward_elimination(spark: SparkSession, root: str, sls: float = 0.05) -> DataFrame:
    """Backward elimination by smallest |t| while its p-value is at least sls."""
    g = R.gram(model_rows(spark, root), [*CANDIDATES, Y])
    return _frame(spark, R.backward_elimination(g, CANDIDATES, Y, sls), "term string, removed_stage int, p_value double")


def stepwise_selection(spark: SparkSession, root: str, sle: float = 0.1, sls: float = 0.1) -> DataFrame:
    """Stepwise selection from the empty model: add one, then drop any above sls."""
    g = R.gram(model_rows(spark, root), [*CANDIDATES, Y])
    return _frame(spark, R.stepwise(g, CANDIDATES, Y, sle, sls), "stage int, term string, action int, p_value double")


def stagewise_regression(spark: SparkSession, root: str) -> DataFrame:
    """Forward stagewise regression of revenue on the candidates."""
    g = R.gram(model_rows(spark, root), [*CANDIDATES, Y])
    return _frame(spark, R.stagewise(g, CANDIDATES, Y), "term string, coef double")


def box_cox_fit(spark: SparkSession, root: str) -> DataFrame:
    """Box-Cox transform of revenue chosen on a fixed grid, with the refitted regression."""
    res = power.box_cox_fit(model_rows(spark, root), Y, PREDICTORS)
    rows = [(t, res["lambda"], res["objective"], c) for t, c in res["coef"]]
    return _frame(spark, rows, "term string, lambda double, objective double, coef double")


def ridge_fit(spark: SparkSession, root: str, lam: float = 1.0) -> DataFrame:
    """Ridge coefficients with the intercept penalised, and the residual sum of squares."""
    _, g, _ = _fit(spark, root, rows_again=False)
    beta = R.ridge(g, PREDICTORS, Y, lam)
    rows = [(t, float(b)) for t, b in zip(["intercept", *PREDICTORS], beta)]
    rows.append(("rss", R.squared_error(g, PREDICTORS, Y, beta)))
    return _frame(spark, rows, "term string, coef double")


def ridge_cv(spark: SparkSession, root: str, lams: tuple[float, ...] = (0.0, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Leave-one-out error of ridge over penalties, scaled by 1 - tr(H)/n."""
    df, g, _ = _fit(spark, root)
    xtx = g.raw(PREDICTORS, True)
    xs = [F.lit(1.0)] + [F.col(c) for c in PREDICTORS]
    aggs, traces = [], []
    for i, lam in enumerate(lams):
        ainv = np.linalg.inv(xtx + lam * np.eye(len(xs)))
        beta = ainv @ g.raw_xy(PREDICTORS, Y, True)
        traces.append(float(np.trace(ainv @ xtx)))
        pred = sum((F.lit(float(b)) * x for b, x in zip(beta, xs)), F.lit(0.0))
        h = sum((F.lit(float(ainv[a, b])) * xs[a] * xs[b] for a in range(len(xs)) for b in range(len(xs))), F.lit(0.0))
        aggs.append(F.avg(F.pow((F.col(Y) - pred) / (1 - h), 2)).alias(f"m{i}"))
    row = df.agg(*aggs).first()
    rows = [(float(lam), math.sqrt(row[f"m{i}"]) / (1 - traces[i] / g.n)) for i, lam in enumerate(lams)]
    return _frame(spark, rows, "lam double, score double")


def lasso_fit(spark: SparkSession, root: str, lam: float = 1.0) -> DataFrame:
    """Lasso with the intercept penalised too; residual standard error as 'rse'."""
    _, g, _ = _fit(spark, root, rows_again=False)
    beta = R.lasso_cd(g.raw(PREDICTORS, True), g.raw_xy(PREDICTORS, Y, True), lam)
    rse = math.sqrt(R.squared_error(g, PREDICTORS, Y, beta) / (g.n - len(PREDICTORS) - 1))
    rows = [(t, float(b)) for t, b in zip(["intercept", *PREDICTORS], beta)] + [("rse", rse)]
    return _frame(spark, rows, "term string, coef double")


def held_out_tenth(df: DataFrame, seed: int) -> DataFrame:
    """A tenth of the lines, chosen by a seeded hash of their id."""
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), F.col("sale_id")), F.lit(10)) == 0)


def lasso_cv(spark: SparkSession, root: str, lam: float = 1.0, seed: int = 42) -> DataFrame:
    """Leave-one-out error of the lasso over a seeded tenth of the rows, each refitted without its row."""
    df, g, _ = _fit(spark, root)
    xtx = g.raw(PREDICTORS, True)
    xty = g.raw_xy(PREDICTORS, Y, True)
    start = R.lasso_cd(xtx, xty, lam)
    held = held_out_tenth(df, seed).select(Y, *PREDICTORS)

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.column_stack([np.ones(len(b)), b[PREDICTORS].to_numpy()])
            y = b[Y].to_numpy()
            a = xtx[None, :, :] - np.einsum("mi,mj->mij", x, x)
            c = xty[None, :] - x * y[:, None]
            beta = R.lasso_cd_batch(a, c, lam, start)
            yield pd.DataFrame({"err": y - np.einsum("mk,mk->m", x, beta)})

    errs = held.mapInPandas(refit, "err double")
    return errs.agg(
        F.lit(float(lam)).alias("lam"), F.count("*").alias("held_out"), F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse")
    )


def goldfeld_quandt(spark: SparkSession, root: str, order: str = "quantity") -> DataFrame:
    """Goldfeld-Quandt F of the second half's residual variance over the first, rows ordered by a predictor."""
    df = reused_model_rows(spark, root)
    n = df.count()
    k = n // 2
    stats = df.agg(F.count(order).alias("_n"), F.min(order).alias("_min"), F.max(order).alias("_max"))
    ranks = stats.select("_n", "_min", "_max", F.lit(k).cast("long").alias("_k"))
    v = quantiles.order_statistics(df, order, ranks, []).first()["_value"]
    below = df.filter(F.col(order) < v).count()
    ties = df.filter(F.col(order) == v).select(F.col("sale_id").cast("double").alias("sid"))
    tstats = ties.agg(F.count("sid").alias("_n"), F.min("sid").alias("_min"), F.max("sid").alias("_max"))
    tr = tstats.select("_n", "_min", "_max", F.lit(k - below).cast("long").alias("_k"))
    cut = quantiles.order_statistics(ties, "sid", tr, []).first()["_value"]
    half = F.when((F.col(order) < v) | ((F.col(order) == v) & (F.col("sale_id") < F.lit(cut))), F.lit(1)).otherwise(F.lit(2))
    grams = R.grouped_grams(df.withColumn("_half", half), "_half", [*PREDICTORS, Y])
    f1, f2 = R.fit(grams[1], PREDICTORS, Y), R.fit(grams[2], PREDICTORS, Y)
    fstat = (f2.sse / f2.df_resid) / (f1.sse / f1.df_resid)
    return _frame(
        spark, [(fstat, f1.df_resid, f2.df_resid, D.f_sf(fstat, f2.df_resid, f1.df_resid))],
        "f double, df1 bigint, df2 bigint, p_value double",
    )


def normal_cdf_expr(z: F.Column) -> F.Column:
    """Standard normal CDF as a native expression (complementary error function approximation,
    fractional error below 1.2e-7)."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.5 * x)
    poly = (
        -x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (-0.18628806 + t * (
            0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223 + t * 0.17087277))))))))
    )
    erfc = t * F.exp(poly)
    return F.when(z >= 0, 1.0 - 0.5 * erfc).otherwise(0.5 * erfc)


def residual_normality(spark: SparkSession, root: str, buckets: int = 1024, sample: int = 5000, seed: int = 42) -> DataFrame:
    """Kolmogorov-Smirnov (exact statistic, asymptotic p) and Shapiro-Wilk on standardised residuals.

    Exact ranks come from bucketing by the normal CDF (roughly equal buckets
    for near-normal residuals) and ranking within each bucket, so no single
    task sorts all residuals. Shapiro-Wilk is defined for up to 5,000 values; of
    more residuals it takes the ``sample`` with the smallest seeded hashes.
    """
    df, _, f = _fit(spark, root)
    res = df.select("sale_id", f.residual().alias("e"))
    m = res.agg(F.avg("e").alias("m"), F.stddev_samp("e").alias("s"), F.count("*").alias("n")).first()
    n = int(m["n"])
    z = res.select("sale_id", ((F.col("e") - F.lit(m["m"])) / F.lit(m["s"])).alias("z"))
    vals = z.groupBy("z").agg(F.count("*").alias("c")).withColumn("u", normal_cdf_expr(F.col("z")))
    vals = vals.withColumn("b", F.least(F.floor(F.col("u") * buckets).cast("int"), F.lit(buckets - 1)))
    per_bucket = vals.groupBy("b").agg(F.sum("c").alias("bc"))
    before = per_bucket.withColumn("before", F.sum("bc").over(Window.orderBy("b")) - F.col("bc")).select("b", "before")
    ranked = vals.join(before, "b").withColumn(
        "cum", F.col("before") + F.sum("c").over(Window.partitionBy("b").orderBy("z"))
    )
    d = ranked.agg(
        F.max(F.greatest(F.col("cum") / n - F.col("u"), F.col("u") - (F.col("cum") - F.col("c")) / n)).alias("d")
    ).first()["d"]
    picked = z.orderBy(F.xxhash64(F.lit(seed), F.col("sale_id")), "sale_id").limit(sample)
    xs = np.array([r[0] for r in picked.select("z").collect()])
    w, wp = D.shapiro_wilk(xs)
    return _frame(spark, [(float(d), D.kolmogorov_sf(float(d), n), w, wp)], "ks_stat double, ks_p double, sw_stat double, sw_p double")


def partial_residuals(spark: SparkSession, root: str, var: str = "discount") -> DataFrame:
    """Added-variable residuals of one predictor and the component-plus-residual values."""
    df, g, full = _fit(spark, root)
    others = [x for x in PREDICTORS if x != var]
    fy = R.fit(g, others, Y)
    fx = R.fit(g, others, var)
    b = float(full.coef[1 + PREDICTORS.index(var)])
    return df.select(
        "sale_id",
        fx.residual().alias("e_x"),
        fy.residual().alias("e_y"),
        (full.residual() + F.lit(b) * F.col(var)).alias("component"),
    )


# features ---------------------------------------------------------------------------------

FEATURE_COLUMNS = ["quantity", "discount", "price", "amount"]


def standardize(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    df = reused_model_rows(spark, root)
    params = features.fit_scaler(df, FEATURE_COLUMNS, ddof=1)
    return features.apply_scaler(df.select("sale_id", *FEATURE_COLUMNS), params, FEATURE_COLUMNS).select(
        "sale_id", *[f"{c}_z" for c in FEATURE_COLUMNS]
    ), params


def standardize_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sample z-scores of quantity, discount, price and amount.

    The fitted means and standard deviations are stored at ``out``, by default
    a new shared folder.
    """
    scaled, params = standardize(spark, root)
    features.save_scaler(params, out or new_folder(spark, "scaler"))
    return scaled


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    """Long-form indicators of channel and shop for every line."""
    return features.one_hot_long(sale_lines(spark, root, ["channel", "location"]), "sale_id", ["channel", "location"])


def feature_interactions(spark: SparkSession, root: str, degree: int = 2) -> DataFrame:
    """Products of distinct predictors up to a degree, long form."""
    return features.interactions_long(model_rows(spark, root), "sale_id", ["quantity", "discount", "price"], degree)


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Stable seeded 80/20 split of the model rows."""
    return model_rows(spark, root).select("sale_id", features.split_column("sale_id", seed).alias("split"))


def yeo_johnson_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, maximum-likelihood Yeo-Johnson transforms of quantity and discount, standardised."""
    lines = sale_lines(spark, root, ["channel", "quantity", "discount"])
    fitted = power.yeo_johnson_fit_columns(lines, ["quantity", "discount"], ["channel"])
    out = lines
    for col, name in [("quantity", "quantity_t"), ("discount", "discount_t")]:
        params = fitted.filter(F.col("_column") == col).drop("_column")
        out = power.yeo_johnson_apply(out, col, params, ["channel"], name)
    return out.select("sale_id", "channel", "quantity_t", "discount_t")


def lifecycle_curve_transformed(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle curve of flagged retail books after one global Yeo-Johnson transform of units."""
    rows = demand_panel(spark, root).filter((F.col("channel") == 0) & (F.col("Book_Flag") == 1)).select(
        "Quarters_since_first", "Current_quarter_qty"
    )
    params = power.yeo_johnson_fit(rows, "Current_quarter_qty", [])
    t = power.yeo_johnson_apply(rows, "Current_quarter_qty", params, [], "_t")
    lam = float(params.first()["lambda"])
    return t.groupBy("Quarters_since_first").agg(F.avg("_t").alias("mean_transformed")).withColumn("lambda", F.lit(lam))



def revenue_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Actual revenue next to the prediction of the model fitted on the training split."""
    df = reused_model_rows(spark, root).withColumn(
        "split", F.when(F.pmod(F.col("sale_id"), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train"))
    )
    f = R.fit(R.gram(df.filter(F.col("split") == "train"), [*PREDICTORS, Y]), PREDICTORS, Y)
    return df.select("sale_id", "split", F.col(Y).alias("actual"), f.fitted().alias("predicted"))


def feature_importances(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Predictors ranked by their signed OLS coefficient (largest first)."""
    _, _, f = _fit(spark, root, CANDIDATES, rows_again=False)
    rows = sorted(zip(CANDIDATES, map(float, f.coef[1:])), key=lambda t: (-t[1], t[0]))[:n]
    return _frame(spark, [(i + 1, t, c) for i, (t, c) in enumerate(rows)], "rank int, term string, coef double")


def polynomial_trend(spark: SparkSession, root: str, degree: int = 2) -> DataFrame:
    """Per predictor, a polynomial fit of revenue on its powers (one Gram pass for all predictors)."""
    df = model_rows(spark, root)
    powers = {f"{c}_pow{d}": F.pow(F.col(c), d) for c in PREDICTORS for d in range(2, degree + 1)}
    wide = df.select(Y, *PREDICTORS, *[e.alias(k) for k, e in powers.items()])
    g = R.gram(wide, [*PREDICTORS, *powers, Y])
    rows = []
    for c in PREDICTORS:
        terms = [c, *[f"{c}_pow{d}" for d in range(2, degree + 1)]]
        f = R.fit(g, terms, Y)
        for t, b in zip(["intercept", *terms], f.coef):
            rows.append((c, t, float(b), float(f.r2)))
    return _frame(spark, rows, "predictor string, term string, coef double, r2 double")


def _polynomial(sums: list[float], cross: list[float]) -> np.ndarray:
    """Least-squares coefficients from sums of powers; repeated or constant predictors give one of the best fits."""
    gram = np.array([[sums[i + j] for j in range(len(cross))] for i in range(len(cross))])
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    return np.linalg.pinv(gram / np.outer(scale, scale), rcond=1e-12, hermitian=True) @ (np.array(cross) / scale) / scale


def trend_outliers(spark: SparkSession, root: str, degree: int = 2, k: int = 5) -> DataFrame:
    """Per predictor, the ``k`` lines farthest from the polynomial trend of revenue on it alone."""
    df = reused_model_rows(spark, root)
    moments = df.agg(*[f(c).alias(f"{n}_{c}") for c in PREDICTORS for n, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    # Standardised predictors keep the sums of their powers well scaled.
    z = {c: (F.col(c) - F.lit(moments[f"mean_{c}"] or 0.0)) / F.lit(moments[f"std_{c}"] or 1.0) for c in PREDICTORS}
    sums = df.agg(
        *[F.sum(F.pow(z[c], F.lit(p))).alias(f"x{p}_{c}") for c in PREDICTORS for p in range(2 * degree + 1)],
        *[F.sum(F.col(Y) * F.pow(z[c], F.lit(p))).alias(f"y{p}_{c}") for c in PREDICTORS for p in range(degree + 1)],
    ).first()
    farthest = []
    for c in PREDICTORS:
        powers = [sums[f"x{p}_{c}"] or 0.0 for p in range(2 * degree + 1)]
        fitted = F.lit(0.0)
        for b in _polynomial(powers, [sums[f"y{p}_{c}"] or 0.0 for p in range(degree + 1)])[::-1]:
            fitted = fitted * z[c] + F.lit(float(b))
        lines = df.select(F.lit(c).alias("predictor"), "sale_id", F.col(c).alias("x"), Y, fitted.alias("fitted"))
        lines = lines.withColumn("residual", F.col(Y) - F.col("fitted"))
        farthest.append(lines.orderBy(F.abs("residual").desc(), "sale_id").limit(k))
    order = Window.partitionBy("predictor").orderBy(F.abs("residual").desc(), "sale_id")
    return functools.reduce(DataFrame.unionByName, farthest).select(
        "predictor", F.row_number().over(order).alias("rank"), "sale_id", "x", Y, "fitted", "residual"
    )


def _bins(df: DataFrame, cols: list[str], most: int) -> Bucketizer:
    """Cuts each column into at most ``most`` bins: one per value, or equally full ones where there are more values."""
    cuts = []
    for c in cols:
        values = sorted(r[0] for r in df.select(c).distinct().limit(most + 1).collect())
        if len(values) > most:
            inner = df.approxQuantile(c, [i / most for i in range(1, most)], 1 / (4 * most))
        else:
            inner = [a + (b - a) / 2 for a, b in itertools.pairwise(values)]
        # A bucketizer needs a cut, also where there are no values to tell apart.
        cuts.append([-math.inf, *(sorted(set(inner)) or [0.0]), math.inf])
    return Bucketizer(inputCols=cols, outputCols=[f"{c}_bin" for c in cols], splitsArray=cuts)


def _alike(binned: DataFrame, bins: list[str], parts: int = 8) -> DataFrame:
    """One row per combination of bins, with its number of lines and their mean revenue.

    A tree that splits between bins gains the same from these rows as from the
    lines. Each combination is dealt to ``parts`` rows by sale, so that a forest,
    which draws rows anew for each tree, seldom loses a whole combination.
    """
    part = F.pmod(F.xxhash64("sale_id"), F.lit(parts)).alias("part")
    return binned.groupBy(*bins, part).agg(F.count(F.lit(1)).cast("double").alias("lines"), F.avg(Y).alias(Y))


def tree_importances(spark: SparkSession, root: str, trees: int = 20, depth: int = 10, seed: int = 42) -> DataFrame:
    """Predictors ranked by their share of the error reduction in a forest, with its R-squared on the test rows.

    Unlike coefficients, the shares also see effects that are not linear. The
    forest splits between bins of the predictors, so it is grown from the sums
    of the train rows per combination of bins: they are read a fixed number of
    times, not once per tree level.
    """
    most = 256
    rows = reused_model_rows(spark, root)
    is_test = F.pmod(F.col("sale_id"), F.lit(5)) == 0
    binner = _bins(rows.filter(~is_test), PREDICTORS, most)
    binned = binner.transform(rows)
    for c in binner.getOutputCols():
        # Bins are marked as categories, which the trees would split without regard to their order.
        binned = binned.withMetadata(c, {})
    vectors = VectorAssembler(inputCols=binner.getOutputCols(), outputCol="features")
    forest = RandomForestRegressor(
        labelCol=Y, weightCol="lines", numTrees=trees, maxDepth=depth, maxBins=most, featureSubsetStrategy="all", seed=seed
    ).fit(vectors.transform(materialize(_alike(binned.filter(~is_test), binner.getOutputCols()))))
    tested = forest.transform(vectors.transform(binned.filter(is_test)))
    errors = tested.select(Y, (F.col(Y) - F.col("prediction")).alias("error"))
    r2 = errors.agg(1 - F.try_divide(F.sum(F.col("error") * F.col("error")), F.var_pop(Y) * F.count(Y))).first()[0]
    ranked = sorted(zip(PREDICTORS, forest.featureImportances.toArray().tolist()), key=lambda r: (-r[1], r[0]))
    return _frame(
        spark, [(c, i, share, r2) for i, (c, share) in enumerate(ranked, 1)],
        "predictor string, rank int, importance double, test_r2 double",
    )


MODEL_ROWS_CTE = """s AS (SELECT DISTINCT * FROM book_sales),
m AS (SELECT sale_id, CAST(amount AS DOUBLE) AS amount, CAST(quantity AS DOUBLE) AS quantity,
             CAST(discount AS DOUBLE) AS discount, CAST(price AS DOUBLE) AS price
      FROM s WHERE amount IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND price IS NOT NULL)"""

STANDARDIZE_FEATURES_SQL = f"""WITH {MODEL_ROWS_CTE},
p AS (SELECT {", ".join(f"AVG({c}) AS m_{c}, STDDEV_SAMP({c}) AS s_{c}" for c in FEATURE_COLUMNS)} FROM m)
SELECT sale_id, {", ".join(f"CASE WHEN s_{c} = 0 THEN NULL ELSE ({c} - m_{c}) / s_{c} END AS {c}_z" for c in FEATURE_COLUMNS)}
FROM m, p"""

FEATURE_INTERACTIONS_SQL = f"""WITH {MODEL_ROWS_CTE}
SELECT sale_id, 'quantity_discount' AS term, quantity * discount AS value FROM m
UNION ALL SELECT sale_id, 'quantity_price', quantity * price FROM m
UNION ALL SELECT sale_id, 'discount_price', discount * price FROM m"""

ONE_HOT_FEATURES_SQL = """WITH s AS (SELECT DISTINCT sale_id, channel, location FROM book_sales),
lv AS (SELECT DISTINCT 'channel' AS feature, channel AS level FROM s WHERE channel IS NOT NULL
       UNION SELECT DISTINCT 'location', location FROM s WHERE location IS NOT NULL)
SELECT s.sale_id, lv.feature, lv.level,
       CAST(CASE WHEN lv.feature = 'channel' AND s.channel = lv.level THEN 1
                 WHEN lv.feature = 'location' AND s.location = lv.level THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM s CROSS JOIN lv"""
