"""Power transforms fitted by maximum likelihood: Box-Cox for a regression
response and Yeo-Johnson per group.

Box-Cox reads the data once for the whole lambda grid: Spark sums powers of
the logarithms within narrow bins, and a Taylor series about the middle of
each bin gives the transformed sums for every grid point. Yeo-Johnson first
reduces the data to (group, value, count), then evaluates refining lambda
grids on those distinct values with native expressions.
"""

from __future__ import annotations

import itertools
import math
import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .regression import gram_exprs, gram_from_row, merge_grams

#: In bins of this width (for lambdas up to 1), so many terms of the Taylor series are as exact as a double.
BIN_WIDTH = 0.3
TAYLOR_TERMS = 12


def box_cox_grid(points: int = 1000, lo: float = -10.0, hi: float = 10.0) -> np.ndarray:
    """``points`` evenly spaced values from lo to hi inclusive, plus 0."""
    return np.unique(np.concatenate([np.linspace(lo, hi, points), [0.0]]))


def log_bins(df: DataFrame, y: str, xs: list[str], width: float) -> DataFrame:
    """Rows with positive ``y`` summed up in bins of its logarithm.

    With d the distance of log y from the middle of its bin, ``sums`` has one
    array for the count and one for each of ``xs``: the sums of 1 or x times
    d^0, d^1, ... d^TAYLOR_TERMS. A bin also has the Gram columns of ``xs``
    and its ``lowest`` and ``highest`` y.
    """
    data = (
        df.select(F.col(y).cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in xs])
        .filter(F.col("y") > 0)
        .withColumn("_log", F.log("y"))
        .withColumn("_bin", F.rint(F.col("_log") / width))
        .withColumn("_d", F.col("_log") - F.col("_bin") * width)
    )
    powers = list(itertools.accumulate([F.lit(1.0)] + [F.col("_d")] * TAYLOR_TERMS, operator.mul))
    factors = [F.lit(1.0)] + [F.coalesce(x, F.lit(math.nan)) for x in xs]  # a fit with a NULL in it is NaN
    sums = F.array(*[F.array(*[F.sum(x * d) for d in powers]) for x in factors])
    return data.groupBy((F.col("_bin") * width).alias("middle")).agg(
        *gram_exprs(xs), F.min("y").alias("lowest"), F.max("y").alias("highest"), sums.alias("sums")
    )


def box_cox_fit(df: DataFrame, y: str, xs: list[str], grid: np.ndarray | None = None) -> dict:
    """Profile-likelihood Box-Cox over a grid; returns lambda, objective and refitted coefficients.

    The response is divided by its geometric mean g before powering, which
    keeps powers of +-10 in range; the results are mapped back exactly
    (z = g^lambda z_g + (g^lambda - 1)/lambda). The number of bins depends on
    the range of the response, not on the number of rows.
    """
    grid = box_cox_grid() if grid is None else np.asarray(grid, dtype=float)
    k = len(xs)
    bins = log_bins(df, y, xs, BIN_WIDTH / max(1.0, float(np.abs(grid).max()))).collect()
    if len({r[c] for r in bins for c in ("lowest", "highest")}) < 2:
        raise ValueError(f"{y} needs two different positive values")
    bins.sort(key=lambda r: r["middle"])
    g_xs = merge_grams([gram_from_row(r, xs) for r in bins])
    n = g_xs.n
    sums = np.array([r["sums"] for r in bins])
    sums[:, 1:] -= g_xs.mean[:, None] * sums[:, :1]  # centres x
    middle = np.array([r["middle"] for r in bins])
    slog = float(sums[:, 0, 0] @ middle + sums[:, 0, 1].sum())
    lng = slog / n
    middle -= lng

    # With q = (e^(lambda d) - 1) / lambda, the series of q and of its square in powers of d from 1 on
    m = np.arange(1, TAYLOR_TERMS + 1)
    q_terms = 1.0 / np.cumprod(m, dtype=float)
    qq_terms = (2.0**m - 2) * q_terms
    sxx_inv = np.linalg.pinv(g_xs.cross) if k else np.zeros((0, 0))
    best = None
    for lam in map(float, grid):
        q = q_terms * lam ** (m - 1)
        qq = qq_terms * lam ** np.maximum(m - 2, 0)
        with np.errstate(over="ignore", invalid="ignore"):
            z = np.expm1(lam * middle) / lam if lam else middle  # in the middle of each bin; elsewhere z + slope q
            slope = np.exp(lam * middle)
            by_power = np.column_stack([z, np.outer(slope, q)])
            squared_by_power = np.column_stack([z**2, np.outer(2 * z * slope, q) + np.outer(slope**2, qq)])
            sz, *szx = np.einsum("bm,bxm->x", by_power, sums)
            mz = float(sz) / n
            szz = float((squared_by_power * sums[:, 0]).sum()) - n * mz * mz
        beta = sxx_inv @ szx if k else np.zeros(0)
        sse = max(szz - float(beta @ szx), 0.0)
        if sse <= 0:
            continue
        ln_s2 = math.log(sse / n) + 2.0 * lam * lng
        obj = -(n / 2.0) * ln_s2 + (lam - 1.0) * slog
        if best is None or obj > best[1] + 1e-12 * abs(best[1]):
            best = (lam, obj, mz, beta)
    lam, obj, mz, beta = best
    # x is centred, so the intercept at x = 0 subtracts the slopes times the means
    b0_g = mz - float(beta @ g_xs.mean) if k else mz
    scale = math.exp(lam * lng)
    if lam == 0:
        intercept = b0_g + lng
        slopes = beta
    else:
        intercept = scale * b0_g + (scale - 1.0) / lam
        slopes = scale * beta
    return {
        "lambda": lam,
        "objective": obj,
        "coef": [("intercept", float(intercept))] + [(x, float(b)) for x, b in zip(xs, slopes)],
    }


# Yeo-Johnson ----------------------------------------------------------------------------

def yeo_johnson(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform of x for lambda (both columns)."""
    pos = F.when(lam == 0, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(lam == 2, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_loglik(n: float, s: float, ss: float, slog: float, lam: float) -> float:
    var = ss / n - (s / n) ** 2
    if not var > 0:
        return -math.inf
    return -(n / 2.0) * math.log(var) + (lam - 1.0) * slog


def yeo_johnson_fit(
    df: DataFrame, value: str, by: list[str], lo: float = -5.0, hi: float = 5.0, rounds: int = 4, points: int = 201
) -> DataFrame:
    """Per group: the lambda maximising the Yeo-Johnson log-likelihood in [lo, hi],
    with the population mean and std of the transformed values.

    Returns a DataFrame of (group columns, lambda, mean, std, loglik).
    """
    spark = df.sparkSession
    counts = materialize(
        df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_x")).agg(
            F.count("*").alias("_c")
        )
    )
    stats = counts.groupBy(*by).agg(
        F.sum("_c").alias("_n"),
        F.sum(F.col("_c") * F.signum("_x") * F.log1p(F.abs("_x"))).alias("_slog"),
        (F.sum(F.col("_c") * F.col("_x")) / F.sum("_c")).alias("_xm"),
    )
    if by:
        base = counts.join(stats, by)
    else:
        one = stats.first()
        base = counts.withColumns({c: F.lit(one[c]) for c in ["_n", "_slog", "_xm"]})
    base = materialize(base)
    keys = [tuple(r[c] for c in by) for r in stats.select(*by).collect()] if by else [()]
    centres = {k: (lo + hi) / 2.0 for k in keys}
    half = {k: (hi - lo) / 2.0 for k in centres}
    best: dict = {}
    for _ in range(rounds):
        grids = {}
        for key in centres:
            a = max(lo, centres[key] - half[key])
            b = min(hi, centres[key] + half[key])
            grids[key] = [float(v) for v in np.linspace(a, b, points)]
        if by:
            grid = spark.createDataFrame([(*key, g) for key, g in grids.items()], [*by, "_lams"])
            joined = base.join(grid, by).select("*", F.explode("_lams").alias("_lam"))
        else:
            only = grids[()]
            joined = base.select("*", F.explode(F.array(*[F.lit(v) for v in only])).alias("_lam"))
        shift = yeo_johnson(F.col("_xm"), F.col("_lam"))
        psi = yeo_johnson(F.col("_x"), F.col("_lam")) - shift
        sums = joined.groupBy(*by, "_lam").agg(
            F.first("_n").alias("n"),
            F.first("_slog").alias("slog"),
            F.sum(F.col("_c") * psi).alias("s"),
            F.sum(F.col("_c") * psi * psi).alias("ss"),
        )
        for r in sums.collect():
            key = tuple(r[c] for c in by)
            ll = yeo_johnson_loglik(r["n"], r["s"], r["ss"], r["slog"], r["_lam"])
            if key not in best or ll > best[key][1] or (ll == best[key][1] and r["_lam"] < best[key][0]):
                best[key] = (r["_lam"], ll)
        for key in centres:
            step = 2 * half[key] / (points - 1)
            centres[key] = best[key][0]
            half[key] = step
    if by:
        lam_rows = [(*key, float(v[0]), float(v[1])) for key, v in best.items()]
        lam_df = spark.createDataFrame(lam_rows, [*by, "lambda", "loglik"])
        fitted = base.join(lam_df, by)
    else:
        lam, ll = best[()]
        fitted = base.withColumns({"lambda": F.lit(float(lam)), "loglik": F.lit(float(ll))})
    shift = yeo_johnson(F.col("_xm"), F.col("lambda"))
    fitted = fitted.withColumn("_t", yeo_johnson(F.col("_x"), F.col("lambda")) - shift).withColumn("_shift", shift)
    moments = fitted.groupBy(*by, "lambda", "loglik").agg(
        (F.sum(F.col("_c") * F.col("_t")) / F.sum("_c")).alias("_mt"),
        F.sum(F.col("_c") * F.col("_t") * F.col("_t")).alias("_tt"),
        F.sum("_c").alias("_n"),
        F.first("_shift").alias("_shift"),
    )
    std = F.sqrt(F.greatest(F.col("_tt") / F.col("_n") - F.col("_mt") * F.col("_mt"), F.lit(0.0)))
    return moments.select(*by, "lambda", (F.col("_shift") + F.col("_mt")).alias("mean"), std.alias("std"), "loglik")


def yeo_johnson_fit_columns(df: DataFrame, cols: list[str], by: list[str], **kw) -> DataFrame:
    """Fit several columns in the same passes: the values are stacked with their column name as a key."""
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in cols])).alias("_r"),
    ).select(*by, "_r._column", "_r._value")
    return yeo_johnson_fit(long, "_value", [*by, "_column"], **kw)


def yeo_johnson_apply(df: DataFrame, value: str, params: DataFrame, by: list[str], out: str) -> DataFrame:
    """Transform and standardise ``value`` with fitted per-group parameters; NULL passes through,
    and groups with a single distinct value get NULL."""
    p = params.select(*by, F.col("lambda").alias(f"_l_{out}"), F.col("mean").alias(f"_m_{out}"), F.col("std").alias(f"_s_{out}"))
    if by:
        j = df.join(p, by, "left")
    else:
        one = p.first()
        j = df.withColumns({c: F.lit(one[c]) for c in p.columns})
    centred = yeo_johnson(F.col(value).cast("double"), F.col(f"_l_{out}")) - F.col(f"_m_{out}")
    t = F.try_divide(centred, F.col(f"_s_{out}"))
    return j.withColumn(out, F.when(F.col(value).isNotNull(), t)).drop(f"_l_{out}", f"_m_{out}", f"_s_{out}")
