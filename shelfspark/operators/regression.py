"""Least squares from one distributed pass.

A single aggregation gives n, the column means and the centred
cross-product ("Gram") matrix of the predictors and the response, computed
with Spark's numerically stable ``covar_pop`` / ``var_pop`` merges. Every
sub-model, selection step, ridge or lasso path is then p x p algebra on the
driver, and per-row results (fitted values, leverages, studentised
residuals, Cook's distances) are column expressions with the fitted
coefficients as literals, so rows never leave the executors.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import distributions as D


@dataclass
class Gram:
    names: list[str]
    n: int
    mean: np.ndarray
    cross: np.ndarray  # centred cross products, sum over rows of (a - mean_a)(b - mean_b)

    def idx(self, cols: list[str]) -> list[int]:
        return [self.names.index(c) for c in cols]

    def raw(self, cols: list[str], intercept: bool) -> np.ndarray:
        """Uncentred X'X for the given columns, with a leading column of ones if asked."""
        i = self.idx(cols)
        m = self.mean[i]
        xtx = self.cross[np.ix_(i, i)] + self.n * np.outer(m, m)
        if not intercept:
            return xtx
        top = np.concatenate([[self.n], self.n * m])
        return np.vstack([top, np.column_stack([self.n * m, xtx])])

    def raw_xy(self, cols: list[str], y: str, intercept: bool) -> np.ndarray:
        i = self.idx(cols)
        j = self.names.index(y)
        xy = self.cross[i, j] + self.n * self.mean[i] * self.mean[j]
        return np.concatenate([[self.n * self.mean[j]], xy]) if intercept else xy

    def raw_yy(self, y: str) -> float:
        j = self.names.index(y)
        return float(self.cross[j, j] + self.n * self.mean[j] ** 2)


def gram_exprs(cols: list[str], prefix: str = "") -> list[Column]:
    out = [F.count("*").alias(f"{prefix}n")]
    out += [F.avg(c).alias(f"{prefix}m_{i}") for i, c in enumerate(cols)]
    for i, j in itertools.combinations_with_replacement(range(len(cols)), 2):
        e = F.var_pop(cols[i]) if i == j else F.covar_pop(cols[i], cols[j])
        out.append(e.alias(f"{prefix}c_{i}_{j}"))
    return out


def gram_from_row(row, cols: list[str], prefix: str = "") -> Gram:
    p = len(cols)
    n = int(row[f"{prefix}n"])
    mean = np.array([row[f"{prefix}m_{i}"] or 0.0 for i in range(p)], dtype=float)
    cross = np.zeros((p, p))
    for i, j in itertools.combinations_with_replacement(range(p), 2):
        v = row[f"{prefix}c_{i}_{j}"]
        cross[i, j] = cross[j, i] = (v or 0.0) * n
    return Gram(list(cols), n, mean, cross)


def merge_grams(parts: list[Gram]) -> Gram:
    """The Gram of all rows from those of separate groups of rows."""
    sizes = np.array([g.n for g in parts], dtype=float)
    means = np.array([g.mean for g in parts])
    mean = sizes @ means / sizes.sum()
    between = (means - mean).T @ ((means - mean) * sizes[:, None])
    return Gram(parts[0].names, int(sizes.sum()), mean, sum(g.cross for g in parts) + between)


def gram(df: DataFrame, cols: list[str]) -> Gram:
    """One aggregation pass: n, means and centred cross products of ``cols``."""
    return gram_from_row(df.agg(*gram_exprs(cols)).first(), cols)


def grouped_grams(df: DataFrame, by: str, cols: list[str]) -> dict:
    """One pass, one Gram per group value."""
    return {r[by]: gram_from_row(r, cols) for r in df.groupBy(by).agg(*gram_exprs(cols)).collect()}


@dataclass
class Fit:
    xs: list[str]
    y: str
    n: int
    coef: np.ndarray  # intercept first
    sse: float
    sst: float
    cov_unscaled: np.ndarray  # (X'X)^-1 including the intercept
    means: np.ndarray
    sxx_inv: np.ndarray
    extra: dict = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.xs)

    @property
    def df_resid(self) -> int:
        return self.n - self.p - 1

    @property
    def s2(self) -> float:
        return self.sse / self.df_resid if self.df_resid > 0 else math.nan

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else math.nan

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid if self.df_resid > 0 else math.nan

    def std_err(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.s2 * np.diag(self.cov_unscaled), 0.0))

    def t(self) -> np.ndarray:
        se = self.std_err()
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.coef / se

    def p_values(self) -> np.ndarray:
        return np.array([D.t_two_sided(float(t), self.df_resid) for t in self.t()])

    def aic(self) -> float:
        return self.n * math.log(self.sse / self.n) + 2 * (self.p + 1)

    def bic(self) -> float:
        return self.n * math.log(self.sse / self.n) + (self.p + 1) * math.log(self.n)

    # per-row column expressions ---------------------------------------------
    def fitted(self) -> Column:
        e = F.lit(float(self.coef[0]))
        for b, c in zip(self.coef[1:], self.xs):
            e = e + F.lit(float(b)) * F.col(c)
        return e

    def residual(self) -> Column:
        return F.col(self.y) - self.fitted()

    def leverage(self) -> Column:
        h = F.lit(1.0 / self.n)
        d = [F.col(c) - F.lit(float(m)) for c, m in zip(self.xs, self.means)]
        for i in range(self.p):
            for j in range(self.p):
                h = h + F.lit(float(self.sxx_inv[i, j])) * d[i] * d[j]
        return h

    def studentized(self, e: Column, h: Column) -> Column:
        """Externally studentised residual."""
        s2_i = F.try_divide(F.lit(self.sse) - F.try_divide(e * e, 1 - h), F.lit(float(self.df_resid - 1)))
        return F.try_divide(e, F.sqrt(s2_i * (1 - h)))

    def cooks(self, e: Column, h: Column) -> Column:
        return F.try_divide(e * e * h, F.lit(float((self.p + 1) * self.s2)) * (1 - h) * (1 - h))


def fit(g: Gram, xs: list[str], y: str) -> Fit:
    """OLS with intercept of ``y`` on ``xs`` from the Gram matrix."""
    iy = g.names.index(y)
    ix = g.idx(xs)
    syy = float(g.cross[iy, iy])
    mx = g.mean[ix]
    if not xs:
        coef = np.array([g.mean[iy]])
        return Fit([], y, g.n, coef, syy, syy, np.array([[1.0 / g.n]]), mx, np.zeros((0, 0)))
    sxx = g.cross[np.ix_(ix, ix)]
    sxy = g.cross[ix, iy]
    sinv = np.linalg.pinv(sxx)
    beta = sinv @ sxy
    b0 = g.mean[iy] - beta @ mx
    sse = max(syy - float(beta @ sxy), 0.0)
    cov = np.zeros((len(xs) + 1, len(xs) + 1))
    cov[0, 0] = 1.0 / g.n + mx @ sinv @ mx
    cov[0, 1:] = cov[1:, 0] = -(sinv @ mx)
    cov[1:, 1:] = sinv
    return Fit(list(xs), y, g.n, np.concatenate([[b0], beta]), sse, syy, cov, mx, sinv)


def coefficient_rows(f: Fit) -> list[tuple]:
    terms = ["intercept", *f.xs]
    se, t, pv = f.std_err(), f.t(), f.p_values()
    return [(terms[i], float(f.coef[i]), float(se[i]), float(t[i]), float(pv[i])) for i in range(len(terms))]


def criteria(g: Gram, xs: list[str], y: str, full: list[str]) -> dict:
    f = fit(g, xs, y)
    ff = fit(g, full, y)
    mse_full = ff.sse / ff.df_resid
    return {
        "n": g.n,
        "p": f.p,
        "sse": f.sse,
        "r2": f.r2,
        "adj_r2": f.adj_r2,
        "aic": f.aic(),
        "bic": f.bic(),
        "cp": f.sse / mse_full - g.n + 2 * (f.p + 1),
    }


# variable selection -------------------------------------------------------------

def _entry_candidate(g: Gram, chosen: list[str], pool: list[str], y: str):
    best = None
    for c in pool:
        f = fit(g, chosen + [c], y)
        t = abs(f.t()[-1])
        if best is None or t > best[1]:
            best = (c, t, f.p_values()[-1])
    return best


def forward_selection(g: Gram, xs: list[str], y: str, sle: float = 0.05) -> list[tuple]:
    chosen: list[str] = []
    out = []
    while len(chosen) < len(xs):
        c, _, p = _entry_candidate(g, chosen, [x for x in xs if x not in chosen], y)
        if not p <= sle:
            break
        chosen.append(c)
        out.append((len(out) + 1, c, float(p)))
    return out


def backward_elimination(g: Gram, xs: list[str], y: str, sls: float = 0.05) -> list[tuple]:
    current = list(xs)
    removed: dict[str, tuple[int, float]] = {}
    stage = 0
    while current:
        f = fit(g, current, y)
        t = np.abs(f.t()[1:])
        i = int(np.argmin(t))
        p = float(f.p_values()[1:][i])
        if not p >= sls:
            break
        stage += 1
        removed[current[i]] = (stage, p)
        current.pop(i)
    final = fit(g, current, y) if current else None
    rows = []
    for x in xs:
        if x in removed:
            rows.append((x, removed[x][0], removed[x][1]))
        else:
            rows.append((x, None, float(final.p_values()[1 + current.index(x)])))
    return rows


def stepwise(g: Gram, xs: list[str], y: str, sle: float = 0.1, sls: float = 0.1) -> list[tuple]:
    """Alternate one addition and any removals from the empty model; stop on no change or a repeat."""
    chosen: list[str] = []
    seen = {frozenset()}
    out = []
    stage = 0
    while True:
        stage += 1
        changed = False
        pool = [x for x in xs if x not in chosen]
        if pool:
            c, _, p = _entry_candidate(g, chosen, pool, y)
            if p <= sle:
                chosen.append(c)
                out.append((stage, c, 1, float(p)))
                changed = True
        while chosen:
            f = fit(g, chosen, y)
            pv = f.p_values()[1:]
            i = int(np.argmin(np.abs(f.t()[1:])))
            if pv[i] > sls:
                out.append((stage, chosen[i], -1, float(pv[i])))
                chosen.pop(i)
                changed = True
            else:
                break
        key = frozenset(chosen)
        if not changed or key in seen:
            break
        seen.add(key)
    return out


def stagewise(g: Gram, xs: list[str], y: str, alpha: float = 0.05, max_stages: int = 100) -> list[tuple]:
    """Repeatedly regress the current residual on the best single predictor and accumulate.

    The residual y - c0 - b'x is linear in the columns, so its variance and
    covariances follow from the Gram matrix without another pass.
    """
    ix = g.idx(xs)
    iy = g.names.index(y)
    cxx = g.cross[np.ix_(ix, ix)]
    cxy = g.cross[ix, iy]
    cyy = g.cross[iy, iy]
    b = np.zeros(len(xs))
    c0 = float(g.mean[iy])
    for _ in range(max_stages):
        cov_rx = cxy - cxx @ b
        var_r = cyy - 2 * b @ cxy + b @ cxx @ b
        best = None
        for j in range(len(xs)):
            sxx = cxx[j, j]
            if sxx <= 0:
                continue
            slope = cov_rx[j] / sxx
            sse = max(var_r - slope * cov_rx[j], 0.0)
            df = g.n - 2
            se = math.sqrt(sse / df / sxx) if sse > 0 else 0.0
            t = abs(slope / se) if se > 0 else math.inf
            if best is None or t > best[1]:
                best = (j, t, slope)
        if best is None:
            break
        j, t, slope = best
        p = D.t_two_sided(t, g.n - 2) if math.isfinite(t) else 0.0
        if p > alpha:
            break
        mean_r = float(g.mean[iy]) - c0 - b @ g.mean[ix]
        intercept = mean_r - slope * g.mean[ix][j]
        b[j] += slope
        c0 += intercept
    return [("intercept", float(c0))] + [(x, float(v)) for x, v in zip(xs, b)]


# penalised fits --------------------------------------------------------------------

def squared_error(g: Gram, xs: list[str], y: str, beta: np.ndarray) -> float:
    """Sum of squared residuals of any coefficients (intercept first), from the Gram matrix alone."""
    ix, iy, b = g.idx(xs), g.names.index(y), beta[1:]
    spread = g.cross[iy, iy] - 2 * b @ g.cross[ix, iy] + b @ g.cross[np.ix_(ix, ix)] @ b
    return float(spread + g.n * (g.mean[iy] - beta[0] - b @ g.mean[ix]) ** 2)


def ridge(g: Gram, xs: list[str], y: str, lam: float) -> np.ndarray:
    """(X'X + lam I)^-1 X'y with a column of ones in X, the intercept penalised too."""
    xtx = g.raw(xs, True)
    return np.linalg.solve(xtx + lam * np.eye(len(xs) + 1), g.raw_xy(xs, y, True))


def lasso_cd(xtx: np.ndarray, xty: np.ndarray, lam: float, start: np.ndarray | None = None,
             tol: float = 1e-13, max_iter: int = 100000) -> np.ndarray:
    """Minimise 0.5 * ||y - X b||^2 + lam * ||b||_1 by coordinate descent on X'X and X'y."""
    b = np.zeros(len(xty)) if start is None else start.copy()
    diag = np.diag(xtx)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(len(b)):
            if diag[j] <= 0:
                continue
            rho = xty[j] - xtx[j] @ b + diag[j] * b[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / diag[j]
            biggest = max(biggest, abs(new - b[j]) * math.sqrt(diag[j]))
            b[j] = new
        if biggest <= tol * (1.0 + math.sqrt(abs(xty @ b))):
            return b
    raise RuntimeError(f"the lasso did not converge in {max_iter} passes")


def lasso_cd_batch(xtx: np.ndarray, xty: np.ndarray, lam: float, start: np.ndarray,
                   tol: float = 1e-12, max_iter: int = 20000) -> np.ndarray:
    """Coordinate descent for many problems at once: xtx (m, k, k), xty (m, k)."""
    b = np.repeat(start[None, :], xtx.shape[0], axis=0).astype(float)
    k = xty.shape[1]
    diag = np.einsum("mii->mi", xtx)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(k):
            rho = xty[:, j] - np.einsum("mk,mk->m", xtx[:, j, :], b) + diag[:, j] * b[:, j]
            new = np.sign(rho) * np.maximum(np.abs(rho) - lam, 0.0) / diag[:, j]
            biggest = max(biggest, float(np.max(np.abs(new - b[:, j]) * np.sqrt(diag[:, j]))) if len(new) else 0.0)
            b[:, j] = new
        if biggest <= tol * (1.0 + float(np.max(np.sqrt(np.abs(np.einsum("mk,mk->m", xty, b))))) if len(b) else 0.0):
            return b
    raise RuntimeError(f"the lasso did not converge in {max_iter} passes")


# collinearity -------------------------------------------------------------------------

def vif_uncentred(g: Gram, xs: list[str]) -> list[tuple]:
    """1 / (1 - R^2) of each predictor on the others without an intercept (uncentred R^2)."""
    xtx = g.raw(xs, False)
    out = []
    for j, x in enumerate(xs):
        others = [k for k in range(len(xs)) if k != j]
        a = xtx[np.ix_(others, others)]
        bvec = xtx[others, j]
        beta = np.linalg.pinv(a) @ bvec if others else np.zeros(0)
        sse = xtx[j, j] - bvec @ beta
        r2 = 1.0 - sse / xtx[j, j]
        out.append((x, float(1.0 / (1.0 - r2)) if r2 < 1 else math.inf))
    return out


def correlation_eigen(g: Gram, xs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues ascending and eigenvectors (columns) of the predictors' correlation matrix,
    each vector signed so its largest absolute loading is positive."""
    ix = g.idx(xs)
    c = g.cross[np.ix_(ix, ix)]
    s = np.sqrt(np.diag(c))
    corr = c / np.outer(s, s)
    vals, vecs = np.linalg.eigh(corr)
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs
