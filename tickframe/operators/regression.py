"""Least squares: rolling factor betas, grouped OLS with inference, and
minimum-norm fits for hold-out scoring.

Grouped OLS works from sufficient statistics: Spark aggregates the centred
cross-product sums per group (a partial aggregate, so no group's rows ever
meet in one task), and only the tiny p x p systems are solved in Python.
Rolling betas need the rows of a ticker in order, and one ticker's monthly
history is bounded by the number of months, so they run as one grouped pass
per ticker.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.distributions import t_quantile, t_two_sided_p
from tickframe.operators.grouped import grouped_apply

FACTORS = ["mkt_rf", "smb", "hml", "rmw", "cma"]
BETA_WINDOW = 24
BETA_MIN_OBS = 7
MIN_JOINED_ROWS = 10


# ---------------------------------------------------------------------------
# Rolling factor betas
# ---------------------------------------------------------------------------

def rolling_ols_slopes(y: np.ndarray, x: np.ndarray, window: int,
                       min_obs: int = BETA_MIN_OBS) -> np.ndarray:
    """Slopes of y on an intercept and x over each trailing window of rows.

    The first ``window - 1`` rows are NULL; rows with a missing value are
    left out of a fit; a fit needs ``min_obs`` complete rows and full rank.
    """
    n, p = x.shape
    out = np.full((n, p), np.nan)
    complete = np.isfinite(y) & np.isfinite(x).all(axis=1)
    for end in range(window - 1, n):
        rows = np.arange(end - window + 1, end + 1)
        rows = rows[complete[rows]]
        if len(rows) < min_obs:
            continue
        design = np.column_stack([np.ones(len(rows)), x[rows]])
        if np.linalg.matrix_rank(design) < p + 1:
            continue
        coef, *_ = np.linalg.lstsq(design, y[rows], rcond=None)
        out[end] = coef[1:]
    return out


def _betas_udf(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    window = min(BETA_WINDOW, n)
    slopes = rolling_ols_slopes(pdf["return_1m"].to_numpy(dtype="float64"),
                                pdf[FACTORS].to_numpy(dtype="float64"), window)
    out = pd.DataFrame({"date": pdf["date"], "ticker": pdf["ticker"]})
    for i, f in enumerate(FACTORS):
        out[f"beta_{f}"] = slopes[:, i]
    return out


BETAS_SCHEMA = ("date date, ticker string, beta_mkt_rf double, beta_smb double, "
                "beta_hml double, beta_rmw double, beta_cma double")


def rolling_factor_betas(horizon: DataFrame, factors: DataFrame,
                         min_rows: int = MIN_JOINED_ROWS, isolate_errors: bool = False) -> DataFrame:
    """Per ticker rolling regression of the one-month return on the factors.

    The factor table has one row per month (a calendar-bounded size), so it
    is broadcast.  Tickers with fewer than ``min_rows`` joined months drop.
    ``isolate_errors`` as in :func:`~tickframe.operators.grouped.grouped_apply`.
    """
    joined = (horizon.select("date", "ticker", "return_1m")
              .join(F.broadcast(factors), "date"))
    counts = joined.groupBy("ticker").count().where(F.col("count") >= min_rows).select("ticker")
    kept = joined.join(counts, "ticker", "left_semi")
    return grouped_apply(kept, ["ticker"], _betas_udf, BETAS_SCHEMA, isolate_errors)


# ---------------------------------------------------------------------------
# Grouped OLS from centred moments
# ---------------------------------------------------------------------------

def moment_aggregates(y: str, xs: list[str]) -> list[F.Column]:
    """Aggregates whose values determine an OLS fit with intercept: n, means
    and centred (co)variance sums, via numerically stable built-ins."""
    cols = [F.count(F.lit(1)).alias("n"), F.avg(y).alias(f"m_{y}"),
            F.var_pop(y).alias(f"v_{y}")]
    for x in xs:
        cols += [F.avg(x).alias(f"m_{x}"), F.covar_pop(x, y).alias(f"c_{x}_{y}")]
    for a, b in itertools.combinations_with_replacement(xs, 2):
        cols.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    return cols


def solve_from_moments(row: dict, y: str, xs: list[str]) -> dict:
    """OLS with intercept and classical inference from one row of moments."""
    n = int(row["n"])
    p = len(xs)
    sxx = np.empty((p, p))
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            key = f"c_{a}_{b}" if f"c_{a}_{b}" in row else f"c_{b}_{a}"
            sxx[i, j] = row[key] * n
    sxy = np.array([row[f"c_{x}_{y}"] * n for x in xs])
    syy = row[f"v_{y}"] * n
    means = np.array([row[f"m_{x}"] for x in xs])
    dof = n - p - 1
    result = {"n": n, "terms": ["const"] + xs, "coef": [None] * (p + 1),
              "std_err": [None] * (p + 1), "r_squared": None, "dof": dof}
    if n <= p or np.linalg.matrix_rank(sxx) < p:
        return result
    slopes = np.linalg.solve(sxx, sxy)
    intercept = row[f"m_{y}"] - means @ slopes
    sse = max(syy - slopes @ sxy, 0.0)
    result["r_squared"] = (1.0 - sse / syy) if syy > 0 else None
    result["coef"] = [float(intercept)] + [float(b) for b in slopes]
    if dof > 0:
        s2 = sse / dof
        inv = np.linalg.inv(sxx)
        se_slopes = np.sqrt(np.clip(np.diag(inv) * s2, 0, None))
        se_const = np.sqrt(max(s2 * (1.0 / n + means @ inv @ means), 0.0))
        result["std_err"] = [float(se_const)] + [float(s) for s in se_slopes]
    return result


def inference_rows(fit: dict) -> list[dict]:
    """One row per term: coefficient, standard error, t, p and 95% interval."""
    rows = []
    q = t_quantile(0.975, fit["dof"]) if fit["dof"] > 0 else None
    for term, coef, se in zip(fit["terms"], fit["coef"], fit["std_err"]):
        t = coef / se if coef is not None and se not in (None, 0.0) else None
        rows.append({
            "term": term, "coef": coef, "std_err": se, "t_value": t,
            "p_value": t_two_sided_p(t, fit["dof"]) if t is not None else None,
            "ci_low": coef - q * se if q is not None and se is not None and coef is not None else None,
            "ci_high": coef + q * se if q is not None and se is not None and coef is not None else None,
            "r_squared": fit["r_squared"], "n": fit["n"],
        })
    return rows


def grouped_ols(df: DataFrame, y: str, xs: list[str], by: list[str], isolate_errors: bool = False) -> DataFrame:
    """OLS with inference per group: moments aggregate in Spark, then each
    group's small system is solved in a grouped function over one row.
    ``isolate_errors`` as in :func:`~tickframe.operators.grouped.grouped_apply`."""
    moments = df.dropna(subset=[y, *xs]).groupBy(*by).agg(*moment_aggregates(y, xs))
    schema_by = ", ".join(f"`{b}` {dict(df.dtypes)[b]}" for b in by)
    schema = (f"{schema_by}, term string, coef double, std_err double, t_value double, "
              "p_value double, ci_low double, ci_high double, r_squared double, n bigint")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for record in pdf.to_dict("records"):
            for r in inference_rows(solve_from_moments(record, y, xs)):
                out.append({**{b: record[b] for b in by}, **r})
        return pd.DataFrame(out, columns=[*by, "term", "coef", "std_err", "t_value", "p_value",
                                          "ci_low", "ci_high", "r_squared", "n"])

    return grouped_apply(moments, by, solve, schema, isolate_errors)


# ---------------------------------------------------------------------------
# Minimum-norm least squares for hold-out scoring
# ---------------------------------------------------------------------------

def min_norm_fit(sxx: np.ndarray, sxy: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm slopes from centred moments, on the standardised scale so
    that exactly collinear regressors are recognised as such."""
    scale = np.sqrt(np.clip(np.diag(sxx), 0, None))
    safe = np.where(scale > 0, scale, 1.0)
    corr = sxx / np.outer(safe, safe)
    beta_std = np.linalg.pinv(corr, rcond=rcond, hermitian=True) @ (sxy / safe)
    return np.where(scale > 0, beta_std / safe, 0.0)
