"""Portfolio construction for the monthly reselected strategy.

Selections are small by construction (one cluster of a month's liquid
universe), so per rebalance date the lookback return matrix, its moments
and the optimisation live in one grouped function: the group holds at most
a few hundred sessions times the selected tickers.  The daily panel itself
is only ever joined and aggregated in Spark.

Max-Sharpe problem (w long-only, lo <= w <= cap, sum(w) = 1):
    maximise (mu.w - rf) / sqrt(w'Sw)
solved in its convex form: minimise y'Sy subject to (mu - rf).y = 1 and
lo*sum(y) <= y <= cap*sum(y), then w = y / sum(y); a small primal-dual
interior-point method solves that quadratic programme.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.grouped import grouped_apply

FREQUENCY = 252
LOOKBACK_MONTHS = 12
WEIGHT_CAP = 0.25
RISK_FREE = 0.02
MIN_WEIGHT_TOLERANCE = 1e-4
WEIGHT_DIGITS = 5


# ---------------------------------------------------------------------------
# Lookback returns (Spark)
# ---------------------------------------------------------------------------

def lookback_returns(selection: DataFrame, prices: DataFrame, sessions: DataFrame,
                     months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Daily simple returns of each selected ticker over its rebalance date's
    lookback [R - months, R - 1 day], on the shared session calendar, with
    prices carried forward (never backward) over missing sessions.

    The calendar grid is built by exploding each selection row's window and
    equi-joining the session list (calendar-bounded, broadcast), so no range
    or cross join is needed.
    """
    window_days = F.sequence(F.add_months("rebalance_date", -months), F.date_sub("rebalance_date", 1))
    grid = (selection.select("rebalance_date", "ticker", F.explode(window_days).alias("date"))
            .join(F.broadcast(sessions.select("date")), "date"))
    held = selection.select("ticker").distinct()
    px = prices.select("date", "ticker", "adj_close").join(held, "ticker", "left_semi")
    priced = grid.join(px, ["date", "ticker"], "left")
    w = Window.partitionBy("rebalance_date", "ticker").orderBy("date")
    carried = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = priced.select("rebalance_date", "ticker", "date", carried.alias("price"))
    return staged.select("rebalance_date", "ticker", "date",
                         (F.try_divide(F.col("price"), F.lag("price").over(w)) - 1).alias("r"))


def expected_returns(lookback: DataFrame, frequency: int = FREQUENCY) -> DataFrame:
    """Annualised compound mean daily return per (rebalance_date, ticker)."""
    n = F.count("r")
    growth = F.product(1 + F.col("r"))
    return (lookback.groupBy("rebalance_date", "ticker")
            .agg(n.alias("n_returns"), growth.alias("growth"))
            .select("rebalance_date", "ticker", "n_returns",
                    F.when(F.col("n_returns") > 0,
                           F.pow("growth", F.lit(float(frequency)) / F.col("n_returns")) - 1)
                    .alias("expected_return")))


# ---------------------------------------------------------------------------
# Moments of one rebalance date (pandas, inside a task)
# ---------------------------------------------------------------------------

def return_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sessions down, tickers across (sorted), from long lookback rows."""
    return pdf.pivot_table(index="date", columns="ticker", values="r", aggfunc="first",
                           dropna=False).sort_index(axis=1).reindex(
        columns=sorted(pdf["ticker"].unique()))


def annualised_mean(mat: pd.DataFrame, frequency: int = FREQUENCY) -> pd.Series:
    """Annualised compound mean of each column's non-null returns."""
    n = mat.notna().sum()
    growth = (1 + mat).prod(skipna=True)
    mu = growth ** (frequency / n.where(n > 0)) - 1
    return mu.where(n > 0)


def annualised_covariance(mat: pd.DataFrame, frequency: int = FREQUENCY):
    """Pairwise-complete sample covariance times frequency, and pair counts."""
    mask = mat.notna().astype("float64")
    pairs = mask.T @ mask
    cov = mat.cov(min_periods=2) * frequency
    return cov, pairs


def _covariance_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    mat = return_matrix(pdf)
    cov, pairs = annualised_covariance(mat)
    tickers = list(mat.columns)
    a = np.repeat(tickers, len(tickers))
    b = np.tile(tickers, len(tickers))
    return pd.DataFrame({
        "rebalance_date": pdf["rebalance_date"].iloc[0],
        "ticker_a": a, "ticker_b": b,
        "n_pairs": pairs.to_numpy().reshape(-1).astype("int64"),
        "covariance": cov.reindex(index=tickers, columns=tickers).to_numpy().reshape(-1),
    })


COVARIANCE_SCHEMA = ("rebalance_date date, ticker_a string, ticker_b string, "
                     "n_pairs bigint, covariance double")


def annualized_covariance(lookback: DataFrame) -> DataFrame:
    """Annualised pairwise covariance per rebalance date, all ordered pairs."""
    return lookback.groupBy("rebalance_date").applyInPandas(_covariance_rows, COVARIANCE_SCHEMA)


# ---------------------------------------------------------------------------
# Quadratic programme and the max-Sharpe solve
# ---------------------------------------------------------------------------

def _max_step(v: np.ndarray, dv: np.ndarray) -> float:
    neg = dv < 0
    return float(min(1.0, np.min(-v[neg] / dv[neg]))) if neg.any() else 1.0


def solve_qp(q: np.ndarray, c: np.ndarray, e: np.ndarray, b: np.ndarray,
             a: np.ndarray, d: np.ndarray, x0: np.ndarray,
             tol: float = 1e-11, max_iter: int = 200) -> tuple[np.ndarray, bool]:
    """Minimise x'Qx/2 + c'x subject to Ex = b and Ax >= d (Mehrotra
    predictor-corrector).  Returns (x, converged)."""
    m = a.shape[0]
    x = x0.astype("float64").copy()
    s = np.maximum(a @ x - d, 1.0)
    z = np.ones(m)
    y = np.zeros(e.shape[0])
    scale = 1.0 + max(np.abs(q).max(), np.abs(a).max(), np.abs(e).max())
    for _ in range(max_iter):
        r_d = q @ x + c - e.T @ y - a.T @ z
        r_p = e @ x - b
        r_i = a @ x - s - d
        mu = s @ z / m
        if (max(np.abs(r_d).max(), np.abs(r_p).max(), np.abs(r_i).max()) < tol * scale
                and mu < tol):
            return x, True

        def newton(r_c):
            wdiag = z / s
            h = q + a.T @ (wdiag[:, None] * a)
            rhs = -r_d - a.T @ ((r_c + z * r_i) / s)
            n, p = len(x), e.shape[0]
            k = np.zeros((n + p, n + p))
            k[:n, :n] = h
            k[:n, n:] = -e.T
            k[n:, :n] = e
            sol = np.linalg.lstsq(k, np.concatenate([rhs, -r_p]), rcond=None)[0]
            dx, dy = sol[:n], sol[n:]
            ds = a @ dx + r_i
            dz = (-r_c - z * ds) / s
            return dx, dy, ds, dz

        dx, dy, ds, dz = newton(s * z)
        alpha_aff = min(_max_step(s, ds), _max_step(z, dz))
        mu_aff = (s + alpha_aff * ds) @ (z + alpha_aff * dz) / m
        sigma = (mu_aff / mu) ** 3 if mu > 0 else 0.0
        dx, dy, ds, dz = newton(s * z + ds * dz - sigma * mu)
        alpha = min(1.0, 0.99 * min(_max_step(s, ds), _max_step(z, dz)))
        x, y, s, z = x + alpha * dx, y + alpha * dy, s + alpha * ds, z + alpha * dz
    # Not converged to the strict tolerance: accept an iterate that is
    # feasible and nearly complementary (degenerate vertices stall there).
    r_p = e @ x - b
    slack = a @ x - d
    loose = 1e-7 * scale
    ok = (np.abs(r_p).max() < loose and slack.min() > -loose and s @ z / m < 1e-7)
    return x, bool(ok)


def best_return_portfolio(excess: np.ndarray, lo: float, cap: float) -> np.ndarray:
    """The feasible weights with the largest excess return (greedy LP)."""
    n = len(excess)
    w = np.full(n, lo)
    room = 1.0 - lo * n
    for i in np.argsort(-excess, kind="stable"):
        add = min(cap - lo, room)
        w[i] += add
        room -= add
        if room <= 0:
            break
    return w


def sharpe_ratio(w: np.ndarray, mu: np.ndarray, cov: np.ndarray, risk_free: float) -> float:
    """(mu.w - risk_free) / sqrt(w'Sw)."""
    var = float(w @ cov @ w)
    return (float(mu @ w) - risk_free) / np.sqrt(var) if var > 0 else float("inf")


def exchange_weights(w: np.ndarray, excess: np.ndarray, cov: np.ndarray, lo: float, cap: float) -> np.ndarray:
    """Raise the Sharpe ratio of feasible weights to its maximum by shifting weight
    between two assets at a time: from the one whose share helps least to the one
    whose share helps most, as far as it pays, until no shift pays."""
    w = w.copy()
    while True:
        ret, risk = float(excess @ w), cov @ w
        var = float(w @ risk)
        if var <= 0:
            return w
        gain = excess / ret - risk / var  # of the logarithm of the ratio
        up = int(np.argmax(np.where(w < cap, gain, -np.inf)))
        down = int(np.argmin(np.where(w > lo, gain, np.inf)))
        room = min(cap - w[up], w[down] - lo)
        if gain[up] <= gain[down]:
            return w
        more, slope = excess[up] - excess[down], risk[up] - risk[down]
        curve = cov[up, up] + cov[down, down] - 2 * cov[up, down]
        bend = ret * curve - more * slope
        step = min(room, (more * var - ret * slope) / bend) if bend > 0 else room
        new = w.copy()
        new[up], new[down] = (cap if step == cap - w[up] else w[up] + step), (lo if step == w[down] - lo else w[down] - step)
        if sharpe_ratio(new, excess, cov, 0.0) <= sharpe_ratio(w, excess, cov, 0.0) * (1 + 1e-14):
            return w
        w = new


def max_sharpe(mu: np.ndarray, cov: np.ndarray, lo: float, cap: float = WEIGHT_CAP,
               risk_free: float = RISK_FREE) -> tuple[np.ndarray | None, str | None]:
    """Long-only max-Sharpe weights, or (None, reason) when impossible."""
    n = len(mu)
    tol = 1e-12
    if n * cap < 1 - tol or n * lo > 1 + tol:
        return None, "bounds_infeasible"
    if not (np.isfinite(mu).all() and np.isfinite(cov).all()):
        return None, "missing_inputs"
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    psd = (vecs * np.clip(vals, 0, None)) @ vecs.T
    excess = mu - risk_free
    best = best_return_portfolio(excess, lo, cap)
    if excess @ best <= 0:
        return None, "no_portfolio_beats_risk_free"
    if n * cap <= 1 + tol or n * lo >= 1 - tol:
        # The bounds leave a single feasible portfolio.
        return best, None
    # The argmin is unchanged by positive scaling of the objective and of the
    # return constraint; scaling both to unit size keeps the Newton systems
    # well conditioned.
    q_scale = float(np.abs(psd).max()) or 1.0
    a_scale = float(np.abs(excess).max())
    ones = np.ones(n)
    # y_i - lo*sum(y) >= 0 and cap*sum(y) - y_i >= 0
    ineq = np.vstack([np.eye(n) - lo * np.outer(ones, ones), cap * np.outer(ones, ones) - np.eye(n)])
    a = excess / a_scale
    start = best / (a @ best)
    try:
        with np.errstate(all="ignore"):
            y, ok = solve_qp(2 * psd / q_scale, np.zeros(n), a[None, :], np.array([1.0]), ineq,
                             np.zeros(2 * n), start)
    except np.linalg.LinAlgError:
        y, ok = start, False
    if ok and np.isfinite(y).all() and y.sum() > 0:
        w = np.clip(y / y.sum(), lo, cap)
        w = w / w.sum()
        # The optimum can be no worse than any feasible portfolio we know.
        known = max(sharpe_ratio(x, mu, psd, risk_free) for x in (best, np.full(n, 1.0 / n)))
        if sharpe_ratio(w, mu, psd, risk_free) >= known - 1e-9:
            return w, None
    return exchange_weights(best, excess, psd, lo, cap), None  # slower, but never stalls


def _weight_rows(pdf: pd.DataFrame, cap: float, risk_free: float, frequency: int) -> pd.DataFrame:
    mat = return_matrix(pdf)
    tickers = list(mat.columns)
    n = len(tickers)
    mu = annualised_mean(mat, frequency).reindex(tickers).to_numpy(dtype="float64")
    cov, _ = annualised_covariance(mat, frequency)
    cov = cov.reindex(index=tickers, columns=tickers).to_numpy(dtype="float64")
    lo = round(1.0 / (2 * n), 4)
    if n < 4:
        weights, reason = None, "fewer_than_4_assets"
    else:
        weights, reason = max_sharpe(mu, cov, lo, cap, risk_free)
    if weights is None:
        weights, method = np.full(n, 1.0 / n), "equal_weight"
    else:
        method = "max_sharpe"
    return pd.DataFrame({"rebalance_date": pdf["rebalance_date"].iloc[0], "ticker": tickers,
                         "raw_weight": weights, "method": method, "reason": reason})


WEIGHT_RUN_SCHEMA = ("rebalance_date date, ticker string, raw_weight double, "
                     "method string, reason string")


def optimise_weights(lookback: DataFrame, cap: float = WEIGHT_CAP, risk_free: float = RISK_FREE,
                     frequency: int = FREQUENCY, isolate_errors: bool = False) -> DataFrame:
    """Per rebalance date: raw weights, method and the reason for a fallback.
    ``isolate_errors`` as in :func:`~tickframe.operators.grouped.grouped_apply`."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return _weight_rows(pdf, cap, risk_free, frequency)
    return grouped_apply(lookback, ["rebalance_date"], solve, WEIGHT_RUN_SCHEMA, isolate_errors)


def clean_weights(raw: DataFrame) -> DataFrame:
    """Optimised weights: tiny ones to 0, others rounded half-even to 5
    places, no rescaling; equal weights stay unrounded."""
    w = F.col("raw_weight")
    cleaned = F.when(F.abs(w) < MIN_WEIGHT_TOLERANCE, F.lit(0.0)).otherwise(F.bround(w, WEIGHT_DIGITS))
    return raw.select("rebalance_date", "ticker",
                      F.when(F.col("method") == "max_sharpe", cleaned).otherwise(w).alias("weight"),
                      "method")


def portfolio_daily_return(weights: DataFrame, log_returns: DataFrame) -> DataFrame:
    """Sum of weight x log return per session; weights of rebalance date R
    apply to the sessions of R's calendar month.  Missing returns add
    nothing and weights are not rescaled.  The weights table is bounded by
    (months x selected names), so it is broadcast."""
    held = log_returns.where(F.col("log_return").isNotNull()).withColumn(
        "rebalance_date", F.trunc("date", "month"))
    joined = held.join(F.broadcast(weights.select("rebalance_date", "ticker", "weight")),
                       ["rebalance_date", "ticker"])
    return (joined.groupBy("date")
            .agg(F.sum(F.col("weight") * F.col("log_return")).alias("strategy_return")))


def cumulative_return(series: DataFrame, value: str, out: str) -> DataFrame:
    """Running product of (1 + r) - 1 in date order; a NULL row stays NULL
    while the product carries on past it.  The series is one row per
    session, so the single ordered window is calendar-bounded."""
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = F.product(1 + F.col(value)).over(w) - 1
    return series.withColumn(out, F.when(F.col(value).isNotNull(), running))
