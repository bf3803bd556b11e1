"""The monthly features as they could be known at each month's end.

The feature table standardises, clips and fills with statistics of a ticker's whole
history. Here every month m uses the statistics of the history up to m, which is what
a feature table built at the end of m would hold in its last month. All months come
from one pass per ticker: running means and deviations for the standardised
indicators, one growing ordered list per horizon for the clipping bounds, and, for
each month, the factor regression on returns clipped by that month's bounds.

A ticker whose price did not move at all since it was listed has no standardised
indicators; it joins the ranking of a month only if it has moved by then.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators import indicators, panel, regression
from tickframe.operators.regression import BETA_WINDOW, FACTORS

STANDARDISED = ("atr", "macd")
KNOWN = tuple(f"known_{c}" for c in STANDARDISED)
DAILY_SCHEMA = f"{indicators.DAILY_INDICATORS_SCHEMA}, {', '.join(f'{c} double' for c in KNOWN)}"
RETURNS = [f"return_{k}m" for k in panel.HORIZONS]
FEATURES_SCHEMA = ", ".join(["date date", "ticker string",
                             *(f"{c} double" for c in (*panel.MONTHLY_INDICATORS, *RETURNS, *FACTORS))])


def running_zscore(values: pd.Series, level: pd.Series) -> pd.Series:
    """Each value standardised by the mean and sample deviation of the values up to it;
    NULL where the deviation is nothing but rounding noise next to the values or ``level``."""
    spread = values.expanding(2).std()
    noise = 1e-12 * np.maximum(level.cummax(), values.abs().cummax().ffill())
    return ((values - values.expanding(1).mean()) / spread).where(spread > noise)


def _known_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
    out = indicators.recursive_indicators(pdf, standardize=False)
    for raw, known in zip(STANDARDISED, KNOWN, strict=True):
        out[known] = running_zscore(out[raw], out["adj_close"].abs())
    return out[[field.split()[0] for field in DAILY_SCHEMA.split(", ")]]


def daily_indicators(prices: DataFrame) -> DataFrame:
    """The daily indicators with ATR and MACD unscaled, and both as standardised by
    what was known on each day (``known_atr``, ``known_macd``)."""
    staged = prices.select("date", "ticker", "adj_close", "high", "low", "close",
                           indicators.garman_klass().alias("garman_klass_vol"),
                           indicators.dollar_volume().alias("dollar_volume"))
    return staged.groupBy("ticker").applyInPandas(_known_indicators, DAILY_SCHEMA)


def _quantile(ordered: list[float], q: float) -> float:
    """Quantile of an ordered list, linear between neighbours."""
    place = q * (len(ordered) - 1)
    low = int(place)
    high = min(low + 1, len(ordered) - 1)
    return ordered[low] + (place - low) * (ordered[high] - ordered[low])


def _betas_known(returns: np.ndarray, factors: np.ndarray, joined: np.ndarray, last: bool) -> np.ndarray:
    """The previous month's factor slopes, or the mean of all slopes so far where there
    are none. ``joined`` marks months in the factor table; ``last`` tells if this month is."""
    y, x = returns[joined], factors[joined]
    n = len(y) - 1  # the newest month in the factor table has no successor to take its slopes
    if n < BETA_WINDOW:
        return np.full(len(FACTORS), np.nan)
    if last:
        slopes = regression.rolling_ols_slopes(y[n - BETA_WINDOW:n], x[n - BETA_WINDOW:n], BETA_WINDOW)[-1]
        if np.isfinite(slopes).all():
            return slopes
    history = regression.rolling_ols_slopes(y[:n], x[:n], BETA_WINDOW)
    fitted = history[np.isfinite(history).all(axis=1)]
    return fitted.mean(axis=0) if len(fitted) else np.full(len(FACTORS), np.nan)


def _known_features(pdf: pd.DataFrame) -> pd.DataFrame:
    """The features of one ticker's liquid months, each with what was known in it."""
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    raw = pdf[[f"raw_{k}m" for k in panel.HORIZONS]].to_numpy("float64")
    factors, joined = pdf[FACTORS].to_numpy("float64"), pdf["in_factor_table"].to_numpy(bool)
    complete = np.isfinite(raw).all(axis=1)
    seen: list[list[float]] = [[] for _ in panel.HORIZONS]
    returns, betas = np.full(raw.shape, np.nan), np.full(factors.shape, np.nan)
    for m in range(len(pdf)):
        bounds = []
        for ordered, value in zip(seen, raw[m], strict=True):
            if np.isfinite(value):
                insort(ordered, value)
            bounds.append([_quantile(ordered, q) if ordered else np.nan for q in (panel.WINSOR_CUTOFF, 1 - panel.WINSOR_CUTOFF)])
        if not complete[m]:
            continue
        low, high = np.array(bounds).T
        returns[m] = (1 + np.clip(raw[m], low, high)) ** (1 / np.array(panel.HORIZONS)) - 1
        rows = np.flatnonzero(complete[:m + 1])
        betas[m] = _betas_known(np.clip(raw[rows, 0], low[0], high[0]), factors[rows], joined[rows], bool(joined[m]))
    for raw_name, known in zip(STANDARDISED, KNOWN, strict=True):
        pdf[raw_name] = pdf[known]
    pdf[RETURNS], pdf[FACTORS] = returns, betas
    return pdf[[field.split()[0] for field in FEATURES_SCHEMA.split(", ")]].dropna()


def point_in_time_features(prices: DataFrame, factors: DataFrame, rank_below: int = panel.RANK_BELOW) -> DataFrame:
    """The monthly feature table free of look-ahead: nothing dated after a month changes
    its rows. One row per (date, ticker), from a price table and the monthly factor table.

    A group is one ticker's months; the factor table has one row per month and is broadcast.
    """
    monthly = panel.with_liquidity(panel.monthly_panel(daily_indicators(prices), KNOWN))
    known = monthly.dropna(subset=["liquidity", *KNOWN])
    raw = panel.raw_horizon_returns(panel.most_liquid(known, rank_below))
    calendar = F.broadcast(factors.select("date", *FACTORS, F.lit(True).alias("in_factor_table")))
    rows = raw.join(calendar, "date", "left").fillna(False, ["in_factor_table"])
    return rows.groupBy("ticker").applyInPandas(_known_features, FEATURES_SCHEMA)
