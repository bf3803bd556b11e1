"""Per-bar technical indicators.

Row-local indicators (Garman-Klass volatility, dollar volume) are column
expressions.  The recursive ones (RSI and ATR smoothing, the MACD EMAs) have
no built-in window form, so they run in one grouped pass per ticker: rows
are shuffled by ticker once, each group is one ticker's history (bounded by
the number of sessions, one row per day), and pandas' vectorised
exponential means do the recursion.  The Bollinger bands share that pass so
the panel is sorted only once.

Definitions (x = adjusted close):

* ``R_n`` is the weight-normalised exponential mean
  ``sum(b^i v[t-i]) / sum(b^i)`` over available values with ``b = 1 - 1/n``,
  NULL before n values.
* RSI = ``100 R_20(gain) / (R_20(gain) + R_20(loss))``; first on row 21.
* Bollinger: mean and mean -/+ 2 population std of ``ln(1 + x)`` over 20 rows.
* ATR: ``R_14`` of the true range, z-scored over the ticker's whole history.
* MACD: ``EMA12 - EMA26``, each EMA seeded on row n with the mean of the first
  n values, then z-scored over the ticker's whole history.

The whole-history z-scores look ahead by design: they standardise each
ticker's level so that the monthly clustering compares tickers, exactly as
the research defines the features.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RSI_LENGTH = 20
BB_LENGTH = 20
BB_WIDTH = 2.0
ATR_LENGTH = 14
MACD_FAST = 12
MACD_SLOW = 26

INDICATOR_COLUMNS = ["rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high",
                     "atr", "macd", "dollar_volume"]

DAILY_INDICATORS_SCHEMA = (
    "date date, ticker string, adj_close double, rsi double, garman_klass_vol double, "
    "bb_low double, bb_mid double, bb_high double, atr double, macd double, "
    "dollar_volume double"
)


def garman_klass(high="high", low="low", close="adj_close", open_="open") -> F.Column:
    """Garman-Klass variance estimate (it can be negative), NULL where a price
    is zero.  The close is the adjusted close while open is unadjusted, as the
    feature is defined."""
    hl = F.log(F.try_divide(F.col(high), F.col(low)))
    co = F.log(F.try_divide(F.col(close), F.col(open_)))
    return hl * hl / 2 - (2 * math.log(2) - 1) * co * co


def dollar_volume(price="adj_close", volume="volume") -> F.Column:
    """Traded value in millions."""
    return F.col(price) * F.col(volume) / 1e6


# ---------------------------------------------------------------------------
# Vectorised series helpers (run inside tasks, one ticker at a time)
# ---------------------------------------------------------------------------

def normalized_ewm(values: pd.Series, n: int) -> pd.Series:
    """R_n: weight-normalised exponential mean, NULL before n values."""
    return values.ewm(alpha=1.0 / n, adjust=True, ignore_na=False, min_periods=n).mean()


def seeded_ema(values: pd.Series, n: int) -> pd.Series:
    """EMA seeded on row n with the simple mean of the first n values."""
    out = pd.Series(np.nan, index=values.index)
    if len(values) < n:
        return out
    tail = values.iloc[n - 1:].copy()
    tail.iloc[0] = values.iloc[:n].mean()
    out.iloc[n - 1:] = tail.ewm(alpha=2.0 / (n + 1), adjust=False, ignore_na=False).mean().to_numpy()
    return out


def rsi_series(x: pd.Series, n: int = RSI_LENGTH) -> pd.Series:
    """RSI of one ordered series from the normalised exponential means of gains and losses."""
    d = x.diff()
    gain = normalized_ewm(d.clip(lower=0), n)
    loss = normalized_ewm((-d).clip(lower=0), n)
    total = gain + loss
    return (100.0 * gain / total).where(total != 0)


def true_range(high: pd.Series, low: pd.Series, close: pd.Series) -> pd.Series:
    """Largest of high - low and the distances of high and low from the previous close; NULL on the first bar."""
    prev = close.shift(1)
    parts = pd.concat([high - low, (high - prev).abs(), (low - prev).abs()], axis=1)
    return parts.max(axis=1, skipna=False)


def zscore(values: pd.Series, level: float = 0.0) -> pd.Series:
    """(v - mean) / sample std over the non-null values; NULL when undefined.

    A std that is only rounding noise, next to the values or to the ``level`` of
    the prices they were computed from, counts as zero."""
    std = values.std(ddof=1)
    if not np.isfinite(std) or std <= 1e-12 * max(level, values.abs().max()):
        return pd.Series(np.nan, index=values.index)
    return (values - values.mean()) / std


def _bands(x: pd.Series, n: int = BB_LENGTH):
    level = np.log1p(x)
    roll = level.rolling(n, min_periods=n)
    mid = roll.mean()
    std = roll.std(ddof=0)
    return mid - BB_WIDTH * std, mid, mid + BB_WIDTH * std


def recursive_indicators(pdf: pd.DataFrame, standardize: bool = True) -> pd.DataFrame:
    """All series indicators of one ticker's bars (any row order)."""
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    x = pdf["adj_close"].astype("float64")
    pdf["rsi"] = rsi_series(x)
    pdf["bb_low"], pdf["bb_mid"], pdf["bb_high"] = _bands(x)
    if "close" in pdf:
        atr = normalized_ewm(true_range(pdf["high"].astype("float64"), pdf["low"].astype("float64"),
                                        pdf["close"].astype("float64")), ATR_LENGTH)
        macd = seeded_ema(x, MACD_FAST) - seeded_ema(x, MACD_SLOW)
        level = float(x.abs().max())
        pdf["atr"] = zscore(atr, level) if standardize else atr
        pdf["macd"] = zscore(macd, level) if standardize else macd
    return pdf


def _indicators_udf(pdf: pd.DataFrame) -> pd.DataFrame:
    out = recursive_indicators(pdf)
    return out[["date", "ticker", "adj_close", "rsi", "garman_klass_vol", "bb_low",
                "bb_mid", "bb_high", "atr", "macd", "dollar_volume"]]


def daily_indicators(prices: DataFrame) -> DataFrame:
    """Per bar indicators of the price table (one row per P row)."""
    staged = prices.select(
        "date", "ticker", "adj_close", "high", "low", "close",
        garman_klass().alias("garman_klass_vol"),
        dollar_volume().alias("dollar_volume"),
    )
    return staged.groupBy("ticker").applyInPandas(_indicators_udf, DAILY_INDICATORS_SCHEMA)
