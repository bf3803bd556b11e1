"""Daily indicators against a direct evaluation of their definitions.

The expected values here compute every exponential mean as an explicit weighted
sum over the whole history (quadratic, fine for a few thousand bars) and the
EMAs by their recursion from the seed, independently of the grouped pandas
pass the job uses.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from helpers import tables
from tickframe.operators import indicators
from tickframe.plans import prices as pp


def weighted_mean(values: np.ndarray, n: int) -> np.ndarray:
    """R_n[t] = sum b^i v[t-i] / sum b^i over available values; NULL before n values."""
    b = 1.0 - 1.0 / n
    out = np.full(len(values), np.nan)
    for t in range(len(values)):
        past = values[: t + 1][::-1]
        ok = ~np.isnan(past)
        if ok.sum() < n:
            continue
        w = b ** np.arange(len(past))
        out[t] = (w[ok] * past[ok]).sum() / w[ok].sum()
    return out


def seeded_ema(values: np.ndarray, n: int) -> np.ndarray:
    out = np.full(len(values), np.nan)
    if len(values) < n:
        return out
    e = values[:n].mean()
    out[n - 1] = e
    for t in range(n, len(values)):
        e += 2.0 / (n + 1) * (values[t] - e)
        out[t] = e
    return out


def zscore(v: np.ndarray) -> np.ndarray:
    ok = ~np.isnan(v)
    if ok.sum() < 2:
        return np.full(len(v), np.nan)
    sd = v[ok].std(ddof=1)
    return (v - v[ok].mean()) / sd if sd > 0 else np.full(len(v), np.nan)


def expected_indicators(bars: pd.DataFrame) -> pd.DataFrame:
    out = []
    for ticker, g in bars.groupby("ticker"):
        g = g.sort_values("date").reset_index(drop=True)
        x = g["adj_close"].to_numpy(float)
        d = np.concatenate([[np.nan], np.diff(x)])
        gain = weighted_mean(np.where(np.isnan(d), np.nan, np.maximum(d, 0)), 20)
        loss = weighted_mean(np.where(np.isnan(d), np.nan, np.maximum(-d, 0)), 20)
        with np.errstate(invalid="ignore", divide="ignore"):
            rsi = np.where(gain + loss > 0, 100 * gain / (gain + loss), np.nan)
        level = np.log1p(x)
        mid = np.full(len(x), np.nan)
        sd = np.full(len(x), np.nan)
        for t in range(19, len(x)):
            mid[t] = level[t - 19:t + 1].mean()
            sd[t] = level[t - 19:t + 1].std(ddof=0)
        prev = np.concatenate([[np.nan], g["close"].to_numpy(float)[:-1]])
        hi, lo = g["high"].to_numpy(float), g["low"].to_numpy(float)
        tr = np.max(np.vstack([hi - lo, np.abs(hi - prev), np.abs(lo - prev)]), axis=0)
        tr[0] = np.nan
        atr = zscore(weighted_mean(tr, 14))
        macd = zscore(seeded_ema(x, 12) - seeded_ema(x, 26))
        op = g["open"].to_numpy(float)
        with np.errstate(invalid="ignore", divide="ignore"):
            gk = np.log(hi / lo) ** 2 / 2 - (2 * math.log(2) - 1) * np.log(x / op) ** 2
        vol = g["volume"].to_numpy(float)
        out.append(pd.DataFrame({
            "date": g["date"], "ticker": ticker, "adj_close": x, "rsi": rsi,
            "garman_klass_vol": gk, "bb_low": mid - 2 * sd, "bb_mid": mid, "bb_high": mid + 2 * sd,
            "atr": atr, "macd": macd, "dollar_volume": x * vol / 1e6}))
    return pd.concat(out, ignore_index=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_indicators_match_definitions(spark, folder):
    prices = pp.prices(spark, tables(folder))
    actual = indicators.daily_indicators(prices).toPandas().sort_values(["ticker", "date"])
    expected = expected_indicators(prices.toPandas()).sort_values(["ticker", "date"])
    assert len(actual) == len(expected)
    for c in ["rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high", "atr", "macd", "dollar_volume"]:
        a = actual[c].to_numpy(float)
        e = expected[c].to_numpy(float)
        assert np.array_equal(np.isnan(a), np.isnan(e)), c
        assert np.allclose(a, e, rtol=1e-8, atol=1e-10, equal_nan=True), c


def test_warm_up_rows(spark):
    """RSI starts on row 21, bands on row 20, MACD on row 26, ATR on row 15."""
    prices = pp.prices(spark, tables("sf0.001"))
    ind = indicators.daily_indicators(prices).toPandas().sort_values(["ticker", "date"])
    for _, g in ind.groupby("ticker"):
        g = g.reset_index(drop=True)
        assert g["rsi"].first_valid_index() == 20
        assert g["bb_mid"].first_valid_index() == 19
        assert g["macd"].first_valid_index() == 25
        assert g["atr"].first_valid_index() == 14


def test_one_ticker_ignores_the_others(spark):
    prices = pp.prices(spark, tables("sf0.001"))
    ticker = prices.select("ticker").first()[0]
    alone = indicators.daily_indicators(prices.where(prices.ticker == ticker)).toPandas()
    together = indicators.daily_indicators(prices).toPandas()
    together = together[together.ticker == ticker]
    a = alone.sort_values("date").reset_index(drop=True)
    t = together.sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, t)
