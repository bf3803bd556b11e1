"""The monthly feature pipeline against pandas evaluations of each stage,
and the laws of the stored-table jobs (idempotent append, full rebuild)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from helpers import assert_frames_match, tables
from tickframe.operators import indicators, panel, regression
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.session import run_folder
from tickframe.sources import store

KEY = ["date", "ticker"]
MONTH_END = ["adj_close", "rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high", "atr", "macd"]


def expected_monthly(daily: pd.DataFrame) -> pd.DataFrame:
    daily = daily.sort_values(["ticker", "date"])
    daily["month"] = (pd.to_datetime(daily["date"]) + pd.offsets.MonthEnd(0)).dt.date
    rows = []
    for (ticker, month), g in daily.groupby(["ticker", "month"]):
        row = {"date": month, "ticker": ticker}
        for c in MONTH_END:
            s = g[c].dropna()
            row[c] = s.iloc[-1] if len(s) else np.nan
        row["dollar_volume"] = g["dollar_volume"].mean()
        rows.append(row)
    out = pd.DataFrame(rows).dropna()
    return out[["date", "ticker", *MONTH_END, "dollar_volume"]]


def expected_liquid(monthly: pd.DataFrame) -> pd.DataFrame:
    m = monthly.copy()
    m["mi"] = pd.to_datetime(m["date"]).dt.year * 12 + pd.to_datetime(m["date"]).dt.month
    liq = []
    for _, r in m.iterrows():
        same = m[(m.ticker == r.ticker) & (m.mi > r.mi - 60) & (m.mi <= r.mi)]["dollar_volume"]
        liq.append(same.mean() if same.count() >= 12 else np.nan)
    m["liquidity"] = liq
    m = m.dropna(subset=["liquidity"])
    m["liquidity_rank"] = m.groupby("date")["liquidity"].rank(ascending=False, method="average")
    return m[m.liquidity_rank < 150][["date", "ticker", "liquidity", "liquidity_rank"]]


def expected_horizons(liquid_monthly: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in liquid_monthly.sort_values(["ticker", "date"]).groupby("ticker"):
        g = g.reset_index(drop=True).copy()
        for k in panel.HORIZONS:
            raw = g["adj_close"] / g["adj_close"].shift(k) - 1
            vals = raw.dropna().to_numpy()
            if len(vals):
                lo, hi = np.quantile(vals, 0.005), np.quantile(vals, 0.995)
                raw = raw.clip(lo, hi)
            g[f"return_{k}m"] = (1 + raw) ** (1 / k) - 1
        out.append(g)
    cols = ["date", "ticker", *panel.MONTHLY_INDICATORS, *[f"return_{k}m" for k in panel.HORIZONS]]
    return pd.concat(out)[cols].dropna()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_liquid_and_horizon_stages(spark, folder):
    daily = indicators.daily_indicators(pp.prices(spark, tables(folder)))
    monthly = panel.monthly_panel(daily)
    exp_monthly = expected_monthly(daily.toPandas())
    assert_frames_match(monthly.toPandas(), exp_monthly, KEY)
    liquid = panel.liquid_universe(monthly)
    exp_liquid = expected_liquid(exp_monthly)
    assert_frames_match(liquid.select("date", "ticker", "liquidity", "liquidity_rank").toPandas(),
                        exp_liquid, KEY)
    survivors = exp_monthly.merge(exp_liquid[KEY], on=KEY)
    assert_frames_match(panel.horizon_returns(liquid).toPandas(), expected_horizons(survivors), KEY)


def test_rolling_betas_recover_planted_slopes():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 5))
    beta = np.array([1.5, -0.3, 0.2, 0.8, -1.1])
    y = 0.01 + x @ beta
    slopes = regression.rolling_ols_slopes(y, x, window=24)
    assert np.isnan(slopes[:23]).all()
    assert np.allclose(slopes[23:], beta, atol=1e-10)
    y_gap = y.copy()
    y_gap[30] = np.nan  # a missing row is left out of the fits that contain it
    assert np.allclose(regression.rolling_ols_slopes(y_gap, x, window=24)[30:], beta, atol=1e-10)


def test_feature_table_shape(spark):
    feats = fp.features_query(spark, tables("sf0.01")).toPandas()
    assert list(feats.columns) == ["date", "ticker", *fp.FEATURE_COLUMNS]
    assert len(feats) > 0 and not feats.isna().any().any()
    assert not feats.duplicated(KEY).any()


def test_daily_append_is_idempotent_and_looks_back_one_day(spark):
    root = tables("sf0.001")
    raw = pp.read_bars(spark, root)
    all_prices = pp.prices(spark, root)
    last = all_prices.agg({"date": "max"}).first()[0]
    table = run_folder(spark, "prices-test")
    as_of = last + dt.timedelta(days=1)
    pp.run_daily_append(spark, raw, table, as_of)
    first = pp.read_price_table(spark, store.latest_version(spark, table)).toPandas()
    assert pp.run_daily_append(spark, raw, table, as_of) == 0
    second = pp.read_price_table(spark, store.latest_version(spark, table)).toPandas()
    assert_frames_match(second, first, KEY)
    assert_frames_match(first, all_prices.toPandas(), KEY)
    # a later run that skips a day never fetches it
    gap_table = run_folder(spark, "prices-gap")
    pp.run_daily_append(spark, raw, gap_table, last - dt.timedelta(days=5))
    pp.run_daily_append(spark, raw, gap_table, as_of)
    stored = pp.read_price_table(spark, store.latest_version(spark, gap_table)).toPandas()
    dates = pd.to_datetime(stored["date"]).dt.date
    assert not ((dates >= last - dt.timedelta(days=5)) & (dates < last)).any()


def test_nightly_refresh_replaces_the_feature_table(spark):
    root = tables("sf0.001")
    prices_path = run_folder(spark, "nightly-prices")
    features_path = run_folder(spark, "nightly-features")
    v1 = fp.nightly_refresh(spark, root, prices_path, features_path)
    v2 = fp.nightly_refresh(spark, root, prices_path, features_path)
    assert v1 != v2
    assert_frames_match(spark.read.parquet(v2).toPandas(), spark.read.parquet(v1).toPandas(), KEY)
    assert_frames_match(spark.read.parquet(v2).toPandas(), fp.features_query(spark, root).toPandas(),
                        KEY, rtol=1e-9)


def test_betas_and_assembly_match_pandas(spark):
    root = tables("sf0.01")
    prices = pp.prices(spark, root)
    factors = fp.factor_table(spark, root)
    stages = fp.feature_stages(prices, factors)
    horizon = stages.horizon.toPandas()
    f = factors.toPandas()
    joined = horizon[["date", "ticker", "return_1m"]].merge(f, on="date")
    rows = []
    for ticker, g in joined.sort_values(["ticker", "date"]).groupby("ticker"):
        if len(g) < 10:
            continue
        g = g.reset_index(drop=True)
        w = min(24, len(g))
        for end in range(len(g)):
            betas = [np.nan] * 5
            if end >= w - 1:
                win = g.iloc[end - w + 1:end + 1].dropna(subset=regression.FACTORS)
                if len(win) >= 7:
                    x = np.column_stack([np.ones(len(win)), win[regression.FACTORS].to_numpy()])
                    if np.linalg.matrix_rank(x) == 6:
                        betas = list(np.linalg.lstsq(x, win["return_1m"].to_numpy(), rcond=None)[0][1:])
            rows.append({"date": g.date[end], "ticker": ticker,
                         **{f"beta_{k}": b for k, b in zip(regression.FACTORS, betas)}})
    exp_betas = pd.DataFrame(rows)
    assert_frames_match(stages.betas.toPandas(), exp_betas, KEY, rtol=1e-7, atol=1e-10)
    lagged = exp_betas.sort_values(["ticker", "date"]).copy()
    for k in regression.FACTORS:
        lagged[k] = lagged.groupby("ticker")[f"beta_{k}"].shift(1)
    feats = horizon.merge(lagged[KEY + regression.FACTORS], on=KEY, how="left")
    for k in regression.FACTORS:
        feats[k] = feats[k].fillna(feats.groupby("ticker")[k].transform("mean"))
    expected = feats.dropna()[["date", "ticker", *fp.FEATURE_COLUMNS]]
    assert_frames_match(stages.features.toPandas(), expected, KEY, rtol=1e-7, atol=1e-10)
