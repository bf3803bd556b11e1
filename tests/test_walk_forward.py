"""Features, back-test and forecasts without look-ahead, against rebuilds of the past
and direct evaluations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, tables
from tickframe.operators.point_in_time import point_in_time_features
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import walk_forward as wf

KEY = ["date", "ticker"]


@pytest.fixture(scope="module")
def known(spark):
    """Price table, factor table and point-in-time features of the small tables."""
    prices, factors = pp.prices_once(spark, tables("sf0.001")), fp.factor_table(spark, tables("sf0.001"))
    return prices, factors, point_in_time_features(prices, factors).cache()


@pytest.mark.parametrize("month", [dt.date(2020, 9, 30), dt.date(2022, 11, 30), dt.date(2024, 5, 31)])
def test_each_month_equals_a_rebuild_from_its_past(known, month):
    prices, factors, features = known
    past = fp.build_features(prices.where(F.col("date") <= month), factors.where(F.col("date") <= month))
    expected = past.where(F.col("date") == month).toPandas()
    assert len(expected)
    assert_frames_match(features.where(F.col("date") == month).toPandas(), expected, KEY, rtol=1e-6, atol=1e-9)


def test_odd_tables_and_empty_tables(spark):
    root, month = tables("odd"), dt.date(2023, 6, 30)
    prices, factors = pp.prices_once(spark, root), fp.factor_table(spark, root)
    past = fp.build_features(prices.where(F.col("date") <= month), factors.where(F.col("date") <= month))
    got = point_in_time_features(prices, factors).where(F.col("date") == month)
    assert_frames_match(got.toPandas(), past.where(F.col("date") == month).toPandas(), KEY, rtol=1e-6, atol=1e-9)
    assert point_in_time_features(prices.limit(0), factors).count() == 0


def observed_rows(known) -> pd.DataFrame:
    prices, _, features = known
    closes = prices.toPandas().sort_values("date")
    closes["month"] = pd.to_datetime(closes["date"]).dt.to_period("M")
    last = closes.groupby(["ticker", "month"])["adj_close"].last()
    rows = features.toPandas()
    months = pd.to_datetime(rows["date"]).dt.to_period("M")
    rows["next_return"] = [last.get((t, m + 1), np.nan) / last[t, m] - 1 for t, m in zip(rows["ticker"], months, strict=True)]
    return rows


def test_information_coefficients(known):
    rows, expected = observed_rows(known).dropna(), []
    for date, group in rows.groupby("date"):
        for name in fp.FEATURE_COLUMNS:
            a, b = group[name].rank(), group["next_return"].rank()
            ic = np.corrcoef(a, b)[0, 1] if len(group) > 1 and a.nunique() > 1 and b.nunique() > 1 else np.nan
            expected.append((date, name, len(group), ic))
    got = wf.information_coefficients(wf.with_next_return(known[2], known[0]), fp.FEATURE_COLUMNS).toPandas()
    assert_frames_match(got, pd.DataFrame(expected, columns=["date", "feature", "n", "ic"]), ["date", "feature"])


def test_forecasts_equal_a_fit_on_all_earlier_rows(known):
    rows, expected = observed_rows(known), []
    for date, group in rows.groupby("date"):
        past = rows[(rows["date"] < date)].dropna()
        forecast = np.full(len(group), np.nan)
        if len(past) >= 18:
            design = np.column_stack([np.ones(len(past)), past[fp.FEATURE_COLUMNS]])
            coef = np.linalg.lstsq(design, past["next_return"], rcond=1e-12)[0]
            forecast = np.column_stack([np.ones(len(group)), group[fp.FEATURE_COLUMNS]]) @ coef
        expected.append(group[[*KEY]].assign(n_train=len(past), forecast=forecast, next_return=group["next_return"]))
    got = wf.next_month_forecast(wf.with_next_return(known[2], known[0]), fp.FEATURE_COLUMNS).toPandas()
    assert_frames_match(got, pd.concat(expected), KEY, rtol=1e-5, atol=1e-7)


def test_performance_of_a_short_series(spark):
    rows = [("a", dt.date(2020, 12, 30), 0.1), ("a", dt.date(2020, 12, 31), -0.5), ("a", dt.date(2021, 1, 4), -0.2), ("b", dt.date(2021, 1, 4), -0.1)]
    got = {(r.series, r.period): r for r in wf.performance(spark.createDataFrame(rows, "series string, date date, r double")).collect()}
    assert set(got) == {("a", "2020"), ("a", "2021"), ("a", "all"), ("b", "2021"), ("b", "all")}
    whole = got["a", "all"]
    assert whole.days == 3 and whole.total_return == pytest.approx(1.1 * 0.5 * 0.8 - 1) and whole.max_drawdown == pytest.approx(1 - 0.4)
    assert whole.volatility == pytest.approx(np.std([0.1, -0.5, -0.2], ddof=1) * 252**0.5)
    assert whole.annual_return == pytest.approx(0.44**84 - 1) and whole.sharpe == pytest.approx((whole.annual_return - 0.02) / whole.volatility)
    assert got["a", "2021"].max_drawdown == pytest.approx(0.2) and got["b", "all"].volatility is None and got["b", "all"].sharpe is None


def test_trades_follow_the_drift_of_last_months_holdings(spark):
    def day(month: int, of: int = 1) -> dt.date:
        return dt.date(2021, month, of)

    weights = spark.createDataFrame([(day(1), "A", 0.5), (day(1), "B", 0.5), (day(1), "Z", 0.0), (day(2), "A", 1.0), (day(4), "B", 1.0)],
                                    "rebalance_date date, ticker string, weight double")
    prices = spark.createDataFrame([(dt.date(2020, 12, 31), "A", 10.0), (day(1, 15), "A", 99.0), (day(1, 29), "A", 30.0), (day(1, 29), "B", 5.0)],
                                   "date date, ticker string, adj_close double")
    got = {tuple(r) for r in wf.rebalance_trades(weights, prices).collect()}
    assert got == {(day(1), "A", 0.0, 0.5, 0.5), (day(1), "B", 0.0, 0.5, 0.5), (day(2), "A", 0.75, 1.0, 0.25), (day(2), "B", 0.25, 0.0, -0.25),
                   (day(3), "A", 1.0, 0.0, -1.0), (day(4), "B", 0.0, 1.0, 1.0)}


def test_backtest_and_its_summaries(spark):
    root = tables("sf0.001")
    returns = wf.walk_forward_backtest_query(spark, root).cache()
    frame = returns.toPandas()
    assert frame["walk_forward_return"].notna().sum() > 100 and not frame["date"].duplicated().any()
    from tickframe.plans.strategy import cluster_strategy_returns_query
    assert_frames_match(frame[["date", "strategy_return"]].dropna(), cluster_strategy_returns_query(spark, root).toPandas(), ["date"])
    factors, rate = fp.factor_table(spark, root).toPandas(), 0.001
    flat = spark.createDataFrame([(d, rate) for d in factors["date"]], "date date, rf double")
    got = wf.factor_attribution(returns, fp.factor_table(spark, root), flat).where("series = 'walk_forward'").toPandas().set_index("term")
    month = pd.to_datetime(frame["date"]) + pd.offsets.MonthEnd(0)
    total = ((1 + frame["walk_forward_return"]).groupby(month).prod(min_count=1) - 1 - rate).rename("y")
    rows = factors.assign(date=pd.to_datetime(factors["date"])).set_index("date").join(total, how="inner").dropna()
    design = np.column_stack([np.ones(len(rows)), rows[["mkt_rf", "smb", "hml", "rmw", "cma"]]])
    coef = np.linalg.lstsq(design, rows["y"], rcond=None)[0]
    assert got.loc[["alpha", "mkt_rf", "smb", "hml", "rmw", "cma"], "coef"].to_numpy() == pytest.approx(coef, rel=1e-6)
    assert set(got["n"]) == {len(rows)}
