"""The clustered max-Sharpe strategy: solver optimality against sampled
feasible portfolios, k-means invariants, and the lookback moments and
daily returns against pandas evaluations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, tables
from tickframe.operators import clustering, portfolio
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import strategy as sp
from tickframe.session import cut


def feasible_samples(n: int, lo: float, cap: float, count: int, rng) -> np.ndarray:
    w = rng.dirichlet(np.full(n, 0.7), size=count * 20)
    w = w[(w >= lo).all(axis=1) & (w <= cap).all(axis=1)]
    return w[:count]


@pytest.mark.parametrize("seed", range(6))
def test_max_sharpe_beats_every_sampled_portfolio(seed):
    rng = np.random.default_rng(seed)
    n = 5 + seed % 3
    a = rng.normal(size=(n, n))
    cov = a @ a.T / n * 0.05 + np.eye(n) * 0.01
    mu = rng.normal(0.15, 0.2, size=n)
    lo = round(1 / (2 * n), 4)
    w, reason = portfolio.max_sharpe(mu, cov, lo, 0.25, 0.02)
    if w is None:
        assert reason == "no_portfolio_beats_risk_free"
        return
    assert abs(w.sum() - 1) < 1e-9 and (w >= lo - 1e-9).all() and (w <= 0.25 + 1e-9).all()
    best = portfolio.sharpe_ratio(w, mu, cov, 0.02)
    samples = feasible_samples(n, lo, 0.25, 20000, rng)
    sampled = ((samples @ mu - 0.02) / np.sqrt(np.einsum("ij,jk,ik->i", samples, cov, samples))).max()
    assert best >= sampled - 1e-9


@pytest.mark.parametrize("n", [5, 12, 40])
def test_exchange_of_weights_reaches_the_solved_optimum(n):
    rng = np.random.default_rng(n)
    returns = rng.normal(size=(120, n)) * rng.uniform(0.05, 0.4, n) / np.sqrt(252)
    mu, cov, lo = rng.normal(0.12, 0.1, n), np.cov(returns, rowvar=False) * 252, round(1 / (2 * n), 4)
    solved, _ = portfolio.max_sharpe(mu, cov, lo)
    start = portfolio.best_return_portfolio(mu - portfolio.RISK_FREE, lo, 0.25)
    moved = portfolio.exchange_weights(start, mu - portfolio.RISK_FREE, cov, lo, 0.25)
    assert abs(moved.sum() - 1) < 1e-9 and moved.min() >= lo - 1e-12 and moved.max() <= 0.25 + 1e-12
    np.testing.assert_allclose(moved, solved, atol=1e-5)


def test_a_stalled_solver_does_not_change_the_weights(monkeypatch):
    mu, cov = np.array([0.1, 0.2, 0.3, 0.4, 0.25]), np.diag([0.04, 0.09, 0.05, 0.2, 0.03])
    solved, _ = portfolio.max_sharpe(mu, cov, 0.1)
    monkeypatch.setattr(portfolio, "solve_qp", lambda q, c, e, b, a, d, x0: (x0, False))
    moved, reason = portfolio.max_sharpe(mu, cov, 0.1)
    assert reason is None
    np.testing.assert_allclose(moved, solved, atol=1e-5)


def test_max_sharpe_fallbacks():
    cov = np.eye(3) * 0.04
    assert portfolio.max_sharpe(np.array([0.1, 0.2, 0.3]), cov, 0.1667, 0.25)[1] == "bounds_infeasible"
    w, reason = portfolio.max_sharpe(np.array([-0.1, -0.2, -0.3, -0.4]), np.eye(4) * 0.04, 0.125, 0.25)
    assert w is None and reason == "no_portfolio_beats_risk_free"
    w, reason = portfolio.max_sharpe(np.array([0.1, 0.2, 0.3, 0.4]), np.eye(4) * 0.04, 0.125, 0.25)
    assert reason is None and np.allclose(w, 0.25)


def test_seeded_lloyd_invariants():
    rng = np.random.default_rng(3)
    # made-up points around four levels of the first coordinate
    x = np.vstack([rng.normal([m, 0, 0], 1.0, size=(25, 3)) for m in (25, 45, 58, 75)])
    centres = np.zeros((4, 3))
    centres[:, 0] = [30, 45, 55, 70]
    labels = clustering.seeded_lloyd(x, centres)
    means = np.array([x[labels == k].mean(axis=0) for k in range(4)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (labels == dist.argmin(axis=1)).all()
    assert [np.median(x[labels == k, 0]) for k in range(4)] == sorted(np.median(x[labels == k, 0]) for k in range(4))


def test_undersized_month_gets_null_labels(spark):
    rows = [("2020-01-31", f"T{i}", float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "date string, ticker string, rsi double").withColumn("date", F.to_date("date"))
    out = clustering.monthly_clusters(df, ["rsi"]).toPandas()
    assert out["cluster"].isna().all()


@pytest.fixture(scope="module")
def strategy_inputs(spark):
    root = tables("sf0.01")
    prices = pp.prices(spark, root)
    features = cut(fp.features_query(spark, root))
    clusters = sp.monthly_clusters(features)
    selection = cut(sp.selection_rows(clusters))
    lookback = cut(portfolio.lookback_returns(selection, prices, pp.session_index(prices)))
    return prices.toPandas(), selection.toPandas(), lookback


def expected_lookback(prices: pd.DataFrame, selection: pd.DataFrame) -> pd.DataFrame:
    sessions = np.sort(prices["date"].unique())
    wide = prices.pivot(index="date", columns="ticker", values="adj_close").reindex(sessions)
    out = []
    for rd, g in selection.groupby("rebalance_date"):
        start = (pd.Timestamp(rd) - pd.DateOffset(months=12)).date()
        end = (pd.Timestamp(rd) - pd.Timedelta(days=1)).date()
        window = wide.loc[(wide.index >= start) & (wide.index <= end), sorted(g["ticker"])]
        r = window.ffill() / window.ffill().shift(1) - 1
        out.append(r.stack(future_stack=True).rename("r").reset_index().assign(rebalance_date=rd))
    return pd.concat(out)[["rebalance_date", "ticker", "date", "r"]]


def test_lookback_moments_match_pandas(strategy_inputs):
    prices, selection, lookback = strategy_inputs
    exp = expected_lookback(prices, selection)
    act = lookback.toPandas()
    assert_frames_match(act, exp, ["rebalance_date", "ticker", "date"])
    exp_mu = (exp.groupby(["rebalance_date", "ticker"])["r"]
              .agg(n_returns="count", growth=lambda s: (1 + s.dropna()).prod()).reset_index())
    exp_mu["expected_return"] = np.where(exp_mu.n_returns > 0,
                                         exp_mu.growth ** (252 / exp_mu.n_returns.where(exp_mu.n_returns > 0)) - 1,
                                         np.nan)
    assert_frames_match(portfolio.expected_returns(lookback).toPandas(),
                        exp_mu[["rebalance_date", "ticker", "n_returns", "expected_return"]],
                        ["rebalance_date", "ticker"])
    cov = portfolio.annualized_covariance(lookback).toPandas()
    for rd, g in exp.groupby("rebalance_date"):
        mat = g.pivot(index="date", columns="ticker", values="r")
        c = cov[cov.rebalance_date == rd]
        for _, row in c.iterrows():
            both = mat[[row.ticker_a, row.ticker_b]].dropna()
            assert row.n_pairs == len(both)
            expect = both.cov().iloc[0, 1] * 252 if len(both) >= 2 else np.nan
            assert np.isclose(row.covariance, expect, rtol=1e-8, equal_nan=True)


def test_weights_and_daily_returns(spark, strategy_inputs):
    prices, selection, lookback = strategy_inputs
    raw = portfolio.optimise_weights(lookback)
    weights = portfolio.clean_weights(raw).toPandas()
    for _, g in weights.groupby("rebalance_date"):
        n = len(g)
        if g["method"].iloc[0] == "equal_weight":
            assert np.allclose(g["weight"], 1 / n)
        else:
            assert abs(g["weight"].sum() - 1) < 1e-3
            lo = round(1 / (2 * n), 4)
            assert ((g["weight"] >= lo - 1e-5) | (g["weight"] == 0)).all() and (g["weight"] <= 0.25 + 1e-5).all()
    logs = pp.daily_log_returns(pp.prices(spark, tables("sf0.01"))).toPandas()
    logs["rebalance_date"] = pd.to_datetime(logs["date"]).dt.to_period("M").dt.start_time.dt.date
    held = logs.merge(weights, on=["rebalance_date", "ticker"]).dropna(subset=["log_return"])
    exp = (held.assign(c=held.weight * held.log_return).groupby("date")["c"].sum()
           .rename("strategy_return").reset_index())
    act = portfolio.portfolio_daily_return(spark.createDataFrame(weights), pp.daily_log_returns(
        pp.prices(spark, tables("sf0.01")))).toPandas()
    assert_frames_match(act, exp, ["date"])
