"""Report-style jobs against pandas evaluations of their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from helpers import assert_frames_match, duck, tables
from tickframe.operators import panel
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import reference as rf
from tickframe.plans import strategy as sp
from tickframe.session import cut
from tickframe.sources import market
from tickframe.sources.tables import read_table


@pytest.fixture(scope="module")
def clustered(spark):
    features = cut(fp.features_query(spark, tables("sf0.01")))
    clusters = cut(sp.monthly_clusters(features))
    return features, clusters


def test_cluster_profile_selection_and_holdings(spark, clustered):
    features, clusters = clustered
    f, c = features.toPandas(), clusters.toPandas()
    joined = c.dropna(subset=["cluster"]).merge(f, on=["date", "ticker"])
    exp = (joined.groupby(["date", "cluster"])
           .agg(members=("ticker", "size"), rsi_mean=("rsi", "mean"), macd_mean=("macd", "mean"),
                atr_mean=("atr", "mean")).reset_index())
    exp["cluster"] = exp["cluster"].astype("int32")
    assert_frames_match(sp.cluster_profile(clusters, features).toPandas(), exp, ["date", "cluster"])
    sel = sp.cluster_selection(clusters).toPandas()
    picked = c[c.cluster == 3]
    for _, row in sel.iterrows():
        month_end = row.rebalance_date - pd.Timedelta(days=1)
        assert list(row.tickers) == sorted(picked[picked.date == month_end].ticker)
        assert row.n == len(row.tickers)
    # every member of a month is labelled, and a labelled row lies nearest its own cluster mean
    feats = fp.FEATURE_COLUMNS
    for date, g in joined.groupby("date"):
        means = g.groupby("cluster")[feats].mean()
        d = ((g[feats].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
        assert (means.index.to_numpy()[d.argmin(axis=1)] == g["cluster"].to_numpy()).all()


def test_strategy_vs_benchmark_curves(spark):
    dates = pd.date_range("2024-01-02", periods=6, freq="B").date
    # made-up strategy returns, one of them missing
    strat = spark.createDataFrame(
        pd.DataFrame({"date": dates[1:5], "strategy_return": [0.01, None, -0.02, 0.03]}))
    index = market.index_daily_returns(read_table(spark, tables("sf0.01"), "index_levels"))
    out = sp.strategy_vs_benchmark(strat, index).toPandas().sort_values("date").reset_index(drop=True)
    idx = index.toPandas()
    span = idx[(idx.date >= dates[1]) & (idx.date <= dates[4])].sort_values("date").reset_index(drop=True)
    bench = span["daily_return"].copy()
    bench.iloc[0] = np.nan
    cum = np.cumprod(1 + bench.fillna(0)) - 1
    exp_b = cum.where(bench.notna())
    got = out.set_index("date")
    for d, v in zip(span["date"], exp_b):
        assert np.isclose(got.loc[d, "benchmark_cumulative"], v, equal_nan=True)
    assert np.isclose(got.loc[dates[1], "strategy_cumulative"], 0.01)
    assert np.isnan(got.loc[dates[2], "strategy_cumulative"])
    assert np.isclose(got.loc[dates[4], "strategy_cumulative"], 1.01 * 0.98 * 1.03 - 1)


def test_sector_member_counts(spark):
    root = tables("odd")
    members = rf.members(spark, root).toPandas()
    priced = set(duck(root, pp.PRICE_TABLE_SQL)["ticker"])
    members["priced"] = members["ticker"].isin(priced)
    exp = (members.groupby(["sector", "sub_industry"], dropna=False)
           .agg(members=("ticker", "size"), with_prices=("priced", "sum")).reset_index())
    got = rf.sector_member_counts_query(spark, root).toPandas()
    assert_frames_match(got.fillna("~"), exp.fillna("~"), ["sector", "sub_industry"])


def test_close_matrix_is_the_wide_price_table(spark):
    root = tables("sf0.001")
    wide = pp.close_matrix_query(spark, root).toPandas().set_index("date").sort_index()
    long = duck(root, pp.PRICE_TABLE_SQL)
    exp = long.pivot(index="date", columns="ticker", values="adj_close").sort_index()
    exp.index = exp.index.date if hasattr(exp.index, "date") else exp.index
    assert list(wide.columns) == sorted(exp.columns)
    assert np.allclose(wide[exp.columns].to_numpy(float), exp.to_numpy(float), equal_nan=True)


def test_approximate_return_bounds_within_rank_error(spark):
    liquid = panel.liquid_universe(fp.monthly_panel_query(spark, tables("sf0.01")))
    approx = panel.approx_return_quantiles(liquid).toPandas()
    raw = panel.raw_horizon_returns(liquid).toPandas()
    for _, row in approx.iterrows():
        v = np.sort(raw.loc[raw.ticker == row.ticker, f"raw_{row.k}m"].dropna().to_numpy())
        assert row.n == len(v)
        for q, value in [(0.005, row.q_low), (0.995, row.q_high)]:
            ranks = np.flatnonzero(v == value)
            assert len(ranks) and np.min(np.abs(ranks - q * (len(v) - 1))) <= 0.01 * len(v) + 1


def test_member_page_report_names_missing_headers(spark):
    import datetime as dt
    # made-up pages: one complete header row, one without the CIK column
    good = ("<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>"
            "<th>Date added</th><th>CIK</th></tr><tr><td>AAA</td><td>A Co</td><td>Energy</td><td>Oil</td>"
            "<td>2001-01-01</td><td>1</td></tr></table>")
    bad = good.replace("<th>CIK</th>", "").replace("<td>1</td>", "")
    pages = spark.createDataFrame([(1, "u1", dt.datetime(2024, 1, 1), good), (2, "u2", dt.datetime(2024, 1, 1), bad)],
                                  "page_id bigint, url string, fetched_at timestamp_ntz, html string")
    from tickframe.sources import listings
    out = listings.pages_missing_headers(pages).collect()
    assert [(r.page_id, list(r.missing_headers)) for r in out] == [(2, ["CIK"])]
    assert rf.member_page_report_query(spark, tables("sf0.01")).count() == 0


def test_weight_report_agrees_with_weights(spark):
    stages = sp.strategy_stages(pp.prices_once(spark, tables("sf0.01")), fp.factor_table(spark, tables("sf0.01")))
    report = sp.weight_report(stages.raw_weights).toPandas().set_index("rebalance_date")
    weights = stages.weights.toPandas()
    for date, g in weights.groupby("rebalance_date"):
        assert report.loc[date, "n"] == len(g)
        assert report.loc[date, "method"] == g["method"].iloc[0]
        assert (report.loc[date, "reason"] is None) == (g["method"].iloc[0] == "max_sharpe")


def test_benchmark_curves_cut_at_a_date(spark):
    dates = pd.date_range("2024-01-02", periods=8, freq="B").date
    # made-up strategy returns
    strat = spark.createDataFrame(pd.DataFrame({"date": dates, "strategy_return": np.linspace(-0.01, 0.02, 8)}))
    index = market.index_daily_returns(read_table(spark, tables("sf0.01"), "index_levels"))
    whole = sp.strategy_vs_benchmark(strat, index).toPandas()
    cut_at = dates[4]
    part = sp.strategy_vs_benchmark(strat, index, until=cut_at).toPandas()
    assert_frames_match(part, whole[whole.date <= cut_at].reset_index(drop=True), ["date"])
