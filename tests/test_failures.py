"""The run report: skipped groups are named, failing ones too, and the others go on."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_frames_match, tables
from tickframe.operators import indicators, panel, regression
from tickframe.plans import failures
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import reference as rf
from tickframe.plans import strategy as sp


def test_a_group_that_raises_is_reported_and_the_others_are_unchanged(spark, monkeypatch):
    prices, factors = pp.prices_once(spark, tables("sf0.001")), fp.factor_table(spark, tables("sf0.001"))
    horizon = panel.horizon_returns(panel.liquid_universe(panel.monthly_panel(indicators.daily_indicators(prices)))).cache()
    whole = regression.rolling_factor_betas(horizon, factors).toPandas()
    broken, betas_of = whole["ticker"].min(), regression._betas_udf

    def failing(pdf):
        if pdf["ticker"].iloc[0] == broken:
            raise ValueError("made-up failure")
        return betas_of(pdf)

    monkeypatch.setattr(regression, "_betas_udf", failing)
    good, failed = failures.split_errors(regression.rolling_factor_betas(horizon, factors, isolate_errors=True), "ticker")
    assert [r.ticker for r in failed.collect()] == [broken]
    assert_frames_match(good.toPandas(), whole[whole["ticker"] != broken], ["date", "ticker"])
    rows = [tuple(r) for part in failures.strategy_failures(prices, factors) for r in part.collect()]
    assert ("rolling_factor_betas", broken, "error") in rows
    assert len({r[:2] for r in rows}) == len(rows)


def test_report_names_every_group_that_was_skipped(spark):
    root = tables("sf0.001")
    got = {tuple(r) for r in failures.group_failure_report_query(spark, root).collect()}
    per_share = {r.ticker: r for r in rf.per_share(spark, root).collect()}
    priced = {r.ticker for r in pp.prices(spark, root).where(F.col("date") >= "2023-01-01").select("ticker").distinct().collect()}
    for member in {r.ticker for r in rf.members(spark, root).collect()}:
        share = per_share.get(member)
        reason = "no_prices" if member not in priced else (
            "no_fundamentals" if share is None or share.book_value_per_share is None or share.eps is None else None)
        assert {r[2] for r in got if r[:2] == ("historical_metrics", member)} == ({reason} if reason else set())
    equal = {str(r.rebalance_date) for r in sp.weight_report_query(spark, root).where("method = 'equal_weight'").collect()}
    assert {r[1] for r in got if r[0] == "max_sharpe_weights"} == equal
