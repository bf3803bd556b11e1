"""Validation of the strategy without look-ahead.

The research table standardises and fills its features with statistics of the whole
history, so its back-test knows the future. These jobs rebuild the features as they
were known at each month's end, run the same strategy on them, and measure what is
left: daily returns beside the original ones, performance by year, exposure to the
factors, the trades of each rebalance, and how well the features predict.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import guarded_corr, month_end
from tickframe.operators import panel, regression
from tickframe.operators.point_in_time import point_in_time_features
from tickframe.operators.portfolio import FREQUENCY, RISK_FREE
from tickframe.operators.regression import FACTORS
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import strategy as sp
from tickframe.session import cut, store_root
from tickframe.sources import store
from tickframe.sources.market import index_daily_returns, monthly_risk_free
from tickframe.sources.tables import read_table

SERIES = {"strategy": "strategy_return", "walk_forward": "walk_forward_return"}


# ---------------------------------------------------------------------------
# The back-test and its summaries
# ---------------------------------------------------------------------------

def walk_forward_stages(prices: DataFrame, factors: DataFrame) -> sp.StrategyStages:
    """The strategy on features as they were known at each month's end."""
    return sp.strategy_stages(prices, factors, features=point_in_time_features(prices, factors))


def paired_returns(walk_forward: DataFrame, original: DataFrame) -> DataFrame:
    """Daily returns of both versions on every session that has either."""
    return (walk_forward.withColumnRenamed("strategy_return", "walk_forward_return")
            .join(original, "date", "full").select("date", "walk_forward_return", "strategy_return"))


def daily_series(returns: DataFrame, index_returns: DataFrame) -> DataFrame:
    """Both versions and the index as (series, date, r), over the dates from the first
    to the last return of the walk-forward version."""
    span = returns.where(F.col("walk_forward_return").isNotNull()).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    named = [returns.select(F.lit(name).alias("series"), "date", F.col(column).alias("r")) for name, column in SERIES.items()]
    named.append(index_returns.select(F.lit("benchmark").alias("series"), "date", F.col("daily_return").alias("r")))
    series = named[0].unionByName(named[1]).unionByName(named[2]).where(F.col("r").isNotNull())
    return series.join(F.broadcast(span), F.col("date").between(F.col("first"), F.col("last"))).select("series", "date", "r")


def performance(series: DataFrame) -> DataFrame:
    """Return, volatility, Sharpe ratio and largest drawdown of each series, by calendar
    year and over all. One series has one row per session, so a window holds a calendar."""
    periods = F.explode(F.array(F.year("date").cast("string"), F.lit("all")))
    days = series.select("series", "date", "r", periods.alias("period"))
    so_far = Window.partitionBy("series", "period").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    valued = days.withColumn("value", F.product(1 + F.col("r")).over(so_far))
    peaks = valued.withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(so_far)))
    totals = peaks.groupBy("series", "period").agg(
        F.count("r").alias("days"), (F.product(1 + F.col("r")) - 1).alias("total_return"),
        (F.when(F.count("r") > 1, F.stddev_samp("r")) * FREQUENCY ** 0.5).alias("volatility"),
        F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"))
    annual = F.pow(1 + F.col("total_return"), FREQUENCY / F.col("days")) - 1
    return (totals.withColumn("annual_return", annual)
            .withColumn("sharpe", F.try_divide(F.col("annual_return") - RISK_FREE, F.col("volatility")))
            .select("series", "period", "days", "total_return", "annual_return", "volatility", "sharpe", "max_drawdown"))


def factor_attribution(returns: DataFrame, factors: DataFrame, risk_free: DataFrame) -> DataFrame:
    """Least squares of each version's monthly excess return on the five factors;
    'alpha' is the intercept. ``risk_free`` holds date (month end) and rf, a fraction."""
    pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("series"), F.col(column).alias("r")) for name, column in SERIES.items()]))
    monthly = (returns.select("date", pairs).where(F.col("r").isNotNull())
               .groupBy("series", month_end("date").alias("date")).agg((F.product(1 + F.col("r")) - 1).alias("total")))
    excess = (monthly.join(F.broadcast(risk_free), "date").join(F.broadcast(factors), "date")
              .withColumn("excess", F.col("total") - F.col("rf")))
    fits = regression.grouped_ols(excess, "excess", FACTORS, ["series"])
    estimable = F.col("n") > len(FACTORS) + 1
    return fits.select("series", F.when(F.col("term") == "const", "alpha").otherwise(F.col("term")).alias("term"),
                       *[F.when(estimable, F.col(c)).alias(c) for c in ("coef", "std_err", "t_value", "p_value", "r_squared")], "n")


def rebalance_trades(weights: DataFrame, prices: DataFrame) -> DataFrame:
    """What each rebalance buys (positive) and sells: the new weights less what last
    month's holdings have become by then."""
    closes = monthly_closes(prices)
    growth = closes.select("ticker", F.trunc("date", "month").alias("rebalance_date"), F.try_divide(
        F.col("close"), F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))).alias("growth"))
    value = F.col("weight") * F.coalesce(F.col("growth"), F.lit(1.0))
    drifted = (weights.join(growth, ["rebalance_date", "ticker"], "left").select(
        F.add_months("rebalance_date", 1).alias("rebalance_date"), "ticker",
        F.try_divide(value, F.sum(value).over(Window.partitionBy("rebalance_date"))).alias("prior_weight")))
    last = weights.agg(F.max("rebalance_date").alias("last"))
    prior = drifted.join(F.broadcast(last), F.col("rebalance_date") <= F.col("last")).drop("last")
    both = (prior.join(weights.select("rebalance_date", "ticker", F.col("weight").alias("target_weight")),
                       ["rebalance_date", "ticker"], "full").fillna(0.0, ["prior_weight", "target_weight"]))
    return (both.where((F.col("prior_weight") > 0) | (F.col("target_weight") > 0))
            .select("rebalance_date", "ticker", "prior_weight", "target_weight",
                    (F.col("target_weight") - F.col("prior_weight")).alias("trade")))


# ---------------------------------------------------------------------------
# What the features predict
# ---------------------------------------------------------------------------

def monthly_closes(prices: DataFrame) -> DataFrame:
    """Each ticker's last adjusted close by month, labelled by month end."""
    return prices.groupBy("ticker", month_end("date").alias("date")).agg(F.max_by("adj_close", "date").alias("close"))


def with_next_return(features: DataFrame, prices: DataFrame) -> DataFrame:
    """``features`` with the ticker's return over the following calendar month, NULL if
    it has no bar there."""
    w = Window.partitionBy("ticker").orderBy("date")
    following = F.when(F.lead("date").over(w) == F.last_day(F.date_add("date", 1)), F.lead("close").over(w))
    returns = monthly_closes(prices).select("date", "ticker", (F.try_divide(following, F.col("close")) - 1).alias("next_return"))
    return features.join(returns, ["date", "ticker"], "left")


def information_coefficients(observed: DataFrame, features: list[str]) -> DataFrame:
    """Rank correlation of each feature with the next month's return, per month; tied
    values share the mean of their ranks."""
    rows = observed.where(F.col("next_return").isNotNull())
    ranked = (rows.withColumn("_return_rank", panel.average_rank_desc("next_return"))
              .unpivot(["date", "ticker", "_return_rank"], features, "feature", "value"))
    by = Window.partitionBy("date", "feature")
    rank = F.rank().over(by.orderBy(F.col("value").desc())) + (F.count(F.lit(1)).over(Window.partitionBy("date", "feature", "value")) - 1) / 2.0
    return (ranked.withColumn("_rank", rank).groupBy("date", "feature")
            .agg(F.count(F.lit(1)).alias("n"), guarded_corr("_rank", "_return_rank").alias("ic")))


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``: all a least-squares fit needs to know of them."""
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def next_month_forecast(observed: DataFrame, features: list[str]) -> DataFrame:
    """Forecast of the next month's return by a fit on all earlier months.

    Each month is reduced to the triangular factor of its rows, at most as large as the
    number of features squared. These small factors are folded together month by month,
    so no fit reads the history again. Collinear features get the minimum-norm solution.
    """
    width = len(features) + 2

    def reduce_month(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.dropna(subset=["next_return"])[[*features, "next_return"]].to_numpy("float64")
        factor = _triangle(np.column_stack([np.ones(len(rows)), rows]))
        return pd.DataFrame({"date": [pdf["date"].iloc[0]], "n": [len(rows)], "factor": [factor.ravel().tolist()]})

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        known, n, out = np.zeros((0, width)), 0, []
        for row in pdf.sort_values("date").itertuples():
            coef = None
            if n >= len(features):
                coef = np.linalg.lstsq(known[:, :-1], known[:, -1], rcond=1e-12)[0].tolist()
            out.append((row.date, n, coef))
            known, n = _triangle(np.vstack([known, np.reshape(row.factor, (-1, width))])), n + row.n
        return pd.DataFrame(out, columns=["date", "n_train", "coef"])

    months = observed.groupBy("date").applyInPandas(reduce_month, "date date, n long, factor array<double>")
    fits = months.withColumn("all", F.lit(1)).groupBy("all").applyInPandas(fit, "date date, n_train long, coef array<double>")  # one row per month
    forecast = F.col("coef")[0]
    for k, name in enumerate(features, 1):
        forecast = forecast + F.col("coef")[k] * F.col(name)
    return observed.join(F.broadcast(fits), "date").select("date", "ticker", "n_train", forecast.alias("forecast"), "next_return")


# ---------------------------------------------------------------------------
# Query functions over a folder of raw tables
# ---------------------------------------------------------------------------

def point_in_time_features_query(spark: SparkSession, root: str) -> DataFrame:
    """The monthly feature table as it could be known at each month's end."""
    return point_in_time_features(pp.prices_once(spark, root), fp.factor_table(spark, root))


def _returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of both versions; the walk-forward weights and the returns are stored."""
    prices, factors = pp.prices_once(spark, root), fp.factor_table(spark, root)
    walked = walk_forward_stages(prices, factors)
    store.replace_table(walked.weights, f"{store_root(spark)}/walk_forward_weights")
    returns = paired_returns(walked.returns, sp.strategy_stages(prices, factors).returns)
    return spark.read.parquet(store.replace_table(returns, f"{store_root(spark)}/walk_forward_returns"))


def walk_forward_backtest_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily strategy returns without look-ahead, beside the original ones."""
    return _returns(spark, root)


def strategy_performance_query(spark: SparkSession, root: str) -> DataFrame:
    """Performance by year and over all of both versions and the main index."""
    index = index_daily_returns(read_table(spark, root, "index_levels"))
    return performance(daily_series(_returns(spark, root), index))


def strategy_factor_attribution_query(spark: SparkSession, root: str) -> DataFrame:
    """Alpha and factor exposure of both versions."""
    rate = monthly_risk_free(read_table(spark, root, "factor_returns"))
    return factor_attribution(_returns(spark, root), fp.factor_table(spark, root), rate)


def rebalance_trades_query(spark: SparkSession, root: str) -> DataFrame:
    """The trades of every monthly rebalance of the strategy."""
    prices = pp.prices_once(spark, root)
    return rebalance_trades(cut(sp.strategy_stages(prices, fp.factor_table(spark, root)).weights), prices)


def _observed(spark: SparkSession, root: str) -> DataFrame:
    prices = pp.prices_once(spark, root)
    return cut(with_next_return(point_in_time_features(prices, fp.factor_table(spark, root)), prices))


def feature_information_coefficients_query(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of each feature with the next month's return, by month."""
    return information_coefficients(_observed(spark, root), fp.FEATURE_COLUMNS)


def next_month_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of every ticker's next-month return, fitted on the past alone."""
    return next_month_forecast(_observed(spark, root), fp.FEATURE_COLUMNS)
