"""The clustered max-Sharpe strategy and its benchmark comparison.

    features -> monthly k-means -> cluster seeded at RSI 70 (next month)
             -> 12-month lookback returns -> max-Sharpe weights (or 1/N)
             -> daily portfolio return -> cumulative curves vs the index

One plan, no driver loop over months: months are groups of grouped
functions, and the daily panel is touched only by joins and aggregates.
Features use whole-history statistics (z-scores, quantiles, mean betas)
and today's index membership, so the back-test carries look-ahead by
design of the research; treat its returns as descriptive, not achievable.
:mod:`tickframe.plans.walk_forward` runs the same strategy without look-ahead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import clustering, portfolio
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.session import store_root
from tickframe.sources import store
from tickframe.sources.market import index_daily_returns
from tickframe.sources.tables import read_table

HIGH_RSI_CLUSTER = 3
RSI_SEEDS = (30.0, 45.0, 55.0, 70.0)


def monthly_clusters(features: DataFrame, isolate_errors: bool = False) -> DataFrame:
    """The seeded 4-means label of every feature row, one fit per month."""
    return clustering.monthly_clusters(features, fp.FEATURE_COLUMNS, "date", RSI_SEEDS, "rsi", isolate_errors)


def cluster_profile(clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Members and mean RSI, MACD and ATR per (month, cluster)."""
    joined = clusters.where(F.col("cluster").isNotNull()).join(features, ["date", "ticker"])
    return (joined.groupBy("date", "cluster")
            .agg(F.count(F.lit(1)).alias("members"), F.avg("rsi").alias("rsi_mean"),
                 F.avg("macd").alias("macd_mean"), F.avg("atr").alias("atr_mean")))


def selection_rows(clusters: DataFrame, cluster: int = HIGH_RSI_CLUSTER) -> DataFrame:
    """(rebalance_date, ticker): members of the chosen cluster, effective the
    day after the month end (the first day of the next month)."""
    return (clusters.where(F.col("cluster") == cluster)
            .select(F.date_add("date", 1).alias("rebalance_date"), "ticker").distinct())


def cluster_selection(clusters: DataFrame, cluster: int = HIGH_RSI_CLUSTER) -> DataFrame:
    """Tickers to hold per rebalance date, sorted and distinct, with count."""
    return (selection_rows(clusters, cluster).groupBy("rebalance_date")
            .agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
            .select("rebalance_date", "tickers", F.size("tickers").cast("bigint").alias("n")))


@dataclass
class StrategyStages:
    """Every intermediate DataFrame of one strategy run."""
    prices: DataFrame
    features: DataFrame
    clusters: DataFrame
    selection: DataFrame
    lookback: DataFrame
    raw_weights: DataFrame
    weights: DataFrame
    returns: DataFrame


def strategy_stages(prices: DataFrame, factors: DataFrame, checkpoint: bool = True,
                    features: DataFrame | None = None) -> StrategyStages:
    """Features (unless given), clusters, selection, lookback returns, weights and daily
    returns of the strategy as one plan; shared stages are checkpointed."""
    if features is None:
        features = fp.build_features(prices, factors, checkpoint=checkpoint)
    if checkpoint:
        features = fp._cut(features)
    clusters = monthly_clusters(features)
    selection = selection_rows(clusters)
    if checkpoint:
        # the selection feeds the lookback and the held tickers' returns;
        # one cut keeps the monthly k-means from running twice
        selection = fp._cut(selection)
    sessions = pp.session_index(prices)
    lookback = portfolio.lookback_returns(selection, prices, sessions)
    if checkpoint:
        lookback = fp._cut(lookback)
    raw = portfolio.optimise_weights(lookback)
    if checkpoint:
        raw = fp._cut(raw)
    weights = portfolio.clean_weights(raw)
    held = selection.select("ticker").distinct()
    log_returns = pp.daily_log_returns_for(prices, held)
    returns = portfolio.portfolio_daily_return(weights, log_returns)
    return StrategyStages(prices, features, clusters, selection, lookback, raw, weights, returns)


def strategy_vs_benchmark(returns: DataFrame, index_returns: DataFrame, until=None) -> DataFrame:
    """Both cumulative curves over the strategy's span, full-outer aligned.

    The span's first index row has a NULL return (the curve starts there).
    ``until`` cuts both curves at a date (inclusive); a curve's value never
    depends on later rows, so the cut is a plain date filter on the result."""
    bounds = returns.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return returns.sparkSession.createDataFrame(
            [], "date date, strategy_cumulative double, benchmark_cumulative double")
    span = index_returns.where(F.col("date").between(bounds["lo"], bounds["hi"]))
    first_day = span.agg(F.min("date")).first()[0]
    bench = span.select("date", F.when(F.col("date") != F.lit(first_day), F.col("daily_return"))
                        .alias("benchmark_return"))
    strat = portfolio.cumulative_return(returns, "strategy_return", "strategy_cumulative")
    bench = portfolio.cumulative_return(bench, "benchmark_return", "benchmark_cumulative")
    curves = (strat.select("date", "strategy_cumulative")
              .join(bench.select("date", "benchmark_cumulative"), "date", "full"))
    return curves if until is None else curves.where(F.col("date") <= F.lit(until).cast("date"))


# ---------------------------------------------------------------------------
# Query functions over a folder of raw tables
# ---------------------------------------------------------------------------

def _stages(spark: SparkSession, root: str) -> StrategyStages:
    return strategy_stages(pp.prices_once(spark, root), fp.factor_table(spark, root))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return fp._cut(fp.features_query(spark, root))


def monthly_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    """Cluster labels of the feature table, one independent fit per month."""
    return monthly_clusters(_features(spark, root))


def cluster_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Members and mean RSI, MACD and ATR per month and cluster."""
    features = _features(spark, root)
    return cluster_profile(monthly_clusters(features), features)


def cluster_selection_query(spark: SparkSession, root: str) -> DataFrame:
    """Tickers to hold from each rebalance date."""
    return cluster_selection(monthly_clusters(_features(spark, root)))


def expected_returns_query(spark: SparkSession, root: str) -> DataFrame:
    """Annualised compound mean lookback return per rebalance date and selected ticker."""
    return portfolio.expected_returns(_stages(spark, root).lookback)


def annualized_covariance_query(spark: SparkSession, root: str) -> DataFrame:
    """Annualised lookback covariance of every pair of tickers selected together."""
    return portfolio.annualized_covariance(_stages(spark, root).lookback)


def max_sharpe_weights_query(spark: SparkSession, root: str) -> DataFrame:
    """Weights per rebalance date; the weights table and a per-date method
    report are written under the store root."""
    stages = _stages(spark, root)
    target = store_root(spark)
    store.replace_table(stages.weights, f"{target}/weights")
    store.replace_table(weight_report(stages.raw_weights), f"{target}/weight_report")
    return stages.weights


def weight_report(raw_weights: DataFrame) -> DataFrame:
    """Per rebalance date: selected names, the method used and why the
    optimisation fell back to equal weights (NULL when it did not)."""
    return (raw_weights.groupBy("rebalance_date")
            .agg(F.count(F.lit(1)).alias("n"), F.first("method").alias("method"),
                 F.first("reason").alias("reason")))


def weight_report_query(spark: SparkSession, root: str) -> DataFrame:
    """The optimisation report of every rebalance date."""
    return weight_report(_stages(spark, root).raw_weights)


def rebalance_holdings_query(spark: SparkSession, root: str) -> DataFrame:
    """Each rebalance date's weights with the month they are held."""
    weights = _stages(spark, root).weights
    return weights.withColumn("hold_until", F.last_day("rebalance_date"))


def cluster_strategy_returns_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily strategy returns; also stored as the strategy returns table."""
    returns = _stages(spark, root).returns
    path = store.replace_table(returns, f"{store_root(spark)}/strategy_returns")
    return spark.read.parquet(path)


def strategy_vs_benchmark_query(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative strategy and index curves over the strategy's span."""
    returns = fp._cut(_stages(spark, root).returns)
    index = index_daily_returns(read_table(spark, root, "index_levels"))
    return strategy_vs_benchmark(returns, index)
