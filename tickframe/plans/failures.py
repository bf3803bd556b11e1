"""Run report: which tickers, sectors and months the jobs had to skip, and why.

Every job works on many groups, and one bad group must not stop the others. The grouped
functions run with errors isolated: a group that raises one is reported as such, the
rows of all others go on to the next job unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import indicators, panel, portfolio, regression
from tickframe.plans import correlation_study as cs
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import strategy as sp
from tickframe.plans import valuation_study as vs
from tickframe.plans.reference import members, per_share
from tickframe.session import cut, store_root
from tickframe.sources import store

FAILURE_TABLE = "group_failures"


def split_errors(results: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The good rows of a grouped job with isolated errors, and the keys of its failed groups."""
    results = cut(results)
    failed = results.where(F.col("status") == "error").select(key).distinct()
    return results.where(F.col("status") == "ok").drop("status", "error"), failed


def report(job: str, key: str, problems: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Report rows from (key, reason); a group that raised an error has that reason only."""
    rows = problems.where(F.col("reason").isNotNull()).select(F.col(key).cast("string").alias("group_key"), "reason")
    if failed is not None:
        errors = failed.select(F.col(key).cast("string").alias("group_key"), F.lit("error").alias("reason"))
        rows = errors.unionByName(rows.join(errors.select("group_key"), "group_key", "left_anti"))
    return rows.select(F.lit(job).alias("job"), "group_key", "reason")


def too_few(rows: DataFrame, key: str, least: int) -> DataFrame:
    """Groups of ``rows`` (key, fits) in which fewer than ``least`` rows fit."""
    return rows.groupBy(key).agg(F.when(F.count_if("fits") < least, "too_few_rows").alias("reason"))


def missing_metrics(constituents: DataFrame, metrics: DataFrame, shares: DataFrame) -> DataFrame:
    """Index members without daily metrics, or without a book value or earnings per share."""
    priced = metrics.select("ticker", F.lit(True).alias("priced")).distinct()
    valued = shares.where(F.col("book_value_per_share").isNotNull() & F.col("eps").isNotNull()).select("ticker", F.lit(True).alias("valued"))
    reason = F.when(F.col("priced").isNull(), "no_prices").when(F.col("valued").isNull(), "no_fundamentals")
    return (constituents.select("ticker").distinct().join(priced, "ticker", "left").join(valued.distinct(), "ticker", "left")
            .select("ticker", reason.alias("reason")))


def strategy_failures(prices: DataFrame, factors: DataFrame) -> list[DataFrame]:
    """Report rows of the factor regressions, the monthly clusters and the portfolio weights."""
    monthly = cut(panel.monthly_panel(indicators.daily_indicators(prices)))
    horizon = cut(panel.horizon_returns(panel.liquid_universe(monthly)))
    betas, failed_betas = split_errors(regression.rolling_factor_betas(horizon, factors, isolate_errors=True), "ticker")
    months = F.broadcast(factors.select("date", F.lit(True).alias("known")))
    short = too_few(horizon.join(months, "date", "left").select("ticker", F.col("known").isNotNull().alias("fits")),
                    "ticker", regression.MIN_JOINED_ROWS)
    features = cut(fp.assemble_features(horizon, betas))
    clusters, failed_clusters = split_errors(sp.monthly_clusters(features, isolate_errors=True), "date")
    small = too_few(features.select("date", F.lit(True).alias("fits")), "date", len(sp.RSI_SEEDS))
    lookback = portfolio.lookback_returns(cut(sp.selection_rows(clusters)), prices, pp.session_index(prices))
    weights, failed_weights = split_errors(portfolio.optimise_weights(lookback, isolate_errors=True), "rebalance_date")
    equal = weights.where(F.col("method") == "equal_weight").select("rebalance_date", F.col("method").alias("reason")).distinct()
    return [report("rolling_factor_betas", "ticker", short, failed_betas), report("monthly_clusters", "date", small, failed_clusters),
            report("max_sharpe_weights", "rebalance_date", equal, failed_weights)]


def sector_failures(snapshot: DataFrame) -> DataFrame:
    """Report rows of the sector regressions."""
    filtered = cut(vs.valuation_outlier_filter(snapshot).where(F.col("sector").isNotNull()))
    fits = regression.grouped_ols(filtered, "return_pct", ["pe", "pb"], ["sector"], isolate_errors=True)
    _, failed = split_errors(fits, "sector")
    rows = snapshot.where(F.col("sector").isNotNull()).select("sector", F.lit(False).alias("fits")).unionByName(
        filtered.select("sector", F.lit(True).alias("fits")))
    return report("sector_valuation_study", "sector", too_few(rows, "sector", vs.MIN_SECTOR_ROWS), failed)


def group_failure_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Every group that a job skipped or served only in part; also stored as a table."""
    prices = pp.prices_once(spark, root)
    metrics = missing_metrics(members(spark, root), cs.historical_metrics_query(spark, root), per_share(spark, root))
    parts = [report("historical_metrics", "ticker", metrics), *strategy_failures(prices, fp.factor_table(spark, root)),
             sector_failures(vs.snapshot(spark, root))]
    return spark.read.parquet(store.replace_table(reduce(DataFrame.unionByName, parts), f"{store_root(spark)}/{FAILURE_TABLE}"))
