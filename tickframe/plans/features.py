"""The monthly 18-feature table and its stages.

Stage order defines the numbers and is kept exactly: indicators on daily
bars, month-end panel, liquidity screen, horizon returns on the surviving
rows, factor betas on those, then the previous row's betas joined back.

    bars -> P -> daily indicators -> monthly panel -> liquid universe
         -> horizon returns H -> rolling betas B -> lag(B) -> features

The monthly panel and H are each reused by two branches, so they are
checkpointed to the session's checkpoint folder: the lineage (including the
grouped Python passes) is cut once and never recomputed after a lost
executor.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import indicators, panel, regression
from tickframe.plans.prices import prices as price_table
from tickframe.session import cut, store_root
from tickframe.sources import store
from tickframe.sources.market import FACTORS, load_factor_table
from tickframe.sources.tables import read_table

FEATURE_COLUMNS = ["rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high", "atr", "macd",
                   "return_1m", "return_2m", "return_3m", "return_6m", "return_9m", "return_12m",
                   "mkt_rf", "smb", "hml", "rmw", "cma"]
FEATURE_TABLE = "features"
HISTORY_DAYS = 2920


def _cut(df: DataFrame) -> DataFrame:
    return cut(df)


@dataclass
class FeatureStages:
    """Every intermediate DataFrame of one feature build, for jobs that report a stage."""
    daily: DataFrame
    monthly: DataFrame
    liquid: DataFrame
    horizon: DataFrame
    betas: DataFrame
    features: DataFrame


def lagged_betas(betas: DataFrame) -> DataFrame:
    """Each beta row takes the ticker's previous beta row (one row back)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return betas.select("date", "ticker",
                        *[F.lag(f"beta_{f}").over(w).alias(f) for f in FACTORS])


def assemble_features(horizon: DataFrame, betas: DataFrame) -> DataFrame:
    """H left-joined to the lagged betas; a missing beta takes the ticker's
    mean lagged beta (whole history); incomplete rows drop."""
    joined = horizon.join(lagged_betas(betas), ["date", "ticker"], "left")
    g = Window.partitionBy("ticker")
    filled = joined.select("date", "ticker", *[c for c in FEATURE_COLUMNS if c not in FACTORS],
                           *[F.coalesce(F.col(f), F.avg(f).over(g)).alias(f) for f in FACTORS])
    return filled.dropna().select("date", "ticker", *FEATURE_COLUMNS)


def feature_stages(prices: DataFrame, factors: DataFrame,
                   rank_below: int = panel.RANK_BELOW, checkpoint: bool = True) -> FeatureStages:
    """Every stage of the feature build over a price table and factor table F."""
    daily = indicators.daily_indicators(prices)
    monthly = panel.monthly_panel(daily)
    if checkpoint:
        monthly = _cut(monthly)
    liquid = panel.liquid_universe(monthly, rank_below)
    horizon = panel.horizon_returns(liquid)
    if checkpoint:
        horizon = _cut(horizon)
    betas = regression.rolling_factor_betas(horizon, factors)
    return FeatureStages(daily, monthly, liquid, horizon, betas, assemble_features(horizon, betas))


def build_features(prices: DataFrame, factors: DataFrame, **kw) -> DataFrame:
    """The 18-feature monthly table from a price table and the factor table."""
    return feature_stages(prices, factors, **kw).features


def factor_table(spark: SparkSession, root: str) -> DataFrame:
    """The monthly factor table of a folder of raw tables."""
    return load_factor_table(read_table(spark, root, "factor_returns"))


def write_feature_table(features: DataFrame, target: str) -> str:
    """Replace the stored feature table with a new version (atomic for readers)."""
    return store.replace_table(features, target)


# ---------------------------------------------------------------------------
# Query functions over a folder of raw tables
# ---------------------------------------------------------------------------

def daily_indicators_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar indicators of the validated price table."""
    return indicators.daily_indicators(price_table(spark, root))


def monthly_panel_query(spark: SparkSession, root: str) -> DataFrame:
    """Month-end indicators and mean dollar volume per ticker."""
    return panel.monthly_panel(indicators.daily_indicators(price_table(spark, root)))


def liquid_universe_query(spark: SparkSession, root: str) -> DataFrame:
    """Each month's most liquid tickers with their liquidity and average rank."""
    monthly = monthly_panel_query(spark, root)
    return panel.liquid_universe(monthly).select("date", "ticker", "liquidity", "liquidity_rank")


def horizon_returns_query(spark: SparkSession, root: str) -> DataFrame:
    """Winsorised, per-month-normalised 1-12 month returns of the liquid panel."""
    return panel.horizon_returns(panel.liquid_universe(monthly_panel_query(spark, root)))


def approx_return_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based winsorisation bounds of the raw horizon returns per ticker and horizon."""
    return panel.approx_return_quantiles(panel.liquid_universe(monthly_panel_query(spark, root)))


def rolling_factor_betas_query(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 24-month factor slopes per ticker."""
    stages = feature_stages(price_table(spark, root), factor_table(spark, root))
    return stages.betas


def load_factor_table_query(spark: SparkSession, root: str) -> DataFrame:
    """The monthly factor table in fractions, labelled by month end."""
    return factor_table(spark, root)


def features_query(spark: SparkSession, root: str) -> DataFrame:
    """The feature table computed from the raw tables (not stored)."""
    return build_features(price_table(spark, root), factor_table(spark, root))


def build_feature_table_query(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature table, store it as the new version, return it."""
    features = features_query(spark, root)
    path = write_feature_table(features, f"{store_root(spark)}/{FEATURE_TABLE}")
    return spark.read.parquet(path)


def nightly_refresh(spark: SparkSession, root: str, price_table_path: str, feature_table_path: str,
                    as_of: dt.date | None = None) -> str:
    """The scheduled nightly job: append yesterday's session to the stored
    price table, then rebuild the feature table from the stored prices of
    the trailing ``HISTORY_DAYS`` and replace it (a new version; the plan
    never overwrites the path it reads).  Returns the new feature version."""
    from tickframe.plans import prices as pp

    raw = read_table(spark, root, "bars")
    as_of = as_of or pp.default_as_of(raw)
    pp.run_daily_append(spark, raw, price_table_path, as_of)
    stored = pp.read_price_table(spark, store.latest_version(spark, price_table_path),
                                 as_of - dt.timedelta(days=HISTORY_DAYS), as_of)
    features = build_features(stored, factor_table(spark, root))
    return write_feature_table(features, feature_table_path)


def nightly_refresh_query(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Run the nightly job against fresh store folders and return the
    rebuilt feature table."""
    from tickframe.session import run_folder

    path = nightly_refresh(spark, root, run_folder(spark, "prices"), run_folder(spark, FEATURE_TABLE),
                           as_of)
    return spark.read.parquet(path)


def export_features_database(spark: SparkSession, root: str, url: str, mode: str = "overwrite",
                             properties: dict | None = None, prices_table: str = "prices",
                             features_table: str = "features") -> None:
    """Write the validated price table and the monthly feature table to a
    relational database, replacing the tables (``overwrite``, which
    truncates so definitions and grants survive) or appending to them.
    Both tables are written in parallel from every partition by Spark's
    JDBC writer; ``properties`` carries the driver class and credentials."""
    from tickframe.plans import prices as pp
    from tickframe.sources import export

    prices = pp.prices_once(spark, root)
    export.export_jdbc(prices, url, prices_table, mode, properties)
    export.export_jdbc(build_features(prices, factor_table(spark, root)), url, features_table, mode,
                       properties)
