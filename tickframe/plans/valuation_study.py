"""The sector valuation study: does the one-year return of index members
follow their P/E and P/B, market-wide and within sectors?

    members + profile fields + one-year return -> snapshot
        -> sequential three-sigma filter (P/E, then P/B, then return)
        -> market regressions (P/E, P/B, both) and per-sector regressions
    snapshot -> box statistics per sector, summary, column profile, CSV report

Profiles are today's snapshot and the members are today's index, applied
to the trailing year: the study is descriptive by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import finite
from tickframe.operators import metrics, regression
from tickframe.plans import prices as pp
from tickframe.plans.reference import members
from tickframe.session import cut, run_folder
from tickframe.sources import export, fundamentals
from tickframe.sources.tables import read_table

SNAPSHOT_METRICS = ["pe", "pb", "roe", "market_cap", "return_1y"]
OUTLIER_COLUMNS = ["pe", "pb", "return_pct"]
N_STD = 3.0
MIN_SECTOR_ROWS = 11
DIGITS = 4

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("pe", T.DoubleType()),
    T.StructField("pb", T.DoubleType()),
    T.StructField("roe", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("return_1y", T.DoubleType()),
    T.StructField("sector", T.StringType()),
    T.StructField("sub_industry", T.StringType()),
])


def valuation_snapshot(constituents: DataFrame, info: DataFrame, one_year: DataFrame) -> DataFrame:
    """One row per member: profile ratios, one-year return and sector; a
    member without a profile or bars keeps NULL fields."""
    return (constituents.select("ticker", "sector", "sub_industry")
            .join(info.select("ticker", "pe", "pb", "roe", "market_cap"), "ticker", "left")
            .join(one_year.select("ticker", "return_1y"), "ticker", "left")
            .select("ticker", "pe", "pb", "roe", "market_cap", "return_1y", "sector", "sub_industry"))


def three_sigma_filter(df: DataFrame, columns: list[str], n_std: float = N_STD) -> DataFrame:
    """Keep rows within mean -/+ n_std sample std, column after column; each
    column's statistics use the previous column's survivors and a NULL
    value fails.  Each step's two statistics come back as scalars and are
    applied as a pushed-down range filter."""
    kept = df
    for c in columns:
        stats = kept.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s")).first()
        if stats["m"] is None or stats["s"] is None:
            kept = kept.where(F.lit(False))
            continue
        lo = stats["m"] - n_std * stats["s"]
        hi = stats["m"] + n_std * stats["s"]
        kept = kept.where((F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi)))
    return kept


def valuation_outlier_filter(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows surviving the sequential three-sigma filter on P/E, P/B and percent return (infinite values count as missing)."""
    staged = snapshot.select("ticker", finite("pe").alias("pe"), finite("pb").alias("pb"),
                             finite(F.col("return_1y") * 100).alias("return_pct"), "sector")
    return three_sigma_filter(cut(staged), OUTLIER_COLUMNS)


MODELS = [("pe", ["pe"]), ("pb", ["pb"]), ("pe_pb", ["pe", "pb"])]


def market_valuation_regression(filtered: DataFrame) -> DataFrame:
    """OLS with intercept of the percent return on P/E, on P/B and on both,
    with standard errors, t and p values and 95% intervals per term."""
    fits = [regression.grouped_ols(filtered.withColumn("model", F.lit(model)),
                                   "return_pct", xs, ["model"])
            for model, xs in MODELS]
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out.select("model", "term", "coef", "std_err", "t_value", "p_value",
                      "ci_low", "ci_high", "r_squared", "n")


def sector_valuation_study(filtered: DataFrame, min_rows: int = MIN_SECTOR_ROWS) -> DataFrame:
    """Per sector with at least ``min_rows`` rows: slopes and p-values of the
    two-regressor fit and R², rounded half-even to four places, best R² first."""
    rows = filtered.where(F.col("sector").isNotNull())
    fit = regression.grouped_ols(rows, "return_pct", ["pe", "pb"], ["sector"])
    term = F.col("term")
    summary = (fit.where(F.col("n") >= min_rows).groupBy("sector")
               .agg(F.max(F.when(term == "pe", F.col("coef"))).alias("pe_coef"),
                    F.max(F.when(term == "pe", F.col("p_value"))).alias("pe_pvalue"),
                    F.max(F.when(term == "pb", F.col("coef"))).alias("pb_coef"),
                    F.max(F.when(term == "pb", F.col("p_value"))).alias("pb_pvalue"),
                    F.max("r_squared").alias("r_squared"), F.max("n").alias("n")))
    rounded = [F.bround(c, DIGITS).alias(c) for c in
               ["pe_coef", "pe_pvalue", "pb_coef", "pb_pvalue", "r_squared"]]
    return (summary.select("sector", *rounded, "n")
            .orderBy(F.col("r_squared").desc_nulls_last(), "sector"))


def sector_box_stats(snapshot: DataFrame, value: str = "return_1y") -> DataFrame:
    """Per sector quartiles, whiskers at the furthest values within 1.5 IQR
    and the count of values beyond them.  The quartiles are window
    aggregates on the same sector partitioning as the final aggregate, so
    one exchange serves both."""
    rows = snapshot.where(F.col("sector").isNotNull() & F.col(value).isNotNull())
    g = Window.partitionBy("sector")
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(g)
    staged = rows.select("sector", F.col(value).alias("v"), q.alias("q"))
    v, q1, q3 = F.col("v"), F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    low_fence, high_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    # A value lies beyond a whisker exactly when it lies beyond that fence.
    return (staged.groupBy("sector")
            .agg(F.count(F.lit(1)).alias("n"), F.first(q1).alias("q1"),
                 F.first(F.col("q")[1]).alias("median"), F.first(q3).alias("q3"),
                 F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
                 F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
                 F.count_if((v < low_fence) | (v > high_fence)).alias("outliers")))


def describe_valuation(snapshot: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric snapshot column."""
    long = metrics.to_long(snapshot, ["ticker"], SNAPSHOT_METRICS)
    return metrics.describe(long, ["metric"])


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and non-null count of every column, with the total row count,
    from one aggregate."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(names)])
    types = dict(df.dtypes)
    cells = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
                      F.col(f"c{i}").alias("non_null"), F.col("__rows").alias("rows"))
             for i, c in enumerate(names)]
    return counts.select(F.inline(F.array(*cells)))


# ---------------------------------------------------------------------------
# Query functions over a folder of raw tables
# ---------------------------------------------------------------------------

def snapshot(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The valuation snapshot of a folder of raw tables, checkpointed because the study reads it several times."""
    info = fundamentals.company_info_fields(read_table(spark, root, "company_info"))
    return cut(valuation_snapshot(members(spark, root), info, pp.one_year_return_query(spark, root, as_of)))


def valuation_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot, also written as a CSV report."""
    snap = snapshot(spark, root)
    export.export_csv(snap, run_folder(spark, "valuation_snapshot_report"))
    return snap


def valuation_outlier_filter_query(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows that survive the three-sigma filter."""
    return valuation_outlier_filter(snapshot(spark, root))


def market_valuation_regression_query(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide regressions of percent return on P/E, P/B and both, with inference."""
    return market_valuation_regression(valuation_outlier_filter(snapshot(spark, root)))


def sector_valuation_study_query(spark: SparkSession, root: str) -> DataFrame:
    """The sector summary, also written as a CSV report."""
    study = cut(sector_valuation_study(valuation_outlier_filter(snapshot(spark, root))))
    export.export_csv(study, run_folder(spark, "sector_summary_report"))
    return study


def sector_box_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of one-year return per sector."""
    return sector_box_stats(snapshot(spark, root))


def describe_valuation_query(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the snapshot's numeric columns."""
    return describe_valuation(snapshot(spark, root))


def profile_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of every snapshot column."""
    return profile_columns(snapshot(spark, root))


def export_valuation_report(snap: DataFrame, study: DataFrame, folder: str) -> tuple[str, str]:
    """Write the snapshot and the sector summary as header-bearing CSV."""
    snap_path = f"{folder}/valuation_snapshot"
    study_path = f"{folder}/sector_summary"
    export.export_csv(snap, snap_path)
    export.export_csv(study, study_path)
    return snap_path, study_path


def export_valuation_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Write both reports, then read the snapshot report back."""
    snap = snapshot(spark, root)
    study = cut(sector_valuation_study(valuation_outlier_filter(snap)))
    snap_path, _ = export_valuation_report(snap, study, run_folder(spark, "valuation_report"))
    return export.read_csv_report(spark, snap_path, SNAPSHOT_SCHEMA)
