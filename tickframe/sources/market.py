"""Market-wide series: the five-factor research file and index levels.

Both tables have a fixed size (a few thousand rows) that does not grow with
the number of tickers, which is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTORS = ["mkt_rf", "smb", "hml", "rmw", "cma"]
MISSING_CODE = -99.99
MAIN_INDEX = "^QCX500"
SECOND_INDEX = "^QCX100"


def load_factor_table(factor_returns: DataFrame) -> DataFrame:
    """Monthly factors F labelled by calendar month end, as fractions.

    Annual rows (four-digit periods) are dropped, the file's missing code
    becomes NULL, and the risk-free column is not carried.
    """
    monthly = factor_returns.where(F.col("period").rlike(r"^\d{6}$"))
    date = F.last_day(F.to_date(F.col("period"), "yyyyMM"))
    values = [F.when(F.col(c) != MISSING_CODE, F.col(c) / 100.0).alias(c) for c in FACTORS]
    return monthly.select(date.alias("date"), *values)


def monthly_risk_free(factor_returns: DataFrame) -> DataFrame:
    """The monthly risk-free return as a fraction, labelled by calendar month end."""
    monthly = factor_returns.where(F.col("period").rlike(r"^\d{6}$"))
    return monthly.select(F.last_day(F.to_date("period", "yyyyMM")).alias("date"),
                          F.when(F.col("rf") != MISSING_CODE, F.col("rf") / 100.0).alias("rf"))


def index_series(index_levels: DataFrame, symbol: str = MAIN_INDEX) -> DataFrame:
    """One row per date of an index; repeated rows collapse."""
    return (index_levels.where(F.col("symbol") == symbol)
            .groupBy("date")
            .agg(F.max("close").alias("close"), F.max("adj_close").alias("adj_close")))


def with_simple_return(series: DataFrame, value: str = "adj_close",
                       out: str = "daily_return") -> DataFrame:
    """Return over the previous present row (a missing session is spanned).

    The index is one short series (one row per session), so this window has a
    single partition by design; its size is bounded by the calendar.
    """
    w = Window.orderBy("date")
    return series.withColumn(out, F.try_divide(F.col(value), F.lag(value).over(w)) - 1)


def index_daily_returns(index_levels: DataFrame, symbol: str = MAIN_INDEX,
                        since=None) -> DataFrame:
    """Clean daily series I of the main index with its simple daily return."""
    series = index_series(index_levels, symbol)
    if since is not None:
        series = series.where(F.col("date") >= F.lit(since).cast("date"))
    return with_simple_return(series).select("date", "close", "adj_close", "daily_return")
