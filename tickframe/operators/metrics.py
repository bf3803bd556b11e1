"""Daily per-ticker metrics and their summary statistics.

The metrics (returns, moving averages, rolling volatility, volume average,
valuation ratios) are row-frame windows over one ticker's bars: a single
exchange by ticker and one sort serve every window.  The summaries
(describe, Ljung-Box) are grouped aggregates over the long ``(ticker, metric,
date, value)`` form, so the partial aggregation happens map-side; correlation
matrices take one ticker's days at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["daily_return", "ma20", "ma50", "volatility_20", "volume_ma20", "pb", "pe"]
LJUNG_BOX_LAGS = 10
QUARTILES = [0.25, 0.5, 0.75]


def _full(frame_rows: int, values: Column, n: int) -> Column:
    return F.count(values).over(frame_rows) == n


def daily_metrics(prices: DataFrame, per_share: DataFrame, since=None) -> DataFrame:
    """Per (date, ticker): daily return, moving averages, 20-day volatility,
    volume average and change, and daily valuation ratios.

    Offsets count rows inside the selected range.  ``pb``/``pe`` divide the
    close by positive per-share values only; ``pb_signed``/``pe_signed`` keep
    negative ratios and ``has_ratios`` tells whether the ticker reports a
    share count at all.  Today's fundamentals are applied to every day: the
    study compares price-driven ratios over time, not point-in-time values.
    """
    p = prices
    if since is not None:
        p = p.where(F.col("date") >= F.lit(since).cast("date"))
    shares = per_share.select("ticker", "book_value_per_share", "eps", "shares")
    base = p.select("date", "ticker", "close", "volume").join(shares, "ticker", "left")
    w = Window.partitionBy("ticker").orderBy("date")
    last20 = w.rowsBetween(-19, 0)
    last50 = w.rowsBetween(-49, 0)
    close = F.col("close")
    staged = base.select(
        "date", "ticker", "close", "volume", "book_value_per_share", "eps", "shares",
        (F.try_divide(close, F.lag(close).over(w)) - 1).alias("daily_return"),
        F.when(_full(last20, close, 20), F.avg(close).over(last20)).alias("ma20"),
        F.when(_full(last50, close, 50), F.avg(close).over(last50)).alias("ma50"),
        F.when(_full(last20, F.col("volume"), 20), F.avg("volume").over(last20)).alias("volume_ma20"),
        (F.try_divide(F.col("volume"), F.lag("volume").over(w)) - 1).alias("volume_change"),
    )
    ret = F.col("daily_return")
    has_ratios = F.col("shares").isNotNull() & (F.col("shares") != 0)
    return staged.select(
        "date", "ticker", "close", "volume", "daily_return", "ma20", "ma50",
        F.when(_full(last20, ret, 20), F.stddev_samp(ret).over(last20)).alias("volatility_20"),
        "volume_ma20", "volume_change",
        F.when(F.col("book_value_per_share") > 0, close / F.col("book_value_per_share")).alias("pb"),
        F.when(F.col("eps") > 0, close / F.col("eps")).alias("pe"),
        F.try_divide(close, F.col("book_value_per_share")).alias("pb_signed"),
        F.try_divide(close, F.col("eps")).alias("pe_signed"),
        has_ratios.alias("has_ratios"),
        "book_value_per_share", "eps",
    )


def to_long(df: DataFrame, ids: list[str], metrics: list[str], keep_nulls: bool = True) -> DataFrame:
    """``(ids..., metric, value)``: one row per metric of each input row."""
    long = df.unpivot(ids, metrics, "metric", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def describe(long: DataFrame, by: list[str], approximate: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``value`` per group,
    over non-null values.  Exact quartiles interpolate linearly between
    order statistics; approximate ones come from a mergeable sketch whose
    rank error is at most ``count / accuracy``."""
    v = F.col("value")
    if approximate:
        q = F.percentile_approx(v, QUARTILES, accuracy)
    else:
        q = F.percentile(v, F.array(*[F.lit(x) for x in QUARTILES]))
    return (long.groupBy(*by)
            .agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                 q.alias("q"), F.max(v).alias("max"))
            .select(*by, "count", "mean", "std", "min",
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "max"))


def chi2_tail_even_expr(q: Column, df: int) -> Column:
    """Upper tail of a chi-square with an even number of degrees of freedom:
    ``exp(-q/2) * sum_{j < df/2} (q/2)^j / j!``."""
    half = q / 2
    terms = [F.pow(half, F.lit(j)) / math.factorial(j) for j in range(df // 2)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.exp(-half) * total


def ljung_box(long: DataFrame, by: list[str], order: str = "date",
              lags: int = LJUNG_BOX_LAGS) -> DataFrame:
    """Ljung-Box statistic and p-value per group over its non-null values in
    ``order`` (gaps close up).  Autocorrelations use the whole-series mean;
    NULL for a constant series or ``n <= lags``.

    Nulls sort after the values inside each group, so the lags of a value
    are always earlier values, and groups with no value still report n = 0.
    """
    v = F.col("value")
    g = Window.partitionBy(*by)
    w = Window.partitionBy(*by).orderBy(v.isNull(), F.col(order))
    centred = long.select(*by, order, v, (v - F.avg(v).over(g)).alias("d"))
    d = F.col("d")
    lagged = centred.select(*by, "value", "d", *[(d * F.lag("d", k).over(w)).alias(f"p{k}")
                                        for k in range(1, lags + 1)])
    sums = lagged.groupBy(*by).agg(
        F.count("d").alias("n"), F.sum(d * d).alias("ss"), (F.min("value") < F.max("value")).alias("varies"),
        *[F.sum(f"p{k}").alias(f"s{k}") for k in range(1, lags + 1)])
    n = F.col("n")
    ok = (n > lags) & F.col("varies") & (F.col("ss") > 0)
    q = n * (n + 2) * sum((F.col(f"s{k}") / F.col("ss")) ** 2 / (n - k) for k in range(1, lags + 1))
    return sums.select(*by, "n", F.when(ok, q).alias("q_stat"),
                       F.when(ok, chi2_tail_even_expr(q, lags)).alias("p_value"))


def correlation_matrix(df: DataFrame, by: str, metrics: list[str]) -> DataFrame:
    """Pearson correlation of every ordered metric pair per group, diagonal
    included, over rows where both are non-null; NULL when fewer than two
    such rows or a side is constant.  A group is one ticker's days, which the
    daily metrics have already brought together."""
    def correlate(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[metrics].astype("float64")
        known = values.notna().to_numpy("int64")
        r = values.corr(min_periods=2).to_numpy(copy=True)
        np.fill_diagonal(r, np.where(np.isnan(np.diag(r)), np.nan, 1.0))
        return pd.DataFrame({by: pdf[by].iloc[0], "metric_a": np.repeat(metrics, len(metrics)), "metric_b": np.tile(metrics, len(metrics)),
                             "n": (known.T @ known).ravel(), "correlation": r.ravel()})

    schema = f"{by} {dict(df.dtypes)[by]}, metric_a string, metric_b string, n bigint, correlation double"
    return df.select(by, *metrics).groupBy(by).applyInPandas(correlate, schema)


def average_correlation(matrix: DataFrame) -> DataFrame:
    """Cell-wise mean over groups; NULL when any group's cell is NULL."""
    return (matrix.groupBy("metric_a", "metric_b")
            .agg(F.count(F.lit(1)).alias("tickers"),
                 F.when(F.count("correlation") == F.count(F.lit(1)), F.avg("correlation"))
                 .alias("avg_correlation")))
