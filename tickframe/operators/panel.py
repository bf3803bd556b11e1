"""Monthly panel, liquidity screen and multi-horizon returns.

All built-in: one aggregate to month grain, then windows partitioned by
ticker (shared exchange) or by month (the cross-sectional rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import month_end, month_index

MONTH_END_COLUMNS = ["adj_close", "rsi", "garman_klass_vol", "bb_low", "bb_mid",
                     "bb_high", "atr", "macd"]
MONTHLY_INDICATORS = ["rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high", "atr", "macd"]
HORIZONS = [1, 2, 3, 6, 9, 12]
LIQUIDITY_MONTHS = 60
LIQUIDITY_MIN_MONTHS = 12
RANK_BELOW = 150
WINSOR_CUTOFF = 0.005


def monthly_panel(daily: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """Month grain per ticker, labelled by calendar month end: mean daily
    dollar volume and each indicator's last non-null value of the month.
    ``further`` columns are carried along in the same way and may be NULL."""
    last_values = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c)
                   for c in (*MONTH_END_COLUMNS, *further)]
    monthly = (daily.groupBy("ticker", month_end("date").alias("date"))
               .agg(*last_values, F.avg("dollar_volume").alias("dollar_volume")))
    return (monthly.dropna(subset=MONTH_END_COLUMNS + ["dollar_volume"])
            .select("date", "ticker", *MONTH_END_COLUMNS, "dollar_volume", *further))


def with_liquidity(monthly: DataFrame, months: int = LIQUIDITY_MONTHS,
                   min_months: int = LIQUIDITY_MIN_MONTHS) -> DataFrame:
    """Mean monthly dollar volume over the trailing calendar months m-59..m,
    NULL unless at least ``min_months`` values exist."""
    frame = (Window.partitionBy("ticker").orderBy(month_index("date"))
             .rangeBetween(-(months - 1), 0))
    avg = F.avg("dollar_volume").over(frame)
    cnt = F.count("dollar_volume").over(frame)
    return monthly.withColumn("liquidity", F.when(cnt >= min_months, avg))


def average_rank_desc(value: str, by: str = "date") -> F.Column:
    """Descending rank from 1 where tied values share the mean of their ranks."""
    ordered = Window.partitionBy(by).orderBy(F.col(value).desc())
    peers = Window.partitionBy(by, value)
    return F.rank().over(ordered) + (F.count(F.lit(1)).over(peers) - 1) / 2.0


def liquid_universe(monthly: DataFrame, rank_below: int = RANK_BELOW) -> DataFrame:
    """Each month's most liquid tickers: average rank strictly below the cut.

    Rows without liquidity are removed before ranking.
    """
    return most_liquid(with_liquidity(monthly).where(F.col("liquidity").isNotNull()), rank_below)


def most_liquid(liquid: DataFrame, rank_below: int = RANK_BELOW) -> DataFrame:
    """Rows whose average liquidity rank within their month is below the cut.

    The rank window is partitioned by month, so its parallelism is the number
    of months and its partition size is one month's tickers.
    """
    # A row's average rank is never below its plain rank, so rows with
    # rank() >= the cut can go first.  That filter is a top-k per month,
    # which Spark runs as a group limit before the exchange by month; the
    # survivors hold every member of a tie they belong to, so their ranks
    # and tie counts are those of the whole month.
    top = (liquid.withColumn("_r", F.rank().over(Window.partitionBy("date").orderBy(F.col("liquidity").desc())))
           .where(F.col("_r") < rank_below).drop("_r"))
    ranked = top.withColumn("liquidity_rank", average_rank_desc("liquidity"))
    return ranked.where(F.col("liquidity_rank") < rank_below)


def raw_horizon_returns(liquid_monthly: DataFrame, horizons=HORIZONS) -> DataFrame:
    """k-row returns over a ticker's surviving monthly rows (gaps skipped)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return liquid_monthly.select(
        "*", *[(F.try_divide(F.col("adj_close"), F.lag("adj_close", k).over(w)) - 1).alias(f"raw_{k}m")
               for k in horizons])


def winsorize(c: str, cutoff: float = WINSOR_CUTOFF, by: str = "ticker") -> F.Column:
    """Clip to the group's interpolated cutoff and 1-cutoff quantiles of its
    non-null values (whole history); NULL stays NULL."""
    g = Window.partitionBy(by)
    lo = F.percentile(F.col(c), cutoff).over(g)
    hi = F.percentile(F.col(c), 1 - cutoff).over(g)
    return F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), lo), hi))


def horizon_returns(liquid_monthly: DataFrame, horizons=HORIZONS,
                    cutoff: float = WINSOR_CUTOFF) -> DataFrame:
    """Winsorised, per-month-normalised k-month returns: (1 + r)^(1/k) - 1."""
    raw = raw_horizon_returns(liquid_monthly, horizons)
    out = raw.select("date", "ticker", *MONTHLY_INDICATORS,
                     *[(F.pow(1 + winsorize(f"raw_{k}m", cutoff), 1.0 / k) - 1).alias(f"return_{k}m")
                       for k in horizons])
    return out.dropna()


def approx_return_quantiles(liquid_monthly: DataFrame, horizons=HORIZONS,
                            cutoff: float = WINSOR_CUTOFF, accuracy: int = 10000) -> DataFrame:
    """Approximate per (ticker, k) winsorisation bounds with a mergeable
    quantile sketch, for universes where exact window percentiles are too
    costly.  Rank error is at most n / accuracy."""
    raw = raw_horizon_returns(liquid_monthly, horizons)
    long = raw.select("ticker", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"raw_{k}m").alias("raw")) for k in horizons])))
    q = F.percentile_approx("raw", [cutoff, 1 - cutoff], accuracy)
    return (long.where(F.col("raw").isNotNull())
            .groupBy("ticker", "k")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("ticker", F.col("k").cast("int").alias("k"), "n",
                    F.col("q")[0].alias("q_low"), F.col("q")[1].alias("q_high")))
