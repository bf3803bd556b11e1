"""The low-correlation study: daily metrics per ticker, their statistics,
and whether weakly correlated features help predict the index return.

    prices + per-share values -> daily metrics (since 2023)
        -> describe / Ljung-Box / correlation matrices per ticker
    members -> seeded sample of five -> long feature matrix + index return
        -> correlation screen -> high / low split -> seeded 80/20 date split
        -> hold-out least squares per scenario or nested feature set

Fundamentals are today's values applied to the whole history and the
features are screened on all dates before the split; both are part of the
study's design, so its scores describe association, not a tradable edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import guarded_corr
from tickframe.operators import linear, metrics
from tickframe.plans.prices import PRICE_TABLE_SQL
from tickframe.plans.prices import prices as price_table
from tickframe.plans.reference import PER_SHARE_VALUES_SQL, members, per_share
from tickframe.session import cut
from tickframe.sources import market
from tickframe.sources.tables import read_table

STUDY_START = "2023-01-01"
SAMPLE_SIZE = 5
SEED = "42"
TEST_FRACTION = 0.2

BASIC_METRICS = ["daily_return", "pb", "pe", "volatility_20"]
EXTENDED_METRICS = ["daily_return", "volatility_20", "volume_change", "ma20", "ma50", "pb", "pe"]

# Nested feature sets of the ablation, by metric (volume change is in none).
ABLATION_MODELS = [
    ("Returns_Only", ["daily_return"]),
    ("Returns_Volatility", ["daily_return", "volatility_20"]),
    ("Technical", ["daily_return", "volatility_20", "ma20", "ma50"]),
    ("Full_Model", ["daily_return", "volatility_20", "ma20", "ma50", "pb", "pe"]),
]


# ---------------------------------------------------------------------------
# Daily metrics
# ---------------------------------------------------------------------------

def historical_metrics(daily: DataFrame) -> DataFrame:
    """Daily return, 20/50-day moving averages, 20-day volatility, 20-day volume average and positive-denominator P/B and P/E per (date, ticker)."""
    return daily.select("date", "ticker", *metrics.METRICS)


def stock_features(daily: DataFrame) -> DataFrame:
    """Complete rows of return, P/B, P/E and 20-day volatility."""
    return daily.select("date", "ticker", *BASIC_METRICS).dropna()


def stock_features_extended(daily: DataFrame) -> DataFrame:
    """Return, volatility, volume change, moving averages and signed ratios;
    a ticker without a share count has no ratios and is complete without."""
    ratios_ok = (~F.col("has_ratios")) | (F.col("pb_signed").isNotNull() & F.col("pe_signed").isNotNull())
    rows = daily.where(ratios_ok).select(
        "date", "ticker", "daily_return", "volatility_20", "volume_change", "ma20", "ma50",
        F.col("pb_signed").alias("pb"), F.col("pe_signed").alias("pe"))
    return rows.dropna(subset=["daily_return", "volatility_20", "volume_change", "ma20", "ma50"])


def latest_ratios(daily: DataFrame) -> DataFrame:
    """Each ticker's ratios on its latest bar, with the per-share values."""
    last = F.max_by(F.struct("date", "close", "pb", "pe", "book_value_per_share", "eps"), "date")
    return daily.groupBy("ticker").agg(last.alias("r")).select("ticker", "r.*")


# ---------------------------------------------------------------------------
# Sample, feature matrix and split
# ---------------------------------------------------------------------------

def seeded_digest(c) -> F.Column:
    """MD5 hex digest of the seed followed by the value: a reproducible, engine-independent sort key."""
    return F.md5(F.concat(F.lit(SEED), c))


def sample_tickers(constituents: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The n members with the smallest MD5 digest of the seed and the symbol:
    reproducible, and adding members can only displace chosen ones.  A top-n
    (ordered limit) keeps only n rows per partition before the final pick."""
    top = (constituents.select("ticker", seeded_digest(F.col("ticker")).alias("digest"))
           .orderBy("digest", "ticker").limit(n))
    return top.select("ticker", F.row_number().over(Window.orderBy("digest", "ticker"))
                      .cast("int").alias("pick"))


def study_index_returns(index_levels: DataFrame, since: str = STUDY_START) -> DataFrame:
    """The main index's simple daily return over the study period, recomputed from its first date (first return NULL), as the target."""
    return (market.index_daily_returns(index_levels, since=since)
            .select("date", F.col("daily_return").alias("target")))


def long_matrix(rows: DataFrame, sample: DataFrame, index_returns: DataFrame,
                metric_names: list[str]) -> DataFrame:
    """``(date, ticker, metric, feature, value, target)`` on dates where every
    feature of the sampled tickers has a value and the target is known.

    A feature exists when its ticker has a value for that metric on some
    day, so a ticker without rows or without ratios adds no features."""
    picked = rows.join(F.broadcast(sample.select("ticker")), "ticker", "left_semi")
    # The sampled rows feed three branches below; materialise them once so
    # the price resolution and daily windows run a single time.
    long = cut(metrics.to_long(picked, ["date", "ticker"], metric_names, keep_nulls=False)
               .withColumn("feature", F.concat_ws("_", "ticker", "metric")))
    total = long.select("feature").distinct().agg(F.count(F.lit(1)).alias("features"))
    per_date = long.groupBy("date").agg(F.count(F.lit(1)).alias("present"))
    complete = (per_date.join(total, per_date["present"] == total["features"])
                .select("date"))
    return (long.join(complete, "date", "left_semi")
            .join(index_returns.where(F.col("target").isNotNull()), "date"))


def feature_matrix(long: DataFrame) -> DataFrame:
    """The long feature matrix: one row per kept (date, feature) with its value and the target."""
    return long.select("date", "feature", "value", "target")


def target_correlation(long: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the target over the matrix dates; NULL for a constant side or fewer than two dates."""
    corr = guarded_corr("value", "target")
    return (long.groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n"), corr.alias("correlation"))
            .withColumn("correlation", F.when(F.col("n") >= 2, F.col("correlation"))))


def split_by_correlation(correlations: DataFrame) -> DataFrame:
    """The first quarter ('high') and the last three quarters ('low') of the features by
    signed correlation, highest first; correlations equal to 9 decimals go by name. The
    screen has one row per feature of the sample, so its single ordered window is small."""
    rows = correlations.where(F.col("correlation").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy((F.round("correlation", 9) + 0.0).desc(), "feature"))
    ranked = rows.select("feature", "correlation", n.alias("n"), place.alias("place"))
    group = (F.when(F.col("place") <= F.floor(F.col("n") / 4), F.lit("high"))
             .when(F.col("place") > F.col("n") - F.floor(F.col("n") * 3 / 4), F.lit("low")))
    return ranked.select("feature", "correlation", group.alias("group")).where(F.col("group").isNotNull())


def train_test_split(long: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Dates ordered by the MD5 digest of the seed and the ISO date; the
    first ``ceil(fraction * n)`` are test.  One row per session, so the
    ordered window is bounded by the calendar."""
    dates = long.select("date").distinct()
    digest = seeded_digest(F.date_format("date", "yyyy-MM-dd"))
    ordered = dates.select("date", F.row_number().over(Window.orderBy(digest, "date")).alias("pos"),
                           F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    test_rows = F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(str(test_fraction)).cast("decimal(10,6)"))
    return ordered.select("date", (F.col("pos") <= test_rows).alias("is_test"))


# ---------------------------------------------------------------------------
# Hold-out fits
# ---------------------------------------------------------------------------

@dataclass
class WideMatrix:
    """The matrix pivoted to one column per feature, with the sorted feature names."""
    frame: DataFrame
    features: list[str]


def wide_matrix(long: DataFrame, split: DataFrame) -> WideMatrix:
    """One row per date, one column per feature, with target and is_test.
    The feature list (a few dozen names) is the pivot's value list."""
    features = sorted(r[0] for r in long.select("feature").distinct().collect())
    wide = (long.groupBy("date", "target").pivot("feature", features).agg(F.first("value"))
            .join(split, "date"))
    return WideMatrix(cut(wide), features)


def correlation_scenarios(long: DataFrame, groups: DataFrame, split: DataFrame) -> DataFrame:
    """Hold-out R2 and MAE of least squares on the 'high' features alone and with the 'low' ones, with the R2 gain and MAE reduction of adding them."""
    wm = wide_matrix(long, split)
    grouped = {r["feature"]: r["group"] for r in groups.collect()}
    high = [f for f in wm.features if grouped.get(f) == "high"]
    low = [f for f in wm.features if grouped.get(f) == "low"]
    train = linear.moments(wm.frame.where(~F.col("is_test")), wm.features + ["target"])
    fits = {"high_only": linear.fit_min_norm(train, "target", high),
            "high_plus_low": linear.fit_min_norm(train, "target", high + low)}
    scores = linear.holdout_scores(wm.frame.where(F.col("is_test")), "target", fits)
    base = F.max(F.when(F.col("name") == "high_only", F.struct("r2", "mae"))).over(Window.partitionBy())
    plus = F.col("name") == "high_plus_low"
    return scores.select(
        F.col("name").alias("scenario"), "num_features", "r2", "mae",
        F.when(plus, F.col("r2") - base["r2"]).alias("r2_gain"),
        F.when(plus, base["mae"] - F.col("mae")).alias("mae_reduction"))


def feature_ablation(long: DataFrame, split: DataFrame) -> DataFrame:
    """Hold-out R2 and MAE of four nested feature sets, with the mean absolute pairwise correlation of each set's features on all matrix dates."""
    wm = wide_matrix(long, split)
    metric_of = {r["feature"]: r["metric"] for r in long.select("feature", "metric").distinct().collect()}
    cols = wm.features + ["target"]
    train = linear.moments(wm.frame.where(~F.col("is_test")), cols)
    everything = linear.moments(wm.frame, cols)
    fits, redundancy = {}, {}
    for model, model_metrics in ABLATION_MODELS:
        chosen = [f for f in wm.features if metric_of[f] in model_metrics]
        fits[model] = linear.fit_min_norm(train, "target", chosen)
        corrs = [everything.correlation(a, b) for i, a in enumerate(chosen) for b in chosen[i + 1:]]
        redundancy[model] = (None if not corrs or any(c is None for c in corrs)
                             else float(sum(abs(c) for c in corrs) / len(corrs)))
    scores = linear.holdout_scores(wm.frame.where(F.col("is_test")), "target", fits)
    avg_corr = F.create_map(*[x for model, value in redundancy.items()
                              for x in (F.lit(model), F.lit(value).cast("double"))])
    return scores.select(F.col("name").alias("model"), "num_features", "r2", "mae",
                         avg_corr[F.col("name")].alias("avg_correlation"))


# ---------------------------------------------------------------------------
# Query functions over a folder of raw tables
# ---------------------------------------------------------------------------

def daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics of every ticker since the study start, with today's per-share values."""
    return metrics.daily_metrics(price_table(spark, root), per_share(spark, root), STUDY_START)


def historical_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics per ticker since the study start."""
    return historical_metrics(daily(spark, root))


def stock_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Complete basic feature rows (return, P/B, P/E, volatility) per ticker."""
    return stock_features(daily(spark, root))


def stock_features_extended_query(spark: SparkSession, root: str) -> DataFrame:
    """Complete extended feature rows, signed ratios, per ticker."""
    return stock_features_extended(daily(spark, root))


def latest_ratios_query(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's ratios on its latest bar with the per-share values behind them."""
    return latest_ratios(daily(spark, root))


def describe_metrics_by_ticker_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of each daily metric per ticker."""
    long = metrics.to_long(historical_metrics(daily(spark, root)), ["date", "ticker"], metrics.METRICS)
    return metrics.describe(long, ["ticker", "metric"])


def approx_describe_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """The per-ticker metric summary with sketch quartiles, for very large universes."""
    long = metrics.to_long(historical_metrics(daily(spark, root)), ["date", "ticker"], metrics.METRICS)
    return metrics.describe(long, ["ticker", "metric"], approximate=True)


def ljung_box_query(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box statistic and p-value (10 lags) of each daily metric per ticker."""
    long = metrics.to_long(historical_metrics(daily(spark, root)), ["date", "ticker"], metrics.METRICS)
    return metrics.ljung_box(long, ["ticker", "metric"])


def correlation_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker Pearson matrix of the daily metrics on pairwise-complete days."""
    return metrics.correlation_matrix(historical_metrics(daily(spark, root)), "ticker", metrics.METRICS)


def average_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    """Cell-wise mean of the per-ticker correlation matrices."""
    return metrics.average_correlation(correlation_matrix_query(spark, root))


def sample_tickers_query(spark: SparkSession, root: str) -> DataFrame:
    """The seeded sample of five index members."""
    return sample_tickers(members(spark, root))


def study_matrix(spark: SparkSession, root: str, extended: bool = False) -> DataFrame:
    """The long matrix of the sampled tickers' basic (or extended) features on complete dates, checkpointed because every later stage reads it."""
    d = daily(spark, root)
    rows = stock_features_extended(d) if extended else stock_features(d)
    names = EXTENDED_METRICS if extended else BASIC_METRICS
    index = study_index_returns(read_table(spark, root, "index_levels"))
    sample = cut(sample_tickers(members(spark, root)))
    return cut(long_matrix(rows, sample, index, names))


def feature_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    """The long basic feature matrix of the sampled tickers with the index return."""
    return feature_matrix(study_matrix(spark, root))


def feature_matrix_extended_query(spark: SparkSession, root: str) -> DataFrame:
    """The long extended feature matrix of the sampled tickers with the index return."""
    return feature_matrix(study_matrix(spark, root, extended=True))


def target_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    """Each matrix feature's correlation with the index return."""
    return target_correlation(study_matrix(spark, root))


def split_by_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    """The 'high' and 'low' feature groups by signed correlation."""
    return split_by_correlation(target_correlation(study_matrix(spark, root)))


def train_test_split_query(spark: SparkSession, root: str) -> DataFrame:
    """The seeded 80/20 split of the matrix dates."""
    return train_test_split(study_matrix(spark, root))


def correlation_scenarios_query(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out comparison of high-correlation features alone and with low-correlation ones."""
    long = study_matrix(spark, root)
    return correlation_scenarios(long, split_by_correlation(target_correlation(long)),
                                 train_test_split(long))


def feature_ablation_query(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy and redundancy of the four nested feature sets."""
    long = study_matrix(spark, root, extended=True)
    return feature_ablation(long, train_test_split(long))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the daily-metric jobs return.
# ---------------------------------------------------------------------------

_METRIC_LIST = ", ".join(metrics.METRICS)

DAILY_METRICS_SQL = f"""
WITH p AS ({PRICE_TABLE_SQL}), ps AS ({PER_SHARE_VALUES_SQL}),
x AS (
  SELECT p.date, p.ticker, p.close, p.volume, ps.book_value_per_share AS bvps, ps.eps, ps.shares,
         p.close / lag(p.close) OVER w - 1 AS daily_return,
         CASE WHEN count(*) OVER w20 = 20 THEN avg(p.close) OVER w20 END AS ma20,
         CASE WHEN count(*) OVER w50 = 50 THEN avg(p.close) OVER w50 END AS ma50,
         CASE WHEN count(p.volume) OVER w20 = 20 THEN avg(p.volume) OVER w20 END AS volume_ma20,
         CASE WHEN lag(p.volume) OVER w <> 0 THEN p.volume / lag(p.volume) OVER w - 1 END AS volume_change
  FROM p LEFT JOIN ps USING (ticker)
  WHERE p.date >= DATE '{STUDY_START}'
  WINDOW w AS (PARTITION BY p.ticker ORDER BY p.date),
         w20 AS (PARTITION BY p.ticker ORDER BY p.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY p.ticker ORDER BY p.date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT date, ticker, close, volume, daily_return, ma20, ma50,
       CASE WHEN count(daily_return) OVER w20 = 20 THEN stddev_samp(daily_return) OVER w20 END AS volatility_20,
       volume_ma20, volume_change,
       CASE WHEN bvps > 0 THEN close / bvps END AS pb,
       CASE WHEN eps > 0 THEN close / eps END AS pe,
       CASE WHEN bvps <> 0 THEN close / bvps END AS pb_signed,
       CASE WHEN eps <> 0 THEN close / eps END AS pe_signed,
       coalesce(shares IS NOT NULL AND shares <> 0, false) AS has_ratios,
       bvps AS book_value_per_share, eps
FROM x
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

HISTORICAL_METRICS_SQL = f"""
SELECT date, ticker, {_METRIC_LIST} FROM ({DAILY_METRICS_SQL})
"""

STOCK_FEATURES_SQL = f"""
SELECT date, ticker, daily_return, pb, pe, volatility_20 FROM ({DAILY_METRICS_SQL})
WHERE daily_return IS NOT NULL AND pb IS NOT NULL AND pe IS NOT NULL AND volatility_20 IS NOT NULL
"""

STOCK_FEATURES_EXTENDED_SQL = f"""
SELECT date, ticker, daily_return, volatility_20, volume_change, ma20, ma50,
       pb_signed AS pb, pe_signed AS pe
FROM ({DAILY_METRICS_SQL})
WHERE daily_return IS NOT NULL AND volatility_20 IS NOT NULL AND volume_change IS NOT NULL
  AND ma20 IS NOT NULL AND ma50 IS NOT NULL
  AND (NOT has_ratios OR (pb_signed IS NOT NULL AND pe_signed IS NOT NULL))
"""

LATEST_RATIOS_SQL = f"""
SELECT ticker, date, close, pb, pe, book_value_per_share, eps
FROM ({DAILY_METRICS_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

_METRICS_LONG_SQL = f"""
SELECT date, ticker, metric, value
FROM ({HISTORICAL_METRICS_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRIC_LIST}))
"""

DESCRIBE_METRICS_BY_TICKER_SQL = f"""
SELECT ticker, metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_METRICS_LONG_SQL}) GROUP BY ticker, metric
"""

LJUNG_BOX_SQL = f"""
WITH long AS ({_METRICS_LONG_SQL}),
keys AS (SELECT DISTINCT ticker, metric FROM long),
centred AS (
  SELECT ticker, metric, date, value, value - avg(value) OVER (PARTITION BY ticker, metric) AS d
  FROM long WHERE value IS NOT NULL
),
lagged AS (
  SELECT ticker, metric, value, d,
         {", ".join(f"d * lag(d, {k}) OVER w AS p{k}" for k in range(1, 11))}
  FROM centred WINDOW w AS (PARTITION BY ticker, metric ORDER BY date)
),
sums AS (
  SELECT ticker, metric, count(*) AS n, sum(d * d) AS ss, min(value) < max(value) AS varies,
         {", ".join(f"sum(p{k}) AS s{k}" for k in range(1, 11))}
  FROM lagged GROUP BY ticker, metric
),
q AS (
  SELECT ticker, metric, n, ss,
         CASE WHEN n > 10 AND varies AND ss > 0 THEN n * (n + 2) * ({" + ".join(f"pow(s{k} / ss, 2) / (n - {k})" for k in range(1, 11))}) END AS q_stat
  FROM sums
)
SELECT k.ticker, k.metric, coalesce(q.n, 0) AS n, q.q_stat,
       exp(-q.q_stat / 2) * (1 + q.q_stat / 2 + pow(q.q_stat / 2, 2) / 2 + pow(q.q_stat / 2, 3) / 6
                             + pow(q.q_stat / 2, 4) / 24) AS p_value
FROM keys k LEFT JOIN q USING (ticker, metric)
"""

CORRELATION_MATRIX_SQL = f"""
WITH long AS ({_METRICS_LONG_SQL})
SELECT a.ticker, a.metric AS metric_a, b.metric AS metric_b,
       count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) >= 2
                 AND regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
            THEN CASE WHEN a.metric = b.metric THEN 1.0
                      ELSE regr_sxy(b.value, a.value)
                           / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END
       END AS correlation
FROM long a JOIN long b ON a.ticker = b.ticker AND a.date = b.date
GROUP BY a.ticker, a.metric, b.metric
"""

AVERAGE_CORRELATION_SQL = f"""
SELECT metric_a, metric_b, count(*) AS tickers,
       CASE WHEN count(correlation) = count(*) THEN avg(correlation) END AS avg_correlation
FROM ({CORRELATION_MATRIX_SQL}) GROUP BY metric_a, metric_b
"""
