"""Price store jobs: initial load, quarantine, daily append, coverage and the
daily return panel.

Each ``*_query(spark, root)`` function reads the raw tables below ``root``
and returns a DataFrame; ``run_*`` functions perform the writes a scheduled
job does and report what they did.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.session import cut, run_folder, store_root
from tickframe.sources import bars as bars_src
from tickframe.sources import store
from tickframe.sources.csv_bars import read_csv_bars
from tickframe.sources.tables import read_bars

PRICE_TABLE = "prices"
QUARANTINE_TABLE = "quarantine"
LOAD_REPORT_TABLE = "load_report"
#: Stands for the last session of an empty table; no bar is as old.
NO_SESSION = dt.date(1900, 1, 1)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the price jobs return.  Table names are
# the raw tables; ``{as_of}`` is filled in by callers that take a date.
# --------------------------------------------------------------------------

CURRENT_BARS_SQL = """
WITH normalized AS (
  SELECT date, replace(upper(trim(ticker)), '.', '-') AS ticker,
         CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
         volume, exchange, file_name, loaded_at
  FROM bars
), current AS (
  SELECT * FROM normalized
  QUALIFY row_number() OVER (PARTITION BY date, ticker
                             ORDER BY loaded_at DESC, file_name DESC, exchange DESC NULLS LAST,
                                      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                      close DESC NULLS LAST, adj_close DESC NULLS LAST,
                                      volume DESC NULLS LAST) = 1
)
SELECT *, CASE WHEN close IS NULL OR adj_close IS NULL OR close <= 0 OR adj_close <= 0
               THEN 'bad_close'
               WHEN high < low THEN 'high_below_low' END AS reason
FROM current
"""

PRICE_TABLE_SQL = f"""
SELECT date, ticker, open, high, low, close, adj_close, volume, exchange
FROM ({CURRENT_BARS_SQL}) WHERE reason IS NULL
"""

QUARANTINED_BARS_SQL = f"""
SELECT date, ticker, file_name, loaded_at, close, adj_close, high, low, reason
FROM ({CURRENT_BARS_SQL}) WHERE reason IS NOT NULL
"""

PRICE_HISTORY_COVERAGE_SQL = f"""
WITH p AS ({PRICE_TABLE_SQL}),
sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS idx
             FROM (SELECT DISTINCT date FROM p)),
t AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date,
             count(*) AS bars, arg_max(close, date) AS last_close
      FROM p GROUP BY ticker)
SELECT t.ticker, t.first_date, t.last_date, t.bars,
       (s2.idx - s1.idx + 1 - t.bars) AS missing, t.last_close
FROM t JOIN sessions s1 ON s1.date = t.first_date
       JOIN sessions s2 ON s2.date = t.last_date
"""

DAILY_LOG_RETURNS_SQL = f"""
WITH p AS ({PRICE_TABLE_SQL}),
sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS idx
             FROM (SELECT DISTINCT date FROM p)),
x AS (SELECT p.date, p.ticker, p.adj_close, s.idx,
             lag(p.adj_close) OVER w AS prev_adj, lag(s.idx) OVER w AS prev_idx
      FROM p JOIN sessions s USING (date)
      WINDOW w AS (PARTITION BY p.ticker ORDER BY p.date))
SELECT date, ticker,
       CASE WHEN prev_idx = idx - 1 THEN ln(adj_close) - ln(prev_adj) END AS log_return
FROM x
"""

LOAD_REPORT_SQL = f"""
WITH n AS (
  SELECT date, replace(upper(trim(ticker)), '.', '-') AS ticker,
         CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
         volume, exchange, file_name, loaded_at
  FROM bars
), per_key AS (
  SELECT date, ticker, count(*) AS rows,
         count(DISTINCT (open, high, low, close, adj_close, volume, exchange, file_name, loaded_at)) AS distinct_rows,
         count(DISTINCT (open, high, low, close, adj_close)) AS versions
  FROM n GROUP BY date, ticker
)
SELECT sum(rows) AS rows_read, sum(rows - distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE versions > 1) AS corrected_keys,
       (SELECT count(*) FROM ({QUARANTINED_BARS_SQL})) AS quarantined_keys,
       (SELECT count(*) FROM ({PRICE_TABLE_SQL})) AS stored_keys
FROM per_key
"""

ONE_YEAR_RETURN_SQL = f"""
WITH p AS ({PRICE_TABLE_SQL}),
bounds AS (SELECT max(date) + INTERVAL 1 DAY AS as_of FROM p),
w AS (SELECT p.* FROM p, bounds
      WHERE p.date >= CAST(bounds.as_of - INTERVAL 370 DAY AS DATE)
        AND p.date < CAST(bounds.as_of AS DATE))
SELECT ticker, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
       (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) AS return_1y
FROM w GROUP BY ticker
"""


# --------------------------------------------------------------------------
# DataFrame jobs
# --------------------------------------------------------------------------

def prices(spark: SparkSession, root: str) -> DataFrame:
    """The validated price table P computed from the raw bars."""
    return bars_src.price_table(read_bars(spark, root))


def prices_once(spark: SparkSession, root: str) -> DataFrame:
    """P resolved once and checkpointed, for jobs that read it in several
    branches (the session calendar and the rows, a bound and the rows):
    without the cut each branch would re-read and re-shuffle the raw bars."""
    return cut(prices(spark, root))


@dataclass
class LoadReport:
    """Where a load wrote its tables and what it counted."""
    prices_path: str
    quarantine_path: str
    rows_read: int
    repeated_rows: int
    corrected_keys: int
    quarantined_keys: int
    stored_keys: int


def run_price_load(spark: SparkSession, raw: DataFrame, target: str | None = None) -> LoadReport:
    """Initial load of delivered bars: resolve and validate every delivered bar, write the price
    table partitioned by year (a new version replaces the previous one) and
    the quarantine table, and report counts, which are stored beside them."""
    target = target or store_root(spark)
    # One resolution pass feeds both tables and the report; it is stored
    # so the three consumers never re-read the raw bars. Parquet takes a
    # fraction of a checkpoint's space, and each consumer reads only its columns.
    resolved = bars_src.current_bars_with_stats(raw)
    path = run_folder(spark, "resolved_bars")
    resolved.write.parquet(path)
    current = spark.read.schema(resolved.schema).parquet(path)
    good, bad = bars_src.split_current(current)
    prices_path = store.replace_table(price_table_layout(good), f"{target}/{PRICE_TABLE}", ["year"])
    quarantine_path = store.replace_table(bad, f"{target}/{QUARANTINE_TABLE}")
    report_path = store.replace_table(bars_src.load_counts(current), f"{target}/{LOAD_REPORT_TABLE}")
    counts = spark.read.parquet(report_path).first()
    return LoadReport(prices_path, quarantine_path, **counts.asDict())


def price_table_layout(prices_df: DataFrame) -> DataFrame:
    """Rows ready to store: a ``year`` partition column, and tasks holding
    contiguous date ranges (range partitioning on date, then ticker), so
    each task writes into one or two year folders instead of every folder,
    and each file's date statistics are tight for pushed-down filters."""
    return (prices_df.repartitionByRange("date", "ticker")
            .withColumn("year", F.year("date")))


def read_price_table(spark: SparkSession, path: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """A stored price table (or version folder) with the partition column
    dropped, optionally limited to dates in ``[start, end)``; the matching
    year predicates prune whole partitions before any file is opened."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where((F.col("year") >= start.year) & (F.col("date") >= F.lit(start)))
    if end is not None:
        df = df.where((F.col("year") <= end.year) & (F.col("date") < F.lit(end)))
    return df.select(*bars_src.PRICE_TABLE_COLUMNS)


def load_price_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the initial load and return the stored price table."""
    report = run_price_load(spark, read_bars(spark, root))
    return read_price_table(spark, report.prices_path)


def import_csv_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build the price table from the vendor's CSV files below ``folder``."""
    report = run_price_load(spark, read_csv_bars(spark, folder))
    return read_price_table(spark, report.prices_path)


def quarantined_bars_query(spark: SparkSession, root: str) -> DataFrame:
    """Current bars that fail validation, with file, load time and reason."""
    return bars_src.quarantined(read_bars(spark, root))


def default_as_of(prices_df: DataFrame) -> dt.date:
    """The day after the last session present (one scalar to the driver); without
    any session, the day after :data:`NO_SESSION`."""
    last = prices_df.agg(F.max("date")).first()[0] or NO_SESSION
    return last + dt.timedelta(days=1)


def last_session(bars_df: DataFrame, days: int = 30) -> dt.date:
    """The last date with a valid bar. Only the newest ``days`` of deliveries are
    resolved for it; the whole history only if none of those is valid. Without any
    valid bar it is :data:`NO_SESSION`."""
    newest = bars_df.agg(F.max("date")).first()[0] or NO_SESSION
    recent = bars_df.where(F.col("date") >= F.lit(newest - dt.timedelta(days=days)))
    return (bars_src.price_table(recent).agg(F.max("date")).first()[0]
            or bars_src.price_table(bars_df).agg(F.max("date")).first()[0] or NO_SESSION)


def append_session(spark: SparkSession, bars_df: DataFrame, table: str,
                   as_of: dt.date) -> int:
    """Append the bars of [as_of - 1 day, as_of) whose keys are not stored yet.

    Idempotent: a rerun or a replayed file finds its keys stored and adds
    nothing.  The job looks back one day only, so a missed day stays missing.
    Returns the number of rows appended.
    """
    day = F.lit(as_of).cast("date")
    incoming = (bars_src.price_table(
        bars_df.where((F.col("date") >= F.date_sub(day, 1)) & (F.col("date") < day))))
    stored = store.read_stored(spark, table)
    if stored is not None:
        first = as_of - dt.timedelta(days=1)
        # the year predicate prunes the table's year partitions
        keys = (stored.where((F.col("year") >= first.year) & (F.col("date") >= F.lit(first)))
                .select("date", "ticker"))
        incoming = incoming.join(keys, ["date", "ticker"], "left_anti")
    incoming = incoming.persist()
    added = incoming.count()
    if added:
        # one session's bars: a single file in its year folder
        store.append_to_table(incoming.withColumn("year", F.year("date")).coalesce(1), table, ["year"])
    incoming.unpersist()
    return added


def session_index(prices_df: DataFrame) -> DataFrame:
    """Distinct sessions numbered in date order.

    One row per trading day, so its size is bounded by the calendar (about
    252 rows a year) and not by the number of tickers; the single-partition
    numbering window and the broadcasts of it rely on that bound.
    """
    sessions = prices_df.select("date").distinct()
    return sessions.withColumn("session", F.row_number().over(Window.orderBy("date")))


def price_history_coverage(prices_df: DataFrame) -> DataFrame:
    """Per ticker: first/last session, bars, sessions missing inside the span
    (halts show here) and the last close."""
    sessions = F.broadcast(session_index(prices_df))
    per = (prices_df.groupBy("ticker")
           .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.count(F.lit(1)).alias("bars"),
                F.max_by("close", "date").alias("last_close")))
    first = sessions.select(F.col("date").alias("first_date"), F.col("session").alias("s1"))
    last = sessions.select(F.col("date").alias("last_date"), F.col("session").alias("s2"))
    return (per.join(first, "first_date").join(last, "last_date")
            .select("ticker", "first_date", "last_date", "bars",
                    (F.col("s2") - F.col("s1") + 1 - F.col("bars")).alias("missing"),
                    "last_close"))


def daily_log_returns(prices_df: DataFrame) -> DataFrame:
    """ln(adj_close) difference with the previous row when that row is the
    immediately preceding session; NULL on the first row and across gaps."""
    return daily_log_returns_for(prices_df, None)


def daily_log_returns_for(prices_df: DataFrame, tickers: DataFrame | None) -> DataFrame:
    """Log returns of the given tickers only (all when None).  The session
    calendar always comes from the whole price table."""
    sessions = F.broadcast(session_index(prices_df))
    w = Window.partitionBy("ticker").orderBy("date")
    x = prices_df.select("date", "ticker", "adj_close")
    if tickers is not None:
        x = x.join(tickers.select("ticker"), "ticker", "left_semi")
    x = x.join(sessions, "date")
    consecutive = F.lag("session").over(w) == F.col("session") - 1
    value = F.log(F.col("adj_close")) - F.log(F.lag("adj_close").over(w))
    return x.select("date", "ticker", F.when(consecutive, value).alias("log_return"))


def close_matrix(prices_df: DataFrame) -> DataFrame:
    """Wide matrix of adjusted closes: one row per session, one column per
    ticker.  Only for display and export; every job keeps the long form."""
    tickers = sorted(row.ticker for row in prices_df.select("ticker").distinct().collect())  # the column names
    # Dealt by date while the rows are still narrow: a task then holds the wide rows of its own dates only.
    rows = prices_df.select("date", "ticker", "adj_close").repartition("date")
    return rows.groupBy("date").pivot("ticker", tickers).agg(F.first("adj_close"))


def one_year_return(prices_df: DataFrame, as_of: dt.date | None = None,
                    days: int = 370) -> DataFrame:
    """Trailing price return from the first and last close of the window
    [as_of - days, as_of); a single bar gives 0."""
    as_of = as_of or default_as_of(prices_df)
    day = F.lit(as_of).cast("date")
    window = prices_df.where((F.col("date") >= F.date_sub(day, days)) & (F.col("date") < day))
    first = F.min_by("close", "date")
    last = F.max_by("close", "date")
    return (window.groupBy("ticker")
            .agg(first.alias("first_close"), last.alias("last_close"))
            .withColumn("return_1y", (F.col("last_close") - F.col("first_close")) / F.col("first_close")))


# --------------------------------------------------------------------------
# Query functions over a folder of raw tables
# --------------------------------------------------------------------------

def load_report_query(spark: SparkSession, root: str) -> DataFrame:
    """The counts a load reports, as one row: rows read, exact repeats,
    corrected keys, quarantined keys and stored keys."""
    return bars_src.load_counts(bars_src.current_bars_with_stats(read_bars(spark, root)))


def price_history_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    """First and last session, bars and missing sessions per ticker."""
    return price_history_coverage(prices_once(spark, root))


def daily_log_returns_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns on the shared session calendar, NULL across gaps."""
    return daily_log_returns(prices_once(spark, root))


def close_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted closes pivoted to one column per ticker (display and export only)."""
    return close_matrix(prices_once(spark, root))


def one_year_return_query(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Trailing 370-day close-to-close return per ticker as of the day after the last session (or ``as_of``).
    The date filter reaches the scan, so only that year of bars is resolved."""
    as_of = as_of or last_session(read_bars(spark, root)) + dt.timedelta(days=1)
    return one_year_return(prices(spark, root), as_of)


def run_daily_append(spark: SparkSession, bars_df: DataFrame, table: str,
                     as_of: dt.date) -> int:
    """The nightly append against a stored price table.

    When the table does not exist yet it is seeded with every validated bar
    before ``as_of - 1 day`` (the initial load); then the session of
    ``[as_of - 1 day, as_of)`` is appended idempotently.
    """
    if store.latest_version(spark, table) is None:
        seed = bars_src.price_table(bars_df).where(F.col("date") < F.date_sub(F.lit(as_of), 1))
        store.replace_table(price_table_layout(seed), table, ["year"])
    return append_session(spark, bars_df, table, as_of)


def append_daily_prices_query(spark: SparkSession, root: str,
                              as_of: dt.date | None = None) -> DataFrame:
    """Seed a fresh price table, append the session before ``as_of`` and
    return the stored table (every validated bar before ``as_of``)."""
    raw = read_bars(spark, root)
    as_of = as_of or default_as_of(raw)
    table = run_folder(spark, PRICE_TABLE)
    run_daily_append(spark, raw, table, as_of)
    return read_price_table(spark, store.latest_version(spark, table))
