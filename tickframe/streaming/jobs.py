"""Structured Streaming jobs over delivered bar files.

Bars arrive as files (daily, backfill and correction deliveries).  Every
job reads them with the file source, so progress lives in a checkpoint
folder and a restart resumes at the first unfinished micro-batch.  Sinks
are ``foreachBatch`` writers that put each batch's output in a new folder
under its batch id; a batch re-run after a failure writes the same rows
again, which the per-key readers resolve away, so nothing is overwritten.

Stores are merge-on-read: readers resolve the latest version per key over
all batch folders, which is the same aggregate a full load runs, so the
result does not depend on how the files were split into batches.

* price ingest: upsert by (date, ticker), later ``loaded_at`` wins; bad
  bars are reported per batch and drop out of the price view;
* feature refresh: after a batch with new bars, rebuild the feature table
  from the current prices and replace it (whole-history statistics make an
  incremental update impossible);
* monthly dollar volume, delivery quality and daily indicators: stateful
  per key (``applyInPandasWithState``), emitting the key's current values.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickframe.plans import features as fp
from tickframe.plans.prices import PRICE_TABLE_SQL
from tickframe.session import run_folder, table_path
from tickframe.sources import bars as bars_src
from tickframe.sources import store
from tickframe.sources.tables import BARS_SCHEMA
from tickframe.streaming import state as st

BATCH_COLUMN = "batch_id"


def tie_columns() -> list:
    """Columns the stateful streams need to order deliveries like the batch jobs."""
    return ["exchange", "open", "high", "low", "close", "adj_close",
            F.col("volume").cast("double").alias("volume")]


# ---------------------------------------------------------------------------
# Source and sink helpers
# ---------------------------------------------------------------------------

def bar_stream(spark: SparkSession, source: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered bar files under ``source`` as a stream, with the bars schema.
    ``file_glob`` limits which file names count as deliveries."""
    reader = spark.readStream.schema(BARS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new folder of its own.  A batch
    replayed after a failure has the same rows, so a second attempt only
    repeats rows that every reader resolves per key; nothing is ever
    overwritten or deleted."""
    attempt = uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """Every batch written below ``folder`` with its batch id, or None."""
    fs, path, _ = store._fs(spark, folder)
    if not fs.exists(path):
        return None
    return (spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, attempt string").parquet(folder)
            .drop("attempt"))


def latest_per_key(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """The most recent batch's row for each key, of batches that hold a key once each."""
    log = read_batches(spark, folder, schema)
    fs, written, _ = store._fs(spark, f"{folder}/{BATCH_COLUMN}=*/attempt=*")
    if len(fs.globStatus(written)) == 1:  # every key is there once
        return log.drop(BATCH_COLUMN)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    # one aggregate a column: Spark hashes numbers and dates but would sort structs
    return log.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in values])


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool = True,
               output_mode: str = "append") -> None:
    """Run ``sink`` on every micro-batch; with ``available_now`` consume what
    has arrived and stop (a scheduled catch-up run)."""
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Price ingest (merge-on-read upsert)
# ---------------------------------------------------------------------------

DELIVERY_SCHEMA = ("date date, ticker string, open double, high double, low double, "
                   "close double, adj_close double, volume bigint, exchange string, "
                   "file_name string, loaded_at timestamp_ntz, reason string")


class PriceStore:
    """Folders of a streaming price store below ``root``: per-batch delivery
    folders, per-batch quarantine reports, compacted base versions and the
    stream checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.deliveries = f"{self.root}/deliveries"
        self.quarantine = f"{self.root}/quarantine"
        self.base = f"{self.root}/base"
        self.checkpoint = f"{self.root}/_checkpoint"


def ingest_batch(batch: DataFrame, price_store: PriceStore, batch_id: int) -> int:
    """Resolve a batch to one delivery per key and append it to the store;
    its rejected bars also go to the batch's quarantine report.  Returns
    the number of keys in the batch."""
    current = bars_src.current_bars(batch).persist()
    n = current.count()
    if n:
        write_batch(current, price_store.deliveries, batch_id)
        write_batch(current.where(F.col("reason").isNotNull()).select(*bars_src.QUARANTINE_COLUMNS),
                    price_store.quarantine, batch_id)
    current.unpersist()
    return n


def _base(spark: SparkSession, price_store: PriceStore) -> tuple[DataFrame | None, int]:
    """The newest compacted base and the last batch id it covers (-1: none)."""
    version = store.latest_version(spark, price_store.base)
    if version is None:
        return None, -1
    through = int(version.rsplit("-through-", 1)[1])
    return spark.read.schema(DELIVERY_SCHEMA).parquet(version), through


def current_deliveries(spark: SparkSession, price_store: PriceStore, before: int | None = None,
                       keys: DataFrame | None = None) -> DataFrame | None:
    """The latest delivery per key over the compacted base and the batches
    written after it (older batch folders are pruned by their batch id),
    optionally only batches with an id below ``before``, and only the
    (date, ticker) in ``keys``: other dates are then never read, and other
    keys leave before anything is resolved."""
    base, through = _base(spark, price_store)
    log = read_batches(spark, price_store.deliveries, DELIVERY_SCHEMA)
    parts = []
    if base is not None:
        parts.append(base)
    if log is not None:
        later = F.col(BATCH_COLUMN) > through
        if before is not None:
            later &= F.col(BATCH_COLUMN) < before
        parts.append(log.where(later).drop(BATCH_COLUMN))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if keys is not None:
        first, last = keys.agg(F.min("date"), F.max("date")).first()
        rows = rows.where(F.col("date").between(first, last)).join(keys, ["date", "ticker"], "left_semi")
    payload = F.struct(*[c for c in rows.columns if c not in ("date", "ticker")])
    return (rows.groupBy("date", "ticker").agg(F.max_by(payload, bars_src.delivery_order()).alias("b"))
            .select("date", "ticker", "b.*"))


def compact(spark: SparkSession, price_store: PriceStore, through_batch: int) -> str | None:
    """Write the resolved deliveries up to ``through_batch`` as a new base
    version; later reads resolve only the batches after it.  Nothing is
    deleted: old batch folders stay for the retention policy."""
    base, through = _base(spark, price_store)
    if through_batch <= through:
        return None
    log = read_batches(spark, price_store.deliveries, DELIVERY_SCHEMA)
    parts = [p for p in [base, None if log is None else
                         log.where((F.col(BATCH_COLUMN) > through) & (F.col(BATCH_COLUMN) <= through_batch))
                         .drop(BATCH_COLUMN)] if p is not None]
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    payload = F.struct(*[c for c in rows.columns if c not in ("date", "ticker")])
    resolved = (rows.groupBy("date", "ticker").agg(F.max_by(payload, bars_src.delivery_order()).alias("b"))
                .select("date", "ticker", "b.*"))
    path = f"{price_store.base}/v={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}" \
           f"-through-{through_batch}"
    resolved.write.mode("errorifexists").parquet(path)
    return path


def current_prices(spark: SparkSession, price_store: PriceStore) -> DataFrame | None:
    """The price table as of the last finished batch."""
    current = current_deliveries(spark, price_store)
    if current is None:
        return None
    return current.where(F.col("reason").isNull()).select(*bars_src.PRICE_TABLE_COLUMNS)


def current_quarantine(spark: SparkSession, price_store: PriceStore) -> DataFrame | None:
    """Current bars of the store that fail validation, with their reason: a
    bad bar leaves quarantine as soon as a later valid delivery replaces it."""
    current = current_deliveries(spark, price_store)
    if current is None:
        return None
    return current.where(F.col("reason").isNotNull()).select(*bars_src.QUARANTINE_COLUMNS)


def stream_price_ingest(spark: SparkSession, stream: DataFrame, price_store: PriceStore,
                        available_now: bool = True, compact_every: int | None = None) -> None:
    """Ingest bar files as they land; every ``compact_every`` batches the
    store is compacted so reads resolve a bounded number of batch folders."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, price_store, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, price_store, batch_id)
    run_stream(stream, sink, price_store.checkpoint, available_now)


# ---------------------------------------------------------------------------
# Feature refresh
# ---------------------------------------------------------------------------

def changes_store(batch: DataFrame, before: DataFrame | None) -> bool:
    """Whether any delivery of the batch replaces the stored one of its key
    (a new key, or a later delivery); a replayed file changes nothing."""
    current = bars_src.current_bars(batch)
    if before is None:
        return not current.isEmpty()
    stored = before.select("date", "ticker", bars_src.delivery_order().alias("stored"))
    newer = (current.select("date", "ticker", bars_src.delivery_order().alias("incoming"))
             .join(stored, ["date", "ticker"], "left")
             .where(F.col("stored").isNull() | (F.col("incoming") > F.col("stored"))))
    return not newer.isEmpty()


def stream_feature_refresh(spark: SparkSession, stream: DataFrame, price_store: PriceStore,
                           factors: DataFrame, feature_table: str,
                           available_now: bool = True) -> None:
    """Ingest each batch, then rebuild and replace the feature table when
    the batch changed the stored prices; a batch without new bars (empty,
    or a file delivered again) leaves the table as it is.  A batch that runs
    again after a failed rebuild is compared with earlier batches only, so
    its own stored rows don't hide that the rebuild is still due."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        compacted = _base(spark, price_store)[1] >= batch_id
        keys = bars_src.normalize_bars(batch).select("date", "ticker")
        changed = compacted or changes_store(batch, current_deliveries(spark, price_store, batch_id, keys))
        ingest_batch(batch, price_store, batch_id)
        if changed:
            prices = current_prices(spark, price_store)
            fp.write_feature_table(fp.build_features(prices, factors), feature_table)
    run_stream(stream, sink, price_store.checkpoint, available_now)


# ---------------------------------------------------------------------------
# Stateful streams
# ---------------------------------------------------------------------------

def stream_monthly_dollar_volume(spark: SparkSession, stream: DataFrame, folder: str,
                                 available_now: bool = True) -> None:
    """Keep per-ticker monthly bar counts and dollar volume current as bar files arrive; a later delivery of a day replaces the earlier one's contribution."""
    staged = bars_src.normalize_bars(stream).select(
        "ticker", F.unix_date("date").alias("day"), "loaded_at", "file_name",
        bars_src.rejection_reason().isNull().alias("valid"), *tie_columns())
    totals = staged.groupBy("ticker").applyInPandasWithState(
        st.monthly_dollar_volume_state, st.MONTHLY_OUTPUT, st.STATE, "update",
        GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/totals", batch_id)
    run_stream(totals, sink, f"{folder}/_checkpoint", available_now, "update")


def monthly_dollar_volume_view(spark: SparkSession, folder: str) -> DataFrame:
    """The current monthly totals: each key's latest emission, months without valid bars left out."""
    latest = latest_per_key(spark, f"{folder}/totals", st.MONTHLY_OUTPUT, ["month", "ticker"])
    return latest.where(F.col("bars") > 0).select("month", "ticker", "bars", "dollar_volume",
                                                  "null_volume")


def stream_bar_quality_counts(spark: SparkSession, stream: DataFrame, folder: str,
                              available_now: bool = True) -> None:
    """Count, per delivered file, rows, repeats, late bars, corrections and invalid bars as files arrive."""
    norm = bars_src.normalize_bars(stream)
    staged = norm.select(
        "ticker", F.unix_date("date").alias("day"), "loaded_at",
        F.coalesce("volume", F.lit(st.NO_VOLUME)).alias("volume"), *bars_src.PRICE_COLUMNS, "exchange", "file_name",
        (F.col("date") < F.date_sub(F.to_date("loaded_at"), 1)).alias("late"),
        bars_src.rejection_reason().isNotNull().alias("invalid"))
    counts = staged.groupBy("ticker").applyInPandasWithState(
        st.bar_quality_state, st.QUALITY_OUTPUT, st.STATE, "update",
        GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/per_key", batch_id)
    run_stream(counts, sink, f"{folder}/_checkpoint", available_now, "update")


def bar_quality_view(spark: SparkSession, folder: str) -> DataFrame:
    """The current per-file delivery counts."""
    latest = latest_per_key(spark, f"{folder}/per_key", st.QUALITY_OUTPUT, ["ticker", "file_name"])
    return (latest.groupBy("file_name")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ["rows", "repeated", "late", "corrections", "invalid"]],
                 F.min("first_loaded").alias("first_loaded_at")))


def stream_daily_indicators(spark: SparkSession, stream: DataFrame, folder: str,
                            available_now: bool = True) -> None:
    """Keep RSI, Garman-Klass, Bollinger bands and dollar volume current per bar from per-ticker state."""
    norm = bars_src.normalize_bars(stream)
    staged = norm.select(
        "ticker", F.unix_date("date").alias("day"), "loaded_at", "file_name",
        bars_src.rejection_reason().isNull().alias("valid"), *tie_columns())
    rows = staged.groupBy("ticker").applyInPandasWithState(
        st.daily_indicator_state, st.INDICATOR_OUTPUT, st.STATE, "update",
        GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/rows", batch_id)
    run_stream(rows, sink, f"{folder}/_checkpoint", available_now, "update")


def daily_indicators_view(spark: SparkSession, folder: str) -> DataFrame:
    """The current per-bar indicators: each key's latest emission, deleted bars left out."""
    latest = latest_per_key(spark, f"{folder}/rows", st.INDICATOR_OUTPUT, ["day", "ticker"])
    return latest.where(~F.col("deleted")).select(
        F.date_from_unix_date("day").alias("date"), "ticker", "rsi", "garman_klass_vol", "bb_low", "bb_mid",
        "bb_high", "dollar_volume")


# ---------------------------------------------------------------------------
# Query functions: stream the bars table of a folder of raw tables
# ---------------------------------------------------------------------------

def _bars_as_stream(spark: SparkSession, root: str) -> DataFrame:
    """The bars table as a stream, whether it is one file or a folder of part files."""
    path = table_path(root, "bars")
    fs, at, _ = store._fs(spark, path)
    if fs.getFileStatus(at).isDirectory():
        return bar_stream(spark, path)
    return bar_stream(spark, root, file_glob="bars.parquet")


def stream_price_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bars table into a fresh price store and return its current prices."""
    price_store = PriceStore(run_folder(spark, "price_stream"))
    stream_price_ingest(spark, _bars_as_stream(spark, root), price_store)
    return current_prices(spark, price_store)


def stream_feature_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bars table, rebuilding the feature table after each batch that changes prices; return the last version."""
    price_store = PriceStore(run_folder(spark, "price_stream"))
    table = run_folder(spark, fp.FEATURE_TABLE)
    stream_feature_refresh(spark, _bars_as_stream(spark, root), price_store,
                           fp.factor_table(spark, root), table)
    return spark.read.parquet(store.latest_version(spark, table))


def stream_monthly_dollar_volume_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bars table into monthly dollar-volume totals."""
    folder = run_folder(spark, "monthly_dollar_volume_stream")
    stream_monthly_dollar_volume(spark, _bars_as_stream(spark, root), folder)
    return monthly_dollar_volume_view(spark, folder)


def stream_bar_quality_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bars table into per-file delivery counts."""
    folder = run_folder(spark, "bar_quality_stream")
    stream_bar_quality_counts(spark, _bars_as_stream(spark, root), folder)
    return bar_quality_view(spark, folder)


def stream_daily_indicators_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bars table into per-bar indicators."""
    folder = run_folder(spark, "daily_indicators_stream")
    stream_daily_indicators(spark, _bars_as_stream(spark, root), folder)
    return daily_indicators_view(spark, folder)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the final results over the whole bars table.
# ---------------------------------------------------------------------------

MONTHLY_DOLLAR_VOLUME_SQL = f"""
SELECT last_day(date) AS month, ticker, count(*) AS bars,
       sum(adj_close * volume / 1e6) FILTER (WHERE volume IS NOT NULL) AS dollar_volume,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM ({PRICE_TABLE_SQL}) GROUP BY ALL
"""

BAR_QUALITY_COUNTS_SQL = """
WITH n AS (
  SELECT date, replace(upper(trim(ticker)), '.', '-') AS ticker,
         CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
         volume, exchange, file_name, loaded_at
  FROM bars
), flagged AS (
  SELECT n.*,
         EXISTS (SELECT 1 FROM n s
                 WHERE s.date = n.date AND s.ticker = n.ticker AND s.loaded_at < n.loaded_at
                   AND (s.open, s.high, s.low, s.close, s.adj_close)
                       IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.adj_close)) AS corrected,
         row_number() OVER (PARTITION BY date, ticker, open, high, low, close, adj_close, volume, exchange,
                                         loaded_at ORDER BY file_name) AS copy
  FROM n
)
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE copy > 1) AS repeated,
       count(*) FILTER (WHERE date < CAST(loaded_at AS DATE) - 1) AS late,
       count(*) FILTER (WHERE corrected) AS corrections,
       count(*) FILTER (WHERE close IS NULL OR adj_close IS NULL OR close <= 0 OR adj_close <= 0
                        OR high < low) AS invalid,
       min(loaded_at) AS first_loaded_at
FROM flagged GROUP BY file_name
"""
