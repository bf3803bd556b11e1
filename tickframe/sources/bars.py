"""From delivered bar files to the current, validated daily price table.

A (date, ticker) can arrive several times: exact repeats, late backfills and
corrections.  The vendor's current value is the delivery with the latest
``loaded_at`` (ties: the greatest ``file_name``).  The current bar is then
validated; bad bars go to quarantine with a reason and never reach the
price table, so the two outputs partition the keys of the input.

Resolution is one hash aggregate on (date, ticker) with a partial
(map-side) ``max_by``: the hot venue or a hot ticker only shortens rows per
key, it never concentrates a key, because a key holds at most a handful of
deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import finite, normalize_symbol

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
PRICE_TABLE_COLUMNS = ["date", "ticker", "open", "high", "low", "close",
                       "adj_close", "volume", "exchange"]
QUARANTINE_COLUMNS = ["date", "ticker", "file_name", "loaded_at", "close",
                      "adj_close", "high", "low", "reason"]


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Normalise symbols and turn NaN or infinite prices into NULL."""
    return bars.select(
        "date",
        normalize_symbol("ticker").alias("ticker"),
        *[finite(c).alias(c) for c in PRICE_COLUMNS],
        "volume", "exchange", "file_name", "loaded_at",
    )


# Delivery order: the latest load wins, then the greatest file name; the
# remaining fields only make a tie between different rows of one file
# deterministic (NULL lowest), identically in every job that resolves bars.
DELIVERY_ORDER = ["loaded_at", "file_name", "exchange", *PRICE_COLUMNS, "volume"]


def delivery_order() -> F.Column:
    """The struct whose maximum is a key's current delivery."""
    return F.struct(*DELIVERY_ORDER)


def resolve_current(normalized: DataFrame, with_stats: bool = False) -> DataFrame:
    """One row per (date, ticker): the latest delivery (``DELIVERY_ORDER``).

    The aggregate runs partially on the map side before the shuffle, so a
    hot group of repeated copies (a file delivered many times) collapses to
    one row per key in every map task and can never pile up in one reducer.
    Grouping on (ticker, date) leaves the output sorted by ticker and date,
    the order every per-ticker consumer asks for.

    ``with_stats`` adds the key's row count, distinct rows and distinct
    price versions (a handful each), for the load report.
    """
    aggs = [F.max(delivery_order()).alias("b")]
    extra = []
    if with_stats:
        row = F.struct(*[c for c in normalized.columns if c not in ("date", "ticker")])
        aggs += [F.count(F.lit(1)).alias("rows"),
                 F.size(F.collect_set(row)).alias("distinct_rows"),
                 F.size(F.collect_set(F.struct(*PRICE_COLUMNS))).alias("versions")]
        extra = ["rows", "distinct_rows", "versions"]
    return (normalized.groupBy("ticker", "date").agg(*aggs)
            .select("date", "ticker", *[f"b.{c}" for c in (*PRICE_COLUMNS, "volume", "exchange", "file_name", "loaded_at")],
                    *extra))


def rejection_reason() -> F.Column:
    """Why a current bar is rejected, or NULL when it is valid."""
    bad_close = (F.col("close").isNull() | F.col("adj_close").isNull()
                 | (F.col("close") <= 0) | (F.col("adj_close") <= 0))
    return (F.when(bad_close, F.lit("bad_close"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low")))


def classify(current: DataFrame) -> DataFrame:
    """Add the validation reason (NULL for a valid bar)."""
    return current.withColumn("reason", rejection_reason())


def current_bars(bars: DataFrame) -> DataFrame:
    """Resolved current bars with their validation reason (NULL when valid)."""
    return classify(resolve_current(normalize_bars(bars)))


def price_table(bars: DataFrame) -> DataFrame:
    """The validated daily price table P: one row per (date, ticker)."""
    return (current_bars(bars).where(F.col("reason").isNull())
            .select(*PRICE_TABLE_COLUMNS))


def quarantined(bars: DataFrame) -> DataFrame:
    """Current bars that fail validation, with file, load time and reason."""
    return (current_bars(bars).where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def split_current(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified current bars into (prices, quarantine)."""
    prices = current.where(F.col("reason").isNull()).select(*PRICE_TABLE_COLUMNS)
    bad = current.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return prices, bad


def load_counts(current_with_stats: DataFrame) -> DataFrame:
    """Counts reported by a load, from the classified per-key statistics of
    :func:`current_bars_with_stats`: rows read, exact repeats, corrected
    keys, quarantined keys and stored keys."""
    return current_with_stats.agg(
        F.sum("rows").alias("rows_read"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("corrected_keys"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_keys"),
        F.count_if(F.col("reason").isNull()).alias("stored_keys"),
    )


def current_bars_with_stats(bars: DataFrame) -> DataFrame:
    """Classified current bars with the per-key statistics of the load report."""
    return classify(resolve_current(normalize_bars(bars), with_stats=True))
