"""Streaming jobs equal their batch definitions whatever the batch split,
across a restart from the checkpoint, and with a file delivered twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import assert_frames_match, duck, tables
from tickframe.operators import indicators
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.sources import store
from tickframe.sources.tables import BARS_SCHEMA
from tickframe.streaming import jobs

KEY = ["date", "ticker"]


def deliveries(folder: str, parts: int, reverse: bool = False) -> tuple[str, list[str]]:
    """Split a folder's bars into ``parts`` files in load order (or reversed)
    and return a staging folder with the file names, not yet visible to a
    stream.  Only the layout is new; every row is a row of the table."""
    table = pq.read_table(os.path.join(folder, "bars.parquet"))
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending"), ("file_name", "ascending")]))
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    staging = tempfile.mkdtemp(prefix="deliveries-")
    names = []
    order = range(parts)[::-1] if reverse else range(parts)
    for k, i in enumerate(order):
        name = f"part-{k:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(staging, name))
        names.append(name)
    return staging, names


def land(staging: str, names: list[str], inbox: str) -> None:
    """Move files into the stream's folder the way a delivery lands."""
    os.makedirs(inbox, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(staging, n), os.path.join(inbox, n + ".tmp"))
        os.rename(os.path.join(inbox, n + ".tmp"), os.path.join(inbox, n))


def stream_of(spark, inbox: str):
    return jobs.bar_stream(spark, inbox, file_glob="*.parquet", max_files_per_trigger=2)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_price_ingest_equals_batch_load_across_restart_and_replay(spark, folder, scratch_dir):
    staging, names = deliveries(tables(folder), 6)
    inbox = tempfile.mkdtemp(dir=scratch_dir)
    price_store = jobs.PriceStore(tempfile.mkdtemp(dir=scratch_dir))
    land(staging, names[:3], inbox)
    jobs.stream_price_ingest(spark, stream_of(spark, inbox), price_store, compact_every=1)
    land(staging, names[3:], inbox)
    # the second file is delivered again under a new name
    shutil.copy(os.path.join(staging, names[1]), os.path.join(inbox, "again-" + names[1]))
    jobs.stream_price_ingest(spark, stream_of(spark, inbox), price_store)
    actual = jobs.current_prices(spark, price_store).toPandas()
    expected = duck(tables(folder), pp.PRICE_TABLE_SQL)
    assert_frames_match(actual, expected, KEY)
    bad = jobs.current_quarantine(spark, price_store).toPandas()
    assert_frames_match(bad, duck(tables(folder), pp.QUARANTINED_BARS_SQL), KEY)


def test_monthly_dollar_volume_stream(spark, scratch_dir):
    staging, names = deliveries(tables("odd"), 5, reverse=True)
    inbox = tempfile.mkdtemp(dir=scratch_dir)
    out = tempfile.mkdtemp(dir=scratch_dir)
    land(staging, names[:2], inbox)
    jobs.stream_monthly_dollar_volume(spark, stream_of(spark, inbox), out)
    land(staging, names[2:], inbox)
    jobs.stream_monthly_dollar_volume(spark, stream_of(spark, inbox), out)
    actual = jobs.monthly_dollar_volume_view(spark, out).toPandas()
    expected = duck(tables("odd"), jobs.MONTHLY_DOLLAR_VOLUME_SQL)
    assert_frames_match(actual, expected, ["month", "ticker"])


def test_bar_quality_stream(spark, scratch_dir):
    staging, names = deliveries(tables("odd"), 4, reverse=True)
    inbox = tempfile.mkdtemp(dir=scratch_dir)
    out = tempfile.mkdtemp(dir=scratch_dir)
    land(staging, names[:1], inbox)
    jobs.stream_bar_quality_counts(spark, stream_of(spark, inbox), out)
    land(staging, names[1:], inbox)
    jobs.stream_bar_quality_counts(spark, stream_of(spark, inbox), out)
    actual = jobs.bar_quality_view(spark, out).toPandas()
    expected = duck(tables("odd"), jobs.BAR_QUALITY_COUNTS_SQL)
    assert_frames_match(actual, expected, ["file_name"])


@pytest.mark.parametrize("reverse", [False, True])
def test_daily_indicator_stream_equals_batch(spark, scratch_dir, reverse):
    staging, names = deliveries(tables("odd"), 5, reverse=reverse)
    inbox = tempfile.mkdtemp(dir=scratch_dir)
    out = tempfile.mkdtemp(dir=scratch_dir)
    land(staging, names[:2], inbox)
    jobs.stream_daily_indicators(spark, stream_of(spark, inbox), out)
    land(staging, names[2:], inbox)
    jobs.stream_daily_indicators(spark, stream_of(spark, inbox), out)
    actual = jobs.daily_indicators_view(spark, out).toPandas()
    batch = indicators.daily_indicators(pp.prices(spark, tables("odd")))
    cols = ["date", "ticker", "rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high", "dollar_volume"]
    assert_frames_match(actual[cols], batch.select(*cols).toPandas(), KEY, rtol=1e-8)


def test_feature_refresh_stream_equals_batch_build(spark, scratch_dir):
    staging, names = deliveries(tables("sf0.001"), 3)
    inbox = tempfile.mkdtemp(dir=scratch_dir)
    price_store = jobs.PriceStore(tempfile.mkdtemp(dir=scratch_dir))
    table = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "features")
    factors = fp.factor_table(spark, tables("sf0.001"))
    land(staging, names, inbox)
    jobs.stream_feature_refresh(spark, stream_of(spark, inbox), price_store, factors, table)
    first = store.latest_version(spark, table)
    # a run with no new files, or with a file delivered again, leaves the table as it is
    jobs.stream_feature_refresh(spark, stream_of(spark, inbox), price_store, factors, table)
    shutil.copy(os.path.join(staging, names[0]), os.path.join(inbox, "again-" + names[0]))
    jobs.stream_feature_refresh(spark, stream_of(spark, inbox), price_store, factors, table)
    assert store.latest_version(spark, table) == first
    actual = spark.read.parquet(first).toPandas()
    expected = fp.features_query(spark, tables("sf0.001")).toPandas()
    assert_frames_match(actual, expected, KEY, rtol=1e-9)


def test_compaction_keeps_the_current_prices(spark, scratch_dir):
    staging, names = deliveries(tables("odd"), 6, reverse=True)
    inbox = tempfile.mkdtemp(dir=scratch_dir)
    price_store = jobs.PriceStore(tempfile.mkdtemp(dir=scratch_dir))
    land(staging, names, inbox)
    jobs.stream_price_ingest(spark, stream_of(spark, inbox), price_store, compact_every=2)
    assert store.latest_version(spark, price_store.base) is not None
    actual = jobs.current_prices(spark, price_store).toPandas()
    assert_frames_match(actual, duck(tables("odd"), pp.PRICE_TABLE_SQL), KEY)


def made_up_bars(spark, folder: str) -> None:
    """Three years of two tickers, one bar a month, the last one delivered twice."""
    rows = [(dt.date(2020 + m // 12, m % 12 + 1, 5), ticker, *[10.0 + m % 7] * 5, 1000, "X", f"{m}.csv", dt.datetime(2023, 1, 1))
            for m in range(36) for ticker in ("AA", "BB")]
    spark.createDataFrame([*rows, rows[-1]], BARS_SCHEMA).coalesce(1).write.parquet(folder)


@pytest.mark.parametrize("job", ["stream_bar_quality_counts", "stream_daily_indicators", "stream_monthly_dollar_volume"])
def test_a_ticker_is_one_key_of_the_state(spark, scratch_dir, job):
    inbox, out = f"{tempfile.mkdtemp(dir=scratch_dir)}/bars", tempfile.mkdtemp(dir=scratch_dir)
    made_up_bars(spark, inbox)
    getattr(jobs, job)(spark, jobs.bar_stream(spark, inbox), out)
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert state.count() == 2
    assert [f.dataType.simpleString() for f in state.schema["value"].dataType["groupState"].dataType] == ["binary"]


@pytest.mark.parametrize("job, view", [("stream_daily_indicators", "daily_indicators_view"),
                                       ("stream_monthly_dollar_volume", "monthly_dollar_volume_view")])
def test_rows_of_a_single_batch_are_read_without_a_shuffle(spark, scratch_dir, job, view):
    inbox, out = f"{tempfile.mkdtemp(dir=scratch_dir)}/bars", tempfile.mkdtemp(dir=scratch_dir)
    made_up_bars(spark, inbox)
    getattr(jobs, job)(spark, jobs.bar_stream(spark, inbox), out)
    once = getattr(jobs, view)(spark, out)
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    assert once.count() == 72
    again = f"{tempfile.mkdtemp(dir=scratch_dir)}/bars"
    made_up_bars(spark, again)
    land(again, [name for name in os.listdir(again) if name.endswith(".parquet")], inbox)
    getattr(jobs, job)(spark, jobs.bar_stream(spark, inbox), out)
    assert getattr(jobs, view)(spark, out).count() == 72
