"""The initial load's stored tables and report."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from helpers import assert_frames_match, duck, tables
from tickframe.plans import prices as pp
from tickframe.session import store_root
from tickframe.sources import store
from tickframe.sources.tables import BARS_SCHEMA, read_bars


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_initial_load_report_and_tables(spark, folder):
    report = pp.run_price_load(spark, read_bars(spark, tables(folder)))
    expected = duck(tables(folder), pp.LOAD_REPORT_SQL).iloc[0]
    assert report.rows_read == expected.rows_read
    assert report.repeated_rows == expected.repeated_rows
    assert report.corrected_keys == expected.corrected_keys
    assert report.quarantined_keys == expected.quarantined_keys
    assert report.stored_keys == expected.stored_keys
    stored = pp.read_price_table(spark, report.prices_path).toPandas()
    assert_frames_match(stored, duck(tables(folder), pp.PRICE_TABLE_SQL), ["date", "ticker"])
    bad = spark.read.parquet(report.quarantine_path).toPandas()
    assert_frames_match(bad, duck(tables(folder), pp.QUARANTINED_BARS_SQL), ["date", "ticker"])
    # the price table is partitioned by year for pruning
    local = report.prices_path.removeprefix("file:")
    assert any(p.startswith("year=") for p in os.listdir(local))


def test_load_report_query_matches_sql(spark):
    got = pp.load_report_query(spark, tables("odd")).toPandas()
    assert_frames_match(got, duck(tables("odd"), pp.LOAD_REPORT_SQL).astype("int64"), ["rows_read"])


def test_stored_prices_are_written_in_few_files_per_year(spark):
    report = pp.run_price_load(spark, read_bars(spark, tables("sf0.01")))
    local = report.prices_path.removeprefix("file:")
    years = [d for d in os.listdir(local) if d.startswith("year=")]
    files = {y: [f for f in os.listdir(os.path.join(local, y)) if f.endswith(".parquet")] for y in years}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # range partitioning on date: each task writes into one or two year folders
    assert sum(len(v) for v in files.values()) <= partitions + len(years)


def test_load_report_is_stored_beside_the_prices(spark, tmp_path):
    report = pp.run_price_load(spark, read_bars(spark, tables("sf0.001")), str(tmp_path))
    stored = store.read_stored(spark, f"{tmp_path}/load_report").first()
    assert stored.asDict() == {name: getattr(report, name) for name in stored.asDict()}


def test_one_year_return_resolves_only_the_last_year(spark):
    plan = pp.one_year_return_query(spark, tables("sf0.001"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(date" in plan.split("PushedFilters")[1]


def test_last_session_skips_days_without_a_valid_bar(spark):
    # made-up bars: the newest ones have no usable close
    rows = [(dt.date(2024, 1, 5), 10.0), (dt.date(2024, 3, 1), 0.0), (dt.date(2024, 3, 4), None)]
    bars = spark.createDataFrame([(day, "AAA", 1.0, 2.0, 1.0, close, close, 5, "X", "f.csv", dt.datetime(2024, 3, 5))
                                  for day, close in rows], BARS_SCHEMA)
    assert pp.last_session(bars) == dt.date(2024, 1, 5)


def test_close_matrix_deals_narrow_rows(spark):
    rows = [(dt.date(2024, 1, d), t, float(d)) for d in (1, 2) for t in ("AA", "BB") if (d, t) != (2, "BB")]
    wide = pp.close_matrix(spark.createDataFrame(rows, "date date, ticker string, adj_close double"))
    assert sorted(map(tuple, wide.collect())) == [(dt.date(2024, 1, 1), 1.0, 1.0), (dt.date(2024, 1, 2), 2.0, None)]
    plan = wide._jdf.queryExecution().sparkPlan().toString() + wide._jdf.queryExecution().executedPlan().toString()
    assert plan.rfind("pivotfirst") < plan.rfind("Exchange")


def test_load_keeps_resolved_bars_in_columns(spark, scratch_dir):
    before = set(glob.glob(f"{store_root(spark).removeprefix('file:')}/resolved_bars-*"))
    bar = (dt.date(2024, 1, 2), "AA", *[1.0] * 5, 7, "X", "a.csv", dt.datetime(2024, 1, 3))
    report = pp.run_price_load(spark, spark.createDataFrame([bar, bar], BARS_SCHEMA), tempfile.mkdtemp(dir=scratch_dir))
    assert (report.rows_read, report.repeated_rows, report.stored_keys) == (2, 1, 1)
    (new,) = set(glob.glob(f"{store_root(spark).removeprefix('file:')}/resolved_bars-*")) - before
    assert spark.read.parquet(new).count() == 1
