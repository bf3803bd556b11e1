"""Awkward input with hand-written results: zero and flat prices, odd white space,
values of the wrong kind, tables of many files, and failed rebuilds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, tables
from tickframe.functions.columns import normalize_symbol
from tickframe.operators.clustering import seeded_lloyd
from tickframe.operators.indicators import daily_indicators
from tickframe.operators.metrics import ljung_box
from tickframe.plans import features as fp
from tickframe.sources import fundamentals, listings, store
from tickframe.streaming import jobs

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(60)]


def test_zero_open_is_null_on_its_row_and_a_flat_ticker_has_no_standardised_atr(spark):
    rows = [(day, "ZERO", 0.0 if k == 30 else 10.0 + k % 3, 14.0 + k % 4, 9.0, 11.0 + k % 2, 11.0 + k % 2, 5) for k, day in enumerate(DAYS)]
    rows += [(day, "FLAT", 10.1, 10.4, 9.9, 10.1, 10.1, 5) for day in DAYS]
    prices = spark.createDataFrame(rows, "date date, ticker string, open double, high double, low double, "
                                         "close double, adj_close double, volume long")
    got = daily_indicators(prices).toPandas()
    zero, flat = got[got.ticker == "ZERO"], got[got.ticker == "FLAT"]
    assert zero[zero.garman_klass_vol.isna()].date.tolist() == [DAYS[30]]
    assert flat.atr.isna().all() and flat.macd.isna().all() and zero.atr.notna().any()


def test_an_empty_centre_moves_alone():
    # made-up points, all nearest to the centre at 0: it moves to the mean of all four, 12.5,
    # and the empty centre to 18; 15 then stays, though it would leave a mean without the 18
    x = np.array([[3.0], [14.0], [15.0], [18.0]])
    assert seeded_lloyd(x, np.array([[0.0], [100.0]]), max_iter=1).tolist() == [0, 0, 0, 0]
    assert seeded_lloyd(x, np.array([[0.0], [100.0]]), max_iter=2).tolist() == [0, 0, 0, 1]


def test_constant_series_has_no_autocorrelation_statistic(spark):
    rows = [(day, "A", 0.1) for day in DAYS[:37]] + [(day, "B", float(k % 5)) for k, day in enumerate(DAYS[:37])]
    got = {r.ticker: r for r in ljung_box(spark.createDataFrame(rows, "date date, ticker string, value double"), ["ticker"]).collect()}
    assert (got["A"].n, got["A"].q_stat, got["A"].p_value) == (37, None, None)
    assert got["B"].q_stat > 0


def test_white_space_of_any_kind_is_trimmed(spark):
    frame = spark.createDataFrame([("\tab.c \n",), (" X ",)], "s string")
    assert [r[0] for r in frame.select(normalize_symbol("s")).collect()] == ["AB-C", "X"]
    cells = "".join(f"<th>{h}</th>" for h in listings.EXPECTED_HEADERS)
    values = {"Symbol": "AB.C&nbsp;", "Security": "A&nbsp; B", "GICS Sector": "&nbsp;"}
    row = "".join(f"<td>{values.get(h, '')}</td>" for h in listings.EXPECTED_HEADERS)
    page = [(1, "u", dt.datetime(2024, 1, 1), f"<table><tr>{cells}</tr><tr>{row}</tr></table>")]
    got = listings.parse_constituent_pages(spark.createDataFrame(page, "page_id long, url string, fetched_at timestamp, html string"))
    assert [(r.ticker, r.security, r.sector) for r in got.collect()] == [("AB-C", "A B", None)]


def test_only_strings_count_as_sector(spark):
    rows = [("A", dt.datetime(2024, 1, 1), '{"sector": 5, "industry": "Tools"}'), ("B", dt.datetime(2024, 1, 1), '{"sector": "5"}')]
    got = fundamentals.company_info_fields(spark.createDataFrame(rows, "ticker string, fetched_at timestamp, info string"))
    assert {r.ticker: (r.sector, r.industry) for r in got.collect()} == {"A": (None, "Tools"), "B": ("5", None)}


@pytest.mark.parametrize("query", [jobs.stream_price_ingest_query, jobs.stream_monthly_dollar_volume_query])
def test_streams_read_a_table_of_many_files(spark, query, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    spark.read.parquet(os.path.join(tables("sf0.001"), "bars.parquet")).repartition(4).write.parquet(f"{folder}/bars.parquet")
    keys = ["month", "ticker"] if "month" in query.__name__ else ["date", "ticker"]
    assert_frames_match(query(spark, folder).toPandas(), query(spark, tables("sf0.001")).toPandas(), keys)


def test_feature_table_survives_a_failed_rebuild(spark, scratch_dir, monkeypatch):
    root = tables("sf0.001")
    price_store = jobs.PriceStore(tempfile.mkdtemp(dir=scratch_dir))
    table, write = f"{tempfile.mkdtemp(dir=scratch_dir)}/features", fp.write_feature_table

    def fail(*_):
        raise RuntimeError("made up for this test: the rebuild fails once")

    monkeypatch.setattr(fp, "write_feature_table", fail)
    with pytest.raises(Exception, match="fails once"):
        jobs.stream_feature_refresh(spark, jobs._bars_as_stream(spark, root), price_store, fp.factor_table(spark, root), table)
    monkeypatch.setattr(fp, "write_feature_table", write)
    jobs.stream_feature_refresh(spark, jobs._bars_as_stream(spark, root), price_store, fp.factor_table(spark, root), table)
    stored = spark.read.parquet(store.latest_version(spark, table))
    assert stored.count() == fp.features_query(spark, root).count() > 0
    assert stored.where(F.col("ticker").isNull()).isEmpty()
