"""Vendor CSV files: any column order and case, one batch or a stream."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest

from helpers import assert_frames_match, tables
from tickframe.plans import prices as pp
from tickframe.sources.csv_bars import parse_file, read_csv_bars, stream_csv_bars
from tickframe.streaming import jobs

HEADERS = ["Date", "Ticker", "Open", "High", "Low", "Close", "Adj Close", "Volume", "Exchange", "File Name", "Loaded At"]


@pytest.fixture(scope="module")
def vendor_files():
    """The odd tables' bars as CSV files, each with its own column order and case."""
    folder = tempfile.mkdtemp(prefix="vendor-")
    table = pq.read_table(os.path.join(tables("odd"), "bars.parquet")).rename_columns(HEADERS)
    for k, part in enumerate(pc.unique(pc.utf8_slice_codeunits(table["File Name"], 0, 9)).to_pylist()):
        rows = table.filter(pc.starts_with(table["File Name"], part))
        order = HEADERS[k % 11:] + HEADERS[:k % 11]
        rows = rows.select(order).rename_columns([name.upper() if k % 2 else name.lower() for name in order])
        pcsv.write_csv(rows.combine_chunks(), os.path.join(folder, f"{k}.csv"))
    return folder


def test_import_equals_the_load_of_the_table(spark, vendor_files):
    expected = pp.load_price_history_query(spark, tables("odd")).toPandas()
    assert_frames_match(pp.import_csv_prices(spark, vendor_files).toPandas(), expected, ["date", "ticker"])
    store = jobs.PriceStore(tempfile.mkdtemp(prefix="store-"))
    jobs.stream_price_ingest(spark, stream_csv_bars(spark, vendor_files, 3), store)
    assert_frames_match(jobs.current_prices(spark, store).toPandas(), expected, ["date", "ticker"])


def test_values_that_are_not_numbers_are_null(spark, tmp_path):
    # a made-up delivery with damaged fields
    (tmp_path / "a.csv").write_text(",".join(["Extra", *HEADERS]) + '\nx,2024-01-02,"A, B ",n/a,1e2,,5,0.1,12x,"",f,2024-01-03 01:02:03\n')
    (tmp_path / "b.csv").write_text("")
    row = read_csv_bars(spark, str(tmp_path)).collect()
    assert [tuple(r)[1:9] for r in row] == [("A, B ", None, 100.0, None, 5.0, 0.1, None, "")]
    assert str(row[0].loaded_at) == "2024-01-03 01:02:03" and str(row[0].date) == "2024-01-02"


def test_a_missing_column_is_named():
    with pytest.raises(ValueError, match="x.csv has no column for adj_close, volume"):
        parse_file(b"Date,Ticker,Open,High,Low,Close,Exchange,File Name,Loaded At\n", "x.csv")
    assert isinstance(parse_file(b" \n", "x.csv"), pa.Table)
