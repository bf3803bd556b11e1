"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from helpers import assert_frames_match, tables
from tickframe.__main__ import available_jobs, main
from tickframe.plans import prices as pp


def test_lists_and_runs_a_job(spark, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_feature_table" in listed and "stream_price_ingest" in listed
    assert set(listed) == set(available_jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "coverage")
    assert main(["price_history_coverage", tables("sf0.001"), "--out", out]) == 0
    assert_frames_match(spark.read.parquet(out).toPandas(),
                        pp.price_history_coverage_query(spark, tables("sf0.001")).toPandas(), ["ticker"])
    assert not spark.sparkContext._jsc.sc().isStopped()
