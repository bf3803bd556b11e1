"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickframe.session import build_session

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickframe-tests-")
    session = build_session("local[4]", 4, app_name="tickframe-tests",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tickframe-scratch-")
