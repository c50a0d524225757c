"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from spendlens.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=8, app_name="spendlens-tests")
    s.sparkContext.setLogLevel("OFF")
    if not s.conf.get("spark.checkpoint.dir", None):
        # Tests run in local mode; give the session a scratch folder of its own.
        folder = tempfile.mkdtemp(prefix="spendlens-test-")
        s.sparkContext.setCheckpointDir(folder)
    yield s
    s.stop()
