"""Every job with a reference SQL statement matches it, on regular and on dirty data."""

from __future__ import annotations

import pytest

from spendlens import jobs
from spendlens.operators.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck
from tests.conftest import data_dir

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections():
    return {s: duck(data_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, connections, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    problems = diff(df, connections[scale], REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)
