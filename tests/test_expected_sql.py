"""Each deterministic job equals its expected-result SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import diff_rows, duckdb_rows
from tests.conftest import data_dir
from tripmart import jobs
from tripmart.plans.expected_sql import EXPECTED_SQL


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, name):
    source = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, source)
    want_cols, want = duckdb_rows(EXPECTED_SQL[name], source)
    assert df.columns == want_cols
    got = [tuple(r) for r in df.collect()]
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
