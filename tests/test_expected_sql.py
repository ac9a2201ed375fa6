"""Jobs compared with SQL statements of what they return, run in DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows
from ledgerline.plans import jobs
from ledgerline.plans.expected_sql import EXPECTED_SQL


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    df = getattr(jobs, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(tables, EXPECTED_SQL[name])
    assert df.columns == cols
    problem = same_rows(got, want, rel=1e-9)
    assert problem is None, problem
