"""Queries with expected-result SQL give the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from orderwell import jobs
from orderwell.oracle import expected_sql
from tests.conftest import rows_of

TABLES = ["export_rows", "legacy_export_rows", "export_files", "rule_terms"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_query_matches_expected_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    cols, expected = duck_rows(data_dir, expected_sql()[name])
    got = getattr(jobs, name)(spark, data_dir)
    # The statement gives every column except load stamps, which depend on the run.
    assert [c for c in got.columns if c in cols] == cols
    assert all(c.endswith("_loaded_at") for c in got.columns if c not in cols)
    assert rows_of(got.collect(), cols) == rows_of(expected, cols)
