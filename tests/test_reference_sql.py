"""Each job with a reference SQL statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from tributary.plans.reference import REFERENCE_SQL

from rows import duckdb_rows, normalized_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder, small_dir):
    data_dir = small_dir.rsplit("/", 1)[0] + "/" + folder
    job, sql = REFERENCE_SQL[name]
    df = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns
    got = normalized_rows(df.collect())
    want = normalized_rows(expected)
    assert len(got) == len(want)
    assert got == want
