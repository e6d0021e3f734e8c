"""Every deterministic job equals its DuckDB reference SQL, row for row.

The reference SQL is written independently of the Spark plans, so the two
check each other. Columns holding the run time are left out.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from payerlake import jobs
from payerlake.plans.reference_sql import REFERENCE_SQL, WITH_RUN_TIME

CASES = [(name, sql, ()) for name, sql in REFERENCE_SQL.items()] + [
    (name, sql, tuple(drop)) for name, (sql, drop) in WITH_RUN_TIME.items()
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql, drop):
    source = f"{data_dir}/{folder}"
    if not os.path.isdir(source):
        pytest.skip(f"{source} is missing")
    expected = duckdb_rows(source, sql, drop)
    actual = spark_rows(getattr(jobs, name)(spark, source), drop)
    assert diff(actual, expected) == ""
