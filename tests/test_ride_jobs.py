"""Check each ride-hailing job that has a reference SQL statement against DuckDB's result for that statement."""

from __future__ import annotations

import pytest

from everthen.rides.catalog import discover_jobs
from tests.compare import assert_matches_sql

JOBS = [
    pytest.param(job.run, job.statement, id=name)
    for name, job in discover_jobs().items()
    if job.statement
]


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_matches_sql_on_service_tables(spark, data_root, job, statement):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_matches_sql_on_edge_cases_with_hot_keys_in_non_utc_session(
    spark, odd_dir, as_if_large, configure, job, statement
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, statement):
    assert_matches_sql(job(spark, empty_dir), statement, empty_dir)
