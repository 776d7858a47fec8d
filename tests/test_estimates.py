"""Check that sketch-based reports match the exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from everthen.rides import retrieval_reports, source_reports, sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["service", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir) -> str:
    return {"service": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def _query_duckdb(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def _assert_near_ranks(estimates: dict[int, float], values: list[float]) -> None:
    """Assert that each percentile estimate occurs in `values` and has a rank error of at most 0.5%."""
    values = sorted(values)
    for percentile, estimate in estimates.items():
        below = bisect_left(values, estimate)
        at_or_below = bisect_right(values, estimate)
        assert below < at_or_below
        assert below <= len(values) * (percentile + 0.5) / 100 + 1
        assert at_or_below >= len(values) * (percentile - 0.5) / 100 - 1
    assert [estimates[percentile] for percentile in sorted(estimates)] == sorted(
        estimates.values()
    )


def test_feature_quantiles(spark, data_dir):
    report = source_reports.approx_feature_quantiles(spark, data_dir).collect()
    assert len(report) == 35
    for view, name in (
        (view, name)
        for view, source in sql.ONLINE_SOURCES.items()
        for name in source.features
    ):
        values = [
            x
            for (x,) in _query_duckdb(
                data_dir, f"SELECT {name}::DOUBLE x FROM {view} WHERE isfinite(x)"
            )
        ]
        rows = [
            row for row in report if (row.view_name, row.feature_name) == (view, name)
        ]
        assert sorted((row.pct, row.value_count) for row in rows) == [
            (pct, len(values)) for pct in (1, 25, 50, 75, 99)
        ]
        if values:
            _assert_near_ranks({row.pct: row.approx_value for row in rows}, values)
        else:
            assert all(row.approx_value is None for row in rows)


def test_feature_ages(spark, data_dir):
    query = f"""
        SELECT date_trunc('month', e.event_timestamp)::DATE,
            list((epoch_us(e.event_timestamp) - epoch_us(f.event_timestamp)) / 1e6)
        FROM ride_requests e {sql.join_as_of()} WHERE f.event_timestamp IS NOT NULL GROUP BY 1"""
    ages_by_month = dict(_query_duckdb(data_dir, query))
    report = retrieval_reports.approx_feature_age(spark, data_dir).collect()
    expected = [
        (month, pct, len(ages))
        for month, ages in ages_by_month.items()
        for pct in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in report) == sorted(expected)
    for month, ages in ages_by_month.items():
        _assert_near_ranks(
            {
                row.pct: row.approx_age_seconds
                for row in report
                if row.month_start == month
            },
            ages,
        )


def test_key_counts(spark, data_dir):
    report = {
        row[:2]: row
        for row in source_reports.approx_key_counts(spark, data_dir).collect()
    }
    for view, source in sql.ONLINE_SOURCES.items():
        query = f"""
            SELECT date_trunc('month', {source.time})::DATE, list(row({", ".join(source.keys)}))
            FROM {view} WHERE {source.usable} GROUP BY 1 ORDER BY 1"""
        seen_keys = set()
        for month, keys in _query_duckdb(data_dir, query):
            seen_keys.update(keys)
            row = report.pop((view, month))
            assert row.row_count == len(keys)
            assert row.approx_keys == pytest.approx(len(set(keys)), rel=0.05, abs=2)
            assert row.approx_keys_to_date == pytest.approx(
                len(seen_keys), rel=0.05, abs=2
            )
    assert not report


def test_hot_keys(spark, data_dir):
    report = source_reports.approx_hot_keys(spark, data_dir).collect()
    for table in ("driver_hourly_stats", "ride_requests"):
        counts = dict(
            _query_duckdb(
                data_dir,
                f"SELECT driver_id, count(*) FROM {table} WHERE driver_id NOTNULL GROUP BY 1",
            )
        )
        total, rows = sum(counts.values()), [
            row for row in report if row.table_name == table
        ]
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
            row.driver_id for row in rows
        }
        for row in rows:
            assert row.total_rows == total and counts[row.driver_id] >= 0.008 * total
            assert row.approx_rows == pytest.approx(
                counts[row.driver_id], abs=0.002 * total
            )
