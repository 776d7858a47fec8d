"""Test reports on small synthetic inputs against hand-computed results, covering every label and inclusive boundary."""

from __future__ import annotations

import math
import shutil
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from everthen.functions.times import DAY, HOUR
from everthen.functions.times import MICROSECOND as TICK
from everthen.rides import (
    retrieval,
    retrieval_reports,
    serving,
    source_reports,
    streams,
)
from everthen.rides.repository import NOW, QUARTER_START
from tests.compare import assert_rows_equal

YEAR = timedelta(days=365)
NOON = datetime(2024, 6, 10, 12)
NAN = math.nan
# Column order of the test row tuples, by table. Tables not listed here use their schema order.
COLUMNS = {
    "ride_requests": [
        "request_id",
        "driver_id",
        "event_timestamp",
        "rider_id",
        "zone_id",
    ]
}


@pytest.fixture
def run(spark, empty_dir, tmp_path):
    """Return a helper that runs a job on tables containing only the given rows. Omitted columns are null."""

    def run_with_rows(job, **rows_by_table):
        shutil.copytree(empty_dir, tmp_path / "tables")
        for name, rows in rows_by_table.items():
            schema = pq.read_schema(path := tmp_path / "tables" / f"{name}.parquet")
            records = [dict(zip(COLUMNS.get(name, schema.names), row)) for row in rows]
            pq.write_table(pa.Table.from_pylist(records, schema), path)
        return job(spark, str(tmp_path / "tables"))

    return run_with_rows


def test_online_read_ttl(run):
    online_rows = [
        (1, NOON - YEAR, None, 0.5),
        (2, NOON - YEAR - TICK, None, 0.5),
        (3, NOON + DAY, None, None, 0.25, 4),
    ]
    lookups = [(1, pos, NOON, key) for pos, key in enumerate([1, 2, 3, 4, None])]
    assert_rows_equal(
        run(
            serving.online_read_ttl, online_drivers=online_rows, online_lookups=lookups
        ).drop("lookup_id", "pos"),
        [
            (1, "present", NOON - YEAR, 0.5, None, None),
            (2, "expired", NOON - YEAR - TICK, None, None, None),
            (3, "present", NOON + DAY, None, 0.25, 4),
            (4, "missing", None, None, None, None),
            (None, "missing", None, None, None, None),
        ],
    )


def test_online_read_subset(run):
    rate_ref = "driver_hourly_stats:conv_rate"
    requests = [
        (1, None),
        (1, [rate_ref, rate_ref, None, "zone_conditions:surge"]),
        (1, []),
        (1, [rate_ref.upper()]),
        (None, [rate_ref]),
    ]
    lookups = [
        (1, pos, NOON, key, None, refs) for pos, (key, refs) in enumerate(requests)
    ]
    result_df = run(
        serving.online_read_subset,
        online_drivers=[(1, NOON, None, 0.5, None, 7)],
        online_lookups=lookups,
    )
    assert_rows_equal(
        result_df.drop("lookup_id"),
        [
            (0, "conv_rate", True, 0.5, NOON),
            (0, "acc_rate", True, None, NOON),
            (0, "avg_daily_trips", True, 7.0, NOON),
            (1, "conv_rate", True, 0.5, NOON),
            (4, "conv_rate", False, None, None),
        ],
    )


def test_online_hit_rates(run):
    midnight = datetime(2024, 6, 11)
    lookups = [
        (1, 0, NOON, 1),
        (1, 1, NOON, 1),
        (1, 2, NOON, None),
        (2, 0, midnight - TICK, 2),
        (3, 0, midnight, 9),
    ]
    assert_rows_equal(
        run(
            serving.online_hit_rates,
            online_drivers=[(1, NOON), (2, NOON - 2 * YEAR)],
            online_lookups=lookups,
        ),
        [
            (date(2024, 6, 10), 2, 4, 2, 3, 0.75, NOON - 2 * YEAR),
            (date(2024, 6, 11), 1, 1, 1, 0, 0.0, None),
        ],
    )


def test_online_offline_audit(run):
    end = QUARTER_START
    source_rows = [(key, end, end, NAN) for key in (1, 3, 4, 5, 6)] + [
        (2, end + TICK),
        (6, end + TICK),
        (None, end),
    ]
    online_rows = [
        (2, NOON),
        (3, end, None, NAN),
        (4, end, end + TICK, NAN),
        (5, end, end, None),
        (6, end, end, NAN),
    ]
    assert_rows_equal(
        run(
            serving.online_offline_audit,
            driver_hourly_stats=source_rows,
            online_drivers=online_rows,
        ),
        [(1, "missing", None, end), (2, "orphan", NOON, None)]
        + [
            (key, status, end, end)
            for key, status in enumerate(["stale", "ahead", "differs", "equal"], 3)
        ],
    )


def test_feature_ref_usage(run):
    valid_ref = "zone_conditions:surge"
    invalid_refs = {
        "a:b:c": "malformed",
        ":surge": "malformed",
        "": "malformed",
        "rider_profiles:tier": "unknown_view",
    }
    invalid_refs |= {
        f"{valid_ref} ": "unknown_feature",
        "zone_conditions:pickups": "unknown_feature",
    }
    requests = [
        (1, 0, [valid_ref, valid_ref, None]),
        (1, 1, [valid_ref, *invalid_refs]),
        (2, 0, [valid_ref]),
        (3, 0, []),
        (4, 0, None),
    ]
    assert_rows_equal(
        run(
            serving.feature_ref_usage,
            online_lookups=[
                (lookup_id, pos, NOON, 1, 1, refs) for lookup_id, pos, refs in requests
            ],
        ),
        [
            (valid_ref, "ok", 3, 2),
            *((ref, status, 1, 1) for ref, status in invalid_refs.items()),
        ],
    )


def test_retrieval_match_audit(run):
    source_rows = [(1, NOON, None), (1, NOON, NOON + HOUR), (2, None, NOON)]
    cases = [
        (None, None, "null_key"),
        (1, None, "null_time"),
        (2, NOON, "unknown_key"),
        (1, NOON - TICK, "too_early"),
    ]
    cases += [
        (1, NOON, "hindsight"),
        (1, NOON + HOUR, "matched"),
        (1, NOON + YEAR, "matched"),
    ]
    cases += [(1, NOON + YEAR + TICK, "expired")]
    requests = [(request_id, key, ts) for request_id, (key, ts, _) in enumerate(cases)]
    audit_df = run(
        retrieval_reports.retrieval_match_audit,
        driver_hourly_stats=source_rows,
        ride_requests=requests,
    )
    source_timestamps = [(None, None)] * 4 + [(NOON, NOON + HOUR)] * 4
    assert_rows_equal(
        audit_df,
        [
            (ts, i, key, status, *source_timestamps[i])
            for i, (key, ts, status) in enumerate(cases)
        ],
    )


def test_retrieval_scan_ranges(run):
    start, end = NOON - 12 * HOUR, NOON + DAY
    ranges_df = run(
        retrieval_reports.retrieval_scan_ranges,
        ride_requests=[(1, 1, NOON), (2, None, end), (3, 1, None)],
        zone_conditions=[
            (None, ts) for ts in (start - TICK, start, end, end, end + TICK, None)
        ],
        vehicle_checks=[("A", datetime(1970, 1, 1)), ("A", None)],
    )
    expected = [("zone_conditions", start, 6, 3), ("vehicle_checks", None, 2, 1)]
    expected += [
        ("driver_hourly_stats", NOON - YEAR, 0, 0),
        ("driver_zone_stats", NOON - 30 * DAY, 0, 0),
    ]
    expected += [("rider_profiles", NOON - 180 * DAY, 0, 0)]
    assert_rows_equal(ranges_df, [(view, NOON, end, *rest) for view, *rest in expected])


def test_retrieval_chained_keys(run):
    profiles = [
        (1, NOON - 180 * DAY, 0, 0.0, 10),
        (2, NOON - 180 * DAY - TICK, 0, 0.0, 10),
        (3, NOON, 0, 0.0, 11),
    ]
    profiles += [(4, NOON - DAY, 0, 0.0, 10), (4, NOON, 0, 0.0, None)]
    zones = [
        (10, NOON - 12 * HOUR, None, 1.5),
        (11, NOON - 12 * HOUR - TICK, None, 2.5),
        (12, NOON, None, 9.0),
    ]
    requests = [(rider_id, None, NOON, rider_id, 12) for rider_id in (1, 2, 3, 4)]
    rows_by_table = {
        "rider_profiles": profiles,
        "zone_conditions": zones,
        "ride_requests": requests,
    }
    result_df = run(retrieval.retrieval_chained_keys, **rows_by_table)
    assert_rows_equal(
        result_df.select(result_df.columns[2:]),
        [(1, 10, 1.5), (2, None, None), (3, 11, None), (4, None, None)],
    )


def test_ttl_coverage_sweep(run):
    ages = [-TICK, 0 * HOUR, HOUR, HOUR + TICK, DAY, YEAR, YEAR + TICK]
    requests = [(1, 1, NOON + age) for age in ages] + [(2, None, NOON)]
    match_counts_by_ttl = {1: 2, 12: 3, 24: 4, 168: 4, 720: 4, 8760: 5, 0: 6}
    assert_rows_equal(
        run(
            retrieval_reports.ttl_coverage_sweep,
            driver_hourly_stats=[(1, NOON)],
            ride_requests=requests,
        ),
        [
            (ttl_hours, 8, match_count, match_count / 8)
            for ttl_hours, match_count in match_counts_by_ttl.items()
        ],
    )


def test_training_serving_skew(run):
    midnight = datetime(2024, 6, 10)
    source_rows = [
        (1, midnight, midnight, 0.25),
        (1, NOON, NOON, 0.75),
        (2, midnight, None, 0.5),
        (3, midnight, None, NAN),
    ]
    source_rows += [
        (4, midnight, midnight + TICK, 0.5),
        (5, NOON - 2 * YEAR, None, 0.5),
    ]
    requests = [(key, key, NOON) for key in range(1, 7)] + [
        (7, 6, NOON + DAY),
        (8, 1, None),
    ]
    assert_rows_equal(
        run(
            retrieval_reports.training_serving_skew,
            driver_hourly_stats=source_rows,
            ride_requests=requests,
        ),
        [(date(2024, 6, 10), 6, 3, 0.25), (date(2024, 6, 11), 1, 0, None)],
    )


def test_view_freshness(run):
    zones = [
        (1, NOW - 12 * HOUR),
        (2, NOW - 12 * HOUR - TICK),
        (2, NOW + TICK),
        (3, NOW),
        (4, NOW - DAY),
        (None, NOW),
    ]
    assert_rows_equal(
        run(
            source_reports.view_freshness,
            zone_conditions=zones,
            vehicle_checks=[("A", NOW - 9 * YEAR)],
        ),
        [
            ("zone_conditions", 4, 2, 43_200.0, NOW),
            ("vehicle_checks", 1, 0, 9 * 365 * 86_400.0, NOW - 9 * YEAR),
        ]
        + [
            (view, 0, 0, None, None)
            for view in ("driver_hourly_stats", "driver_zone_stats", "rider_profiles")
        ],
    )


def test_feature_profile(run):
    zones = [
        (None, None, None, surge)
        for surge in (-1.0, -1.0, 5.0, 5.0, None, NAN, -math.inf)
    ]
    profile_df = run(source_reports.feature_profile, zone_conditions=zones)
    assert profile_df.count() == 7
    assert_rows_equal(
        profile_df.filter("view_name = 'zone_conditions'").drop("view_name"),
        [
            ("surge", 1, 2, 4, -1.0, 5.0, 2.0, 3.0),
            ("open_requests", 7, 0, 0, None, None, None, None),
        ],
    )


def test_feature_drift(run):
    new_year = datetime(2024, 1, 1)
    source_rows = [(None, new_year - TICK, None, 0.0)] * 8 + [
        (1, new_year, None, rate) for rate in (1.0, 0.875)
    ] * 4
    source_rows += [(1, new_year, None, rate) for rate in (-1.0, 1.5, NAN, None)] + [
        (1, new_year - YEAR - TICK, None, 0.5)
    ]
    drift_df = run(source_reports.feature_drift, driver_hourly_stats=source_rows)
    assert drift_df.count() == 24
    # Baseline proportions are 9/16 in one bin and 1/16 in each of the other seven.
    # January has the 9/16 in a different bin; February has 1/8 in every bin.
    january_psi = math.log(9)
    february_psi = 7 / 16 * math.log(9 / 2) + 7 / 16 * math.log(2)
    assert_rows_equal(
        drift_df.filter("feature_name = 'conv_rate' AND month(month_start) < 3").drop(
            "feature_name"
        ),
        [(date(2024, 1, 1), 8, 8, january_psi), (date(2024, 2, 1), 0, 8, february_psi)],
    )


def test_source_lag_report(run):
    source_rows = [
        (None, NOON, NOON + lag) for lag in (-TICK, 0 * DAY, DAY, DAY + TICK)
    ] + [(1, NOON), (1, None, NOON)]
    assert_rows_equal(
        run(source_reports.source_lag_report, driver_hourly_stats=source_rows),
        [(date(2024, 6, 1), 4, 1, 1, 0.0, 86_400.000001, 86_400.000001)],
    )


def test_source_conflicts(run):
    source_rows = [
        (1, NOON, None, 0.5),
        (1, NOON, None, 0.5),
        (1, NOON, None, None),
        (1, NOON, NOON, NAN),
    ]
    source_rows += [
        (1, NOON, NOON, NAN),
        (2, NOON, NOON, NAN),
        (2, NOON, NOON, None),
        (None, NOON),
        (None, NOON, None, 1.0),
    ]
    assert_rows_equal(
        run(source_reports.source_conflicts, driver_hourly_stats=source_rows),
        [(1, NOON, None, 3, 2, False), (2, NOON, NOON, 2, 2, True)],
    )


def test_stream_expiry_alerts(run):
    ttl = 12 * HOUR
    zones = [
        (1, NOON),
        (1, NOON + ttl),
        (1, NOON + DAY + TICK),
        (1, NOW - ttl),
        (2, NOW - ttl - TICK),
    ]
    zones += [(2, NOW + TICK), (None, NOON), (3, None)]
    assert_rows_equal(
        run(streams.stream_expiry_alerts, zone_conditions=zones),
        [
            (1, NOON + ttl, NOON + DAY, NOON + DAY + TICK),
            (1, NOON + DAY + TICK, NOON + DAY + ttl + TICK, NOW - ttl),
            (2, NOW - ttl - TICK, NOW - TICK, None),
        ],
    )


def test_stream_ingest_metrics(run):
    writes = [
        (1, 7, NOON, 1, NOON - DAY),
        (3, 8, NOON + HOUR - TICK, 2, NOON),
        (4, 8, NOON + HOUR, 2, NOON),
    ]
    writes += [(2, 7, NOON, 1, NOON - DAY - TICK)] * 2
    assert_rows_equal(
        run(streams.stream_ingest_metrics, driver_writes=writes),
        [(NOON, 4, 3, 2, 2, 1, NOON), (NOON + HOUR, 1, 1, 1, 1, 0, NOON)],
    )


def test_stream_online_serving(run):
    writes = [
        (1, 1, NOON, 1, NOW, None, None),
        (2, 1, NOON + HOUR, 1, NOON, None, 0.75),
        (3, 1, NOON + TICK, 2, NOON),
    ]
    requests = [(NOON - TICK, 1), (NOON, 1), (NOON + DAY, 1), (NOON, 2), (NOON, None)]
    result_df = run(
        streams.stream_online_serving,
        driver_writes=writes,
        online_drivers=[(1, NOON - YEAR, None, 0.5)],
        online_lookups=[(1, pos, *row) for pos, row in enumerate(requests)],
    )
    assert_rows_equal(
        result_df.select("pos", "found", "event_timestamp", "conv_rate"),
        [(0, True, NOON - YEAR, 0.5), (1, True, NOW, None), (2, True, NOW, None)]
        + [(3, False, None, None), (4, False, None, None)],
    )
