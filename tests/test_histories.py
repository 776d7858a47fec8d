"""Check that feature history transformations preserve point-in-time retrieval results."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnull, lit

from everthen.monitoring.validation import quarantine_invalid_rows
from everthen.plans.histories import (
    deduplicate,
    upsert,
    apply_retention,
    build_snapshots,
    build_validity_intervals,
)
from everthen.sources.offline import read_view
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.small_view import make_df, hour, make_view

KEYS = [1, 1, 1, 2, 3, None]
AS_OF_TIMES = [
    hour(hours) + timedelta(microseconds=offset)
    for hours in range(0, 130, 3)
    for offset in (0, 1)
]


def _generate_history(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    event_times = [None, *map(hour, range(0, 100, 3))]
    created_times = [None, hour(0), hour(1)]
    return [
        tuple(
            map(
                rng.choice,
                (KEYS, event_times, created_times, [1.0, 2.0, math.nan, None]),
            )
        )
        for _ in range(120)
    ]


HISTORY = _generate_history(0)


@pytest.fixture(params=[None, timedelta(hours=6)], ids=["unlimited", "six hours"])
def view(request):
    return make_view("unread", ttl=request.param)


def _as_of_matches(rows: list[tuple], view, as_of_times=AS_OF_TIMES) -> list[tuple]:
    matches = (
        (as_of, brute_force.match_as_of(rows, key, as_of, view.ttl))
        for key in set(KEYS)
        for as_of in as_of_times
    )
    return [(as_of, *row) for as_of, row in matches if row]


def test_deduplication_preserves_as_of_results(spark, view):
    deduplicated_rows = (
        deduplicate(make_df(spark, HISTORY), view).drop("version_count").collect()
    )
    assert_rows_equal(
        _as_of_matches(deduplicated_rows, view), _as_of_matches(HISTORY, view)
    )


def test_retention_preserves_as_of_results_from_cutoff_and_is_idempotent(spark, view):
    retained_df = apply_retention(make_df(spark, HISTORY), view, hour(51))
    as_of_times = [as_of for as_of in AS_OF_TIMES if as_of >= hour(51)]
    assert_rows_equal(
        _as_of_matches(retained_df.collect(), view, as_of_times),
        _as_of_matches(HISTORY, view, as_of_times),
    )
    assert_rows_equal(apply_retention(retained_df, view, hour(51)), retained_df)


def test_validity_interval_lookup_matches_as_of_results(spark, either_size, view):
    intervals = build_validity_intervals(make_df(spark, HISTORY), view).collect()
    matches = [
        (as_of, key, start, v)
        for key, start, end, v in intervals
        for as_of in AS_OF_TIMES
        if start <= as_of <= (end or as_of)
    ]
    assert_rows_equal(
        matches,
        [
            (as_of, key, time, v)
            for as_of, key, time, _, v in _as_of_matches(HISTORY, view)
        ],
    )


def test_snapshots_match_as_of_results_for_all_keys(spark, view):
    snapshots_df = build_snapshots(make_df(spark, HISTORY), view, reversed(AS_OF_TIMES))
    assert_rows_equal(
        snapshots_df,
        [
            (as_of, key, time, v)
            for as_of, key, time, _, v in _as_of_matches(HISTORY, view)
        ],
    )


def test_upsert_is_idempotent(spark):
    view = make_view("unread")
    new_rows = _generate_history(1)
    merged_df = upsert(make_df(spark, HISTORY), make_df(spark, new_rows), view)
    assert_rows_equal(
        _as_of_matches(merged_df.drop("change_kind").collect(), view),
        _as_of_matches(HISTORY + new_rows, view),
    )
    assert_rows_equal(
        upsert(merged_df, make_df(spark, new_rows), view),
        merged_df.withColumn("change_kind", lit("same")),
    )


def test_union_of_clean_and_quarantined_rows_equals_source(spark, tmp_path):
    rules = {"null_key": isnull("k"), "too_high": col("v") > 1}
    result = quarantine_invalid_rows(
        make_df(spark, HISTORY),
        rules,
        str(tmp_path / "clean"),
        str(tmp_path / "quarantine"),
    )
    clean_df = read_view(spark, make_view(tmp_path / "clean"))
    assert_rows_equal(clean_df.union(result.offending.drop("reasons")), HISTORY)
    assert {row.reasons for row in result.offending.collect()} == {
        "null_key",
        "too_high",
        "null_key,too_high",
    }
