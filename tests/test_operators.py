from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from everthen.functions.columns import with_bucket_index
from everthen.functions.times import ALL_TIME, HOUR, TimeRange, from_micros
from everthen.operators.asof import NO_LAG, Timeline, asof_join
from everthen.operators.latest import latest_per_group
from everthen.operators.lookup import lookup, semi_join
from everthen.operators.neighbours import latest_with_successor, with_latest_preceding
from everthen.operators.percentiles import exact_percentiles
from everthen.operators.skew import SLICE, find_hot_keys, plan_slices
from tests import brute_force
from tests.compare import assert_rows_equal, physical_plan
from tests.small_view import make_df, hour

VERSION_COLUMNS = ["event_timestamp", "created", "v"]
NUM_ROWS = 60_000


@pytest.fixture
def fixed_partitions(as_if_large, configure):
    """Disable AQE and fix the shuffle partition count so that partition sizes expose any skew."""
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )


def _largest_task_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _make_skewed_df(spark, hot_key: str = "0L", hot_position: str = "id") -> DataFrame:
    """Build (k, at) rows, a third of which use the `hot_key` and `hot_position` SQL expressions."""
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, 1 + id % 5000) AS k",
        f"if(id % 3 = 0, {hot_position}, id) AS at",
    )


def _with_last_position(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join (k, at) probes to versions, returning the matched `at` in `found`. `at` is in microseconds."""
    timestamp = from_micros("at")
    return asof_join(
        probes,
        timestamp,
        [Timeline(versions, ["k"], timestamp, struct("at"), {"found": NO_LAG})],
    )


def _generate_history(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = [1, 1, 1, 2, 3, 4]
    created_times = [None, hour(0), hour(1)]
    values = [1.0, 2.0, math.nan, None]
    return [
        (
            rng.choice(keys),
            hour(rng.randrange(60)),
            rng.choice(created_times),
            rng.choice(values),
        )
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("hot_key", "hot_position"),
    [("0L", "id"), ("0L", "30000L"), ("NULL", "id"), ("0L", "NULL")],
    ids=["one key", "one key and instant", "null key", "null time"],
)
def test_asof_join_balances_skewed_probes(
    spark, fixed_partitions, hot_key, hot_position
):
    probes = _make_skewed_df(spark, hot_key, hot_position)
    position = col("at")
    result = _with_last_position(probes, _make_skewed_df(spark))
    assert _largest_task_share(result) < 0.1
    is_expected_match = col("found.at").eqNullSafe(when(isnotnull("k"), position))
    assert result.filter(is_expected_match).count() == NUM_ROWS


def test_partitioning_is_deterministic_across_task_retries(spark, fixed_partitions):
    result = _with_last_position(
        _make_skewed_df(spark, hot_position="30000L").repartition(12),
        _make_skewed_df(spark),
    )
    with_partition_id = result.withColumn("task", spark_partition_id())
    original_rows = with_partition_id.collect()
    # Simulate executor loss: Spark unregisters the shuffle outputs that the executor wrote.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(with_partition_id, original_rows)


def test_asof_join_forward_fills_across_slices_without_versions(
    spark, fixed_partitions
):
    versions = make_df(spark, [(0, 10), (0, 50_000)], "k bigint, at bigint")
    position = col("at")
    result = _with_last_position(_make_skewed_df(spark), versions)
    match_ranges = (
        result.filter("k = 0").groupBy("found.at").agg(F.min(position), F.max(position))
    )
    assert_rows_equal(
        match_ranges, [(None, 0, 9), (10, 12, 49_998), (50_000, 50_001, NUM_ROWS - 3)]
    )


def test_versions_at_hot_timestamp_match_from_that_timestamp_onward(
    spark, fixed_partitions
):
    result = _with_last_position(
        _make_skewed_df(spark), _make_skewed_df(spark, hot_position="30000L")
    )
    match_ranges = (
        result.filter("k = 0").groupBy("found.at").agg(F.min("at"), F.max("at"))
    )
    assert_rows_equal(match_ranges, [(None, 0, 29_997), (30_000, 30_000, NUM_ROWS - 3)])


@pytest.mark.parametrize(
    "bounds", [[5], [2, 2, 2], [0, 3, 3, 8], [-1, 1, 2, 3, 5, 8, 2**52 + 1]]
)
def test_bucket_index_counts_bounds_below_value_including_duplicates(spark, bounds):
    values = [*range(-2, 11), 2**52, 2**52 + 1, 2**52 + 2]
    df = make_df(spark, [(value,) for value in [*values, None]], "x bigint")
    expected = [(value, sum(bound < value for bound in bounds)) for value in values]
    assert_rows_equal(
        with_bucket_index(df, "n", col("x"), bounds), [*expected, (None, 0)]
    )


@pytest.mark.parametrize("seed", range(4))
def test_asof_join_with_skew_and_lags_matches_brute_force(
    spark, as_if_large, configure, seed
):
    rng = random.Random(seed)
    configure({"spark.sql.shuffle.partitions": str(rng.choice([4, 16]))})
    times = [
        *map(hour, range(60)),
        *[hour(rng.randrange(60))] * 20,
        *[datetime(9999, 1, 1)] * (seed % 2 * 9),
        None,
    ]
    keys = [1, 1, 1, 2, 2, 3, 4, None]
    lags = {"now": NO_LAG, "earlier": rng.choice([1, 7]) * HOUR}
    versions = [
        (rng.choice(keys), rng.choice(times), rng.random())
        for _ in range(rng.choice([20, 400]))
    ]
    versions = [
        (key, ts, value + (ts - hour(0)) / HOUR / 9 if ts else value)
        for key, ts, value in versions
    ]
    probes = [(rng.choice(keys), rng.choice(times[15:])) for _ in range(300)]

    probes_df = make_df(spark, probes, "k bigint, at timestamp_ntz").repartition(5)
    versions_df = make_df(spark, versions, "k bigint, since timestamp_ntz, v double")
    time_range = TimeRange.spanned_by(probes_df, "at") if seed % 4 < 3 else ALL_TIME
    result = asof_join(
        probes_df,
        col("at"),
        [Timeline(versions_df, ["k"], col("since"), struct("v"), lags)],
        time_range,
    )

    def max_value_as_of(key, ts, lag):
        candidates = [
            row
            for row in versions
            if key is not None and ts is not None and row[0] == key
        ]
        return max(
            (
                value
                for _, since, value in candidates
                if since is None or since <= ts - lag
            ),
            default=None,
        )

    expected = [
        (key, ts, *(max_value_as_of(key, ts, lag) for lag in lags.values()))
        for key, ts in probes
    ]
    assert_rows_equal(result.select("k", "at", "now.v", "earlier.v"), expected)


def test_find_hot_keys_flags_only_keys_above_average_partition_size(
    spark, fixed_partitions
):
    assert (
        find_hot_keys(spark.range(NUM_ROWS).selectExpr("id % 500 AS k"), ["k"]) is None
    )
    hot_keys = find_hot_keys(_make_skewed_df(spark), ["k"])
    assert_rows_equal(
        _make_skewed_df(spark).filter(hot_keys.include_row()).select("k").distinct(),
        [(0,)],
    )


def test_plan_slices_limits_slice_size_and_overhead_for_uneven_hot_keys(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "400"})
    df = spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS k", "id"
    )
    slices = plan_slices([df], ["k"], col("id"))
    (max_slice_size,) = (
        slices.assign(df, col("id"))
        .groupBy("k", SLICE)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert len(slices.hot.hashes) == 101 and max_slice_size < NUM_ROWS / 100
    assert slices.count * len(slices.hot.hashes) < NUM_ROWS / 4


def test_latest_per_group_returns_entire_latest_row(spark):
    rows = _generate_history(1)
    assert_rows_equal(
        latest_per_group(make_df(spark, rows), ["k"], VERSION_COLUMNS),
        brute_force.latest_per_key(rows),
    )


def test_latest_with_successor_deduplicates_and_adds_next_timestamp(spark, either_size):
    rows = _generate_history(2)
    expected = [
        (
            *brute_force.latest_row(row for row in rows if row[:2] == (key, ts)),
            min(
                (row[1] for row in rows if row[0] == key and row[1] > ts), default=None
            ),
        )
        for key, ts in {row[:2] for row in rows}
    ]
    assert_rows_equal(
        latest_with_successor(make_df(spark, rows), ["k"], VERSION_COLUMNS, "next"),
        expected,
    )


def test_latest_with_successor_balances_hot_key(spark, fixed_partitions):
    df = _make_skewed_df(spark).select(
        "k", timestamp_seconds("at").cast("timestamp_ntz").alias("time")
    )
    assert _largest_task_share(latest_with_successor(df, ["k"], ["time"], "next")) < 0.1


@pytest.mark.parametrize(
    "hot_time",
    ["id", "30000L", "id DIV 20000"],
    ids=["one key", "one instant", "three instants"],
)
def test_with_latest_preceding_balances_hot_key(spark, fixed_partitions, hot_time):
    df = spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 3000) AS k",
        f"if(id % 3 = 0, {hot_time}, id) AS at",
        "id",
        "struct(id) AS version",
    )
    result = with_latest_preceding(df, ["k"], "at", "id", "version", "met")
    assert _largest_task_share(result) < 0.1
    previous_id = col("id") - when(col("k") == 0, 3).otherwise(3000)
    assert (
        result.filter(
            col("met.id").eqNullSafe(when(previous_id >= 0, previous_id))
        ).count()
        == NUM_ROWS
    )


def test_lookup_returns_one_row_per_request(spark, either_size):
    lookup_df = make_df(
        spark, [(1, "one"), (2, None), (None, "no key")], "k bigint, name string"
    )
    requests = [(1,)] * 50 + [(2,), (3,), (None,)]
    result = lookup(make_df(spark, requests, "k int"), lookup_df, ["k"])
    assert_rows_equal(
        result, [(key, "one" if key == 1 else None) for (key,) in requests]
    )
    assert_rows_equal(
        semi_join(make_df(spark, requests, "k int"), lookup_df, ["k"]), requests[:51]
    )


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_large_table_lookup_balances_hot_key_without_broadcast(
    spark, fixed_partitions, hot_key
):
    result = lookup(
        _make_skewed_df(spark, hot_key),
        spark.range(6000).selectExpr("id AS k", "id * 2 AS twice"),
        ["k"],
    )
    assert "Broadcast" not in physical_plan(result)
    assert (
        _largest_task_share(result.filter(col("twice").eqNullSafe(col("k") * 2))) < 0.1
    )


def test_exact_percentiles_match_nearest_rank(spark, either_size):
    rng = random.Random(3)
    groups = {
        "spread": [rng.randrange(-(10**15), 10**15) for _ in range(301)],
        "crowded": [rng.choice([-1, 0, 0, 1, 2**18, 2**36]) for _ in range(200)],
        "single": [7],
    }
    df = make_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, x bigint",
    )
    expected = [
        (
            name,
            percent,
            sorted(values)[max(math.ceil(len(values) * percent / 100), 1) - 1],
        )
        for name, values in groups.items()
        for percent in (0, 50, 99, 100)
    ]
    assert_rows_equal(exact_percentiles(df, "name", "x", [0, 50, 99, 100]), expected)


def test_hot_key_threshold_uses_effective_shuffle_partition_count(
    spark, as_if_large, configure
):
    keys_df = spark.range(4000).selectExpr("if(id < 200, 0, id) AS k")
    assert find_hot_keys(keys_df, ["k"]) is None
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "100"})
    assert len(find_hot_keys(keys_df, ["k"]).hashes) == 1
