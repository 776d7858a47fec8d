from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    TimestampNTZType,
)

from everthen import (
    Entity,
    Feature,
    FeatureStore,
    FeatureView,
    FileSource,
    OnDemandView,
    SpanLog,
    Tracer,
)
from everthen.plans.materialization import catch_up, get_watermark, read_run_log
from everthen.plans.serving import unpivot_features, read_requested_features
from everthen.rides import sql
from everthen.rides.retrieval_reports import operation_tracing, trace_retrieval_frames
from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb, count_scanned_rows
from tests.small_view import append_parquet_file, make_df, hour, make_view

HISTORY = [
    (1, hour(1), hour(1), 1.0),
    (1, hour(10), hour(10), 2.0),
    (1, hour(10), None, 9.0),
    (1, hour(20), hour(20), None),
    (2, hour(10), hour(10), 3.0),
    (3, hour(15), hour(15), 4.0),
    (None, hour(5), hour(5), 5.0),
    (4, None, hour(5), 6.0),
]


@pytest.fixture
def view(tmp_path):
    return make_view(
        append_parquet_file(tmp_path / "history", HISTORY), ttl=timedelta(days=1)
    )


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that reopens the same store on each call, simulating a new process."""

    def _open_store(*views, **options) -> FeatureStore:
        store = FeatureStore(spark, str(tmp_path / "store"), **options)
        store.apply(views)
        return store

    return _open_store


def _expected_online_rows(end: datetime) -> list[tuple]:
    return brute_force.latest_per_key(
        row for row in HISTORY if row[1] and row[1] <= end
    )


def _parquet_size_bytes(directory: str | Path) -> int:
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def _inject_failure(rows):
    return rows.where(raise_error("stop").cast("boolean"))


def test_store_lifecycle_from_apply_to_teardown(spark, tmp_path):
    now = datetime.now(timezone.utc)
    rows = [(1001, now - timedelta(hours=age), now, 0.5 / age) for age in (1, 2)]
    schema = (
        "driver_id bigint, event_timestamp timestamp, created timestamp, rate float"
    )
    path = append_parquet_file(tmp_path / "drivers", rows, schema)
    source = FileSource(path, "event_timestamp", "created")
    view = FeatureView(
        "drivers",
        ["driver_id"],
        [Feature("rate", FloatType())],
        source,
        ttl=timedelta(days=365),
    )
    store = FeatureStore(spark, str(tmp_path / "store"))

    assert store.apply([Entity("driver_id", LongType()), view]) == {
        "drivers": "created"
    }
    assert store.materialize_incremental(now) == {"drivers": 2}
    online_features = store.get_online_features(["drivers:rate"], [{"driver_id": 1001}])
    assert online_features.to_dict() == {"driver_id": [1001], "rate": [0.5]}
    entities = pd.DataFrame({"driver_id": [1001, 1002], "event_timestamp": [now, now]})
    historical_df = store.get_historical_features(entities, ["drivers:rate"]).to_df()
    assert store.teardown() == store.teardown() == []
    assert store.stored_keys(view) is None and not list(
        (tmp_path / "store").rglob("*.parquet")
    )
    assert_rows_equal(
        historical_df.drop("event_timestamp"), [(1001, 0.5), (1002, None)]
    )


def test_apply_keeps_creates_and_drops_tables(open_store, view):
    other_view = replace(view, name="other")
    offline_view = replace(view, name="offline", online=False)
    open_store(view, other_view).materialize_incremental(hour(30))
    store = open_store()
    assert store.apply([view, offline_view]) == store.apply([view]) == {"stats": "kept"}
    assert [store.stored_keys(name) for name in ("stats", "other", "offline")] == [
        3,
        3,
        None,
    ]
    assert store.apply([view], partial=False) == {"other": "dropped", "stats": "kept"}
    assert store.apply([other_view], delete=[view]) == {
        "stats": "dropped",
        "other": "created",
    }
    assert (
        store.stored_keys(other_view) == 0
        and get_watermark(store.online_table(other_view)) is None
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"features": [Feature("w", DoubleType())]}, "column 'w' is missing"),
        ({"features": [Feature("v", FloatType())]}, "column 'v' is double, not float"),
        ({"name": "refused"}, "the team's own rule"),
        (
            {
                "name": "stats",
                "entities": [Entity("v", DoubleType())],
                "features": [Feature("k", LongType())],
            },
            "other keys",
        ),
    ],
)
def test_invalid_view_aborts_entire_apply(open_store, view, change, complaint):
    def validate_view(candidate_view, rows):
        if candidate_view.name == "refused" and rows.count():
            raise ValueError("the team's own rule")

    store = open_store(view, validators=[validate_view])
    with pytest.raises(ValueError, match=complaint):
        store.apply(
            [replace(view, name="new"), replace(view, **{"name": "unfit", **change})],
            partial=False,
        )
    assert store.stored_keys("stats") == 0 and store.stored_keys("new") is None


def test_feature_schema_change_preserves_rows_and_watermark(open_store, tmp_path):
    schema = "k bigint, event_timestamp timestamp_ntz, created timestamp_ntz, v double, w string"
    old_view = make_view(
        append_parquet_file(
            tmp_path / "wide",
            [(1, hour(1), None, 1.0, "a"), (2, hour(9), None, 2.0, "b")],
            schema,
        )
    )
    open_store(old_view).materialize_incremental(hour(5))
    new_view = replace(old_view, features=[Feature("w", StringType())])
    store = open_store()
    assert store.apply([new_view]) == {"stats": "changed"}
    assert store.materialize_incremental(hour(10)) == {"stats": 1}
    assert_rows_equal(
        store.online_table(new_view).read(),
        [(1, hour(1), None, None), (2, hour(9), None, "b")],
    )


def test_changed_view_requires_apply_before_table_access(open_store, view):
    open_store(view).materialize_incremental(hour(20))
    mapped_source = replace(view.source, field_mapping={"v": "w"})
    store = open_store(
        definitions=[
            replace(view, features=[Feature("w", DoubleType())], source=mapped_source)
        ]
    )
    for operation in (
        store.compact,
        store.online_table(view).read,
        lambda: store.materialize(None, hour(30)),
    ):
        with pytest.raises(ValueError, match="apply its definition first"):
            operation()
    assert_rows_equal(
        open_store(view).online_table(view).read(), _expected_online_rows(hour(20))
    )


def test_materialization_windows_are_start_exclusive_and_order_independent(
    open_store, view
):
    store = open_store(view)
    assert store.materialize(hour(10), hour(20)) == {"stats": 2}
    assert (
        store.materialize(None, hour(10))
        == store.materialize(None, hour(10))
        == {"stats": 4}
    )
    assert_rows_equal(store.online_table(view).read(), _expected_online_rows(hour(20)))
    assert get_watermark(store.online_table(view)) is None
    with pytest.raises(ValueError, match="after its end"):
        store.materialize(hour(2), hour(1))


def test_incremental_runs_resume_after_failure_and_are_logged_once(open_store, view):
    open_store(view).materialize_incremental(hour(10), log_run=True)
    with pytest.raises(Exception, match="stop"):
        open_store(view).materialize_incremental(
            hour(20), hook=_inject_failure, log_run=True
        )
    store = open_store(view)
    online_table = store.online_table(view)
    assert get_watermark(online_table) == hour(10)
    assert_rows_equal(online_table.read(), _expected_online_rows(hour(10)))

    assert [
        store.materialize_incremental(hour(end), log_run=True)["stats"]
        for end in (20, 20, 15, 30)
    ] == [2, 0, 0, 0]
    assert_rows_equal(online_table.read(), _expected_online_rows(hour(20)))
    expected = [
        (hour(10), None, 4, 2, 0, 2),
        (hour(20), hour(10), 2, 1, 1, 3),
        (hour(30), hour(20), 0, 0, 0, 3),
    ]
    assert_rows_equal(read_run_log(online_table), expected)


def test_restart_materializes_only_unfinished_views(open_store, view, tmp_path):
    second_view = make_view(append_parquet_file(tmp_path / "second", HISTORY), "second")
    views = [second_view, view, replace(view, name="offline", online=False)]

    def fail_second_view(rows):
        return (
            _inject_failure(rows)
            if second_view.source.path in rows.inputFiles()[0]
            else rows
        )

    with pytest.raises(Exception, match="stop"):
        open_store(*views).materialize_incremental(hour(20), hook=fail_second_view)
    assert open_store(*views).materialize_incremental(hour(20)) == {
        "stats": 0,
        "second": 6,
    }


def test_catch_up_loads_late_arriving_rows(open_store, view):
    store = open_store(view)
    store.materialize_incremental(hour(12))
    late_rows = [
        (2, hour(10), hour(13), 30.0),
        (5, hour(2), hour(14), 50.0),
        (1, hour(3), hour(14), 0.0),
    ]
    append_parquet_file(Path(view.source.path), late_rows)
    online_table = store.online_table(view)
    for _ in range(2):
        assert catch_up(online_table, created_after=hour(12)) == 3
        assert_rows_equal(
            online_table.read(),
            brute_force.latest_per_key(_expected_online_rows(hour(12)) + late_rows),
        )
    assert get_watermark(online_table) == hour(12)


def test_online_writes_are_order_independent_and_idempotent(spark, tmp_path, view):
    batches = [HISTORY[:2], HISTORY[2:], HISTORY[:2]]
    for i, permutation in enumerate(
        itertools.islice(itertools.permutations(batches), 0, 4, 3)
    ):
        store = FeatureStore(spark, str(tmp_path / f"store-{i}"))
        row_counts = []
        store.apply([view])
        for batch in permutation:
            store.online_write_batch(
                view, make_df(spark, batch), progress=row_counts.append
            )
        assert sorted(row_counts) == [2, 2, 4]
        assert_rows_equal(
            store.online_table(view).read(), _expected_online_rows(hour(20))
        )


def test_online_write_accepts_records_without_created_timestamp(open_store, view):
    store = open_store(view)
    assert store.online_write_batch(view, []) == 0
    assert (
        store.online_write_batch(view, [{"k": 1, "event_timestamp": hour(1), "v": 1}])
        == 1
    )
    assert_rows_equal(store.online_table(view).read(), [(1, hour(1), None, 1.0)])
    with pytest.raises(ValueError, match=r"lack the columns \['v'\]"):
        store.online_write_batch(view, [{"k": 1, "event_timestamp": hour(2)}])


def test_compaction_removes_only_expired_keys(open_store, view):
    store = open_store(view)
    for end in (10, 20):
        store.materialize_incremental(hour(end))
    online_table = store.online_table(view)
    size_before = _parquet_size_bytes(online_table.table.path)
    open_store(view).compact(as_of=hour(39))
    assert len(online_table.table.contents().parts) == 1 and get_watermark(
        online_table
    ) == hour(20)
    assert _parquet_size_bytes(online_table.table.path) < size_before
    assert_rows_equal(
        online_table.read(),
        [row for row in _expected_online_rows(hour(20)) if row[0] != 2],
    )


def test_online_read_preserves_key_order_and_reports_misses(
    open_store, either_size, view
):
    store = open_store(view)
    store.materialize_incremental(hour(20))
    keys = [3, 9, 1, None, 3]
    assert store.online_read(view, [{"k": key} for key in keys]).to_dict() == {
        "k": keys,
        "found": [True, False, True, False, True],
        "event_timestamp": [hour(15), None, hour(20), None, hour(15)],
        "v": [4.0, None, None, None, 4.0],
    }
    without_features = store.online_read(view, [{"k": 2}], requested_features=[])
    assert without_features.to_df().columns == ["k", "found", "event_timestamp"]
    assert store.online_read(view, []).to_dict()["found"] == []


def test_point_lookup_skips_irrelevant_files(spark, configure, open_store, view):
    configure({"spark.sql.adaptive.enabled": "false"})
    store = open_store(view)
    store.materialize_incremental(hour(20))
    store.online_write_batch(
        view, make_df(spark, [(key, hour(1), None, 0.0) for key in range(100, 1100)])
    )
    result = store.get_online_features(["stats:v"], [{"k": 3}, {"k": 2}])
    assert (
        result.to_dict()["v"] == [4.0, 3.0] and count_scanned_rows(result.to_df()) < 20
    )


def test_on_demand_view_is_consistent_online_and_offline(open_store, view):
    plus_view = OnDemandView(
        "plus",
        ["stats:v", "x"],
        [Feature("sum", DoubleType())],
        lambda c: {"sum": c["stats:v"] + c["x"]},
    )
    store = open_store(view, plus_view)
    store.materialize_incremental(hour(20))
    entities = pd.DataFrame({"k": [2], "x": [10], "event_timestamp": [hour(20)]})
    assert store.get_online_features(["plus:sum"], entities).to_dict()["sum"] == [13.0]
    assert store.get_historical_features(entities, ["plus:sum"]).to_dict()[
        "plus__sum"
    ] == [13.0]


@pytest.mark.parametrize(
    ("reference", "row", "complaint"),
    [
        ("stats:w", {"k": 1}, "unknown feature"),
        ("stats:v", {"id": 1}, "lack the columns"),
        ("cold:v", {"k": 1}, "not online"),
    ],
)
def test_rejects_invalid_online_reads(open_store, view, reference, row, complaint):
    with pytest.raises(ValueError, match=complaint):
        open_store(view, replace(view, name="cold", online=False)).get_online_features(
            [reference], [row]
        )


def test_every_operation_emits_span_despite_failing_receiver(
    spark, open_store, view, tmp_path
):
    with SpanLog(spark, str(tmp_path / "spans")) as span_log:
        store = open_store(view, tracer=Tracer([lambda span: 1 / 0, span_log]))
        store.materialize_incremental(hour(10))
        with pytest.raises(Exception, match="stop"):
            store.materialize_incremental(hour(20), hook=_inject_failure)
        store.get_historical_features(
            make_df(spark, HISTORY).drop("v"), ["stats:v"]
        ).to_arrow()
    spans = span_log.read().orderBy("started_at").collect()
    assert [(span.operation, span.view_name, span.outcome) for span in spans] == [
        ("validate", "stats", "ok"),
        ("apply", "stats", "ok"),
        ("materialize", "stats", "ok"),
        ("materialize", "stats", "error"),
        ("retrieve", "stats", "ok"),
    ]
    assert "stop" in spans[3].error and all(span.duration_seconds > 0 for span in spans)


def test_traced_ride_job_emits_one_span_per_operation(spark, odd_dir):
    spans = operation_tracing(spark, odd_dir).select(
        "operation", "view_name", "outcome", "error"
    )
    operations = ["validate", "apply", "materialize", "retrieve"]
    assert_rows_equal(
        spans,
        [(operation, "driver_hourly_stats", "ok", None) for operation in operations],
    )


def test_dataframe_retrieval_emits_spans_on_success_and_failure(spark, odd_dir):
    statement = f"""SELECT count(*), count(f.conv_rate), count(z.surge)
        FROM ride_requests e {sql.join_as_of()} {sql.join_as_of("zone_conditions", "z")}"""
    with connect_duckdb(odd_dir) as connection:
        ((row_count, rate_count, surge_count),) = connection.sql(statement).fetchall()
    spans = (
        trace_retrieval_frames(spark, odd_dir)
        .where("duration_ms >= 0")
        .drop("duration_ms")
    )
    assert_rows_equal(
        spans.withColumn(
            "error_message", col("error_message").contains("PATH_NOT_FOUND")
        ),
        [
            ("broken", "lost_stats", "error", True, None, None),
            ("training", "driver_hourly_stats", "ok", None, row_count, rate_count),
            ("training", "zone_conditions", "ok", None, row_count, surge_count),
        ],
    )


def test_teardown_of_reopened_store_deletes_only_own_project_data(
    open_store, tmp_path, view
):
    for project in ("live", "trial"):
        open_store(view, project=project).materialize_incremental(hour(20))
    unmanaged_file = tmp_path / "store/projects/trial/online/stats/notes"
    unmanaged_file.write_text("keep")
    assert open_store(project="trial").teardown() == []
    assert (
        _parquet_size_bytes(tmp_path / "store/projects/trial") == 0
        and unmanaged_file.exists()
    )
    assert_rows_equal(
        open_store(view, project="live").online_table(view).read(),
        _expected_online_rows(hour(20)),
    )


def test_retry_with_same_batch_id_is_noop(spark, open_store, view):
    row_counts = [
        open_store(view).online_write_batch(
            view, make_df(spark, HISTORY), batch_id=batch_id
        )
        for batch_id in (7, 7, 3)
    ]
    assert row_counts == [6, 0, 6]
    online_df = open_store(view).online_table(view).read(with_audit=True)
    assert_rows_equal(online_df.select("k", "rows_taken"), [(1, 8), (2, 2), (3, 2)])


@pytest.mark.parametrize("keys", [1, 1000, 1001])
def test_timestamp_key_lookup_is_independent_of_key_count_and_time_zone(
    open_store, configure, tmp_path, keys
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    schema = "k timestamp_ntz, event_timestamp timestamp_ntz, created timestamp_ntz, v double"
    view = make_view(
        append_parquet_file(tmp_path / "slots", [(hour(0), hour(1), None, 1.0)], schema)
    )
    store = open_store(replace(view, entities=[Entity("k", TimestampNTZType())]))
    store.materialize_incremental(hour(2))
    found = store.online_read(
        "stats", [{"k": hour(offset)} for offset in range(keys)]
    ).to_dict()["found"]
    assert found == [True] + [False] * (keys - 1)


def test_non_numeric_features_are_served_as_strings(spark, view):
    view = replace(
        view, features=[Feature("v", DoubleType()), Feature("tier", StringType())]
    )
    online_df = make_df(
        spark,
        [(1, hour(1), 0.5, "gold")],
        "k bigint, event_timestamp timestamp_ntz, v double, tier string",
    )
    requests = make_df(spark, [(1, ["stats:tier"])], "k bigint, wanted array<string>")
    assert_rows_equal(
        read_requested_features(requests, online_df, view, "wanted"),
        [(1, "tier", True, None, "gold", hour(1))],
    )
    assert_rows_equal(
        unpivot_features(online_df, view, []),
        [("stats", "1", "v", 0.5, None), ("stats", "1", "tier", None, "gold")],
    )
