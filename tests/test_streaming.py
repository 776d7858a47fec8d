"""Test streaming jobs across micro-batches, restarts and failures. All messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import DoubleType, LongType

from everthen import (
    Entity,
    Feature,
    FeatureStore,
    FeatureView,
    FileSource,
    StreamSource,
    retrieve,
)
from everthen.rides import streams
from everthen.rides.repository import NOW, driver_stats_view, repository, stream, table
from everthen.sources.offline import read_view
from everthen.sources.table import ParquetTable
from everthen.streaming import restatement
from everthen.streaming.expiry import ExpiryMonitor
from everthen.streaming.ingestion import ingest_messages, ingest_rows, log_messages
from everthen.streaming.retrieval import start_streaming_retrieval
from everthen.streaming.serving import StreamServing, WriteOutcomes
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, count_scanned_rows
from tests.small_view import ROW_SCHEMA, append_parquet_file, make_df, hour, make_view

MESSAGE_SCHEMA = "k bigint, view_name string, payload string"
REQUEST_SCHEMA = "event_timestamp timestamp_ntz, request_id bigint, driver_id bigint, completed boolean"
FIRST_BATCH = [
    (1, hour(5), hour(5), 1.0),
    (1, hour(5), hour(5), 1.0),
    (2, hour(5), None, 2.0),
    (None, hour(5), None, 0.0),
]
SECOND_BATCH = [
    (1, hour(-9000), hour(9), 3.0),
    (2, hour(5), hour(6), None),
    (3, hour(1), None, 4.0),
]


@pytest.fixture
def view(tmp_path):
    return make_view(append_parquet_file(tmp_path / "history", FIRST_BATCH))


@pytest.fixture
def store(spark, tmp_path, view):
    feature_store = FeatureStore(spark, str(tmp_path / "store"))
    feature_store.apply([view, replace(view, name="other")])
    return feature_store


def _make_message(
    key: int, event_hour: int, value: float | str, view_name: str = "stats"
) -> tuple:
    return (
        key,
        view_name,
        json.dumps({"event_timestamp": f"{hour(event_hour).isoformat()}Z", "v": value}),
    )


@contextmanager
def _fail_at_commit(
    monkeypatch, path: str, *, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure at the first commit to the table at `path` and assert that the block raises.

    The failure occurs just before the commit, or just after it if `afterwards` is true.
    """
    original_commit = ParquetTable.commit

    def failing_commit(self, *args, **kwargs):
        if self.path != path or afterwards:
            committed = original_commit(self, *args, **kwargs)
        if self.path == path:
            raise RuntimeError("power cut")
        return committed

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(ParquetTable, "commit", failing_commit)
        yield


def test_ingestion_is_exactly_once_across_replay_restart_and_empty_run(
    monkeypatch, tmp_path, store, view
):
    online_table = store.online_table(view)
    input_dir = tmp_path / "inbox"

    def run():
        ingest_rows(
            StreamSource(str(input_dir), ROW_SCHEMA),
            online_table,
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    append_parquet_file(input_dir, FIRST_BATCH)
    with _fail_at_commit(monkeypatch, online_table.table.path, afterwards=True):
        run()
    append_parquet_file(input_dir, SECOND_BATCH)
    run()
    commit_number = online_table.table.contents().number
    run()
    assert online_table.table.contents().number == commit_number
    assert_rows_equal(
        online_table.read(), brute_force.latest_per_key(FIRST_BATCH + SECOND_BATCH)
    )
    assert_rows_equal(
        online_table.read(with_audit=True).select("k", "rows_taken"),
        [(1, 3), (2, 2), (3, 1)],
    )


def test_new_checkpoint_is_not_treated_as_replay(tmp_path, store, view):
    for name, rows in {"first": FIRST_BATCH, "second": SECOND_BATCH}.items():
        source = StreamSource(append_parquet_file(tmp_path / name, rows), ROW_SCHEMA)
        ingest_rows(
            source, store.online_table(view), str(tmp_path / f"{name}-checkpoint")
        ).awaitTermination()
    assert_rows_equal(
        store.online_table(view).read(),
        brute_force.latest_per_key(FIRST_BATCH + SECOND_BATCH),
    )


def test_restart_recovers_from_failure_between_view_commits(
    spark, monkeypatch, tmp_path, store
):
    messages = [
        _make_message(1, 1, 1.0),
        _make_message(1, 2, 2.0, "other"),
        _make_message(1, 3, "bad"),
    ]
    source = StreamSource(
        append_parquet_file(tmp_path / "inbox", messages, MESSAGE_SCHEMA),
        MESSAGE_SCHEMA,
    )
    tables = [store.online_table(name) for name in ("stats", "other")]
    quarantine = ParquetTable(spark, tmp_path / "bad")

    def run():
        ingest_messages(
            source, tables, quarantine, str(tmp_path / "checkpoint")
        ).awaitTermination()

    with _fail_at_commit(monkeypatch, tables[1].table.path):
        run()
    run()
    stored_rows = [
        online_table.read(with_audit=True).select("v", "rows_taken").collect()
        for online_table in tables
    ]
    assert stored_rows == [[(1.0, 1)], [(2.0, 1)]]
    assert_rows_equal(quarantine.read(), [(*messages[2], "bad_value")])


def test_apply_starts_ingestion_that_runs_until_teardown(tmp_path, store, view):
    input_dir = tmp_path / "inbox"
    append_parquet_file(
        input_dir,
        [
            _make_message(1, 1, 1.0),
            _make_message(2, 1, "bad"),
            _make_message(3, 1, "bad", "other"),
        ],
        MESSAGE_SCHEMA,
    )
    view = replace(
        view,
        stream_source=StreamSource(
            str(input_dir), MESSAGE_SCHEMA, interval=timedelta(seconds=0.2)
        ),
    )
    store.apply([view])
    query = store.ingestion(view)
    query.processAllAvailable()
    store.apply([view])
    append_parquet_file(input_dir, [_make_message(1, 2, 2.0)], MESSAGE_SCHEMA)
    query.processAllAvailable()
    assert store.ingestion(view) is query
    assert_rows_equal(store.online_table(view).read(), [(1, hour(2), None, 2.0)])
    assert_rows_equal(
        store.quarantine(view).read().select("k", "reason"), [(2, "bad_value")]
    )
    store.teardown()
    assert not query.isActive


@pytest.mark.parametrize("day_column", [None, "day"])
def test_message_log_deduplicates_versions_even_after_checkpoint_loss(
    spark, tmp_path, day_column
):
    source = FileSource(
        str(tmp_path / "log"), "event_timestamp", "created", {"value": "v"}, day_column
    )
    view = replace(make_view("unread"), source=source)
    input_dir = tmp_path / "inbox"
    reformatted_duplicate = (
        1,
        "stats",
        '{"v": 1e0, "event_timestamp": "2024-01-01T03:00:00+02:00"}',
    )
    batches = [
        [_make_message(1, 1, 1.0)] * 2 + [_make_message(1, 90, 1.0)],
        [reformatted_duplicate, _make_message(1, 1, 2.0)],
        [],
    ]
    for messages, checkpoint in zip(batches, ["kept", "kept", "new"]):
        messages = StreamSource(
            append_parquet_file(input_dir, messages, MESSAGE_SCHEMA), MESSAGE_SCHEMA
        )
        log_messages(
            spark, messages, view, str(tmp_path / checkpoint)
        ).awaitTermination()
    assert_rows_equal(
        read_view(spark, view),
        [(1, hour(1), None, 1.0), (1, hour(1), None, 2.0), (1, hour(90), None, 1.0)],
    )


def test_streaming_retrieval_neither_drops_nor_duplicates_rows(
    spark, monkeypatch, tmp_path, view
):
    schema = "k bigint, event_timestamp timestamp_ntz"
    input_dir = tmp_path / "inbox"
    output = ParquetTable(spark, tmp_path / "enriched")

    def run():
        source = StreamSource(str(input_dir), schema)
        start_streaming_retrieval(
            source, [view], ["stats:v"], output, str(tmp_path / "checkpoint")
        ).awaitTermination()

    append_parquet_file(input_dir, [(1, hour(6))] * 2, schema)
    with _fail_at_commit(monkeypatch, output.path, afterwards=True):
        run()
    append_parquet_file(input_dir, [(1, hour(6)), (1, hour(4)), (None, None)], schema)
    run()
    assert_rows_equal(
        output.read(),
        [(hour(6), 1, 1.0)] * 3 + [(hour(4), 1, None), (None, None, None)],
    )


def test_retrieval_uses_latest_version_of_restated_hour(spark, monkeypatch, tmp_path):
    input_dir = tmp_path / "inbox"
    job = streams.hourly_offers(
        spark, StreamSource(str(input_dir), REQUEST_SCHEMA), str(tmp_path / "job")
    )
    append_parquet_file(
        input_dir, [(hour(1.5), 1, 7, True), (hour(2), 2, 7, None)], REQUEST_SCHEMA
    )
    job.start().awaitTermination()
    append_parquet_file(
        input_dir, [(hour(1), 3, 7, False), (hour(1.5), 1, 7, False)], REQUEST_SCHEMA
    )
    with _fail_at_commit(monkeypatch, job.ledger.path):
        job.start().awaitTermination()
    job.start().awaitTermination()

    features = [Feature("completion_rate", DoubleType())]
    view = FeatureView(
        "offers", [Entity("driver_id", LongType())], features, job.as_source
    )
    entity_df = make_df(
        spark,
        [(7, hour(h)) for h in (1.9, 2, 3)],
        "driver_id bigint, event_timestamp timestamp_ntz",
    )
    result_df = retrieve(spark, [view], ["offers:completion_rate"], entity_df).to_df()
    assert_rows_equal(
        result_df, [(hour(1.9), 7, None), (hour(2), 7, 0.5), (hour(3), 7, 0.0)]
    )


@pytest.fixture
def in_random_pieces(odd_dir, tmp_path) -> Callable[[str], StreamSource]:
    """Return a factory that streams an edge-case table as three batches of shuffled, out-of-order rows."""

    def make_shuffled_source(name: str) -> StreamSource:
        arrow_table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
        indices = random.Random(0).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / name).mkdir()
        for batch_id, batch_indices in enumerate(
            [indices[20:], indices[:15], indices[15:20]]
        ):
            pq.write_table(
                arrow_table.take(batch_indices), tmp_path / name / f"{batch_id}.parquet"
            )
        return replace(
            stream(odd_dir, name), path=str(tmp_path / name), max_files_per_batch=1
        )

    return make_shuffled_source


def _run_to_completion(job):
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    return job


def test_hourly_offers_do_not_depend_on_arrival_order(
    spark, odd_dir, tmp_path, in_random_pieces
):
    job = streams.hourly_offers(
        spark, in_random_pieces("ride_requests"), str(tmp_path / "job")
    )
    assert_matches_sql(
        _run_to_completion(job).read(), streams.STREAM_HOURLY_STATS_SQL, odd_dir
    )


def test_ingestion_metrics_do_not_depend_on_arrival_order(
    spark, odd_dir, tmp_path, in_random_pieces
):
    job = streams.build_ingestion_metrics_job(
        spark, in_random_pieces("driver_writes"), str(tmp_path / "job")
    )
    assert_matches_sql(
        _run_to_completion(job).read(), streams.STREAM_INGEST_METRICS_SQL, odd_dir
    )


def test_late_rows_correct_expiry_alerts(
    spark, either_size, odd_dir, tmp_path, in_random_pieces
):
    view = repository(odd_dir).view("zone_conditions")
    job = ExpiryMonitor(
        spark, in_random_pieces("zone_conditions"), str(tmp_path / "job"), view
    )
    assert_matches_sql(
        _run_to_completion(job).alerts(NOW), streams.STREAM_EXPIRY_ALERTS_SQL, odd_dir
    )


def test_late_writes_correct_subsequent_write_outcomes(
    spark, either_size, odd_dir, tmp_path, in_random_pieces
):
    writes = in_random_pieces("driver_writes")
    view = driver_stats_view(odd_dir)
    job = WriteOutcomes(
        spark,
        writes,
        str(tmp_path / "job"),
        view,
        write_id="write_id",
        received_at="received_at",
    )
    assert_matches_sql(
        _run_to_completion(job).read(), streams.STREAM_WRITE_OUTCOMES_SQL, odd_dir
    )


def test_late_writes_correct_lookup_results(
    spark, either_size, odd_dir, tmp_path, in_random_pieces
):
    job = StreamServing(
        in_random_pieces("driver_writes"),
        in_random_pieces("online_lookups"),
        table(spark, odd_dir, "online_drivers"),
        str(tmp_path / "job"),
        driver_stats_view(odd_dir),
        lookup_ids=["lookup_id", "pos"],
        received_at="received_at",
        asked_at="requested_at",
    )
    assert_matches_sql(
        _run_to_completion(job).read(), streams.STREAM_ONLINE_SERVING_SQL, odd_dir
    )


@pytest.mark.parametrize("kind", ["hourly", "outcomes"])
def test_small_batches_are_compacted_into_one_ledger_file(
    spark, monkeypatch, odd_dir, tmp_path, in_random_pieces, kind
):
    monkeypatch.setattr(restatement, "_PARTS_AT_ONCE", 2)
    writes = in_random_pieces("driver_writes")
    path = str(tmp_path / "job")
    if kind == "hourly":
        job = streams.build_ingestion_metrics_job(spark, writes, path)
        reference_sql = streams.STREAM_INGEST_METRICS_SQL
    else:
        job = WriteOutcomes(
            spark,
            writes,
            path,
            driver_stats_view(odd_dir),
            write_id="write_id",
            received_at="received_at",
        )
        reference_sql = streams.STREAM_WRITE_OUTCOMES_SQL
    assert_matches_sql(_run_to_completion(job).read(), reference_sql, odd_dir)
    assert len(list(Path(job.ledger.path).rglob("*.parquet"))) == 1


def test_summarizing_old_writes_preserves_outcomes_with_late_arrivals(
    spark, monkeypatch, tmp_path, view
):
    schema = f"id bigint, received timestamp_ntz, {ROW_SCHEMA}"
    source = StreamSource(str(tmp_path / "inbox"), schema)
    job = WriteOutcomes(
        spark,
        source,
        str(tmp_path / "job"),
        view,
        write_id="id",
        received_at="received",
    )

    def run_batch(*writes: tuple[int, int, int]) -> None:
        """Process writes given as (received hour, key, event hour). The received hour is also the write ID."""
        append_parquet_file(
            tmp_path / "inbox",
            [
                (h, hour(h), key, hour(event_hour), None, 1.0)
                for h, key, event_hour in writes
            ],
            schema,
        )
        job.start().awaitTermination()

    run_batch((10, 1, 5), (11, 2, 5))
    with _fail_at_commit(monkeypatch, job.ledger.path):
        run_batch((20, 1, 4))
    run_batch((12, 1, 3), (13, 2, 9))
    run_batch((30, 1, 6), (31, 2, 6))
    assert job.summary.read().count() > 0
    expected = [
        (10, "inserted", None),
        (12, "ignored", 5),
        (20, "ignored", 5),
        (30, "updated", 5),
    ]
    expected += [(11, "inserted", None), (13, "updated", 5), (31, "ignored", 9)]
    assert_rows_equal(
        job.read().drop("k"),
        [
            (write_id, outcome, stored_hour and hour(stored_hour))
            for write_id, outcome, stored_hour in expected
        ],
    )


@pytest.mark.parametrize("kind", ["hourly", "outcomes"])
def test_on_time_batch_does_not_scan_old_ledger_rows(
    spark, configure, monkeypatch, tmp_path, kind
):
    configure({"spark.sql.adaptive.enabled": "false"})
    source = replace(stream("unread", "driver_writes"), path=str(tmp_path / "inbox"))
    path = str(tmp_path / "job")
    if kind == "hourly":
        job = streams.build_ingestion_metrics_job(spark, source, path)
    else:
        job = WriteOutcomes(
            spark,
            source,
            path,
            driver_stats_view("unread"),
            write_id="write_id",
            received_at="received_at",
        )

    def run_batch(event_hour: int, write_ids: range) -> None:
        writes = [
            (write_id, 1, hour(event_hour), 7, hour(event_hour), None, 0.5, 0.5, 1)
            for write_id in write_ids
        ]
        append_parquet_file(tmp_path / "inbox", writes, source.schema)
        job.start().awaitTermination()

    run_batch(1, range(1000))
    run_batch(10, range(1000, 1001))
    restated_dfs = []
    monkeypatch.setattr(
        job.results, "append", lambda df, *args: restated_dfs.append(df)
    )
    run_batch(11, range(1001, 1002))
    assert 0 < count_scanned_rows(*restated_dfs) < 50


@pytest.mark.parametrize("kind", ["hourly", "outcomes"])
def test_very_late_row_does_not_trigger_scan_of_intervening_hours(
    spark, configure, monkeypatch, tmp_path, kind
):
    configure({"spark.sql.adaptive.enabled": "false"})
    source = replace(stream("unread", "driver_writes"), path=str(tmp_path / "inbox"))
    path = str(tmp_path / "job")
    if kind == "hourly":
        job = streams.build_ingestion_metrics_job(spark, source, path)
    else:
        job = WriteOutcomes(
            spark,
            source,
            path,
            driver_stats_view("unread"),
            write_id="write_id",
            received_at="received_at",
        )

    def run_batch(*writes: tuple[int, int, int]) -> None:
        rows = [
            (write_id, 1, hour(h), key, hour(h), None, 0.5, 0.5, 1)
            for write_id, h, key in writes
        ]
        append_parquet_file(tmp_path / "inbox", rows, source.schema)
        job.start().awaitTermination()

    run_batch(*((write_id, 100 + write_id % 10, 7) for write_id in range(1000)))
    run_batch((1000, 200, 7))
    restated_dfs = []
    monkeypatch.setattr(
        job.results, "append", lambda df, *args: restated_dfs.append(df)
    )
    run_batch((1001, 201, 7), (1002, 201, 7), (1003, 1, 8))
    assert 0 < count_scanned_rows(*restated_dfs) < 50 and restated_dfs[0].count() <= 3


def test_redelivered_lookup_is_deduplicated(spark, tmp_path, view):
    lookup_schema = "id bigint, k bigint, at timestamp_ntz"
    write_schema = f"{ROW_SCHEMA}, at timestamp_ntz"
    job = StreamServing(
        StreamSource(
            append_parquet_file(tmp_path / "writes", [], write_schema), write_schema
        ),
        StreamSource(
            append_parquet_file(
                tmp_path / "lookups", [(1, 1, hour(9))] * 2, lookup_schema
            ),
            lookup_schema,
        ),
        make_df(spark, FIRST_BATCH),
        str(tmp_path / "job"),
        view,
        lookup_ids=["id"],
        received_at="at",
        asked_at="at",
    )
    job.start().awaitTermination()
    assert_rows_equal(job.read(), [(1, 1, True, hour(5), 1.0)])


def test_expiry_monitor_writes_only_intervals_from_current_batch(spark, tmp_path, view):
    source = StreamSource(str(tmp_path / "inbox"), ROW_SCHEMA)
    job = ExpiryMonitor(
        spark, source, str(tmp_path / "job"), replace(view, ttl=timedelta(hours=2))
    )
    for event_hours in (range(0, 400, 4), [2]):
        append_parquet_file(
            tmp_path / "inbox", [(1, hour(h), None, 0.0) for h in event_hours]
        )
        job.start().awaitTermination()
    assert list(job.spells.contents().parts.values()) == [100, 1]
    assert job.alerts(hour(396)).count() == 98


def test_streaming_retrieval_scans_only_requested_keys_after_first_batch(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    view = make_view(
        append_parquet_file(
            tmp_path / "history",
            [(key, hour(1), None, float(key)) for key in range(8000)],
        )
    )
    schema = "k int, event_timestamp timestamp_ntz"
    output = ParquetTable(spark, tmp_path / "enriched")
    scan_counts = []

    def spy_append(df, marks) -> None:
        scan_counts.append(count_scanned_rows(df))
        ParquetTable.append(output, df, marks)

    monkeypatch.setattr(output, "append", spy_append)
    source = StreamSource(
        append_parquet_file(tmp_path / "inbox", [(1, hour(2))], schema),
        schema,
        interval=timedelta(seconds=0.2),
    )
    query = start_streaming_retrieval(
        source, [view], ["stats:v"], output, str(tmp_path / "checkpoint")
    )
    for key, corrections in ((2, []), (3, [(3, hour(2), None, -3.0)])):
        query.processAllAvailable()
        if corrections:
            append_parquet_file(tmp_path / "history", corrections)
        append_parquet_file(tmp_path / "inbox", [(key, hour(2))], schema)
    query.processAllAvailable()
    query.stop()
    assert scan_counts[1] < scan_counts[0] / 4
    assert_rows_equal(
        output.read().drop("event_timestamp"), [(1, 1.0), (2, 2.0), (3, -3.0)]
    )


def test_object_valued_feature_with_duplicate_json_key_is_quarantined(
    spark, tmp_path, store, view
):
    invalid_message = (
        1,
        "stats",
        _make_message(1, 2, 0.0)[2].replace("0.0", '{"a": 1, "a": 2}'),
    )
    source = StreamSource(
        append_parquet_file(
            tmp_path / "inbox",
            [_make_message(1, 1, 1.0), invalid_message],
            MESSAGE_SCHEMA,
        ),
        MESSAGE_SCHEMA,
    )
    online_table = store.online_table(view)
    quarantine = ParquetTable(spark, tmp_path / "bad")
    ingest_messages(
        source, [online_table], quarantine, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_rows_equal(online_table.read(), [(1, hour(1), None, 1.0)])
    assert_rows_equal(quarantine.read(), [(*invalid_message, "bad_value")])


def test_stream_and_materializations_write_to_same_table_concurrently(
    spark, tmp_path, store, view
):
    for row in SECOND_BATCH:
        source = StreamSource(
            append_parquet_file(tmp_path / "inbox", [row]),
            ROW_SCHEMA,
            max_files_per_batch=1,
        )

    def materialize(end_hour: int) -> None:
        FeatureStore(spark, str(tmp_path / "store"), [view]).materialize(
            None, hour(end_hour)
        )

    query = ingest_rows(source, store.online_table(view), str(tmp_path / "checkpoint"))
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(materialize, range(5, 9)))
    query.awaitTermination()
    online_df = store.online_table(view).read(with_audit=True)
    assert_rows_equal(
        online_df.select(online_df.columns[:4]),
        brute_force.latest_per_key(FIRST_BATCH + SECOND_BATCH),
    )
    assert_rows_equal(online_df.select("k", "rows_taken"), [(1, 9), (2, 5), (3, 1)])


def test_late_message_does_not_trigger_scan_of_intervening_log_partitions(
    spark, tmp_path
):
    source = FileSource(
        str(tmp_path / "log"), "event_timestamp", "created", date_partition_column="day"
    )
    view = replace(make_view("unread"), source=source)

    def run_batch(*event_hours: int) -> None:
        input_dir = append_parquet_file(
            tmp_path / "inbox",
            [_make_message(1, h, 1.0) for h in event_hours],
            MESSAGE_SCHEMA,
        )
        log_messages(
            spark,
            StreamSource(input_dir, MESSAGE_SCHEMA),
            view,
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    run_batch(1, 25, 49)
    # Add a corrupt file to the partition between the next batch's dates, so scanning it would fail.
    (tmp_path / "log" / "day=2024-01-02" / "zz.parquet").write_text("not Parquet")
    run_batch(1, 2, 50)
    assert (
        spark.read.parquet(
            *(str(tmp_path / f"log/day=2024-01-0{day}") for day in (1, 3))
        ).count()
        == 4
    )
