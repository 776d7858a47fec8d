from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, count, lit

from everthen import ParquetTable, retrieve
from everthen.plans.training_sets import MonthlyBackfill, TrainingSet
from tests.compare import assert_rows_equal
from tests.small_view import append_parquet_file, make_df, hour, make_view

FEBRUARY, MARCH = 31 * 24, 60 * 24
ARRIVAL_SCHEMA = "event_timestamp timestamp_ntz, k bigint, arrived timestamp_ntz"


def test_resumed_backfill_skips_completed_months_and_overwrites_incomplete_month(
    spark, tmp_path
):
    history = [(1, hour(FEBRUARY - 1), None, 1.0), (1, hour(MARCH), None, 2.0)]
    view = make_view(
        append_parquet_file(tmp_path / "history", history), ttl=timedelta(days=1)
    )
    timestamps = [
        hour(0),
        hour(FEBRUARY) - timedelta(microseconds=1),
        hour(FEBRUARY),
        hour(FEBRUARY),
        hour(MARCH),
        None,
    ]
    entity_df = make_df(
        spark, [(1, ts) for ts in timestamps], "k bigint, event_timestamp timestamp_ntz"
    )

    def make_backfill(check_expr) -> MonthlyBackfill:
        return MonthlyBackfill(
            [view],
            ["stats:v"],
            entity_df,
            str(tmp_path / "set"),
            {"checked": count(check_expr)},
        )

    with pytest.raises(Exception, match="stop"):
        make_backfill(assert_true(col("month_label") != "2024-02", "stop")).run()
    resumed_backfill = make_backfill(lit(None))
    january_manifest_rows = resumed_backfill.manifest().collect()
    assert resumed_backfill.pending_months() == ["2024-02", "2024-03", "none"]

    manifest_df = resumed_backfill.run(months_per_pass=2)
    last_january_hour = hour(FEBRUARY - 1)
    expected = [
        ("2024-01", 2, 1, last_january_hour),
        ("2024-02", 2, 2, last_january_hour),
        ("2024-03", 1, 1, hour(MARCH)),
    ]
    assert_rows_equal(
        manifest_df.drop("checked", "folder"), [*expected, ("none", 1, 0, None)]
    )
    assert_rows_equal(
        manifest_df.filter("month_label = '2024-01'"), january_manifest_rows
    )
    assert_rows_equal(resumed_backfill.run(), manifest_df)
    for df in (
        resumed_backfill.read(),
        spark.read.parquet(str(tmp_path / "set")).drop("month_label"),
    ):
        assert_rows_equal(df, retrieve(spark, [view], ["stats:v"], entity_df).to_df())


def test_refresh_applies_corrections_and_is_idempotent(spark, either_size, tmp_path):
    history = [
        (1, hour(1), hour(1), 1.0),
        (2, hour(1), None, 2.0),
        (3, hour(2), hour(2), 3.0),
    ]
    history += [
        (1, hour(1), hour(20), None),
        (3, hour(1), hour(20), 30.0),
        (4, hour(1), hour(20), 4.0),
    ]
    view = make_view(append_parquet_file(tmp_path / "history", history))
    entity_df = make_df(
        spark,
        [(hour(5), key, hour(5)) for key in (1, 2, 3, 4)]
        + [(hour(5), 2, hour(11))] * 2,
        ARRIVAL_SCHEMA,
    )

    for arrival_cutoff in (hour(10), hour(30), hour(30), hour(10)):
        training_set = TrainingSet(spark, [view], ["stats:v"], str(tmp_path / "set"))
        training_set.refresh(entity_df, "arrived", arrival_cutoff)
    expected = [
        (1, None, "updated"),
        (2, 2.0, "same"),
        (3, 3.0, "same"),
        (4, 4.0, "updated"),
    ]
    assert_rows_equal(
        training_set.read().select("k", "stats__v", "change_kind"),
        expected + [(2, 2.0, "inserted")] * 2,
    )


def test_refresh_does_not_skip_entity_rows_when_source_timestamps_are_ahead(
    spark, tmp_path
):
    view = make_view(
        append_parquet_file(tmp_path / "history", [(1, hour(1), hour(100), 1.0)])
    )
    training_set = TrainingSet(spark, [view], ["stats:v"], str(tmp_path / "set"))
    entity_rows = [(hour(h), 1, hour(h)) for h in (5, 6, 200)]
    for row_count in (1, 2, 3):
        training_set.refresh(
            make_df(spark, entity_rows[:row_count], ARRIVAL_SCHEMA), "arrived"
        )
    append_parquet_file(Path(view.source.path), [(1, hour(6), hour(101), 2.0)])
    training_set.refresh(make_df(spark, entity_rows, ARRIVAL_SCHEMA), "arrived")
    expected = [
        (hour(5), 1.0, "same"),
        (hour(6), 2.0, "updated"),
        (hour(200), 2.0, "updated"),
    ]
    assert_rows_equal(training_set.read().drop("k", "arrived"), expected)


def test_refresh_matches_full_retrieval_regardless_of_row_timestamps(spark, tmp_path):
    history = [
        (1, hour(1), hour(1), 1.0),
        (2, hour(1), hour(1), 1.0),
        (9, hour(1), hour(600_000), 1.0),
    ]
    view = make_view(append_parquet_file(tmp_path / "history", history))
    training_set = TrainingSet(spark, [view], ["stats:v"], str(tmp_path / "set"))
    entities = [(hour(5), 1, hour(5)), (hour(5), 2, hour(5))]
    training_set.refresh(make_df(spark, entities, ARRIVAL_SCHEMA), "arrived")

    append_parquet_file(
        tmp_path / "history", [(1, hour(1), hour(7), 2.0), (2, hour(2), None, 3.0)]
    )
    entities = make_df(spark, [*entities, entities[0], (None, 1, None)], ARRIVAL_SCHEMA)
    training_set.refresh(entities, "arrived")
    assert_rows_equal(
        training_set.read().drop("change_kind"),
        retrieve(spark, [view], ["stats:v"], entities).to_df(),
    )
    assert_rows_equal(
        training_set.read().select("change_kind"), [("updated",), ("inserted",)] * 2
    )


def test_correction_rewrites_only_affected_partition_even_after_failed_refresh(
    spark, monkeypatch, tmp_path
):
    view = make_view(
        append_parquet_file(
            tmp_path / "history",
            [(1, hour(h), None, 1.0) for h in (0, FEBRUARY, MARCH)],
        )
    )
    entity_df = make_df(
        spark,
        [(hour(h), key, hour(h)) for h in (0, FEBRUARY, MARCH) for key in (1, 2)],
        ARRIVAL_SCHEMA,
    )
    training_set = TrainingSet(spark, [view], ["stats:v"], str(tmp_path / "set"))
    training_set.refresh(entity_df, "arrived")
    original_files = set((tmp_path / "set").glob("month*/*.parquet"))

    append_parquet_file(tmp_path / "history", [(1, hour(FEBRUARY), hour(MARCH), 2.0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetTable, "commit", lambda *args, **kwargs: 1 / 0)
        training_set.refresh(entity_df, "arrived")
    training_set.refresh(entity_df, "arrived")
    rewritten_files = original_files ^ set((tmp_path / "set").glob("month*/*.parquet"))
    assert {path.parent.name for path in rewritten_files} == {"month_label=2024-02"}
    assert (
        training_set.read().count()
        == spark.read.parquet(str(tmp_path / "set")).count()
        == 6
    )
    changed_df = training_set.read().filter("change_kind <> 'same'").drop("arrived")
    assert_rows_equal(changed_df, [(hour(FEBRUARY), 1, 2.0, "updated")])
