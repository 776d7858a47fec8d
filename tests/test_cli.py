"""CLI tests. Each invocation reopens the store, as separate scheduled runs would."""

from __future__ import annotations

import json

import pytest

from everthen import cli
from everthen.rides import __main__ as ride_jobs
from everthen.rides.serving import ONLINE_READ_SQL
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.small_view import append_parquet_file, hour

DEFINITIONS_CODE = """
from datetime import timedelta
from pyspark.sql.types import DoubleType, LongType
from everthen import Entity, Feature, FeatureStore, FeatureView, FileSource, Repository

thing = Entity("thing", LongType(), join_key="k")
source = FileSource({path!r}, "event_timestamp", "created")
stats = FeatureView("stats", ["thing"], [Feature("v", DoubleType())], source, ttl=timedelta(hours=5))
everything = Repository([stats, thing])
"""
CUSTOM_STORE_CODE = """
def open_store(spark, root, definitions):
    return FeatureStore(spark, root, definitions, deploy_hooks=[lambda view, outcome: print("custom:", view, outcome)])
"""


@pytest.fixture
def definitions(tmp_path):
    history_path = append_parquet_file(
        tmp_path / "history", [(1, hour(1), hour(1), 1.0), (1, hour(9), hour(9), 2.0)]
    )
    (tmp_path / "features.py").write_text(DEFINITIONS_CODE.format(path=history_path))
    return tmp_path / "features.py"


@pytest.fixture
def printed_by(spark, tmp_path, definitions, capsys):
    def run_cli(*args: str) -> str:
        cli.main(
            [
                "--definitions",
                str(definitions),
                "--store",
                str(tmp_path / "store"),
                *args,
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_store_lifecycle_from_apply_to_teardown(spark, tmp_path, printed_by):
    def run(*args: str):
        return json.loads(printed_by(*args))

    entities_path = append_parquet_file(
        tmp_path / "entities",
        [(hour(2), 1), (hour(2), 2)],
        "event_timestamp timestamp_ntz, k bigint",
    )
    assert [report["row_count"] for report in run("validate")] == [2]
    assert [run("apply"), run("apply")] == [{"stats": "created"}, {"stats": "kept"}]
    assert run(
        "materialize", "2024-01-01", "2024-01-01T03:00+02:00", "--views", "stats"
    ) == {"stats": 1}
    assert [run("materialize-incremental", "2024-01-02") for _ in range(2)] == [
        {"stats": 2},
        {"stats": 0},
    ]
    append_parquet_file(tmp_path / "history", [(2, hour(2), hour(30), 3.0)])
    assert run("catch-up", "2024-01-02") == {"stats": 1}

    online_paths = run(
        "read-online", entities_path, str(tmp_path / "served"), "stats:v"
    )
    assert_rows_equal(
        spark.read.parquet(*online_paths), [(hour(2), 1, 2.0), (hour(2), 2, 3.0)]
    )
    training_paths = run(
        "retrieve", entities_path, str(tmp_path / "training"), "stats:v"
    )
    assert_rows_equal(
        spark.read.parquet(*training_paths), [(hour(2), 1, 1.0), (hour(2), 2, 3.0)]
    )
    assert (
        run(
            "retrieve",
            "--wide-rows",
            entities_path,
            str(tmp_path / "training"),
            "stats:v",
        )
        == training_paths
    )

    assert run("compact", "--as-of", "2024-01-01T12:00") == {"stats": 1}
    assert run("teardown") == [] and not list((tmp_path / "store").rglob("*.parquet"))
    with pytest.raises(FileNotFoundError, match="no finished table"):
        run("materialize-incremental", "2024-01-03")


def test_definitions_file_can_provide_custom_store(definitions, printed_by):
    definitions.write_text(definitions.read_text() + CUSTOM_STORE_CODE)
    assert "custom: stats created" in printed_by("apply")
    assert "custom: stats dropped" in printed_by("teardown")
    assert "custom" not in printed_by("teardown")


def test_apply_rejects_empty_definitions_instead_of_dropping_store(
    definitions, printed_by
):
    definitions.write_text("")
    with pytest.raises(ValueError, match="defines no entities or views"):
        printed_by("apply")


def test_runs_ride_job_by_name(spark, odd_dir, tmp_path):
    ride_jobs.main(["online_read", odd_dir, str(tmp_path / "answers")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "answers")), ONLINE_READ_SQL, odd_dir
    )
