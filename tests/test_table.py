from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from everthen.session import scratch, new_shared_path
from everthen.sources import exports, files
from everthen.sources.exports import export
from everthen.sources.table import ConcurrentModificationError, ParquetTable, TablePart
from tests.compare import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


def _single_row_df(spark, row_id: int):
    return spark.range(row_id, row_id + 1, 1, 1)


def _failing_df(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )


def test_failed_first_write_leaves_no_readable_table(spark, table):
    with pytest.raises(Exception, match="stop"):
        table.append(_failing_df(spark))
    with pytest.raises(FileNotFoundError, match="no finished table"):
        table.read()


def _simulate_new_run(monkeypatch) -> None:
    monkeypatch.setattr(files, "_MADE", set())
    monkeypatch.setattr(exports, "_EXPORTED", set())


def test_failed_write_preserves_existing_rows(spark, table):
    table.append(_single_row_df(spark, 1))
    with pytest.raises(Exception, match="stop"):
        table.append(_failing_df(spark))
    assert_rows_equal(ParquetTable(spark, table.path).read(), [(1,)])


def test_export_creates_and_replaces_plain_parquet_atomically(spark, tmp_path):
    path = str(tmp_path / "rows")
    for expected in ([], ["rows"]):
        with pytest.raises(Exception, match="stop"):
            export(_failing_df(spark), path)
        assert [entry.name for entry in tmp_path.iterdir()] == expected
        exported_df = export(_single_row_df(spark, 1), path)
    export(exported_df.selectExpr("id + 1 AS id"), path)
    assert_rows_equal(spark.read.parquet(path), [(2,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["rows"]


def test_export_preserves_files_from_other_writers_and_previous_runs(
    spark, monkeypatch, tmp_path
):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes").write_text("keep")
    for existing_path in ("theirs", "theirs/notes"):
        with pytest.raises(FileExistsError, match="other than an earlier export"):
            export(_single_row_df(spark, 1), str(tmp_path / existing_path))

    path = tmp_path / "rows"
    export(_single_row_df(spark, 1), str(path))
    (path / "_notes").write_text("keep")
    export(_single_row_df(spark, 2), str(path))
    _simulate_new_run(monkeypatch)
    assert_rows_equal(export(_single_row_df(spark, 3), str(path)), [(3,)])
    assert (
        len(list(tmp_path.glob("_replaced-*/*.parquet")))
        == len(list(tmp_path.rglob("*notes")))
        == 2
    )


def test_append_skips_batches_already_committed_by_same_writer(spark, table):
    for writer_id, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        ParquetTable(spark, table.path).append(
            _single_row_df(spark, batch_id), {writer_id: batch_id}
        )
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])


def test_concurrent_writers_without_shared_lock_do_not_lose_commits(spark, table):
    def commit(part_id: int) -> bool:
        return writers[part_id % 6].commit(TablePart(f"data/{part_id}", 1, schema))

    writers = [ParquetTable(spark, table.path) for _ in range(6)]
    schema = _single_row_df(spark, 0).schema
    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(commit, range(60)))
    assert len(table.contents().parts) == 60


def test_table_is_compacted_after_doubling_over_many_appends(spark, table):
    for i in range(17):
        table.append(_single_row_df(spark, i % 5), reduce=lambda df: df.distinct())
    assert_rows_equal(table.read(), [(i,) for i in range(5)])
    assert len(list(Path(table.path, "data").iterdir())) == 1


def test_rewrite_preserves_concurrent_append_but_conflicts_with_concurrent_rewrite(
    spark, table
):
    table.append(_single_row_df(spark, 1))
    snapshot = table.contents()
    first_part = table.stage(_single_row_df(spark, 10))
    second_part = table.stage(_single_row_df(spark, 20))
    table.append(_single_row_df(spark, 2))
    table.commit(first_part, instead_of=snapshot)
    with pytest.raises(ConcurrentModificationError, match="rewritten"):
        table.commit(second_part, instead_of=snapshot)
    assert_rows_equal(table.read(), [(10,), (2,)])


def test_append_rejects_schema_mismatch(spark, table):
    table.append(_single_row_df(spark, 1))
    with pytest.raises(ConcurrentModificationError, match="has the columns"):
        table.append(_single_row_df(spark, 2).toDF("other"))


def test_drop_deletes_only_current_run_directories_and_reports_the_rest(
    spark, monkeypatch, table
):
    table.append(_single_row_df(spark, 1))
    (previous_run_dir,) = Path(table.path, "data").iterdir()
    _simulate_new_run(monkeypatch)
    ParquetTable(spark, table.path).append(_single_row_df(spark, 2))
    assert table.drop() == table.drop() == [str(previous_run_dir)]
    assert not table.exists() and list(Path(table.path, "data").iterdir()) == [
        previous_run_dir
    ]


def test_scratch_data_is_deleted_on_context_exit(spark):
    with scratch(spark, "job") as materialize:
        (scratch_file,) = materialize(_single_row_df(spark, 1)).inputFiles()
        assert files.Folder(spark, scratch_file).exists()
    assert not files.Folder(spark, scratch_file).exists()


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path = new_shared_path(spark, "job")
    second_path = new_shared_path(spark, "job")
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
