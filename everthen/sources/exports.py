"""Export results as plain Parquet to a caller-specified path, readable by any tool.

Data is written to a hidden staging directory next to the target and then renamed, so an interrupted run leaves no
partial output at the target. A previous export is overwritten; any other non-empty directory is rejected. Replaced
data is deleted only if this process wrote all of it. Otherwise it is kept next to the target as `_replaced-<id>`,
which Parquet readers ignore, until its owner deletes it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from everthen.definitions import EVENT_TIME
from everthen.sources.files import Folder

EVENT_DATE = "event_date"

_log = logging.getLogger(__name__)
_MARKER = "_EXPORTED"
# Fingerprints (marker text, file count, size in bytes) of the exports written by this process.
_EXPORTED: set[tuple[str, int, int]] = set()


def export(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write the rows to `path`, overwriting any previous export, and return a DataFrame over the written files."""
    parent_path, separator, name = str(path).rstrip("/").rpartition("/")
    parent = Folder(rows.sparkSession, parent_path if separator else ".")
    _check_replaceable(parent, name)
    with _staged(rows, parent, partition_by) as staging_dir:
        _promote_staged(parent, staging_dir, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def export_by_date(history_df: DataFrame, path: str) -> DataFrame:
    """Export feature rows partitioned by `event_date`, enabling pruning through a view's `date_partition_column`."""
    return export(
        history_df.withColumn(EVENT_DATE, to_date(EVENT_TIME)), path, EVENT_DATE
    )


def export_partitions(rows: DataFrame, folder: Folder, partition_column: str) -> None:
    """Overwrite only the partitions present in `rows`, leaving all other partitions unchanged."""
    with _staged(rows, folder, partition_column) as staging_dir:
        for name in folder.children(staging_dir):
            if name.startswith(f"{partition_column}="):
                _promote_staged(folder, f"{staging_dir}/{name}", name)


@contextmanager
def _staged(rows: DataFrame, parent: Folder, partition_by: str | None) -> Iterator[str]:
    name = parent.new_name("_staged")
    try:
        writer = (
            rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else rows.write
        )
        writer.parquet(parent.path_of(name))
        yield name
    finally:
        parent.remove_if_own(name)


def _check_replaceable(parent: Folder, name: str) -> None:
    if parent.children(name) and not parent.exists(f"{name}/{_MARKER}"):
        raise FileExistsError(
            f"{parent.path_of(name)} holds something other than an earlier export"
        )


def _promote_staged(parent: Folder, staging_dir: str, name: str) -> None:
    _check_replaceable(parent, name)
    parent.create_text(f"{staging_dir}/{_MARKER}", uuid.uuid4().hex)
    _EXPORTED.add(_export_fingerprint(parent, staging_dir))
    if not parent.exists(name):
        parent.rename(staging_dir, name)
        return
    is_owned = (
        bool(parent.children(name)) and _export_fingerprint(parent, name) in _EXPORTED
    )
    backup_dir = (
        parent.new_name("_replaced") if is_owned else f"_replaced-{uuid.uuid4().hex}"
    )
    parent.rename(name, backup_dir)
    parent.rename(staging_dir, name)
    if not parent.remove_if_own(backup_dir):
        _log.warning(
            "What %s held before is kept as %s.",
            parent.path_of(name),
            parent.path_of(backup_dir),
        )


def _export_fingerprint(parent: Folder, name: str) -> tuple[str, int, int]:
    return parent.read_text(f"{name}/{_MARKER}"), *parent.measure(name)
