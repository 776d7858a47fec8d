"""Materialize the latest feature values from a view's source into its online table.

Windows are start-exclusive and end-inclusive, so consecutive runs cover every row exactly once.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, struct

from everthen.definitions import CREATED
from everthen.functions.columns import first_matching_label
from everthen.functions.times import (
    TimeRange,
    datetime_from_micros,
    datetime_to_micros,
    from_micros,
    time_literal,
    naive_utc,
)
from everthen.functions.versions import version_sort_key, version_type
from everthen.sources.offline import read_view, scan_source, normalize_source_rows
from everthen.sources.online import ROWS_INGESTED_COLUMN, OnlineTable, ProgressCallback
from everthen.sources.table import Transform

_WATERMARK_KEY = "materialized_to"
_RUN_SCHEMA = "run_end bigint, run_start bigint, rows_read bigint, keys_inserted bigint, keys_updated bigint, keys_stored bigint"


def get_watermark(online: OnlineTable) -> datetime | None:
    """Return the window end of the last completed incremental run."""
    return datetime_from_micros(online.table.contents().marks.get(_WATERMARK_KEY))


def materialize(
    online: OnlineTable,
    start: datetime | None,
    end: datetime,
    *,
    hook: Transform | None = None,
    progress: ProgressCallback | None = None,
) -> int:
    """Upsert the rows with event times in (`start`, `end`] and return the number of rows read.

    The watermark is not advanced, since an arbitrary window may leave a gap before its start.

    Args:
        hook: a custom ingestion transform, applied to the raw source before any other processing.
    """
    if start and naive_utc(start) > naive_utc(end):
        raise ValueError(f"the window starts at {start}, after its end {end}")
    return online.upsert(
        _read_source_window(online, start, end, hook),
        received_at=time_literal(end),
        progress=progress,
    )


def materialize_incremental(
    online: OnlineTable,
    end: datetime,
    *,
    hook: Transform | None = None,
    progress: ProgressCallback | None = None,
    log_run: bool = False,
) -> int:
    """Upsert rows from the watermark, or from the beginning, up to `end`. No-op if the watermark has reached `end`.

    The rows, the new watermark and the log entry are committed atomically, so an interrupted run writes all or none.

    Args:
        log_run: add an entry to the run log (see `read_run_log`). Distinguishing inserts from updates
            requires a scan of the table's key columns.
    """
    start = get_watermark(online)
    if start and start >= naive_utc(end):
        return 0

    def build_log_entry(batch_df: DataFrame) -> dict[str, Any]:
        window = {
            "run_end": datetime_to_micros(end),
            "run_start": start and datetime_to_micros(start),
        }
        return window | _count_changes(online, batch_df)

    return online.upsert(
        _read_source_window(online, start, end, hook),
        received_at=time_literal(end),
        marks={_WATERMARK_KEY: datetime_to_micros(end)},
        progress=progress,
        describe=build_log_entry if log_run else None,
    )


def read_run_log(online: OnlineTable) -> DataFrame:
    """Return one row per logged run with its window, rows read, keys inserted and updated, and final key count."""
    log_df = online.table.read_notes(_RUN_SCHEMA)
    return log_df.withColumns(
        {name: from_micros(name) for name in ("run_end", "run_start")}
    )


def catch_up(
    online: OnlineTable,
    created_after: datetime,
    *,
    progress: ProgressCallback | None = None,
) -> int:
    """Upsert late-arriving rows: those created after `created_after` with an event time at or before the watermark.

    The watermark is not advanced, and rerunning leaves the stored values unchanged.
    """
    watermark = get_watermark(online)
    if watermark is None:
        return 0
    source_df = read_view(online.table.spark, online.view, TimeRange(None, watermark))
    return online.upsert(
        source_df.filter(col(CREATED) > time_literal(created_after)), progress=progress
    )


def label_changes(
    before_df: DataFrame, after_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Compare two online table snapshots and label each row of `after_df` as 'inserted', 'updated' or 'same'."""
    value_cols = [name for name in after_df.columns if name not in keys]
    row_version = version_sort_key(
        struct(*value_cols), version_type(after_df, value_cols)
    )
    joined_df = after_df.join(
        before_df.select(*keys, row_version.alias("_before")), keys, "left"
    )
    change_kind = first_matching_label(
        {"inserted": isnull("_before"), "updated": row_version != col("_before")},
        "same",
    )
    return joined_df.select(*after_df.columns, change_kind.alias("change_kind"))


def _read_source_window(
    online: OnlineTable, start: datetime | None, end: datetime, hook: Transform | None
) -> DataFrame:
    raw_df = scan_source(online.table.spark, online.view)
    return normalize_source_rows(
        hook(raw_df) if hook else raw_df, online.view, TimeRange.after(start, end)
    )


def _count_changes(online: OnlineTable, batch_df: DataFrame) -> dict[str, int]:
    keys = online.view.join_keys
    existing_df = online.table.read().select(
        *keys, lit(True).alias("known"), lit(0).alias(ROWS_INGESTED_COLUMN)
    )
    combined_df = existing_df.unionByName(
        batch_df.select(*keys, lit(False).alias("known"), ROWS_INGESTED_COLUMN)
    )
    per_key_df = combined_df.groupBy(*keys).agg(
        F.max("known").alias("known"),
        F.sum(ROWS_INGESTED_COLUMN).alias(ROWS_INGESTED_COLUMN),
    )
    counts_df = per_key_df.agg(
        coalesce(F.sum(ROWS_INGESTED_COLUMN), lit(0)).alias("rows_read"),
        count_if(~col("known")).alias("keys_inserted"),
        count_if(col("known") & (col(ROWS_INGESTED_COLUMN) > 0)).alias("keys_updated"),
        count("*").alias("keys_stored"),
    )
    return counts_df.first().asDict()
