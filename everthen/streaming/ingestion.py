"""Streaming ingestion of feature rows into online tables and offline sources.

These jobs keep no executor state. The latest row for a key is determined by row contents alone,
so no watermark is needed, and results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from everthen.definitions import CREATED, EVENT_TIME, FeatureView, StreamSource
from everthen.functions.columns import quoted
from everthen.functions.payloads import PARSER_SETTINGS
from everthen.functions.times import TimeRange, to_utc_ntz
from everthen.session import configured, run_in_parallel, persisted
from everthen.sources.files import Folder
from everthen.sources.offline import normalize_source_rows
from everthen.sources.online import OnlineTable
from everthen.sources.table import HighWaterMarks, ParquetTable
from everthen.streaming.batches import for_each_batch, read_stream
from everthen.streaming.messages import (
    VIEW_NAME,
    get_accepted_rows,
    decode,
    get_rejected_messages,
)


def ingest_rows(
    source: StreamSource,
    online_table: OnlineTable,
    checkpoint: str,
    received_at: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of typed rows. `received_at` is the name of the arrival time column."""

    def process_batch(batch: DataFrame, marks: HighWaterMarks) -> None:
        online_table.upsert(
            batch,
            received_at=to_utc_ntz(batch, received_at) if received_at else None,
            marks=marks,
        )

    return for_each_batch(
        read_stream(online_table.table.spark, source), source, checkpoint, process_batch
    )


def ingest_messages(
    source: StreamSource,
    tables: Sequence[OnlineTable],
    quarantine: ParquetTable,
    checkpoint: str,
    *,
    skip_other_views: bool = False,
) -> StreamingQuery:
    """Route valid raw messages to their views' online tables, and invalid ones to the quarantine table.

    Each table tracks its own high-water marks, so a restart completes a batch that reached only some tables.

    Args:
        skip_other_views: leave messages for other views to another job instead of quarantining them.
    """
    views = [online_table.view for online_table in tables]
    messages = read_stream(quarantine.spark, source)
    if skip_other_views:
        messages = messages.filter(col(VIEW_NAME).isin([view.name for view in views]))

    def process_batch(decoded: DataFrame, marks: HighWaterMarks) -> None:
        def upsert(online_table: OnlineTable) -> int:
            return online_table.upsert(
                get_accepted_rows(decoded, online_table.view), marks=marks
            )

        with persisted(decoded):
            quarantine.append(get_rejected_messages(decoded), marks)
            run_in_parallel(decoded.sparkSession, upsert, tables)

    return _for_each_decoded_batch(messages, views, source, checkpoint, process_batch)


def quarantine_messages(
    source: StreamSource,
    views: Sequence[FeatureView],
    quarantine: ParquetTable,
    checkpoint: str,
) -> StreamingQuery:
    """Validate raw messages without ingesting them, and quarantine the rejected ones for repair."""

    def process_batch(decoded: DataFrame, marks: HighWaterMarks) -> None:
        quarantine.append(get_rejected_messages(decoded), marks)

    return _for_each_decoded_batch(
        read_stream(quarantine.spark, source), views, source, checkpoint, process_batch
    )


def log_messages(
    spark: SparkSession, source: StreamSource, view: FeatureView, checkpoint: str
) -> StreamingQuery:
    """Deduplicate a view's valid messages and append them to its offline source, a plain Parquet folder.

    Each batch appends only rows that are not already stored. This handles both messages resent at any later
    time and retries of a partially written batch, without unbounded state. If the source has a date
    partition column, only the partitions present in the batch are read for deduplication.
    """
    folder = Folder(spark, view.source.path)
    messages = read_stream(spark, source).filter(col(VIEW_NAME) == view.name)

    def process_batch(decoded: DataFrame, marks: HighWaterMarks) -> None:
        with persisted(
            _to_source_columns(get_accepted_rows(decoded, view), view)
        ) as incoming:
            rows, date_col = (
                normalize_source_rows(incoming, view).distinct(),
                view.source.date_partition_column,
            )
            if folder.exists():
                existing = decoded.sparkSession.read.schema(incoming.schema).parquet(
                    folder.path
                )
                if date_col:
                    dates = [
                        date
                        for (date,) in incoming.select(
                            col(quoted(date_col)).cast("string")
                        )
                        .distinct()
                        .collect()
                    ]
                    existing = existing.filter(
                        col(quoted(date_col)).cast("string").isin(dates)
                    )
                time_range = TimeRange.spanned_by(
                    normalize_source_rows(incoming, view), EVENT_TIME
                )
                rows = rows.subtract(normalize_source_rows(existing, view, time_range))
            new_rows = _to_source_columns(rows, view)
            writer = (
                new_rows.hint("rebalance", date_col).write.partitionBy(date_col)
                if date_col
                else new_rows.write
            )
            writer.parquet(folder.path, mode="append")

    return _for_each_decoded_batch(messages, [view], source, checkpoint, process_batch)


def _for_each_decoded_batch(
    messages: DataFrame,
    views: Sequence[FeatureView],
    source: StreamSource,
    checkpoint: str,
    process_batch: Callable[[DataFrame, HighWaterMarks], None],
) -> StreamingQuery:
    with configured(messages.sparkSession, PARSER_SETTINGS):
        return for_each_batch(
            decode(messages, views), source, checkpoint, process_batch
        )


def _to_source_columns(rows: DataFrame, view: FeatureView) -> DataFrame:
    """Map rows from the `read_view` schema to the column names of the view's source."""
    source = view.source
    name_map = {name: name for name in rows.columns}
    name_map |= {
        EVENT_TIME: source.event_timestamp_column,
        CREATED: source.created_timestamp_column,
    }
    columns = [
        col(name).alias(source.stored_name(declared))
        for name, declared in name_map.items()
        if declared
    ]
    if source.date_partition_column:
        columns.append(to_date(EVENT_TIME).alias(source.date_partition_column))
    return rows.select(*columns)
