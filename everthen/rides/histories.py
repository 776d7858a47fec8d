"""Maintenance jobs and derived tables for the driver statistics history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, to_date

from everthen.definitions import CREATED, EVENT_TIME, FileSource
from everthen.plans.histories import (
    deduplicate,
    upsert,
    apply_retention,
    build_snapshots,
    build_validity_intervals,
)
from everthen.plans.references import match_column_name
from everthen.plans.retrieval import TimestampedEntities, retrieve
from everthen.rides import sql
from everthen.rides.repository import DRIVER_FEATURES, NOW, driver_stats_view, table
from everthen.session import new_shared_path
from everthen.sources.exports import EVENT_DATE, export_by_date
from everthen.sources.offline import read_view

_ONE_ROW_PER_HOUR = sql.select_latest_driver_rows(
    sql.select_valid_driver_rows(), per="driver_id, event_timestamp"
)


def source_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the history to the time range and columns needed to retrieve `conv_rate` for the ride requests."""
    view = driver_stats_view(data_dir)
    history_df = TimestampedEntities(
        table(spark, data_dir, "ride_requests")
    ).needed_rows(view, view.ttl)
    return history_df.select(EVENT_TIME, *view.join_keys, CREATED, "conv_rate")


SOURCE_RANGE_EXTRACT_SQL = """
SELECT event_timestamp, driver_id, created, conv_rate FROM driver_hourly_stats
WHERE event_timestamp BETWEEN (SELECT min(event_timestamp) - INTERVAL 365 DAY FROM ride_requests)
    AND (SELECT max(event_timestamp) FROM ride_requests)
"""


def source_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by driver and hour, keeping the row that a retrieval would select and adding a version count."""
    view = driver_stats_view(data_dir)
    return deduplicate(read_view(spark, view), view)


SOURCE_DEDUPLICATE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY driver_id, event_timestamp) AS version_count FROM {sql.select_valid_driver_rows()}
QUALIFY row_number() OVER (PARTITION BY driver_id, event_timestamp ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
"""


def feature_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build non-overlapping validity intervals, so that any tool can get point-in-time values with a range lookup."""
    view = driver_stats_view(data_dir)
    return build_validity_intervals(read_view(spark, view), view)


FEATURE_VALIDITY_INTERVALS_SQL = f"""
SELECT driver_id, event_timestamp AS valid_from,
    least(event_timestamp + INTERVAL 365 DAY,
          lead(event_timestamp) OVER (PARTITION BY driver_id ORDER BY event_timestamp) - INTERVAL 1 MICROSECOND
    ) AS valid_to,
    conv_rate, acc_rate, avg_daily_trips
FROM {_ONE_ROW_PER_HOUR}
"""


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each driver's valid statistics at the start of every month from January 2024 to now, for backtests."""
    view = driver_stats_view(data_dir)
    month_starts = [*(datetime(2024, month, 1) for month in range(1, 13)), NOW]
    return build_snapshots(read_view(spark, view), view, month_starts)


MONTHLY_FEATURE_SNAPSHOTS_SQL = f"""
SELECT snapshot_at, driver_id, event_timestamp, conv_rate, acc_rate, avg_daily_trips
FROM generate_series(TIMESTAMP '2024-01-01', {sql.NOW}, INTERVAL 1 MONTH) months(snapshot_at)
JOIN {sql.select_valid_driver_rows()} ON event_timestamp BETWEEN snapshot_at - INTERVAL 365 DAY AND snapshot_at
QUALIFY row_number() OVER (PARTITION BY snapshot_at, driver_id ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
"""


def source_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pruned copy of the source that gives identical results for retrievals from July 2024 onward."""
    view = driver_stats_view(data_dir)
    retained_df = apply_retention(read_view(spark, view), view, datetime(2024, 7, 1))
    return export_by_date(retained_df, new_shared_path(spark, "retained")).drop(
        EVENT_DATE
    )


SOURCE_RETENTION_SQL = f"""
FROM {_ONE_ROW_PER_HOUR} WHERE event_timestamp > TIMESTAMP '2024-07-01'
UNION ALL
FROM {sql.select_latest_per_key("driver_hourly_stats", "TIMESTAMP '2024-07-01'")}
WHERE event_timestamp >= TIMESTAMP '2024-07-01' - INTERVAL 365 DAY
"""


def offline_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows pushed online into a copy of the offline source, so that training data includes what was served."""
    view = driver_stats_view(data_dir)
    merged_df = upsert(
        read_view(spark, view), table(spark, data_dir, "driver_writes"), view
    )
    return export_by_date(merged_df, new_shared_path(spark, "merged")).drop(EVENT_DATE)


OFFLINE_SOURCE_MERGE_SQL = f"""
SELECT merged.*, CASE
    WHEN was.driver_id IS NULL THEN 'inserted'
    WHEN merged IS DISTINCT FROM was THEN 'updated' ELSE 'same' END AS change_kind
FROM {sql.select_latest_driver_rows(sql.select_valid_driver_rows(), sql.select_valid_driver_rows("driver_writes"), per="driver_id, event_timestamp")} merged
LEFT JOIN {_ONE_ROW_PER_HOUR} was ON was.driver_id = merged.driver_id AND was.event_timestamp = merged.event_timestamp
"""


def source_partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by date, then report which partitions a retrieval needs and the requests served by each."""
    view = driver_stats_view(data_dir)
    path = new_shared_path(spark, "by-date")
    partitioned_df = export_by_date(read_view(spark, view), path)
    view = replace(
        view,
        source=FileSource(path, EVENT_TIME, CREATED, date_partition_column=EVENT_DATE),
    )
    entities = table(spark, data_dir, "ride_requests").select(
        EVENT_TIME, *view.join_keys
    )
    matches_df = retrieve(spark, [view], DRIVER_FEATURES[:1], entities).matches
    request_counts = matches_df.groupBy(
        to_date(f"{match_column_name(view.name)}.{EVENT_TIME}").alias(EVENT_DATE)
    ).count()
    in_scan_range = (
        TimestampedEntities(entities)
        .span.reaching_back(view.ttl)
        .touches(col(EVENT_DATE))
    )
    row_counts = partitioned_df.groupBy(EVENT_DATE).agg(count("*").alias("row_count"))
    return row_counts.join(request_counts, EVENT_DATE, "left").select(
        coalesce(col(EVENT_DATE).cast("string"), lit("none")).alias("date_label"),
        "row_count",
        coalesce(in_scan_range, lit(False)).alias("needed"),
        coalesce("count", lit(0)).alias("requests_served"),
    )


SOURCE_PARTITION_BY_DATE_SQL = f"""
WITH days AS (SELECT event_timestamp::DATE AS day, count(*) AS row_count FROM driver_hourly_stats GROUP BY ALL),
served AS (SELECT f.event_timestamp::DATE AS day, count(*) AS n FROM ride_requests e {sql.join_as_of()} GROUP BY ALL)
SELECT coalesce(day::VARCHAR, 'none') AS date_label, row_count,
    coalesce(day BETWEEN (SELECT (min(event_timestamp) - INTERVAL 365 DAY)::DATE FROM ride_requests)
        AND (SELECT max(event_timestamp)::DATE FROM ride_requests), false) AS needed,
    coalesce(n, 0) AS requests_served
FROM days LEFT JOIN served USING (day)
"""
