"""Validation and monitoring of the ride service's feature sources."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from everthen.definitions import EVENT_TIME
from everthen.functions.columns import union_by_name
from everthen.functions.times import DAY, MICROSECOND, TimeRange, time_literal
from everthen.monitoring.features import (
    compute_drift,
    estimate_quantiles,
    profile_features,
)
from everthen.monitoring.sources import (
    find_conflicts,
    estimate_hot_keys,
    estimate_key_counts,
    compute_freshness,
    compute_write_lags,
)
from everthen.monitoring.validation import quarantine_invalid_rows, validate_source
from everthen.rides import sql
from everthen.rides.repository import NOW, driver_stats_view, repository, table
from everthen.session import new_shared_path
from everthen.sources.offline import read_view


def validate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each view's schema and count its null keys, null event times and duplicate versions."""
    return union_by_name(
        validate_source(spark, view) for view in repository(data_dir).views.values()
    )


VALIDATE_VIEWS_SQL = sql.union(f"""
    SELECT '{view}' AS view_name, count(*) AS row_count,
        count(*) FILTER ({" OR ".join(f"{key} IS NULL" for key in source.keys)}) AS null_keys,
        count(*) - count({source.time}) AS null_event_ts,
        count(*) - count(DISTINCT row({", ".join(source.keys)}, {source.time}, {source.created})) AS duplicate_keys,
        min({source.time}) AS min_ts, max({source.time}) AS max_ts
    FROM {view}
    """ for view, source in sql.SOURCES.items())


def validate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the driver history into valid and quarantined rows, and return the latter with rejection reasons."""
    rules = {
        "null_key": isnull("driver_id"),
        "null_time": isnull(EVENT_TIME),
        "future_time": col(EVENT_TIME) > time_literal(NOW),
        "bad_rate": ~col("conv_rate").between(0, 1) | ~col("acc_rate").between(0, 1),
        "bad_trips": col("avg_daily_trips") < 0,
    }
    base_path = new_shared_path(spark, "validated")
    source_df = read_view(spark, driver_stats_view(data_dir))
    return quarantine_invalid_rows(
        source_df, rules, f"{base_path}/clean", f"{base_path}/quarantine"
    ).offending


VALIDATE_SOURCE_ROWS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN driver_id IS NULL THEN 'null_key' END,
    CASE WHEN event_timestamp IS NULL THEN 'null_time' END,
    CASE WHEN event_timestamp > {sql.NOW} THEN 'future_time' END,
    CASE WHEN isnan(conv_rate) OR conv_rate < 0 OR conv_rate > 1 OR isnan(acc_rate) OR acc_rate < 0 OR acc_rate > 1
        THEN 'bad_rate' END,
    CASE WHEN avg_daily_trips < 0 THEN 'bad_trips' END) AS reasons
FROM driver_hourly_stats WHERE reasons <> ''
"""


def view_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each view's key count, expired key count and median feature age."""
    return compute_freshness(
        [
            (view, read_view(spark, view))
            for view in repository(data_dir).views.values()
        ],
        NOW,
    )


VIEW_FRESHNESS_SQL = sql.union(f"""
    SELECT '{view}' AS view_name, count(*) AS key_count,
        count(*) FILTER (newest < {sql.NOW} - {source.max_age}) AS expired_keys,
        list_sort(list(epoch_us({sql.NOW}) - epoch_us(newest)))[(count(*) + 1) // 2] / 1e6 AS median_age_seconds,
        max(newest) AS newest_ts
    FROM (SELECT {source.time} AS newest FROM {sql.select_latest_per_key(view, sql.NOW)})
    """ for view, source in sql.SOURCES.items())


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each online feature (null count, range, mean, standard deviation) to inform validation rules."""
    return union_by_name(
        profile_features(read_view(spark, view), view)
        for view in repository(data_dir).online_views
    )


FEATURE_PROFILE_SQL = sql.union(f"""
    SELECT '{view}' AS view_name, '{name}' AS feature_name, count(*) - count({name}) AS null_count,
        count({name}) - count(x) AS non_finite_count, count(x) AS finite_count,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
    FROM (SELECT {name}, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM {view})
    """ for view, source in sql.ONLINE_SOURCES.items() for name in source.features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift (PSI) of `conv_rate` and `acc_rate` in 2024 against a 2023 baseline."""
    baseline = TimeRange(datetime(2023, 1, 1), datetime(2024, 1, 1) - MICROSECOND)
    months = [date(2024, month, 1) for month in range(1, 13)]
    source_df = read_view(spark, driver_stats_view(data_dir))
    return compute_drift(
        source_df,
        ["conv_rate", "acc_rate"],
        baseline,
        months,
        value_range=(0, 1),
        bins=8,
    )


FEATURE_DRIFT_SQL = sql.union(f"""
    WITH binned AS (
        SELECT date_trunc('month', event_timestamp)::DATE AS its_month, least(floor({name}::DOUBLE * 8), 7) AS its_bin
        FROM driver_hourly_stats WHERE {name} BETWEEN 0 AND 1),
    counts AS (
        SELECT make_date(2024, cell // 8 + 1, 1) AS month_start,
            (SELECT count(*) FROM binned
             WHERE its_month = make_date(2024, cell // 8 + 1, 1) AND its_bin = cell % 8) own,
            (SELECT count(*) FROM binned WHERE year(its_month) = 2023 AND its_bin = cell % 8) base
        FROM range(96) cells(cell)),
    shares AS (
        SELECT *, (own + 1) / (sum(own) OVER w + 8) AS m, (base + 1) / (sum(base) OVER w + 8) AS b
        FROM counts WINDOW w AS (PARTITION BY month_start))
    SELECT '{name}' AS feature_name, month_start, sum(own)::BIGINT AS value_count,
        sum(base)::BIGINT AS baseline_count, sum((m - b) * ln(m / b)) AS psi
    FROM shares GROUP BY month_start
    """ for name in ("conv_rate", "acc_rate"))


def source_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly write lag of driver rows, used to size the materialization lookback window."""
    return compute_write_lags(
        read_view(spark, driver_stats_view(data_dir)), late_after=DAY
    )


SOURCE_LAG_REPORT_SQL = """
SELECT date_trunc('month', event_timestamp)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 86400) AS late_rows,
    list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(created) - epoch_us(event_timestamp)) / 1e6 AS delay FROM driver_hourly_stats)
WHERE delay IS NOT NULL
GROUP BY month_start
"""


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver rows with the same key and timestamps but conflicting feature values."""
    view = driver_stats_view(data_dir)
    return find_conflicts(read_view(spark, view), view)


SOURCE_CONFLICTS_SQL = f"""
SELECT driver_id, event_timestamp, created, count(*) AS row_count,
    count(DISTINCT row(conv_rate, acc_rate, avg_daily_trips)) AS variants,
    created IS NOT DISTINCT FROM max(created) OVER (PARTITION BY driver_id, event_timestamp) AS can_be_served
FROM {sql.select_valid_driver_rows()}
GROUP BY driver_id, event_timestamp, created
QUALIFY variants > 1
"""


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active key count and cumulative online table size per online view and month."""
    return estimate_key_counts(
        [(view, read_view(spark, view)) for view in repository(data_dir).online_views]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 1st and 99th percentiles of each online feature, to help set valid ranges."""
    views = repository(data_dir).online_views
    return union_by_name(
        estimate_quantiles(read_view(spark, view), view, [1, 25, 50, 75, 99])
        for view in views
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot driver IDs, such as fleet accounts, with an estimated 1% or more of the history or request rows."""
    reports = []
    for name in ("driver_hourly_stats", "ride_requests"):
        hot_keys = estimate_hot_keys(
            table(spark, data_dir, name), "driver_id", share=0.01, error=0.001
        )
        reports.append(hot_keys.select(lit(name).alias("table_name"), "*"))
    return union_by_name(reports)
