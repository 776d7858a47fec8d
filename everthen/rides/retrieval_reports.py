"""Scan size, diagnostic and tracing reports for ride request retrievals."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from everthen.monitoring import retrievals
from everthen.plans.references import full_feature_name
from everthen.plans.retrieval import retrieve
from everthen.rides import sql
from everthen.rides.repository import (
    DRIVER_FEATURES,
    NOW,
    driver_stats_view,
    repository,
    table,
)
from everthen.rides.retrieval import requests
from everthen.session import new_shared_path
from everthen.sources.entities import records_to_df
from everthen.store import FeatureStore
from everthen.tracing import SpanLog, Tracer


def retrieval_scan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range and row count that a retrieval would scan in each source, without running it."""
    return retrievals.compute_scan_ranges(
        requests(spark, data_dir), repository(data_dir).views.values()
    )


RETRIEVAL_SCAN_RANGES_SQL = sql.union(f"""
    SELECT '{view}' AS view_name, *, (SELECT count(*) FROM {view}) AS source_rows,
        (SELECT count(*) FROM {view} s
         WHERE s.{source.time} <= entity_max AND (range_start IS NULL OR s.{source.time} >= range_start)
        ) AS rows_in_range
    FROM (SELECT min(event_timestamp) AS entity_min, max(event_timestamp) AS entity_max,
                 min(event_timestamp) - {source.max_age} AS range_start FROM ride_requests)
    """ for view, source in sql.SOURCES.items())


def retrieval_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's matching driver row and whether it was created after the request, or why none matched."""
    return retrievals.audit_matches(
        requests(spark, data_dir, "driver_id"), driver_stats_view(data_dir)
    )


RETRIEVAL_MATCH_AUDIT_SQL = f"""
WITH hours AS (SELECT driver_id, event_timestamp, max(created) AS created FROM {sql.select_valid_driver_rows()} GROUP BY ALL)
SELECT e.event_timestamp, e.request_id, e.driver_id, CASE
    WHEN e.driver_id IS NULL THEN 'null_key'
    WHEN e.event_timestamp IS NULL THEN 'null_time'
    WHEN e.driver_id NOT IN (SELECT driver_id FROM hours) THEN 'unknown_key'
    WHEN f.event_timestamp IS NULL THEN 'too_early'
    WHEN f.event_timestamp < e.event_timestamp - INTERVAL 365 DAY THEN 'expired'
    WHEN f.created > e.event_timestamp THEN 'hindsight' ELSE 'matched' END AS status,
    f.event_timestamp AS feature_timestamp, f.created AS feature_created
FROM ride_requests e ASOF LEFT JOIN hours f ON e.driver_id = f.driver_id AND e.event_timestamp >= f.event_timestamp
"""

_CANDIDATE_HOURS = (1, 12, 24, 168, 720, 8760, 0)


def ttl_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of requests that would match driver features for TTLs from one hour to unlimited."""
    entities = requests(spark, data_dir, "driver_id")
    return retrievals.coverage_by_max_age(
        entities, driver_stats_view(data_dir), _CANDIDATE_HOURS
    )


TTL_COVERAGE_SWEEP_SQL = f"""
WITH ages AS (SELECT e.event_timestamp - f_time.event_timestamp AS age FROM ride_requests e {sql.join_as_of()})
SELECT *, matched_rows / nullif(entity_rows, 0) AS coverage FROM (
    SELECT ttl_hours, (SELECT count(*) FROM ages) AS entity_rows,
        (SELECT count(age) FROM ages WHERE ttl_hours = 0 OR age <= to_hours(ttl_hours)) AS matched_rows
    FROM unnest({list(_CANDIDATE_HOURS)}) candidates(ttl_hours))
"""


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily skew between conversion rates in training and in an online table materialized nightly."""
    return retrievals.compute_serving_skew(
        requests(spark, data_dir, "driver_id"), driver_stats_view(data_dir), "conv_rate"
    )


TRAINING_SERVING_SKEW_SQL = f"""
SELECT e.event_timestamp::DATE AS request_day, count(*) AS requests,
    count(*) FILTER (f.conv_rate IS DISTINCT FROM known.conv_rate) AS differing,
    avg(abs(f.conv_rate::DOUBLE - known.conv_rate::DOUBLE))
        FILTER (isfinite(f.conv_rate) AND isfinite(known.conv_rate)) AS mean_abs_diff
FROM (SELECT *, date_trunc('day', event_timestamp) AS midnight FROM ride_requests WHERE event_timestamp IS NOT NULL) e
{sql.join_as_of()} {sql.join_latest_known("e.midnight")}
GROUP BY request_day
"""


def approx_feature_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of driver feature age in the training set, per month."""
    entities = requests(spark, data_dir, "driver_id")
    return retrievals.estimate_feature_ages(
        entities, driver_stats_view(data_dir), [50, 90, 99]
    )


def operation_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply, materialize and retrieve the driver view with tracing enabled, and return the stored spans."""
    base_path = new_shared_path(spark, "traced")
    with SpanLog(spark, f"{base_path}/spans") as span_log:
        store = FeatureStore(spark, f"{base_path}/store", tracer=Tracer([span_log]))
        store.apply([driver_stats_view(data_dir)])
        store.materialize_incremental(NOW)
        job = store.get_historical_features(
            table(spark, data_dir, "ride_requests"), DRIVER_FEATURES
        )
        job.export(f"{base_path}/training-set")
    return span_log.read()


def trace_retrieval_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored spans of a failed and a successful `to_df()` call. An unused retrieval emits no spans."""
    base_path = new_shared_path(spark, "traced")
    entities = table(spark, data_dir, "ride_requests")
    driver_view = driver_stats_view(data_dir)
    missing_source_view = replace(
        driver_view,
        name="lost_stats",
        source=replace(driver_view.source, path=f"{base_path}/lost"),
    )
    features = {"driver_hourly_stats": "conv_rate", "zone_conditions": "surge"}
    features_by_job = {
        "broken": {"lost_stats": "conv_rate"},
        "training": features,
        "unused": features,
    }

    with SpanLog(spark, f"{base_path}/spans") as span_log:
        jobs = {}
        for name, job_features in features_by_job.items():
            references, tracer = list(map(":".join, job_features.items())), Tracer(
                [span_log], trace_id=name
            )
            jobs[name] = retrieve(
                spark,
                [*repository(data_dir), missing_source_view],
                references,
                entities,
                tracer=tracer,
            )
        with suppress(AnalysisException):
            jobs["broken"].to_df()
        training_df = jobs["training"].to_df()

    row_count, *non_null_counts = training_df.agg(
        F.count("*"),
        *(F.count(full_feature_name(*feature)) for feature in features.items()),
    ).first()
    counts = [
        {"view_name": view, "frame_rows": row_count, "value_count": count}
        for view, count in zip(features, non_null_counts)
    ]
    counts_df = records_to_df(
        spark, counts, "view_name string, frame_rows bigint, value_count bigint"
    )
    spans_df = span_log.read().join(
        counts_df.withColumn("trace_id", lit("training")),
        ["trace_id", "view_name"],
        "left",
    )
    return spans_df.selectExpr(
        "trace_id AS job_name",
        "view_name",
        "outcome",
        "error AS error_message",
        "1000 * duration_seconds AS duration_ms",
        "frame_rows",
        "value_count",
    )
