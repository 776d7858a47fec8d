"""Online feature serving jobs for the ride service, and their monitoring reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from everthen.functions.times import TimeRange
from everthen.monitoring.online import (
    audit_online,
    compute_hit_rates,
    summarize_reference_usage,
)
from everthen.plans.serving import (
    read_online,
    read_requested_features,
    read_online_with_ttl,
)
from everthen.rides import sql
from everthen.rides.repository import (
    QUARTER_START,
    driver_stats_view,
    create_store,
    repository,
    table,
)
from everthen.sources.offline import read_view


def _read_lookups(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return table(spark, data_dir, "online_lookups").select(
        "lookup_id", "pos", "driver_id", *columns
    )


def _deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "online_drivers")


def online_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read features from the deployed driver table for every lookup position, including misses."""
    return read_online(
        _read_lookups(spark, data_dir),
        _deployed(spark, data_dir),
        driver_stats_view(data_dir),
    )


ONLINE_READ_SQL = """
SELECT lookup_id, pos, driver_id, event_timestamp IS NOT NULL AS found,
    event_timestamp, conv_rate, acc_rate, avg_daily_trips
FROM online_lookups LEFT JOIN online_drivers USING (driver_id)
"""


def online_read_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the requested driver features for each lookup, one row per feature."""
    lookups = _read_lookups(spark, data_dir, "feature_refs")
    results = read_requested_features(
        lookups, _deployed(spark, data_dir), driver_stats_view(data_dir), "feature_refs"
    )
    return results.drop("driver_id")


ONLINE_READ_SUBSET_SQL = sql.union(f"""
    SELECT lookup_id, pos, '{name}' AS feature_name, event_timestamp IS NOT NULL AS found,
        {name}::DOUBLE AS value, event_timestamp
    FROM online_lookups LEFT JOIN online_drivers USING (driver_id)
    WHERE feature_refs IS NULL OR list_contains(feature_refs, 'driver_hourly_stats:{name}')
    """ for name in sql.SOURCES["driver_hourly_stats"].features)


def online_read_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve lookups with the TTL enforced, distinguishing expired driver rows from missing ones."""
    lookups = _read_lookups(spark, data_dir, "requested_at")
    results = read_online_with_ttl(
        lookups, _deployed(spark, data_dir), driver_stats_view(data_dir), "requested_at"
    )
    return results.drop("requested_at")


ONLINE_READ_TTL_SQL = """
SELECT lookup_id, pos, driver_id,
    CASE WHEN event_timestamp IS NULL THEN 'missing'
         WHEN event_timestamp < requested_at - INTERVAL 365 DAY THEN 'expired' ELSE 'present' END AS status,
    event_timestamp,
    CASE WHEN status = 'present' THEN conv_rate END AS conv_rate,
    CASE WHEN status = 'present' THEN acc_rate END AS acc_rate,
    CASE WHEN status = 'present' THEN avg_daily_trips END AS avg_daily_trips
FROM online_lookups LEFT JOIN online_drivers USING (driver_id)
"""


def online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the three online views up to 2024-12-01, then assemble a feature vector for every lookup."""
    store = create_store(spark, *repository(data_dir).online_views)
    store.materialize_incremental(datetime(2024, 12, 1))
    feature_refs = [
        "driver_hourly_stats:conv_rate",
        "driver_hourly_stats:avg_daily_trips",
        "driver_zone_stats:pickups",
        "zone_conditions:surge",
    ]
    return store.get_online_features(
        feature_refs, _read_lookups(spark, data_dir, "zone_id")
    ).to_df()


ONLINE_FEATURES_SQL = f"""
SELECT lookup_id, pos, driver_id, zone_id, conv_rate, avg_daily_trips, pickups, surge
FROM online_lookups
LEFT JOIN {sql.select_latest_per_key("driver_hourly_stats", "TIMESTAMP '2024-12-01'")} USING (driver_id)
LEFT JOIN {sql.select_latest_per_key("driver_zone_stats", "TIMESTAMP '2024-12-01'")} USING (driver_id, zone_id)
LEFT JOIN {sql.select_latest_per_key("zone_conditions", "TIMESTAMP '2024-12-01'")} USING (zone_id)
"""


def online_on_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride offer's expected value from the online table, using the same on-demand view as training."""
    repo = repository(data_dir)
    store = create_store(
        spark, repo.view("driver_hourly_stats"), repo.on_demand_views["offer_value"]
    )
    store.online_write_batch("driver_hourly_stats", _deployed(spark, data_dir))
    offers = table(spark, data_dir, "ride_requests").select(
        "request_id", "driver_id", "fare_cents"
    )
    return store.get_online_features(
        ["offer_value:expected_cents", "offer_value:success_rate"], offers
    ).to_df()


ONLINE_ON_DEMAND_FEATURES_SQL = """
SELECT request_id, driver_id, fare_cents, fare_cents * conv_rate::DOUBLE AS expected_cents,
    conv_rate::DOUBLE * acc_rate::DOUBLE AS success_rate
FROM ride_requests LEFT JOIN online_drivers USING (driver_id)
"""


def online_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily driver lookup metrics: calls, keys, hits and the oldest event time served."""
    lookups = _read_lookups(spark, data_dir, "requested_at")
    return compute_hit_rates(
        lookups,
        _deployed(spark, data_dir),
        driver_stats_view(data_dir),
        "lookup_id",
        "requested_at",
    )


ONLINE_HIT_RATES_SQL = """
SELECT requested_at::DATE AS request_day, count(DISTINCT lookup_id) AS calls, count(*) AS entity_rows,
    count(DISTINCT driver_id) AS distinct_keys, count(event_timestamp) AS hits, hits / entity_rows AS hit_rate,
    min(event_timestamp) AS oldest_served_ts
FROM online_lookups LEFT JOIN online_drivers USING (driver_id)
GROUP BY request_day
"""


def online_offline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed driver table with the expected materialization as of the quarter start."""
    view = driver_stats_view(data_dir)
    return audit_online(
        _deployed(spark, data_dir),
        read_view(spark, view, TimeRange(None, QUARTER_START)),
        view,
    )


ONLINE_OFFLINE_AUDIT_SQL = f"""
SELECT driver_id, CASE
    WHEN s.event_timestamp IS NULL THEN 'missing'
    WHEN due.event_timestamp IS NULL THEN 'orphan'
    WHEN s.event_timestamp <> due.event_timestamp THEN if(s.event_timestamp < due.event_timestamp, 'stale', 'ahead')
    WHEN s.created IS DISTINCT FROM due.created THEN if(s.created IS NULL OR s.created < due.created, 'stale', 'ahead')
    WHEN s.conv_rate IS DISTINCT FROM due.conv_rate OR s.acc_rate IS DISTINCT FROM due.acc_rate
        OR s.avg_daily_trips IS DISTINCT FROM due.avg_daily_trips THEN 'differs'
    ELSE 'equal' END AS status,
    s.event_timestamp AS online_ts, due.event_timestamp AS offline_ts
FROM online_drivers s FULL JOIN {sql.select_latest_per_key("driver_hourly_stats", sql.QUARTER_START)} due USING (driver_id)
"""


def feature_ref_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage of each feature reference and flag invalid references."""
    lookups = table(spark, data_dir, "online_lookups")
    return summarize_reference_usage(
        lookups, repository(data_dir).online_views, "lookup_id", "feature_refs"
    )


_KNOWN_REFERENCES = [
    f"{view}:{name}"
    for view, source in sql.ONLINE_SOURCES.items()
    for name in source.features
]
FEATURE_REF_USAGE_SQL = f"""
SELECT feature_ref, CASE
    WHEN len(string_split(feature_ref, ':')) <> 2 OR list_contains(string_split(feature_ref, ':'), '') THEN 'malformed'
    WHEN split_part(feature_ref, ':', 1) NOT IN {tuple(sql.ONLINE_SOURCES)} THEN 'unknown_view'
    WHEN feature_ref NOT IN {tuple(_KNOWN_REFERENCES)} THEN 'unknown_feature' ELSE 'ok' END AS status,
    count(*) AS entity_rows, count(DISTINCT lookup_id) AS calls
FROM (SELECT lookup_id, unnest(list_distinct(feature_refs)) AS feature_ref FROM online_lookups)
WHERE feature_ref IS NOT NULL
GROUP BY feature_ref
"""
