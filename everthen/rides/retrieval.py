"""Point-in-time retrievals for ride requests and support tickets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from everthen.definitions import EVENT_TIME
from everthen.functions.times import time_literal
from everthen.plans.references import full_feature_name, match_column_name
from everthen.plans.retrieval import as_of_join, retrieve, retrieve_lagged
from everthen.rides import sql
from everthen.rides.repository import (
    DRIVER_FEATURES,
    NOW,
    driver_stats_view,
    repository,
    table,
)
from everthen.session import stored


def requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the event timestamp and ID of every ride request, plus the given columns."""
    return table(spark, data_dir, "ride_requests").select(
        EVENT_TIME, "request_id", *columns
    )


def historical_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set by joining each ride request to its driver's statistics as of the request time."""
    return retrieve(
        spark,
        repository(data_dir),
        DRIVER_FEATURES,
        table(spark, data_dir, "ride_requests"),
    ).to_df()


HISTORICAL_RETRIEVAL_SQL = f"""
SELECT e.event_timestamp, e.* EXCLUDE (event_timestamp), {sql.DRIVER_FEATURES}
FROM ride_requests e {sql.join_as_of()}
"""


def asof_short_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its zone's surge and open request count, with a 12-hour TTL."""
    references = ["zone_conditions:surge", "zone_conditions:open_requests"]
    return retrieve(
        spark, repository(data_dir), references, requests(spark, data_dir, "zone_id")
    ).to_df()


ASOF_SHORT_TTL_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.zone_id,
    f.surge AS zone_conditions__surge, f.open_requests AS zone_conditions__open_requests
FROM ride_requests e {sql.join_as_of("zone_conditions")}
"""


def asof_unlimited_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its vehicle's most recent check, with no TTL. Plates must match exactly."""
    references = ["vehicle_checks:odometer_km", "vehicle_checks:defects"]
    return retrieve(
        spark,
        repository(data_dir),
        references,
        requests(spark, data_dir, "plate", "logged_at"),
    ).to_df()


ASOF_UNLIMITED_AGE_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.plate, e.logged_at,
    f.odometer_km AS vehicle_checks__odometer_km, f.defects AS vehicle_checks__defects
FROM ride_requests e {sql.join_as_of("vehicle_checks")}
"""


def asof_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its driver's per-zone statistics on the composite key of driver and zone."""
    references = ["driver_zone_stats:pickups", "driver_zone_stats:avg_wait_min"]
    return retrieve(
        spark,
        repository(data_dir),
        references,
        requests(spark, data_dir, "driver_id", "zone_id"),
    ).to_df()


ASOF_COMPOSITE_KEY_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.driver_id, e.zone_id,
    f.pickups AS driver_zone_stats__pickups, f.avg_wait_min AS driver_zone_stats__avg_wait_min
FROM ride_requests e {sql.join_as_of("driver_zone_stats")}
"""


def asof_zoned_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join partner bookings with timezone-aware timestamps to driver statistics with naive UTC timestamps."""
    return retrieve(
        spark,
        repository(data_dir),
        DRIVER_FEATURES,
        table(spark, data_dir, "partner_bookings"),
    ).to_df()


ASOF_ZONED_TIMES_SQL = f"""
SELECT e.event_timestamp, e.* EXCLUDE (event_timestamp, utc), {sql.DRIVER_FEATURES}
FROM (SELECT *, make_timestamp(epoch_us(event_timestamp)) AS utc FROM partner_bookings) e {sql.join_as_of(at="e.utc")}
"""


def asof_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its rider's profile, read from account snapshots through a field mapping."""
    references = ["rider_profiles:lifetime_rides", "rider_profiles:stars"]
    return retrieve(
        spark, repository(data_dir), references, requests(spark, data_dir, "rider_id")
    ).to_df()


ASOF_FIELD_MAPPING_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.rider_id,
    f.n_rides AS rider_profiles__lifetime_rides, f.stars AS rider_profiles__stars
FROM ride_requests e {sql.join_as_of("rider_profiles", keys=("e.rider_id",))}
"""


def asof_typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its rider's string, boolean, array and struct features, exactly as stored."""
    references = [
        f"rider_profiles:{name}" for name in ("tier", "verified", "taste", "device")
    ]
    return retrieve(
        spark, repository(data_dir), references, requests(spark, data_dir, "rider_id")
    ).to_df()


ASOF_TYPED_FEATURES_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.rider_id, f.tier AS rider_profiles__tier,
    f.verified AS rider_profiles__verified, f.taste AS rider_profiles__taste, f.device AS rider_profiles__device
FROM ride_requests e {sql.join_as_of("rider_profiles", keys=("e.rider_id",))}
"""


def asof_multi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to driver and zone features supplied as DataFrames, including pushed driver rows.

    This previews the training data after the pushed rows are merged, without writing a new source first.
    """
    repo = repository(data_dir)
    history_df = table(spark, data_dir, "driver_hourly_stats")
    combined_df = history_df.unionByName(
        table(spark, data_dir, "driver_writes").select(*history_df.columns)
    )
    feature_tables = [
        (repo.view("driver_hourly_stats"), combined_df),
        (repo.view("zone_conditions"), table(spark, data_dir, "zone_conditions")),
    ]
    return as_of_join(requests(spark, data_dir, "driver_id", "zone_id"), feature_tables)


ASOF_MULTI_TABLE_SQL = f"""
WITH with_pushed AS ({sql.union([sql.select_valid_driver_rows(), sql.select_valid_driver_rows("driver_writes")])})
SELECT e.event_timestamp, e.request_id, e.driver_id, e.zone_id, {sql.DRIVER_FEATURES},
    area.surge AS zone_conditions__surge, area.open_requests AS zone_conditions__open_requests
FROM ride_requests e {sql.join_as_of(table="with_pushed")} {sql.join_as_of("zone_conditions", "area")}
"""


def retrieval_inferred_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each support ticket to its driver's conversion rate as of `opened_at`, the only timestamp column."""
    tickets_df = table(spark, data_dir, "support_tickets")
    return retrieve(
        spark, repository(data_dir), ["driver_hourly_stats:conv_rate"], tickets_df
    ).to_df()


RETRIEVAL_INFERRED_TIMESTAMP_SQL = f"""
SELECT e.opened_at, e.* EXCLUDE (opened_at), f.conv_rate AS driver_hourly_stats__conv_rate
FROM support_tickets e {sql.join_as_of(at="e.opened_at")}
"""


def retrieval_at_fixed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve features as of now for each distinct driver and zone pair in the requests, for batch scoring."""
    pairs_df = (
        table(spark, data_dir, "ride_requests")
        .select("driver_id", "zone_id")
        .dropna()
        .distinct()
    )
    references = [
        "driver_hourly_stats:conv_rate",
        "driver_hourly_stats:acc_rate",
        "driver_zone_stats:pickups",
    ]
    entities = stored(pairs_df, "pairs").withColumn(EVENT_TIME, time_literal(NOW))
    return retrieve(
        spark, repository(data_dir), references, entities, full_feature_names=False
    ).to_df()


RETRIEVAL_AT_FIXED_TIME_SQL = f"""
SELECT e.*, f.conv_rate, f.acc_rate, pair.pickups
FROM (SELECT DISTINCT {sql.NOW} AS event_timestamp, driver_id, zone_id FROM ride_requests
      WHERE driver_id IS NOT NULL AND zone_id IS NOT NULL) e
{sql.join_as_of()} {sql.join_as_of("driver_zone_stats", "pair")}
"""


def on_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-demand offer value features for each request from its fare and its driver's rates."""
    references = [
        "driver_hourly_stats:conv_rate",
        "offer_value:expected_cents",
        "offer_value:success_rate",
    ]
    entities = requests(spark, data_dir, "driver_id", "fare_cents")
    return retrieve(spark, repository(data_dir), references, entities).to_df()


ON_DEMAND_FEATURES_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.driver_id, e.fare_cents, f.conv_rate AS driver_hourly_stats__conv_rate,
    e.fare_cents * f.conv_rate::DOUBLE AS offer_value__expected_cents,
    f.conv_rate::DOUBLE * f.acc_rate::DOUBLE AS offer_value__success_rate
FROM ride_requests e {sql.join_as_of()}
"""


def retrieval_known_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve driver statistics using only rows already written at request time, to avoid data leakage."""
    view = driver_stats_view(data_dir)
    entities = requests(spark, data_dir, "driver_id")
    match_col = col(match_column_name(view.name))
    return retrieve(
        spark, [view], DRIVER_FEATURES, entities, known_only=True
    ).matches.select(
        *entities.columns,
        match_col[EVENT_TIME].alias("feature_timestamp"),
        *(
            match_col[name].alias(full_feature_name(view.name, name))
            for name in view.feature_names
        ),
    )


RETRIEVAL_KNOWN_AT_TIME_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.driver_id, known.event_timestamp AS feature_timestamp,
    known.conv_rate AS driver_hourly_stats__conv_rate, known.acc_rate AS driver_hourly_stats__acc_rate,
    known.avg_daily_trips AS driver_hourly_stats__avg_daily_trips
FROM ride_requests e
{sql.join_latest_known("e.event_timestamp", "s.event_timestamp >= e.event_timestamp - INTERVAL 365 DAY")}
"""

_LAG_DAYS = (0, 1, 7, 30)


def retrieval_lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the driver's conversion rate for each request at lags of 0, 1, 7 and 30 days."""
    lags = {f"{days}d": timedelta(days=days) for days in _LAG_DAYS}
    return retrieve_lagged(
        requests(spark, data_dir, "driver_id"),
        driver_stats_view(data_dir),
        ["conv_rate"],
        lags,
    )


RETRIEVAL_LAGGED_FEATURES_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.driver_id,
    {", ".join(f"f{days}.conv_rate AS conv_rate_{days}d" for days in _LAG_DAYS)}
FROM ride_requests e
{" ".join(sql.join_as_of(alias=f"f{days}", at=f"e.event_timestamp - INTERVAL {days} DAY") for days in _LAG_DAYS)}
"""


def retrieval_chained_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the surge in its rider's home zone as of the request time.

    The first retrieval supplies the join key for the second. The intermediate result is materialized
    because a retrieval reads its entity rows more than once.
    """
    repo = repository(data_dir)
    home_zones_df = retrieve(
        spark,
        repo,
        ["rider_profiles:home_zone_id"],
        requests(spark, data_dir, "rider_id"),
    ).to_df()
    home_zones_df = home_zones_df.withColumnRenamed(
        "rider_profiles__home_zone_id", "zone_id"
    )
    surge_job = retrieve(
        spark, repo, ["zone_conditions:surge"], stored(home_zones_df, "homes")
    )
    return surge_job.to_df().withColumnsRenamed(
        {"zone_id": "home_zone_id", "zone_conditions__surge": "home_surge"}
    )


RETRIEVAL_CHAINED_KEYS_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.rider_id, rider.home_zone_id, f.surge AS home_surge
FROM ride_requests e
{sql.join_as_of("rider_profiles", "rider", keys=("e.rider_id",))}
{sql.join_as_of("zone_conditions", keys=("rider.home_zone_id",))}
"""
