"""The entities and feature views of the ride-hailing service."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from everthen.definitions import (
    Entity,
    Feature,
    FeatureView,
    FileSource,
    OnDemandView,
    Repository,
    StreamSource,
)
from everthen.session import new_shared_path
from everthen.store import FeatureStore

# The as-of time for scheduled jobs, and the start of the quarter ending at that time.
NOW = datetime(2025, 1, 1)
QUARTER_START = datetime(2024, 10, 1)

DRIVER_FEATURES = (
    "driver_hourly_stats:conv_rate",
    "driver_hourly_stats:acc_rate",
    "driver_hourly_stats:avg_daily_trips",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _compute_offer_value(inputs: Mapping[str, Column]) -> dict[str, Column]:
    conv_rate = inputs["driver_hourly_stats:conv_rate"].cast("double")
    return {
        "expected_cents": inputs["fare_cents"] * conv_rate,
        "success_rate": conv_rate
        * inputs["driver_hourly_stats:acc_rate"].cast("double"),
    }


def repository(data_dir: str) -> Repository:
    device_schema = (
        StructType().add("platform", StringType()).add("app_build", IntegerType())
    )
    return Repository(
        [
            Entity("driver", LongType(), join_key="driver_id"),
            Entity("rider", LongType(), join_key="rider_id"),
            Entity("zone", LongType(), join_key="zone_id"),
            Entity("vehicle", StringType(), join_key="plate"),
            FeatureView(
                name="driver_hourly_stats",
                entities=["driver"],
                features=[
                    Feature("conv_rate", FloatType()),
                    Feature("acc_rate", FloatType()),
                    Feature("avg_daily_trips", LongType()),
                ],
                source=FileSource(
                    table_path(data_dir, "driver_hourly_stats"),
                    "event_timestamp",
                    "created",
                ),
                ttl=timedelta(days=365),
            ),
            FeatureView(
                name="driver_zone_stats",
                entities=["driver", "zone"],
                features=[
                    Feature("pickups", IntegerType()),
                    Feature("avg_wait_min", DoubleType()),
                ],
                source=FileSource(
                    table_path(data_dir, "driver_zone_stats"),
                    "event_timestamp",
                    "created",
                ),
                ttl=timedelta(days=30),
            ),
            FeatureView(
                name="zone_conditions",
                entities=["zone"],
                features=[
                    Feature("surge", DoubleType()),
                    Feature("open_requests", IntegerType()),
                ],
                source=FileSource(
                    table_path(data_dir, "zone_conditions"), "observed_at", "loaded_at"
                ),
                ttl=timedelta(hours=12),
            ),
            FeatureView(
                name="rider_profiles",
                entities=["rider"],
                features=[
                    Feature("lifetime_rides", LongType()),
                    Feature("stars", DoubleType()),
                    Feature("home_zone_id", LongType()),
                    Feature("tier", StringType()),
                    Feature("verified", BooleanType()),
                    Feature("taste", ArrayType(FloatType())),
                    Feature("device", device_schema),
                ],
                source=FileSource(
                    table_path(data_dir, "rider_profiles"),
                    field_mapping={
                        "account_no": "rider_id",
                        "snapshot_at": "event_timestamp",
                        "n_rides": "lifetime_rides",
                    },
                    ties_are_copies=True,
                ),
                ttl=timedelta(days=180),
                online=False,
            ),
            FeatureView(
                name="vehicle_checks",
                entities=["vehicle"],
                features=[
                    Feature("odometer_km", LongType()),
                    Feature("defects", IntegerType()),
                ],
                source=FileSource(
                    table_path(data_dir, "vehicle_checks"), "logged_at", "created"
                ),
                ttl=timedelta(0),
                online=False,
            ),
            OnDemandView(
                name="offer_value",
                inputs=[
                    "driver_hourly_stats:conv_rate",
                    "driver_hourly_stats:acc_rate",
                    "fare_cents",
                ],
                features=[
                    Feature("expected_cents", DoubleType()),
                    Feature("success_rate", DoubleType()),
                ],
                transform=_compute_offer_value,
            ),
        ]
    )


def driver_stats_view(data_dir: str) -> FeatureView:
    return repository(data_dir).view("driver_hourly_stats")


_STREAM_SCHEMAS = {
    "driver_writes": (
        "write_id bigint, batch_id bigint, received_at timestamp_ntz, driver_id bigint, "
        "event_timestamp timestamp_ntz, created timestamp_ntz, conv_rate float, acc_rate float, avg_daily_trips bigint"
    ),
    "feature_messages": (
        "message_id bigint, received_at timestamp_ntz, view_name string, driver_id bigint, zone_id bigint, "
        "payload string"
    ),
    "online_lookups": "lookup_id bigint, pos int, requested_at timestamp_ntz, driver_id bigint",
    "ride_requests": "event_timestamp timestamp_ntz, request_id bigint, driver_id bigint, completed boolean",
    "zone_conditions": (
        "zone_id bigint, observed_at timestamp_ntz, loaded_at timestamp_ntz, surge double, open_requests int"
    ),
}


def stream(data_dir: str, name: str) -> StreamSource:
    """Return a stream source for a table, limited to the columns that the streaming jobs use."""
    return StreamSource(table_path(data_dir, name), _STREAM_SCHEMAS[name])


def create_store(
    spark: SparkSession, *views: FeatureView | OnDemandView
) -> FeatureStore:
    """Create a feature store in a new shared directory and apply the given views."""
    store = FeatureStore(spark, new_shared_path(spark, "store"))
    store.apply(views)
    return store
