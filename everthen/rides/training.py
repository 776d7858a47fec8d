"""Persisted training sets of ride requests, and the model that predicts offer completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from everthen.definitions import EVENT_TIME
from everthen.functions.columns import finite_or_null
from everthen.functions.times import time_literal
from everthen.plans.models import LogisticModel, fit_logistic
from everthen.plans.retrieval import RetrievalJob, retrieve
from everthen.plans.serving import read_online
from everthen.plans.training_sets import MonthlyBackfill, TrainingSet
from everthen.rides import sql
from everthen.rides.repository import (
    DRIVER_FEATURES,
    QUARTER_START,
    driver_stats_view,
    repository,
    table,
)
from everthen.rides.retrieval import requests
from everthen.session import new_shared_path

_RATES = ("driver_hourly_stats:conv_rate", "driver_hourly_stats:acc_rate")
_VALID_RATES = (0, 1)


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every request with its driver, zone, rider and vehicle features, and return the exported rows."""
    feature_refs = [
        *DRIVER_FEATURES,
        "driver_zone_stats:pickups",
        "driver_zone_stats:avg_wait_min",
        "zone_conditions:surge",
        "zone_conditions:open_requests",
        "rider_profiles:stars",
        "rider_profiles:tier",
        "vehicle_checks:defects",
    ]
    job = retrieve(
        spark,
        repository(data_dir),
        feature_refs,
        table(spark, data_dir, "ride_requests"),
    )
    return job.export(new_shared_path(spark, "training-set"))


TRAINING_SET_EXPORT_SQL = f"""
SELECT e.event_timestamp, e.* EXCLUDE (event_timestamp), {sql.DRIVER_FEATURES},
    pair.pickups AS driver_zone_stats__pickups, pair.avg_wait_min AS driver_zone_stats__avg_wait_min,
    area.surge AS zone_conditions__surge, area.open_requests AS zone_conditions__open_requests,
    rider.stars AS rider_profiles__stars, rider.tier AS rider_profiles__tier, car.defects AS vehicle_checks__defects
FROM ride_requests e
{sql.join_as_of()} {sql.join_as_of("driver_zone_stats", "pair")} {sql.join_as_of("zone_conditions", "area")}
{sql.join_as_of("rider_profiles", "rider", keys=("e.rider_id",))} {sql.join_as_of("vehicle_checks", "car")}
"""


def retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training set and return the match count and null rate of each feature."""
    entity_df = table(spark, data_dir, "ride_requests")
    job = retrieve(
        spark,
        repository(data_dir),
        DRIVER_FEATURES,
        entity_df,
        full_feature_names=False,
    )
    return job.export_with_metrics(new_shared_path(spark, "training-set"))


RETRIEVAL_METRICS_SQL = sql.union(f"""
    SELECT '{name}' AS feature_name, count(*) AS entity_rows, count(f.event_timestamp) AS matched_rows,
        count(*) - count(f.{name}) AS null_values, null_values / nullif(count(*), 0) AS null_rate
    FROM ride_requests e {sql.join_as_of()}
    """ for name in sql.SOURCES["driver_hourly_stats"].features)


def training_set_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the training set into one directory per month, four months per pass, and return the manifest."""
    backfill = MonthlyBackfill(
        repository(data_dir),
        DRIVER_FEATURES,
        table(spark, data_dir, "ride_requests"),
        new_shared_path(spark, "backfill"),
        statistics={
            "mean_conv_rate": avg(finite_or_null(col("driver_hourly_stats__conv_rate")))
        },
    )
    return backfill.run(months_per_pass=4).drop("folder")


TRAINING_SET_BACKFILL_SQL = f"""
SELECT coalesce(strftime(e.event_timestamp, '%Y-%m'), 'none') AS month_label, count(*) AS row_count,
    count(f.event_timestamp) AS matched_rows, min(f.event_timestamp) AS oldest_feature_ts,
    avg(f.conv_rate::DOUBLE) FILTER (isfinite(f.conv_rate)) AS mean_conv_rate
FROM ride_requests e {sql.join_as_of()}
GROUP BY ALL
"""


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set as of the quarter start, refresh it with later arrivals, and label each row's change."""
    entity_df = requests(spark, data_dir, "driver_id", "logged_at")
    training_set = TrainingSet(
        spark,
        repository(data_dir),
        DRIVER_FEATURES,
        new_shared_path(spark, "training-set"),
    )
    training_set.refresh(entity_df, "logged_at", arrived_by=QUARTER_START)
    training_set.refresh(entity_df, "logged_at")
    return training_set.read().drop("logged_at")


TRAINING_SET_REFRESH_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.driver_id, {sql.DRIVER_FEATURES},
    CASE WHEN e.logged_at > {sql.QUARTER_START} THEN 'inserted'
         WHEN f.conv_rate IS DISTINCT FROM was.conv_rate OR f.acc_rate IS DISTINCT FROM was.acc_rate
             OR f.avg_daily_trips IS DISTINCT FROM was.avg_daily_trips THEN 'updated'
         ELSE 'same' END AS change_kind
FROM ride_requests e {sql.join_as_of()}
{sql.join_as_of(alias="was", where=f"created IS NULL OR created <= {sql.QUARTER_START}")}
"""


def _requests_with_rates(spark: SparkSession, data_dir: str) -> RetrievalJob:
    entity_df = requests(spark, data_dir, "driver_id", "completed")
    return retrieve(
        spark, repository(data_dir), _RATES, entity_df, full_feature_names=False
    )


def fit_completion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lightly L2-regularized logistic regression of completion on driver rates and return its coefficients.

    The result is empty unless both labels occur among the requests with valid rates.
    """
    features_df = _requests_with_rates(spark, data_dir).to_df()
    return fit_logistic(
        features_df, _RATES, "completed", valid_range=_VALID_RATES, ridge=0.0005
    ).terms(spark)


def train_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the requests before the quarter start, save the model, and score all requests from then on."""
    features_df = _requests_with_rates(spark, data_dir).export(
        new_shared_path(spark, "training-set")
    )
    is_train = col(EVENT_TIME) < time_literal(QUARTER_START)
    model = fit_logistic(
        features_df.filter(is_train),
        _RATES,
        "completed",
        valid_range=_VALID_RATES,
        impute=True,
    )
    model.save(spark, new_shared_path(spark, "model"))
    return (
        features_df.filter(~is_train)
        .withColumn("probability", model.probability())
        .drop(*model.feature_names)
    )


def score_online_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical data, then score every lookup using the saved model and its online features."""
    model_path = new_shared_path(spark, "model")
    features_df = _requests_with_rates(spark, data_dir).to_df()
    fit_logistic(features_df, _RATES, "completed", valid_range=_VALID_RATES).save(
        spark, model_path
    )

    model = LogisticModel.load(spark, model_path)
    lookups = table(spark, data_dir, "online_lookups").select(
        "lookup_id", "pos", "driver_id"
    )
    online_df = read_online(
        lookups,
        table(spark, data_dir, "online_drivers"),
        driver_stats_view(data_dir),
        model.feature_names,
    )
    probability = when(lit(model.saw_both_labels), model.probability())
    return online_df.select(
        *lookups.columns, *model.feature_names, probability.alias("probability")
    )
