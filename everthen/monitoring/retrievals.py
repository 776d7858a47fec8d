"""Reports on retrieval scan ranges, match coverage, feature age and training-serving skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
)

from everthen.definitions import CREATED, EVENT_TIME, FeatureView
from everthen.functions.columns import (
    all_not_null,
    finite_or_null,
    first_matching_label,
    quoted,
    explode_records,
    union_by_name,
)
from everthen.functions.times import (
    HOUR,
    MICROSECOND,
    TimeRange,
    micros_between,
    time_literal,
    month_start,
    next_midnight,
    micros_to_seconds,
    to_utc_ntz,
)
from everthen.functions.versions import is_expired
from everthen.monitoring.features import PERCENTILE_ACCURACY
from everthen.operators.asof import NO_LAG, Timeline
from everthen.plans.retrieval import TimestampedEntities
from everthen.sources.entities import resolve_event_time_column
from everthen.sources.offline import read_view, usable


def compute_scan_ranges(
    entity_df: DataFrame, views: Iterable[FeatureView]
) -> DataFrame:
    """Report, per view, the time range a retrieval for `entity_df` must scan and the source row count within it."""
    entity_range = TimestampedEntities(entity_df).span
    report_dfs = []
    for view in views:
        scan_range = entity_range.reaching_back(view.ttl)
        bounds = {
            "entity_min": entity_range.start,
            "entity_max": entity_range.end,
            "range_start": scan_range.start,
        }
        report_df = read_view(entity_df.sparkSession, view).agg(
            lit(view.name).alias("view_name"),
            *(
                time_literal(None if entity_range.is_empty else bound).alias(name)
                for name, bound in bounds.items()
            ),
            count("*").alias("source_rows"),
            count_if(
                isnotnull(EVENT_TIME) & scan_range.contains(col(EVENT_TIME))
            ).alias("rows_in_range"),
        )
        report_dfs.append(report_df)
    return union_by_name(report_dfs)


def audit_matches(entity_df: DataFrame, view: FeatureView) -> DataFrame:
    """Return each entity row with its match status and the timestamps of the latest source row as of its time.

    `status` is the first that applies of 'null_key', 'null_time', 'unknown_key' (the source has no
    such key), 'too_early' (only later rows exist), 'expired', 'hindsight' (the match was created after
    the entity timestamp) and 'matched'.
    """
    entities = TimestampedEntities(entity_df)
    # If a key has no as-of match, any source rows it has must be later than the earliest entity timestamp.
    later_df = usable(
        read_view(entity_df.sparkSession, view, TimeRange(entities.span.start, None)),
        view,
    )
    later_keys_df = later_df.select(*view.join_keys).distinct()
    joined_df = entities.attach(
        entities.timeline(
            entities.needed_rows(view, None),
            replace(view, ttl=None),
            [],
            {"_last": NO_LAG},
        ),
        Timeline(
            later_keys_df,
            view.join_keys,
            time_literal(None),
            struct(lit(True)),
            {"_comes_later": NO_LAG},
        ),
    )
    latest, entity_time = col("_last"), entities.at
    status_conditions = {
        "null_key": ~all_not_null(view.join_keys),
        "null_time": entity_time.isNull(),
        "unknown_key": latest.isNull() & isnull("_comes_later"),
        "too_early": latest.isNull(),
        "expired": is_expired(latest[EVENT_TIME], entity_time, view.ttl),
        "hindsight": latest[CREATED] > entity_time,
    }
    return joined_df.select(
        *map(quoted, entity_df.columns),
        first_matching_label(status_conditions, "matched").alias("status"),
        latest[EVENT_TIME].alias("feature_timestamp"),
        latest[CREATED].alias("feature_created"),
    )


def coverage_by_max_age(
    entity_df: DataFrame, view: FeatureView, candidate_hours: Sequence[int]
) -> DataFrame:
    """Compute the fraction of entity rows matched under each candidate TTL (0 is unlimited), using a single join."""
    age = col("age")
    match_counts = [
        count_if(age <= hours * HOUR // MICROSECOND) if hours else count(age)
        for hours in candidate_hours
    ]
    ages_df = _compute_feature_ages(entity_df, replace(view, ttl=None))
    counts_df = ages_df.agg(
        count("*").alias("total"), array(*match_counts).alias("matched")
    )
    ttl_records = explode_records(
        {
            "ttl_hours": lit(hours),
            "entity_rows": col("total"),
            "matched_rows": get("matched", index),
        }
        for index, hours in enumerate(candidate_hours)
    )
    return counts_df.select(ttl_records).withColumn(
        "coverage", try_divide("matched_rows", "entity_rows")
    )


def estimate_feature_ages(
    entity_df: DataFrame, view: FeatureView, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of matched feature age in seconds, grouped by the month of the entity timestamp."""
    by_month = (
        _compute_feature_ages(entity_df, view)
        .filter(isnotnull("age"))
        .groupBy(month_start(EVENT_TIME).alias("month_start"))
    )
    quantiles = percentile_approx(
        "age", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    percentile_records = explode_records(
        {
            "pct": lit(pct),
            "matched_rows": col("matched"),
            "approx_age_seconds": micros_to_seconds(get("ages", index)),
        }
        for index, pct in enumerate(percentiles)
    )
    return by_month.agg(count("*").alias("matched"), quantiles.alias("ages")).select(
        "month_start", percentile_records
    )


def compute_serving_skew(
    entity_df: DataFrame, view: FeatureView, feature: str
) -> DataFrame:
    """Compute daily training-serving skew against a simulated online table that is refreshed every midnight.

    The table serves a row from the first midnight at which both its event time and created time have
    been reached, regardless of TTL. Training and serving values are computed in the same shuffle.
    """
    entities = TimestampedEntities(
        _select_keys_and_times(entity_df, view).filter(isnotnull(EVENT_TIME))
    )
    source_df = entities.needed_rows(view, None)
    known_timeline = entities.timeline(
        source_df, view, [feature], {"_served": NO_LAG}, known_only=True
    )
    nightly_timeline = replace(
        known_timeline,
        visible_from=next_midnight(known_timeline.visible_from),
        max_age=None,
    )
    joined_df = entities.attach(
        entities.timeline(source_df, view, [feature], {"_trained": NO_LAG}),
        nightly_timeline,
    )

    training_value = col("_trained")[feature]
    serving_value = col("_served")[feature]
    return joined_df.groupBy(to_date(EVENT_TIME).alias("request_day")).agg(
        count("*").alias("requests"),
        count_if(~training_value.eqNullSafe(serving_value)).alias("differing"),
        avg(
            F.abs(finite_or_null(training_value) - finite_or_null(serving_value))
        ).alias("mean_abs_diff"),
    )


def _select_keys_and_times(entity_df: DataFrame, view: FeatureView) -> DataFrame:
    return entity_df.select(
        *view.join_keys,
        to_utc_ntz(entity_df, resolve_event_time_column(entity_df)).alias(EVENT_TIME),
    )


def _compute_feature_ages(entity_df: DataFrame, view: FeatureView) -> DataFrame:
    """Return each entity row's timestamp and its match's `age` in microseconds. Reads only keys and event times."""
    entities = TimestampedEntities(_select_keys_and_times(entity_df, view))
    timeline = entities.timeline(
        entities.needed_rows(view, view.ttl), view, [], {"_last": NO_LAG}
    )
    joined_df = entities.attach(replace(timeline, version=struct(EVENT_TIME)))
    return joined_df.select(
        EVENT_TIME, micros_between(col("_last")[EVENT_TIME], entities.at).alias("age")
    )
