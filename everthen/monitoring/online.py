"""Consistency and usage reports for online tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    struct,
    substring_index,
    to_date,
)

from everthen.definitions import CREATED, EVENT_TIME, FeatureView
from everthen.functions.columns import all_not_null, first_matching_label, union_by_name
from everthen.functions.times import to_utc_ntz
from everthen.functions.versions import latest_version, version_sort_key, version_type
from everthen.plans.references import match_column_name
from everthen.plans.serving import join_online_rows
from everthen.sources.offline import usable


def audit_online(
    online_df: DataFrame, source_df: DataFrame, view: FeatureView
) -> DataFrame:
    """Compare an online table, key by key, with the expected result of materializing `source_df`.

    `status` is 'missing' (key only in the source), 'orphan' (key only online), 'stale' or 'ahead' (online
    timestamps are earlier or later), 'differs' (only the feature values differ), or otherwise 'equal'.
    Both sides are unioned and aggregated once, which avoids a join.
    """
    columns = view.version_columns()
    dtype = version_type(source_df, columns)
    sides = {"online": online_df, "offline": usable(source_df, view)}
    combined_df = union_by_name(
        df.select(*view.join_keys, struct(*columns).alias(side))
        for side, df in sides.items()
    )
    paired_df = combined_df.groupBy(*view.join_keys).agg(
        *(latest_version(col(side), dtype).alias(side) for side in sides)
    )

    online = col("online")
    offline = col("offline")
    online_times, offline_times = (
        array(side[EVENT_TIME], side[CREATED]) for side in (online, offline)
    )
    status_conditions = {
        "missing": online.isNull(),
        "orphan": offline.isNull(),
        "stale": online_times < offline_times,
        "ahead": online_times > offline_times,
        "differs": version_sort_key(online, dtype) != version_sort_key(offline, dtype),
    }
    return paired_df.select(
        *view.join_keys,
        first_matching_label(status_conditions, "equal").alias("status"),
        online[EVENT_TIME].alias("online_ts"),
        offline[EVENT_TIME].alias("offline_ts"),
    )


def compute_hit_rates(
    lookups_df: DataFrame,
    online_df: DataFrame,
    view: FeatureView,
    call_id_col: str,
    request_time_col: str,
) -> DataFrame:
    """Report daily call, entity row and distinct key counts, hits, hit rate and the oldest event time served."""
    requests_df = lookups_df.select(
        to_date(to_utc_ntz(lookups_df, request_time_col)).alias("request_day"),
        call_id_col,
        *view.join_keys,
    )
    match_col = match_column_name(view.name)
    by_day = join_online_rows(requests_df, online_df, view, []).groupBy("request_day")
    return by_day.agg(
        count_distinct(call_id_col).alias("calls"),
        count("*").alias("entity_rows"),
        count_distinct(*view.join_keys).alias("distinct_keys"),
        count(match_col).alias("hits"),
        (count(match_col) / count("*")).alias("hit_rate"),
        F.min(f"{match_col}.{EVENT_TIME}").alias("oldest_served_ts"),
    )


def summarize_reference_usage(
    lookups_df: DataFrame,
    views: Sequence[FeatureView],
    call_id_col: str,
    references_col: str,
) -> DataFrame:
    """Report whether each requested feature reference resolves, and how many rows and calls used it.

    `status` is 'malformed', 'unknown_view', 'unknown_feature' or 'ok'.
    """
    references_df = lookups_df.select(
        call_id_col, explode(array_distinct(references_col)).alias("feature_ref")
    )
    counts = references_df.filter(all_not_null(["feature_ref"])).groupBy("feature_ref")
    counts = counts.agg(
        count("*").alias("entity_rows"), count_distinct(call_id_col).alias("calls")
    )
    feature_ref = col("feature_ref")
    status_conditions = {
        "malformed": ~feature_ref.rlike(r"\A[^:]+:[^:]+\z"),
        "unknown_view": ~substring_index(feature_ref, ":", 1).isin(
            [view.name for view in views]
        ),
        "unknown_feature": ~feature_ref.isin(
            [f"{view.name}:{name}" for view in views for name in view.feature_names]
        ),
    }
    return counts.select(
        feature_ref,
        first_matching_label(status_conditions, "ok").alias("status"),
        "entity_rows",
        "calls",
    )
