"""Transformations and maintenance for a view's history. Functions operate on rows in the `read_view` schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lead, least, lit

from everthen.definitions import EVENT_TIME, FeatureView
from everthen.functions.columns import (
    first_matching_label,
    literal_array,
    union_by_name,
    with_bucket_index,
)
from everthen.functions.times import (
    MICROSECOND,
    TimeRange,
    datetime_to_micros,
    to_micros,
    time_literal,
    naive_utc,
)
from everthen.functions.versions import is_expired
from everthen.operators.latest import latest_per_group
from everthen.operators.neighbours import latest_with_successor
from everthen.sources.offline import usable


def deduplicate(df: DataFrame, view: FeatureView) -> DataFrame:
    """Return the latest row per key and event time, with the group's original row count in `version_count`."""
    group_cols = [*view.join_keys, EVENT_TIME]
    return latest_per_group(
        usable(df, view),
        group_cols,
        view.version_columns()[1:],
        {"version_count": count("*")},
    )


def build_validity_intervals(df: DataFrame, view: FeatureView) -> DataFrame:
    """For each key and event time, compute the closed interval in which a retrieval would return that row.

    An interval ends just before the key's next row or when the row expires. If neither applies, `valid_to` is null.
    """
    with_next_df = latest_with_successor(
        usable(df, view), view.join_keys, view.version_columns(), "_next"
    )
    valid_to = col("_next") - lit(MICROSECOND)
    if view.ttl:
        valid_to = least(valid_to, col(EVENT_TIME) + lit(view.ttl))
    return with_next_df.select(
        *view.join_keys,
        col(EVENT_TIME).alias("valid_from"),
        valid_to.alias("valid_to"),
        *view.feature_names,
    )


def build_snapshots(
    df: DataFrame, view: FeatureView, snapshot_times: Iterable[datetime]
) -> DataFrame:
    """Return each key's valid row as of each snapshot time, with that time in `snapshot_at`.

    Rows are bucketed by the first snapshot at or after their event time and deduplicated to one row per
    key and snapshot. Each row is then forward-filled until it is superseded or expires.
    """
    snapshot_times = sorted(set(map(naive_utc, snapshot_times)))
    if not snapshot_times:
        raise ValueError("expected at least one moment to take a snapshot at")
    in_range = (
        TimeRange(snapshot_times[0], snapshot_times[-1])
        .reaching_back(view.ttl)
        .contains(col(EVENT_TIME))
    )
    bounds = [datetime_to_micros(ts) for ts in snapshot_times]
    bucketed_df = with_bucket_index(
        usable(df, view).filter(in_range), "_first", to_micros(EVENT_TIME), bounds
    )
    latest_df = latest_per_group(
        bucketed_df, ["_first", *view.join_keys], view.version_columns()
    )

    next_index = lead("_first", 1, len(snapshot_times)).over(
        Window.partitionBy(*view.join_keys).orderBy("_first")
    )
    fill_times = F.slice(
        literal_array(snapshot_times, "timestamp_ntz"), col("_first") + 1, "_repeats"
    )
    filled_df = latest_df.withColumn("_repeats", next_index - col("_first")).select(
        explode(fill_times).alias("snapshot_at"),
        *view.join_keys,
        EVENT_TIME,
        *view.feature_names,
    )
    return filled_df.filter(~is_expired(col(EVENT_TIME), col("snapshot_at"), view.ttl))


def apply_retention(df: DataFrame, view: FeatureView, cutoff: datetime) -> DataFrame:
    """Return the minimal set of rows that preserves all retrieval results at or after `cutoff`.

    For each key, keep the latest row per event time after the cutoff, and at most one row at or before it.
    """
    event_time = col(EVENT_TIME)
    unexpired_df = usable(df, view).filter(
        TimeRange(cutoff, None).reaching_back(view.ttl).contains(event_time)
    )
    bucketed_df = unexpired_df.withColumn(
        "_slot", greatest(event_time, time_literal(cutoff))
    )
    return latest_per_group(
        bucketed_df, [*view.join_keys, "_slot"], view.version_columns()
    ).drop("_slot")


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, view: FeatureView
) -> DataFrame:
    """Merge both inputs into the latest row per key and event time, labelled 'inserted', 'updated' or 'same'."""
    columns = [*view.join_keys, *view.version_columns()]
    combined_df = union_by_name(
        df.select(*columns, lit(is_existing).alias("_old"))
        for df, is_existing in [(existing_df, True), (updates_df, False)]
    )
    # Use `_old` as the final tiebreaker so an existing row takes precedence over an identical update.
    order_cols = [*view.version_columns()[1:], "_old"]
    merged_df = latest_per_group(
        usable(combined_df, view),
        [*view.join_keys, EVENT_TIME],
        order_cols,
        {"_known": F.max("_old")},
    )
    change_kind = first_matching_label(
        {"same": col("_old"), "updated": col("_known")}, "inserted"
    )
    return merged_df.select(*columns, change_kind.alias("change_kind"))
