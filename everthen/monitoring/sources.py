"""Reports on source keys and timestamps. Input DataFrames must have the schema returned by `read_view`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from everthen.definitions import CREATED, EVENT_TIME, FeatureView
from everthen.functions.columns import all_not_null, union_by_name
from everthen.functions.times import (
    MICROSECOND,
    micros_between,
    time_literal,
    month_start,
    micros_to_seconds,
)
from everthen.functions.versions import is_expired, version_sort_key, version_type
from everthen.monitoring.features import SKETCH_MERGE_PARTITIONS
from everthen.operators.lookup import lookup
from everthen.operators.percentiles import exact_percentiles
from everthen.operators.skew import find_hot_keys, is_small
from everthen.sources.entities import records_to_df
from everthen.sources.offline import usable

Sources = Sequence[tuple[FeatureView, DataFrame]]

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def compute_freshness(sources: Sources, now: datetime) -> DataFrame:
    """Report each view's key count, expired key count, exact median key age and latest event time as of `now`."""

    def compute_key_ages(view: FeatureView, df: DataFrame) -> DataFrame:
        by_key = (
            usable(df, view)
            .filter(col(EVENT_TIME) <= time_literal(now))
            .groupBy(*view.join_keys)
        )
        return by_key.agg(F.max(EVENT_TIME).alias(EVENT_TIME)).select(
            lit(view.name).alias("view_name"),
            EVENT_TIME,
            micros_between(col(EVENT_TIME), time_literal(now)).alias("age"),
            is_expired(col(EVENT_TIME), time_literal(now), view.ttl).alias(
                "is_expired"
            ),
        )

    ages_df = union_by_name(compute_key_ages(view, df) for view, df in sources)
    medians_df = exact_percentiles(ages_df, "view_name", "age", [50]).withColumnRenamed(
        "age", "median"
    )
    all_views_df = records_to_df(
        ages_df.sparkSession, [{"view_name": view.name} for view, _ in sources]
    )
    by_view = union_by_name([ages_df, medians_df, all_views_df]).groupBy("view_name")
    return by_view.agg(
        count(EVENT_TIME).alias("key_count"),
        count_if("is_expired").alias("expired_keys"),
        micros_to_seconds(F.max("median")).alias("median_age_seconds"),
        F.max(EVENT_TIME).alias("newest_ts"),
    )


def compute_write_lags(df: DataFrame, late_after: timedelta) -> DataFrame:
    """Report the lag from event time to created time per event month, with exact percentiles in seconds."""
    lag = col("lag")
    lags_df = df.filter(all_not_null([EVENT_TIME, CREATED])).select(
        month_start(EVENT_TIME).alias("month_start"),
        micros_between(col(EVENT_TIME), col(CREATED)).alias("lag"),
    )
    percentiles_df = exact_percentiles(
        lags_df, "month_start", "lag", [50, 99]
    ).withColumnRenamed("lag", "at_pct")
    by_month = union_by_name([lags_df, percentiles_df]).groupBy("month_start")
    return by_month.agg(
        count(lag).alias("row_count"),
        count_if(lag < 0).alias("early_rows"),
        count_if(lag > late_after // MICROSECOND).alias("late_rows"),
        *(
            micros_to_seconds(F.max(when(col("pct") == pct, col("at_pct")))).alias(
                f"p{pct}_seconds"
            )
            for pct in (50, 99)
        ),
        micros_to_seconds(F.max(lag)).alias("max_seconds"),
    )


def find_conflicts(df: DataFrame, view: FeatureView) -> DataFrame:
    """Find groups of rows with the same join keys, event time and created time but different feature values.

    `can_be_served` is true if no later correction supersedes the conflicting rows. All steps share one
    shuffle by join key and event time, unless one such combination has too many rows for a single task.
    """
    event_keys = [*view.join_keys, EVENT_TIME]
    values = version_sort_key(
        struct(*view.feature_names), version_type(df, view.feature_names)
    )
    df = usable(df, view).select(
        *event_keys, CREATED, *(values[name].alias(name) for name in view.feature_names)
    )

    def find_conflicting_groups(
        candidates_df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        variants_df = candidates_df.groupBy(*df.columns, *passthrough_cols).agg(
            count("*").alias("_copies")
        )
        groups = variants_df.groupBy(*event_keys, CREATED, *passthrough_cols)
        return groups.agg(
            F.sum("_copies").alias("row_count"), count("*").alias("variants")
        ).filter("variants > 1")

    if is_small(df) or not find_hot_keys(df, event_keys):
        event_window = Window.partitionBy(EVENT_TIME, *view.join_keys)
        counted_df = df.withColumns(
            {
                "_last_created": F.max(CREATED).over(event_window),
                "_peers": count("*").over(event_window),
            }
        )
        conflicts_df = find_conflicting_groups(
            counted_df.filter("_peers > 1"), "_last_created"
        )
    else:
        last_created_df = df.groupBy(*event_keys).agg(
            F.max(CREATED).alias("_last_created")
        )
        conflicts_df = lookup(
            find_conflicting_groups(df), last_created_df, event_keys, keyed_like=df
        )
    return conflicts_df.withColumn(
        "can_be_served", col(CREATED).eqNullSafe(col("_last_created"))
    ).drop("_last_created")


def estimate_key_counts(sources: Sources) -> DataFrame:
    """Report, per view and month, the row count and approximate monthly and cumulative distinct key counts.

    The cumulative count is a union of the monthly HLL sketches, so each source is read once.
    """

    def build_monthly_sketches(view: FeatureView, df: DataFrame) -> DataFrame:
        by_month = usable(df, view).groupBy(
            month_start(EVENT_TIME).alias("month_start")
        )
        sketch = hll_sketch_agg(xxhash64(*view.join_keys), _HLL_BITS)
        return by_month.agg(
            lit(view.name).alias("view_name"),
            count("*").alias("row_count"),
            sketch.alias("sketch"),
        )

    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("view_name").orderBy("month_start")
    )
    return union_by_name(
        build_monthly_sketches(view, df) for view, df in sources
    ).select(
        "view_name",
        "month_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
    )


def estimate_hot_keys(df: DataFrame, key: str, share: float, error: float) -> DataFrame:
    """Find keys that account for at least `share` of the non-null-key rows, in one pass with no shuffle by key.

    Counts are accurate to within `error` times the total row count. No key that reaches `share` is missed,
    and none below `share - 2 * error` is reported. Per-task sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(3 / error)
    keyed_df = df.filter(isnotnull(key)).withColumn(
        "_merger", pmod(spark_partition_id(), lit(SKETCH_MERGE_PARTITIONS))
    )
    sketches_df = keyed_df.groupBy("_merger").agg(
        call_function(
            "approx_top_k_accumulate", col(key), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("total_rows"),
    )
    # Group by a constant so that empty input yields no groups: Spark cannot combine zero sketches.
    merged_df = sketches_df.groupBy(lit(key)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_items_tracked)
    )
    counts_df = merged_df.select(inline(candidates), "total_rows")
    hot_keys_df = counts_df.filter(col("count") >= col("total_rows") * (share - error))
    return hot_keys_df.select(
        col("item").alias(key), col("count").alias("approx_rows"), "total_rows"
    )
