"""Distribution statistics and drift detection for numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log,
    pmod,
    spark_partition_id,
    stddev_pop,
    when,
)

from everthen.definitions import EVENT_TIME, FeatureView
from everthen.functions.columns import finite_or_null, record, explode_records
from everthen.functions.times import MICROSECOND, TimeRange, month_start
from everthen.sources.entities import records_to_df

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
SKETCH_MERGE_PARTITIONS = 256
# A KLL sketch of this size has a relative rank error of about 0.07%.
_SKETCH_SIZE = 4096


def profile_features(df: DataFrame, view: FeatureView) -> DataFrame:
    """Count each feature's null, non-finite and finite values and summarize the finite ones, in a single pass."""
    summaries = []
    for name in view.numeric_features:
        value = finite_or_null(col(name))
        non_null_count = F.count(name)
        finite_count = F.count(value)
        summary = {
            "feature_name": lit(name),
            "null_count": F.count("*") - non_null_count,
            "non_finite_count": non_null_count - finite_count,
            "finite_count": finite_count,
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": avg(value),
            "stddev_value": stddev_pop(value),
        }
        summaries.append(record(summary))
    return df.agg(array(*summaries).alias("all")).select(
        lit(view.name).alias("view_name"), inline("all")
    )


def estimate_quantiles(
    df: DataFrame, view: FeatureView, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each feature's finite values in a single pass, without interpolation.

    Per-task KLL sketches are merged in two stages so that no single task has to merge them all.
    """
    names = view.numeric_features
    values = [(finite_or_null(col(name)), name) for name in names]
    sketches = df.withColumn(
        "_merger", pmod(spark_partition_id(), SKETCH_MERGE_PARTITIONS)
    ).groupBy("_merger")
    sketches = sketches.agg(
        *(
            kll_sketch_agg_double(value, _SKETCH_SIZE).alias(name)
            for value, name in values
        )
    )
    merge_aggs = (
        {"feature_name": lit(name), "sketch": kll_merge_agg_double(name, _SKETCH_SIZE)}
        for name in names
    )
    merged_df = sketches.agg(array(*map(record, merge_aggs)).alias("all")).select(
        inline("all")
    )
    count = kll_sketch_get_n_double("sketch")
    percentile_records = explode_records(
        {
            "pct": lit(pct),
            "value_count": count,
            "approx_value": when(
                count > 0, kll_sketch_get_quantile_double("sketch", lit(pct / 100))
            ),
        }
        for pct in percentiles
    )
    return merged_df.select(
        lit(view.name).alias("view_name"), "feature_name", percentile_records
    )


def compute_drift(
    df: DataFrame,
    features: Sequence[str],
    baseline: TimeRange,
    months: Sequence[date],
    value_range: tuple[float, float],
    bins: int,
) -> DataFrame:
    """Compute the population stability index (`psi`) per feature and month against a baseline period.

    Values within `value_range` are assigned to `bins` equal-width bins; the rest are ignored. Add-one
    smoothing of the bin counts keeps the index finite when a bin or month is empty.

    Args:
        months: the first day of each month to report.
    """
    (low, high), event_time, value = value_range, col(EVENT_TIME), col("value")
    first_month, last_month = min(months), max(months)
    report_end = (
        datetime(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
        - MICROSECOND
    )
    report_range = TimeRange(
        datetime(first_month.year, first_month.month, 1), report_end
    )
    values_df = df.filter(
        baseline.contains(event_time) | report_range.contains(event_time)
    ).select(
        month_start(event_time).alias("month_start"),
        baseline.contains(event_time).alias("in_baseline"),
        explode_records(
            {"feature_name": lit(name), "value": col(name).cast("double")}
            for name in features
        ),
    )
    bin_col = least(floor((value - low) / (high - low) * bins), lit(bins - 1)).alias(
        "bin"
    )
    by_bin = values_df.filter(value.between(low, high)).groupBy(
        "feature_name", "month_start", bin_col
    )
    counts = by_bin.agg(
        F.count("*").alias("own"), count_if("in_baseline").alias("base")
    )

    empty_bins = [
        {
            "feature_name": name,
            "month_start": month,
            "bin": bin_index,
            "own": 0,
            "base": 0,
        }
        for name in features
        for month in months
        for bin_index in range(bins)
    ]
    counts = counts.unionByName(records_to_df(df.sparkSession, empty_bins)).repartition(
        "feature_name"
    )
    counts = counts.withColumn(
        "base", F.sum("base").over(Window.partitionBy("feature_name", "bin"))
    )
    counts = counts.filter(col("month_start").isin(*months)).groupBy(
        "feature_name", "month_start", "bin"
    )
    counts = counts.agg(F.sum("own").alias("own"), F.max("base").alias("base"))

    month_window = Window.partitionBy("feature_name", "month_start")
    actual, expected = (
        (col(count_col) + 1) / (F.sum(count_col).over(month_window) + bins)
        for count_col in ("own", "base")
    )
    psi_terms = counts.withColumn(
        "term", (actual - expected) * log(actual / expected)
    ).groupBy("feature_name", "month_start")
    return psi_terms.agg(
        F.sum("own").alias("value_count"),
        F.sum("base").alias("baseline_count"),
        F.sum("term").alias("psi"),
    )
