"""Lead- and lag-style window operations that avoid processing all rows of a hot key in a single task.

Hot keys are split into time slices. The state a slice needs from other slices is aggregated into one marker row,
which passes through the window with the slice's own rows and is dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, struct, when

from everthen.functions.columns import union_by_name
from everthen.functions.times import to_micros
from everthen.functions.versions import latest_version, version_sort_key, version_type
from everthen.operators.latest import latest_per_group
from everthen.operators.skew import SLICE, Slices, is_small, plan_slices

_IS_MARKER = "_neighbour_is_marker"
_TIME_SLICE = "_neighbour_time_slice"


def latest_with_successor(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], next_time_col: str
) -> DataFrame:
    """Return the latest row per key and timestamp, with the key's next timestamp (or null) in `next_time_col`.

    The timestamp is the first of `version_cols`; neither it nor the keys may be null. Deduplication and
    finding the next timestamp share one shuffle and one sort.
    """
    time_col = version_cols[0]
    df = df.select(*keys, *version_cols).withColumn(_IS_MARKER, lit(False))
    partition_cols = list(keys)
    if slices := _plan_slices_if_large(df, keys, to_micros(time_col)):
        is_hot_timestamp = slices.is_crowded(to_micros(time_col))
        hot_latest_df = latest_per_group(
            df.filter(is_hot_timestamp),
            [*keys, time_col],
            [*version_cols[1:], _IS_MARKER],
        )
        df = slices.assign(
            union_by_name([df.filter(~is_hot_timestamp), hot_latest_df]),
            to_micros(time_col),
        )
        slice_starts_df = (
            df.filter(slices.hot.include_row())
            .groupBy(*keys, SLICE)
            .agg(F.min(time_col).alias(time_col))
        )
        previous_slice = lag(SLICE).over(Window.partitionBy(*keys).orderBy(SLICE))
        df = union_by_name(
            [
                df,
                slice_starts_df.withColumns(
                    {SLICE: previous_slice, _IS_MARKER: lit(True)}
                ),
            ]
        )
        partition_cols.append(SLICE)

    tiebreaker = version_sort_key(struct(*version_cols), version_type(df, version_cols))
    latest_first_window = Window.partitionBy(*partition_cols).orderBy(
        desc(time_col), tiebreaker.desc()
    )
    windowed_df = df.withColumn(next_time_col, lag(time_col).over(latest_first_window))
    is_latest_version = ~col(next_time_col).eqNullSafe(col(time_col))
    return windowed_df.filter(is_latest_version & ~col(_IS_MARKER)).select(
        *keys, *version_cols, next_time_col
    )


def with_latest_preceding(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    version_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, holding the greatest `version_col` among the preceding rows with the same key.

    Rows are ordered by the bigints `time_col` and `sequence_col`, nulls first. This pair must be unique per key.
    """
    latest_agg = latest_version(col(version_col), df.schema[version_col].dataType)
    tagged_df = df.withColumn(_IS_MARKER, lit(False))
    partition_cols = list(keys)
    if slices := _plan_slices_if_large(df, keys, col(time_col)):
        tagged_df = _assign_ordered_slices(tagged_df, slices, time_col, sequence_col)
        slice_latest_df = (
            tagged_df.filter(slices.hot.include_row())
            .groupBy(SLICE, *keys)
            .agg(latest_agg.alias(version_col))
        )
        prior_slices_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        tagged_df = union_by_name(
            [
                tagged_df,
                slice_latest_df.withColumns(
                    {
                        version_col: latest_agg.over(prior_slices_window),
                        _IS_MARKER: lit(True),
                    }
                ),
            ]
        )
        partition_cols.append(SLICE)

    time_window = Window.partitionBy(*partition_cols).orderBy(
        desc(_IS_MARKER), time_col, sequence_col
    )
    windowed_df = tagged_df.withColumn(
        output_col,
        latest_agg.over(time_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return windowed_df.filter(~col(_IS_MARKER)).select(*df.columns, output_col)


def _plan_slices_if_large(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> Slices | None:
    return None if is_small(df) else plan_slices([df], keys, sort_key)


def _assign_ordered_slices(
    df: DataFrame, time_slices: Slices, time_col: str, sequence_col: str
) -> DataFrame:
    """Add a `SLICE` that increases with time and sequence number. Hot timestamps are subdivided by sequence number."""
    sliced_df = time_slices.assign(df, col(time_col))
    is_hot_timestamp = time_slices.is_crowded(col(time_col))
    sequence_slices = (
        plan_slices(
            [df.filter(is_hot_timestamp)], time_slices.hot.keys, col(sequence_col)
        )
        if time_slices.crowded
        else None
    )
    if not sequence_slices:
        return sliced_df
    sliced_df = sequence_slices.assign(
        sliced_df.withColumnRenamed(SLICE, _TIME_SLICE), col(sequence_col)
    )
    # A hot timestamp is the last in its time slice, so its sub-slices can follow the slice's other rows.
    sub_slice = when(is_hot_timestamp, col(SLICE)).otherwise(0)
    return sliced_df.withColumn(
        SLICE, col(_TIME_SLICE).cast("bigint") * sequence_slices.count + sub_slice
    ).drop(_TIME_SLICE)
