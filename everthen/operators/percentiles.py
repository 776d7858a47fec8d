"""Exact duration percentiles, computed without sorting a group or moving it to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    greatest,
    lit,
    shiftright,
)

from everthen.operators.skew import is_small

# Each pass resolves 18 more bits of the result. For microsecond values, the first pass uses 19-hour bins.
_SHIFTS = (36, 18, 0)
_BIN = "_percentile_bin"
_ROWS = "_percentile_rows"
_RANK = "_percentile_rank"


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the value at ascending rank ceil(row count * pct / 100) for each group and percentile (`pct`).

    Each pass builds a finer histogram of the bin that contains the target rank. Counts are partially
    aggregated per task, so only histograms are shuffled, regardless of skew in the groups or values.

    Args:
        group_col: a column with fixed, low cardinality, such as a calendar month or a view name.
            One row per group and percentile is broadcast between passes.
        value_col: a bigint column of microseconds. Neither column may be null.
    """
    initial_shift, *finer_shifts = _SHIFTS[-1:] if is_small(df) else _SHIFTS
    histogram = df.groupBy(
        group_col, shiftright(value_col, initial_shift).alias(_BIN)
    ).agg(count("*").alias(_ROWS))
    histogram = histogram.withColumn("pct", explode(lit(list(percentiles))))
    total = F.sum(_ROWS).over(Window.partitionBy(group_col, "pct"))
    rank = call_function("div", total * col("pct") + 99, lit(100))
    target_bins = _bins_at_rank(
        histogram.withColumn(_RANK, greatest(rank, lit(1))), group_col
    )

    for prev_shift, shift in zip([initial_shift, *finer_shifts], finer_shifts):
        candidates_df = df.withColumn(_BIN, shiftright(value_col, prev_shift)).join(
            broadcast(target_bins), [group_col, _BIN]
        )
        grouped = candidates_df.groupBy(
            group_col, "pct", _RANK, shiftright(value_col, shift).alias(_BIN)
        )
        target_bins = _bins_at_rank(grouped.agg(count("*").alias(_ROWS)), group_col)
    return target_bins.select(group_col, "pct", col(_BIN).alias(value_col))


def _bins_at_rank(histogram: DataFrame, group_col: str) -> DataFrame:
    """Return the bin that contains each target rank, and the relative rank within that bin."""
    preceding_count = F.sum(_ROWS).over(
        Window.partitionBy(group_col, "pct").orderBy(_BIN)
    ) - col(_ROWS)
    ranked_df = histogram.withColumn(_RANK, col(_RANK) - preceding_count)
    return ranked_df.filter(col(_RANK).between(1, col(_ROWS))).select(
        group_col, "pct", _BIN, _RANK
    )
