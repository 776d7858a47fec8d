"""Skew handling: detect hot keys and split their rows evenly across tasks.

A key is hot if it has more rows than the average shuffle partition. There are therefore fewer hot keys
than partitions, and everything collected to the driver is bounded by the partition count regardless of
the data. Sampling only affects how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from everthen.functions.columns import (
    all_not_null,
    is_in,
    literal_array,
    quoted,
    union_by_name,
    with_bucket_index,
)
from everthen.session import persisted, get_shuffle_partitions

SLICE = "_skew_slice"

# Session config for the row count below which a key is never hot, regardless of its share of the data.
HOT_KEY_ROWS = "spark.everthen.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 25_000
_SAMPLES_PER_HOT_KEY = 125
_SAMPLES_PER_SPLIT = 100
_SPLITS_PER_SHARE = 4
_ROWS_PER_EXTRA_ROW = 5
_MAX_EXACT_DOUBLE_INT = 2**53
_HASH, _POSITION = "_skew_hash", "_skew_position"


def is_small(*dfs: DataFrame) -> bool:
    """Whether Spark's size estimate for the frames is within `spark.sql.autoBroadcastJoinThreshold`.

    This reads no rows. A frame of unknown size counts as large.
    """
    threshold = dfs[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        sum(
            int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            for df in dfs
        )
        <= threshold
    )


def salt(num_salts: Column) -> Column:
    """Return a salt in [0, `num_salts`) derived from the row's input partition ID.

    Unlike a row hash, this also spreads exact duplicates. Unlike a random salt, it does not depend
    on row order, so a retried task assigns every row the same salt.
    """
    return pmod(spark_partition_id(), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Return a generator expression that replicates a row for each salt in [0, `num_salts`)."""
    return explode(sequence(lit(0), num_salts - 1))


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, with the number of splits needed for the largest key and for all hot keys combined."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    pieces_of_largest: int
    pieces: int
    sampled_rows: int

    def include_row(self) -> Column:
        return is_in(f"xxhash64({', '.join(map(quoted, self.keys))})", self.hashes)


@dataclass(frozen=True)
class Slices:
    """Contiguous time or numeric ranges that each contain about the same number of hot-key rows.

    Slice n covers (cuts[n - 1], cuts[n]]. The boundaries in `cuts` are quantiles, so a value with more
    rows than fit in one slice appears as a repeated boundary. These heavy hitters are listed in `crowded`.
    The slices between repeated boundaries are empty, so a heavy hitter's rows can be spread across them.
    """

    hot: HotKeys
    cuts: tuple[int, ...]

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    @property
    def crowded(self) -> list[int]:
        return [
            bound
            for bound, count in Counter(self.cuts).items()
            if count > 1 and abs(bound) < _MAX_EXACT_DOUBLE_INT
        ]

    def assign(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add the `SLICE` column: the index of the slice containing `sort_key` for hot keys, otherwise 0."""
        return with_bucket_index(
            df, SLICE, when(self.hot.include_row(), sort_key), self.cuts
        )

    def is_crowded(self, sort_key: Column) -> Column:
        """Return whether a row has a hot key and its `sort_key` value is a heavy hitter."""
        if not self.crowded:
            return lit(False)
        return self.hot.include_row() & sort_key.isin(self.crowded).eqNullSafe(True)

    def past_the_crowd(self, sort_key: Column) -> Column:
        """Return `SLICE`, salted to spread each heavy hitter's rows across the slices after its boundaries."""
        bound_counts = Counter(self.cuts)
        num_salts = literal_array([bound_counts[bound] for bound in self.cuts], "int")[
            col(SLICE)
        ]
        return col(SLICE) + when(
            self.is_crowded(sort_key), 1 + salt(num_salts)
        ).otherwise(0)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys, if any, in a single scan of the key columns. Null is treated as a key."""
    sampled_keys = df.select(*keys).sample(_sample_rate(df), seed=0)
    with persisted(sampled_keys.select(xxhash64(*keys).alias(_HASH))) as sample_df:
        return _find_hot_keys_in_sample(sample_df, keys)


def plan_slices(
    dfs: Sequence[DataFrame], keys: Sequence[str], sort_key: Column
) -> Slices | None:
    """Compute hot-key slices for DataFrames that will be shuffled together. Return None if no key is hot.

    Args:
        sort_key: a bigint expression, usually microseconds, that orders the rows within each key.
    """
    fraction = _sample_rate(dfs[0])
    points_df = union_by_name(
        df.sample(fraction, seed=0).select(*keys, sort_key.alias(_POSITION))
        for df in dfs
    )
    points_df = points_df.filter(all_not_null([*keys, _POSITION])).select(
        xxhash64(*keys).alias(_HASH), _POSITION
    )
    with persisted(points_df) as sample_df:
        hot_keys = _find_hot_keys_in_sample(sample_df, keys)
        if hot_keys is None:
            return None
        fraction = min(
            1.0, _SAMPLES_PER_SPLIT * hot_keys.pieces / hot_keys.sampled_rows
        )
        subsample_df = sample_df.filter(is_in(_HASH, hot_keys.hashes)).sample(
            fraction, seed=1
        )
        probabilities = literal_array(
            [i / hot_keys.pieces for i in range(1, hot_keys.pieces)], "double"
        )
        (bounds,) = subsample_df.agg(
            percentile_approx(_POSITION, probabilities, 10 * hot_keys.pieces)
        ).first()
    return Slices(hot_keys, tuple(bounds)) if bounds else None


def even_slices(hot_keys_df: DataFrame, start: int, end: int) -> Slices:
    """Build equal-width slices from `start` to `end` for a small set of known hot keys."""
    hashes = tuple(
        key_hash
        for (key_hash,) in hot_keys_df.select(xxhash64(*hot_keys_df.columns)).collect()
    )
    num_slices = _SPLITS_PER_SHARE * get_shuffle_partitions(hot_keys_df.sparkSession)
    bounds = {start + (end - start) * i // num_slices for i in range(1, num_slices)}
    # A zero-width range has only one value, so repeat the boundary to mark it as a heavy hitter.
    bounds = [start] * (num_slices - 1) if start == end else sorted(bounds)
    return Slices(
        HotKeys(
            tuple(hot_keys_df.columns), hashes, num_slices, num_slices, sampled_rows=0
        ),
        tuple(bounds),
    )


def _hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def _sample_rate(df: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / _hot_key_threshold(df))


def _find_hot_keys_in_sample(
    sample_df: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    num_partitions = get_shuffle_partitions(sample_df.sparkSession)
    threshold = max(
        sample_df.count() / num_partitions,
        _hot_key_threshold(sample_df) * _sample_rate(sample_df),
    )
    counts_by_hash = dict(
        sample_df.groupBy(_HASH).count().filter(col("count") > threshold).collect()
    )
    if not counts_by_hash:
        return None
    # Each slice adds one extra row per hot key, so keep slices large relative to the number of hot keys.
    slice_size = max(
        threshold / _SPLITS_PER_SHARE,
        _ROWS_PER_EXTRA_ROW * len(counts_by_hash) * _sample_rate(sample_df),
    )
    total_rows = sum(counts_by_hash.values())
    return HotKeys(
        keys=tuple(keys),
        hashes=tuple(sorted(counts_by_hash)),
        pieces_of_largest=math.ceil(max(counts_by_hash.values()) / slice_size),
        pieces=max(2, math.ceil(total_rows / slice_size)),
        sampled_rows=total_rows,
    )
