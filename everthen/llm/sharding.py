"""Range-partition records into size-balanced shards with sampled splitters, using only DataFrame operations.

Keys are sampled with probability proportional to record size, and splitters are placed at size-weighted quantiles.
They partition the key space into many more ranges than there are shards. Exact range sizes are then computed, and
oversized ranges are resampled at a higher rate and split. Finally, consecutive ranges are grouped into shards.
Sampling only affects range granularity: balancing uses exact sizes, and no task sorts an entire shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lag,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from everthen.functions.columns import literal_array
from everthen.session import scratch

# A range boundary as (key, tiebreaker hash). Each range runs from one splitter (inclusive) to the next (exclusive).
Splitter = tuple[int, int]

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_RANGES_PER_SHARD = 128
_RANGE_SIZE = 128 << 20
# Bounds the splitter count and sample size, and therefore all data collected to the driver.
_MAX_RANGES = 1 << 17
_SAMPLES_PER_RANGE = 16


def assign_shards(
    records: DataFrame, num_shards: int, key: Column, size: Column, tiebreaker: Column
) -> DataFrame:
    """Assign each record a `shard` and a contiguous `slot` within that shard, both zero-based and in key order.

    Records with the same key go to the same shard unless they exceed half the target shard size, and are ordered by
    a hash of `tiebreaker`. Duplicate rows get adjacent slots. Null keys sort first and null sizes count as 0. Shards
    may be empty if a record exceeds the target shard size or the input has few or no records. Existing `shard` and
    `slot` columns are overwritten, and all other columns are preserved.

    Args:
        key: a bigint, such as an id or timestamp for sorted shards, or a hash for shuffled ones.
        size: the per-record size to balance across shards, usually in bytes.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [
        coalesce(key.cast("bigint"), lit(_LOWEST)).alias("key"),
        xxhash64(tiebreaker).alias("tie"),
    ]
    with scratch(records.sparkSession, "splitters") as materialize:
        key_stats = records.select(*sort_keys, greatest(size, lit(0)).alias("size"))
        key_stats = key_stats.groupBy("key", "tie").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
        splitters, ranges = _compute_splitters(materialize(key_stats), num_shards)

    shard_ids, slot_offsets = _assign_ranges_to_shards(splitters, ranges, num_shards)
    with_ranges = records.select(struct("*").alias("row"), *sort_keys).withColumn(
        "range", _range_number(splitters)
    )
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    sharded = with_ranges.select(
        "row",
        literal_array(shard_ids, "int")[col("range")].alias("shard"),
        (literal_array(slot_offsets, "bigint")[col("range")] + index_in_range).alias(
            "slot"
        ),
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return sharded.select(row.alias("row")).select("row.*")


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Shuffle documents into shards of similar byte size, keeping identical texts adjacent. See `assign_shards`."""
    return assign_shards(
        docs,
        num_shards,
        xxhash64(coalesce("text", lit(""))),
        document_size(),
        col("doc_id"),
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_splitters(
    key_stats: DataFrame, num_shards: int
) -> tuple[list[Splitter], list[Row]]:
    """Return splitters that leave no range oversized, and the exact `size` and `rows` of each non-empty `range`."""
    splitters: list[Splitter] = []
    samples_per_range = _SAMPLES_PER_RANGE
    while True:
        with_ranges = key_stats.withColumn("range", _range_number(splitters))
        aggregations = (
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.sum("rows").alias("rows"),
        )
        ranges = sorted(with_ranges.groupBy("range").agg(*aggregations).collect())
        total_size = sum(r.size for r in ranges)
        target_ranges = min(
            max(num_shards * _RANGES_PER_SHARD, math.ceil(total_size / _RANGE_SIZE)),
            max(_MAX_RANGES, 8 * num_shards),
        )
        # A single record cannot be split, so exclude each range's largest record from the size check.
        oversized_ids = [
            r.range
            for r in ranges
            if r.size - r.largest > 2 * total_size / target_ranges
        ]
        if not oversized_ids:
            return splitters, ranges
        keys_to_resample = with_ranges.filter(
            f"range IN ({', '.join(map(str, oversized_ids))})"
        )
        new_splitters = _weighted_quantiles(
            keys_to_resample,
            total_size / target_ranges,
            samples_per_range,
            within_keys=samples_per_range > _SAMPLES_PER_RANGE,
        )
        # Isolate each split key in dedicated ranges so they can be assigned to the same shard.
        key_boundaries = {
            (min(key + offset, _HIGHEST), _LOWEST)
            for key, tie in new_splitters
            if tie > _LOWEST
            for offset in (0, 1)
        }
        splitters = sorted({*splitters, *new_splitters, *key_boundaries})
        samples_per_range = 2 * samples_per_range


def _weighted_quantiles(
    key_stats: DataFrame, range_size: float, samples_per_range: int, within_keys: bool
) -> list[Splitter]:
    """Estimate splitters at cumulative size intervals of `range_size` from a size-weighted sample of each range."""
    interval = range_size / samples_per_range
    uniform = xxhash64("key", "tie", lit(samples_per_range)) / 2.0**64 + 0.5
    sample = key_stats.filter(uniform * interval < col("size")).withColumn(
        "weight", greatest("size", lit(interval))
    )
    window = Window.partitionBy("range").orderBy("key", "tie")
    quantile = floor((F.sum("weight").over(window) - col("weight") / 2) / range_size)
    splits_key = lit(within_keys) & (col("key") == lag("key").over(window))
    candidates = sample.withColumn("quantile", quantile).select(
        "key",
        when(splits_key, col("tie")).otherwise(_LOWEST).alias("tie"),
        (col("quantile") > lag("quantile").over(window)).alias("begins"),
    )
    return [(row.key, row.tie) for row in candidates.filter("begins").collect()]


def _range_number(splitters: Sequence[Splitter]) -> Column:
    """Find a row's range index by binary search: the number of splitters at or below its (`key`, `tie`)."""
    keys, ties = (
        literal_array(values, "bigint")
        for values in zip((_LOWEST, _LOWEST), *splitters)
    )
    steps = literal_array(
        (2**power for power in range(len(splitters).bit_length(), -1, -1)), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        key = get(keys, index + step)
        tie = get(ties, index + step)
        can_advance = (key < col("key")) | ((key == col("key")) & (tie <= col("tie")))
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _assign_ranges_to_shards(
    splitters: Sequence[Splitter], ranges: Sequence[Row], num_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its midpoint, returning the shard ids and starting slot offsets."""
    shard_ids = [0] * (len(splitters) + 1)
    slot_offsets = [0] * (len(splitters) + 1)
    target_shard_size = (sum(r.size for r in ranges) or 1) / num_shards
    group_ids = list(accumulate((tie == _LOWEST for _, tie in splitters), initial=0))
    cumulative_size, shard_row_counts = 0, Counter()
    for _, group in groupby(ranges, lambda r: group_ids[r.range]):
        group = list(group)
        for chunk in (
            [group]
            if sum(r.size for r in group) <= target_shard_size / 2
            else [[r] for r in group]
        ):
            size = sum(r.size for r in chunk)
            shard = min(
                int((cumulative_size + size / 2) / target_shard_size), num_shards - 1
            )
            cumulative_size += size
            for r in chunk:
                shard_ids[r.range], slot_offsets[r.range] = (
                    shard,
                    shard_row_counts[shard],
                )
                shard_row_counts[shard] += r.rows
    return shard_ids, slot_offsets
