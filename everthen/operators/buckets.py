"""Hash bucketing, so that a few keys can be read without a full scan.

Rows are sorted by the hash bucket of their key. A bucket filter has bounded size regardless of the number of keys,
and Parquet uses it to skip files, row groups and pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

BUCKET = "_key_bucket"
NUM_BUCKETS = 1 << 14


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of the keys. Keys are cast to string so equal int and bigint values hash identically."""
    return pmod(xxhash64(*(col(key).cast("string") for key in keys)), NUM_BUCKETS)


def sort_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(BUCKET, key_bucket(keys)).sortWithinPartitions(BUCKET)


def collect_buckets(df: DataFrame, keys: Sequence[str]) -> list[int]:
    return [bucket for (bucket,) in df.select(key_bucket(keys)).distinct().collect()]
