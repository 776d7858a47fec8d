"""Deduplication to the latest row per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from everthen.functions.columns import alias_columns
from everthen.functions.versions import latest_version, version_type

_VERSION = "_latest_version"


def latest_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    version_cols: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group, with its greatest `version_cols` tuple followed by any `extra_aggs`.

    Map-side partial aggregation means that a hot key shuffles only one row per task.
    """
    extra_aggs = extra_aggs or {}
    latest_agg = latest_version(struct(*version_cols), version_type(df, version_cols))
    # The sort-based aggregation is fastest with the most granular column first. Callers list that column last.
    latest_df = df.groupBy(*reversed(group_cols)).agg(
        *alias_columns({_VERSION: latest_agg, **extra_aggs})
    )
    return latest_df.select(*group_cols, f"{_VERSION}.*", *extra_aggs)
