"""Lookup joins that handle skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from everthen.functions.columns import quoted, union_by_name
from everthen.operators.skew import explode_salts, find_hot_keys, is_small, salt

_SALT = "_lookup_salt"


def coerce_join_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> dict[str, Column]:
    """Return the join keys under internal names, cast to a common type so that equal keys hash identically."""
    key_types = [[df.schema[key].dataType for key in keys] for df in dfs]
    if all(dtypes == key_types[0] for dtypes in key_types):
        return {f"_key_{key}": col(key) for key in keys}
    common_schema = union_by_name(df.select(*keys) for df in dfs).schema
    return {f"_key_{key}": col(key).cast(common_schema[key].dataType) for key in keys}


def prune_to_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to the keys in `keys_df` with a broadcast semi join, to avoid shuffling all of it.

    Returns `df` unchanged if it is already small or `keys_df` is too large to broadcast.
    """
    keys_df = keys_df.select(*keys)
    if is_small(df) or not is_small(keys_df):
        return df
    return df.join(broadcast(keys_df.distinct()), list(keys), "left_semi")


def lookup(
    requests_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join `requests_df` to `lookup_df`. The added columns are null for unmatched or null keys.

    `lookup_df` must have at most one row per key, and is broadcast if small. Otherwise, requests for a
    hot key are salted and its lookup row is replicated for every salt. Adaptive query execution cannot
    handle this skew: it does not split a join whose other side comes directly from an aggregation.

    Args:
        keyed_like: a cheaper DataFrame with all the keys of `requests_df`, used instead to estimate size and skew.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    output_cols = [*map(quoted, requests_df.columns), *value_cols]
    if is_small(lookup_df):
        return requests_df.join(broadcast(lookup_df), list(keys), "left").select(
            *output_cols
        )

    coerced_keys = coerce_join_keys([requests_df, lookup_df], keys)
    join_cols = list(coerced_keys)
    request_keys_df = requests_df if keyed_like is None else keyed_like
    lookup_df = (
        prune_to_keys(lookup_df, request_keys_df, keys)
        .withColumns(coerced_keys)
        .drop(*keys)
    )
    requests_df = requests_df.withColumns(coerced_keys)
    hot_keys = (
        None
        if is_small(request_keys_df)
        else find_hot_keys(request_keys_df.withColumns(coerced_keys), join_cols)
    )
    if hot_keys:
        num_salts = when(hot_keys.include_row(), hot_keys.pieces_of_largest).otherwise(
            1
        )
        requests_df = requests_df.withColumn(_SALT, salt(num_salts))
        lookup_df = lookup_df.withColumn(_SALT, explode_salts(num_salts))
        join_cols.append(_SALT)
    return requests_df.join(lookup_df, join_cols, "left").select(*output_cols)


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key appears in `keys_df`, with the same skew handling as `lookup`."""
    flag_col = "_lookup_wanted"
    flags_df = keys_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(df, flags_df, keys).filter(flag_col).drop(flag_col)
