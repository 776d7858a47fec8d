"""Version ordering for selecting the latest row per key, shared by retrieval, materialization and ingestion.

A version is a struct of event time, created time and features. The maximum is the latest: fields are
compared in order, with null lowest and NaN highest. This is a total order, so results do not depend on
row order, partitioning or task retries, and all selected values come from the same row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from everthen.functions.columns import record


def version_type(df: DataFrame, columns: Sequence[str]) -> StructType:
    return StructType([df.schema[name] for name in columns])


def _is_orderable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_orderable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_orderable(dtype.elementType)
    return not isinstance(dtype, (MapType, VariantType))


def version_sort_key(version: Column, dtype: StructType) -> Column:
    """Build the sort key for a version. Non-orderable fields, such as maps, are cast to strings."""
    if _is_orderable(dtype):
        return version
    fields = {
        f.name: (
            version[f.name]
            if _is_orderable(f.dataType)
            else version[f.name].cast("string")
        )
        for f in dtype
    }
    return when(version.isNotNull(), record(fields))


def latest_version(version: Column, dtype: StructType) -> Column:
    """Return an aggregate that selects the latest version in a group or window frame."""
    return (
        F.max(version)
        if _is_orderable(dtype)
        else max_by(version, version_sort_key(version, dtype))
    )


def newer_version(left: Column, right: Column, dtype: StructType) -> Column:
    """Return the newer of two versions, either of which may be null."""
    return when(
        left.isNull()
        | (version_sort_key(right, dtype) > version_sort_key(left, dtype)),
        right,
    ).otherwise(left)


def is_expired(event_time: Column, as_of: Column, ttl: timedelta | None) -> Column:
    """Check whether a row is older than `ttl` at `as_of`. A row exactly `ttl` old has not expired."""
    return event_time < as_of - lit(ttl) if ttl else lit(False)
