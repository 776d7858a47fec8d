"""Validation of sources against their feature views and user-defined data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from everthen.definitions import CREATED, EVENT_TIME, FeatureView
from everthen.functions.columns import all_not_null, any_of
from everthen.functions.times import TIME_TYPES
from everthen.sources.exports import EVENT_DATE, export, export_by_date
from everthen.sources.offline import scan_source, normalize_source_rows


class QuarantineResult(NamedTuple):
    clean: DataFrame
    offending: DataFrame


def check_schema(view: FeatureView, source_schema: StructType) -> None:
    """Raise ValueError if a column declared by the view is missing from the source or has the wrong type."""
    source = view.source
    allowed_types = {
        name: [dtype]
        for name, dtype in {**view.key_types, **view.feature_types}.items()
    }
    allowed_types |= {
        name: [time_type() for time_type in TIME_TYPES] for name in source.time_columns
    }
    errors = []
    for name, dtypes in allowed_types.items():
        column = source.stored_name(name)
        expected = [dtype.simpleString() for dtype in dtypes]
        if column not in source_schema.names:
            errors.append(f"column {column!r} is missing")
        elif (actual := source_schema[column].dataType.simpleString()) not in expected:
            errors.append(f"column {column!r} is {actual}, not {' or '.join(expected)}")
    if errors:
        raise ValueError(
            f"the source of view {view.name} does not fit it: {'; '.join(errors)}"
        )


def validate_source(spark: SparkSession, view: FeatureView) -> DataFrame:
    """Validate the source schema and return a one-row summary of null keys and times, duplicates and time range.

    A duplicate is any row after the first with the same join keys, event time and created time.
    """
    source_df = scan_source(spark, view)
    check_schema(view, source_df.schema)
    version_counts_df = (
        normalize_source_rows(source_df, view)
        .groupBy(*view.join_keys, EVENT_TIME, CREATED)
        .agg(count("*").alias("_rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_rows"))), lit(0))

    return version_counts_df.agg(
        lit(view.name).alias("view_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(~all_not_null(view.join_keys)).alias("null_keys"),
        count_rows_where(isnull(EVENT_TIME)).alias("null_event_ts"),
        (count_rows_where(lit(True)) - count("*")).alias("duplicate_keys"),
        F.min(EVENT_TIME).alias("min_ts"),
        F.max(EVENT_TIME).alias("max_ts"),
    )


def count_invalid_rows(df: DataFrame, view: FeatureView) -> DataFrame:
    """Return one row counting all source rows and those with a null key or event time. Input rows are not shuffled."""
    return df.agg(
        lit(view.name).alias("view_name"),
        count("*").alias("source_rows"),
        count_if(~all_not_null([*view.join_keys, EVENT_TIME])).alias("unusable_rows"),
    )


def quarantine_invalid_rows(
    df: DataFrame, rules: Mapping[str, Column], clean_path: str, quarantine_path: str
) -> QuarantineResult:
    """Write valid rows to `clean_path`, partitioned by date, and invalid rows with `reasons` to `quarantine_path`.

    Args:
        rules: rule name -> the condition under which a row violates it. A null result is not a violation.
    """
    is_invalid = coalesce(any_of(rules.values()), lit(False))
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    invalid_df = export(
        df.filter(is_invalid).withColumn("reasons", reasons), quarantine_path
    )
    return QuarantineResult(
        export_by_date(df.filter(~is_invalid), clean_path).drop(EVENT_DATE), invalid_df
    )
