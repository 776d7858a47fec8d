"""Read a feature view's history from its Parquet source."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from everthen.definitions import CREATED, EVENT_TIME, FeatureView
from everthen.functions.columns import all_not_null, quoted, require_columns
from everthen.functions.times import ALL_TIME, TimeRange, time_literal, to_utc_ntz
from everthen.sources.table import ParquetTable


def scan_source(spark: SparkSession, view: FeatureView) -> DataFrame:
    """Read a view's raw source. A directory with no files yields an empty DataFrame with the declared schema."""
    table = ParquetTable(spark, view.source.path)
    if table.contents().number:
        return table.read()
    try:
        return spark.read.parquet(table.path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(_declared_schema(view)).parquet(table.path)


def _declared_schema(view: FeatureView) -> StructType:
    time_types = dict.fromkeys(view.source.time_columns, TimestampNTZType())
    column_types = {**view.key_types, **time_types, **view.feature_types}
    return StructType(
        [
            StructField(view.source.stored_name(name), dtype)
            for name, dtype in column_types.items()
        ]
    )


def normalize_source_rows(
    raw_df: DataFrame, view: FeatureView, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Normalize source rows to the columns that all jobs expect: join keys, event time, created time, features.

    The time range is applied to the source columns in their original types, so it is pushed down to the scan.
    This prunes date partitions and skips row groups, though Spark cannot skip row groups on a `timestamp_ntz`.
    Duplicates, nulls, and key and feature types are preserved.
    """
    source = view.source
    event_time_col = source.stored_name(source.event_timestamp_column)
    created_col = source.created_timestamp_column and source.stored_name(
        source.created_timestamp_column
    )
    require_columns(
        raw_df, _declared_schema(view).names, f"the source rows of view {view.name}"
    )

    if time_range != ALL_TIME:
        raw_df = raw_df.filter(
            time_range.contains(
                col(quoted(event_time_col)), raw_df.schema[event_time_col].dataType
            )
        )
        if source.date_partition_column in raw_df.columns:
            raw_df = raw_df.filter(
                time_range.touches(col(quoted(source.date_partition_column)))
            )

    def map_column(name: str):
        return (
            name
            if source.stored_name(name) == name
            else col(quoted(source.stored_name(name))).alias(name)
        )

    return raw_df.select(
        *map(map_column, view.join_keys),
        to_utc_ntz(raw_df, event_time_col).alias(EVENT_TIME),
        (to_utc_ntz(raw_df, created_col) if created_col else time_literal(None)).alias(
            CREATED
        ),
        *map(map_column, view.feature_names),
    )


def read_view(
    spark: SparkSession, view: FeatureView, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Read a view's source rows with an event time in `time_range`. See `normalize_source_rows`."""
    return normalize_source_rows(scan_source(spark, view), view, time_range)


def usable(df: DataFrame, view: FeatureView) -> DataFrame:
    """Filter out rows with a null join key or event time, which cannot be served."""
    return df.filter(all_not_null([*view.join_keys, EVENT_TIME]))
