"""Convert entity rows (the join keys and event times to retrieve features for) to Spark DataFrames."""

from __future__ import annotations

import logging
import sys
from collections.abc import Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from everthen.definitions import EVENT_TIME
from everthen.functions.columns import require_columns
from everthen.functions.times import TIME_TYPES, TIMESTAMP_TYPES

_log = logging.getLogger(__name__)


def to_entity_df(spark: SparkSession, df: Any) -> DataFrame:
    """Convert a Spark, pandas or pandas-on-Spark DataFrame to a Spark DataFrame. Raise ValueError for other types."""
    if isinstance(df, DataFrame):
        return df
    if isinstance(df, pd.DataFrame):
        return _from_arrow(spark, pa.Table.from_pandas(df, preserve_index=False))
    # Avoid the slow pandas-on-Spark import; a caller passing such a DataFrame has already imported it.
    pandas_on_spark = sys.modules.get("pyspark.pandas")
    if pandas_on_spark and isinstance(df, pandas_on_spark.DataFrame):
        return df.to_spark()
    raise ValueError(
        f"expected a Spark, pandas or pandas-on-Spark data frame, got {type(df).__name__}"
    )


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str | None = None
) -> DataFrame:
    """Convert a small list of dicts to a DataFrame with known size statistics. Missing fields become null."""
    if schema:
        spark_schema = StructType.fromDDL(schema)
        return spark.createDataFrame(
            pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)),
            spark_schema,
        )
    columns = dict.fromkeys(name for record in records for name in record)
    return _from_arrow(
        spark,
        pa.table({name: [record.get(name) for record in records] for name in columns}),
    )


def _from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, truncating timestamps to microseconds.

    Timezone-naive timestamps stay naive and are treated as UTC.
    """
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            truncated = table[index].cast(pa.timestamp("us", field.type.tz), safe=False)
            table = table.set_column(index, field.name, truncated)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def resolve_event_time_column(
    entity_df: DataFrame, time_column: str | None = None
) -> str:
    """Return the event time column: `time_column` if given, else `event_timestamp`, else the only timestamp column."""
    if time_column is None and EVENT_TIME not in entity_df.columns:
        candidates = [
            field.name
            for field in entity_df.schema
            if isinstance(field.dataType, TIMESTAMP_TYPES)
        ]
        if len(candidates) != 1:
            raise ValueError(
                f"entity rows need a column {EVENT_TIME} or exactly one timestamp, but have {candidates}"
            )
        _log.info(
            "Entity rows have no %s; using %s as their event time.",
            EVENT_TIME,
            candidates[0],
        )
        return candidates[0]
    name = time_column or EVENT_TIME
    require_columns(entity_df, [name], "entity rows")
    if not isinstance(entity_df.schema[name].dataType, TIME_TYPES):
        raise ValueError(
            f"column {name!r} must hold times but is {entity_df.schema[name].dataType.simpleString()}"
        )
    return name
