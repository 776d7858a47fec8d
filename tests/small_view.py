"""A feature view with one join key and one feature, for tests that define their rows inline."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructType

from everthen import Entity, Feature, FeatureView, FileSource

ENTITY = Entity("thing", LongType(), join_key="k")
ROW_SCHEMA = "k bigint, event_timestamp timestamp_ntz, created timestamp_ntz, v double"


def hour(count: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=count)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = ROW_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def append_parquet_file(
    directory: Path, rows: Iterable[tuple], schema: str = ROW_SCHEMA
) -> str:
    """Add one Parquet file to a directory, simulating an upstream producer."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, StructType.fromDDL(schema)),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def make_view(path: str | Path, name: str = "stats", **options) -> FeatureView:
    source = FileSource(str(path), "event_timestamp", "created")
    return FeatureView(name, [ENTITY], [Feature("v", DoubleType())], source, **options)
