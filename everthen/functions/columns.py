"""Small helpers for naming, testing and combining columns."""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(isnotnull(name) for name in names)


def is_in(expression: str, values: Sequence[int]) -> Column:
    """Build an IN predicate for a bigint expression. Uses SQL because `Column.isin` makes a JVM call per value."""
    return (
        expr(f"{expression} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else lit(False)
    )


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = value.cast("double")
    return when(F.abs(value) < float("inf"), value)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    (label, condition), *rest = conditions.items()
    result = when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(default)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def record(fields: Mapping[str, Column]) -> Column:
    return struct(*alias_columns(fields))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record."""
    return inline(array(*map(record, records)))


def literal_array(values: Iterable[object], dtype: str) -> Column:
    """Build a numeric or timestamp array literal from a single string, so large arrays don't slow query planning."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")


def with_bucket_index(
    df: DataFrame, name: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Add column `name` with the number of bounds below `value`, or 0 for null. Values are compared as doubles."""
    input_col = f"{name}_sought"
    bound_counts = Counter(sorted(map(float, bounds)))
    splits = [
        -math.inf,
        *(math.nextafter(bound, math.inf) for bound in bound_counts),
        math.inf,
    ]
    bucketizer = Bucketizer(splits=splits, inputCol=input_col, outputCol=name)
    bucketed_df = bucketizer.transform(
        df.withColumn(input_col, coalesce(value.cast("double"), lit(-math.inf)))
    )
    cumulative_counts = literal_array(
        accumulate(bound_counts.values(), initial=0), "int"
    )
    return bucketed_df.withColumn(name, cumulative_counts[col(name).cast("int")]).drop(
        input_col
    )


def require_columns(df: DataFrame, names: Iterable[str], context: str) -> None:
    missing = [name for name in dict.fromkeys(names) if name not in df.columns]
    if missing:
        raise ValueError(f"{context} lack the columns {missing}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
