"""Timestamp arithmetic that is independent of the session time zone.

Internally, timestamps are `timestamp_ntz` values in UTC, and a day is 24 hours. `date_trunc` and casts
between Spark's two timestamp types are avoided because they depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    expr,
    lit,
    pmod,
    to_date,
    trunc,
    unix_micros,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from everthen.functions.columns import all_of, quoted

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TIME_TYPES = (*TIMESTAMP_TYPES, DateType)

_EPOCH = datetime(1970, 1, 1)
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def datetime_to_micros(value: datetime) -> int:
    return (naive_utc(value) - _EPOCH) // MICROSECOND


def datetime_from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a naive UTC datetime. Return None for None or out-of-range input."""
    if micros is None or not datetime_to_micros(
        datetime.min
    ) <= micros <= datetime_to_micros(datetime.max):
        return None
    return _EPOCH + micros * MICROSECOND


def time_literal(value: datetime | None, dtype: DataType | None = None) -> Column:
    """Build a timestamp literal. Pass the compared column's type as `dtype` to allow predicate pushdown."""
    if value is None:
        return lit(None).cast("timestamp_ntz")
    text = naive_utc(value).isoformat()
    return expr(
        f"TIMESTAMP_LTZ '{text}Z'"
        if isinstance(dtype, TimestampType)
        else f"TIMESTAMP_NTZ '{text}'"
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return micros_between(
        expr(_EPOCH_SQL), col(timestamp) if isinstance(timestamp, str) else timestamp
    )


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_MICROSECOND_SQL))


def from_micros(micros: Column | str) -> Column:
    micros = col(micros) if isinstance(micros, str) else micros
    return expr(_EPOCH_SQL) + expr(_MICROSECOND_SQL) * micros


def to_utc_ntz(df: DataFrame, name: str) -> Column:
    """Convert a date or timestamp column to `timestamp_ntz` in UTC. Dates map to midnight."""
    column = col(quoted(name))
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return from_micros(unix_micros(column))
    if not isinstance(dtype, TIME_TYPES):
        raise ValueError(
            f"column {name!r} must hold times but is {dtype.simpleString()}"
        )
    return (
        column if isinstance(dtype, TimestampNTZType) else column.cast("timestamp_ntz")
    )


def floor_to(micros: Column, interval: timedelta) -> Column:
    """Round microseconds down to a multiple of `interval`."""
    return micros - pmod(micros, lit(interval // MICROSECOND))


def next_midnight(timestamp: Column) -> Column:
    """Return the first midnight at or after a timestamp."""
    return date_add(to_date(timestamp - lit(MICROSECOND)), 1).cast("timestamp_ntz")


def micros_to_seconds(micros: Column) -> Column:
    return micros / 1_000_000


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range from `start` to `end`. None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", self.start and naive_utc(self.start))
        object.__setattr__(self, "end", self.end and naive_utc(self.end))

    @classmethod
    def after(cls, start: datetime | None, end: datetime | None) -> TimeRange:
        """Create the half-open range (start, end], so consecutive ranges have no gaps or overlaps."""
        if start and naive_utc(start) == datetime.max:
            return EMPTY_TIME_RANGE
        return cls(start and naive_utc(start) + MICROSECOND, end)

    @classmethod
    def spanned_by(cls, df: DataFrame, name: str) -> TimeRange:
        """Compute a column's min-to-max time range in one pass. The range is empty if there are no non-null values."""
        timestamp = to_utc_ntz(df, name)
        min_micros, max_micros = df.agg(
            to_micros(F.min(timestamp)), to_micros(F.max(timestamp))
        ).first()
        if min_micros is None:
            return EMPTY_TIME_RANGE
        return cls(datetime_from_micros(min_micros), datetime_from_micros(max_micros))

    @property
    def is_empty(self) -> bool:
        return bool(self.start and self.end and self.start > self.end)

    def reaching_back(self, lookback: timedelta | None) -> TimeRange:
        """Return this range with its start moved back by `lookback`. None removes the lower bound."""
        if self.is_empty:
            return self
        if (
            lookback is None
            or self.start is None
            or self.start - datetime.min < lookback
        ):
            return TimeRange(None, self.end)
        return TimeRange(self.start - lookback, self.end)

    def contains(self, timestamp: Column, dtype: DataType | None = None) -> Column:
        """Check whether a timestamp is in the range. A fully unbounded range matches everything, including null."""
        if self.is_empty:
            return lit(False)
        lower = [timestamp >= time_literal(self.start, dtype)] if self.start else []
        upper = [timestamp <= time_literal(self.end, dtype)] if self.end else []
        return all_of(lower + upper)

    def touches(self, date: Column) -> Column:
        """Check whether a UTC date overlaps the range."""
        lower = [date >= expr(f"DATE '{self.start.date()}'")] if self.start else []
        upper = [date <= expr(f"DATE '{self.end.date()}'")] if self.end else []
        return all_of(lower + upper)


ALL_TIME = TimeRange()
EMPTY_TIME_RANGE = TimeRange(datetime.max, datetime.min)
