"""Exact hourly aggregates of a stream. A late row triggers recomputation of its hour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from everthen.definitions import CREATED, EVENT_TIME, FileSource, StreamSource
from everthen.functions.columns import alias_columns, all_not_null, is_in
from everthen.functions.times import HOUR, floor_to, from_micros, to_micros, to_utc_ntz
from everthen.operators.lookup import semi_join
from everthen.streaming.restatement import RestatementJob

ROW_COUNT_COLUMN = "copies"
_HOUR_COLUMN = "_hour"


class HourlyAggregates(RestatementJob):
    """Produces one row per key and clock hour, labelled with `hour_start`. Rows with a null key or time are ignored.

    Args:
        time: the timestamp column that assigns a row to an hour.
        inputs: the input columns required by the aggregates.
        aggregates: result column -> aggregate expression. Each distinct input row appears at least once, with
            its row count in `copies`, so aggregates must either be insensitive to duplicates or sum that column.
    """

    _label = "hour_start"

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        path: str,
        *,
        keys: Sequence[str],
        time: str,
        inputs: Mapping[str, Column],
        aggregates: Mapping[str, Column],
    ) -> None:
        super().__init__(spark, source, path, [*keys, self._label])
        self._keys = list(keys)
        self._time = time
        self._inputs = inputs
        self._aggregates = aggregates

    def _stream(self) -> DataFrame:
        rows = super()._stream().filter(all_not_null([*self._keys, self._time]))
        hour = floor_to(to_micros(to_utc_ntz(rows, self._time)), HOUR)
        return rows.select(
            *self._keys, hour.alias(_HOUR_COLUMN), *alias_columns(self._inputs)
        )

    def _entries(self, batch: DataFrame) -> DataFrame:
        return self._in_ledger_order(
            batch.groupBy(*batch.columns).agg(count("*").alias(ROW_COUNT_COLUMN))
        )

    def _in_ledger_order(self, entries: DataFrame) -> DataFrame:
        return entries.sortWithinPartitions(_HOUR_COLUMN)

    def _compute(self, entries: DataFrame) -> DataFrame:
        hourly = entries.groupBy(*self._keys, _HOUR_COLUMN).agg(
            *alias_columns(self._aggregates)
        )
        return hourly.select(
            *self._keys,
            self._stamp(from_micros(_HOUR_COLUMN)).alias(self._label),
            *self._aggregates,
        )

    def _restate(self, earlier: DataFrame, incoming: DataFrame) -> DataFrame:
        """Recompute only the hours in the batch, so a late row rescans its own hour rather than everything since."""
        affected = earlier.filter(
            is_in(
                _HOUR_COLUMN,
                [
                    hour
                    for (hour,) in incoming.select(_HOUR_COLUMN).distinct().collect()
                ],
            )
        )
        return self._compute(
            semi_join(affected, incoming, [*self._keys, _HOUR_COLUMN]).unionByName(
                incoming
            )
        )

    def _stamp(self, hour_start: Column) -> Column:
        return hour_start


class HourlyFeatures(HourlyAggregates):
    """Hourly aggregates as feature rows. The event time is the end of the hour, to avoid leaking future data."""

    _label = EVENT_TIME

    @property
    def as_source(self) -> FileSource:
        """The results as a feature view source, where a recomputed hour takes precedence by its later created time."""
        return FileSource(self.results.path, EVENT_TIME, CREATED, ties_are_copies=True)

    def _stamp(self, hour_start: Column) -> Column:
        return hour_start + lit(HOUR)
