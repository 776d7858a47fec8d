"""Alerts for keys that receive no events for longer than their view's TTL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit
from pyspark.sql.streaming import StreamingQuery

from everthen.definitions import EVENT_TIME, FeatureView, StreamSource
from everthen.functions.times import floor_to, to_micros, time_literal
from everthen.functions.versions import is_expired
from everthen.sources.offline import usable, normalize_source_rows
from everthen.sources.table import HighWaterMarks, ParquetTable
from everthen.streaming.batches import for_each_batch, read_stream

_FIRST = "first_observed_at"
_LAST = "last_observed_at"
_RESUMED = "resumed_at"


class ExpiryMonitor:
    """Sessionizes a stream of a view's source rows to track when each key had valid values.

    A session is a sequence of events at most one TTL apart, and a gap is the time between two sessions. Each
    batch appends its own sessions to the `spells` table without reading existing ones. Adjacent sessions are
    merged on read, and compacted once the table has doubled in size. This needs no watermark or executor state,
    so an arbitrarily late row can still merge two sessions or start a new one between them.
    """

    def __init__(
        self, spark: SparkSession, source: StreamSource, path: str, view: FeatureView
    ) -> None:
        if not view.ttl:
            raise ValueError(
                f"view {view.name} has no maximum age, so nothing in it expires"
            )
        self.spells = ParquetTable(spark, f"{path}/spells")
        self._source = source
        self._view = view
        self._checkpoint = f"{path}/checkpoint"

    def start(self) -> StreamingQuery:
        rows = usable(
            normalize_source_rows(
                read_stream(self.spells.spark, self._source), self._view
            ),
            self._view,
        )
        rows = rows.select(*self._view.join_keys, EVENT_TIME)
        return for_each_batch(rows, self._source, self._checkpoint, self._take)

    def alerts(self, now: datetime) -> DataFrame:
        """Return one row per gap as of `now`, with its last event time, expiry time and resume time, if any."""
        keys, ttl = self._view.join_keys, self._view.ttl
        resumed_at = lead(_FIRST).over(Window.partitionBy(*keys).orderBy(_FIRST))
        sessions = self._joined(
            self.spells.read().filter(col(_FIRST) <= time_literal(now))
        ).withColumn(_RESUMED, resumed_at)
        gaps = sessions.filter(
            is_expired(col(_LAST), coalesce(_RESUMED, time_literal(now)), ttl)
        )
        return gaps.select(
            *keys, _LAST, (col(_LAST) + lit(ttl)).alias("expired_after"), _RESUMED
        )

    def _take(self, batch: DataFrame, marks: HighWaterMarks) -> None:
        """Append the batch's sessions. A TTL-sized window has no gaps, so even a hot key reduces to one row per window."""
        windows = batch.groupBy(
            *self._view.join_keys,
            floor_to(to_micros(EVENT_TIME), self._view.ttl).alias("_period"),
        )
        sessions = windows.agg(
            F.min(EVENT_TIME).alias(_FIRST), F.max(EVENT_TIME).alias(_LAST)
        )
        self.spells.append(self._joined(sessions), marks, self._joined)

    def _joined(self, sessions: DataFrame) -> DataFrame:
        keys = self._view.join_keys
        window = Window.partitionBy(*keys).orderBy(_FIRST)
        previous_end = F.max(_LAST).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = sessions.withColumn(
            "_resumes", is_expired(previous_end, col(_FIRST), self._view.ttl)
        )
        grouped = flagged.withColumn(
            "_spell", count_if("_resumes").over(window)
        ).groupBy(*keys, "_spell")
        return grouped.agg(F.min(_FIRST).alias(_FIRST), F.max(_LAST).alias(_LAST)).drop(
            "_spell"
        )
