"""Reconstruct the point-in-time state of an online table from a stream of writes.

Ordering depends only on the rows' timestamps, never on file or batch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, percentile_approx, struct

from everthen.definitions import EVENT_TIME, FeatureView, StreamSource
from everthen.functions.columns import (
    all_not_null,
    first_matching_label,
    is_in,
    union_by_name,
)
from everthen.functions.times import (
    HOUR,
    MICROSECOND,
    from_micros,
    to_micros,
    time_literal,
    to_utc_ntz,
)
from everthen.functions.versions import latest_version, version_sort_key
from everthen.operators.asof import NO_LAG, Timeline, asof_join
from everthen.operators.buckets import BUCKET, collect_buckets, sort_by_bucket
from everthen.operators.lookup import lookup
from everthen.operators.neighbours import with_latest_preceding
from everthen.sources.offline import usable
from everthen.sources.table import ParquetTable
from everthen.streaming.batches import read_stream
from everthen.streaming.restatement import RestatementJob

_AT = "_at"
_ROW = "_row"
_HELD = "_held"
_START = "_start"
_SUMMED_UP = "_summed_up"
_SUMMARY_WATERMARK_KEY = "summarized_to"
_SUMMARY_LAG_MICROS = HOUR // MICROSECOND


def _to_ledger_entries(
    rows: DataFrame, view: FeatureView, received_at: Column, *extra_cols: str
) -> DataFrame:
    version = struct(*view.version_columns())
    return usable(rows, view).select(
        *extra_cols,
        *view.join_keys,
        to_micros(received_at).alias(_AT),
        version.alias(_ROW),
    )


def _is_before(cutoff: Column) -> Column:
    return isnull(_AT) | (col(_AT) < cutoff)


class _KeyStateJob(RestatementJob):
    """A job whose results depend on each key's latest row at a point in time.

    A batch cannot affect a key's results before its earliest entry for that key, so it needs only the latest row
    before that time. A summary table stores these rows up to a watermark that lags by about an hour. Older ledger
    entries are read only for keys with late data, filtered by bucket, so a late row rescans only its key's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        path: str,
        view: FeatureView,
        result_keys: Sequence[str],
    ) -> None:
        super().__init__(spark, source, path, result_keys)
        self.summary = ParquetTable(spark, f"{path}/summary")
        self._view = view

    def _without_copies(self, entries: DataFrame) -> DataFrame:
        return entries

    def _entries(self, batch: DataFrame) -> DataFrame:
        return self._in_ledger_order(self._without_copies(batch))

    def _in_ledger_order(self, entries: DataFrame) -> DataFrame:
        return sort_by_bucket(entries, self._view.join_keys)

    def _restate(self, earlier: DataFrame, incoming: DataFrame) -> DataFrame:
        keys = self._view.join_keys
        watermark = self._update_summary(earlier, incoming)
        if watermark is None:
            return self._compute(incoming)
        is_old = _is_before(lit(watermark))
        start = col(_START)
        summary = self.summary.read().filter(
            is_in(BUCKET, collect_buckets(incoming, keys))
        )
        late_key_rows = earlier.filter(
            is_old
            & is_in(
                BUCKET, collect_buckets(incoming.filter(col(_AT) < watermark), keys)
            )
        )
        history = union_by_name(
            [
                earlier.filter(col(_AT) >= watermark),
                late_key_rows,
                summary.withColumn(_SUMMED_UP, lit(True)),
            ]
        )
        history = lookup(
            history, incoming.groupBy(*keys).agg(F.min(_AT).alias(_START)), keys
        )
        # For a key with late data, the summary row may postdate its start time, so use the ledger entries instead.
        history = history.filter(
            (start >= watermark) | (start.isNotNull() & isnull(_SUMMED_UP))
        )
        baseline = self._newest_per_key(history.filter(_is_before(start)))
        to_replay = history.filter(col(_AT) >= start)
        return self._compute(
            self._without_copies(
                union_by_name([incoming, to_replay, baseline]).select(*incoming.columns)
            )
        )

    def _update_summary(self, earlier: DataFrame, incoming: DataFrame) -> int | None:
        """Idempotently update the summary to cover all entries before its watermark, and return the watermark.

        The watermark tracks the batch's median time, so a late row cannot stall it nor a future-dated row advance it.
        """
        watermark = self.summary.contents().marks.get(_SUMMARY_WATERMARK_KEY)
        min_time, median_time = incoming.agg(
            F.min(_AT), percentile_approx(_AT, 0.5)
        ).first()
        if median_time is None:
            return None
        target = median_time - _SUMMARY_LAG_MICROS
        reduce = self._newest_per_key
        if watermark is None or target - watermark > _SUMMARY_LAG_MICROS:
            pending = union_by_name(
                [
                    (
                        earlier
                        if watermark is None
                        else earlier.filter(col(_AT) >= watermark)
                    ),
                    incoming,
                ]
            )
            self.summary.append(
                reduce(pending.filter(_is_before(lit(target)))),
                {_SUMMARY_WATERMARK_KEY: target},
                reduce,
            )
            return target
        if min_time < watermark:
            self.summary.append(
                reduce(incoming.filter(col(_AT) < watermark)), reduce=reduce
            )
        return watermark

    def _newest_per_key(self, entries: DataFrame) -> DataFrame:
        """Return the latest write per key, with a null arrival time so that it precedes all other entries."""
        keys = self._view.join_keys
        latest = latest_version(col(_ROW), entries.schema[_ROW].dataType).alias(_ROW)
        writes = entries.filter(isnotnull(_ROW))
        return sort_by_bucket(
            writes.groupBy(*keys).agg(latest, lit(None).cast("bigint").alias(_AT)), keys
        )


class StreamServing(_KeyStateJob):
    """Serves each lookup with the latest row received for its key as of the lookup time.

    A late-arriving write corrects the results of the lookups it affects.

    Args:
        initial: the rows of the online table before the first write.
        lookup_ids: the columns that identify a lookup row.
    """

    def __init__(
        self,
        writes: StreamSource,
        lookups: StreamSource,
        initial: DataFrame,
        path: str,
        view: FeatureView,
        *,
        lookup_ids: Sequence[str],
        received_at: str,
        asked_at: str,
    ) -> None:
        super().__init__(initial.sparkSession, lookups, path, view, lookup_ids)
        self._writes, self._initial = writes, initial
        self._lookup_ids = list(lookup_ids)
        self._received_at = received_at
        self._asked_at = asked_at

    def _stream(self) -> DataFrame:
        lookups = super()._stream()
        writes = read_stream(self.spark, self._writes)
        lookup_time = to_micros(to_utc_ntz(lookups, self._asked_at))
        requests = lookups.select(
            *self._lookup_ids, *self._view.join_keys, lookup_time.alias(_AT)
        )
        received = writes.filter(isnotnull(self._received_at))
        return union_by_name(
            [
                requests,
                _to_ledger_entries(
                    received, self._view, to_utc_ntz(writes, self._received_at)
                ),
            ]
        )

    def _entries(self, batch: DataFrame) -> DataFrame:
        """Build ledger entries. The first batch also seeds the initial rows, as writes that precede all others."""
        initial = _to_ledger_entries(self._initial, self._view, time_literal(None))
        return super()._entries(
            union_by_name(
                [batch, initial.limit(0) if self.ledger.exists() else initial]
            )
        )

    def _compute(self, entries: DataFrame) -> DataFrame:
        keys = self._view.join_keys
        timestamp = from_micros(_AT)
        writes = entries.filter(isnotnull(_ROW))
        lookups = entries.filter(isnull(_ROW)).drop(_ROW)
        timeline = Timeline(writes, keys, timestamp, col(_ROW), {_HELD: NO_LAG})
        joined = asof_join(lookups, timestamp, [timeline])
        value_columns = [
            f"{_HELD}.{name}" for name in (EVENT_TIME, *self._view.feature_names)
        ]
        return joined.select(
            *self._lookup_ids, *keys, isnotnull(_HELD).alias("found"), *value_columns
        )


class WriteOutcomes(_KeyStateJob):
    """Classifies each write as 'inserted', 'updated', or 'ignored' if it is not newer than the existing row.

    Writes are applied in order of arrival time, with ties broken by numeric id. Rows that share an id are
    duplicates and count once. `held_timestamp` is the event time of the row stored before the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        path: str,
        view: FeatureView,
        *,
        write_id: str,
        received_at: str,
    ) -> None:
        super().__init__(spark, source, path, view, [write_id])
        self._write_id = write_id
        self._received_at = received_at

    def _stream(self) -> DataFrame:
        writes = (
            super()._stream().filter(all_not_null([self._write_id, self._received_at]))
        )
        return _to_ledger_entries(
            writes, self._view, to_utc_ntz(writes, self._received_at), self._write_id
        )

    def _without_copies(self, entries: DataFrame) -> DataFrame:
        latest = latest_version(col(_ROW), entries.schema[_ROW].dataType).alias(_ROW)
        return entries.groupBy(self._write_id, *self._view.join_keys, _AT).agg(latest)

    def _compute(self, entries: DataFrame) -> DataFrame:
        keys = self._view.join_keys
        row = col(_ROW)
        dtype = entries.schema[_ROW].dataType
        writes = with_latest_preceding(
            entries, keys, _AT, self._write_id, _ROW, _HELD
        ).filter(isnotnull(self._write_id))
        is_newer = version_sort_key(row, dtype) > version_sort_key(col(_HELD), dtype)
        outcome = first_matching_label(
            {"inserted": isnull(_HELD), "updated": is_newer}, "ignored"
        ).alias("outcome")
        return writes.select(
            self._write_id,
            *keys,
            outcome,
            col(f"{_HELD}.{EVENT_TIME}").alias("held_timestamp"),
        )
