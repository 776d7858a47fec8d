"""Streaming jobs whose results can be corrected by arbitrarily late data.

Spark's stateful operators need either a watermark, which drops late rows, or unbounded executor
state, with all of a hot key's state on one executor. These jobs persist their input history in a
Parquet ledger instead. Each micro-batch runs as an ordinary batch job that recomputes only the results
its rows can affect, and appends them with a strictly increasing `created` time.

Ledgers store times as microseconds, because Spark can skip row groups on a bigint but not on a `timestamp_ntz`.
Small parts are compacted, so the number of files a batch opens scales with row count rather than batch count.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from everthen.definitions import CREATED, StreamSource
from everthen.functions.times import datetime_to_micros, from_micros
from everthen.operators.latest import latest_per_group
from everthen.sources.table import HighWaterMarks, ParquetTable
from everthen.streaming.batches import for_each_batch, read_stream

_CREATED_MARK = "last_created"
# Together these limit the number of rows that a single task compacts after a batch.
_SMALL_PART_ROWS = 100_000
_PARTS_AT_ONCE = 16


class RestatementJob(ABC):
    """A streaming job that stores its ledger, results and checkpoint under one folder.

    Args:
        result_keys: the columns that identify a result, so that a recomputed row supersedes its previous version.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        path: str,
        result_keys: Sequence[str],
    ) -> None:
        self.spark = spark
        self.source = source
        self.ledger = ParquetTable(spark, f"{path}/ledger")
        self.results = ParquetTable(spark, f"{path}/results")
        self._checkpoint = f"{path}/checkpoint"
        self._result_keys = list(result_keys)

    def start(self) -> StreamingQuery:
        return for_each_batch(self._stream(), self.source, self._checkpoint, self._take)

    def read(self) -> DataFrame:
        """Return the latest version of each result. A single part is already deduplicated."""
        contents = self.results.existing()
        rows = self.results.read(contents)
        return (self._current(rows) if len(contents.parts) > 1 else rows).drop(CREATED)

    def _stream(self) -> DataFrame:
        return read_stream(self.spark, self.source)

    @abstractmethod
    def _entries(self, batch: DataFrame) -> DataFrame:
        """Convert a micro-batch to ledger entries."""

    @abstractmethod
    def _in_ledger_order(self, entries: DataFrame) -> DataFrame:
        """Sort entries to enable data skipping in `_restate`."""

    @abstractmethod
    def _compute(self, entries: DataFrame) -> DataFrame:
        """Compute results from a complete set of ledger entries."""

    @abstractmethod
    def _restate(self, earlier: DataFrame, incoming: DataFrame) -> DataFrame:
        """Recompute the results that `incoming` adds or may change, reading as little of `earlier` as possible."""

    def _take(self, batch: DataFrame, marks: HighWaterMarks) -> None:
        """Process a micro-batch. The ledger commits last, so a retry sees the same entries as the first attempt."""
        snapshot = self.ledger.contents()
        if snapshot.has_reached(marks):
            return
        part = self.ledger.stage(self._entries(batch))
        incoming = self.ledger.read_part(part)
        results = (
            self._restate(self.ledger.read(snapshot), incoming)
            if snapshot.parts
            else self._compute(incoming)
        )

        last_created = self.results.contents().marks.get(_CREATED_MARK, 0)
        created = max(datetime_to_micros(datetime.now(timezone.utc)), last_created + 1)
        versioned = results.withColumn(CREATED, from_micros(lit(created)))
        self.results.append(
            self._current(versioned), {**marks, _CREATED_MARK: created}, self._current
        )
        self.ledger.commit(part, marks=marks)
        self._gather_small_parts()

    def _gather_small_parts(self) -> None:
        snapshot = self.ledger.contents()
        small_parts = [
            (name, row_count)
            for name, row_count in snapshot.parts.items()
            if row_count < _SMALL_PART_ROWS
        ]
        if len(small_parts) >= _PARTS_AT_ONCE:
            to_compact = replace(snapshot, parts=dict(small_parts[:_PARTS_AT_ONCE]))
            compacted = self._in_ledger_order(self.ledger.read(to_compact).coalesce(1))
            self.ledger.commit(self.ledger.stage(compacted), instead_of=to_compact)

    def _current(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*self._result_keys, CREATED)
        ]
        return latest_per_group(
            rows, self._result_keys, [CREATED, *value_columns]
        ).select(*rows.columns)
