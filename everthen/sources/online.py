"""A feature view's online table, which holds the latest row per key.

The table is merge-on-read: an upsert deduplicates its batch by key and appends it as a part, and reads select the
latest row across parts. Write cost therefore scales with batch size, not table size. Because the latest row does not
depend on write order, late data, retries and concurrent writers need no coordination beyond the commit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    LongType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
)

from everthen.definitions import CREATED, EVENT_TIME, FeatureView, check_unique_columns
from everthen.functions.columns import require_columns
from everthen.functions.times import time_literal, to_utc_ntz
from everthen.functions.versions import is_expired
from everthen.operators.latest import latest_per_group
from everthen.sources.offline import usable
from everthen.sources.table import (
    ConcurrentModificationError,
    TableSnapshot,
    HighWaterMarks,
    ParquetTable,
)

# Per-key audit columns: the number of rows ingested and the latest receive time supplied by a writer.
ROWS_INGESTED_COLUMN = "rows_taken"
LAST_RECEIVED_COLUMN = "last_received_at"

ProgressCallback = Callable[[int], Any]


def stored_keys(schema: StructType) -> StructType:
    """Return an online table's join key fields, which precede the event time column."""
    return schema[: schema.names.index(EVENT_TIME)]


def count_keys(table: ParquetTable) -> int | None:
    """Count an online table's distinct keys, or return None if it does not exist. Requires no view definition."""
    snapshot = table.contents()
    if snapshot.schema is None:
        return None
    if len(snapshot.parts) <= 1:
        return sum(snapshot.parts.values())
    return (
        table.read(snapshot)
        .select(*stored_keys(snapshot.schema).names)
        .distinct()
        .count()
    )


class OnlineTable:
    """Reads and writes a `ParquetTable` as the online table of one view."""

    def __init__(self, table: ParquetTable, view: FeatureView) -> None:
        self.table = table
        self.view = view
        time_types = {EVENT_TIME: TimestampNTZType(), CREATED: TimestampNTZType()}
        audit_types = {
            ROWS_INGESTED_COLUMN: LongType(),
            LAST_RECEIVED_COLUMN: TimestampNTZType(),
        }
        check_unique_columns(
            [*view.join_keys, *view.feature_names, *audit_types],
            f"the online table of view {view.name}",
        )
        column_types = {
            **view.key_types,
            **time_types,
            **view.feature_types,
            **audit_types,
        }
        self.schema = StructType(
            [StructField(name, dtype) for name, dtype in column_types.items()]
        )

    def pending_change(self) -> str:
        """Return the outcome `deploy` would have: 'created', 'kept' or 'changed'. Raises if the join keys changed."""
        stored_schema = self.table.contents().schema
        if stored_schema is None:
            return "created"
        if (
            stored_keys(stored_schema).simpleString()
            != stored_keys(self.schema).simpleString()
        ):
            raise ValueError(
                f"view {self.view.name} is deployed with other keys; delete it before applying it anew"
            )
        return (
            "kept"
            if stored_schema.simpleString() == self.schema.simpleString()
            else "changed"
        )

    def deploy(self) -> str:
        """Create the table or migrate it to the view's current schema. New features are null for existing rows."""
        change = self.pending_change()
        if change == "created":
            self.table.create(self.schema)
        elif change == "changed":
            snapshot = self.table.existing()
            df = self._merged(
                snapshot, snapshot.schema.names[len(self.view.join_keys) : -2]
            )
            new_columns = {
                name: lit(None) for name in self.schema.names if name not in df.columns
            }
            self.table.commit(
                self.table.stage(self._conformed(df.withColumns(new_columns))),
                instead_of=snapshot,
            )
        return change

    def read(
        self, features: Sequence[str] | None = None, *, with_audit: bool = False
    ) -> DataFrame:
        """Return the latest row per key: keys, event time, created time and features. Later writes are not visible."""
        audit_columns = (
            [ROWS_INGESTED_COLUMN, LAST_RECEIVED_COLUMN] if with_audit else []
        )
        df = self._merged(self._deployed(), self.view.version_columns(features))
        return df.select(
            *self.view.join_keys,
            EVENT_TIME,
            CREATED,
            *self.view.select(features),
            *audit_columns,
        )

    def upsert(
        self,
        df: DataFrame,
        *,
        received_at: Column | None = None,
        marks: HighWaterMarks | None = None,
        progress: ProgressCallback | None = None,
        describe: Callable[[DataFrame], Mapping[str, Any]] | None = None,
    ) -> int:
        """Upsert full rows, keeping the latest per key. Returns the number of rows ingested.

        Args:
            df: join keys, event time, features and an optional created time. Rows with a null key or
                event time are ignored.
            marks: high-water marks that make this write idempotent. Without them a retry still leaves
                feature values unchanged, but its rows are counted again.
            progress: called with the number of rows ingested, after the commit.
            describe: called with the deduplicated rows just before the commit; returns the commit note.
        """
        required_columns = [*self.view.join_keys, EVENT_TIME, *self.view.feature_names]
        require_columns(
            df, required_columns, f"the rows written to view {self.view.name}"
        )
        if self._deployed().has_reached(marks):
            return 0

        has_created = (
            CREATED in df.columns and df.schema[CREATED].dataType != NullType()
        )
        system_columns = {
            EVENT_TIME: to_utc_ntz(df, EVENT_TIME),
            CREATED: to_utc_ntz(df, CREATED) if has_created else lit(None),
            ROWS_INGESTED_COLUMN: lit(1),
            LAST_RECEIVED_COLUMN: lit(None) if received_at is None else received_at,
        }
        latest_df = self._reduced(
            usable(self._conformed(df.withColumns(system_columns)), self.view)
        )
        observation = Observation()
        part = self.table.stage(
            latest_df.observe(
                observation, F.sum(ROWS_INGESTED_COLUMN).alias(ROWS_INGESTED_COLUMN)
            )
        )
        note = describe(self.table.read_part(part)) if describe else None
        if not self.table.commit(part, marks=marks, note=note, may_create=False):
            return 0
        if self.table.contents().is_fragmented:
            with suppress(ConcurrentModificationError):
                self.compact()
        rows_ingested = observation.get[ROWS_INGESTED_COLUMN] or 0
        if progress:
            progress(rows_ingested)
        return rows_ingested

    def compact(self, as_of: datetime | None = None) -> int:
        """Rewrite the table, dropping superseded rows and, if `as_of` is given, keys expired by that time.

        Returns the number of keys written. Concurrent upserts are preserved. Replaced parts written by this
        process are deleted, so DataFrames read before compaction must be read again.
        """
        snapshot = self._deployed()
        df = self._merged(snapshot, self.view.version_columns())
        if as_of:
            df = df.filter(
                ~is_expired(col(EVENT_TIME), time_literal(as_of), self.view.ttl)
            )
        part = self.table.stage(df)
        self.table.commit(part, instead_of=snapshot)
        return part.rows

    def _deployed(self) -> TableSnapshot:
        """Return the current snapshot, raising if its schema differs from the view's. Only `deploy` may migrate it."""
        snapshot = self.table.existing()
        if snapshot.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"view {self.view.name} is deployed with other columns; apply its definition first"
            )
        return snapshot

    def _conformed(self, df: DataFrame) -> DataFrame:
        def cast_if_needed(field: StructField):
            type_matches = df.schema[field.name].dataType == field.dataType
            return field.name if type_matches else col(field.name).cast(field.dataType)

        return df.select(*map(cast_if_needed, self.schema))

    def _reduced(
        self, df: DataFrame, version_columns: Sequence[str] | None = None
    ) -> DataFrame:
        aggs = {
            ROWS_INGESTED_COLUMN: F.sum(ROWS_INGESTED_COLUMN),
            LAST_RECEIVED_COLUMN: F.max(LAST_RECEIVED_COLUMN),
        }
        return latest_per_group(
            df,
            self.view.join_keys,
            version_columns or self.view.version_columns(),
            aggs,
        )

    def _merged(
        self, snapshot: TableSnapshot, version_columns: Sequence[str]
    ) -> DataFrame:
        """Read the latest row per key. Keys are unique within a part, so a single-part table needs no shuffle."""
        df = self.table.read(snapshot)
        return self._reduced(df, version_columns) if len(snapshot.parts) > 1 else df
