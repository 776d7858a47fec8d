"""Training sets that are backfilled in batches or refreshed incrementally as late data arrives.

Both are stored as plain Parquet partitioned by calendar month, `month_label=yyyy-MM`, with `month_label=none` for
entity rows with a null timestamp. Metadata stored alongside the partitions is hidden from Parquet readers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl2,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from everthen.definitions import CREATED, EVENT_TIME, Definition, FeatureView
from everthen.functions.columns import (
    all_not_null,
    any_of,
    first_matching_label,
    quoted,
    union_by_name,
)
from everthen.functions.times import (
    MICROSECOND,
    TimeRange,
    datetime_to_micros,
    time_literal,
    to_utc_ntz,
)
from everthen.functions.versions import version_sort_key, version_type
from everthen.operators.lookup import coerce_join_keys, lookup
from everthen.plans.references import match_column_name, resolve_references
from everthen.plans.retrieval import TimestampedEntities, retrieve
from everthen.session import scratch
from everthen.sources.entities import resolve_event_time_column
from everthen.sources.exports import export_partitions
from everthen.sources.files import Folder
from everthen.sources.offline import read_view, usable
from everthen.sources.table import ParquetTable

MONTH_COLUMN = "month_label"
_NULL_MONTH_LABEL = "none"
_CHANGE = "change_kind"
_CHANGED_IN = "changed_in_refresh"
_REFRESHES, _REACH = "refreshes", "arrived_by"
_VIEW = "_view"
_KEY = "_view_key"
_HELD = "_held"
_SUSPECT = "_suspect"

_CheckpointFn = Callable[[DataFrame], DataFrame]


class MonthlyBackfill:
    """A resumable backfill that writes a retrieval as monthly partitions.

    Each partition is written atomically and counts as complete once it is recorded in the manifest. The next
    run overwrites any partitions that an interrupted pass wrote but did not record.

    Args:
        statistics: additional manifest columns, as aggregates over each month's written rows.
    """

    def __init__(
        self,
        definitions: Iterable[Definition],
        references: Sequence[str],
        entities: DataFrame,
        path: str,
        statistics: Mapping[str, Column] | None = None,
    ) -> None:
        self._spark = entities.sparkSession
        self._definitions = list(definitions)
        self._references = references
        self._selection = resolve_references(
            self._definitions, references, full_feature_names=True
        )
        self._selection.check(entities)
        self._entities = entities
        self._event_time = resolve_event_time_column(entities)
        self._statistics = statistics or {}
        self._folder = Folder(self._spark, path)
        self._manifest = ParquetTable(self._spark, self._folder.path_of("_manifest"))

    def pending_months(self) -> list[str]:
        """Return the incomplete months as 'yyyy-MM', oldest first, then 'none' for rows with a null timestamp."""
        months_df = self._entities.select(
            _month_label(self._entities, self._event_time)
        ).distinct()
        if self._manifest.exists():
            months_df = months_df.join(self._manifest.read(), MONTH_COLUMN, "left_anti")
        return sorted(month for (month,) in months_df.collect())

    def run(self, months_per_pass: int = 1) -> DataFrame:
        """Write all pending months and return the manifest.

        Every pass scans the sources over their full TTL lookback. More months per pass amortize that cost;
        fewer lose less work if the run is interrupted.
        """
        pending = self.pending_months()
        for offset in range(0, len(pending), months_per_pass):
            self.write_months(pending[offset : offset + months_per_pass])
        if not self._manifest.exists():
            self.write_months([])
        return self.manifest()

    def write_months(self, months: Sequence[str]) -> None:
        """Run one pass: retrieve the given pending months, write their partitions, then update the manifest."""
        _list_month_partitions(self._folder)
        entities = self._entities.filter(
            _in_months(self._entities, self._event_time, months)
        )
        matches_df = retrieve(
            self._spark, self._definitions, self._references, entities
        ).matches
        match_cols = [
            match_column_name(view.name) for view, _ in self._selection.stored
        ]
        oldest_ts = array_min(
            array(*(f"{match_col}.{EVENT_TIME}" for match_col in match_cols))
        )
        extra_cols = {
            "_matched": all_not_null(match_cols),
            "_oldest": oldest_ts,
            MONTH_COLUMN: _month_label(entities, self._event_time),
        }
        columns = dict.fromkeys([self._event_time, *entities.columns, *extra_cols])

        with scratch(self._spark, "backfill") as checkpoint:
            training_df = checkpoint(
                self._selection.project(
                    matches_df.withColumns(extra_cols), list(columns)
                )
            )
            export_partitions(
                training_df.drop("_matched", "_oldest"), self._folder, MONTH_COLUMN
            )
            manifest_df = training_df.groupBy(MONTH_COLUMN).agg(
                count("*").alias("row_count"),
                count_if("_matched").alias("matched_rows"),
                F.min("_oldest").alias("oldest_feature_ts"),
                *(
                    statistic.alias(column)
                    for column, statistic in self._statistics.items()
                ),
            )
            self._manifest.append(
                manifest_df.withColumn(
                    "folder", concat(lit(f"{MONTH_COLUMN}="), MONTH_COLUMN)
                )
            )

    def manifest(self) -> DataFrame:
        """Return each completed month's row count, rows matched in every view, oldest feature timestamp and folder."""
        return self._manifest.read()

    def read(self) -> DataFrame:
        """Read the training rows of all completed months."""
        paths = [
            self._folder.path_of(folder)
            for (folder,) in self.manifest().select("folder").collect()
        ]
        if not paths:
            return retrieve(
                self._spark,
                self._definitions,
                self._references,
                self._entities.limit(0),
            ).to_df()
        return self._spark.read.parquet(*paths)


class TrainingSet:
    """A stored retrieval that is refreshed incrementally as entity rows, late data and corrections arrive.

    Changes are detected by checksum, so detection does not depend on row timestamps. Sources are checksummed
    by join key and entity rows by month. A refresh retrieves features only for new entity rows and for stored
    rows whose key's checksum has changed, and rewrites only the partitions with inserted or updated rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        definitions: Iterable[Definition],
        references: Sequence[str],
        path: str,
    ) -> None:
        self._spark = spark
        self._selection = resolve_references(
            definitions, references, full_feature_names=True
        )
        self._folder = Folder(spark, path)
        self._checksums = ParquetTable(spark, self._folder.path_of("_checksums"))
        self._layout = ParquetTable(spark, self._folder.path_of("_layout"))

    def refresh(
        self,
        entities: DataFrame,
        arrival_column: str,
        arrived_by: datetime | None = None,
    ) -> None:
        """Merge data that arrived since the last refresh. The first call is a full build; retries are idempotent.

        Args:
            entities: all entity rows to date.
            arrived_by: exclude entity rows whose `arrival_column`, and source rows whose created timestamp,
                is after this cutoff. A training set already refreshed past the cutoff is left unchanged.
        """
        self._selection.check(entities)
        prev_state = self._checksums.contents()
        event_time_col = resolve_event_time_column(entities)
        cutoff_us = datetime_to_micros(arrived_by or datetime.max)
        if prev_state.has_reached({_REACH: cutoff_us + 1}):
            return
        entities = entities.filter(
            _has_arrived(to_utc_ntz(entities, arrival_column), arrived_by)
        )
        columns = dict.fromkeys([event_time_col, *entities.columns])
        entities = entities.select(
            *map(quoted, columns), _month_label(entities, event_time_col)
        )
        refresh_id = prev_state.marks.get(_REFRESHES, 0) + 1
        stored_months = _list_month_partitions(self._folder)

        with scratch(self._spark, "refresh") as checkpoint:
            checksums = checkpoint(self._summed_up(entities, arrived_by))
            prev_checksums = (
                self._checksums.read(prev_state)
                if prev_state.schema
                else checksums.limit(0)
            )
            changed_df = checkpoint(
                checksums.union(prev_checksums)
                .groupBy(*checksums.columns)
                .count()
                .filter("count = 1")
            )
            months = _collect_distinct_months(changed_df) | (
                _collect_distinct_months(checksums) - stored_months
            )
            if prev_state.schema and not months and changed_df.isEmpty():
                return
            if stored_months:
                self._merge(
                    entities.filter(col(MONTH_COLUMN).isin(months)),
                    changed_df,
                    arrived_by,
                    refresh_id,
                    checkpoint,
                )
            else:
                audit_cols = {_CHANGE: lit("inserted"), _CHANGED_IN: lit(refresh_id)}
                training_df = self._retrieved(entities, arrived_by).withColumns(
                    audit_cols
                )
                self._layout.create(training_df.schema)
                export_partitions(training_df, self._folder, MONTH_COLUMN)
            # Commit the checksums last, so that a retry detects the same changes and writes the remaining months.
            marks = {_REFRESHES: refresh_id} | (
                {}
                if prev_state.has_reached({_REACH: cutoff_us})
                else {_REACH: cutoff_us}
            )
            self._checksums.commit(
                self._checksums.stage(checksums),
                instead_of=prev_state.schema and prev_state,
                marks=marks,
            )

    def read(self) -> DataFrame:
        """Read the training rows; `change_kind` marks each as inserted, updated or unchanged by the last refresh."""
        in_last_refresh = (
            col(_CHANGED_IN) >= self._checksums.existing().marks[_REFRESHES]
        )
        training_df = self._stored().withColumn(
            _CHANGE, when(in_last_refresh, col(_CHANGE)).otherwise("same")
        )
        return training_df.drop(MONTH_COLUMN, _CHANGED_IN)

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self._layout.existing().schema).parquet(
            self._folder.path
        )

    def _summed_up(self, entities: DataFrame, arrived_by: datetime | None) -> DataFrame:
        checksums = [entities.groupBy(MONTH_COLUMN).agg(_checksum(entities))]
        for view, features in self._selection.stored:
            source_df = usable(read_view(self._spark, view), view).filter(
                _has_arrived(col(CREATED), arrived_by)
            )
            source_df = source_df.select(
                *view.join_keys, *view.version_columns(features)
            )
            by_key = source_df.groupBy(
                lit(view.name).alias(_VIEW), self._key_hash(view, entities).alias(_KEY)
            )
            checksums.append(by_key.agg(_checksum(source_df)))
        return union_by_name(checksums)

    def _key_hash(self, view: FeatureView, entities: DataFrame) -> Column:
        return xxhash64(
            *coerce_join_keys(
                [entities, read_view(self._spark, view)], view.join_keys
            ).values()
        )

    def _retrieved(self, entities: DataFrame, arrived_by: datetime | None) -> DataFrame:
        timestamped = TimestampedEntities(entities, entities.columns[0])
        has_arrived = _has_arrived(col(CREATED), arrived_by)
        histories = [
            (
                view,
                features,
                timestamped.needed_rows(view, view.ttl).filter(has_arrived),
            )
            for view, features in self._selection.stored
        ]
        return self._selection.project(timestamped.matches(histories), entities.columns)

    def _merge(
        self,
        entities: DataFrame,
        changed_df: DataFrame,
        arrived_by: datetime | None,
        refresh_id: int,
        checkpoint: _CheckpointFn,
    ) -> None:
        """Insert new entity rows and recompute features for stored rows whose key's checksum has changed."""
        stored_df = self._stored()
        features = list(self._selection.columns)
        new_df = _except_all(
            entities,
            stored_df.filter(
                col(MONTH_COLUMN).isin(_collect_distinct_months(changed_df))
            ),
        )
        flagged_df = stored_df.withColumn(_SUSPECT, lit(False))
        for view, _ in self._selection.stored:
            changed_keys = checkpoint(
                changed_df.filter(col(_VIEW) == view.name)
                .select(_KEY, _VIEW)
                .distinct()
            )
            flagged_df = lookup(
                flagged_df.withColumn(_KEY, self._key_hash(view, entities)),
                changed_keys,
                [_KEY],
            )
            flagged_df = flagged_df.withColumn(
                _SUSPECT, col(_SUSPECT) | isnotnull(_VIEW)
            ).drop(_KEY, _VIEW)

        feature_values = version_sort_key(
            struct(*features), version_type(stored_df, features)
        )
        affected_df = (
            flagged_df.filter(_SUSPECT)
            .withColumn(_HELD, feature_values)
            .drop(*features)
        )
        recomputed_df = self._retrieved(
            checkpoint(union_by_name([new_df, affected_df])), arrived_by
        )
        change_kind = first_matching_label(
            {"inserted": isnull(_HELD), "updated": feature_values != col(_HELD)}, None
        )
        audit_cols = {
            _CHANGE: coalesce(change_kind, _CHANGE),
            _CHANGED_IN: nvl2(change_kind, lit(refresh_id), col(_CHANGED_IN)),
        }
        recomputed_df = checkpoint(recomputed_df.withColumns(audit_cols))
        merged_df = union_by_name(
            [flagged_df.filter(~col(_SUSPECT)), recomputed_df]
        ).drop(_SUSPECT, _HELD)
        changed_months = _collect_distinct_months(
            recomputed_df.filter(col(_CHANGED_IN) == refresh_id)
        )
        export_partitions(
            merged_df.filter(col(MONTH_COLUMN).isin(changed_months)),
            self._folder,
            MONTH_COLUMN,
        )


def _has_arrived(arrival_time: Column, cutoff: datetime | None) -> Column:
    return (
        arrival_time.isNull() | (arrival_time <= time_literal(cutoff))
        if cutoff
        else lit(True)
    )


def _comparable_row(df: DataFrame) -> Column:
    return version_sort_key(struct(*map(quoted, df.columns)), df.schema)


def _checksum(df: DataFrame) -> Column:
    """Build a checksum that detects added, duplicated, updated or deleted rows. Add a null mask, as hashes skip nulls."""
    null_mask = array(*(isnull(quoted(name)) for name in df.columns))
    return F.sum(xxhash64(_comparable_row(df), null_mask).cast("decimal(19)")).alias(
        "checksum"
    )


def _except_all(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the multiset difference, like `exceptAll` but with support for map columns."""
    row_struct = struct(*map(quoted, left_df.columns)).alias("row")
    signed_df = union_by_name(
        df.select(
            _comparable_row(left_df).alias("compared"),
            row_struct,
            lit(sign).alias("sign"),
        )
        for df, sign in ((left_df, 1), (right_df, -1))
    )
    counts_df = signed_df.groupBy("compared").agg(
        any_value("row").alias("row"), F.sum("sign").alias("copies")
    )
    return (
        counts_df.filter("copies > 0")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _list_month_partitions(folder: Folder) -> set[str]:
    """Return the months that have a partition. Raise if the folder holds anything else visible to Parquet readers."""
    names = [name for name in folder.children() if not name.startswith(("_", "."))]
    if unexpected := [
        name for name in names if not name.startswith(f"{MONTH_COLUMN}=")
    ]:
        raise FileExistsError(
            f"{folder.path} holds something other than a training set: {unexpected[0]}"
        )
    return {name.removeprefix(f"{MONTH_COLUMN}=") for name in names}


def _collect_distinct_months(df: DataFrame) -> set[str]:
    return {month for (month,) in df.select(MONTH_COLUMN).dropna().distinct().collect()}


def _month_label(entities: DataFrame, event_time_col: str) -> Column:
    event_date = to_date(to_utc_ntz(entities, event_time_col))
    return coalesce(date_format(event_date, "yyyy-MM"), lit(_NULL_MONTH_LABEL)).alias(
        MONTH_COLUMN
    )


def _in_months(
    entities: DataFrame, event_time_col: str, labels: Iterable[str]
) -> Column:
    """Build a month filter from ranges on the raw timestamp column, not the label, to allow predicate pushdown."""
    event_time = col(quoted(event_time_col))

    def in_month(label: str) -> Column:
        if label == _NULL_MONTH_LABEL:
            return event_time.isNull()
        try:
            start = datetime.strptime(label, "%Y-%m")
            next_month = datetime(
                start.year + start.month // 12, start.month % 12 + 1, 1
            )
        except ValueError:
            return _month_label(entities, event_time_col) == label
        return TimeRange(start, next_month - MICROSECOND).contains(
            event_time, entities.schema[event_time_col].dataType
        )

    return any_of(map(in_month, labels))
