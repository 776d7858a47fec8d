"""The feature store: the entry point for applying definitions, materialization, feature retrieval and teardown."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from everthen.definitions import (
    Definition,
    FeatureView,
    OnDemandView,
    Repository,
    validate_name,
)
from everthen.monitoring.validation import check_schema
from everthen.plans import materialization
from everthen.plans.references import resolve_references
from everthen.plans.retrieval import RetrievalJob, retrieve
from everthen.plans.serving import OnlineResult, assemble_features, read_online
from everthen.session import run_in_parallel
from everthen.sources.entities import to_entity_df, records_to_df
from everthen.sources.files import Folder
from everthen.sources.offline import scan_source, normalize_source_rows
from everthen.sources.online import OnlineTable, ProgressCallback, count_keys
from everthen.sources.table import ParquetTable, Transform
from everthen.streaming.ingestion import ingest_messages
from everthen.tracing import Tracer

# Custom validation at apply time. Called with a view and its source rows; raises to abort the apply.
Validator = Callable[[FeatureView, DataFrame], Any]
# A custom deployment step. Called with a view's name and the outcome for its online table, as returned by `apply`.
DeployHook = Callable[[str, str], Any]

_log = logging.getLogger(__name__)
_POSITION_COLUMN = "_request_position"


class ViewRefused(ValueError):
    """A validator rejected the view `view_name`. The validator's exception is chained as the cause."""

    def __init__(self, view_name: str, cause: Exception) -> None:
        super().__init__(f"view {view_name} was refused: {cause}")
        self.view_name = view_name


def project_path(root: str, project: str | None) -> str:
    if project is None:
        return root
    validate_name("project", project)
    return f"{str(root).rstrip('/')}/projects/{project}"


class FeatureStore:
    """Manages the online tables under a root directory and the definitions that describe them.

    Tables, high-water marks and stream checkpoints are persisted. Definitions are code, supplied by each process.

    Args:
        definitions: already deployed definitions, for a process that uses the store without calling `apply`.
        project: namespace that isolates these tables from other projects under the same root.
        validators: run on every view before `apply` makes any changes.
        deploy_hooks: run for each online table handled by `apply` or `teardown`, after the store has
            registered the new definitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        definitions: Iterable[Definition] = (),
        *,
        project: str | None = None,
        validators: Iterable[Validator] = (),
        deploy_hooks: Iterable[DeployHook] = (),
        tracer: Tracer | None = None,
    ) -> None:
        self.spark = spark
        self.repository = Repository(definitions)
        self._root = Folder(spark, project_path(root, project))
        self._validators = list(validators)
        self._deploy_hooks = list(deploy_hooks)
        self._tracer = tracer or Tracer()
        self._tables: dict[str, ParquetTable] = {}
        self._ingestions: dict[str, StreamingQuery] = {}

    def apply(
        self,
        definitions: Iterable[Definition],
        *,
        delete: Iterable[FeatureView | str] = (),
        partial: bool = True,
    ) -> dict[str, str]:
        """Validate and deploy definitions. If any fails validation, nothing is changed.

        Creates or migrates each online view's table and starts its streaming ingestion. Drops the
        tables and high-water marks of deleted views.

        Args:
            partial: if True, views that are not listed are left unchanged. Otherwise they are deleted.

        Returns:
            The outcome for each affected online table: 'created', 'kept', 'changed' or 'dropped'.
        """
        definitions, deleted = list(definitions), set(map(_get_view_name, delete))
        with self._tracer.span("apply", failures_only=True):
            repository = (
                self.repository.updated(definitions, deleted)
                if partial
                else Repository(definitions)
            )
            if conflicts := deleted & {*repository.views, *repository.on_demand_views}:
                raise ValueError(
                    f"the views {sorted(conflicts)} are both to be kept and to be deleted"
                )
            for view in repository.on_demand_views.values():
                resolve_references(
                    repository,
                    [f"{view.name}:{name}" for name in view.feature_names],
                    full_feature_names=True,
                )
        views = {
            item.name: repository.views[item.name]
            for item in definitions
            if isinstance(item, FeatureView)
        }
        for view in views.values():
            self._validate(view)

        online_views = {name: view for name, view in views.items() if view.online}
        drop_candidates = (
            deleted | set(views) | set([] if partial else self._root.children("online"))
        )
        outcomes = {}
        for name in sorted(drop_candidates - set(online_views)):
            if self._table(name).exists():
                if orphaned_dirs := self._drop(name):
                    _log.warning(
                        "Earlier runs left these folders of view %s, now unused: %s",
                        name,
                        orphaned_dirs,
                    )
                outcomes[name] = "dropped"
        for name, view in online_views.items():
            outcomes[name] = self._deploy(view)
        self.repository = repository
        for name in online_views:
            with self._tracer.span("apply", name, failures_only=True):
                self._announce(name, outcomes[name])
        return outcomes

    def teardown(self) -> list[str]:
        """Stop all ingestion and drop every online table and its high-water marks. Sources are not modified.

        Deletes the data written by this process. Returns the orphaned directories written by earlier runs,
        which are left for the storage owner to delete.
        """
        orphaned_dirs = [
            path for name in self._root.children("online") for path in self._drop(name)
        ]
        self.repository = Repository()
        return orphaned_dirs

    def materialize(
        self,
        start: datetime | None,
        end: datetime,
        views: Iterable[FeatureView | str] | None = None,
        *,
        hook: Transform | None = None,
        progress: ProgressCallback | None = None,
    ) -> dict[str, int]:
        """Materialize event times in (`start`, `end`] for the given or all online views. Returns rows read per view."""
        load = functools.partial(
            materialization.materialize,
            start=start,
            end=end,
            hook=hook,
            progress=progress,
        )
        return self._for_each("materialize", views, load)

    def materialize_incremental(
        self,
        end: datetime,
        views: Iterable[FeatureView | str] | None = None,
        *,
        hook: Transform | None = None,
        progress: ProgressCallback | None = None,
        log_run: bool = False,
    ) -> dict[str, int]:
        """Materialize each view from its high-water mark to `end`, so a restart reprocesses only unfinished views."""
        load = functools.partial(
            materialization.materialize_incremental,
            end=end,
            hook=hook,
            progress=progress,
            log_run=log_run,
        )
        return self._for_each("materialize", views, load)

    def catch_up(
        self, created_after: datetime, views: Iterable[FeatureView | str] | None = None
    ) -> dict[str, int]:
        """Backfill late rows created after `created_after` whose event times incremental runs have already covered."""
        return self._for_each(
            "catch_up",
            views,
            lambda table: materialization.catch_up(table, created_after),
        )

    def compact(
        self,
        as_of: datetime | None = None,
        views: Iterable[FeatureView | str] | None = None,
    ) -> dict[str, int]:
        """Drop superseded rows and any keys expired by `as_of`, if given. Returns the remaining key count per view."""
        return self._for_each("compact", views, lambda table: table.compact(as_of))

    def online_write_batch(
        self,
        view: FeatureView | str,
        rows: Any,
        progress: ProgressCallback | None = None,
        batch_id: int | str | None = None,
    ) -> int:
        """Upsert a DataFrame or list of dicts containing keys, features, event time and an optional created time.

        A batch whose `batch_id` was already committed is treated as a retry and skipped.
        """
        with self._tracer.span("write_online", _get_view_name(view)):
            table = self.online_table(view)
            if _is_records(rows) and not rows:
                return 0
            df = (
                records_to_df(self.spark, rows)
                if _is_records(rows)
                else to_entity_df(self.spark, rows)
            )
            return table.upsert(
                df,
                marks=None if batch_id is None else {f"batch {batch_id}": 0},
                progress=progress,
            )

    def online_read(
        self,
        view: FeatureView | str,
        entity_keys: Any,
        requested_features: Sequence[str] | None = None,
    ) -> OnlineResult:
        """Look up keys in one view, returning a `found` flag, the event time and the features for each.

        `entity_keys` is a DataFrame or a list of dicts. For a list, results preserve the input order.
        """
        with self._tracer.span("read_online", _get_view_name(view), failures_only=True):
            table = self.online_table(view)
            requests_df = self._requests(entity_keys, table.view.join_keys)
            online_df = self._stored_for(entity_keys, table.view, requested_features)
            df = read_online(requests_df, online_df, table.view, requested_features)
            return OnlineResult(
                _restore_request_order(df), [table.view.name], self._tracer
            )

    def get_online_features(
        self,
        features: Sequence[str],
        entity_rows: Any,
        full_feature_names: bool = False,
    ) -> OnlineResult:
        """Return the latest values of `view:feature` references. See `online_read` for the accepted entity formats."""
        with self._tracer.span("read_online", failures_only=True):
            selection = resolve_references(
                self.repository, features, full_feature_names
            )
            requests_df = self._requests(entity_rows, selection.entity_columns)
            df = assemble_features(
                requests_df, selection, functools.partial(self._stored_for, entity_rows)
            )
            return OnlineResult(
                _restore_request_order(df),
                [view.name for view, _ in selection.stored],
                self._tracer,
            )

    def get_historical_features(
        self,
        entity_df: Any,
        features: Sequence[str],
        full_feature_names: bool = True,
        **options: Any,
    ) -> RetrievalJob:
        """Retrieve point-in-time values of `view:feature` references per entity row. See `retrieve` for options."""
        options.update(full_feature_names=full_feature_names, tracer=self._tracer)
        with self._tracer.span("retrieve", failures_only=True):
            return retrieve(self.spark, self.repository, features, entity_df, **options)

    def online_table(self, view: FeatureView | str) -> OnlineTable:
        registered_view = self.repository.view(_get_view_name(view))
        if not registered_view.online:
            raise ValueError(f"view {registered_view.name} is not online")
        return OnlineTable(self._table(registered_view.name), registered_view)

    def stored_keys(self, view: FeatureView | str) -> int | None:
        """Return the number of keys in a view's online table, or None if the table does not exist."""
        return count_keys(self._table(_get_view_name(view)))

    def ingestion(self, view: FeatureView | str) -> StreamingQuery:
        """Return the streaming query started when the view was applied."""
        if _get_view_name(view) not in self._ingestions:
            raise ValueError(
                f"no ingestion was launched for view {_get_view_name(view)}"
            )
        return self._ingestions[_get_view_name(view)]

    def await_ingestion(self) -> None:
        """Block until all ingestion queries terminate. Raises the error of the first query to fail."""
        active_queries = list(self._ingestions.values())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def quarantine(self, view: FeatureView | str) -> ParquetTable:
        """Return the table where the view's ingestion quarantines invalid messages."""
        return ParquetTable(
            self.spark, f"{self._stream_folder(_get_view_name(view))}/quarantine"
        )

    def _table(self, name: str) -> ParquetTable:
        if name not in self._tables:
            self._tables[name] = ParquetTable(
                self.spark, self._root.path_of(f"online/{name}")
            )
        return self._tables[name]

    def _stream_folder(self, name: str) -> str:
        """Return the stream state directory. A recreated table gets a new checkpoint, so all messages are replayed."""
        return self._root.path_of(
            f"streams/{name}/{self._table(name).existing().created_in}"
        )

    def _validate(self, view: FeatureView) -> None:
        with self._tracer.span("validate", view.name):
            raw_df = scan_source(self.spark, view)
            check_schema(view, raw_df.schema)
            if view.online:
                OnlineTable(self._table(view.name), view).pending_change()
            for validator in self._validators:
                try:
                    validator(view, normalize_source_rows(raw_df, view))
                except Exception as error:
                    raise ViewRefused(view.name, error) from error

    def _deploy(self, view: FeatureView) -> str:
        with self._tracer.span("apply", view.name):
            if self.repository.views.get(view.name) != view:
                self._stop_ingestion(view.name)
            table = OnlineTable(self._table(view.name), view)
            outcome = table.deploy()
            is_running = (
                view.name in self._ingestions and self._ingestions[view.name].isActive
            )
            if view.stream_source and not is_running:
                checkpoint = f"{self._stream_folder(view.name)}/checkpoint"
                self._ingestions[view.name] = ingest_messages(
                    view.stream_source,
                    [table],
                    self.quarantine(view),
                    checkpoint,
                    skip_other_views=True,
                )
            return outcome

    def _drop(self, name: str) -> list[str]:
        with self._tracer.span("drop", name):
            self._stop_ingestion(name)
            existed = self._table(name).exists()
            orphaned_dirs = self._table(name).drop()
            if existed:
                self._announce(name, "dropped")
            return orphaned_dirs

    def _announce(self, name: str, outcome: str) -> None:
        for hook in self._deploy_hooks:
            hook(name, outcome)

    def _stop_ingestion(self, name: str) -> None:
        if name in self._ingestions:
            self._ingestions.pop(name).stop()

    def _for_each(
        self,
        operation: str,
        views: Iterable[FeatureView | str] | None,
        func: Callable[[OnlineTable], int],
    ) -> dict[str, int]:
        """Run `func` on the views' online tables in parallel. A failure on one table does not stop the others."""
        with self._tracer.span(operation, failures_only=True):
            names = dict.fromkeys(
                map(
                    _get_view_name,
                    self.repository.online_views if views is None else views,
                )
            )
            tables = [self.online_table(name) for name in names]

        def run_with_tracing(table: OnlineTable) -> int:
            with self._tracer.span(operation, table.view.name):
                return func(table)

        return dict(zip(names, run_in_parallel(self.spark, run_with_tracing, tables)))

    def _stored_for(
        self, entity_rows: Any, view: FeatureView, features: Sequence[str] | None
    ) -> DataFrame:
        """Read a view's online rows. For list input, filter on the range of integer keys to enable file skipping."""
        online_df = self.online_table(view).read(features)
        for key, dtype in view.key_types.items() if _is_records(entity_rows) else ():
            values = [row[key] for row in entity_rows if row.get(key) is not None]
            if (
                isinstance(dtype, IntegralType)
                and values
                and all(type(value) is int for value in values)
            ):
                online_df = online_df.filter(col(key).between(min(values), max(values)))
        return online_df

    def _requests(self, rows: Any, columns: Sequence[str]) -> DataFrame:
        if not _is_records(rows):
            return to_entity_df(self.spark, rows)
        if not rows:
            return records_to_df(self.spark, [dict.fromkeys(columns)]).limit(0)
        return records_to_df(
            self.spark,
            [{**row, _POSITION_COLUMN: position} for position, row in enumerate(rows)],
        )


def _get_view_name(view: FeatureView | OnDemandView | str) -> str:
    return view if isinstance(view, str) else view.name


def _is_records(rows: Any) -> bool:
    return isinstance(rows, (list, tuple)) and all(
        isinstance(row, Mapping) for row in rows
    )


def _restore_request_order(df: DataFrame) -> DataFrame:
    return (
        df.orderBy(_POSITION_COLUMN).drop(_POSITION_COLUMN)
        if _POSITION_COLUMN in df.columns
        else df
    )
