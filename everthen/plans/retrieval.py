"""Historical retrieval: point-in-time joins of feature values onto entity rows.

For each view, an entity row at time t matches the latest source row with the same join keys and an
event time in [t - TTL, t]. All of the view's features come from that single row, including nulls.
Unmatched entity rows get null features. Entity rows are never dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, greatest, isnotnull, struct

from everthen.definitions import (
    CREATED,
    EVENT_TIME,
    Definition,
    FeatureView,
    OnDemandView,
    check_unique_columns,
)
from everthen.functions.columns import quoted, require_columns
from everthen.functions.times import TimeRange, to_utc_ntz
from everthen.operators.asof import NO_LAG, Timeline, asof_join
from everthen.plans.references import (
    FeatureSelection,
    match_column_name,
    resolve_references,
)
from everthen.plans.results import FeatureResult
from everthen.sources.entities import (
    to_entity_df,
    resolve_event_time_column,
    records_to_df,
)
from everthen.sources.exports import export
from everthen.sources.offline import read_view, normalize_source_rows
from everthen.tracing import Tracer

_METRICS_SCHEMA = "feature_name string, entity_rows bigint, matched_rows bigint, null_values bigint, null_rate double"


class TimestampedEntities:
    """Entity rows and their event time range, which is computed in one pass and bounds every source scan."""

    def __init__(
        self,
        entity_df: DataFrame,
        event_time_col: str | None = None,
        wide: bool = False,
    ) -> None:
        event_time_col = resolve_event_time_column(entity_df, event_time_col)
        self.rows = entity_df
        self.wide = wide
        self.at = to_utc_ntz(entity_df, event_time_col)
        self.span = TimeRange.spanned_by(entity_df, event_time_col)

    def needed_rows(self, view: FeatureView, lookback: timedelta | None) -> DataFrame:
        """Read a view's rows for the entity time range, extended back by `lookback` (unbounded if None)."""
        return read_view(
            self.rows.sparkSession, view, self.span.reaching_back(lookback)
        )

    def timeline(
        self,
        feature_df: DataFrame,
        view: FeatureView,
        features: Sequence[str],
        output_lags: Mapping[str, timedelta],
        known_only: bool = False,
    ) -> Timeline:
        """Build a timeline in which each of a view's rows is visible from its event time until it expires.

        With `known_only`, a row is also hidden until its creation time, and older rows match in the meantime.
        """
        require_columns(self.rows, view.join_keys, "entity rows")
        visible_from = greatest(EVENT_TIME, CREATED) if known_only else col(EVENT_TIME)
        version = struct(*view.version_columns(features))
        timestamped_df = feature_df.where(isnotnull(EVENT_TIME))
        return Timeline(
            timestamped_df,
            view.join_keys,
            visible_from,
            version,
            output_lags,
            view.ttl,
            hot_keys=view.hot_keys,
        )

    def attach(self, *timelines: Timeline) -> DataFrame:
        """Join the timelines' output columns onto the entity rows. See `asof_join`."""
        return asof_join(self.rows, self.at, timelines, self.span, self.wide)

    def matches(
        self,
        histories: Sequence[tuple[FeatureView, Sequence[str], DataFrame]],
        *,
        known_only: bool = False,
        include_version_columns: bool = False,
    ) -> DataFrame:
        """Return the entity rows with a match column for each (view, requested features, feature rows) tuple.

        A match holds its event time and the requested features, or all ranking columns with `include_version_columns`.
        """
        timelines = []
        for view, features, feature_df in histories:
            timeline = self.timeline(
                feature_df,
                view,
                features,
                {match_column_name(view.name): NO_LAG},
                known_only,
            )
            timelines.append(
                timeline
                if include_version_columns
                else replace(timeline, kept=[EVENT_TIME, *features])
            )
        return self.attach(*timelines)


class RetrievalJob(FeatureResult):
    """A validated request for historical features. No data is read until a result is requested.

    The result has the event time first, then the other entity columns in their original order, then the features.
    """

    def __init__(
        self,
        entities: DataFrame,
        event_time_col: str,
        selection: FeatureSelection,
        known_only: bool,
        wide: bool,
        tracer: Tracer,
    ) -> None:
        super().__init__(
            "retrieve", [view.name for view, _ in selection.stored], tracer
        )
        self.event_timestamp_column = event_time_col
        self._entities = entities
        self._selection = selection
        self._known_only = known_only
        self._wide = wide

    @property
    def on_demand_views(self) -> Sequence[OnDemandView]:
        return self._selection.on_demand

    @cached_property
    def matches(self) -> DataFrame:
        """The entity rows with each view's match column, which includes the matched row's event time."""
        timestamped = TimestampedEntities(
            self._entities, self.event_timestamp_column, self._wide
        )
        histories = [
            (view, features, timestamped.needed_rows(view, view.ttl))
            for view, features in self._selection.stored
        ]
        return timestamped.matches(histories, known_only=self._known_only)

    def export_with_metrics(self, path: str) -> DataFrame:
        """Export the result and return per-feature match and null metrics, collected in the same pass."""
        columns = self._selection.columns
        view_names = [view.name for view, _ in self._selection.stored]
        count_exprs = [count("*").alias("rows")]
        count_exprs += [
            count(match_column_name(view)).alias(f"matched {view}")
            for view in view_names
        ]
        count_exprs += [
            count(expr).alias(f"filled {name}")
            for name, expr in self._selection.values().items()
        ]
        observation = Observation()
        with self._span():
            export(self._shape(self.matches.observe(observation, *count_exprs)), path)

        counts = observation.get
        metrics = []
        for name, (view, _) in columns.items():
            null_count = counts["rows"] - counts[f"filled {name}"]
            metrics.append(
                {
                    "feature_name": name,
                    "entity_rows": counts["rows"],
                    "matched_rows": counts.get(f"matched {view}"),
                    "null_values": null_count,
                    "null_rate": (
                        null_count / counts["rows"] if counts["rows"] else None
                    ),
                }
            )
        return records_to_df(self._entities.sparkSession, metrics, _METRICS_SCHEMA)

    def _build(self) -> DataFrame:
        return self._shape(self.matches)

    def _shape(self, joined_df: DataFrame) -> DataFrame:
        other_cols = [
            name
            for name in self._entities.columns
            if name != self.event_timestamp_column
        ]
        return self._selection.project(
            joined_df, [self.event_timestamp_column, *other_cols]
        )


def retrieve(
    spark: SparkSession,
    definitions: Iterable[Definition],
    references: Sequence[str],
    entity_rows: Any,
    *,
    full_feature_names: bool = True,
    event_timestamp_column: str | None = None,
    known_only: bool = False,
    wide_rows: bool = False,
    tracer: Tracer | None = None,
) -> RetrievalJob:
    """Validate a request for historical features and return the job that will compute it.

    Args:
        references: `view:feature` strings, for both stored and on-demand views.
        entity_rows: a Spark, pandas or pandas-on-Spark DataFrame with the views' join keys and a timestamp.
            It is evaluated more than once, so it must be deterministic.
        full_feature_names: name the columns `view__feature` rather than `feature`.
        known_only: use only source rows created at or before each entity row's timestamp.
        wide_rows: set when entity rows contain long strings or vectors. They are then shuffled at most once, instead
            of once per distinct set of join keys across the views. This does not affect the result.
    """
    entities = to_entity_df(spark, entity_rows)
    event_time_col = resolve_event_time_column(entities, event_timestamp_column)
    selection = resolve_references(definitions, references, full_feature_names)
    selection.check(entities)
    return RetrievalJob(
        entities, event_time_col, selection, known_only, wide_rows, tracer or Tracer()
    )


def as_of_join(
    entities: DataFrame,
    feature_tables: Sequence[tuple[FeatureView, DataFrame]],
    event_timestamp_column: str | None = None,
) -> DataFrame:
    """Run a point-in-time join against caller-provided DataFrames, each in its view's source schema.

    Returns the entity columns in their original order, then every feature as `view__feature`.
    """
    references = [
        f"{view.name}:{feature}"
        for view, _ in feature_tables
        for feature in view.feature_names
    ]
    selection = resolve_references(
        [view for view, _ in feature_tables], references, full_feature_names=True
    )
    selection.check(entities)
    timestamped = TimestampedEntities(entities, event_timestamp_column)
    histories = [
        (
            view,
            view.feature_names,
            normalize_source_rows(df, view, timestamped.span.reaching_back(view.ttl)),
        )
        for view, df in feature_tables
    ]
    return selection.project(timestamped.matches(histories), entities.columns)


def retrieve_lagged(
    entities: DataFrame,
    view: FeatureView,
    features: Sequence[str],
    lags: Mapping[str, timedelta],
) -> DataFrame:
    """Add `<feature>_<label>` for each labelled lag, holding the value as of the entity timestamp minus that lag.

    The TTL applies relative to each lagged timestamp. All lags share one scan, one shuffle and one sort.
    """
    if not lags or min(lags.values()) < timedelta(0):
        raise ValueError(
            "expected at least one lag and none that looks into the future"
        )
    check_unique_columns(
        [
            *entities.columns,
            *(f"{name}_{label}" for label in lags for name in features),
        ],
        "the result",
    )

    timestamped = TimestampedEntities(entities)
    feature_df = timestamped.needed_rows(
        view, view.ttl and view.ttl + max(lags.values())
    )
    output_lags = {f"_lag_{i}": lag for i, lag in enumerate(lags.values())}
    joined_df = timestamped.attach(
        timestamped.timeline(feature_df, view, features, output_lags)
    )
    lagged_cols = [
        col(column)[name].alias(f"{name}_{label}")
        for column, label in zip(output_lags, lags)
        for name in features
    ]
    return joined_df.select(*map(quoted, entities.columns), *lagged_cols)
