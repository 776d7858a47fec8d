"""Feature store definitions: entities, sources, feature views and the repository that holds them.

Definitions are metadata only. Creating one reads no data and does not require a Spark session.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.types import DataType, NumericType, StructType

# Canonical names for the event and created timestamp columns, regardless of their names in the source.
EVENT_TIME = "event_timestamp"
CREATED = "created"


def validate_name(kind: str, name: str) -> None:
    """Require a plain identifier, since names are used as column and directory names."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{kind} name {name!r} must start with a letter and hold only letters, digits and '_'"
        )


@dataclass(frozen=True)
class Entity:
    """A domain object that features describe, identified by a join key column that defaults to the entity name."""

    name: str
    dtype: DataType
    join_key: str = ""
    description: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "join_key", self.join_key or self.name)
        validate_name("join key", self.join_key)


@dataclass(frozen=True)
class Feature:
    """A named value of any Spark type."""

    name: str
    dtype: DataType

    def __post_init__(self) -> None:
        validate_name("feature", self.name)


@dataclass(frozen=True)
class FileSource:
    """A Parquet batch source holding a view's historical data.

    Attributes:
        path: a Parquet file or directory, or a table written by this library.
        event_timestamp_column: the column holding each row's event time.
        created_timestamp_column: an optional column holding each row's write time, used as a tiebreaker.
        field_mapping: source column name -> the name used in definitions.
        date_partition_column: a partition column holding the event time's UTC date. Enables
            partition pruning for time range reads.
        ties_are_copies: whether rows with the same keys and timestamps are always identical, so no
            feature has to be read just to break a tie.
    """

    path: str
    event_timestamp_column: str = EVENT_TIME
    created_timestamp_column: str | None = None
    field_mapping: Mapping[str, str] = field(default_factory=dict)
    date_partition_column: str | None = None
    ties_are_copies: bool = False

    def __post_init__(self) -> None:
        if len(set(self.field_mapping.values())) < len(self.field_mapping):
            raise ValueError(
                f"the field mapping of {self.path} gives two columns the same name"
            )

    @property
    def time_columns(self) -> list[str]:
        return [
            name
            for name in (self.event_timestamp_column, self.created_timestamp_column)
            if name
        ]

    def stored_name(self, name: str) -> str:
        """Return the source column name for `name` by reversing the field mapping."""
        return next(
            (
                original
                for original, mapped in self.field_mapping.items()
                if mapped == name
            ),
            name,
        )


@dataclass(frozen=True)
class StreamSource:
    """A streaming source that reads new files from a Parquet directory.

    Attributes:
        interval: the trigger interval. If unset, the job processes the available files and stops.
        max_files_per_batch: splits a backlog into micro-batches, so a restart repeats less work.
    """

    path: str
    schema: StructType | str
    interval: timedelta | None = None
    max_files_per_batch: int | None = None


@dataclass(frozen=True)
class FeatureView:
    """A group of features that share entities, a source and a TTL.

    Attributes:
        entities: entities, or entity names to be resolved by a `Repository`.
        features: the view's features, in the order used to break ties on event and created time.
        ttl: the maximum age at which a row may be used, inclusive. None or zero means unlimited.
        online: whether the store maintains an online table with the latest row per key.
        stream_source: raw messages to ingest into the online table once the view is applied.
        hot_keys: all skewed keys, if known, each as a join key -> value mapping. Lets large retrievals skip the
            skew detection pass. Rows for these keys should be distributed fairly evenly over time.
    """

    name: str
    entities: Sequence[Entity | str]
    features: Sequence[Feature]
    source: FileSource
    ttl: timedelta | None = None
    online: bool = True
    stream_source: StreamSource | None = None
    hot_keys: Sequence[Mapping[str, object]] | None = None

    def __post_init__(self) -> None:
        validate_name("view", self.name)
        if not self.entities or not self.features:
            raise ValueError(
                f"view {self.name} needs at least one entity and one feature"
            )
        if self.ttl is not None and self.ttl < timedelta(0):
            raise ValueError(f"view {self.name} has a negative maximum age")
        if self.stream_source and not self.online:
            raise ValueError(
                f"view {self.name} has a stream source but no online table to ingest into"
            )
        object.__setattr__(self, "ttl", self.ttl or None)
        join_keys = [
            entity.join_key for entity in self.entities if isinstance(entity, Entity)
        ]
        check_unique_columns(
            [*join_keys, EVENT_TIME, CREATED, *self.feature_names], f"view {self.name}"
        )

    @property
    def key_types(self) -> dict[str, DataType]:
        unresolved = [entity for entity in self.entities if isinstance(entity, str)]
        if unresolved:
            raise ValueError(
                f"view {self.name} names entities {unresolved}; take it from a Repository that has them"
            )
        return {entity.join_key: entity.dtype for entity in self.entities}

    @property
    def join_keys(self) -> list[str]:
        return list(self.key_types)

    @property
    def feature_types(self) -> dict[str, DataType]:
        return {feature.name: feature.dtype for feature in self.features}

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def numeric_features(self) -> list[str]:
        return [
            feature.name
            for feature in self.features
            if isinstance(feature.dtype, NumericType)
        ]

    def select(self, features: Iterable[str] | None) -> list[str]:
        """Validate and deduplicate the given feature names. None selects all features."""
        selected = (
            self.feature_names if features is None else list(dict.fromkeys(features))
        )
        for name in selected:
            if name not in self.feature_names:
                raise ValueError(f"view {self.name} has no feature {name!r}")
        return selected

    def version_columns(self, features: Iterable[str] | None = None) -> list[str]:
        """Return the sort columns that determine the latest row per key, in order of precedence.

        Features declared after the last selected one cannot affect the served values and are omitted.
        """
        selected = self.select(features)
        if self.source.ties_are_copies:
            return [
                EVENT_TIME,
                CREATED,
                *(name for name in self.feature_names if name in selected),
            ]
        prefix_length = max(
            (self.feature_names.index(name) + 1 for name in selected), default=0
        )
        return [EVENT_TIME, CREATED, *self.feature_names[:prefix_length]]


@dataclass(frozen=True)
class OnDemandView:
    """Features computed at read time, using the same code for training and serving.

    Attributes:
        inputs: `view:feature` references to stored features, and column names from the entity DataFrame.
        transform: takes a column per input and returns a column per feature. It operates on columns
            rather than DataFrames, so it cannot drop rows or access undeclared inputs.
    """

    name: str
    inputs: Sequence[str]
    features: Sequence[Feature]
    transform: Callable[[Mapping[str, Column]], Mapping[str, Column]]

    def __post_init__(self) -> None:
        validate_name("view", self.name)
        check_unique_columns(self.feature_names, f"view {self.name}")

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]


Definition = Entity | FeatureView | OnDemandView


class Repository:
    """A collection of definitions with each view's entity references resolved."""

    def __init__(self, definitions: Iterable[Definition] = ()) -> None:
        self.entities: dict[str, Entity] = {}
        all_views: dict[str, FeatureView | OnDemandView] = {}
        for definition in sorted(
            definitions, key=lambda item: not isinstance(item, Entity)
        ):
            if not isinstance(definition, Definition):
                raise ValueError(
                    f"expected an entity or a view, got {type(definition).__name__}"
                )
            if isinstance(definition, FeatureView):
                definition = self._resolved(definition)
            registry = self.entities if isinstance(definition, Entity) else all_views
            if registry.setdefault(definition.name, definition) != definition:
                raise ValueError(
                    f"{definition.name} is defined twice, in different ways"
                )
        self.views = {
            name: view
            for name, view in all_views.items()
            if isinstance(view, FeatureView)
        }
        self.on_demand_views = {
            name: view
            for name, view in all_views.items()
            if isinstance(view, OnDemandView)
        }

    def __iter__(self) -> Iterator[Definition]:
        return iter(
            [
                *self.entities.values(),
                *self.views.values(),
                *self.on_demand_views.values(),
            ]
        )

    def view(self, name: str) -> FeatureView:
        if name not in self.views:
            raise ValueError(f"unknown view {name!r}; known are {sorted(self.views)}")
        return self.views[name]

    @property
    def online_views(self) -> list[FeatureView]:
        return [view for view in self.views.values() if view.online]

    def updated(
        self, definitions: Iterable[Definition], views_to_remove: Iterable[str] = ()
    ) -> Repository:
        """Return a copy with `views_to_remove` dropped and `definitions` upserted by name."""
        merged = {(isinstance(item, Entity), item.name): item for item in self}
        definitions = list(definitions)
        for item in definitions:
            merged.pop((isinstance(item, Entity), item.name), None)
        for name in views_to_remove:
            merged.pop((False, name), None)
        return Repository([*merged.values(), *definitions])

    def _resolved(self, view: FeatureView) -> FeatureView:
        for entity in view.entities:
            if isinstance(entity, str) and entity not in self.entities:
                raise ValueError(
                    f"view {view.name} names the unknown entity {entity!r}"
                )
        return replace(
            view,
            entities=[
                self.entities[e] if isinstance(e, str) else e for e in view.entities
            ],
        )


def check_unique_columns(columns: Iterable[str], context: str) -> None:
    """Raise on duplicate column names. The check is case-insensitive, matching Spark's default."""
    seen = set()
    for name in columns:
        if name.lower() in seen:
            raise ValueError(f"{context} would have two columns named {name!r}")
        seen.add(name.lower())
