"""Resolve `view:feature` references into the views to read and the columns to return."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from everthen.definitions import (
    Definition,
    FeatureView,
    OnDemandView,
    Repository,
    check_unique_columns,
)
from everthen.functions.columns import quoted, require_columns


def full_feature_name(view_name: str, feature: str) -> str:
    return f"{view_name}__{feature}"


def match_column_name(view_name: str) -> str:
    """Return the name of the internal struct column that holds a view's matched row (null if unmatched)."""
    return f"_match_{view_name}"


@dataclass(frozen=True)
class FeatureSelection:
    """Resolved feature references.

    Attributes:
        stored: the views to read, each with its requested features and those required by on-demand views.
        on_demand: the views to compute.
        columns: output column -> (view name, feature), grouped by view, with on-demand features last.
    """

    stored: Sequence[tuple[FeatureView, Sequence[str]]]
    on_demand: Sequence[OnDemandView]
    columns: Mapping[str, tuple[str, str]]

    @property
    def entity_columns(self) -> list[str]:
        """The required entity columns: join keys and the request-time inputs of on-demand views."""
        join_keys = [key for view, _ in self.stored for key in view.join_keys]
        return join_keys + [
            name for view in self.on_demand for name in view.inputs if ":" not in name
        ]

    def check(self, entity_df: DataFrame) -> None:
        """Validate that `entity_df` has all required columns and none that collide with an output column."""
        require_columns(entity_df, self.entity_columns, "entity rows")
        check_unique_columns([*entity_df.columns, *self.columns], "the result")

    def values(self) -> dict[str, Column]:
        """Return the output column expressions, for a DataFrame that has the match column of every stored view."""
        on_demand_features = {view.name: _compute(view) for view in self.on_demand}
        return {
            column: (
                on_demand_features[view][feature]
                if view in on_demand_features
                else _stored_feature_column(view, feature)
            )
            for column, (view, feature) in self.columns.items()
        }

    def project(self, joined_df: DataFrame, entity_columns: Sequence[str]) -> DataFrame:
        feature_cols = [expr.alias(name) for name, expr in self.values().items()]
        return joined_df.select(*map(quoted, entity_columns), *feature_cols)


def resolve_references(
    definitions: Iterable[Definition],
    references: Sequence[str],
    full_feature_names: bool,
) -> FeatureSelection:
    """Deduplicate feature references and resolve them against the definitions. No data is read."""
    if isinstance(references, str):
        raise ValueError(
            "expected a list of 'view:feature' references, got a single string"
        )
    repository = Repository(definitions)
    requested: dict[str, list[str]] = {}
    for reference in dict.fromkeys(references):
        view, feature = _parse_reference(
            reference, {**repository.views, **repository.on_demand_views}
        )
        requested.setdefault(view, []).append(feature)

    on_demand_views = [
        repository.on_demand_views[name]
        for name in requested
        if name in repository.on_demand_views
    ]
    features_to_read = {
        name: list(features)
        for name, features in requested.items()
        if name in repository.views
    }
    output_features = [
        (name, feature)
        for name in [*features_to_read, *(view.name for view in on_demand_views)]
        for feature in requested[name]
    ]
    output_names = [
        full_feature_name(view, feature) if full_feature_names else feature
        for view, feature in output_features
    ]
    check_unique_columns(output_names, "the result")

    for reference in (
        name for view in on_demand_views for name in view.inputs if ":" in name
    ):
        view, feature = _parse_reference(reference, repository.views)
        features_to_read.setdefault(view, []).append(feature)
    stored_views = [
        (repository.views[name], repository.views[name].select(features))
        for name, features in features_to_read.items()
    ]
    return FeatureSelection(
        stored_views, on_demand_views, dict(zip(output_names, output_features))
    )


def _parse_reference(
    reference: str, views: Mapping[str, FeatureView | OnDemandView]
) -> tuple[str, str]:
    parts = reference.split(":") if isinstance(reference, str) else []
    if len(parts) != 2 or not all(parts):
        raise ValueError(
            f"malformed feature reference {reference!r}; expected 'view:feature'"
        )
    view, feature = parts
    if view not in views:
        raise ValueError(f"unknown view in {reference!r}; known are {sorted(views)}")
    if feature not in views[view].feature_names:
        raise ValueError(
            f"unknown feature in {reference!r}; the view has {views[view].feature_names}"
        )
    return view, feature


def _stored_feature_column(view_name: str, feature: str) -> Column:
    return col(f"{match_column_name(view_name)}.{feature}")


def _compute(view: OnDemandView) -> dict[str, Column]:
    inputs = {
        name: (
            _stored_feature_column(*name.split(":"))
            if ":" in name
            else col(quoted(name))
        )
        for name in view.inputs
    }
    results = view.transform(inputs)
    missing = [name for name in view.feature_names if name not in results]
    if missing:
        raise ValueError(f"the transform of view {view.name} did not return {missing}")
    return {
        feature.name: results[feature.name].cast(feature.dtype)
        for feature in view.features
    }
