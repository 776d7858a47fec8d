"""Batch online reads: look up the latest row for many keys at once.

Functions take the online rows as a DataFrame, so they work with this library's online tables and any
other table with one row per key. Each request gets one response, including missing and duplicate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    when,
)

from everthen.definitions import EVENT_TIME, FeatureView, check_unique_columns
from everthen.functions.columns import (
    first_matching_label,
    quoted,
    require_columns,
    explode_records,
)
from everthen.functions.times import to_utc_ntz
from everthen.functions.versions import is_expired
from everthen.operators.lookup import lookup
from everthen.plans.references import FeatureSelection, match_column_name
from everthen.plans.results import FeatureResult
from everthen.tracing import Tracer


class OnlineResult(FeatureResult):
    """The result of an online read, based on the table snapshots at request time."""

    def __init__(
        self, df: DataFrame, view_names: Sequence[str], tracer: Tracer
    ) -> None:
        super().__init__("read_online", view_names, tracer)
        self._rows = df

    def _build(self) -> DataFrame:
        return self._rows


def join_online_rows(
    requests_df: DataFrame,
    online_df: DataFrame,
    view: FeatureView,
    features: Sequence[str],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the view's match column to the requests: a struct of the online row's event time and features."""
    require_columns(requests_df, view.join_keys, "entity rows")
    lookup_df = online_df.select(
        *view.join_keys,
        struct(EVENT_TIME, *features).alias(match_column_name(view.name)),
    )
    return lookup(requests_df, lookup_df, view.join_keys, keyed_like)


def read_online(
    requests_df: DataFrame,
    online_df: DataFrame,
    view: FeatureView,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return the request columns followed by `found`, the stored event time and the features, ignoring the TTL."""
    features = view.select(features)
    check_unique_columns(
        [*requests_df.columns, "found", EVENT_TIME, *features], "the result"
    )
    match_col = match_column_name(view.name)
    joined_df = join_online_rows(requests_df, online_df, view, features)
    return joined_df.select(
        *map(quoted, requests_df.columns),
        isnotnull(match_col).alias("found"),
        f"{match_col}.*",
    )


def read_online_with_ttl(
    requests_df: DataFrame,
    online_df: DataFrame,
    view: FeatureView,
    request_time_col: str,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Look up features like `read_online`, but enforce the TTL as of each request's `request_time_col`.

    `status` is 'present', 'expired' or 'missing'. Expired rows keep their event time but have null features.
    """
    features = view.select(features)
    check_unique_columns(
        [*requests_df.columns, "status", EVENT_TIME, *features], "the result"
    )
    match = col(match_column_name(view.name))
    expired = is_expired(
        match[EVENT_TIME], to_utc_ntz(requests_df, request_time_col), view.ttl
    )
    status = first_matching_label(
        {"missing": match.isNull(), "expired": expired}, "present"
    )
    unexpired_match = when(~expired, match)
    return join_online_rows(requests_df, online_df, view, features).select(
        *map(quoted, requests_df.columns),
        status.alias("status"),
        match[EVENT_TIME].alias(EVENT_TIME),
        *(unexpired_match[name].alias(name) for name in features),
    )


def read_requested_features(
    requests_df: DataFrame, online_df: DataFrame, view: FeatureView, references_col: str
) -> DataFrame:
    """Return one row per request and feature listed in that request's `references_col` array.

    A null array selects all of the view's features. References to anything else are ignored.
    See `unpivot_features` for the value columns.
    """
    match = col(match_column_name(view.name))
    requested_refs = col(quoted(references_col))
    passthrough_cols = [
        quoted(name) for name in requests_df.columns if name != references_col
    ]
    exploded_features = explode_records(
        {
            "feature_name": lit(name),
            "found": match.isNotNull(),
            **_feature_value_columns(view, name, match[name]),
            EVENT_TIME: match[EVENT_TIME],
            "_wanted": requested_refs.isNull()
            | array_contains(requested_refs, f"{view.name}:{name}"),
        }
        for name in view.feature_names
    )
    joined_df = join_online_rows(requests_df, online_df, view, view.feature_names)
    return (
        joined_df.select(*passthrough_cols, exploded_features)
        .filter("_wanted")
        .drop("_wanted")
    )


def assemble_features(
    requests_df: DataFrame,
    selection: FeatureSelection,
    read_online_rows: Callable[[FeatureView, Sequence[str]], DataFrame],
) -> DataFrame:
    """Join features from multiple views onto the requests, looking up each view independently."""
    selection.check(requests_df)
    joined_df = requests_df
    for view, features in selection.stored:
        joined_df = join_online_rows(
            joined_df,
            read_online_rows(view, features),
            view,
            features,
            keyed_like=requests_df,
        )
    return selection.project(joined_df, requests_df.columns)


def unpivot_features(
    online_df: DataFrame, view: FeatureView, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to a long format shared by all views: one row per key and feature, with the key as a string.

    Numeric features go in `value`. Views with non-numeric features also get a `value_text` column for those.
    """
    exploded_features = explode_records(
        {"feature_name": lit(name), **_feature_value_columns(view, name, col(name))}
        for name in view.feature_names
    )
    entity_key = concat_ws("|", *(col(key).cast("string") for key in view.join_keys))
    return online_df.select(
        lit(view.name).alias("view_name"),
        entity_key.alias("entity_key"),
        exploded_features,
        *timestamp_cols,
    )


def _feature_value_columns(
    view: FeatureView, feature: str, value: Column
) -> dict[str, Column]:
    numeric_value, text_value = (
        (value, lit(None)) if feature in view.numeric_features else (lit(None), value)
    )
    if len(view.numeric_features) == len(view.feature_names):
        return {"value": numeric_value.cast("double")}
    return {
        "value": numeric_value.cast("double"),
        "value_text": text_value.cast("string"),
    }
