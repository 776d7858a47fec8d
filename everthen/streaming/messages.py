"""Validate raw feature messages against their views and parse them into typed rows.

A message has the columns `view_name`, `payload` and the join keys of its target view. The payload
is a JSON object with a required RFC 3339 `event_timestamp`, and optional `created` and feature fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from everthen.definitions import CREATED, EVENT_TIME, FeatureView
from everthen.functions.columns import (
    all_not_null,
    any_of,
    first_matching_label,
    quoted,
    record,
    require_columns,
)
from everthen.functions.payloads import (
    has_json_value,
    parse_rfc3339,
    cast_variant_strict,
    with_json_members,
)

VIEW_NAME = "view_name"
PAYLOAD = "payload"
REASON = "reason"
_MEMBERS = "_message_members"
_TIMES = "_message_times"


def _values_column(view: FeatureView) -> str:
    return f"_message_values_{view.name}"


def decode(messages: DataFrame, views: Sequence[FeatureView]) -> DataFrame:
    """Parse and validate each payload once, for use by `get_accepted_rows` and `get_rejected_messages`.

    A rejected message gets the first `reason` that applies: 'unknown_view', 'null_key', 'bad_json',
    'bad_time' or 'bad_value'. Only rejected messages keep their payload.
    """
    require_columns(
        messages,
        [VIEW_NAME, PAYLOAD, *(key for view in views for key in view.join_keys)],
        "messages",
    )
    time_fields = [EVENT_TIME, CREATED]
    features = [name for view in views for name in view.feature_names]
    members = {name: col(f"{_MEMBERS}.{name}") for name in time_fields + features}

    typed_columns = {
        _TIMES: record({name: parse_rfc3339(members[name]) for name in time_fields})
    }
    view_matches, null_key, bad_value = [], [], []
    for view in views:
        is_for_view, column = col(VIEW_NAME).eqNullSafe(view.name), _values_column(view)
        values = {
            name: cast_variant_strict(members[name], dtype)
            for name, dtype in view.feature_types.items()
        }
        typed_columns[column] = when(is_for_view, record(values))
        view_matches.append(is_for_view)
        null_key.append(is_for_view & ~all_not_null(view.join_keys))
        bad_value.append(
            is_for_view
            & any_of(
                has_json_value(members[n]) & isnull(f"{column}.{n}") for n in values
            )
        )

    rejection_rules = {
        "unknown_view": ~any_of(view_matches),
        "null_key": any_of(null_key),
        "bad_json": isnull(_MEMBERS),
        "bad_time": isnull(f"{_TIMES}.{EVENT_TIME}")
        | members[CREATED].isNotNull() & isnull(f"{_TIMES}.{CREATED}"),
        "bad_value": any_of(bad_value),
    }
    parsed = with_json_members(
        messages, _MEMBERS, col(PAYLOAD), time_fields, features
    ).withColumns(typed_columns)
    validated = parsed.withColumn(
        REASON, first_matching_label(rejection_rules, None)
    ).drop(_MEMBERS)
    return validated.withColumn(PAYLOAD, when(isnotnull(REASON), col(PAYLOAD)))


def get_accepted_rows(decoded: DataFrame, view: FeatureView) -> DataFrame:
    """Return a view's valid messages as rows with the `read_view` schema."""
    valid = decoded.filter(isnull(REASON) & (col(VIEW_NAME) == view.name))
    return valid.select(*view.join_keys, f"{_TIMES}.*", f"{_values_column(view)}.*")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and a rejection `reason`."""
    columns = [
        quoted(name) for name in decoded.columns if not name.startswith("_message_")
    ]
    return decoded.filter(isnotnull(REASON)).select(*columns)
