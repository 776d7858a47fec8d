"""Pure-Python reference implementations of the library's semantics, written for clarity rather than speed."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import Any


def rank(values: Iterable[Any]) -> tuple:
    """Return a sort key that matches version ordering: field by field, with null lowest and NaN highest."""
    return tuple(
        (
            (0,)
            if value is None
            else (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
        )
        for value in values
    )


def latest_row(rows: Iterable[tuple]) -> tuple | None:
    return max(rows, key=rank, default=None)


def match_as_of(
    rows: Iterable[tuple],
    key: Any,
    as_of: datetime | None,
    ttl: timedelta | None = None,
) -> tuple | None:
    """Return the point-in-time match for `key` among rows of (key, event time, created time, features...)."""
    if key is None or as_of is None:
        return None
    candidates = (
        row for row in rows if row[0] == key and row[1] is not None and row[1] <= as_of
    )
    return latest_row(row for row in candidates if not ttl or as_of - row[1] <= ttl)


def latest_per_key(rows: Iterable[tuple]) -> list[tuple]:
    valid_rows = [row for row in rows if row[0] is not None and row[1] is not None]
    return [
        latest_row(row for row in valid_rows if row[0] == key)
        for key in {row[0] for row in valid_rows}
    ]
