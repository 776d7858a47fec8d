"""DuckDB SQL fragments shared by the jobs' reference queries."""

from __future__ import annotations

from typing import NamedTuple


class Source(NamedTuple):
    """A source's physical column names and TTL, defined independently of the feature view as a cross-check."""

    keys: tuple[str, ...]
    time: str
    created: str
    features: tuple[str, ...]
    max_age: str

    @property
    def usable(self) -> str:
        return " AND ".join(f"{name} IS NOT NULL" for name in (*self.keys, self.time))

    @property
    def newest_first(self) -> str:
        return ", ".join(
            f"{name} DESC NULLS LAST"
            for name in (self.time, self.created, *self.features)
        )


SOURCES = {
    "driver_hourly_stats": Source(
        ("driver_id",),
        "event_timestamp",
        "created",
        ("conv_rate", "acc_rate", "avg_daily_trips"),
        "INTERVAL 365 DAY",
    ),
    "driver_zone_stats": Source(
        ("driver_id", "zone_id"),
        "event_timestamp",
        "created",
        ("pickups", "avg_wait_min"),
        "INTERVAL 30 DAY",
    ),
    "zone_conditions": Source(
        ("zone_id",),
        "observed_at",
        "loaded_at",
        ("surge", "open_requests"),
        "INTERVAL 12 HOUR",
    ),
    "rider_profiles": Source(
        ("account_no",), "snapshot_at", "NULL::TIMESTAMP", (), "INTERVAL 180 DAY"
    ),
    "vehicle_checks": Source(
        ("plate",), "logged_at", "created", ("odometer_km", "defects"), "NULL::INTERVAL"
    ),
}
ONLINE_SOURCES = {
    name: SOURCES[name]
    for name in ("driver_hourly_stats", "driver_zone_stats", "zone_conditions")
}

NOW = "TIMESTAMP '2025-01-01'"
QUARTER_START = "TIMESTAMP '2024-10-01'"
DRIVER_COLUMNS = (
    "driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips"
)
LATEST_FIRST_ORDER = SOURCES["driver_hourly_stats"].newest_first
DRIVER_FEATURES = ", ".join(
    f"f.{name} AS driver_hourly_stats__{name}"
    for name in SOURCES["driver_hourly_stats"].features
)


def union(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def select_valid_driver_rows(
    table: str = "driver_hourly_stats", where: str = "true"
) -> str:
    """Build a subquery for driver feature rows with a non-null key and event time."""
    return f"(SELECT {DRIVER_COLUMNS} FROM {table} WHERE {SOURCES['driver_hourly_stats'].usable} AND ({where}))"


def select_latest_driver_rows(*queries: str, per: str = "driver_id") -> str:
    """Build a subquery that unions `queries` and keeps the latest driver row in each `per` group."""
    return f"(FROM ({union(queries)}) QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {LATEST_FIRST_ORDER}) = 1)"


def select_latest_per_key(view: str, end_time: str) -> str:
    """Build a subquery for a view's latest row per key up to `end_time`, matching what materialization stores."""
    source = SOURCES[view]
    return f"""(FROM {view} WHERE {source.usable} AND {source.time} <= {end_time}
        QUALIFY row_number() OVER (PARTITION BY {', '.join(source.keys)} ORDER BY {source.newest_first}) = 1)"""


def join_as_of(
    view: str = "driver_hourly_stats",
    alias: str = "f",
    at: str = "e.event_timestamp",
    keys: tuple[str, ...] | None = None,
    where: str = "true",
    table: str | None = None,
) -> str:
    """Build the point-in-time joins from the entity rows `e` to a view, exposed as `alias`.

    The first join finds the latest event time at or before `at`. The second selects the latest
    version with that event time, unless it is older than the TTL.
    """
    source = SOURCES[view]
    key_time_columns = ", ".join([*source.keys, source.time])
    from_clause = f"FROM {table or view} WHERE {source.usable} AND ({where})"

    def build_join_condition(right_alias: str) -> str:
        left_keys = keys or [f"e.{key}" for key in source.keys]
        return " AND ".join(
            f"{left_key} = {right_alias}.{key}"
            for left_key, key in zip(left_keys, source.keys)
        )

    return f"""
    ASOF LEFT JOIN (SELECT DISTINCT {key_time_columns} {from_clause}) {alias}_time
        ON {build_join_condition(f'{alias}_time')} AND {at} >= {alias}_time.{source.time}
    LEFT JOIN ({from_clause} QUALIFY row_number() OVER (PARTITION BY {key_time_columns} ORDER BY {source.newest_first}) = 1) {alias}
        ON {build_join_condition(alias)} AND {alias}.{source.time} = {alias}_time.{source.time}
        AND coalesce({alias}.{source.time} >= {at} - {source.max_age}, true)"""


def join_latest_known(at: str, where: str = "true") -> str:
    """Build a join from the requests `e` to the latest driver row available as of `at`, aliased as `known`."""
    return f"""
    LEFT JOIN LATERAL (
        FROM driver_hourly_stats s
        WHERE s.driver_id = e.driver_id AND s.event_timestamp <= {at} AND (s.created IS NULL OR s.created <= {at})
            AND ({where})
        ORDER BY {LATEST_FIRST_ORDER} LIMIT 1) known ON true"""
