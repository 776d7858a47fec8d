"""Small synthetic ride-hailing tables for edge-case tests.

Values are sampled from short lists so that nulls, ties, duplicates and timestamps on window boundaries are
common. Keys are skewed: a third of the rows belong to one driver and one zone.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

TIME, TEXT = pa.timestamp("us"), pa.string()
LONG = pa.int64()
INT = pa.int32()
FLOAT = pa.float32()
DOUBLE = pa.float64()

DRIVERS = [2**62 + 1] * 6 + [2**62, 1, 2, 3, 4, 5, 6, 7, 0, -1, None]
ZONES = [70] * 3 + [1, 2, 3, 4, None]
RIDERS = [1, 1, 2, 3, 4]
PLATES = ["AB-1", "AB-1", "ab-1", " AB-1", "", "É-2", "É-2", None]
RATES = [0.0, 0.125, 0.3, 0.5, 0.75, 1.0, -1.0, 55.0, math.nan, math.inf, None]
COUNTS = [0, 3, 40, -1, None]
# The jobs' window boundaries, a time in New York's DST gap, and a time before the Unix epoch.
BOUNDARY_TIMES = [
    *(datetime(2023, month, day) for month, day in [(1, 1), (7, 2)]),
    *(datetime(2024, month, 1) for month in (1, 4, 7, 10, 12)),
    datetime(2025, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59),
]
AGES = [
    timedelta(hours=hours)
    for hours in (0, 0, 0, 1, 12, 24, 7 * 24, 30 * 24, 180 * 24, 365 * 24)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=offset) for offset in (0, 0, 0, 1, -1)]
REFERENCES = [
    "driver_hourly_stats:conv_rate",
    "driver_hourly_stats:avg_daily_trips",
    "zone_conditions:surge",
    "Driver_hourly_stats:conv_rate",
    "driver_hourly_stats:surge",
    "driver_hourly_stats:conv_rate\n",
    "a:b:c",
    ":conv_rate",
    "",
    None,
]
VIEW_NAMES = (
    ["driver_hourly_stats"] * 4
    + ["driver_zone_stats", "zone_conditions"] * 2
    + ["Zone_conditions", None]
)

_DRIVER_FEATURE_TYPES = {"conv_rate": FLOAT, "acc_rate": FLOAT, "avg_daily_trips": LONG}
_DRIVER_COLUMN_TYPES = {
    "driver_id": LONG,
    "event_timestamp": TIME,
    "created": TIME,
    **_DRIVER_FEATURE_TYPES,
}


class _RandomValueGenerator(random.Random):
    def time(self) -> datetime:
        return (
            self.choice(BOUNDARY_TIMES)
            + self.choice(AGES)
            + self.choice(MICROSECOND_OFFSETS)
        )

    def maybe_time(self) -> datetime | None:
        return None if self.random() < 0.05 else self.time()

    def times(self, event_time: datetime | None) -> list[datetime | None]:
        """Return the event time and a random created time, which may be null, early or late."""
        return [
            event_time,
            self.choice(
                [
                    None,
                    self.time(),
                    event_time,
                    event_time and event_time + self.choice(AGES),
                ]
            ),
        ]

    def driver_row(
        self, driver_id: int | None, event_time: datetime | None
    ) -> list[Any]:
        return [
            driver_id,
            *self.times(event_time),
            self.choice(RATES),
            self.choice(RATES),
            self.choice(COUNTS),
        ]

    def with_repeats(self, rows: list[list]) -> list[list]:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def payload(self) -> str | None:
        def generate_timestamp() -> Any:
            iso_time = self.time().isoformat() + self.choice(
                ["Z", "Z", "+02:00", "-09:30"]
            )
            return self.choice(
                [iso_time] * 12 + [None, iso_time[:19], "2024-02-30T00:00:00Z", 17]
            )

        fields = {
            "event_timestamp": generate_timestamp(),
            "created": generate_timestamp(),
            "note": {"conv_rate": "nested"},
        }
        for name in ("conv_rate", "acc_rate", "avg_wait_min", "surge"):
            fields[name] = self.choice([0.25, 0.1, 1, 1e-7, None] * 4 + ["0.5", True])
        for name in ("avg_daily_trips", "pickups", "open_requests"):
            fields[name] = self.choice([0, 7, -1, None] * 4 + [7.5, "7"])
        sampled_fields = self.sample(
            list(fields.items()), len(fields) - self.choice([0, 0, 1])
        )
        text = json.dumps(dict(sampled_fields), indent=self.choice([None, 1]))
        return self.choice(
            [text] * 12 + [text[:-1], f"[{text}]", text + "x", "null", "", None]
        )


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = _RandomValueGenerator(seed)
    non_null_drivers = [driver for driver in DRIVERS if driver is not None]

    def write_table(
        name: str, columns: dict[str, pa.DataType], rows: list[list]
    ) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    rows = [rng.driver_row(rng.choice(DRIVERS), rng.maybe_time()) for _ in range(600)]
    tied_rows = [[*row[:3], rng.choice(RATES), *row[4:]] for row in rows[:80]]
    write_table(
        "driver_hourly_stats", _DRIVER_COLUMN_TYPES, rng.with_repeats(rows + tied_rows)
    )

    time_columns = {"event_timestamp": TIME, "created": TIME}
    rows = [
        [
            rng.choice(DRIVERS),
            rng.choice(ZONES),
            *rng.times(rng.maybe_time()),
            *map(rng.choice, (COUNTS, RATES)),
        ]
        for _ in range(500)
    ]
    columns = {
        "driver_id": LONG,
        "zone_id": LONG,
        **time_columns,
        "pickups": INT,
        "avg_wait_min": DOUBLE,
    }
    write_table("driver_zone_stats", columns, rng.with_repeats(rows))

    rows = [
        [
            rng.choice(ZONES),
            *rng.times(rng.maybe_time()),
            *map(rng.choice, (RATES, COUNTS)),
        ]
        for _ in range(400)
    ]
    columns = {
        "zone_id": LONG,
        "observed_at": TIME,
        "loaded_at": TIME,
        "surge": DOUBLE,
        "open_requests": INT,
    }
    write_table("zone_conditions", columns, rng.with_repeats(rows))

    tastes = [[0.5, None], [], None, [math.nan] * 9]
    tiers = ["gold", "Gold ", "", None]
    devices = [
        {"platform": "x", "app_build": 1},
        {"platform": None, "app_build": None},
        None,
    ]
    snapshots = sorted({(rng.choice(RIDERS), rng.time()) for _ in range(60)})
    rows = [
        [
            *snapshot,
            *map(
                rng.choice,
                (COUNTS, RATES, ZONES, tiers, [True, False, None], tastes, devices),
            ),
        ]
        for snapshot in snapshots
    ]
    columns = {
        "account_no": LONG,
        "snapshot_at": TIME,
        "n_rides": LONG,
        "stars": DOUBLE,
        "home_zone_id": LONG,
    }
    columns |= {"tier": TEXT, "verified": pa.bool_(), "taste": pa.list_(FLOAT)}
    columns |= {"device": pa.struct({"platform": TEXT, "app_build": INT})}
    write_table("rider_profiles", columns, rng.with_repeats(rows))

    rows = [
        [
            rng.choice(PLATES),
            *rng.times(rng.maybe_time()),
            *map(rng.choice, (COUNTS, COUNTS)),
        ]
        for _ in range(90)
    ]
    columns = {
        "plate": TEXT,
        "logged_at": TIME,
        "created": TIME,
        "odometer_km": LONG,
        "defects": INT,
    }
    write_table("vehicle_checks", columns, rng.with_repeats(rows))

    key_choices = (
        DRIVERS + [99],
        RIDERS + [99, None],
        ZONES + [99],
        PLATES + ["unknown"],
    )
    fact_choices = (RATES, COUNTS, [True, False, None])
    rows = [
        [
            i // 2,
            *map(rng.choice, key_choices),
            rng.maybe_time(),
            rng.time(),
            *map(rng.choice, fact_choices),
        ]
        for i in range(400)
    ]
    columns = {
        "request_id": LONG,
        "driver_id": LONG,
        "rider_id": LONG,
        "zone_id": LONG,
        "plate": TEXT,
    }
    columns |= {
        "event_timestamp": TIME,
        "logged_at": TIME,
        "distance_km": DOUBLE,
        "fare_cents": LONG,
    }
    write_table(
        "ride_requests", columns | {"completed": pa.bool_()}, rng.with_repeats(rows)
    )

    bodies = ["", None, "two\nlines \U0001f695" * 2000]
    rows = [
        [
            i,
            rng.choice(DRIVERS),
            date(2024, 5, 1),
            rng.maybe_time(),
            "fare",
            rng.choice(bodies),
        ]
        for i in range(60)
    ]
    columns = {
        "ticket_id": LONG,
        "driver_id": LONG,
        "due_date": pa.date32(),
        "opened_at": TIME,
    }
    write_table("support_tickets", columns | {"topic": TEXT, "body": TEXT}, rows)

    write_table(
        "online_drivers",
        _DRIVER_COLUMN_TYPES,
        [rng.driver_row(key, rng.time()) for key in [*non_null_drivers[5:-3], 98]],
    )

    rows = [
        [
            i,
            rng.randrange(20),
            rng.time(),
            *rng.driver_row(rng.choice(non_null_drivers), rng.time()),
        ]
        for i in rng.sample(range(300), 300)
    ]
    columns = {
        "write_id": LONG,
        "batch_id": LONG,
        "received_at": TIME,
        **_DRIVER_COLUMN_TYPES,
    }
    write_table("driver_writes", columns, rng.with_repeats(rows))

    messages = [
        [*map(rng.choice, (VIEW_NAMES, DRIVERS, ZONES)), rng.payload()]
        for _ in range(400)
    ]
    rows = [
        [i, rng.time(), *message]
        for i, message in enumerate(rng.with_repeats(messages))
    ]
    columns = {
        "message_id": LONG,
        "received_at": TIME,
        "view_name": TEXT,
        "driver_id": LONG,
        "zone_id": LONG,
    }
    write_table("feature_messages", columns | {"payload": TEXT}, rows)

    reference_lists = [None, [], *(rng.choices(REFERENCES, k=3) for _ in range(12))]
    rows = [
        [
            i // 3,
            i % 3,
            rng.time(),
            *map(rng.choice, (DRIVERS + [98, 99], ZONES, reference_lists)),
        ]
        for i in range(300)
    ]
    columns = {
        "lookup_id": LONG,
        "pos": INT,
        "requested_at": TIME,
        "driver_id": LONG,
        "zone_id": LONG,
    }
    write_table("online_lookups", columns | {"feature_refs": pa.list_(TEXT)}, rows)

    rows = [
        [i, rng.choice(DRIVERS), rng.maybe_time(), rng.choice([-300, 0, 330])]
        for i in range(200)
    ]
    columns = {
        "booking_id": LONG,
        "driver_id": LONG,
        "event_timestamp": pa.timestamp("us", "UTC"),
    }
    write_table("partner_bookings", columns | {"utc_offset_min": INT}, rows)


def write_empty_tables(output_dir: Path, like: Path) -> None:
    for path in like.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
