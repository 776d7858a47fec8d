"""Tests for decoding raw messages. All payloads are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
)

from everthen import Feature
from everthen.streaming.messages import get_accepted_rows, decode, get_rejected_messages
from tests.compare import assert_rows_equal, physical_plan
from tests.small_view import append_parquet_file, make_df, make_view

VIEW = replace(
    make_view("unread"),
    features=[Feature("rate", FloatType()), Feature("trips", IntegerType())],
)
SCHEMA = "k bigint, view_name string, payload string"
NOON = datetime(2024, 12, 1, 12)
AT_NOON = '"event_timestamp": "2024-12-01T12:00:00Z"'
LEAP_SECOND = datetime(2016, 12, 31, 23, 59, 59, 999999)


def _payload_with(json_fields: str) -> str:
    return f"{{{AT_NOON}, {json_fields}}}"


def _payload_at(event_time: str) -> str:
    return json.dumps({"event_timestamp": event_time})


# Maps each payload to its expected (event time, created time, rate, trips).
VALID_PAYLOADS = {
    f"{{{AT_NOON}}}": (NOON, None, None, None),
    f' \n{{"trips" :\t-3 , {AT_NOON} }}\r\n': (NOON, None, None, -3),
    _payload_with('"created": null, "rate": null, "trips": null'): (
        NOON,
        None,
        None,
        None,
    ),
    _payload_with(
        '"created": "2024-12-01T12:00:00-00:00", "rate": 2, "trips": 2147483647'
    ): (NOON, NOON, 2.0, 2147483647),
    _payload_with(
        '"rate": 2.5E-1, "other": {"rate": "x", "trips": [1.5]}, "Rate": "x"'
    ): (NOON, None, 0.25, None),
    _payload_with('"r\\u0061te": 0.5, "note": "\\"trips\\": \\"7\\""'): (
        NOON,
        None,
        0.5,
        None,
    ),
    _payload_with(f'"rate": 0.5{"0" * 60}, "note": "{"long " * 20_000}"'): (
        NOON,
        None,
        0.5,
        None,
    ),
    _payload_at("2024-12-01T17:30:00+05:30"): (NOON, None, None, None),
    _payload_at("2024-11-30T13:00:00-23:00"): (NOON, None, None, None),
    _payload_at("2024-12-01t12:00:00.1234567891z"): (
        NOON.replace(microsecond=123456),
        None,
        None,
        None,
    ),
    _payload_with(f'"rate": 0.5{"0" * 2000}, "other": {"9" * 2000}'): (
        NOON,
        None,
        0.5,
        None,
    ),
    _payload_with(f'"other": {"[" * 2000}{"]" * 2000}'): (NOON, None, None, None),
    _payload_at("2016-12-31T23:59:60Z"): (LEAP_SECOND, None, None, None),
    _payload_at("2016-12-31T15:59:60.5-08:00"): (LEAP_SECOND, None, None, None),
    _payload_at("2024-03-10T02:30:00Z"): (
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
    ),
}
INVALID_PAYLOADS = {
    "bad_json": [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{{{AT_NOON}}}]",
        f"{{{AT_NOON}",
        f"{{{AT_NOON},}}",
    ]
    + [
        f"{{{AT_NOON}}} trailing",
        f"{{{AT_NOON}}}{{}}",
        f"{{{AT_NOON}}},{{}}",
        f"{{{AT_NOON}}}]",
        f"{{{AT_NOON}}}}}",
    ]
    + [
        _payload_with("'rate': 1"),
        _payload_with("rate: 1"),
        _payload_with('"rate": NaN'),
        _payload_with('"rate": 01'),
        _payload_with('"rate": .5'),
    ],
    "bad_time": [
        "{}",
        '{"event_timestamp": null}',
        '{"event_timestamp": 1733054400}',
        _payload_with('"created": "soon"'),
    ]
    + [
        _payload_with('"created": 5'),
        _payload_with('"created": {}'),
        _payload_with('"created": ""'),
        '{"rate": "x"}',
    ]
    + [
        _payload_at(time)
        for time in (
            "2024-12-01",
            "2024-12-01T12:00:00",
            "2024-12-01T12:00Z",
            "2024-12-01 12:00:00Z",
        )
    ]
    + [
        _payload_at(time)
        for time in (
            "2023-02-29T00:00:00Z",
            "2024-13-01T00:00:00Z",
            "2024-12-01T24:00:00Z",
        )
    ]
    + [
        _payload_at(time)
        for time in (
            "2024-12-01T12:00:60Z",
            "2016-12-31T23:59:60+01:00",
            "2016-12-31T23:59:61Z",
        )
    ]
    + [
        _payload_at(time)
        for time in (
            " 2024-12-01T12:00:00Z",
            "2024-12-01T12:00:00Z\n",
            "2024-12-01T12:00:00+0100",
        )
    ],
    "bad_value": [
        _payload_with(f'"rate": {value}')
        for value in ('"0.5"', '"NaN"', '"Infinity"', '""', "true", "[1]", "{}")
    ]
    + [
        _payload_with(f'"trips": {value}')
        for value in (
            '"7"',
            "7.5",
            "7.0",
            "1e2",
            "2147483648",
            "9" * 50,
            "false",
            '"null"',
        )
    ],
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_valid_payloads_decode_to_typed_rows_in_utc(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    decoded_df = decode(
        make_df(
            spark,
            [(key, "stats", payload) for key, payload in enumerate(VALID_PAYLOADS)],
            SCHEMA,
        ),
        [VIEW],
    )
    assert_rows_equal(get_rejected_messages(decoded_df), [])
    assert_rows_equal(
        get_accepted_rows(decoded_df, VIEW),
        [(key, *values) for key, values in enumerate(VALID_PAYLOADS.values())],
    )


@pytest.mark.parametrize("reason", INVALID_PAYLOADS)
def test_invalid_payloads_are_preserved_with_rejection_reason(spark, reason):
    messages = [(1, "stats", payload) for payload in INVALID_PAYLOADS[reason]]
    decoded_df = decode(make_df(spark, messages, SCHEMA), [VIEW])
    assert_rows_equal(
        get_rejected_messages(decoded_df), [(*message, reason) for message in messages]
    )
    assert_rows_equal(get_accepted_rows(decoded_df, VIEW), [])


def test_filtering_decoded_messages_does_not_reparse_payloads(spark, tmp_path):
    decoded_df = decode(
        spark.read.parquet(append_parquet_file(tmp_path, [], SCHEMA)), [VIEW]
    )
    assert [
        physical_plan(df).count("from_json")
        for df in (
            get_rejected_messages(decoded_df),
            get_accepted_rows(decoded_df, VIEW),
        )
    ] == [1, 1]


def test_reports_first_applicable_rejection_reason(spark):
    cases = [
        (None, None, "{", "unknown_view"),
        (1, "Stats", _payload_with('"rate": 1'), "unknown_view"),
    ]
    cases += [
        (None, "stats", "{", "null_key"),
        (1, "stats", '{"rate": true}', "bad_time"),
    ]
    assert_rows_equal(
        get_rejected_messages(decode(make_df(spark, cases, SCHEMA), [VIEW])), cases
    )


def test_message_is_validated_only_against_its_target_view(spark):
    text_view = replace(VIEW, name="texts", features=[Feature("rate", StringType())])
    messages = [
        (1, "stats", _payload_with('"rate": 1')),
        (2, "texts", _payload_with('"rate": "high", "trips": "x"')),
    ]
    messages += [
        (3, "stats", _payload_with('"rate": "high"')),
        (4, "texts", _payload_with('"rate": 1')),
    ]
    decoded_df = decode(make_df(spark, messages, SCHEMA), [VIEW, text_view])
    assert_rows_equal(
        get_accepted_rows(decoded_df, VIEW).select("k", "rate"), [(1, 1.0)]
    )
    assert_rows_equal(
        get_accepted_rows(decoded_df, text_view).select("k", "rate"), [(2, "high")]
    )
    assert_rows_equal(
        get_rejected_messages(decoded_df).select("k", "reason"),
        [(3, "bad_value"), (4, "bad_value")],
    )


def test_decodes_boolean_array_and_struct_features(spark):
    device_type = StructType().add("platform", StringType())
    feature_types = {
        "flag": BooleanType(),
        "taste": ArrayType(DoubleType()),
        "device": device_type,
    }
    view = replace(
        VIEW, features=[Feature(*feature) for feature in feature_types.items()]
    )
    json_fields = [
        '"flag": true, "taste": [0.5, null, 1], "device": {"platform": "x"}',
        '"taste": []',
    ]
    json_fields += [
        '"flag": "true"',
        '"flag": 1',
        '"taste": 1',
        '"taste": ["a"]',
        '"device": [1]',
    ]
    decoded_df = decode(
        make_df(
            spark,
            [
                (key, "stats", _payload_with(text))
                for key, text in enumerate(json_fields)
            ],
            SCHEMA,
        ),
        [view],
    )
    assert_rows_equal(
        get_accepted_rows(decoded_df, view).select(*feature_types),
        [(True, [0.5, None, 1.0], ("x",)), (None, [], None)],
    )
    assert_rows_equal(
        get_rejected_messages(decoded_df).select("k", "reason"),
        [(key, "bad_value") for key in range(2, 7)],
    )
