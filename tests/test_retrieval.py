from __future__ import annotations

import logging
import math
import random
import re
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql.functions import to_date, to_json
from pyspark.sql.types import DoubleType, IntegerType, LongType, MapType, StringType

from everthen import (
    Entity,
    Feature,
    FeatureView,
    FileSource,
    OnDemandView,
    as_of_join,
    retrieve,
)
from everthen.plans.retrieval import retrieve_lagged
from tests import brute_force
from tests.compare import assert_rows_equal, physical_plan
from tests.small_view import (
    ENTITY,
    ROW_SCHEMA,
    append_parquet_file,
    make_df,
    hour,
    make_view,
)

ENTITY_SCHEMA = "id int, k bigint, event_timestamp timestamp_ntz"
DAY = timedelta(days=1)

HISTORY = [
    (1, hour(10), hour(1), 1.0),
    (1, hour(10), hour(2), 2.0),
    (1, hour(9), hour(99), 3.0),
    (1, hour(11), hour(1), 10.0),
    (None, hour(1), hour(1), 4.0),
    (1, None, hour(1), 5.0),
    (2, hour(9), hour(9), None),
    (2, hour(8), hour(8), 6.0),
    (3, hour(10), hour(10), 7.0),
    (4, hour(5), None, 8.0),
    (4, hour(5), hour(1), 9.0),
    (5, hour(5), hour(5), math.nan),
    (5, hour(5), hour(5), 11.0),
]
# Case description -> (key, timestamp, expected value without a TTL, expected value with a one-day TTL).
EDGE_CASES = {
    "the same instant matches, and its later creation wins": (1, hour(10), 2.0, 2.0),
    "nothing is earlier": (1, hour(0), None, None),
    "a null key does not match a null key": (None, hour(10), None, None),
    "a null time matches nothing": (1, None, None, None),
    "an unknown key": (9, hour(10), None, None),
    "a null is not filled from an older row": (2, hour(10), None, None),
    "exactly the maximum age": (3, hour(34), 7.0, 7.0),
    "a microsecond beyond it": (3, hour(34) + timedelta(microseconds=1), 7.0, None),
    "a null created time loses": (4, hour(5), 9.0, 9.0),
    "a full tie goes to the greater value, and NaN is greatest": (
        5,
        hour(6),
        math.nan,
        math.nan,
    ),
}


@pytest.fixture
def view(tmp_path):
    return make_view(append_parquet_file(tmp_path / "history", HISTORY), ttl=DAY)


def _generate_skewed_rows(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate history and entity rows where key 1 is hot, with many rows at one timestamp and long gaps."""
    rng = random.Random(seed)

    def sample_key_and_time():
        times = [
            hour(rng.randrange(400)),
            hour(rng.randrange(400)),
            hour(rng.randrange(190, 200)),
            hour(200),
            None,
        ]
        return (
            rng.choice([1, 1, 1, 1, 2, 3, rng.randrange(40), None]),
            rng.choices(times, [6, 6, 3, 4, 1])[0],
        )

    values = [1.0, 2.0, 3.0, -0.5, math.nan, None]
    history = [
        (
            *sample_key_and_time(),
            rng.choice([None, hour(rng.randrange(400))]),
            rng.choice(values),
        )
        for _ in range(700)
    ]
    history = [
        row for row in history if not (row[1] and hour(250) < row[1] < hour(350))
    ]
    probes = [sample_key_and_time() for _ in range(500)]
    return history, [
        (i // 2, key, ts and ts + timedelta(hours=60))
        for i, (key, ts) in enumerate(probes)
    ]


def _feature_value(row: tuple | None) -> float | None:
    return row and row[3]


@pytest.mark.parametrize("ttl", [None, DAY])
def test_edge_cases(spark, either_size, view, ttl):
    cases = [
        (name, key, ts, with_ttl if ttl else no_ttl)
        for name, (key, ts, no_ttl, with_ttl) in EDGE_CASES.items()
    ] * 2
    entities = make_df(
        spark, cases, "shows string, k bigint, event_timestamp timestamp_ntz"
    )
    result = retrieve(spark, [replace(view, ttl=ttl)], ["stats:v"], entities).to_df()
    assert result.columns == ["event_timestamp", "shows", "k", "stats__v"]
    assert_rows_equal(result.select("shows", "k", "event_timestamp", "stats__v"), cases)


@pytest.mark.parametrize(("seed", "ttl"), [(1, None), (2, DAY)])
def test_retrieval_matches_brute_force_on_random_rows(
    spark, either_size, tmp_path, seed, ttl
):
    history, entity_rows = _generate_skewed_rows(seed)
    view = make_view(append_parquet_file(tmp_path, history), ttl=ttl)
    result = retrieve(
        spark, [view], ["stats:v"], make_df(spark, entity_rows, ENTITY_SCHEMA)
    ).to_df()
    expected = [
        (
            ts,
            row_id,
            key,
            _feature_value(brute_force.match_as_of(history, key, ts, ttl)),
        )
        for row_id, key, ts in entity_rows
    ]
    assert_rows_equal(result, expected)


def test_known_only_excludes_rows_created_after_entity_timestamp(
    spark, either_size, tmp_path
):
    history, entity_rows = _generate_skewed_rows(3)
    view = make_view(append_parquet_file(tmp_path, history), ttl=DAY)
    result = retrieve(
        spark,
        [view],
        ["stats:v"],
        make_df(spark, entity_rows, ENTITY_SCHEMA),
        known_only=True,
    ).to_df()

    def get_known_value(key, ts):
        known_rows = [row for row in history if ts and (row[2] is None or row[2] <= ts)]
        return _feature_value(brute_force.match_as_of(known_rows, key, ts, DAY))

    assert_rows_equal(
        result,
        [
            (ts, row_id, key, get_known_value(key, ts))
            for row_id, key, ts in entity_rows
        ],
    )


def test_retrieve_lagged_matches_each_lag_independently(spark, either_size, tmp_path):
    history, entity_rows = _generate_skewed_rows(4)
    view = make_view(append_parquet_file(tmp_path, history), ttl=DAY)
    lags = {"now": timedelta(0), "hour": timedelta(hours=1), "week": 7 * DAY}
    result = retrieve_lagged(
        make_df(spark, entity_rows, ENTITY_SCHEMA), view, ["v"], lags
    )
    assert result.columns[3:] == ["v_now", "v_hour", "v_week"]
    expected = [
        (
            row_id,
            key,
            ts,
            *(
                _feature_value(
                    brute_force.match_as_of(history, key, ts and ts - lag, DAY)
                )
                for lag in lags.values()
            ),
        )
        for row_id, key, ts in entity_rows
    ]
    assert_rows_equal(result, expected)


def test_as_of_join_supports_multiple_views(spark, either_size):
    (history_a, entity_rows), (history_b, _) = _generate_skewed_rows(
        5
    ), _generate_skewed_rows(6)
    views = [make_view("unread", "a", ttl=DAY), make_view("unread", "b")]
    tables = [
        (view, make_df(spark, rows))
        for view, rows in zip(views, [history_a, history_b])
    ]
    result = as_of_join(make_df(spark, entity_rows, ENTITY_SCHEMA), tables)
    assert result.columns == ["id", "k", "event_timestamp", "a__v", "b__v"]
    expected = [
        (
            row_id,
            key,
            ts,
            _feature_value(brute_force.match_as_of(history_a, key, ts, DAY)),
            _feature_value(brute_force.match_as_of(history_b, key, ts)),
        )
        for row_id, key, ts in entity_rows
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("asked", [[], [(1, 1, None)]])
def test_entity_rows_without_timestamps_get_null_features(
    spark, either_size, view, asked
):
    result = retrieve(
        spark, [view], ["stats:v"], make_df(spark, asked, ENTITY_SCHEMA)
    ).to_df()
    assert_rows_equal(result, [(None, 1, 1, None)] * len(asked))


def test_composite_join_key_matches_all_columns_across_integer_widths(
    spark, either_size, tmp_path
):
    schema = "k bigint, side string, event_timestamp timestamp_ntz, v double"
    rows = [
        (1, "a", hour(0), 1.0),
        (1, "b", hour(0), 2.0),
        (1, None, hour(0), 3.0),
        (2**32 + 1, "a", hour(1), 4.0),
    ]
    source = FileSource(append_parquet_file(tmp_path, rows, schema))
    view = FeatureView(
        "pairs",
        [ENTITY, Entity("side", StringType())],
        [Feature("v", DoubleType())],
        source,
    )
    cases = [
        (1, "a", hour(1), 1.0),
        (1, "b", hour(1), 2.0),
        (1, "A", hour(1), None),
        (1, None, hour(1), None),
    ]
    entities = make_df(
        spark, cases, "k int, side string, event_timestamp timestamp_ntz"
    )
    assert_rows_equal(
        retrieve(spark, [view], ["pairs:v"], entities)
        .to_df()
        .select(*entities.columns, "pairs__v"),
        cases,
    )


def test_wide_rows_get_same_features_and_are_shuffled_at_most_once(
    spark, either_size, tmp_path, capsys
):
    history, entity_rows = _generate_skewed_rows(5)
    near_view = make_view(append_parquet_file(tmp_path / "near", history), "near")
    far_path = append_parquet_file(
        tmp_path / "far", history, ROW_SCHEMA.replace("k bigint", "j bigint")
    )
    far_view = replace(
        make_view(far_path, "far", ttl=DAY),
        entities=[Entity("other", LongType(), join_key="j")],
    )
    extra_columns = "int(nullif(id % 4, 0)) AS j", "map(id, 'long text') AS `a.body`"
    make_df(spark, entity_rows * 2, ENTITY_SCHEMA).selectExpr(
        "*", *extra_columns
    ).write.parquet(str(tmp_path / "rows"))
    entities = spark.read.parquet(str(tmp_path / "rows"))

    default_df, wide_df = (
        retrieve(
            spark, [near_view, far_view], ["near:v", "far:v"], entities, wide_rows=w
        ).to_df()
        for w in (False, True)
    )
    wide_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    # The as-of join numbers its probe columns. Only four are needed here: the timestamp, two keys and one match.
    assert shuffle_inputs and not any(
        "_asof_probe_4" in columns for columns in shuffle_inputs
    )
    assert sum("a.body" in columns for columns in shuffle_inputs) <= 1
    assert wide_df.schema.simpleString() == default_df.schema.simpleString()
    assert_rows_equal(
        *(df.withColumn("a.body", to_json("`a.body`")) for df in (wide_df, default_df))
    )


def test_field_mapping_renames_keys_timestamps_and_features(spark, tmp_path):
    schema = "account bigint, day date, `raw.value` double, v double"
    path = append_parquet_file(tmp_path, [(1, date(2024, 1, 1), 5.0, 6.0)], schema)
    mapping = {"account": "k", "day": "event_timestamp", "raw.value": "v"}
    view = replace(make_view(path), source=FileSource(path, field_mapping=mapping))
    entities = make_df(spark, [(1, 1, hour(0)), (2, 1, hour(-1))], ENTITY_SCHEMA)
    assert_rows_equal(
        retrieve(spark, [view], ["stats:v"], entities).to_df().select("id", "stats__v"),
        [(1, 5.0), (2, None)],
    )


def test_supports_non_orderable_feature_types(spark, either_size, tmp_path):
    rows = [
        (1, hour(0), {"a": 1}),
        (1, hour(0), {"a": 2}),
        (1, hour(-1), {"z": 9}),
    ] * 10
    path = append_parquet_file(
        tmp_path, rows, "k bigint, event_timestamp timestamp_ntz, tags map<string,int>"
    )
    view = FeatureView(
        "maps",
        [ENTITY],
        [Feature("tags", MapType(StringType(), IntegerType()))],
        FileSource(path),
    )
    result = retrieve(
        spark,
        [view],
        ["maps:tags"],
        make_df(spark, [(1, 1, hour(1)), (2, 1, hour(-1))], ENTITY_SCHEMA),
    )
    assert_rows_equal(
        result.to_df().select("id", "maps__tags"), [(1, {"a": 2}), (2, {"z": 9})]
    )


def test_preserves_entity_columns_with_dotted_or_overlapping_names(spark, view):
    schema = "`a.b` string, created string, v map<string,int>, k bigint, event_timestamp timestamp_ntz"
    entities = make_df(spark, [("dotted", "mine", {"x": 1}, 3, hour(10))], schema)
    result = retrieve(spark, [view], ["stats:v"], entities).to_df()
    assert_rows_equal(result, [(hour(10), "dotted", "mine", {"x": 1}, 3, 7.0)])


def test_compares_ltz_and_ntz_timestamps_in_utc_regardless_of_session_time_zone(
    spark, configure, view
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    entity_rows = [
        (offset, 3, hour(offset).replace(tzinfo=timezone.utc))
        for offset in (9, 10, 34, 35)
    ]
    result = retrieve(
        spark,
        [view],
        ["stats:v"],
        make_df(spark, entity_rows, "id int, k bigint, event_timestamp timestamp"),
    )
    assert_rows_equal(
        result.to_df().select("id", "stats__v"),
        [(9, None), (10, 7.0), (34, 7.0), (35, None)],
    )


def test_accepts_pandas_input_and_converts_to_each_output_format(spark, view):
    job = retrieve(
        spark,
        [view],
        ["stats:v"],
        pd.DataFrame({"k": [3], "event_timestamp": [hour(11)]}),
    )
    expected = {"event_timestamp": [hour(11)], "k": [3], "stats__v": [7.0]}
    assert job.to_df() is job.to_df()
    assert job.to_dict() == job.to_arrow().to_pydict() == expected
    assert job.to_pandas()["stats__v"].tolist() == [7.0]


def test_supports_pandas_on_spark_input_and_output(spark, view):
    entities = make_df(spark, [(1, 3, hour(11))], ENTITY_SCHEMA).pandas_api()
    result = retrieve(spark, [view], ["stats:v"], entities).to_pandas_on_spark()
    assert type(result) is type(entities)
    assert_rows_equal(result.to_spark(), [(hour(11), 1, 3, 7.0)])


@pytest.mark.parametrize("rows", ["SELECT * FROM requests", [{"k": 1}], None])
def test_rejects_non_dataframe_entity_rows(spark, rows):
    with pytest.raises(
        ValueError, match="expected a Spark, pandas or pandas-on-Spark data frame"
    ):
        retrieve(spark, [make_view("unread")], ["stats:v"], rows)


def test_infers_and_logs_event_timestamp_column(spark, view, caplog):
    entities = make_df(
        spark,
        [(3, date(2030, 1, 1), hour(10))],
        "k bigint, due date, opened timestamp_ntz",
    )
    with caplog.at_level(logging.INFO, "everthen"):
        job = retrieve(spark, [view], ["stats:v"], entities)
    assert job.event_timestamp_column == "opened" and "using opened" in caplog.text
    assert_rows_equal(job.to_df(), [(hour(10), 3, date(2030, 1, 1), 7.0)])


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("k bigint, due date", "exactly one timestamp"),
        ("k bigint, opened timestamp, closed timestamp_ntz", "exactly one timestamp"),
        ("k bigint, event_timestamp string", "must hold times"),
        ("id bigint, event_timestamp timestamp", r"lack the columns \['k'\]"),
        (
            "k bigint, event_timestamp timestamp, stats__v int",
            "two columns named 'stats__v'",
        ),
    ],
)
def test_rejects_invalid_entity_schema_before_reading_sources(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        retrieve(
            spark,
            [make_view("/no/such/source")],
            ["stats:v"],
            make_df(spark, [], schema),
        )


def test_retrieval_reads_sources_lazily(spark, tmp_path):
    job = retrieve(
        spark,
        [make_view(tmp_path / "later")],
        ["stats:v"],
        make_df(spark, [(1, 3, hour(10))], ENTITY_SCHEMA),
    )
    append_parquet_file(tmp_path / "later", HISTORY)
    assert job.to_dict()["stats__v"] == [7.0]


def test_on_demand_view_resolves_unrequested_inputs(spark, view):
    scaled_view = OnDemandView(
        "scaled",
        ["stats:v", "id"],
        [Feature("product", LongType())],
        lambda c: {"product": c["stats:v"] * c["id"]},
    )
    entities = make_df(spark, [(2, 3, hour(10)), (3, 9, hour(10))], ENTITY_SCHEMA)
    job = retrieve(spark, [view, scaled_view], ["scaled:product"], entities)
    assert job.on_demand_views == [scaled_view] and job.to_df().dtypes[3:] == [
        ("scaled__product", "bigint")
    ]
    assert_rows_equal(job.to_df().select("id", "scaled__product"), [(2, 14), (3, None)])


def test_export_reports_metrics_and_overwrites_previous_output(spark, view, tmp_path):
    entities = make_df(
        spark,
        [(1, 2, hour(10)), (2, 3, hour(10)), (3, 9, hour(10)), (4, 5, hour(10))],
        ENTITY_SCHEMA,
    )
    path = str(tmp_path / "export")
    metrics = retrieve(spark, [view], ["stats:v"], entities).export_with_metrics(path)
    assert_rows_equal(metrics, [("stats__v", 4, 3, 2, 0.5)])
    assert_rows_equal(
        retrieve(spark, [view], ["stats:v"], entities.where("id = 2")).export(path),
        [(hour(10), 2, 3, 7.0)],
    )


@pytest.mark.parametrize("dtype", ["timestamp_ntz", "timestamp"])
def test_pushes_down_time_range_and_prunes_columns(spark, configure, tmp_path, dtype):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    path = append_parquet_file(
        tmp_path,
        [],
        f"k bigint, event_timestamp {dtype}, created {dtype}, v double, unwanted string",
    )
    features = [Feature("v", DoubleType()), Feature("unwanted", StringType())]
    view = replace(make_view(path, ttl=DAY), features=features)
    entities = make_df(spark, [(1, 1, hour(30)), (2, 1, hour(50))], ENTITY_SCHEMA)
    plan = physical_plan(retrieve(spark, [view], ["stats:v"], entities).to_df())
    assert re.search(r"GreaterThanOrEqual\(event_timestamp,2024-01-01[T ]06:00", plan)
    assert re.search(r"LessThanOrEqual\(event_timestamp,2024-01-03[T ]02:00", plan)
    assert "unwanted" not in plan


def test_prunes_date_partitions(spark, tmp_path):
    df = make_df(spark, [(1, hour(24 * day + 1), None, float(day)) for day in range(9)])
    df.withColumn("day", to_date("event_timestamp")).write.partitionBy("day").parquet(
        str(tmp_path / "days")
    )
    # Put a corrupt file in a partition that the retrieval should prune.
    (tmp_path / "days" / "day=2024-01-08" / "zz.parquet").write_text("not Parquet")
    view = make_view(tmp_path / "days", ttl=DAY)
    view = replace(view, source=replace(view.source, date_partition_column="day"))
    entities = make_df(spark, [(1, 1, datetime(2024, 1, 4))], ENTITY_SCHEMA)
    assert retrieve(spark, [view], ["stats:v"], entities).to_dict()["stats__v"] == [2.0]


def test_views_with_same_keys_share_one_shuffle_without_join(spark, view):
    views = [view, replace(view, name="other", ttl=None)]
    entities = make_df(spark, [(1, 1, hour(30))], ENTITY_SCHEMA)
    plan = physical_plan(
        retrieve(spark, views, ["stats:v", "other:v"], entities).to_df()
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_large_input_plan_scans_source_twice_and_prunes_entity_columns(
    spark, as_if_large, tmp_path
):
    view = make_view(
        append_parquet_file(
            tmp_path / "history",
            [(1, hour(offset), None, float(offset)) for offset in range(300)],
        )
    )
    entity_rows = [(1, hour(offset), "text") for offset in range(100, 300)]
    schema = "k bigint, event_timestamp timestamp_ntz, body string"
    entities = spark.read.parquet(
        append_parquet_file(tmp_path / "entities", entity_rows, schema)
    )
    result = retrieve(spark, [view], ["stats:v"], entities).to_df().select("stats__v")
    scans = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(result))
    assert sorted("v#" in columns for columns in scans) == [
        False,
        True,
        True,
    ] and "body" not in str(scans)
    assert_rows_equal(result, [(float(offset),) for offset in range(100, 300)])


@pytest.mark.parametrize("hot_keys", [[], [{"k": 1}, {"k": 9}]])
@pytest.mark.parametrize(
    "times", [range(100, 300), [150] * 200], ids=["spread", "one instant"]
)
def test_declared_hot_keys_skip_sampling(
    spark, as_if_large, monkeypatch, tmp_path, hot_keys, times
):
    monkeypatch.delattr("everthen.operators.asof.plan_slices")
    path = append_parquet_file(
        tmp_path / "history",
        [(1, hour(offset), None, float(offset)) for offset in range(0, 300, 30)],
    )
    entities = make_df(
        spark,
        [(1, hour(offset)) for offset in times],
        "k int, event_timestamp timestamp_ntz",
    )
    result = (
        retrieve(spark, [make_view(path, hot_keys=hot_keys)], ["stats:v"], entities)
        .to_df()
        .select("stats__v")
    )
    assert_rows_equal(result, [(offset - offset % 30.0,) for offset in times])
