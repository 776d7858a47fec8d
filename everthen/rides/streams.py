"""Streaming jobs for the ride service. Each processes all available data, stops, and returns its output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from everthen.definitions import CREATED, EVENT_TIME, FileSource, StreamSource
from everthen.functions.columns import union_by_name
from everthen.functions.times import DAY
from everthen.plans.serving import unpivot_features
from everthen.rides import sql
from everthen.rides.repository import (
    DRIVER_FEATURES,
    NOW,
    driver_stats_view,
    create_store,
    repository,
    stream,
    table,
)
from everthen.session import new_shared_path
from everthen.sources.offline import read_view
from everthen.sources.table import ParquetTable
from everthen.streaming.expiry import ExpiryMonitor
from everthen.streaming.hourly import ROW_COUNT_COLUMN, HourlyAggregates, HourlyFeatures
from everthen.streaming.ingestion import (
    ingest_messages,
    log_messages,
    quarantine_messages,
)
from everthen.streaming.retrieval import start_streaming_retrieval
from everthen.streaming.serving import StreamServing, WriteOutcomes


def _messages_sql(view: str) -> str:
    """Build a subquery that parses a view's messages into typed columns, with a rejection `reason` if invalid."""
    source = sql.SOURCES[view]
    sql_types = {"conv_rate": "FLOAT", "acc_rate": "FLOAT", "avg_daily_trips": "BIGINT"}
    sql_types |= {"pickups": "INT", "open_requests": "INT"}

    def parse_timestamp(name: str) -> str:
        pattern = (
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
        )
        return f"""CASE WHEN regexp_full_match(upper(doc->>'{name}'), '{pattern}')
            THEN make_timestamp(epoch_us(try_cast(upper(doc->>'{name}') AS TIMESTAMPTZ))) END AS {name}"""

    def parse_number(name: str) -> str:
        dtype = sql_types.get(name, "DOUBLE")
        json_types = "'BIGINT', 'UBIGINT'" + ("" if "INT" in dtype else ", 'DOUBLE'")
        return f"CASE WHEN json_type(doc, '{name}') IN ({json_types}) THEN try_cast(doc->>'{name}' AS {dtype}) END AS {name}"

    def is_malformed(name: str) -> str:
        return f"(json_type(doc, '{name}') <> 'NULL' AND {name} IS NULL)"

    return f"""(
    SELECT *, {parse_timestamp("event_timestamp")}, {parse_timestamp("created")}, {", ".join(map(parse_number, source.features))}, CASE
        WHEN {" OR ".join(f"{key} IS NULL" for key in source.keys)} THEN 'null_key'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN event_timestamp IS NULL OR {is_malformed("created")} THEN 'bad_time'
        WHEN {" OR ".join(map(is_malformed, source.features))} THEN 'bad_value' END AS reason
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM feature_messages WHERE view_name = '{view}'))"""


_GOOD_DRIVER_MESSAGES = sql.select_valid_driver_rows(
    _messages_sql("driver_hourly_stats"), "reason IS NULL"
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the driver view with a stream source, which starts ingestion, and return its online table."""
    view = replace(
        driver_stats_view(data_dir), stream_source=stream(data_dir, "feature_messages")
    )
    store = create_store(spark, view)
    store.ingestion(view).awaitTermination()
    return store.online_table(view).read()


STREAM_INGEST_SQL = f"FROM {sql.select_latest_driver_rows(_GOOD_DRIVER_MESSAGES)}"


def stream_ingest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a single message stream to all three online tables and return their features in long format."""
    views = repository(data_dir).online_views
    store = create_store(spark, *views)
    base_path = new_shared_path(spark, "ingestion")
    tables = [store.online_table(view) for view in views]
    quarantine = ParquetTable(spark, f"{base_path}/quarantine")
    ingest_messages(
        stream(data_dir, "feature_messages"),
        tables,
        quarantine,
        f"{base_path}/checkpoint",
    ).awaitTermination()
    return union_by_name(
        unpivot_features(online_table.read(), online_table.view, [EVENT_TIME])
        for online_table in tables
    )


STREAM_INGEST_VIEWS_SQL = sql.union(f"""
    SELECT view_name, concat_ws('|', {", ".join(source.keys)}) AS entity_key, '{name}' AS feature_name,
        {name}::DOUBLE AS value, event_timestamp
    FROM {_messages_sql(view)} WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_key ORDER BY {source._replace(time="event_timestamp", created="created").newest_first}) = 1
    """ for view, source in sql.ONLINE_SOURCES.items() for name in source.features)


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against its target view and quarantine invalid ones with a rejection reason."""
    base_path = new_shared_path(spark, "quarantine")
    quarantine = ParquetTable(spark, f"{base_path}/messages")
    messages = stream(data_dir, "feature_messages")
    views = repository(data_dir).online_views
    quarantine_messages(
        messages, views, quarantine, f"{base_path}/checkpoint"
    ).awaitTermination()
    return quarantine.read().select("message_id", "view_name", "payload", "reason")


STREAM_MESSAGE_QUARANTINE_SQL = sql.union(
    [
        f"""SELECT message_id, view_name, payload, 'unknown_view' AS reason FROM feature_messages
        WHERE view_name IS NULL OR view_name NOT IN {tuple(sql.ONLINE_SOURCES)}""",
        *(
            f"SELECT message_id, view_name, payload, reason FROM {_messages_sql(view)} WHERE reason IS NOT NULL"
            for view in sql.ONLINE_SOURCES
        ),
    ]
)


def stream_to_offline_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the driver messages to a date-partitioned offline source, storing each version exactly once."""
    base_path = new_shared_path(spark, "message-log")
    source = FileSource(
        f"{base_path}/rows", EVENT_TIME, CREATED, date_partition_column="event_date"
    )
    view = replace(driver_stats_view(data_dir), source=source)
    log_messages(
        spark, stream(data_dir, "feature_messages"), view, f"{base_path}/checkpoint"
    ).awaitTermination()
    return read_view(spark, view)


STREAM_TO_OFFLINE_SOURCE_SQL = f"SELECT DISTINCT * FROM {_GOOD_DRIVER_MESSAGES}"


def stream_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ride requests with their drivers' point-in-time statistics as they arrive."""
    base_path = new_shared_path(spark, "enriched")
    output = ParquetTable(spark, f"{base_path}/rows")
    requests = stream(data_dir, "ride_requests")
    job = start_streaming_retrieval(
        requests,
        repository(data_dir),
        DRIVER_FEATURES,
        output,
        f"{base_path}/checkpoint",
    )
    job.awaitTermination()
    return output.read()


STREAM_RETRIEVAL_SQL = f"""
SELECT e.event_timestamp, e.request_id, e.driver_id, e.completed, {sql.DRIVER_FEATURES}
FROM ride_requests e {sql.join_as_of()}
"""


def stream_online_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming lookups from the driver table, reflecting the writes received up to each request time."""
    job = StreamServing(
        stream(data_dir, "driver_writes"),
        stream(data_dir, "online_lookups"),
        table(spark, data_dir, "online_drivers"),
        new_shared_path(spark, "serving"),
        driver_stats_view(data_dir),
        lookup_ids=["lookup_id", "pos"],
        received_at="received_at",
        asked_at="requested_at",
    )
    job.start().awaitTermination()
    return job.read()


STREAM_ONLINE_SERVING_SQL = f"""
SELECT lookup_id, pos, e.driver_id, event_timestamp IS NOT NULL AS found,
    event_timestamp, conv_rate, acc_rate, avg_daily_trips
FROM online_lookups e
LEFT JOIN (SELECT {sql.DRIVER_COLUMNS}, received_at FROM driver_writes
           UNION ALL SELECT {sql.DRIVER_COLUMNS}, TIMESTAMP '-infinity' FROM online_drivers) seen
    ON seen.driver_id = e.driver_id AND received_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY lookup_id, pos ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
"""


def stream_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each streamed driver upsert as inserted, updated or ignored."""
    writes = stream(data_dir, "driver_writes")
    base_path = new_shared_path(spark, "outcomes")
    job = WriteOutcomes(
        spark,
        writes,
        base_path,
        driver_stats_view(data_dir),
        write_id="write_id",
        received_at="received_at",
    )
    job.start().awaitTermination()
    return job.read()


STREAM_WRITE_OUTCOMES_SQL = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY driver_id ORDER BY {sql.LATEST_FIRST_ORDER}) AS place
    FROM (SELECT DISTINCT * FROM driver_writes))
SELECT write_id, driver_id,
    CASE WHEN count(*) OVER earlier = 0 THEN 'inserted'
         WHEN place < min(place) OVER earlier THEN 'updated' ELSE 'ignored' END AS outcome,
    max(event_timestamp) OVER earlier AS held_timestamp
FROM ranked
WINDOW earlier AS (
    PARTITION BY driver_id ORDER BY received_at, write_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def build_ingestion_metrics_job(
    spark: SparkSession, writes: StreamSource, path: str
) -> HourlyAggregates:
    """Build the job for `stream_ingest_metrics`. A write is late if it arrives more than a day after its event time."""
    return HourlyAggregates(
        spark,
        writes,
        path,
        keys=[],
        time="received_at",
        inputs={
            **{
                name: col(name)
                for name in ("write_id", "batch_id", "driver_id", EVENT_TIME)
            },
            "is_late": col("received_at") > col(EVENT_TIME) + lit(DAY),
        },
        aggregates={
            "rows_received": F.sum(ROW_COUNT_COLUMN),
            "writes": count_distinct("write_id"),
            "batches": count_distinct("batch_id"),
            "distinct_keys": count_distinct("driver_id"),
            "late_writes": count_distinct(when(col("is_late"), col("write_id"))),
            "newest_ts": F.max(EVENT_TIME),
        },
    )


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion metrics per arrival hour: write volume, redeliveries, distinct keys and late writes."""
    job = build_ingestion_metrics_job(
        spark, stream(data_dir, "driver_writes"), new_shared_path(spark, "progress")
    )
    job.start().awaitTermination()
    return job.read()


STREAM_INGEST_METRICS_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS rows_received, count(DISTINCT write_id) AS writes,
    count(DISTINCT batch_id) AS batches, count(DISTINCT driver_id) AS distinct_keys,
    count(DISTINCT write_id) FILTER (received_at > event_timestamp + INTERVAL 24 HOUR) AS late_writes,
    max(event_timestamp) AS newest_ts
FROM driver_writes GROUP BY hour_start
"""


def hourly_offers(
    spark: SparkSession, requests: StreamSource, path: str
) -> HourlyFeatures:
    """Build the job for `stream_hourly_stats`. Each offer is counted once and is completed if any of its rows is."""
    offer_count = count_distinct("request_id")
    completed_count = count_distinct(when(col("completed"), col("request_id")))
    return HourlyFeatures(
        spark,
        requests,
        path,
        keys=["driver_id"],
        time=EVENT_TIME,
        inputs={name: col(name) for name in ("request_id", "completed")},
        aggregates={
            "offers": offer_count,
            "completed_offers": completed_count,
            "completion_rate": completed_count / offer_count,
        },
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into a feature source of hourly offers and completions per driver."""
    job = hourly_offers(
        spark,
        stream(data_dir, "ride_requests"),
        new_shared_path(spark, "hourly-offers"),
    )
    job.start().awaitTermination()
    return job.read()


STREAM_HOURLY_STATS_SQL = """
SELECT driver_id, date_trunc('hour', r.event_timestamp) + INTERVAL 1 HOUR AS event_timestamp,
    count(DISTINCT request_id) AS offers, count(DISTINCT request_id) FILTER (completed) AS completed_offers,
    completed_offers / offers AS completion_rate
FROM ride_requests r WHERE driver_id IS NOT NULL AND r.event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def stream_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in zone updates up to `NOW` that exceeded the TTL, leaving retrievals without a match."""
    view = repository(data_dir).view("zone_conditions")
    monitor = ExpiryMonitor(
        spark,
        stream(data_dir, "zone_conditions"),
        new_shared_path(spark, "expiry"),
        view,
    )
    monitor.start().awaitTermination()
    return monitor.alerts(NOW)


STREAM_EXPIRY_ALERTS_SQL = f"""
SELECT zone_id, observed_at AS last_observed_at, observed_at + INTERVAL 12 HOUR AS expired_after,
    lead(observed_at) OVER (PARTITION BY zone_id ORDER BY observed_at) AS resumed_at
FROM (SELECT DISTINCT zone_id, observed_at FROM zone_conditions WHERE zone_id IS NOT NULL AND observed_at <= {sql.NOW})
QUALIFY coalesce(resumed_at, {sql.NOW}) > expired_after
"""
