"""Hourly event-time windows of volume per topic, with duplicate and lateness metrics.

There is no watermark, because late records are what is being measured. Processed events are kept
in a table instead of in executor state, and each batch recomputes only the windows it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.functions.dates import seconds_between
from coverloom.functions.text import digest
from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import filter_from_batch_start
from coverloom.schemas import LONG, DOUBLE, STRING, TIMESTAMP_NTZ, record
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.runner import start_merge_stream

WINDOWS = "hourly_windows"
LATE_AFTER_SECONDS = 60

_EVENT_DELIVERIES = "event_sightings"
_WINDOW_KEY = ["topic", "window_start"]
_EVENT_KEY = [*_WINDOW_KEY, "event_time", "content"]
_WINDOW_METRICS_SCHEMA = record(
    topic=STRING,
    window_start=TIMESTAMP_NTZ,
    deliveries=LONG,
    event_count=LONG,
    late_events=LONG,
    max_lag_seconds=DOUBLE,
)


def start(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start consuming all topics. Records with equal event time, key and value are duplicates."""
    store.partitions[WINDOWS] = bucket_by(store.spark, "window_start")
    window_start_expr = (
        "CAST(date(event_time) AS timestamp_ntz) + hour(event_time) * interval 1 hour"
    )
    deliveries = records.select(
        "topic",
        "event_time",
        F.expr(window_start_expr).alias("window_start"),
        digest(F.to_json(F.struct("msg_key", "msg_value"))).alias("content"),
        F.lit(1).alias("deliveries"),
        "logged_at",
    )
    return start_merge_stream(
        deliveries, store, "event_windows", _merge_batch, interval
    )


def read(store: Tables) -> DataFrame:
    """Return one row per topic and hour; empty until the first record is processed."""
    return store.read(WINDOWS, create_empty_df(store.spark, _WINDOW_METRICS_SCHEMA))


def _merge_batch(tables: Draft, deliveries: DataFrame) -> None:
    incoming_df = materialize(_aggregate_deliveries(deliveries))
    affected_windows_df = incoming_df.select("window_start").distinct()
    recent_df = filter_from_batch_start(
        tables.read(_EVENT_DELIVERIES, incoming_df), incoming_df, "window_start"
    )
    existing_df = lookup_join(
        recent_df,
        affected_windows_df,
        "window_start",
        ["event_time", "content"],
        "left_semi",
    )
    lag_seconds = seconds_between("event_time", "logged_at")
    metrics_df = (
        _aggregate_deliveries(incoming_df.unionByName(existing_df))
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("event_count"),
            F.count_if(lag_seconds > LATE_AFTER_SECONDS).alias("late_events"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append(_EVENT_DELIVERIES, incoming_df),
        lambda: tables.upsert(WINDOWS, metrics_df, _WINDOW_KEY),
    )


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*_EVENT_KEY).agg(
        F.sum("deliveries").alias("deliveries"), F.min("logged_at").alias("logged_at")
    )
