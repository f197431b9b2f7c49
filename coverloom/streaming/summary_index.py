"""The full-event consumer: a summary row per plan and a child row per service, with monitoring.

A plan's events are spread across three topics, so they are ordered by the producer's event time
rather than by offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from coverloom.operators import monitoring
from coverloom.operators.decoding import PLAN_OUTLINE_SCHEMA, full_events
from coverloom.operators.nodes import build_summary_rows
from coverloom.schemas import AMOUNTS, TABLES, STRING, get_field_types, record
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.arrivals import get_latest_updates
from coverloom.streaming.runner import start_merge_stream

SUMMARIES = "plan_summaries"
METRICS = "event_metrics"
ALERTS = "quality_alerts"
COUNTERS = "event_counters"
_POSITIONS = "summary_positions"

_LINK = record(
    object_type=STRING,
    linked_service=record(object_id=STRING, service_name=STRING),
    planservice_cost_shares=AMOUNTS,
)
_PLAN = record(
    **get_field_types(PLAN_OUTLINE_SCHEMA) | {"linked_plan_services": ArrayType(_LINK)}
)


def start(
    records: DataFrame, index: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates summaries, per-event metrics, alerts and counters atomically."""
    for table_name in (_POSITIONS, SUMMARIES):
        index.partitions[table_name] = bucket_by(index.spark, "plan_id")
    events = full_events(records, _PLAN).drop("msg_key", "msg_value", "headers")
    return start_merge_stream(events, index, "summary_index", _merge_batch, interval)


def start_counters(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that only counts created, updated, deleted and errored messages."""
    events = full_events(records, record(object_id=STRING))
    projected_events = events.select("operation", "event_time", "is_readable", "plan")
    return start_merge_stream(
        projected_events, store, "event_counters", _update_counters, interval
    )


def read(index: Tables) -> DataFrame:
    """Return the summary rows, or an empty DataFrame for a new index."""
    return index.read(
        SUMMARIES, build_summary_rows(create_empty_df(index.spark, _PLAN))
    )


def read_counters(store: Tables) -> DataFrame:
    """Return the counters as a single row. All counts are 0 before the first message."""
    if COUNTERS in store.written:
        return store.read(COUNTERS)
    return monitoring.event_counters(
        full_events(create_empty_df(store.spark, TABLES["topic_messages"]))
    )


def _merge_batch(tables: Draft, batch: DataFrame) -> None:
    events = materialize(batch)
    run_concurrently(
        tables.spark,
        lambda: _update_summaries(tables, events),
        lambda: tables.append(METRICS, monitoring.event_metrics(events)),
        lambda: tables.append(ALERTS, monitoring.quality_alerts(events)),
        lambda: _update_counters(tables, events),
    )


def _update_summaries(tables: Draft, events: DataFrame) -> None:
    states = events.filter("plan.object_id <> ''").selectExpr(
        "plan.object_id AS plan_id",
        "struct(event_time, topic, msg_partition, msg_offset) AS position",
        "if(operation = 'delete', NULL, plan) AS plan",
    )
    latest_updates = get_latest_updates(
        states, tables, _POSITIONS, "plan_id", "position"
    )
    summary_rows = build_summary_rows(
        latest_updates.filter("plan IS NOT NULL").select("plan.*")
    )
    run_concurrently(
        tables.spark,
        lambda: tables.upsert(_POSITIONS, latest_updates.drop("plan"), ["plan_id"]),
        lambda: tables.upsert(SUMMARIES, summary_rows, ["plan_id"], latest_updates),
    )


def _update_counters(tables: Draft, events: DataFrame) -> None:
    batch_counters = monitoring.event_counters(events)
    all_counters = tables.read(COUNTERS, batch_counters).unionByName(batch_counters)
    tables.replace(COUNTERS, monitoring.merge_counters(all_counters))
