"""Queries that run each stream consumer until it has processed all available input."""

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.functions.dates import timestamp_literal
from coverloom.jobs.warehouse import open_warehouse
from coverloom.operators import decoding, encoding, monitoring, rollups, star
from coverloom.plans.workspace import RUN_DATE, create_store, read_published_messages
from coverloom.schemas import TABLES
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import new_folder
from coverloom.sources.store import Store
from coverloom.sources.tables import read_documents, stream_table, get_table_endpoint
from coverloom.streaming import (
    compact_index,
    event_logs,
    event_windows,
    live_costs,
    live_plans,
    node_index,
    service_links,
    summary_index,
    warehouse_sync,
)


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic and queue messages into one change stream, retaining malformed messages."""
    sources = [
        get_table_endpoint(data_dir, name)
        for name in ("topic_messages", "queue_messages")
    ]
    template_df = decoding.route(
        _empty_like_table(spark, "topic_messages"),
        _empty_like_table(spark, "queue_messages"),
    )
    changes = _collect_stream_output(
        "changes", partial(event_logs.start_routing, spark, *sources), template_df
    )
    return changes.select("channel", "msg_position", "op", "plan_id")


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one metrics row per full event."""
    template_df = monitoring.event_metrics(_empty_events(spark))
    return _collect_stream_output(
        "metrics",
        partial(event_logs.start_metrics, _stream_topic_messages(spark, data_dir)),
        template_df,
    )


def event_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each created plan that fails a data quality check."""
    template_df = monitoring.quality_alerts(_empty_events(spark))
    return _collect_stream_output(
        "alerts",
        partial(event_logs.start_alerts, _stream_topic_messages(spark, data_dir)),
        template_df,
    )


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the create, update, delete and invalid messages."""
    store = create_store(spark, "counters")
    summary_index.start_counters(
        _stream_topic_messages(spark, data_dir), store
    ).awaitTermination()
    return summary_index.read_counters(store)


def hourly_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event volume per topic, with duplicate delivery and late event metrics."""
    store = create_store(spark, "windows")
    event_windows.start(
        _stream_topic_messages(spark, data_dir), store
    ).awaitTermination()
    return event_windows.read(store)


def live_plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of active plans and the plan's cost shares at each create event."""
    store = create_store(spark, "live-plans")
    live_plans.start(_stream_topic_messages(spark, data_dir), store).awaitTermination()
    return live_plans.read(store)


def node_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parent/child node index from the queue messages."""
    index = create_store(spark, "node-index")
    node_index.start(_stream_queue_messages(spark, data_dir), index).awaitTermination()
    key_cols = ["root_id", "parent_id", "object_id", "relation"]
    value_cols = [
        "org",
        "object_type",
        "plan_type",
        "service_name",
        "deductible",
        "copay",
    ]
    return node_index.read(index).select(*key_cols, *value_cols)


def summary_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan and service summary index from the full events."""
    index = create_store(spark, "summary-index")
    summary_index.start(
        _stream_topic_messages(spark, data_dir), index
    ).awaitTermination()
    return summary_index.read(index)


def compact_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index of flat plan records from the compact events."""
    index = create_store(spark, "compact-index")
    compact_index.start(
        _stream_topic_messages(spark, data_dir), index
    ).awaitTermination()
    return compact_index.read(index)


def change_feed_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse, apply the change feed and return each plan's current version."""
    warehouse = open_warehouse(spark, new_folder(spark, "warehouse"))
    documents, changes = _read_snapshot_and_change_feed(spark, data_dir)
    warehouse_sync.run_initial_load(documents, warehouse)
    warehouse_sync.start(changes, warehouse).awaitTermination()
    return star.build_plan_overview(warehouse).select(
        "plan_id",
        "plan_version",
        "org_id",
        "plan_type_code",
        "total_cost_shares",
        "service_facts",
    )


def live_daily_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's daily cost aggregate, updated incrementally from the change feed."""
    store = create_store(spark, "daily-costs")
    live_costs.start_daily_costs(
        *_read_snapshot_and_change_feed(spark, data_dir), store
    ).awaitTermination()
    return store.read(live_costs.DAILY_COSTS)


def stream_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes whose cost is an outlier against the snapshot baseline for their plan type."""
    store = create_store(spark, "anomalies")
    live_costs.start_anomalies(
        *_read_snapshot_and_change_feed(spark, data_dir), store
    ).awaitTermination()
    return live_costs.read_anomalies(store)


def service_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that each change linked to or unlinked from its document."""
    store = create_store(spark, "service-links")
    service_links.start(
        *_read_snapshot_and_change_feed(spark, data_dir), store
    ).awaitTermination()
    return service_links.read(store).drop("changed_at")


def publish_service_events(
    spark: SparkSession,
    data_dir: str,
    sink: Endpoint | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish an event for each linked or unlinked service to a file sink and return the records.

    ``store`` defaults to a location inside the sink. Rerunning with the same ``sink`` and ``store``
    resumes from the last checkpoint.
    """
    sink = sink or Endpoint(new_folder(spark, "published"))
    table_store = Store(spark, store or sink.table("_store").path)
    service_links.start(
        *_read_snapshot_and_change_feed(spark, data_dir), table_store, sink=sink
    ).awaitTermination()
    return _read_published_records(spark, sink)


def publish_analytics_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish each plan type's cost statistics as an analytics event and return the records."""
    cost_stats = rollups.cost_trends(read_documents(spark, data_dir))
    event_time = timestamp_literal(datetime.combine(run_date, time()))
    sink = Endpoint(new_folder(spark, "published"))
    sink.publish(
        encoding.encode_analytics_events(cost_stats, F.col("plan_type"), event_time),
        "analytics",
        0,
    )
    return _read_published_records(spark, sink)


def _stream_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _stream_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "queue_messages")


def _read_snapshot_and_change_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir), stream_table(
        spark, data_dir, "plan_changes"
    )


def _empty_like_table(spark: SparkSession, like_table: str) -> DataFrame:
    return create_empty_df(spark, TABLES[like_table])


def _empty_events(spark: SparkSession) -> DataFrame:
    return decoding.full_events(
        _empty_like_table(spark, "topic_messages"), decoding.PLAN_OUTLINE_SCHEMA
    )


def _collect_stream_output(
    label: str, start: Callable[[Endpoint, str], StreamingQuery], template_df: DataFrame
) -> DataFrame:
    output_dir = new_folder(template_df.sparkSession, label)
    start(Endpoint(f"{output_dir}/rows"), f"{output_dir}/checkpoint").awaitTermination()
    return template_df.sparkSession.read.schema(template_df.schema).parquet(
        f"{output_dir}/rows"
    )


def _read_published_records(spark: SparkSession, sink: Endpoint) -> DataFrame:
    messages = read_published_messages(spark, sink, TABLES["topic_messages"])
    event_type = F.expr(decoding.header_value_sql("event-type")).alias("event_type")
    return messages.select(
        "topic", "msg_offset", "msg_key", event_type, "event_time", "msg_value"
    )
