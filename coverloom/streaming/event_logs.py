"""Stateless streams that append messages to logs, regardless of how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverloom.operators import decoding, monitoring
from coverloom.schemas import TABLES
from coverloom.sources.endpoints import Endpoint
from coverloom.streaming.runner import start_append_stream


def start_routing(
    spark: SparkSession,
    topics: Endpoint,
    queue: Endpoint,
    sink: Endpoint,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Subscribe to the topics and the queue, and log every message as a typed change.

    Malformed messages are logged too, with the error and the raw payload.
    """
    changes_df = decoding.route(
        topics.stream(spark, TABLES["topic_messages"]),
        queue.stream(spark, TABLES["queue_messages"]),
    )
    return start_append_stream(changes_df, sink, checkpoint, interval)


def start_metrics(
    records: DataFrame, sink: Endpoint, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Log a row of metrics for every full event."""
    events_df = decoding.full_events(records, decoding.PLAN_OUTLINE_SCHEMA)
    return start_append_stream(
        monitoring.event_metrics(events_df), sink, checkpoint, interval
    )


def start_alerts(
    records: DataFrame, sink: Endpoint, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Log an alert for every created plan that fails a data quality check."""
    events_df = decoding.full_events(records, decoding.PLAN_OUTLINE_SCHEMA)
    return start_append_stream(
        monitoring.quality_alerts(events_df), sink, checkpoint, interval
    )
