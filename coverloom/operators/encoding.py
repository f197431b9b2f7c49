"""Serialize changes into the message formats defined in :mod:`coverloom.envelopes`.

Events use the ``topic_messages`` schema and queue messages use the ``queue_messages`` schema,
so a directory of output files can be used in place of a broker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.envelopes import (
    ANALYTICS_TOPIC,
    PLANS_TOPIC,
    SOURCE_SERVICE,
    SERVICES_TOPIC,
)
from coverloom.functions.dates import epoch_millis, format_iso_millis
from coverloom.functions.plan import services_count
from coverloom.functions.strict_json import to_json_schema
from coverloom.schemas import COST_SHARE, PLAN

_CHANGE_TO_EVENT_COLUMNS = {
    "target_id": "msg_key",
    "request_id": "msg_offset",
    "received_at": "event_time",
}


def full_events(changes: DataFrame) -> DataFrame:
    """Encode each applied change from a request replay as a full event."""
    timestamp = format_iso_millis("event_time")
    value = _to_json_object(
        eventType=F.expr("concat('PLAN_', upper(outcome))"),
        timestamp=timestamp,
        planId=F.expr("if(outcome = 'deleted', msg_key, NULL)"),
        plan=_plan_json(),
    )
    headers = {"event-source": F.lit(SOURCE_SERVICE), "event-time": timestamp}
    events = changes.withColumnsRenamed(_CHANGE_TO_EVENT_COLUMNS)
    return _build_topic_records(
        events, F.expr("concat('plan-', outcome)"), value, headers
    )


def compact_events(changes: DataFrame) -> DataFrame:
    """Encode each applied change from a request replay as a compact event."""
    created_fields = {
        "planType": F.col("plan.plan_type"),
        "organization": F.col("plan.org"),
        "creationDate": F.col("plan.creation_date"),
        "planCostShares": F.col("plan.plan_cost_shares").cast(
            to_json_schema(COST_SHARE)
        ),
        "servicesCount": services_count("plan"),
    }
    payload = {
        "eventType": F.expr("concat('plan.', outcome)"),
        "planId": F.col("msg_key"),
        **{
            name: F.when(F.expr("outcome = 'created'"), value)
            for name, value in created_fields.items()
        },
        "updates": F.when(F.expr("outcome = 'updated'"), _updates_json()),
    }
    events = changes.withColumnsRenamed(_CHANGE_TO_EVENT_COLUMNS)
    return _build_compact_records(
        events, PLANS_TOPIC, payload, F.expr("concat(outcome, 'At')")
    )


def service_events(link_changes: DataFrame) -> DataFrame:
    """Encode each service link or unlink as a compact event, keyed by service ID.

    The input must include ``msg_offset``. A row with ``is_withdrawn`` set retracts an earlier event.
    """
    events = link_changes.withColumnsRenamed(
        {"service_id": "msg_key", "changed_at": "event_time"}
    )
    payload = {
        "eventType": F.col("event_type"),
        "documentId": F.col("doc_id"),
        "changeId": F.col("change_id"),
        "withdrawn": F.col("is_withdrawn"),
    }
    return _build_compact_records(events, SERVICES_TOPIC, payload, F.lit("changedAt"))


def encode_analytics_events(
    df: DataFrame, key: Column, event_time: Column
) -> DataFrame:
    """Encode each row of any DataFrame as a compact event, with its columns as JSON properties."""
    events = df.withColumns(
        {
            "msg_key": key,
            "msg_offset": F.monotonically_increasing_id(),
            "event_time": event_time,
        }
    )
    payload = {name: F.col(name) for name in df.columns}
    payload["eventType"] = F.lit("analytics.event")
    return _build_compact_records(events, ANALYTICS_TOPIC, payload, F.lit("timestamp"))


def queue_messages(changes: DataFrame) -> DataFrame:
    """Encode each applied change from a request replay as an index queue message."""
    body = _to_json_object(
        seq=F.col("request_id"),
        type=F.expr("if(outcome = 'deleted', 'DELETE', 'PUT')"),
        document=_plan_json(),
    )
    return changes.select("request_id", "received_at", body).toDF(
        "msg_seq", "enqueued_at", "body"
    )


def _plan_json() -> Column:
    return F.col("plan").cast(to_json_schema(PLAN))


def _updates_json() -> Column:
    """Return the plan with null links as an empty array, since an omitted list means unchanged."""
    links = F.expr("coalesce(plan.linked_plan_services, array())")
    return (
        F.col("plan")
        .withField("linked_plan_services", links)
        .cast(to_json_schema(PLAN))
    )


def _to_json_object(**properties: Column) -> Column:
    fields = [value.alias(name) for name, value in properties.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def _build_compact_records(
    events: DataFrame, topic: str, payload: dict[str, Column], timestamp_key: Column
) -> DataFrame:
    timestamp = format_iso_millis("event_time")
    envelope = {
        "entityId": F.col("msg_key"),
        "timestamp": timestamp,
        "source": F.lit(SOURCE_SERVICE),
        "metadata": F.create_map(timestamp_key, timestamp),
    }
    correlation_id = F.concat(F.lit("evt-"), epoch_millis("event_time"))
    headers = {"event-type": payload["eventType"], "correlation-id": correlation_id}
    return _build_topic_records(
        events, F.lit(topic), _to_json_object(**payload | envelope), headers
    )


def _build_topic_records(
    events: DataFrame, topic: Column, value: Column, headers: dict[str, Column]
) -> DataFrame:
    header_structs = [
        F.struct(F.lit(name).alias("header_key"), header_value.alias("header_value"))
        for name, header_value in headers.items()
    ]
    return events.select(
        topic.alias("topic"),
        F.lit(0).alias("msg_partition"),
        "msg_offset",
        "event_time",
        F.col("event_time").alias("logged_at"),
        "msg_key",
        value.alias("msg_value"),
        F.array(*header_structs).alias("headers"),
    )
