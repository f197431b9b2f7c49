"""Decode change events from :mod:`coverloom.envelopes`, for both batch and streaming DataFrames.

Parsing cost grows with the number of fields, so callers can pass a narrower ``plan_schema``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from coverloom.envelopes import (
    COMPACT_TOPICS,
    COMPACT_TYPE_OPERATIONS,
    FULL_TOPIC_OPERATIONS,
    QUEUE_TYPE_OPERATIONS,
)
from coverloom.functions.strict_json import with_parsed_json
from coverloom.schemas import (
    AMOUNTS,
    COST_SHARE,
    DATE,
    INT,
    LINK,
    PLAN,
    STRING,
    get_field_types,
    record,
)
from coverloom.sources.frames import union_all

# Plan-level fields, the unparsed creation date, and a minimal link schema for counting links.
PLAN_OUTLINE_SCHEMA = record(
    org=STRING,
    object_id=STRING,
    plan_type=STRING,
    creation_date=STRING,
    plan_cost_shares=AMOUNTS,
    linked_plan_services=ArrayType(record(object_type=STRING)),
)
_COMPACT_EVENT_SCHEMA = record(
    eventType=STRING,
    planId=STRING,
    entityId=STRING,
    plan_type=STRING,
    organization=STRING,
    creation_date=STRING,
    plan_cost_shares=AMOUNTS,
    servicesCount=INT,
    updates=PLAN_OUTLINE_SCHEMA,
)
_COMPACT_PLAN_ID = "coalesce(nullif(event.planId, ''), nullif(event.entityId, ''))"


def header_value_sql(name: str) -> str:
    """Return a SQL expression for the value of a record's first header with the given name."""
    return f"get(filter(headers, each -> each.header_key = '{name}'), 0).header_value"


def full_events(records: DataFrame, plan_schema: StructType = PLAN) -> DataFrame:
    """Decode records from the full topics, adding ``operation``, ``is_readable`` and ``plan``."""
    full_records = records.filter(F.col("topic").isin(*FULL_TOPIC_OPERATIONS))
    return with_parsed_json(
        full_records, "msg_value", record(plan=plan_schema), "event"
    ).selectExpr(
        "* EXCEPT (event)",
        f"{_map_lookup_sql('topic', FULL_TOPIC_OPERATIONS)} AS operation",
        "event IS NOT NULL AS is_readable",
        "event.plan",
    )


def compact_events(records: DataFrame) -> DataFrame:
    """Decode plan events from the compact topics, adding ``operation``, ``plan_id`` and ``fields``.

    Create and update events use different field names; ``fields`` normalizes them to one schema,
    with nulls for absent values. The event type in the header takes precedence over the one in
    the payload.
    """
    compact_records = records.filter(F.col("topic").isin(*COMPACT_TOPICS))
    events = with_parsed_json(
        compact_records, "msg_value", _COMPACT_EVENT_SCHEMA, "event"
    ).selectExpr(
        "*",
        f"{_compact_operation_sql()} AS operation",
        f"{_COMPACT_PLAN_ID} AS plan_id",
    )
    field_sources = {
        "plan_type": ("event.plan_type", "event.updates.plan_type"),
        "organization": ("event.organization", "event.updates.org"),
        "creation_date": ("event.creation_date", "event.updates.creation_date"),
        **{
            name: (
                f"event.plan_cost_shares.{name}",
                f"event.updates.plan_cost_shares.{name}",
            )
            for name in AMOUNTS.names
        },
        "services_count": (
            "event.servicesCount",
            "array_size(event.updates.linked_plan_services)",
        ),
    }
    field_exprs = [
        f"CASE operation WHEN 'create' THEN {create_expr} WHEN 'update' THEN {update_expr} END AS {name}"
        for name, (create_expr, update_expr) in field_sources.items()
    ]
    plan_events = events.filter("operation IS NOT NULL")
    return plan_events.selectExpr(
        "* EXCEPT (event)", f"struct({', '.join(field_exprs)}) AS fields"
    )


def queue_messages(messages: DataFrame, plan_schema: StructType = PLAN) -> DataFrame:
    """Decode queue messages, adding ``message_type``, ``is_readable`` and ``plan``."""
    return with_parsed_json(
        messages, "body", record(type=STRING, document=plan_schema), "message"
    ).selectExpr(
        "* EXCEPT (message)",
        "message.type AS message_type",
        "message IS NOT NULL AS is_readable",
        "message.document AS plan",
    )


def extract_index_commands(
    messages: DataFrame, plan_schema: StructType = PLAN
) -> DataFrame:
    """Filter :func:`queue_messages` to the PUT and DELETE messages that have a plan id."""
    decoded = queue_messages(messages, plan_schema)
    return decoded.filter(
        f"message_type IN {tuple(QUEUE_TYPE_OPERATIONS)} AND plan.object_id <> ''"
    )


def route(records: DataFrame, queue: DataFrame) -> DataFrame:
    """Normalize all topic records and queue messages to a common change event schema.

    ``op`` is ``create``, ``update`` or ``delete``; ``other`` for non-plan messages; or ``invalid``,
    in which case ``error`` holds the reason and ``payload`` holds the raw message.
    """
    events = union_all([_route_topic_records(records), _route_queue_messages(queue)])
    validated_df = events.selectExpr(
        "*",
        """CASE WHEN NOT is_readable THEN 'The message is not a JSON object'
            WHEN operation IS NOT NULL AND coalesce(plan_id, '') = ''
            THEN 'The message names no plan' END AS error""",
    )
    is_change = "error IS NULL AND operation IS NOT NULL"
    return validated_df.selectExpr(
        "channel",
        "msg_partition",
        "msg_position",
        "event_time",
        "if(error IS NULL, coalesce(operation, 'other'), 'invalid') AS op",
        *[
            f"if({is_change}, {name}, NULL) AS {name}"
            for name in ("plan_id", "plan", "updates")
        ],
        "error",
        "if(error IS NULL, NULL, payload) AS payload",
    )


def _route_topic_records(records: DataFrame) -> DataFrame:
    type_overrides = {
        "creation_date": DATE,
        "plan_cost_shares": COST_SHARE,
        "updates": PLAN,
        "plan": PLAN,
    }
    merged_schema = record(**get_field_types(_COMPACT_EVENT_SCHEMA) | type_overrides)
    events = with_parsed_json(records, "msg_value", merged_schema, "event")
    is_compact = f"topic IN {COMPACT_TOPICS}"
    operation = f"""if({is_compact},
        {_compact_operation_sql()}, {_map_lookup_sql("topic", FULL_TOPIC_OPERATIONS)})"""
    created_plan = f"""struct(
        event.organization AS org, {_COMPACT_PLAN_ID} AS object_id, string(NULL) AS object_type,
        event.plan_type, event.creation_date, event.plan_cost_shares,
        CAST(NULL AS {ArrayType(LINK).simpleString()}) AS linked_plan_services)"""
    return events.withColumn("operation", F.expr(operation)).selectExpr(
        "topic AS channel",
        "msg_partition",
        "msg_offset AS msg_position",
        "event_time",
        "msg_value AS payload",
        "event IS NOT NULL AS is_readable",
        "operation",
        f"if({is_compact}, {_COMPACT_PLAN_ID}, event.plan.object_id) AS plan_id",
        f"if({is_compact}, if(operation = 'create', {created_plan}, NULL), event.plan) AS plan",
        f"if({is_compact} AND operation = 'update', event.updates, NULL) AS updates",
    )


def _route_queue_messages(queue: DataFrame) -> DataFrame:
    return queue_messages(queue).selectExpr(
        "'queue' AS channel",
        "msg_seq AS msg_position",
        "enqueued_at AS event_time",
        "body AS payload",
        "is_readable",
        f"{_map_lookup_sql('message_type', QUEUE_TYPE_OPERATIONS)} AS operation",
        "plan.object_id AS plan_id",
        "plan",
    )


def _compact_operation_sql() -> str:
    return _map_lookup_sql(
        f"coalesce(nullif({header_value_sql('event-type')}, ''), event.eventType)",
        COMPACT_TYPE_OPERATIONS,
    )


def _map_lookup_sql(key_expr: str, mapping: dict[str, str]) -> str:
    pairs = ", ".join(f"'{key}', '{value}'" for key, value in mapping.items())
    return f"try_element_at(map({pairs}), {key_expr})"
