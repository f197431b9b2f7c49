"""Compact-event consumer that maintains one flat record per plan.

A create replaces the record, an update overwrites the fields it provides and is dropped if there
is no record, and a delete removes the record. The result depends only on the plan's latest create
or delete and on each field's latest update. These are max aggregates, so they can be partially
aggregated in each task and merged into the streaming state idempotently and in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.operators.decoding import compact_events
from coverloom.schemas import TABLES
from coverloom.sources.frames import create_empty_df
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.runner import start_merge_stream

_STATE = "compact_records"
_FIELDS = (
    "plan_type",
    "organization",
    "creation_date",
    "deductible",
    "copay",
    "services_count",
)
_POSITION = "struct(logged_at, topic, msg_partition, msg_offset) AS position"


def start(
    records: DataFrame, index: Store, interval: str | None = None
) -> StreamingQuery:
    """Start consuming the compact topics. Invalid records are skipped."""
    index.partitions[_STATE] = bucket_by(index.spark, "plan_id")
    latest_aggs = [F.max(name).alias(name) for name in ("reset", *_FIELDS)]
    states = _events_to_state_updates(records).groupBy("plan_id").agg(*latest_aggs)
    return start_merge_stream(
        states, index, "compact_index", _merge_batch, interval, aggregates=True
    )


def read(index: Tables) -> DataFrame:
    """Return the current record of each created, non-deleted plan. A new index is empty."""
    field_exprs = [
        f"if({name}.position > reset.position, {name}.value, reset.fields.{name}) AS {name}"
        for name in _FIELDS
    ]
    empty_df = _events_to_state_updates(
        create_empty_df(index.spark, TABLES["topic_messages"])
    )
    state_df = index.read(_STATE, empty_df)
    return state_df.filter("reset.operation = 'create'").selectExpr(
        "plan_id", *field_exprs
    )


def _events_to_state_updates(records: DataFrame) -> DataFrame:
    """Map each event to the state schema, as either a ``reset`` or per-field updates."""
    update_exprs = [
        f"""if(operation = 'update' AND fields.{name} IS NOT NULL,
            struct({_POSITION}, fields.{name} AS value), NULL) AS {name}"""
        for name in _FIELDS
    ]
    events_df = compact_events(records).filter("plan_id IS NOT NULL")
    return events_df.selectExpr(
        "plan_id",
        f"if(operation <> 'update', struct({_POSITION}, operation, fields), NULL) AS reset",
        *update_exprs,
    )


def _merge_batch(tables: Draft, states: DataFrame) -> None:
    tables.upsert(_STATE, states, ["plan_id"])
