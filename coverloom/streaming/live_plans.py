"""Running count of live plans after each compact create event, in broker order.

A late record changes the count of all later ones, so each batch recomputes from its earliest
record onward, starting from the state just before it. Records are stored twice, partitioned by
month and by plan, so that a batch reads only recent records and those of the plans it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.functions.amounts import zero_if_null
from coverloom.functions.dates import timestamp_literal
from coverloom.operators.decoding import compact_events
from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import (
    RunningColumns,
    first_per_key,
    in_blocks,
    in_order,
)
from coverloom.schemas import INT, LONG, DOUBLE, STRING, TIMESTAMP_NTZ, record
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, PartitionSpec, Store, Tables, bucket_by
from coverloom.streaming.runner import start_merge_stream

_LOG = "plan_lifecycle"
_BY_PLAN = "lifecycle_by_plan"
_TOTAL = "live_plan_count"
_MONTH = PartitionSpec("month", "logged_at", "year(logged_at) * 100 + month(logged_at)")
_RECORD = ["topic", "msg_partition", "msg_offset"]
_ORDER = ["logged_at", *_RECORD]
_ENTRY = record(
    logged_at=TIMESTAMP_NTZ,
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    plan_id=STRING,
    live=INT,
    deductible=DOUBLE,
    copay=DOUBLE,
    step=INT,
    live_plans=LONG,
)


def start(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start consuming create and delete events from the compact topics."""
    store.partitions |= {_LOG: _MONTH, _BY_PLAN: bucket_by(store.spark, "plan_id")}
    lifecycle_df = (
        compact_events(records)
        .filter("plan_id IS NOT NULL AND operation <> 'update'")
        .select(
            *_ORDER,
            "plan_id",
            F.expr("int(operation = 'create')").alias("live"),
            zero_if_null("fields.deductible").alias("deductible"),
            zero_if_null("fields.copay").alias("copay"),
        )
    )
    return start_merge_stream(lifecycle_df, store, "live_plans", _merge_batch, interval)


def read(store: Tables) -> DataFrame:
    """Return one row per create event, with the resulting ``live_plans`` and the plan's amounts."""
    creates_df = store.read(_LOG, create_empty_df(store.spark, _ENTRY)).filter(
        "live = 1"
    )
    return creates_df.select(*_RECORD, "plan_id", "live_plans", "deductible", "copay")


def _merge_batch(tables: Draft, batch: DataFrame) -> None:
    incoming_df = materialize(batch)
    min_logged_at, min_month = incoming_df.selectExpr(
        "min(logged_at)", f"min({_MONTH.value})"
    ).first()
    if min_logged_at is None:
        return
    is_before_batch = F.col("logged_at") < timestamp_literal(min_logged_at)
    recent_df = tables.read(
        _LOG, create_empty_df(tables.spark, _ENTRY), only=F.col("month") >= min_month
    )
    invalidated_df = recent_df.filter(~is_before_batch)
    replay_df = materialize(
        invalidated_df.select(incoming_df.columns).union(incoming_df).distinct()
    )

    plan_ids_df = replay_df.select("plan_id").distinct()
    status_df = incoming_df.select(*_ORDER, "plan_id", "live")
    history_df = tables.read_near(_BY_PLAN, plan_ids_df, status_df).filter(
        is_before_batch
    )
    plan_history_df = lookup_join(
        history_df, plan_ids_df, "plan_id", _RECORD, "left_semi"
    )
    prior_state_df = first_per_key(
        plan_history_df, ["plan_id"], [F.desc(name) for name in _ORDER]
    )
    events_df = replay_df.unionByName(prior_state_df, allowMissingColumns=True)
    lagged_df = in_order(
        events_df, "plan_id", _ORDER, RunningColumns(previous={"was_live": "live"})
    )
    deltas_df = lagged_df.filter(~is_before_batch).selectExpr(
        "*", "live - coalesce(was_live, 0) AS step"
    )
    cumulative_df = in_blocks(
        deltas_df, [], _ORDER, RunningColumns(total={"gained": "step"})
    )

    base_deltas_df = tables.read(_TOTAL, invalidated_df.select("step")).union(
        invalidated_df.selectExpr("-step")
    )
    base_count = F.zeroifnull(base_deltas_df.agg(F.sum("step")).scalar())
    entries_df = cumulative_df.withColumn(
        "live_plans", base_count + F.col("gained")
    ).select(_ENTRY.names)
    total_df = base_deltas_df.union(cumulative_df.select("step")).agg(
        F.sum("step").alias("step")
    )
    run_concurrently(
        tables.spark,
        lambda: tables.upsert(_LOG, entries_df, _ORDER, invalidated_df),
        lambda: tables.append(_BY_PLAN, status_df),
        lambda: tables.replace(_TOTAL, total_df),
    )
