"""Build plan history from the snapshot and the change feed.

A plan's *states* are its loaded snapshot document followed by each of its loadable documents in the
change feed, ordered by ``change_id``. Deletes are ignored because the warehouse retains all plans.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.amounts import sum_money, rounded_mean
from coverloom.functions.dates import date_key
from coverloom.functions.plan import content_hash
from coverloom.operators.admission import (
    select_loadable_documents,
    select_earliest_per_plan,
)
from coverloom.operators.change_feed import get_written_documents
from coverloom.operators.facts import build_plan_cost_facts, service_fact_count
from coverloom.operators.ordering import (
    FirstPerKey,
    RunningColumns,
    first_per_key,
    in_blocks,
    in_window,
)
from coverloom.operators.skew import transform_with_skew_split
from coverloom.schemas import SNAPSHOT_POSITION
from coverloom.sources.scratch import materialize


def build_initial_states(
    documents: DataFrame,
    dedup_fn: FirstPerKey = first_per_key,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build each plan's initial state from the snapshot, passing through the ``keep`` columns."""
    state_cols = [
        F.lit(SNAPSHOT_POSITION).alias("change_id"),
        F.lit(None).cast("date").alias("changed_on"),
        content_hash().alias("content_hash"),
    ]
    return select_earliest_per_plan(documents, [*state_cols, *keep], dedup_fn)


def build_changed_states(changes: DataFrame) -> DataFrame:
    """Build plan states from the change feed. Redelivered changes are not deduplicated.

    ``load_order`` is ``change_id`` encoded as a string that preserves its numeric sort order.
    """
    state_cols = [
        "change_id",
        F.expr(f"lpad(hex(change_id ^ {SNAPSHOT_POSITION}L), 16, '0')").alias(
            "load_order"
        ),
        F.col("changed_at").cast("date").alias("changed_on"),
        content_hash().alias("content_hash"),
    ]
    return select_loadable_documents(get_written_documents(changes), state_cols)


def plan_states(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the union of the snapshot and change feed states of all plans."""
    return build_initial_states(documents).unionByName(build_changed_states(changes))


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions from the states that differ from the previous state.

    Version 1 is effective from the creation date and later versions from the change date. To extend
    a stored history, pass its last retained version as the plan's first state, with its version
    number in ``stored_version``.
    """
    default_fn = partial(_compute_versions, in_window)
    hot_key_fn = partial(_compute_versions, in_blocks)
    return transform_with_skew_split(states, "plan_id", default_fn, hot_key_fn)


def build_version_history(states: DataFrame) -> DataFrame:
    """Return every version of every plan, with its type, organization, cost and validity period."""
    attribute_cols = ["org_id", "plan_type_code", "total_cost_shares"]
    required_cols = [
        "plan_id",
        "change_id",
        "changed_on",
        "content_hash",
        "creation_date",
        *attribute_cols,
    ]
    return build_scd2_versions(materialize(states.select(required_cols))).select(
        "plan_id",
        "plan_version",
        *attribute_cols,
        "effective_date",
        "expiration_date",
        "is_current",
    )


def latest_costs(states: DataFrame) -> DataFrame:
    """Return each plan's amounts from its latest state that has cost shares.

    States are ranked by creation date, with ties broken by the highest ``change_id``.
    """
    cost_facts = build_plan_cost_facts(states, ["plan_id", "change_id"])
    latest = first_per_key(
        cost_facts, ["plan_id"], [F.desc("creation_date_key"), F.desc("change_id")]
    )
    return latest.select("plan_id", "deductible", "copay", "creation_date_key")


def build_metrics_snapshots(
    states: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate counts and costs by plan type and organization as of each snapshot date."""
    return (
        _get_states_as_of(states, sorted(set(snapshot_dates)))
        .groupBy(
            date_key("snapshot_date").alias("snapshot_date_key"),
            "plan_type_code",
            "org_id",
        )
        .agg(
            F.count("*").alias("total_plans_count"),
            F.sum("service_facts").alias("total_services_count"),
            rounded_mean("deductible").alias("avg_deductible"),
            rounded_mean("copay").alias("avg_copay"),
            F.min("deductible").alias("min_deductible"),
            F.max("deductible").alias("max_deductible"),
            sum_money("total_cost_shares").alias("total_plan_value"),
        )
    )


def _compute_versions(
    running: Callable[..., DataFrame], states: DataFrame
) -> DataFrame:
    partition_by = ["plan_id"]
    order_by = ["change_id"]
    lagged = running(
        states,
        partition_by,
        order_by,
        RunningColumns(previous={"before": "content_hash"}),
    )
    increment = F.expr(
        "coalesce(stored_version, 1)" if "stored_version" in states.columns else "1"
    )
    versions = (
        lagged.filter("NOT content_hash <=> before")
        .drop("before")
        .withColumn("step", increment)
    )
    lead_cols = {"expiration_date": "changed_on", "closed_by": "change_id"}
    running_cols = RunningColumns(total={"number": "step"}, following=lead_cols)
    return running(versions, partition_by, order_by, running_cols).selectExpr(
        *states.columns,
        "int(number) AS plan_version",
        "if(number = 1, creation_date, changed_on) AS effective_date",
        *lead_cols,
        "expiration_date IS NULL AS is_current",
    )


def _get_states_as_of(states: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return each plan's state as of each snapshot date.

    Uses a single aggregation that shuffles one row per plan per task. A plan's first state is
    effective from its creation date and later states from their change date.
    """
    state = F.struct(
        "change_id",
        "creation_date",
        "plan_type_code",
        "org_id",
        "deductible",
        "copay",
        "total_cost_shares",
        service_fact_count().alias("service_facts"),
    )
    latest_change_exprs = [
        f"""struct(
            date '{day}' AS snapshot_date,
            max_by(state, change_id) FILTER (WHERE changed_on <= date '{day}') AS changed)"""
        for day in snapshot_dates
    ]
    by_plan = (
        states.withColumn("state", state)
        .groupBy("plan_id")
        .agg(
            F.min_by("state", "change_id").alias("opening"),
            F.expr(f"array({', '.join(latest_change_exprs)})").alias("days"),
        )
    )
    effective_states = by_plan.select("opening", F.inline("days")).selectExpr(
        "snapshot_date",
        """CASE WHEN changed.change_id > opening.change_id THEN changed
            WHEN opening.creation_date <= snapshot_date THEN opening END AS state""",
    )
    return effective_states.filter("state IS NOT NULL").select(
        "snapshot_date", "state.*"
    )
