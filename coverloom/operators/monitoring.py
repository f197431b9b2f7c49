"""Metrics, alerts and counters computed from the output of ``decoding.full_events``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import total_cost_null_as_zero, services_count
from coverloom.functions.text import is_non_empty

TOTAL_COST_ALERT_THRESHOLD = 100_000

_COUNTER_OPERATIONS = {
    "plans_created": "create",
    "plans_updated": "update",
    "plans_deleted": "delete",
}


def event_metrics(events: DataFrame) -> DataFrame:
    """Return one row of metrics for each event that contains a plan."""
    return events.filter("plan IS NOT NULL").select(
        "operation",
        "msg_partition",
        "msg_offset",
        "event_time",
        "plan.plan_type",
        F.col("plan.org").alias("organization"),
        total_cost_null_as_zero("plan").alias("total_cost"),
        services_count("plan").alias("services_count"),
    )


def quality_alerts(events: DataFrame) -> DataFrame:
    """Return the created plans that fail data quality checks, listing all issues for each."""
    # Maps each alert message to its condition, in reporting order.
    alert_rules = {
        "Missing objectId": ~is_non_empty("plan.object_id"),
        "Missing planType": ~is_non_empty("plan.plan_type"),
        "Missing creationDate": ~is_non_empty("plan.creation_date"),
        "Negative cost values": total_cost_null_as_zero("plan") < 0,
        "Unusually high cost values": total_cost_null_as_zero("plan")
        > TOTAL_COST_ALERT_THRESHOLD,
        "No linked services": services_count("plan") == 0,
    }
    issues = F.concat_ws(
        "; ",
        *[F.when(condition, message) for message, condition in alert_rules.items()],
    )
    checked = events.filter("operation = 'create' AND plan IS NOT NULL").select(
        "msg_partition",
        "msg_offset",
        F.col("plan.object_id").alias("plan_id"),
        issues.alias("issues"),
    )
    return checked.filter("issues <> ''")


def event_counters(events: DataFrame) -> DataFrame:
    """Aggregate events into a single row of counters.

    An event counts as an error if it is unreadable, or if it has no plan and is not a delete.
    """
    valid = "(is_readable AND (plan IS NOT NULL OR operation = 'delete'))"
    return events.selectExpr(
        *[
            f"count_if({valid} AND operation = '{op}') AS {name}"
            for name, op in _COUNTER_OPERATIONS.items()
        ],
        f"count_if(NOT {valid}) AS errors_encountered",
        f"max(event_time) FILTER (WHERE {valid}) AS last_event_time",
    )


def merge_counters(counters: DataFrame) -> DataFrame:
    """Merge multiple :func:`event_counters` rows into one."""
    totals = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in [*_COUNTER_OPERATIONS, "errors_encountered"]
    ]
    return counters.selectExpr(*totals, "max(last_event_time) AS last_event_time")
