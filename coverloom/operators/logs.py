"""Build load audit entries and query the audit and data quality logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.dates import seconds_between
from coverloom.operators.ordering import top
from coverloom.operators.projections import filter_by_values


def build_audit_entries(
    records: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a load's record counts and status, optionally grouped by ``group_cols``.

    Each record must have an ``effect`` of ``inserted``, ``updated`` or ``failed``.
    """
    effect_counts = [
        F.expr(f"count_if(effect = '{effect}') AS records_{effect}")
        for effect in ("inserted", "updated", "failed")
    ]
    counts = records.groupBy(*group_cols).agg(
        F.count("*").alias("records_processed"), *effect_counts
    )
    return counts.selectExpr(
        "*",
        "if(records_failed = 0, 'SUCCESS', 'PARTIAL_SUCCESS') AS status",
        "concat(nullif(records_failed, 0), ' plans failed to load') AS error_message",
    )


def get_recent_load_runs(
    runs: DataFrame, status: str | None = None, limit: int = 50
) -> DataFrame:
    """Return the most recent load runs, optionally filtered by exact status."""
    filtered_runs = filter_by_values(runs, status=status).select(
        "audit_id",
        "job_name",
        "status",
        "start_time",
        seconds_between("start_time", "end_time").alias("duration_seconds"),
        "records_processed",
        "records_inserted",
        "records_failed",
    )
    return top(filtered_runs, [F.desc("start_time"), "audit_id"], limit)


def get_recent_quality_checks(
    checks: DataFrame,
    status: str | None = None,
    table: str | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the most recent check results, optionally filtered by exact status and table name."""
    filtered_checks = filter_by_values(checks, status=status, table_name=table)
    return top(filtered_checks, [F.desc("execution_time"), "check_id"], limit)
