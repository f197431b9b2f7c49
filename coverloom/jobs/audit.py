"""Writers for the warehouse's ETL audit log and data quality check log."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.functions.dates import timestamp_literal, utc_now
from coverloom.operators.warehouse_checks import CHECKS, compute_check_counts
from coverloom.schemas import AUDIT_ROW, CHECK_ROW, STRING, record
from coverloom.sources.frames import create_literal_df, create_empty_df, union_all
from coverloom.sources.store import Draft, Store

AUDIT_LOG_TABLE = "etl_audit_log"
CHECK_LOG_TABLE = "data_quality_checks"

_FAILURE_SCHEMA = record(status=STRING, error_message=STRING)


@dataclass(frozen=True)
class LoadRun:
    """Metadata for an in-progress load."""

    job_name: str
    job_type: str
    start_time: datetime

    def log(self, tables: Draft, entries_df: DataFrame) -> None:
        """Append audit entries (e.g. from ``logs.build_audit_entries``) with ``end_time`` set to now."""
        empty_df = create_empty_df(tables.spark, AUDIT_ROW)
        audit_df = entries_df.withColumns(
            {
                "audit_id": _next_log_id(
                    "audit_id",
                    tables.read(AUDIT_LOG_TABLE, empty_df),
                    entries_df.columns[0],
                ),
                "job_name": F.lit(self.job_name),
                "job_type": F.lit(self.job_type),
                "start_time": timestamp_literal(self.start_time),
                "end_time": timestamp_literal(utc_now()),
            }
        )
        tables.append(AUDIT_LOG_TABLE, union_all([empty_df, audit_df]))


@contextmanager
def audited(warehouse: Store, job_name: str, job_type: str) -> Iterator[LoadRun]:
    """Start a run. On error, commit a FAILED row with the message in its own transaction and re-raise."""
    run = LoadRun(job_name, job_type, utc_now())
    try:
        yield run
    except Exception as error:
        failure_rows = [("FAILED", f"{type(error).__name__}: {error}")]
        with warehouse.commit() as tables:
            run.log(
                tables, create_literal_df(tables.spark, _FAILURE_SCHEMA, failure_rows)
            )
        raise


def log_checks(tables: Draft) -> None:
    """Run data quality checks on this transaction's view of the warehouse and log the results."""
    _log_check_counts(
        tables,
        compute_check_counts(tables.read("dim_plan"), tables.read("fact_plan_costs")),
    )


def log_incremental_checks(
    tables: Draft,
    removed: tuple[DataFrame, DataFrame],
    added: tuple[DataFrame, DataFrame],
) -> None:
    """Like :func:`log_checks`, but update the last results from the changed plan versions and facts.

    Each fact must be passed with its plan version. This makes the counts additive, so unchanged
    rows are not read.
    """
    count_cols = ["check_name", "records_checked", "actual_value"]
    negated_counts_df = compute_check_counts(*removed).selectExpr(
        "check_name", "-records_checked", "-actual_value"
    )
    partial_counts_df = (
        get_latest_checks(tables.read(CHECK_LOG_TABLE))
        .select(count_cols)
        .union(negated_counts_df)
    )
    _log_check_counts(
        tables,
        partial_counts_df.union(compute_check_counts(*added))
        .groupBy("check_name")
        .sum(),
    )


def get_latest_checks(log_df: DataFrame) -> DataFrame:
    """Return the results of the most recent run in the check log."""
    latest_df = log_df.orderBy(F.desc("check_id")).limit(len(CHECKS))
    typed_df = latest_df.withColumn(
        "actual_value", F.col("actual_value").try_cast("bigint")
    )
    return typed_df.withColumnRenamed("check_type", "check_name")


def _log_check_counts(tables: Draft, counts_df: DataFrame) -> None:
    now, results = utc_now(), []
    for check_name, records_checked, violation_count in counts_df.collect():
        table_name, description = CHECKS[check_name]
        status = "FAILED" if violation_count else "PASSED"
        results.append(
            (
                None,
                table_name,
                check_name,
                description,
                "0",
                str(violation_count),
                status,
                now,
                records_checked,
            )
        )
    entries_df = create_literal_df(tables.spark, CHECK_ROW, results)
    check_id = _next_log_id(
        "check_id", tables.read(CHECK_LOG_TABLE, entries_df), "check_type"
    )
    tables.append(CHECK_LOG_TABLE, entries_df.withColumn("check_id", check_id))


def _next_log_id(key: str, log_df: DataFrame, order_col: str) -> Column:
    """Generate sequential ids after the log's current maximum, for the few entries one run adds."""
    max_id = log_df.agg(F.zeroifnull(F.max(key))).scalar()
    return max_id + F.row_number().over(Window.orderBy(order_col))
