"""Data quality jobs that validate documents and persist the results.

The jobs write three tables: ``plan_results`` and ``batch_summary`` for the latest full run, and
``validation_history`` with one row per validation. Every run appends to the history. Pass a
``run_id`` to make retries idempotent: a run whose ID is already in the history is a no-op.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators import quality
from coverloom.operators.quality_rules import RULES, QualityRule
from coverloom.session import run_concurrently
from coverloom.sources.store import Draft, Store

RESULTS_TABLE = "plan_results"
SUMMARY_TABLE = "batch_summary"
HISTORY_TABLE = "validation_history"

_RESULT_COLUMNS = [
    "batch_date",
    "doc_id",
    "plan_id",
    "org",
    "status",
    "failed_rules",
    "warning_rules",
]


def validate_collection(
    documents: DataFrame,
    target: Store,
    run_date: date,
    rules: Sequence[QualityRule] = RULES,
    run_id: str | None = None,
) -> None:
    """Validate every document against the quality rules."""
    if _run_exists(target, run_id):
        return
    validated = quality.evaluate_rules(documents, F.lit(run_date), rules).withColumns(
        {"plan_id": F.col("object_id"), "categories": quality.category_counts(rules)}
    )
    with target.commit() as tables:
        tables.replace(
            RESULTS_TABLE, validated.select(*_RESULT_COLUMNS, "results", "categories")
        )
        results = tables.read(RESULTS_TABLE)
        run_concurrently(
            tables.spark,
            lambda: tables.replace(
                SUMMARY_TABLE, quality.summarize_validation(results)
            ),
            lambda: _write_results(tables, results, "collection", run_id),
        )


def validate_changes(
    changes: DataFrame,
    target: Store,
    rules: Sequence[QualityRule] = RULES,
    run_id: str | None = None,
) -> None:
    """Validate change feed documents, using each document's change date as its batch date."""
    if _run_exists(target, run_id):
        return
    documents = changes.filter("full_document IS NOT NULL").select(
        "changed_at", "doc_id", "full_document.*"
    )
    validated = quality.evaluate_rules(
        documents, F.col("changed_at").cast("date"), rules
    )
    with target.commit() as tables:
        _write_results(
            tables,
            validated.withColumn("plan_id", F.col("object_id")),
            "changes",
            run_id,
        )


def _run_exists(target: Store, run_id: str | None) -> bool:
    if run_id is None or HISTORY_TABLE not in target.written:
        return False
    return not target.read(HISTORY_TABLE).filter(F.col("run_id") == run_id).isEmpty()


def _write_results(
    tables: Draft, results: DataFrame, batch_kind: str, run_id: str | None
) -> None:
    run_cols = F.lit(run_id or uuid.uuid4().hex).alias("run_id"), F.lit(
        batch_kind
    ).alias("batch_kind")
    tables.append(HISTORY_TABLE, results.select(*run_cols, *_RESULT_COLUMNS))
