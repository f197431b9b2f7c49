"""Schema validation for request bodies and data quality checks for documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.jobs import plan_quality
from coverloom.operators import quality
from coverloom.operators.exports import decode_exports
from coverloom.operators.requests import find_body_violations
from coverloom.plans.workspace import RUN_DATE, create_store
from coverloom.sources.tables import read_documents, read_table


def validate_plan_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema violations in POST and PUT request bodies."""
    requests = read_table(spark, data_dir, "plan_requests")
    return find_body_violations(requests.filter("http_method IN ('POST', 'PUT')"))


def validate_patch_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema violations in PATCH request bodies."""
    requests = read_table(spark, data_dir, "plan_requests")
    return find_body_violations(requests.filter("http_method = 'PATCH'"))


def quality_rule_results(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each quality rule violation with its category and severity."""
    return quality.explode_rule_violations(
        quality.evaluate_rules(read_documents(spark, data_dir), F.lit(run_date))
    )


def validation_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count documents by validation status, per organization and overall."""
    return quality.summarize_validation(
        quality.evaluate_rules(read_documents(spark, data_dir), F.lit(run_date))
    )


def collection_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection-level completeness and validity checks."""
    return quality.collection_checks(read_documents(spark, data_dir))


def plan_quality_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quality job and return the persisted validation result for each document."""
    store = create_store(spark, "quality")
    plan_quality.validate_collection(read_documents(spark, data_dir), store, run_date)
    return store.read(plan_quality.RESULTS_TABLE).select(
        "doc_id", "plan_id", "status", "failed_rules", "warning_rules"
    )


def staged_quality_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quality job on the staged JSON, treating unparseable values as missing."""
    decoded = decode_exports(read_table(spark, data_dir, "staged_plans"))
    documents = decoded.selectExpr("staging_id AS doc_id", "plan.*")
    store = create_store(spark, "quality")
    plan_quality.validate_collection(documents, store, run_date)
    return store.read(plan_quality.RESULTS_TABLE).selectExpr(
        "doc_id AS staging_id", "plan_id", "status", "failed_rules", "warning_rules"
    )


def validation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate changed documents in daily batches and return cumulative statistics per day."""
    store = create_store(spark, "quality")
    plan_quality.validate_changes(read_table(spark, data_dir, "plan_changes"), store)
    return quality.compute_cumulative_statistics(store.read(plan_quality.HISTORY_TABLE))
