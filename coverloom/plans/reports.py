"""Reporting queries for the warehouse views, dashboard, quality checks and logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverloom.jobs import warehouse
from coverloom.jobs.audit import CHECK_LOG_TABLE
from coverloom.operators import logs, star, views, warehouse_checks
from coverloom.operators.admission import select_earliest_per_plan
from coverloom.plans.workspace import RUN_DATE, create_seeded_warehouse
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Store
from coverloom.sources.tables import read_documents, read_table


def current_plans_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current plans with their type, organization, costs and date attributes."""
    return views.current_plans(_preview_plan_costs(spark, data_dir))


def current_plans_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current plans by cost in descending order."""
    return views.rank_current_plans_by_cost(_preview_plan_costs(spark, data_dir))


def monthly_cost_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost trends by plan type."""
    return views.monthly_costs(_preview_plan_costs(spark, data_dir))


def plan_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current plan counts and costs by plan type."""
    return views.summarize_plan_types(_preview_plan_costs(spark, data_dir))


def service_cost_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service costs by service, category and plan type."""
    _, service_costs = _preview_plan_and_service_costs(spark, data_dir)
    return views.service_costs(service_costs)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three SQL views and compute the four dashboard charts from them."""
    return views.build_dashboard(
        views.register_views(*_preview_plan_and_service_costs(spark, data_dir))
    )


def warehouse_dashboard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly load and compute the four dashboard charts from the resulting star schema."""
    store = create_seeded_warehouse(spark, data_dir)
    warehouse.nightly_load(read_documents(spark, data_dir), store, run_date)
    facts = star.denormalize_plan_costs(store), star.denormalize_service_costs(store)
    return views.build_dashboard(views.register_views(*facts))


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table row counts after an insert-only load."""
    seed_tables = ["dim_plan", "dim_organization", "dim_service"]
    return star.count_table_rows(_run_insert_only_load(spark, data_dir, seed_tables))


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality check results logged by an insert-only load."""
    return (
        _run_insert_only_load(spark, data_dir, ["dim_plan"])
        .read(CHECK_LOG_TABLE)
        .selectExpr(
            "check_type AS check_name",
            "table_name",
            "bigint(expected_value) AS expected_value",
            "bigint(actual_value) AS actual_value",
            "status",
        )
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cost rows per organization whose plan is missing or expired in the plan dimension."""
    existing_plans = read_table(spark, data_dir, "known_plans")
    return warehouse_checks.count_orphan_plan_costs(
        read_documents(spark, data_dir), existing_plans
    )


def recent_load_runs(
    spark: SparkSession, data_dir: str, status: str | None = "SUCCESS", limit: int = 50
) -> DataFrame:
    """Return the most recent load runs from the audit log."""
    return logs.get_recent_load_runs(
        read_table(spark, data_dir, "load_runs"), status, limit
    )


def recent_quality_checks(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "PASSED",
    table: str | None = "fact_plan_costs",
    limit: int = 5,
) -> DataFrame:
    """Return the most recent results from the quality check log."""
    checks = read_table(spark, data_dir, "check_runs")
    return logs.get_recent_quality_checks(checks, status, table, limit)


def _preview_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    plan_types = read_table(spark, data_dir, "known_plan_types")
    return views.preview_plan_costs(
        select_earliest_per_plan(read_documents(spark, data_dir)), plan_types
    )


def _preview_plan_and_service_costs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    loaded_plans = materialize(
        select_earliest_per_plan(read_documents(spark, data_dir))
    )
    plan_types = read_table(spark, data_dir, "known_plan_types")
    services = read_table(spark, data_dir, "known_services")
    return (
        views.preview_plan_costs(loaded_plans, plan_types),
        views.preview_service_costs(loaded_plans, plan_types, services),
    )


def _run_insert_only_load(
    spark: SparkSession, data_dir: str, stored: list[str]
) -> Store:
    store = create_seeded_warehouse(spark, data_dir, stored)
    warehouse.insert_load(read_documents(spark, data_dir), store)
    return store
