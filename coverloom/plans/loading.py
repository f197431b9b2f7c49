"""End-to-end warehouse loads and their individual steps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.functions.text import slug
from coverloom.jobs import load_steps, staged_exports, warehouse
from coverloom.jobs.audit import AUDIT_LOG_TABLE
from coverloom.operators import admission, dimensions, exports, facts, history, star
from coverloom.operators.joins import lookup_join
from coverloom.plans.workspace import (
    RUN_DATE,
    create_store,
    create_seeded_warehouse,
    write_and_read_back,
)
from coverloom.sources.scratch import materialize, new_folder
from coverloom.sources.tables import read_documents, read_table

SNAPSHOT_DATES = (date(2026, 1, 31), date(2026, 2, 28), date(2026, 3, 31))


def warehouse_nightly_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly load and read each loaded plan back from the star schema."""
    documents = read_documents(spark, data_dir)
    store = create_seeded_warehouse(spark, data_dir)
    warehouse.nightly_load(documents, store, run_date)
    loaded_ids = (
        admission.select_loadable_documents(documents, []).select("plan_id").distinct()
    )
    return (
        star.build_plan_overview(store)
        .join(loaded_ids, "plan_id", "left_semi")
        .select(
            "plan_id",
            "org_id",
            "plan_type_code",
            "creation_date_key",
            "deductible",
            "copay",
            "total_cost_shares",
            "service_facts",
            "total_service_cost",
        )
    )


def warehouse_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the overwrite (SCD Type 1) load and return the plan dimension with per-plan totals."""
    store = create_seeded_warehouse(spark, data_dir)
    warehouse.overwrite_load(read_documents(spark, data_dir), store)
    total_columns = ["total_services", "total_deductible", "total_copay", "total_cost"]
    totals = store.read("plan_totals").select("plan_id", *total_columns)
    return lookup_join(
        star.get_plans_with_natural_keys(store), totals, "plan_id", ["plan_key"]
    ).select(
        "plan_id",
        _existing_plan_key(spark, data_dir),
        "org_id",
        "plan_type_code",
        "effective_date",
        *total_columns,
    )


def staged_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the JSON exports, and return each payload's load outcome."""
    store = create_seeded_warehouse(spark, data_dir)
    staged_exports.stage_payloads(read_table(spark, data_dir, "staged_plans"), store)
    staged_exports.load(store)
    return staged_exports.read_staging_table(store).select(
        "staging_id", "plan_id", "outcome", "processed", "creation_date_key"
    )


def staged_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one audit row for each date on which payloads were staged."""
    store = warehouse.open_warehouse(spark, new_folder(spark, "warehouse"))
    staged_exports.log_daily_audits(read_table(spark, data_dir, "staged_plans"), store)
    count_columns = [
        f"records_{metric}" for metric in ("processed", "inserted", "updated", "failed")
    ]
    return store.read(AUDIT_LOG_TABLE).select(
        "load_date", *count_columns, "status", "error_message"
    )


def normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged JSON into typed plan records, write them and summarize each one."""
    decoded = exports.decode_exports(read_table(spark, data_dir, "staged_plans"))
    return exports.summarize_exports(
        write_and_read_back("typed_plans", decoded.filter("plan IS NOT NULL"))
    )


def quarantine_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the documents that cannot be loaded and return their rejection reasons."""
    rejected = admission.rejected(read_documents(spark, data_dir))
    quarantined = write_and_read_back(warehouse.QUARANTINE_TABLE, rejected)
    return quarantined.selectExpr("doc_id", "object_id AS plan_id", "reason")


def dim_date_build(
    spark: SparkSession,
    data_dir: str,
    start: date = dimensions.CALENDAR_START,
    end: date = dimensions.CALENDAR_END,
) -> DataFrame:
    """Write the date dimension, adding any creation dates outside the given range."""
    dim_date = dimensions.build_date_dimension(spark, start, end)
    missing_dates = dimensions.build_missing_date_rows(
        dim_date, read_documents(spark, data_dir)
    )
    return write_and_read_back("dim_date", dim_date.union(missing_dates))


def hashed_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic surrogate key for every dimension member."""
    return dimensions.build_hashed_keys(read_documents(spark, data_dir))


def dim_organization_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the collection's organizations into the organization dimension."""
    incoming = read_documents(spark, data_dir).select(admission.org_id())
    merged = dimensions.merge_organizations(
        read_table(spark, data_dir, "known_orgs"), incoming
    )
    return _write_keyed_dimension("dim_organization", merged, "org_key").drop(
        "is_changed"
    )


def dim_plan_type_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the collection's new plan types into the plan type dimension."""
    existing = read_table(spark, data_dir, "known_plan_types")
    incoming = read_documents(spark, data_dir).select(admission.plan_type_code())
    merged = dimensions.merge_plan_types(existing, incoming)
    return _write_keyed_dimension("dim_plan_type", merged, "plan_type_key").select(
        "plan_type_code",
        "plan_type_key",
        "plan_type_name",
        "plan_type_description",
        slug("plan_type_code").alias("slug"),
        F.col("is_changed").alias("is_new"),
    )


def dim_service_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the collection's linked services into the service dimension."""
    service_references = dimensions.service_mentions(read_documents(spark, data_dir))
    existing = read_table(spark, data_dir, "known_services")
    merged = dimensions.merge_services(
        existing, dimensions.get_first_service_references(service_references)
    )
    return _write_keyed_dimension("dim_service", merged, "service_key").drop(
        "is_changed"
    )


def dim_plan_history_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the collection into the plan dimension as SCD Type 2 and return the dimension."""
    store = create_seeded_warehouse(spark, data_dir)
    with store.commit() as transaction:
        loaded_plans = materialize(_read_loaded_plans(spark, data_dir).drop("services"))
        load_steps.update_dimensions(
            transaction, loaded_plans, only=("dim_organization", "dim_plan_type")
        )
        warehouse.merge_versions(
            transaction,
            load_steps.with_dimension_keys(transaction, loaded_plans),
            run_date,
        )
    return star.get_plans_with_natural_keys(store).select(
        "plan_id",
        _existing_plan_key(spark, data_dir),
        "org_id",
        "plan_type_code",
        "plan_version",
        "is_current",
        "effective_date",
        "expiration_date",
    )


def fact_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan cost fact table with natural keys."""
    return facts.build_plan_cost_facts(
        _read_loaded_plans(spark, data_dir), ["plan_id", "org_id", "plan_type_code"]
    )


def fact_service_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service cost fact table with natural keys."""
    return facts.build_service_cost_facts(
        _read_loaded_plans(spark, data_dir), ["plan_id", "org_id"]
    ).select(
        "plan_id",
        "link_pos",
        "service_id",
        "org_id",
        "date_key",
        "deductible",
        "copay",
        "total_service_cost",
    )


def plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded plan's linked service count and plan-level costs."""
    return facts.plan_totals(_read_loaded_plans(spark, data_dir), ["plan_id", "org_id"])


def resolve_service_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing surrogate keys for each service link, dropping unmatched links."""
    existing_dimensions = [
        read_table(spark, data_dir, table)
        for table in warehouse.KEYED_DIMENSIONS.values()
    ]
    return facts.resolve_service_keys(
        read_documents(spark, data_dir), *existing_dimensions
    )


def agg_daily_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plan costs aggregated by day and plan type, and return the table."""
    store = create_store(spark, "aggregates")
    daily_costs = facts.aggregate_daily_plan_costs(
        fact_plan_costs(spark, data_dir), "plan_type_code"
    )
    with store.commit() as transaction:
        transaction.merge(
            "agg_daily_plan_costs", daily_costs, ["date_key", "plan_type_code"]
        )
    return store.read("agg_daily_plan_costs")


def agg_monthly_service_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write service costs aggregated by month, service and plan type."""
    service_facts = facts.build_service_cost_facts(
        _read_loaded_plans(spark, data_dir), ["plan_type_code"]
    )
    monthly_costs = facts.aggregate_monthly_service_costs(
        service_facts, "service_id", "plan_type_code"
    )
    return write_and_read_back("agg_monthly_service_costs", monthly_costs)


def plan_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each plan's SCD Type 2 history from the snapshot and the change feed."""
    return history.build_version_history(_read_plan_states(spark, data_dir))


def latest_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest deductible and copay for each plan."""
    return history.latest_costs(_read_plan_states(spark, data_dir))


def plan_metrics_snapshots(
    spark: SparkSession, data_dir: str, days: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Write and return the periodic snapshot fact table for the given dates."""
    store = create_store(spark, "snapshots")
    warehouse.write_plan_metrics_snapshot(
        _read_plan_states(spark, data_dir), store, days
    )
    return store.read("fact_plan_metrics")


def _write_keyed_dimension(name: str, merged: DataFrame, key: str) -> DataFrame:
    merged = materialize(merged)
    return write_and_read_back(
        name, dimensions.assign_surrogate_keys(merged, key, merged)
    )


def _read_loaded_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.select_earliest_per_plan(read_documents(spark, data_dir))


def _read_plan_states(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "plan_changes")
    return history.plan_states(read_documents(spark, data_dir), changes)


def _existing_plan_key(spark: SparkSession, data_dir: str) -> Column:
    """Return ``plan_key`` for pre-existing rows and null for new rows, which have higher keys."""
    max_existing_key = (
        read_table(spark, data_dir, "known_plans").agg(F.max("plan_key")).scalar()
    )
    return F.when(F.col("plan_key") <= max_existing_key, F.col("plan_key")).alias(
        "stored_key"
    )
