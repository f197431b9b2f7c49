"""Queries that load, sync, report on and clean up a warehouse populated by earlier loads."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.functions.amounts import MONEY_TOTAL_TYPE
from coverloom.jobs import warehouse
from coverloom.jobs.audit import CHECK_LOG_TABLE, get_latest_checks
from coverloom.jobs.load_steps import (
    DAILY_COSTS_TABLE,
    PLAN_STATES_TABLE,
    last_plan_key,
)
from coverloom.jobs.reports import REPORTS, Filters
from coverloom.jobs.warehouse import (
    IMPORTABLE_TABLES,
    KEYED_DIMENSIONS,
    REMOVED_FACT_TABLES,
)
from coverloom.operators import star
from coverloom.operators.change_feed import get_current_documents
from coverloom.operators.joins import lookup_join
from coverloom.plans.workspace import RUN_DATE, create_seeded_warehouse
from coverloom.schemas import FACTS
from coverloom.session import run_concurrently
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import new_folder
from coverloom.sources.store import Store
from coverloom.sources.tables import read_documents, read_table, stream_table
from coverloom.streaming import warehouse_sync

SECOND_RUN_DATE = date(2026, 4, 1)


def warehouse_second_night(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a nightly load into the existing warehouse and return all facts with natural keys.

    ``stored_key`` is the fact's ``plan_key``, or null if this load added that plan version.
    """
    store = _create_warehouse_with_facts(spark, data_dir)
    stored_key = F.when(F.col("plan_key") <= last_plan_key(store), F.col("plan_key"))
    warehouse.nightly_load(read_documents(spark, data_dir), store, run_date)
    facts = star.get_facts_with_natural_keys(store)
    return facts.withColumn("plan_key", stored_key).withColumnRenamed(
        "plan_key", "stored_key"
    )


def warehouse_shared_sync(
    spark: SparkSession, data_dir: str, second_run_date: date = SECOND_RUN_DATE
) -> DataFrame:
    """Run a nightly load, sync the change feed, reload current documents and return loaded plans."""
    store = _create_loaded_warehouse(spark, data_dir)
    _sync_change_feed(store, data_dir)
    changes = read_table(spark, data_dir, "plan_changes")
    current_documents = get_current_documents(read_documents(spark, data_dir), changes)
    warehouse.nightly_load(current_documents, store, second_run_date)

    fact_counts = star.count_facts_per_plan(store)
    loaded_ids = store.read(PLAN_STATES_TABLE).select("plan_id").distinct()
    loaded_plans = star.build_plan_overview(store).join(loaded_ids, "plan_id")
    return loaded_plans.join(fact_counts, "plan_id", "left").selectExpr(
        "plan_id",
        "plan_version",
        "org_id",
        "plan_type_code",
        "deductible",
        "copay",
        "service_facts",
        "total_service_cost",
        "coalesce(plan_facts, 0) - int(creation_date_key IS NOT NULL) AS earlier_plan_facts",
    )


def shared_warehouse_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cost aggregate after a nightly load and a change feed sync."""
    store = _create_loaded_warehouse(spark, data_dir)
    _sync_change_feed(store, data_dir)
    daily_costs = store.read(DAILY_COSTS_TABLE)
    enriched_costs = lookup_join(
        daily_costs, store.read("dim_plan_type"), "plan_type_key", ["date_key"]
    )
    return enriched_costs.select("date_key", "plan_type_code", *daily_costs.columns[2:])


def shared_warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quality checks after the nightly load and after the change feed sync."""
    store = _create_loaded_warehouse(spark, data_dir)
    load_checks = get_latest_checks(store.read(CHECK_LOG_TABLE))
    _sync_change_feed(store, data_dir)
    checks_by_stage = {
        "load": load_checks,
        "feed": get_latest_checks(store.read(CHECK_LOG_TABLE)),
    }
    output_cols = [
        "check_name",
        "table_name",
        "records_checked",
        "actual_value",
        "status",
    ]
    return union_all(
        df.select(F.lit(stage).alias("stage"), *output_cols)
        for stage, df in checks_by_stage.items()
    )


def stored_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports for the existing warehouse and return the union of the four cost reports."""
    store = create_seeded_warehouse(spark, data_dir, IMPORTABLE_TABLES)
    target = Endpoint(new_folder(spark, "reports"))

    def materialize_report(name: str) -> DataFrame:
        report_df = REPORTS[name](store, Filters())
        target.table(name).create(report_df)
        return (
            target.table(name)
            .read(spark, report_df.schema)
            .withColumn("report", F.lit(name))
        )

    reports = run_concurrently(
        spark, *[partial(materialize_report, name) for name in REPORTS]
    )
    column_renames = {
        "avg_deductible": "deductible",
        "avg_copay": "copay",
        "total_cost_shares": "total_cost",
        "plans_count": "item_count",
        "service_count": "item_count",
    }
    return union_all(
        df.withColumnsRenamed(column_renames) for df in reports[:4]
    ).select(
        *["report", "fact_key", "plan_id", "plan_type_name", "org_name"],
        *[
            "service_name",
            "service_category",
            "year",
            "month",
            "item_count",
            "deductible",
            "copay",
        ],
        F.col("total_cost").cast(MONEY_TOTAL_TYPE),
    )


def stored_fact_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and orphaned facts and return the outcome for every original fact."""
    store = create_seeded_warehouse(spark, data_dir, ["dim_plan", *FACTS])
    warehouse.clean_facts(store)
    retained_facts = star.union_facts(*map(store.read, FACTS)).withColumn(
        "outcome", F.lit("kept")
    )
    all_facts = retained_facts.unionByName(
        star.union_facts(*map(store.read, REMOVED_FACT_TABLES.values()))
    )
    enriched_facts = lookup_join(
        all_facts, store.read("dim_plan"), "plan_key", ["fact_key"]
    )
    return enriched_facts.select(
        "fact_kind", "fact_key", "plan_key", "plan_id", "outcome", "total_cost"
    )


def _create_warehouse_with_facts(spark: SparkSession, data_dir: str) -> Store:
    return create_seeded_warehouse(spark, data_dir, [*KEYED_DIMENSIONS, *FACTS])


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Store:
    store = _create_warehouse_with_facts(spark, data_dir)
    warehouse_sync.run_initial_load(read_documents(spark, data_dir), store, RUN_DATE)
    return store


def _sync_change_feed(store: Store, data_dir: str) -> None:
    changes = stream_table(store.spark, data_dir, "plan_changes")
    warehouse_sync.start(changes, store).awaitTermination()
