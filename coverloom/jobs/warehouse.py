"""Star-schema warehouse setup and full loads of the document collection.

Each load commits all its tables atomically, so a failed load leaves only its audit row. Only changed
plans are written, so loads are idempotent apart from the logs. Fact tables are partitioned by plan
creation year, and plan tables by a hash of the plan ID.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.jobs import load_steps as steps
from coverloom.jobs.audit import AUDIT_LOG_TABLE, CHECK_LOG_TABLE, audited
from coverloom.operators import (
    admission,
    dimensions,
    fact_cleanup,
    facts,
    history,
    plan_dimension,
    star,
)
from coverloom.operators.logs import build_audit_entries
from coverloom.operators.ordering import first_per_key_in_place
from coverloom.schemas import (
    AUDIT_ROW,
    CHECK_ROW,
    DOCUMENT,
    FACTS,
    INT,
    PLAN_TYPES,
    PLAN_VERSION,
    TABLES,
    record,
)
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_literal_df, create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, PartitionSpec, Store, bucket_by

QUARANTINE_TABLE = "quarantined_documents"
REMOVED_FACT_TABLES = {name: f"removed_{name}" for name in FACTS}
# Tables that can be imported into a warehouse, each mapped to the input table that defines its columns.
KEYED_DIMENSIONS = {
    "dim_plan": "known_plans",
    "dim_organization": "known_orgs",
    "dim_plan_type": "known_plan_types",
    "dim_service": "known_services",
}
IMPORTABLE_TABLES = {
    **KEYED_DIMENSIONS,
    "fact_plan_costs": "known_plan_facts",
    "fact_service_costs": "known_service_facts",
    AUDIT_LOG_TABLE: "load_runs",
    CHECK_LOG_TABLE: "check_runs",
}

_SCHEMAS = {
    **{name: TABLES[input_table] for name, input_table in KEYED_DIMENSIONS.items()},
    **FACTS,
    "dim_plan": PLAN_VERSION,
    AUDIT_LOG_TABLE: AUDIT_ROW,
    CHECK_LOG_TABLE: CHECK_ROW,
}


def open_warehouse(
    spark: SparkSession, root: str, existing: Mapping[str, DataFrame] | None = None
) -> Store:
    """Open the warehouse at ``root``.

    A new warehouse is seeded with the date dimension and the standard plan types. To seed it with
    other dimensions, facts or logs and preserve their keys, pass them by table name in ``existing``.
    """
    plan_type_rows = [
        (key, code, *attrs) for key, (code, attrs) in enumerate(PLAN_TYPES.items(), 1)
    ]
    states = history.build_initial_states(create_empty_df(spark, DOCUMENT))
    initial_tables = {
        **{name: create_empty_df(spark, schema) for name, schema in _SCHEMAS.items()},
        "dim_date": dimensions.build_date_dimension(spark),
        "dim_plan_type": create_literal_df(
            spark, TABLES["known_plan_types"], plan_type_rows
        ),
        steps.PLAN_STATES_TABLE: create_empty_df(
            spark, states.selectExpr("*", "0L plan_key", "true is_base").schema
        ),
        **{name: df.to(_SCHEMAS[name]) for name, df in (existing or {}).items()},
    }
    warehouse = Store(spark, root, initial_tables)
    warehouse.partitions |= {
        "dim_plan": bucket_by(spark, "plan_id"),
        steps.PLAN_STATES_TABLE: bucket_by(spark, "plan_id"),
        "fact_plan_costs": _year_partition("creation_date_key"),
        "fact_service_costs": _year_partition("date_key"),
        "fact_plan_metrics": _year_partition("snapshot_date_key"),
        steps.DAILY_COSTS_TABLE: _year_partition("date_key"),
        "plan_totals": bucket_by(spark, "plan_key"),
    }
    return warehouse


def import_existing_tables(existing: Mapping[str, DataFrame], warehouse: Store) -> None:
    """Copy a subset of ``IMPORTABLE_TABLES`` into a new warehouse before its first load."""
    if warehouse.written:
        raise ValueError(f"The warehouse in {warehouse.root} is not new.")
    with warehouse.commit() as tables:
        conformed = {name: df.to(_SCHEMAS[name]) for name, df in existing.items()}
        steps.write_each(tables.replace, conformed)


def merge_versions(tables: Draft, plans: DataFrame, run_date: date) -> DataFrame:
    """Insert and return a new SCD Type 2 version for each plan whose type or organization changed."""
    dim_plan = tables.read("dim_plan")
    new_versions = steps.assign_plan_keys(
        tables, plan_dimension.build_new_versions(dim_plan, plans, run_date)
    )
    steps.upsert_plan_versions(
        tables,
        new_versions,
        plan_dimension.expire_current_versions(dim_plan, new_versions, run_date),
    )
    return new_versions


def nightly_load(documents: DataFrame, warehouse: Store, run_date: date) -> None:
    """Run an SCD Type 2 load, adding a version when a plan's type or organization changes.

    Facts are refreshed for current versions and left unchanged for expired versions.
    """

    def load_plans(tables: Draft, plans: DataFrame) -> None:
        steps.refresh_facts(tables, plans, merge_versions(tables, plans, run_date))

    _run_full_load("nightly_load", documents, warehouse, load_plans)


def overwrite_load(documents: DataFrame, warehouse: Store) -> None:
    """Run an SCD Type 1 load, overwriting the type and organization of existing plans in place."""

    def write_totals(tables: Draft, plans: DataFrame) -> None:
        keyed_plans = steps.with_plan_keys(tables, plans)
        totals = facts.plan_totals(keyed_plans, ["plan_key", "plan_id", "org_key"])
        if "plan_totals" in tables.written:
            totals = materialize(totals.subtract(tables.read("plan_totals")))
        if steps.needs_write(tables, "plan_totals", totals):
            tables.upsert("plan_totals", totals, ["plan_key"])

    def load_plans(tables: Draft, plans: DataFrame) -> None:
        dim_plan = tables.read("dim_plan")
        new_versions = steps.assign_plan_keys(
            tables, plan_dimension.build_initial_versions(dim_plan, plans)
        )
        steps.upsert_plan_versions(
            tables, new_versions, plan_dimension.build_scd1_updates(dim_plan, plans)
        )
        run_concurrently(
            tables.spark,
            partial(steps.refresh_facts, tables, plans, new_versions),
            partial(write_totals, tables, plans),
        )

    _run_full_load("overwrite_load", documents, warehouse, load_plans)


def insert_load(documents: DataFrame, warehouse: Store) -> None:
    """Run an insert-only load, adding new plans and writing facts for plans that have none."""
    _run_full_load("insert_load", documents, warehouse, steps.insert_missing)


def clean_facts(warehouse: Store) -> None:
    """Remove superseded, duplicate and orphaned facts.

    Each version keeps only the facts from its latest write, with a single plan fact. Removed rows
    are archived in ``REMOVED_FACT_TABLES`` with all their columns and an ``outcome``.
    """
    with audited(
        warehouse, "fact_cleanup", "MAINTENANCE"
    ) as run, warehouse.commit() as tables:
        fact_dfs = {name: tables.read(name) for name in FACTS}
        latest_writes = materialize(
            fact_cleanup.get_latest_writes(tables.read("dim_plan"), *fact_dfs.values())
        )

        def clean_table(name: str) -> None:
            classified = fact_cleanup.with_cleanup_outcome(
                fact_dfs[name], latest_writes, name == "fact_plan_costs"
            )
            classified = materialize(classified)
            tables.replace(name, classified.filter("outcome = 'kept'").drop("outcome"))
            tables.append(
                REMOVED_FACT_TABLES[name], classified.filter("outcome != 'kept'")
            )

        run_concurrently(tables.spark, *[partial(clean_table, name) for name in FACTS])
        steps.refresh_daily_costs(tables)
        all_facts = star.union_facts(*fact_dfs.values())
        run.log(
            tables,
            all_facts.selectExpr(
                "count(*) AS records_processed", "'SUCCESS' AS status"
            ),
        )


def refresh_monthly_service_costs(warehouse: Store) -> None:
    """Rebuild ``agg_monthly_service_costs`` from the service facts of current versions."""
    current_facts = star.enrich_service_facts(warehouse).filter("is_current")
    with warehouse.commit() as tables:
        monthly = facts.aggregate_monthly_service_costs(
            current_facts, "service_key", "plan_type_key"
        )
        tables.replace("agg_monthly_service_costs", monthly)


def write_plan_metrics_snapshot(
    states: DataFrame, warehouse: Store, days: Sequence[date]
) -> None:
    """Write the periodic snapshot fact for the given days, replacing any existing rows for those days."""
    date_keys = [(day.year * 10000 + day.month * 100 + day.day,) for day in days]
    date_keys_df = create_literal_df(
        warehouse.spark, record(snapshot_date_key=INT), date_keys
    )
    with warehouse.commit() as tables:
        snapshots = history.build_metrics_snapshots(states, days)
        tables.upsert(
            "fact_plan_metrics", snapshots, date_keys_df.columns, date_keys_df
        )


def _year_partition(date_key: str) -> PartitionSpec:
    return PartitionSpec("year", date_key, f"int({date_key} div 10000)")


def _run_full_load(
    job_name: str,
    documents: DataFrame,
    warehouse: Store,
    load_plans: Callable[[Draft, DataFrame], None],
) -> None:
    """Quarantine invalid documents, update the shared dimensions, call ``load_plans`` and log the run."""
    with audited(warehouse, job_name, "FULL_LOAD") as run, warehouse.commit() as tables:
        valid_states = _quarantine_invalid(tables, documents)
        effects = _classify_load_effects(
            valid_states, tables.read(QUARANTINE_TABLE), tables.read("dim_plan")
        )
        audit_entries, _ = run_concurrently(
            tables.spark,
            lambda: materialize(build_audit_entries(effects)),
            lambda: steps.update_dimensions(tables, valid_states),
        )
        load_plans(tables, steps.with_dimension_keys(tables, valid_states))
        run.log(tables, audit_entries)


def _quarantine_invalid(tables: Draft, documents: DataFrame) -> DataFrame:
    """Quarantine invalid documents and return the initial states of the valid ones."""
    flagged = admission.flag_suspect_documents(documents)
    suspect_docs = flagged.filter("is_doubtful").drop("is_doubtful")
    deduplicate = partial(first_per_key_in_place, may_repeat=F.col("is_doubtful"))
    states = history.build_initial_states(flagged, deduplicate, ["is_doubtful"]).drop(
        "is_doubtful"
    )
    valid_states, _ = run_concurrently(
        tables.spark,
        lambda: materialize(states),
        lambda: tables.replace(QUARANTINE_TABLE, admission.rejected(suspect_docs)),
    )
    return valid_states


def _classify_load_effects(
    valid_states: DataFrame, rejected: DataFrame, dim_plan: DataFrame
) -> DataFrame:
    """Classify each record's ``effect`` as inserted, updated or failed, using the pre-load plan dimension."""
    existing_plans = dim_plan.select(
        "plan_id", F.lit("updated").alias("effect")
    ).distinct()
    effects = valid_states.join(existing_plans, "plan_id", "left").selectExpr(
        "coalesce(effect, 'inserted')"
    )
    return effects.union(rejected.select(F.lit("failed"))).toDF("effect")
