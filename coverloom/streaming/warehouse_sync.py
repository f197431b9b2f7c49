"""Incrementally sync the warehouse from the collection's change feed between batch loads.

A change whose document differs from the plan's last loaded one closes the plan's current rows and
opens a new SCD Type 2 version with its own facts. Deletes are ignored.

Each state is logged once, with the ``plan_key`` it will use if it opens a version. A late-arriving
change can renumber, open or invalidate later versions, so each refresh rebuilds a plan's versions
and facts from its earliest new change onward. A batch load that modifies a plan supersedes all
changes up to the latest one seen for that plan, so those changes can no longer revise it.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.functions.dates import date_key, utc_now
from coverloom.jobs import load_steps as steps
from coverloom.jobs.audit import audited, log_incremental_checks
from coverloom.jobs.load_steps import DAILY_COSTS_TABLE, PLAN_STATES_TABLE
from coverloom.jobs.warehouse import nightly_load
from coverloom.operators import admission, dimensions, facts, history
from coverloom.operators.change_feed import get_written_documents
from coverloom.operators.dimensions import DEFAULT_SERVICE_CATEGORY
from coverloom.operators.joins import lookup_join
from coverloom.operators.logs import build_audit_entries
from coverloom.schemas import INT, PLAN_VERSION, SNAPSHOT_POSITION, record
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_literal_df, union_all
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.arrivals import to_revisit, get_new_records
from coverloom.streaming.runner import start_merge_stream

QUARANTINED_CHANGES = "quarantined_changes"

_SERVICE_REFERENCES = "service_mentions"


def run_initial_load(
    documents: DataFrame, warehouse: Store, run_date: date | None = None
) -> None:
    """Run the nightly load if the warehouse has never been loaded. Defaults to today's date."""
    if PLAN_STATES_TABLE not in warehouse.written:
        nightly_load(documents, warehouse, run_date or utc_now().date())


def start(
    changes: DataFrame, warehouse: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that refreshes changed plans, the daily aggregate and the quality checks."""
    warehouse.partitions[_SERVICE_REFERENCES] = bucket_by(warehouse.spark, "service_id")
    return start_merge_stream(
        changes,
        warehouse,
        "change_refresh",
        partial(_refresh_warehouse, warehouse),
        interval,
    )


def _refresh_warehouse(warehouse: Store, tables: Draft, changes: DataFrame) -> None:
    with audited(warehouse, "change_refresh", "INCREMENTAL") as run:
        tasks = [
            partial(step, tables, changes)
            for step in (_load_changes, _quarantine_changes)
        ]
        run.log(
            tables,
            build_audit_entries(union_all(run_concurrently(tables.spark, *tasks))),
        )


def _quarantine_changes(tables: Draft, changes: DataFrame) -> DataFrame:
    """Quarantine invalid documents and return their ``effect`` rows for the audit log."""
    validated = get_written_documents(changes).withColumn("reason", admission.fault())
    invalid_changes = get_new_records(
        validated.filter("reason IS NOT NULL"), tables, QUARANTINED_CHANGES, "change_id"
    )
    if steps.needs_write(tables, QUARANTINED_CHANGES, invalid_changes):
        tables.append(QUARANTINED_CHANGES, invalid_changes)
    return invalid_changes.selectExpr("'failed' AS effect")


def _load_changes(tables: Draft, changes: DataFrame) -> DataFrame:
    """Merge valid documents and return their ``effect`` rows for the audit log."""
    new_states = get_new_records(
        history.build_changed_states(changes), tables, PLAN_STATES_TABLE, "change_id"
    )
    dimension_tables = ("dim_organization", "dim_plan_type", "dim_date")
    (accepted_states, stored_states, stored_versions), *_ = run_concurrently(
        tables.spark,
        partial(_get_affected_states_and_versions, tables, new_states),
        partial(steps.update_dimensions, tables, new_states, dimension_tables),
        partial(_update_service_names, tables, new_states),
    )
    states_to_replay = stored_states.filter("NOT is_settled").drop("is_settled")
    # Materialize both: the dimension, both fact tables, the aggregate, checks and audit row reuse them.
    revised_states = materialize(
        steps.with_dimension_keys(tables, states_to_replay.unionByName(accepted_states))
    )
    versions = materialize(
        _extend_version_history(
            stored_versions, stored_states.filter("is_settled"), revised_states
        )
    )
    replaced_versions = stored_versions.filter("is_undone OR was_current").select(
        PLAN_VERSION.names
    )

    def build_facts(plan_versions: DataFrame) -> dict[str, DataFrame]:
        return steps.build_fact_tables(
            tables, revised_states.join(plan_versions, "plan_key", "left_semi")
        )

    invalidated_versions = stored_versions.filter("is_undone")
    new_facts = build_facts(versions)
    old_facts = build_facts(invalidated_versions)
    is_first_load = DAILY_COSTS_TABLE not in tables.written

    def write_facts() -> None:
        upsert_facts = partial(
            steps.write_each,
            tables.upsert,
            key=["plan_key"],
            replacing=invalidated_versions,
        )
        date_keys, _ = run_concurrently(
            tables.spark,
            partial(_collect_date_keys, revised_states),
            partial(upsert_facts, new_facts),
        )
        if not is_first_load:
            _recompute_daily_costs(tables, date_keys)

    def log_checks() -> None:
        if not is_first_load:
            before = replaced_versions, old_facts["fact_plan_costs"]
            log_incremental_checks(
                tables, before, (versions, new_facts["fact_plan_costs"])
            )

    run_concurrently(
        tables.spark,
        write_facts,
        log_checks,
        partial(tables.append, PLAN_STATES_TABLE, accepted_states),
        partial(
            tables.upsert, "dim_plan", versions, steps.VERSION_KEY, replaced_versions
        ),
    )
    if is_first_load:
        steps.refresh_daily_costs(tables)
    versioned_states = accepted_states.join(
        versions.select("plan_key", "plan_version"), "plan_key", "left"
    )
    return versioned_states.selectExpr(
        "if(plan_version = 1, 'inserted', 'updated') AS effect"
    )


def _get_affected_states_and_versions(
    tables: Draft, fresh: DataFrame
) -> list[DataFrame]:
    """Return the accepted new states with plan keys, and their plans' stored states and versions.

    A new state is accepted unless a batch load has superseded it.
    """
    state_log = tables.read_near(PLAN_STATES_TABLE, fresh)
    baselines = (
        state_log.filter(f"is_base AND change_id > {SNAPSHOT_POSITION}")
        .join(fresh.select("plan_id").distinct(), "plan_id", "left_semi")
        .selectExpr("plan_id", "change_id AS base")
    )
    with_baseline = lookup_join(fresh, baselines, "plan_id", ["change_id"])
    after_baseline = with_baseline.filter("base IS NULL OR change_id > base").drop(
        "base"
    )
    accepted_states = steps.assign_plan_keys(
        tables, after_baseline.withColumn("is_base", F.lit(False))
    )
    stored_dfs = run_concurrently(
        tables.spark,
        partial(to_revisit, state_log, accepted_states, "plan_id", "change_id"),
        partial(_get_versions_at_first_change, tables, accepted_states),
    )
    return [accepted_states, *stored_dfs]


def _get_versions_at_first_change(tables: Tables, arrived: DataFrame) -> DataFrame:
    """Return the changed plans' versions, flagged relative to each plan's first new change."""
    first_new_changes = arrived.groupBy("plan_id").agg(
        F.min("change_id").alias("first_new")
    )
    candidate_versions = tables.read_near("dim_plan", arrived)
    stored_versions = lookup_join(
        candidate_versions, first_new_changes, "plan_id", ["plan_key"], "inner"
    )
    flagged_versions = stored_versions.selectExpr(
        *PLAN_VERSION.names,
        "(opened_by >= first_new) IS TRUE AS is_undone",
        "NOT is_undone AND (is_current OR closed_by >= first_new) IS TRUE AS was_current",
    )
    return materialize(flagged_versions)


def _extend_version_history(
    stored_versions: DataFrame, settled_states: DataFrame, revised_states: DataFrame
) -> DataFrame:
    """Return the previously current rows, closed if superseded, and the versions after them."""
    max_versions = (
        stored_versions.filter("NOT is_undone")
        .groupBy("plan_id")
        .agg(F.max("plan_version").alias("n"))
    )
    seed_states = max_versions.join(settled_states, "plan_id", "full").selectExpr(
        "plan_id",
        f"{SNAPSHOT_POSITION}L AS change_id",
        "coalesce(content_hash, X'') AS content_hash",
        "coalesce(n, 0) AS stored_version",
    )
    plan_columns = ["plan_key", "plan_id", "plan_type_key", "org_key", "creation_date"]
    states = revised_states.select(
        *plan_columns, "change_id", "changed_on", "content_hash"
    )
    scd2_versions = materialize(
        history.build_scd2_versions(union_all([seed_states, states]))
    )

    expirations = scd2_versions.filter("plan_key IS NULL AND closed_by IS NOT NULL")
    expirations = expirations.selectExpr(
        "plan_id", "struct(is_current, expiration_date, closed_by) AS ending"
    )
    prior_versions = lookup_join(
        stored_versions.filter("was_current"), expirations, "plan_id", ["plan_key"]
    )
    expiry_columns = {
        name: F.coalesce(f"ending.{name}", name)
        for name in expirations.select("ending.*").columns
    }
    new_versions = scd2_versions.filter("plan_key IS NOT NULL").withColumnRenamed(
        "change_id", "opened_by"
    )
    return union_all(
        df.select(PLAN_VERSION.names)
        for df in (prior_versions.withColumns(expiry_columns), new_versions)
    )


def _collect_date_keys(states: DataFrame) -> list[int]:
    """Collect the distinct creation date keys to the driver.

    Their cardinality is low, and filtering on a literal list lets a scan skip most of a year's data.
    """
    return [
        key for (key,) in states.select(date_key("creation_date")).distinct().collect()
    ]


def _recompute_daily_costs(tables: Draft, date_keys: list[int]) -> None:
    year_filter = F.col("year").isin(sorted({key // 10000 for key in date_keys}))
    date_filter = F.expr(
        f"creation_date_key IN ({', '.join(map(str, date_keys)) or 'NULL'})"
    )
    plan_costs = tables.read("fact_plan_costs", only=year_filter).filter(date_filter)
    daily_costs = facts.aggregate_daily_plan_costs(
        plan_costs, "plan_type_key", "plan_key"
    )
    affected_dates = create_literal_df(
        tables.spark, record(date_key=INT), zip(date_keys)
    )
    tables.upsert(DAILY_COSTS_TABLE, daily_costs, ["date_key"], affected_dates)


def _update_service_names(tables: Draft, states: DataFrame) -> None:
    """Set each service's name from the latest change that links it, regardless of arrival order.

    A service first seen in the change feed takes its type from the earliest such change.
    """
    links = admission.service_links(states, ["change_id"])
    batch_references = materialize(
        dimensions.get_first_and_last_service_references(links)
    )
    range_columns = ["service_id", "first_change", "last_change"]
    stored_references = tables.read_near(
        _SERVICE_REFERENCES, batch_references, batch_references.select(range_columns)
    )
    stored_references = stored_references.toDF(
        "service_id", "first_known", "last_known"
    )
    resolved_services = materialize(
        batch_references.join(stored_references, "service_id", "left")
        .join(tables.read("dim_service"), "service_id", "left")
        .selectExpr(
            "*",
            f"coalesce(first_known, nvl2(service_key, {SNAPSHOT_POSITION}L, NULL)) AS typed_by",
            "if(last_known >= last_change, service_name, new_name) AS name",
            "if(typed_by <= first_change, service_type, new_type) AS type",
        )
    )
    changed_services = resolved_services.filter(
        "NOT (name <=> service_name AND type <=> service_type)"
    ).selectExpr(
        "service_key",
        "service_id",
        "name AS service_name",
        f"nvl2(service_key, service_category, '{DEFAULT_SERVICE_CATEGORY}') AS service_category",
        "type AS service_type",
    )
    range_exprs = [
        "service_id",
        "least(typed_by, first_change)",
        "greatest(last_known, last_change)",
    ]
    run_concurrently(
        tables.spark,
        partial(steps.write_dimension, tables, "dim_service", changed_services),
        partial(
            tables.upsert,
            _SERVICE_REFERENCES,
            resolved_services.selectExpr(range_exprs).toDF(*range_columns),
            ["service_id"],
        ),
    )
