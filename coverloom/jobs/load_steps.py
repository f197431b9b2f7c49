"""Common steps for all warehouse loads.

Each step takes plans in the ``history.build_initial_states`` schema and writes to an open transaction.
Two tables let batch loads and change feed loads be interleaved. ``plan_states`` stores each plan's
*base* state, from which a batch load last wrote facts, and any later states from the change feed.
``last_plan_key`` stores the highest surrogate key ever assigned.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.dates import timestamp_literal, utc_now
from coverloom.jobs.audit import log_checks
from coverloom.operators import admission, dimensions, facts, plan_dimension
from coverloom.operators.joins import lookup_join
from coverloom.schemas import FACTS, LONG, SNAPSHOT_POSITION, record
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_literal_df, union_all
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Tables

PLAN_STATES_TABLE = "plan_states"
DAILY_COSTS_TABLE = "agg_daily_plan_costs"
VERSION_KEY = ["plan_id", "plan_key"]
SHARED_DIMENSIONS = ("dim_organization", "dim_plan_type", "dim_service", "dim_date")

_LAST_PLAN_KEY = "last_plan_key"


def update_dimensions(
    tables: Draft,
    loaded: DataFrame,
    only: Sequence[str] = SHARED_DIMENSIONS,
    rename: bool = True,
) -> None:
    """Update the shared dimensions, preserving existing surrogate keys.

    If ``rename`` is false, existing organization and service names are also preserved.
    """
    members = materialize(dimensions.get_distinct_members(loaded))
    org_ids = members.select("org_id").dropna()
    type_codes = members.select("plan_type_code").dropna()

    def merge_services(existing: DataFrame) -> DataFrame:
        links = admission.service_links(loaded, ["load_order"])
        return dimensions.merge_services(
            existing, dimensions.get_first_service_references(links), rename
        )

    merge_fns = {
        "dim_organization": lambda existing: dimensions.merge_organizations(
            existing, org_ids, rename
        ),
        "dim_plan_type": lambda existing: dimensions.merge_plan_types(
            existing, type_codes
        ),
        "dim_service": merge_services,
    }

    def update_dimension(name: str) -> None:
        if name in merge_fns:
            write_dimension(
                tables, name, merge_fns[name](tables.read(name)).filter("is_changed")
            )
        else:
            missing_dates = materialize(
                dimensions.build_missing_date_rows(tables.read(name), members)
            )
            if needs_write(tables, name, missing_dates):
                tables.merge(name, missing_dates, ["date_key"])

    run_concurrently(tables.spark, *[partial(update_dimension, name) for name in only])


def write_dimension(tables: Draft, name: str, changed: DataFrame) -> None:
    """Merge any changed rows into a shared dimension, assigning surrogate keys to new rows."""
    existing = tables.read(name)
    plans = tables.read("dim_plan")
    key_col = existing.columns[0]
    referencing_dfs = [plans] if key_col in plans.columns else []
    keyed = dimensions.assign_surrogate_keys(
        changed.select(existing.columns), key_col, existing, *referencing_dfs
    )
    if needs_write(tables, name, keyed):
        tables.merge(name, keyed, [key_col])


def needs_write(tables: Tables, name: str, changed: DataFrame) -> bool:
    """Return whether the table has changed rows or has never been written."""
    return name not in tables.written or not changed.isEmpty()


def last_plan_key(tables: Tables) -> int:
    """Return the highest ``plan_key`` in use, including keys referenced only by orphaned facts."""
    table_names = (
        [_LAST_PLAN_KEY] if _LAST_PLAN_KEY in tables.written else ["dim_plan", *FACTS]
    )
    used_keys = union_all(tables.read(name).select("plan_key") for name in table_names)
    return used_keys.agg(F.zeroifnull(F.max("plan_key"))).first()[0]


def assign_plan_keys(tables: Draft, rows: DataFrame) -> DataFrame:
    """Assign a new sequential ``plan_key`` to each row."""

    def create_key_df(key: int) -> DataFrame:
        return create_literal_df(tables.spark, record(plan_key=LONG), [(key,)])

    last_key = last_plan_key(tables)
    unkeyed = rows.withColumn("plan_key", F.lit(None).cast(LONG))
    keyed = dimensions.assign_surrogate_keys(
        unkeyed, "plan_key", create_key_df(last_key)
    )
    if (count := keyed.count()) or _LAST_PLAN_KEY not in tables.written:
        tables.replace(_LAST_PLAN_KEY, create_key_df(last_key + count))
    return keyed


def upsert_plan_versions(
    tables: Draft, inserts: DataFrame, updates: DataFrame | None = None
) -> None:
    """Upsert plan dimension rows. ``inserts`` have new keys, so they never replace existing rows."""
    empty_df = tables.read("dim_plan").limit(0)
    replacements = empty_df if updates is None else materialize(updates)
    rows = union_all([empty_df, inserts, replacements])
    if needs_write(tables, "dim_plan", rows):
        tables.upsert("dim_plan", rows, VERSION_KEY, replacements)


def with_dimension_keys(tables: Tables, loaded: DataFrame) -> DataFrame:
    """Add the organization and plan type surrogate keys to each plan."""
    return plan_dimension.with_dimension_keys(
        loaded,
        tables.read("dim_organization"),
        tables.read("dim_plan_type"),
        "load_order",
    )


def with_plan_keys(tables: Tables, plans: DataFrame) -> DataFrame:
    """Add the ``plan_key`` of the version that each plan's facts should reference."""
    return plans.join(
        plan_dimension.get_plan_keys_for_facts(tables.read("dim_plan")), "plan_id"
    )


def build_fact_tables(tables: Tables, keyed_plans: DataFrame) -> dict[str, DataFrame]:
    """Build the rows of both cost fact tables from plans that already have all their surrogate keys."""
    service_facts = facts.build_service_cost_facts(keyed_plans, ["plan_key", "org_key"])
    service_keys = tables.read("dim_service").select("service_id", "service_key")
    fact_dfs = {
        "fact_plan_costs": facts.build_plan_cost_facts(
            keyed_plans, ["plan_key", "org_key", "plan_type_key"]
        ),
        "fact_service_costs": lookup_join(
            service_facts, service_keys, "service_id", ["plan_key"]
        ),
    }
    metadata_cols = {
        "fact_key": F.lit(None).cast(LONG),
        "created_at": timestamp_literal(utc_now()),
    }
    return {
        name: df.withColumns(metadata_cols).select(FACTS[name].names)
        for name, df in fact_dfs.items()
    }


def refresh_facts(tables: Draft, plans: DataFrame, opened: DataFrame) -> None:
    """Replace the facts of each plan's version with those derived from its document.

    Plans that match their latest state are skipped unless they have a new version in ``opened``.
    If stored states exist, content hashes are compared first to avoid shuffling unchanged plans.
    """
    opened_flags = opened.select("plan_id", F.lit(True).alias("is_opened"))
    has_states = PLAN_STATES_TABLE in tables.written

    def filter_stale_plans(df: DataFrame) -> DataFrame:
        with_state = _with_last_state(tables, with_plan_keys(tables, df))
        if not has_states:
            return with_state
        flagged = with_state.join(opened_flags, "plan_id", "left")
        return flagged.filter("is_opened OR NOT content_hash <=> last_hash")

    if has_states:
        changed = filter_stale_plans(plans.select("plan_id", "content_hash"))
        changed_keys = materialize(changed.select("plan_id", "plan_key", "last_change"))
        _replace_facts(
            tables, lookup_join(plans, changed_keys, "plan_id", ["plan_id"], "inner")
        )
    else:
        _replace_facts(tables, filter_stale_plans(plans))


def insert_missing(tables: Draft, plans: DataFrame) -> None:
    """Insert new plans, and write facts for plans that have none yet."""
    new_versions = plan_dimension.build_initial_versions(tables.read("dim_plan"), plans)
    upsert_plan_versions(tables, assign_plan_keys(tables, new_versions))
    keys = plan_dimension.get_plan_keys_for_facts(tables.read("dim_plan"))
    for name in FACTS:
        keys = keys.join(
            tables.read(name).select("plan_key").distinct(), "plan_key", "left_anti"
        )
    with_state = _with_last_state(tables, plans.join(keys, "plan_id"))
    _replace_facts(tables, with_state.filter("NOT content_hash <=> last_hash"))


def refresh_daily_costs(tables: Draft) -> None:
    """Rebuild the daily aggregate from all plan facts and log the data quality checks."""
    daily = facts.aggregate_daily_plan_costs(
        tables.read("fact_plan_costs"), "plan_type_key", "plan_key"
    )
    run_concurrently(
        tables.spark,
        partial(tables.replace, DAILY_COSTS_TABLE, daily),
        partial(log_checks, tables),
    )


def write_each(
    write: Callable[..., None], rows: Mapping[str, DataFrame], **options
) -> None:
    """Write multiple tables concurrently using the given ``Transaction`` write method."""
    spark = next(iter(rows.values())).sparkSession
    run_concurrently(
        spark, *[partial(write, *table, **options) for table in rows.items()]
    )


def _with_last_state(tables: Tables, plans: DataFrame) -> DataFrame:
    latest_states = (
        tables.read(PLAN_STATES_TABLE)
        .groupBy("plan_id")
        .agg(
            F.max("change_id").alias("last_change"),
            F.max_by("content_hash", "change_id").alias("last_hash"),
        )
    )
    return plans.join(latest_states, "plan_id", "left")


def _replace_facts(tables: Draft, stale_plans: DataFrame) -> None:
    """Replace the facts of the given plans and record their documents as the new base states."""
    stale_plans = materialize(stale_plans)
    if not needs_write(tables, DAILY_COSTS_TABLE, stale_plans):
        log_checks(tables)
        return
    change_id = F.coalesce("last_change", F.lit(SNAPSHOT_POSITION)).alias("change_id")
    base_states = stale_plans.select(
        "plan_id", change_id, "content_hash", F.lit(True).alias("is_base")
    )
    base_states = union_all([tables.read(PLAN_STATES_TABLE).limit(0), base_states])

    def write_facts() -> None:
        fact_dfs = build_fact_tables(tables, stale_plans)
        write_each(tables.upsert, fact_dfs, key=["plan_key"], replacing=stale_plans)
        refresh_daily_costs(tables)

    run_concurrently(
        tables.spark,
        write_facts,
        partial(tables.upsert, PLAN_STATES_TABLE, base_states, ["plan_id"]),
    )
