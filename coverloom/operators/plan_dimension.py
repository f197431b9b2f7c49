"""Plan dimension load strategies: insert-only, SCD Type 1 (overwrite) and SCD Type 2 (history).

``incoming_df`` has one row per plan, with ``plan_id``, ``plan_type_key``, ``org_key`` and
``creation_date``. The load functions return only inserted or updated rows. Inserted rows have no
surrogate key yet, and existing rows always keep theirs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join


def with_dimension_keys(
    plans: DataFrame,
    organizations: DataFrame,
    plan_types: DataFrame,
    row_id_col: str = "plan_id",
) -> DataFrame:
    """Look up the surrogate keys ``org_key`` and ``plan_type_key``, leaving null if unmatched."""
    with_org_key_df = lookup_join(
        plans, organizations.select("org_id", "org_key"), "org_id", [row_id_col]
    )
    type_keys = plan_types.select("plan_type_code", "plan_type_key")
    return lookup_join(with_org_key_df, type_keys, "plan_type_code", [row_id_col])


def with_natural_keys(
    versions: DataFrame, organizations: DataFrame, plan_types: DataFrame
) -> DataFrame:
    """Add ``org_id`` and ``plan_type_code`` to dimension rows, leaving null if a key is unmatched."""
    with_org_id_df = lookup_join(
        versions, organizations.select("org_key", "org_id"), "org_key", ["plan_key"]
    )
    type_codes = plan_types.select("plan_type_key", "plan_type_code")
    return lookup_join(with_org_id_df, type_codes, "plan_type_key", ["plan_key"])


def get_current_plan_keys(dimension_df: DataFrame) -> DataFrame:
    """Return the ``plan_key`` of each plan's current row, or the highest if several are current."""
    return (
        dimension_df.filter("is_current")
        .groupBy("plan_id")
        .agg(F.max("plan_key").alias("plan_key"))
    )


def get_plan_keys_for_facts(dimension_df: DataFrame) -> DataFrame:
    """Return the ``plan_key`` for each plan's facts: the current row's, falling back to the latest."""
    plan_key = F.expr(
        "coalesce(max(plan_key) FILTER (WHERE is_current), max(plan_key))"
    )
    return dimension_df.groupBy("plan_id").agg(plan_key.alias("plan_key"))


def build_initial_versions(
    dimension_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Build version 1 of each plan not yet in the dimension, effective on its creation date."""
    new_plans = incoming_df.join(
        dimension_df.select("plan_id").distinct(), "plan_id", "left_anti"
    )
    return _build_current_rows(new_plans, F.lit(1), F.col("creation_date"))


def build_scd1_updates(dimension_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the existing rows whose type or organization changed, with the new values applied."""
    updates_df = incoming_df.selectExpr(
        "plan_id", "plan_type_key AS new_type", "org_key AS new_org"
    )
    changed_df = lookup_join(
        dimension_df, updates_df, "plan_id", ["plan_key"], "inner"
    ).filter("NOT (plan_type_key <=> new_type AND org_key <=> new_org)")
    updated_cols = {"plan_type_key": F.col("new_type"), "org_key": F.col("new_org")}
    return changed_df.withColumns(updated_cols).select(dimension_df.columns)


def build_new_versions(
    dimension_df: DataFrame, incoming_df: DataFrame, run_date: date
) -> DataFrame:
    """Build an SCD Type 2 version for each plan whose type or organization differs from its current row.

    The version is effective on ``run_date``, or on the creation date if the plan is new.
    """
    existing_plans = dimension_df.groupBy("plan_id").agg(
        F.zeroifnull(F.max("plan_version")).alias("last_version"),
        *[
            F.expr(
                f"max_by({name}, plan_key) FILTER (WHERE is_current) AS current_{name}"
            )
            for name in ("org_key", "plan_type_key")
        ],
    )
    changed_df = incoming_df.join(existing_plans, "plan_id", "left").filter(
        "NOT (org_key <=> current_org_key AND plan_type_key <=> current_plan_type_key)"
    )
    effective_date = F.when(F.isnull("last_version"), F.col("creation_date")).otherwise(
        F.lit(run_date)
    )
    return _build_current_rows(
        changed_df, F.zeroifnull("last_version") + 1, effective_date
    )


def expire_current_versions(
    dimension_df: DataFrame, new_versions: DataFrame, run_date: date
) -> DataFrame:
    """Return the current rows superseded by ``new_versions``, expired as of ``run_date``."""
    current_df = dimension_df.filter("is_current")
    superseded_df = lookup_join(
        current_df, new_versions.select("plan_id"), "plan_id", ["plan_key"], "left_semi"
    )
    return superseded_df.withColumns(
        {"is_current": F.lit(False), "expiration_date": F.lit(run_date)}
    )


def _build_current_rows(
    plans: DataFrame, version: Column, effective_date: Column
) -> DataFrame:
    return plans.select(
        "plan_id",
        "plan_type_key",
        "org_key",
        version.alias("plan_version"),
        F.lit(True).alias("is_current"),
        effective_date.alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
    )
