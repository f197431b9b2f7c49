"""Data quality checks for the warehouse tables. They only report and never fail a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.admission import org_id
from coverloom.operators.joins import lookup_join

MAX_FACT_DEDUCTIBLE = 100_000
# Maps each check name to its table and a description of the rows it counts.
CHECKS = {
    "null_keys": ("dim_plan", "Rows without a plan id or type"),
    "cost_range": ("fact_plan_costs", "Negative or excessive amounts"),
    "orphan_facts": ("fact_plan_costs", "Facts whose plan is not stored"),
}


def compute_check_counts(plans: DataFrame, plan_facts: DataFrame) -> DataFrame:
    """Return ``records_checked`` and the failure count (``actual_value``) per ``check_name``."""
    is_out_of_range = f"deductible NOT BETWEEN 0 AND {MAX_FACT_DEDUCTIBLE} OR copay < 0"
    fact_counts_df = plan_facts.groupBy("plan_key").agg(
        F.count("*").alias("facts"), F.expr(f"count_if({is_out_of_range}) AS odd")
    )
    versions_df = plans.selectExpr(
        "plan_key", "plan_id IS NULL OR plan_type_key IS NULL AS lacks_key"
    )
    # The full outer join has each plan version exactly once, so a single scan of the plan
    # dimension serves both the null key and orphan checks.
    totals_df = fact_counts_df.join(versions_df, "plan_key", "full").selectExpr(
        "count(lacks_key) AS versions",
        "count_if(lacks_key) AS keyless",
        "coalesce(sum(facts), 0) AS facts",
        "coalesce(sum(odd), 0) AS odd",
        "coalesce(sum(facts) FILTER (WHERE lacks_key IS NULL), 0) AS orphans",
    )
    return totals_df.selectExpr(
        """stack(3,
        'null_keys', versions, keyless,
        'cost_range', facts, odd,
        'orphan_facts', facts, orphans) AS (check_name, records_checked, actual_value)"""
    )


def count_orphan_plan_costs(documents: DataFrame, plans: DataFrame) -> DataFrame:
    """Count the cost rows with an unknown or expired plan per organization, before a load."""
    plan_status_df = plans.groupBy("plan_id").agg(
        F.expr("bool_or(is_current <=> true) AS has_current")
    )
    costs_df = documents.filter("plan_cost_shares IS NOT NULL").select(
        "doc_id", F.col("object_id").alias("plan_id"), org_id()
    )
    return (
        lookup_join(costs_df, plan_status_df, "plan_id", ["doc_id"])
        .groupBy("org_id")
        .agg(
            F.count("*").alias("cost_rows"),
            F.expr("count_if(has_current IS NULL) AS orphan_rows"),
            F.expr("count_if(NOT has_current) AS expired_rows"),
        )
    )
