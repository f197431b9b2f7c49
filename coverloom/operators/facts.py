"""Build cost fact tables and their aggregate tables from loaded plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.amounts import MONEY_TYPE, to_money, sum_money, rounded_mean
from coverloom.functions.dates import date_key
from coverloom.operators.admission import org_id, plan_type_code, service_links
from coverloom.operators.joins import lookup_join
from coverloom.operators.plan_dimension import (
    get_current_plan_keys,
    with_dimension_keys,
)
from coverloom.operators.projections import LINK_FIELDS


def build_plan_cost_facts(loaded_plans: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build one fact row per plan that has cost shares."""
    return loaded_plans.filter("deductible IS NOT NULL").select(
        *keep,
        date_key("creation_date").alias("creation_date_key"),
        "deductible",
        "copay",
        "total_cost_shares",
    )


def build_service_cost_facts(loaded_plans: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build one fact row per link with a service and cost shares, keyed to the plan's creation date."""
    links = service_links(
        loaded_plans, [*keep, date_key("creation_date").alias("date_key")]
    )
    facts = links.filter("is_priced").select(
        *keep,
        "link_pos",
        "service_id",
        "date_key",
        to_money("deductible").alias("deductible"),
        to_money("copay").alias("copay"),
    )
    return facts.withColumn(
        "total_service_cost", F.expr(f"CAST(deductible + copay AS {MONEY_TYPE})")
    )


def service_fact_count() -> Column:
    """Return the number of rows :func:`build_service_cost_facts` produces for a loaded plan."""
    priced_links_sql = (
        "filter(services, link -> link.is_priced AND link.service_id <> '')"
    )
    return F.expr(f"coalesce(array_size({priced_links_sql}), 0)")


def plan_totals(loaded_plans: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each plan's link count and plan-level amounts, which are 0 if it has no cost shares."""
    amount_cols = {
        "total_deductible": "deductible",
        "total_copay": "copay",
        "total_cost": "total_cost_shares",
    }
    return loaded_plans.select(
        *keep,
        date_key("creation_date").alias("creation_date_key"),
        "total_services",
        *[
            F.zeroifnull(amount).cast(MONEY_TYPE).alias(name)
            for name, amount in amount_cols.items()
        ],
    )


def aggregate_daily_plan_costs(
    plan_facts: DataFrame, type_col: str, plan_col: str | None = None
) -> DataFrame:
    """Aggregate plan costs by creation date and ``type_col``, the plan type key or code column.

    If a plan can have multiple facts, pass ``plan_col`` to count distinct plans by that column.
    """
    return plan_facts.groupBy(
        F.col("creation_date_key").alias("date_key"), type_col
    ).agg(
        (F.count_distinct(plan_col) if plan_col else F.count("*")).alias("total_plans"),
        rounded_mean("deductible").alias("avg_deductible"),
        rounded_mean("copay").alias("avg_copay"),
        sum_money("total_cost_shares").alias("total_cost_shares"),
    )


def aggregate_monthly_service_costs(
    service_facts: DataFrame, service_col: str, type_col: str
) -> DataFrame:
    """Aggregate service costs by month, service and plan type.

    ``service_col`` and ``type_col`` name the service and plan type key or code columns.
    """
    year = F.expr("int(date_key div 10000) AS year")
    month = F.expr("int(date_key div 100 % 100) AS month")
    return service_facts.groupBy(year, month, service_col, type_col).agg(
        F.count("*").alias("total_services"),
        rounded_mean("total_service_cost").alias("avg_service_cost"),
        sum_money("copay").alias("total_copay"),
        sum_money("deductible").alias("total_deductible"),
    )


def resolve_service_keys(
    documents: DataFrame,
    plans: DataFrame,
    organizations: DataFrame,
    plan_types: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Resolve surrogate keys for each link whose service and current plan are in the dimensions.

    Document-level keys are looked up before the links are exploded.
    """
    natural_keys = documents.select(
        "doc_id",
        F.col("object_id").alias("plan_id"),
        org_id(),
        plan_type_code(),
        date_key("creation_date").alias("date_key"),
        F.col(LINK_FIELDS["service_id"]).alias("service_ids"),
    )
    matched_plans = lookup_join(
        natural_keys, get_current_plan_keys(plans), "plan_id", ["doc_id"], "inner"
    )
    keyed_plans = with_dimension_keys(
        matched_plans, organizations, plan_types, "doc_id"
    )
    links = keyed_plans.selectExpr(
        "*", "posexplode(service_ids) AS (link_pos, service_id)"
    )
    service_keys = services.select("service_id", "service_key")
    return lookup_join(links, service_keys, "service_id", ["doc_id"], "inner").select(
        "doc_id",
        "link_pos",
        "plan_key",
        "service_key",
        "org_key",
        "plan_type_key",
        "date_key",
    )
