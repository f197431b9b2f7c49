"""Reporting views and the dashboard built on them.

The views take denormalized facts, which include dimension names. These come either from a loaded
warehouse (:mod:`coverloom.operators.star`) or from the ``preview_`` functions, which compute what
loading a collection would produce without writing a warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.amounts import sum_money, unrounded_mean
from coverloom.functions.dates import month_name
from coverloom.functions.text import title_case
from coverloom.operators.admission import service_links
from coverloom.operators.dimensions import get_first_service_references, merge_services
from coverloom.operators.facts import build_plan_cost_facts, build_service_cost_facts
from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import first_per_key, with_global_row_number
from coverloom.sources.frames import union_all

CURRENT_PLANS_VIEW_NAME = "v_current_plans_analysis"
MONTHLY_COSTS_VIEW_NAME = "v_monthly_cost_trends"
SERVICE_COSTS_VIEW_NAME = "v_service_cost_analysis"

_PLAN_COST_COLUMNS = [
    "plan_id",
    "plan_type_name",
    "org_name",
    "deductible",
    "copay",
    "total_cost_shares",
]


def preview_plan_costs(plans: DataFrame, plan_types: DataFrame) -> DataFrame:
    """Return the denormalized plan facts that loading these plans would produce."""
    passthrough_columns = ["plan_id", "plan_type_name", "org_id", "creation_date"]
    facts_df = build_plan_cost_facts(
        _with_type_name(plans, plan_types), passthrough_columns
    )
    return facts_df.withColumnRenamed("org_id", "org_name").withColumns(
        {
            "year": F.year("creation_date"),
            "month": F.month("creation_date"),
            "month_name": month_name("creation_date"),
            "is_current": F.lit(True),
        }
    )


def preview_service_costs(
    plans: DataFrame, plan_types: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the denormalized service facts that loading these plans would produce."""
    merged_df = merge_services(
        services, get_first_service_references(service_links(plans, ["load_order"]))
    )
    service_lookup_df = merged_df.select(
        "service_id", "service_name", "service_category"
    )
    facts_df = build_service_cost_facts(
        _with_type_name(plans, plan_types), ["plan_id", "plan_type_name"]
    )
    return lookup_join(
        facts_df, service_lookup_df, "service_id", ["plan_id"]
    ).withColumn("is_current", F.lit(True))


def current_plans(plan_costs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return current plans with their type, organization, costs and calendar attributes."""
    current_df = plan_costs.filter("is_current")
    return current_df.select(
        *_PLAN_COST_COLUMNS, "creation_date", "year", "month_name", *also
    )


def latest_costs(plan_costs: DataFrame) -> DataFrame:
    """Return the amounts of each plan's latest fact, by creation date, version, then fact key."""
    newest_first = [
        F.desc(name) for name in ("creation_date_key", "plan_version", "fact_key")
    ]
    latest_df = first_per_key(plan_costs, ["plan_id"], newest_first)
    return latest_df.select("plan_id", "deductible", "copay")


def rank_current_plans_by_cost(plan_costs: DataFrame) -> DataFrame:
    """Rank all current plans by total cost, highest first."""
    plans_df = current_plans(plan_costs).select(_PLAN_COST_COLUMNS)
    return with_global_row_number(plans_df, [F.desc("total_cost_shares"), "plan_id"])


def summarize_plan_types(plan_costs: DataFrame) -> DataFrame:
    """Aggregate current plan counts and costs per type name, ranked by descending total cost."""
    summary_df = (
        current_plans(plan_costs)
        .groupBy("plan_type_name")
        .agg(
            F.count("*").alias("plan_count"),
            *_mean_amounts("deductible", "copay"),
            sum_money("total_cost_shares").alias("total_costs"),
        )
    )
    ranked_df = with_global_row_number(
        summary_df, [F.desc("total_costs"), F.asc_nulls_last("plan_type_name")]
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def monthly_costs(plan_costs: DataFrame, current_only: bool = False) -> DataFrame:
    """Aggregate plan costs by creation month and type name.

    All plan versions are included unless ``current_only`` is set.
    """
    facts_df = plan_costs.filter("is_current") if current_only else plan_costs
    return facts_df.groupBy("year", "month", "month_name", "plan_type_name").agg(
        F.count_distinct("plan_id").alias("plans_count"),
        *_mean_amounts("deductible", "copay"),
        sum_money("total_cost_shares").alias("total_cost_shares"),
    )


def service_costs(service_facts: DataFrame, current_only: bool = False) -> DataFrame:
    """Aggregate service costs by service name, category and plan type.

    All plan versions are included unless ``current_only`` is set.
    """
    facts_df = service_facts.filter("is_current") if current_only else service_facts
    return facts_df.groupBy("service_name", "service_category", "plan_type_name").agg(
        F.count("*").alias("service_count"),
        *_mean_amounts("copay", "deductible"),
        sum_money("total_service_cost").alias("total_cost"),
    )


def register_views(
    plan_costs: DataFrame, service_facts: DataFrame
) -> dict[str, DataFrame]:
    """Register the three reporting views as temp views and return them keyed by name."""
    views = {
        CURRENT_PLANS_VIEW_NAME: current_plans(plan_costs),
        MONTHLY_COSTS_VIEW_NAME: monthly_costs(plan_costs),
        SERVICE_COSTS_VIEW_NAME: service_costs(service_facts),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def build_dashboard(views: dict[str, DataFrame]) -> DataFrame:
    """Build the data for the four dashboard charts, with one row per chart, label and metric.

    The charts aggregate the views' rows, so the monthly means are unweighted and a service is
    counted once per category and plan type, not once per use.
    """
    row_count = F.count("*").cast("double").alias("count")
    monthly_means = [
        F.avg(name).alias(name) for name in ("avg_deductible", "avg_copay")
    ]
    charts = {
        "total_plans": views[CURRENT_PLANS_VIEW_NAME].agg(
            F.lit("").alias("label"), row_count
        ),
        "costs_by_type": views[CURRENT_PLANS_VIEW_NAME]
        .groupBy(F.col("plan_type_name").alias("label"))
        .agg(*_mean_amounts("deductible", "copay")),
        "monthly_costs": views[MONTHLY_COSTS_VIEW_NAME]
        .groupBy(F.col("month_name").alias("label"))
        .agg(*monthly_means),
        "service_distribution": views[SERVICE_COSTS_VIEW_NAME]
        .groupBy(F.col("service_name").alias("label"))
        .agg(row_count),
    }
    return union_all(
        chart_df.unpivot("label", None, "metric", "metric_value").selectExpr(
            f"'{name}' AS chart", "*"
        )
        for name, chart_df in charts.items()
    )


def _mean_amounts(*amount_columns: str) -> list[Column]:
    return [unrounded_mean(name).alias(f"avg_{name}") for name in amount_columns]


def _with_type_name(plans: DataFrame, plan_types: DataFrame) -> DataFrame:
    joined_df = lookup_join(plans, plan_types, "plan_type_code", ["plan_id"])
    is_unmatched = F.isnull("plan_type_key")
    type_name = F.when(is_unmatched, title_case("plan_type_code")).otherwise(
        F.col("plan_type_name")
    )
    return joined_df.withColumn("plan_type_name", type_name)
