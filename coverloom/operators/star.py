"""Queries over the star schema of a loaded warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from coverloom.functions.dates import month_name
from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import first_per_key
from coverloom.operators.plan_dimension import with_natural_keys
from coverloom.sources.frames import union_all
from coverloom.sources.store import Tables

_FACT_KEY = ["plan_key", "fact_key"]


def denormalize_plan_costs(warehouse: Tables) -> DataFrame:
    """Join the plan facts to their dimensions and add calendar attributes."""
    plans_df = warehouse.read("dim_plan").select(
        "plan_key", "plan_id", "plan_version", "is_current"
    )
    facts_df = lookup_join(
        warehouse.read_partitioned("fact_plan_costs"),
        plans_df,
        "plan_key",
        _FACT_KEY,
        "inner",
    )
    facts_df = lookup_join(
        facts_df, warehouse.read("dim_plan_type"), "plan_type_key", _FACT_KEY, "inner"
    )
    facts_df = lookup_join(
        facts_df, warehouse.read("dim_organization"), "org_key", _FACT_KEY, "inner"
    )
    with_dates_df = facts_df.selectExpr(
        "*",
        "int(creation_date_key div 100 % 100) AS month",
        "make_date(year, month, creation_date_key % 100) AS creation_date",
    )
    return with_dates_df.withColumn("month_name", month_name("creation_date"))


def enrich_service_facts(warehouse: Tables) -> DataFrame:
    """Return the service facts with their year and their plan version's type and current flag."""
    plans_df = warehouse.read("dim_plan").select(
        "plan_key", "plan_type_key", "is_current"
    )
    facts_df = warehouse.read_partitioned("fact_service_costs")
    return lookup_join(facts_df, plans_df, "plan_key", _FACT_KEY, "inner")


def denormalize_service_costs(warehouse: Tables) -> DataFrame:
    """Join the service facts to the service and plan type dimensions."""
    facts_df = enrich_service_facts(warehouse)
    facts_df = lookup_join(
        facts_df, warehouse.read("dim_service"), "service_key", _FACT_KEY, "inner"
    )
    return lookup_join(
        facts_df, warehouse.read("dim_plan_type"), "plan_type_key", _FACT_KEY, "inner"
    )


def union_facts(plan_facts: DataFrame, service_facts: DataFrame) -> DataFrame:
    """Union the plan and service facts, with ``fact_kind``, ``date_key`` and ``total_cost``."""
    column_renames = {"creation_date_key": "date_key"}
    column_renames |= dict.fromkeys(
        ["total_cost_shares", "total_service_cost"], "total_cost"
    )
    return union_all(
        facts_df.withColumnsRenamed(column_renames).withColumn("fact_kind", F.lit(kind))
        for kind, facts_df in {"plan": plan_facts, "service": service_facts}.items()
    )


def get_facts_with_natural_keys(warehouse: Tables) -> DataFrame:
    """Return all facts with their plan version and natural keys, which are null if unmatched."""
    facts_df = union_facts(
        warehouse.read("fact_plan_costs"), warehouse.read("fact_service_costs")
    )
    dimension_columns = {
        "dim_plan": ["plan_key", "plan_id", "plan_version", "is_current"],
        "dim_organization": ["org_key", "org_id"],
        "dim_plan_type": ["plan_type_key", "plan_type_code"],
        "dim_service": ["service_key", "service_id"],
    }
    for table, columns in dimension_columns.items():
        facts_df = lookup_join(
            facts_df, warehouse.read(table).select(columns), columns[0], _FACT_KEY
        )
    attribute_columns = [
        column for columns in dimension_columns.values() for column in columns[1:]
    ]
    fact_columns = ["date_key", "deductible", "copay", "total_cost"]
    return facts_df.select("fact_kind", "plan_key", *attribute_columns, *fact_columns)


def count_facts_per_plan(warehouse: Tables) -> DataFrame:
    """Count the ``plan_facts`` of each plan across its versions, omitting plans without facts."""
    version_counts_df = warehouse.read("fact_plan_costs").groupBy("plan_key").count()
    versions_df = version_counts_df.join(warehouse.read("dim_plan"), "plan_key")
    return versions_df.groupBy("plan_id").agg(F.sum("count").alias("plan_facts"))


def get_plans_with_natural_keys(warehouse: Tables) -> DataFrame:
    """Return the plan dimension with ``org_id`` and ``plan_type_code``."""
    organizations_df = warehouse.read("dim_organization")
    plan_types_df = warehouse.read("dim_plan_type")
    return with_natural_keys(
        warehouse.read("dim_plan"), organizations_df, plan_types_df
    )


def build_plan_overview(warehouse: Tables) -> DataFrame:
    """Join each plan's current version to its plan fact and its service fact count and total."""
    plan_costs_df = warehouse.read("fact_plan_costs").drop("org_key", "plan_type_key")
    service_totals_df = (
        warehouse.read("fact_service_costs")
        .groupBy("plan_key")
        .agg(F.count("*").alias("facts"), sum_money("total_service_cost").alias("cost"))
    )
    current_df = first_per_key(
        get_plans_with_natural_keys(warehouse).filter("is_current"),
        ["plan_id"],
        [F.desc("plan_key")],
    )
    return (
        current_df.join(plan_costs_df, "plan_key", "left")
        .join(service_totals_df, "plan_key", "left")
        .selectExpr(
            "* EXCEPT (facts, cost)",
            "coalesce(facts, 0) AS service_facts",
            f"CAST(coalesce(cost, 0) AS {MONEY_TOTAL_TYPE}) AS total_service_cost",
        )
    )


def count_table_rows(warehouse: Tables) -> DataFrame:
    """Count the rows of the main tables. Joining the service facts must not drop or add rows."""
    services_df = warehouse.read("dim_service")
    joined_df = lookup_join(
        enrich_service_facts(warehouse), services_df, "service_key", _FACT_KEY, "inner"
    )
    tables = {
        "Plans": warehouse.read("dim_plan"),
        "Services": services_df,
        "Organizations": warehouse.read("dim_organization"),
        "Plan Cost Facts": warehouse.read("fact_plan_costs"),
        "Service Cost Facts": warehouse.read("fact_service_costs"),
        "Joined Service Facts": joined_df,
    }
    return union_all(
        df.agg(F.lit(entity).alias("entity"), F.count("*").alias("row_count"))
        for entity, df in tables.items()
    )
