"""Approximate aggregates, models and pattern mining over plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverloom.operators import associations, cost_model, estimates, shared_ids
from coverloom.operators.cost_tiers import assign_cost_tiers
from coverloom.operators.type_suggestion import suggest_plan_types
from coverloom.sources.tables import read_documents


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plan, organization and service counts, per plan type and overall."""
    return estimates.estimate_distinct_counts(read_documents(spark, data_dir))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of total cost per plan type."""
    return estimates.estimate_cost_percentiles(read_documents(spark, data_dir))


def approx_frequent_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that account for at least 0.5% of all links, with estimated counts."""
    return estimates.estimate_frequent_services(read_documents(spark, data_dir))


def service_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that frequently co-occur in a plan."""
    return associations.find_frequent_service_pairs(read_documents(spark, data_dir))


def shared_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of documents connected by shared object IDs."""
    return shared_ids.find_shared_id_groups(read_documents(spark, data_dir))


def expected_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of cost on year and service count for each plan type."""
    return cost_model.fit_cost_model(read_documents(spark, data_dir))


def cost_tier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each plan to one of four cost tiers."""
    return assign_cost_tiers(read_documents(spark, data_dir))


def plan_type_suggestion(
    spark: SparkSession, data_dir: str, trained_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict a type for plans with an invalid type, and for newer plans as a holdout set."""
    return suggest_plan_types(read_documents(spark, data_dir), trained_before)
