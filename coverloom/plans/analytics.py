"""Cost analytics computed directly from the plan documents."""

from pyspark.sql import DataFrame, SparkSession

from coverloom.functions.plan import tag
from coverloom.jobs import cost_analytics
from coverloom.operators import outliers, projections, rollups
from coverloom.sources.collection import export_json, scan_plans
from coverloom.sources.endpoints import (
    Endpoint,
    create_jdbc_endpoint,
    in_memory_database_url,
)
from coverloom.sources.scratch import new_folder
from coverloom.sources.tables import read_documents, get_table_endpoint

DATABASE_URL = "spark.coverloom.jdbcUrl"


def cost_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost statistics per plan type."""
    return rollups.cost_trends(read_documents(spark, data_dir))


def service_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link count and average cost shares of each service."""
    return rollups.service_patterns(read_documents(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of plans created and their total cost, per month and plan type."""
    return rollups.monthly_metrics(read_documents(spark, data_dir))


def monthly_trends(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2024,
    plan_type: str | None = "inNetwork",
) -> DataFrame:
    """Return deductibles and copays per month, filtered by year and plan type."""
    return rollups.monthly_trends(read_documents(spark, data_dir), year, plan_type)


def service_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service costs by service name and plan type."""
    return rollups.service_analysis(read_documents(spark, data_dir))


def collection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the whole collection."""
    return rollups.collection_metrics(read_documents(spark, data_dir))


def cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, range and two-sigma thresholds of the total cost."""
    return rollups.cost_distribution(read_documents(spark, data_dir))


def top_services(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the services with the highest total cost."""
    return rollups.top_services(read_documents(spark, data_dir), limit)


def service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage count, cost and number of plan types for each service."""
    return rollups.service_usage(read_documents(spark, data_dir))


def most_used_services(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most used services, along with the number of distinct services."""
    return rollups.most_used_services(read_documents(spark, data_dir), limit)


def recent_plans(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most recently created plans with their costs."""
    return rollups.recent_plans(read_documents(spark, data_dir), limit)


def plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened cost row per document."""
    return projections.flatten_plan_costs(read_documents(spark, data_dir))


def plan_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per service link."""
    return projections.flatten_plan_services(read_documents(spark, data_dir))


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans more than two standard deviations from their type's mean cost."""
    return outliers.cost_anomalies(read_documents(spark, data_dir))


def global_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans more than two standard deviations from the mean cost of all plans."""
    return outliers.global_anomalies(read_documents(spark, data_dir))


def repeated_sigma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost outliers by iterative sigma clipping, including those masked by larger ones."""
    return outliers.repeated_sigma_anomalies(read_documents(spark, data_dir))


def service_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service links whose price is an outlier among links to the same service."""
    return outliers.find_service_price_outliers(read_documents(spark, data_dir))


def cost_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch analytics job and summarize its four output tables."""
    source = get_table_endpoint(data_dir, "plan_docs")
    target = Endpoint(new_folder(spark, "analytics"))
    return cost_analytics.coverage(cost_analytics.run(spark, source, target))


def export_collection_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON Lines, read it back and return a summary row per document."""
    path = new_folder(spark, "export")
    export_json(read_documents(spark, data_dir), path)
    return (
        scan_plans(spark, Endpoint(path, "json"))
        .withColumn("tag", tag())
        .selectExpr(
            "doc_id",
            "object_id AS plan_id",
            "creation_date",
            "array_size(linked_plan_services) AS services_count",
            "tag",
        )
    )


def results_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "analytics_monthly_metrics",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Overwrite a JDBC table with the monthly metrics and read it back.

    ``url`` defaults to the ``spark.coverloom.jdbcUrl`` setting and then to an in-memory Derby
    database, which is visible only to its own process and therefore works only in local mode.
    """
    url = url or spark.conf.get(DATABASE_URL, None) or in_memory_database_url(spark)
    results = {table: monthly_metrics(spark, data_dir)}
    return cost_analytics.overwrite_tables(
        spark, results, create_jdbc_endpoint(url, properties)
    )[table]
