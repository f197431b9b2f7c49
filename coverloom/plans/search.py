"""Queries that build the search index, search it and reconcile it with the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.operators import nodes, reconcile
from coverloom.operators.payload_tree import flatten_payloads
from coverloom.operators.projections import filter_by_ids
from coverloom.operators.requests import deduplicate_by_plan_id
from coverloom.plans.workspace import write_and_read_back
from coverloom.sources.tables import read_documents, read_table


def flatten_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the collection into parent/child nodes, one per nested object."""
    return nodes.flatten(read_documents(spark, data_dir))


def summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat summary index, with one row per plan and one child row per service."""
    return nodes.build_summary_rows(
        deduplicate_by_plan_id(read_documents(spark, data_dir))
    )


def flatten_payload_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staged payloads into nodes, including objects outside the plan schema."""
    return flatten_payloads(read_table(spark, data_dir, "staged_plans"))


def search_nodes(
    spark: SparkSession,
    data_dir: str,
    field: str | None = "plan_type",
    value: str = "innetwork",
) -> DataFrame:
    """Run two searches on the node index: by field value and by the IDs in GET requests."""
    plan_ids = _get_requested_plan_ids(spark, data_dir, "GET")
    hits = nodes.search(flatten_nodes(spark, data_dir), field, value, plan_ids)
    return hits.select("search", "doc_id", "relation", "link_pos", "object_id")


def search_plans_by_child(
    spark: SparkSession, data_dir: str, term: str = "imaging", max_copay: float = 25
) -> DataFrame:
    """Find plans with a service that matches ``term`` and has a copay of at most ``max_copay``."""
    return nodes.find_plans_with_service(
        read_documents(spark, data_dir), term, max_copay
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the node index without the deleted plans and count removed and remaining nodes."""
    documents = read_documents(spark, data_dir)
    deleted_ids = _get_requested_plan_ids(spark, data_dir, "DELETE")
    remaining_nodes = nodes.cascade_delete(documents, deleted_ids)
    removed_nodes = nodes.flatten(filter_by_ids(documents, deleted_ids))
    return nodes.build_deletion_report(
        write_and_read_back("nodes", remaining_nodes), removed_nodes
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, missing and extra plans in the source, the index and the warehouse."""
    warehouse_plans = read_table(spark, data_dir, "known_plans")
    return reconcile.reconcile_store_counts(
        *_read_source_and_queue(spark, data_dir), warehouse_plans
    )


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans that are missing, extra or stale in the index relative to the source."""
    return reconcile.find_index_drift(*_read_source_and_queue(spark, data_dir))


def _get_requested_plan_ids(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "plan_requests")
    return requests.filter(F.col("http_method") == method).select("plan_id")


def _read_source_and_queue(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("plan_docs", "plan_changes", "queue_messages")
    return [read_table(spark, data_dir, name) for name in table_names]
