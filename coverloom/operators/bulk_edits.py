"""Bulk inserts, replacements, appends and deletes.

Each operation processes all requests for its HTTP method as one batch. Only the first valid
request per plan is attempted; the rest get a ``conflict`` outcome. To apply requests sequentially,
see :mod:`coverloom.operators.replay`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import plan_struct, tag
from coverloom.operators.ordering import first_per_key
from coverloom.operators.requests import find_plans, new_doc_id, parse_requests
from coverloom.schemas import PLAN
from coverloom.sources.scratch import materialize


@dataclass(frozen=True)
class BulkEdit:
    """The result of applying one batch of requests to ``documents``.

    ``outcomes`` has one row per request. For applied requests, ``doc_id`` identifies the affected
    document, and ``before`` and ``after`` hold its previous and new plan.
    """

    documents: DataFrame
    outcomes: DataFrame
    applied: DataFrame

    def removed(self) -> DataFrame:
        """Return the previous versions of deleted or replaced documents."""
        return self.applied.filter("before IS NOT NULL").select("doc_id", "before.*")

    def snapshot(self) -> DataFrame:
        """Return the full collection after the batch is applied."""
        unchanged_df = self.documents.join(self.removed(), "doc_id", "left_anti")
        upserted_df = self.applied.filter("after IS NOT NULL").select(
            "doc_id", "after.*"
        )
        return unchanged_df.unionByName(upserted_df)


def insert_plans(documents: DataFrame, requests: DataFrame) -> BulkEdit:
    """Apply POST requests: insert plans whose id does not exist yet."""
    outcome = F.expr("if(stored IS NULL, 'created', 'already_exists')")
    return _apply_requests(
        documents, _parse_requests(requests, "POST"), outcome, F.col("plan")
    )


def replace_plans(documents: DataFrame, requests: DataFrame) -> BulkEdit:
    """Apply PUT requests: replace every plan field except the id, if the ETag matches."""
    return _apply_requests(
        documents,
        _parse_requests(requests, "PUT"),
        _conditional_update_outcome(),
        F.col("plan"),
    )


def append_services(documents: DataFrame, requests: DataFrame) -> BulkEdit:
    """Apply PATCH requests: append links whose id is not already in the plan, if the ETag matches."""
    merged_links = F.expr(
        """concat(
        coalesce(stored.linked_plan_services, array()),
        filter(plan.linked_plan_services, link ->
            array_contains(stored.linked_plan_services.object_id, link.object_id) IS NOT TRUE))"""
    )
    patched_plan = F.col("stored").withField("linked_plan_services", merged_links)
    return _apply_requests(
        documents,
        _parse_requests(requests, "PATCH"),
        _conditional_update_outcome(),
        patched_plan,
    )


def delete_plans(documents: DataFrame, requests: DataFrame) -> BulkEdit:
    """Apply DELETE requests: remove plans without checking the ETag."""
    deletes = requests.filter("http_method = 'DELETE'").selectExpr(
        "request_id", "plan_id AS target_id", "true AS is_valid"
    )
    outcome = F.expr("if(stored IS NULL, 'not_found', 'deleted')")
    return _apply_requests(documents, deletes, outcome, F.lit(None).cast(PLAN))


def _parse_requests(requests: DataFrame, method: str) -> DataFrame:
    return materialize(parse_requests(requests.filter(F.col("http_method") == method)))


def _conditional_update_outcome() -> Column:
    return (
        F.when(F.isnull("stored"), "not_found")
        .when(F.col("etag") == tag("stored"), "updated")
        .otherwise("precondition_failed")
    )


def _apply_requests(
    documents: DataFrame, requests: DataFrame, outcome: Column, new_plan: Column
) -> BulkEdit:
    """Attempt the first valid request for each plan.

    ``outcome`` and ``new_plan`` can reference the existing plan through the ``stored`` column.
    """
    valid_requests = requests.filter("is_valid AND target_id IS NOT NULL")
    targets = find_plans(documents, valid_requests.select("target_id")).select(
        F.col("object_id").alias("target_id"), "doc_id", plan_struct().alias("stored")
    )
    first_requests = first_per_key(valid_requests, ["target_id"], ["request_id"]).join(
        targets, "target_id", "left"
    )
    is_applied = F.col("outcome").isin("created", "updated", "deleted")
    results = materialize(
        first_requests.withColumn("outcome", outcome).select(
            "request_id",
            "outcome",
            F.when(is_applied, F.coalesce("doc_id", new_doc_id())).alias("doc_id"),
            F.when(is_applied, F.col("stored")).alias("before"),
            F.when(is_applied, new_plan).alias("after"),
        )
    )
    outcomes = requests.join(results, "request_id", "left").selectExpr(
        "request_id",
        "target_id AS plan_id",
        """CASE WHEN NOT is_valid THEN 'invalid' WHEN target_id IS NULL THEN 'not_found'
            ELSE coalesce(outcome, 'conflict') END AS outcome""",
        "doc_id",
        "before",
        "after",
    )
    return BulkEdit(documents, outcomes, results.filter(is_applied))
