"""Request body validation and read request handling for the plan collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import tag
from coverloom.functions.strict_json import (
    NO_VIOLATIONS,
    cast_variant,
    with_column_evaluated_once,
    first_string_sql,
    violations,
    with_variant_column,
)
from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import FirstPerKey, first_per_key
from coverloom.operators.projections import filter_by_ids
from coverloom.schemas import PATCH, PLAN

WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")


def find_body_violations(requests: DataFrame) -> DataFrame:
    """Return one row per violation of the plan schema (POST, PUT) or the patch schema (PATCH)."""
    return _with_payload(requests).select("request_id", F.inline(_schema_violations()))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests, adding ``target_id``, ``violations``, ``is_valid`` and the typed ``plan``.

    Only a POST takes the plan id from its body. The raw ``body`` is kept only for invalid requests.
    """
    validated_df = with_column_evaluated_once(
        _with_payload(requests), "violations", _schema_violations()
    )
    target_id = F.expr(
        f"if(http_method = 'POST', {first_string_sql('payload', '$.objectId')}, plan_id)"
    )
    is_valid = F.size("violations") == 0
    parsed_df = validated_df.withColumns(
        {
            "target_id": target_id,
            "is_valid": is_valid,
            "plan": F.when(is_valid, cast_variant("payload", PLAN)),
            "body": F.when(~is_valid, F.col("body")),
        }
    )
    plan_with_id = F.col("plan").withField("object_id", F.col("target_id"))
    return parsed_df.withColumn("plan", plan_with_id).drop("payload", "plan_id")


def new_doc_id() -> Column:
    """Build the ``doc_id`` for a document created by a request. It sorts after hexadecimal ids."""
    return F.expr("concat('req-', lpad(hex(request_id), 16, '0'))")


def deduplicate_by_plan_id(
    documents: DataFrame, deduplicate: FirstPerKey = first_per_key
) -> DataFrame:
    """Keep the oldest document for each non-null plan id."""
    return deduplicate(
        documents.filter("object_id IS NOT NULL"), ["object_id"], ["doc_id"]
    )


def find_plans(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up plans by the ids in a single-column DataFrame. Unknown ids produce no rows."""
    return deduplicate_by_plan_id(filter_by_ids(documents, ids))


def evaluate_conditional_reads(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare each GET's ETag with the current one, returning content only if they differ."""
    reads_df = requests.filter("http_method = 'GET'")
    plans_df = find_plans(documents, reads_df.select("plan_id")).select(
        F.col("object_id").alias("plan_id"),
        "doc_id",
        tag().alias("current_tag"),
        F.expr(
            "struct(plan_type, plan_cost_shares.deductible, plan_cost_shares.copay) AS plan"
        ),
    )
    responses_df = lookup_join(
        reads_df, plans_df, "plan_id", ["request_id"]
    ).selectExpr(
        "*",
        """CASE WHEN doc_id IS NULL THEN 'not_found'
            WHEN etag = current_tag THEN 'not_modified' ELSE 'modified' END AS outcome""",
        "if(etag = current_tag, NULL, plan) AS content",
    )
    return responses_df.select(
        "request_id", "plan_id", "outcome", "doc_id", "current_tag", "content.*"
    )


def _with_payload(requests: DataFrame) -> DataFrame:
    return with_variant_column(requests, "body", PLAN, "payload")


def _schema_violations() -> Column:
    method = F.col("http_method")
    return (
        F.when(method.isin("POST", "PUT"), violations("payload", PLAN))
        .when(method == "PATCH", violations("payload", PATCH, closed=True))
        .otherwise(F.expr(NO_VIOLATIONS))
    )
