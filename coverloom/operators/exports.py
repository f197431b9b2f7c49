"""Parse staged JSON exports into typed plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from coverloom.functions.dates import date_key
from coverloom.functions.strict_json import (
    with_column_evaluated_once,
    first_string_sql,
    with_typed_struct,
    with_variant_column,
)
from coverloom.operators.admission import fault
from coverloom.schemas import AMOUNTS, DATE, PLAN, STRING, record

# The subset of the plan schema needed to validate a plan for loading.
ADMISSION_SCHEMA = record(
    object_id=STRING,
    creation_date=DATE,
    plan_cost_shares=AMOUNTS,
    linked_plan_services=ArrayType(record(planservice_cost_shares=AMOUNTS)),
)


def decode_exports(staged: DataFrame, schema: StructType = PLAN) -> DataFrame:
    """Parse ``plan_data`` into ``store_id`` and a typed ``plan`` (null if not a JSON object).

    Document store dumps, portal uploads and broker feeds are normalized to the same schema:
    store-internal fields are dropped at every level, and each source's date format is supported.
    """
    parsed = with_variant_column(staged, "plan_data", schema, "payload").drop(
        "plan_data"
    )
    store_id = F.expr(first_string_sql("payload", "$._id", '$._id["$oid"]'))
    with_store_id = with_column_evaluated_once(parsed, "store_id", store_id)
    return with_typed_struct(with_store_id, "payload", schema, "plan").drop("payload")


def summarize_exports(decoded: DataFrame) -> DataFrame:
    """Return a flat summary row for each payload that :func:`decode_exports` could parse."""
    return decoded.filter("plan IS NOT NULL").selectExpr(
        "staging_id",
        "store_id",
        "plan.object_id AS plan_id",
        "plan.org",
        "plan.plan_type",
        "plan.creation_date",
        "plan.plan_cost_shares.deductible",
        "plan.plan_cost_shares.copay",
        "array_size(plan.linked_plan_services) AS services_count",
        """coalesce(aggregate(
            plan.linked_plan_services.planservice_cost_shares,
            0d,
            (cost, shares) -> cost + coalesce(shares.deductible, 0d) + coalesce(shares.copay, 0d)
        ), 0d) AS service_cost""",
    )


def parse_staged_documents(staged: DataFrame, schema: StructType = PLAN) -> DataFrame:
    """Parse staged payloads into documents, with the rejection reason, if any, in ``fault``."""
    decoded = decode_exports(
        staged.select("staging_id", "load_timestamp", "plan_data"), schema
    )
    documents = decoded.selectExpr(
        "* EXCEPT (plan)", "plan IS NULL AS is_unreadable", "plan.*"
    )
    rejection_reason = F.when(F.col("is_unreadable"), "unreadable").otherwise(fault())
    return documents.withColumn("fault", rejection_reason).drop("is_unreadable")


def classify_load_outcomes(
    documents: DataFrame, plan_dimension: DataFrame
) -> DataFrame:
    """Classify the load outcome of each document from :func:`parse_staged_documents`.

    ``outcome`` is the document's ``fault`` if it has one, ``inserted`` for the first valid payload
    of a plan not yet in the dimension, and ``known`` otherwise. ``effect`` maps these to the audit
    log values ``failed``, ``inserted`` and ``updated``.
    """
    payloads = documents.withColumnRenamed("object_id", "plan_id")
    inserted = (
        payloads.filter("fault IS NULL")
        .groupBy("plan_id")
        .agg(F.min("staging_id").alias("staging_id"))
        .join(plan_dimension.select("plan_id").distinct(), "plan_id", "left_anti")
        .select("staging_id", F.lit("inserted").alias("inserted"))
    )
    return payloads.join(inserted, "staging_id", "left").select(
        "staging_id",
        F.col("load_timestamp").cast("date").alias("load_date"),
        "plan_id",
        F.expr("coalesce(fault, inserted, 'known')").alias("outcome"),
        F.expr("if(fault IS NULL, coalesce(inserted, 'updated'), 'failed')").alias(
            "effect"
        ),
        F.when(F.isnull("fault"), date_key("creation_date")).alias("creation_date_key"),
    )
