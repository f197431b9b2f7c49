"""Filter plan documents and flatten them into rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.amounts import zero_if_null
from coverloom.functions.plan import (
    total_cost_null_as_zero,
    services_count,
    total_cost_or_null,
)
from coverloom.operators.joins import lookup_join

LINK_FIELDS = {
    "service_id": "linked_plan_services.linked_service.object_id",
    "service_name": "linked_plan_services.linked_service.service_name",
    "service_type": "linked_plan_services.linked_service.object_type",
    "service_copay": "linked_plan_services.planservice_cost_shares.copay",
    "service_deductible": "linked_plan_services.planservice_cost_shares.deductible",
}


def filter_plans(
    documents: DataFrame, year: int | None = None, plan_type: str | None = None
) -> DataFrame:
    """Filter plans by creation year and exact type. Both predicates are pushed down to the scan."""
    if year is not None:
        creation_date = F.col("creation_date")
        documents = documents.filter(
            creation_date.between(date(year, 1, 1), date(year, 12, 31))
        )
    if plan_type is not None:
        documents = documents.filter(F.col("plan_type") == plan_type)
    return documents


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters whose value is None."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents or nodes whose ``object_id`` is in the single-column DataFrame ``ids``."""
    distinct_ids = ids.toDF("object_id").distinct()
    return lookup_join(df, distinct_ids, "object_id", ["doc_id"], "left_semi").select(
        df.columns
    )


def flatten_plan_costs(documents: DataFrame) -> DataFrame:
    """Return one flat row per document. Missing amounts are zero, except in ``strict_total_cost``."""
    return documents.select(
        "doc_id",
        F.col("object_id").alias("plan_id"),
        "plan_type",
        F.col("org").alias("organization"),
        zero_if_null("plan_cost_shares.deductible").alias("deductible"),
        zero_if_null("plan_cost_shares.copay").alias("copay"),
        total_cost_null_as_zero().alias("total_cost"),
        total_cost_or_null().alias("strict_total_cost"),
        F.col("creation_date").alias("created_at"),
        services_count().alias("services_count"),
    )


def links(
    documents: DataFrame, parent_cols: Sequence[Column | str], fields: Sequence[str]
) -> DataFrame:
    """Explode documents into one row per service link, including null links.

    The result has ``parent_cols``, ``link_pos`` and the requested ``fields`` from ``LINK_FIELDS``.
    """
    # Exploding the array directly would read all twelve leaf columns of a link.
    zipped_fields = F.arrays_zip(
        *[F.col(LINK_FIELDS[name]).alias(name) for name in fields]
    )
    exploded_df = documents.select(
        "*", F.posexplode(zipped_fields).alias("link_pos", "link")
    )
    return exploded_df.select(*parent_cols, "link_pos", "link.*")


def flatten_plan_services(documents: DataFrame) -> DataFrame:
    """Return one flat row per service link, leaving missing values null."""
    parent_cols = ["doc_id", F.col("object_id").alias("plan_id"), "plan_type"]
    fields = ["service_name", "service_type", "service_copay", "service_deductible"]
    return links(documents, parent_cols, fields).select(
        "doc_id", "link_pos", "plan_id", "plan_type", *fields
    )


def service_ids() -> Column:
    """Return a document's distinct non-empty service ids, or an empty array if it has none."""
    id_path = LINK_FIELDS["service_id"]
    return F.expr(f"array_except(coalesce({id_path}, array()), array('', NULL))")
