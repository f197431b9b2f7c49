"""Validate documents and project them to the schema used for warehouse loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.amounts import MONEY_TYPE, to_money, overflows
from coverloom.functions.plan import services_count
from coverloom.functions.text import is_non_empty, default_if_empty
from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import (
    FirstPerKey,
    first_per_key,
    may_have_duplicate_key,
)
from coverloom.operators.projections import LINK_FIELDS
from coverloom.sources.scratch import materialize

UNKNOWN_CODE = "unknown"


def org_id() -> Column:
    """Return the document's organization id, defaulting to ``UNKNOWN_CODE``."""
    return default_if_empty("org", UNKNOWN_CODE).alias("org_id")


def plan_type_code() -> Column:
    """Return the document's plan type code, defaulting to ``UNKNOWN_CODE``."""
    return default_if_empty("plan_type", UNKNOWN_CODE).alias("plan_type_code")


def fault() -> Column:
    """Return the rejection reason (``missing_id``, ``bad_date`` or ``overflow``), or null if valid.

    Missing ids and dates are never imputed. Negative amounts and unexpected types are left for the
    data quality checks to report.
    """
    plan_overflows = overflows(
        F.col("plan_cost_shares.deductible"), F.col("plan_cost_shares.copay")
    )
    deductibles = LINK_FIELDS["service_deductible"]
    copays = LINK_FIELDS["service_copay"]
    link_overflows = F.zip_with(deductibles, copays, overflows)
    return (
        F.when(~is_non_empty("object_id"), "missing_id")
        .when(F.isnull("creation_date"), "bad_date")
        .when(plan_overflows | F.array_contains(link_overflows, True), "overflow")
    )


def flag_suspect_documents(documents: DataFrame) -> DataFrame:
    """Add ``is_doubtful``, which is false only for valid documents with a unique id.

    Suspect documents are materialized to a scratch table, so filtering for them does not scan the
    other documents.
    """
    is_clean = fault().isNull() & ~may_have_duplicate_key(documents, ["object_id"])
    clean_df = documents.filter(is_clean).withColumn("is_doubtful", F.lit(False))
    suspect_df = materialize(documents.filter(~is_clean)).withColumn(
        "is_doubtful", F.lit(True)
    )
    return clean_df.unionByName(suspect_df)


def select_loadable_documents(
    documents: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Return valid documents, projected to ``passthrough_cols`` and the warehouse columns.

    The three plan amounts are null if the plan has no cost shares. ``services`` has one entry per
    link; its amounts are rounded later, when the fact tables are built.
    """
    has_cost_shares = F.isnotnull("plan_cost_shares")
    deductible = to_money("plan_cost_shares.deductible")
    copay = to_money("plan_cost_shares.copay")
    services = F.expr("""transform(linked_plan_services, link -> struct(
        link.linked_service.object_id AS service_id,
        link.linked_service.service_name AS service_name,
        link.linked_service.object_type AS service_type,
        link.planservice_cost_shares IS NOT NULL AS is_priced,
        link.planservice_cost_shares.deductible AS deductible,
        link.planservice_cost_shares.copay AS copay))""")
    plans = documents.filter(fault().isNull()).select(
        *passthrough_cols,
        F.col("object_id").alias("plan_id"),
        org_id(),
        plan_type_code(),
        "creation_date",
        F.when(has_cost_shares, deductible).alias("deductible"),
        F.when(has_cost_shares, copay).alias("copay"),
        services_count().alias("total_services"),
        services.alias("services"),
    )
    return plans.withColumn(
        "total_cost_shares", F.expr(f"CAST(deductible + copay AS {MONEY_TYPE})")
    )


def select_earliest_per_plan(
    documents: DataFrame,
    passthrough_cols: Sequence[Column | str] = (),
    deduplicate: FirstPerKey = first_per_key,
) -> DataFrame:
    """Return the earliest loadable document per plan, with its ``doc_id`` as ``load_order``."""
    candidates = select_loadable_documents(
        documents, [F.col("doc_id").alias("load_order"), *passthrough_cols]
    )
    return deduplicate(candidates, ["plan_id"], ["load_order"])


def rejected(documents: DataFrame) -> DataFrame:
    """Return the full documents excluded by :func:`select_earliest_per_plan`, with a ``reason``.

    Duplicate ids are detected on a narrow projection, and only documents with a duplicate id are
    joined.
    """
    validated_df = documents.withColumn("reason", fault())
    valid_df = validated_df.filter("reason IS NULL")
    duplicate_ids = (
        valid_df.groupBy("object_id")
        .agg(F.min("doc_id").alias("loaded_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    later_copies = lookup_join(
        valid_df, duplicate_ids, "object_id", ["doc_id"], "inner"
    ).filter("doc_id > loaded_id")
    duplicates = later_copies.select(*documents.columns, F.lit("duplicate_id"))
    return validated_df.filter("reason IS NOT NULL").union(duplicates)


def service_links(
    plans: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode loaded plans to one row per link, dropping links without a service id."""
    exploded = plans.select(
        *passthrough_cols, F.posexplode("services").alias("link_pos", "link")
    )
    return exploded.selectExpr("* EXCEPT (link)", "link.*").filter("service_id <> ''")
