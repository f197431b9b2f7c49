"""Reconcile the source collection with the search index and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import services_count
from coverloom.operators.change_feed import get_current_documents
from coverloom.operators.decoding import PLAN_OUTLINE_SCHEMA, extract_index_commands
from coverloom.operators.ordering import first_per_key
from coverloom.schemas import SNAPSHOT_POSITION
from coverloom.sources.frames import union_all


def reconcile_store_counts(
    documents: DataFrame,
    changes: DataFrame,
    queue: DataFrame,
    plan_dimension: DataFrame,
) -> DataFrame:
    """Count the plans in each store, and how many are missing or extra relative to the source."""
    ids_by_store = {
        "source": get_current_documents(documents, changes).select("object_id"),
        "index": _get_indexed_plans(documents, queue).select("plan_id"),
        "warehouse": plan_dimension.filter("is_current").select("plan_id"),
    }
    all_ids = union_all(
        ids.toDF("id").withColumn("store", F.lit(store))
        for store, ids in ids_by_store.items()
    )
    presence_df = (
        all_ids.filter("id <> ''")
        .groupBy("id")
        .agg(
            *[
                F.expr(f"bool_or(store = '{store}') AS in_{store}")
                for store in ids_by_store
            ]
        )
    )
    count_structs = [
        f"""struct('{store}' AS store, count_if(in_{store}) AS plan_count,
            count_if(in_source AND NOT in_{store}) AS missing_plans,
            count_if(in_{store} AND NOT in_source) AS extra_plans)"""
        for store in ids_by_store
    ]
    return presence_df.selectExpr(f"inline(array({', '.join(count_structs)}))")


def find_index_drift(
    documents: DataFrame, changes: DataFrame, queue: DataFrame
) -> DataFrame:
    """Find plans that are ``missing``, ``extra`` or ``stale`` in the search index."""
    current_df = get_current_documents(documents, changes).filter("object_id <> ''")
    source_df = first_per_key(
        current_df.select("doc_id", *_comparison_columns("source")),
        ["plan_id"],
        ["doc_id"],
    )
    joined_df = source_df.join(_get_indexed_plans(documents, queue), "plan_id", "full")
    return joined_df.filter("NOT source <=> indexed").selectExpr(
        "plan_id",
        """CASE WHEN indexed IS NULL THEN 'missing' WHEN source IS NULL THEN 'extra'
            ELSE 'stale' END AS drift""",
        "source.services AS source_services",
        "indexed.services AS index_services",
    )


def _comparison_columns(struct_name: str) -> list[Column]:
    amount_cols = ["plan_cost_shares.deductible", "plan_cost_shares.copay"]
    comparison_struct = F.struct(
        "plan_type", *amount_cols, services_count().alias("services")
    )
    return [F.col("object_id").alias("plan_id"), comparison_struct.alias(struct_name)]


def _get_indexed_plans(documents: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the plans in the index after loading the snapshot and applying the queued messages."""
    snapshot_commands = documents.filter("object_id <> ''").select(
        "doc_id",
        F.lit(SNAPSHOT_POSITION).alias("msg_seq"),
        F.lit("PUT").alias("message_type"),
        *_comparison_columns("indexed"),
    )
    queue_commands = extract_index_commands(queue, PLAN_OUTLINE_SCHEMA).select(
        "msg_seq", "message_type", "plan.*"
    )
    all_commands = union_all(
        [
            snapshot_commands,
            queue_commands.select(
                "msg_seq", "message_type", *_comparison_columns("indexed")
            ),
        ]
    )
    latest_commands = first_per_key(
        all_commands, ["plan_id"], [F.desc("msg_seq"), "doc_id"]
    )
    return latest_commands.filter("message_type = 'PUT'").select("plan_id", "indexed")
