"""Grouping of documents that share object ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.components import connected_components
from coverloom.operators.joins import lookup_join
from coverloom.sources.scratch import materialize

# Service ids are excluded because they are meant to be shared across documents.
_DOCUMENT_OBJECT_IDS = """array_except(
    concat(
        array(object_id, plan_cost_shares.object_id),
        coalesce(linked_plan_services.object_id, array()),
        coalesce(linked_plan_services.planservice_cost_shares.object_id, array())),
    array('', NULL))"""


def find_shared_id_groups(documents: DataFrame) -> DataFrame:
    """Group documents that share an object id, directly or transitively.

    Such documents would overwrite each other in an index keyed by id. The ``group_id`` is the
    group's lowest ``doc_id``. Rather than connecting all pairs, each document gets an edge to the
    lowest ``doc_id`` with the same object id.
    """
    object_ids_df = documents.select(
        "doc_id", F.explode(F.expr(_DOCUMENT_OBJECT_IDS)).alias("id")
    )
    shared_ids_df = object_ids_df.groupBy("id").count().filter("count > 1").select("id")
    occurrences_df = materialize(
        lookup_join(object_ids_df, shared_ids_df, "id", ["doc_id"], "left_semi")
    )
    min_doc_ids_df = occurrences_df.groupBy("id").agg(F.min("doc_id").alias("low"))
    edges_df = lookup_join(occurrences_df, min_doc_ids_df, "id", ["doc_id"]).selectExpr(
        "doc_id AS high", "low"
    )

    components_df = connected_components(edges_df.filter("high > low"))
    groups_df = components_df.groupBy("low").agg((F.count("*") + 1).alias("group_size"))
    members_df = lookup_join(components_df, groups_df, "low", ["high"]).select(
        "high", "low", "group_size"
    )
    roots_df = groups_df.select("low", "low", "group_size")
    return members_df.union(roots_df).toDF("doc_id", "group_id", "group_size")
