"""Build and query the parent/child search index, which has one node per object in a plan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.functions.text import has_token
from coverloom.operators.joins import lookup_join
from coverloom.operators.projections import filter_by_ids
from coverloom.schemas import COST_SHARE, LINK, PLAN, SERVICE

# Maps each relation, in document order, to (schema, column path prefix, parent ID expression).
RELATIONS = {
    "plan": (PLAN, "", "NULL"),
    "planCostShares": (COST_SHARE, "plan_cost_shares.", "object_id"),
    "linkedPlanServices": (LINK, "link.", "object_id"),
    "linkedService": (SERVICE, "link.linked_service.", "link.object_id"),
    "planserviceCostShares": (
        COST_SHARE,
        "link.planservice_cost_shares.",
        "link.object_id",
    ),
}
# Number of leading entries in RELATIONS that are plan-level rather than link-level.
_PLAN_LEVEL = 2
NODE_FIELDS = (
    "object_id",
    "org",
    "object_type",
    "plan_type",
    "creation_date",
    "service_name",
    "deductible",
    "copay",
)
# These fields are matched by token; all others require an exact match.
TEXT_FIELDS = ("org", "object_type", "plan_type", "service_name")


def flatten(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Flatten documents into one row per object that has an ID, without a shuffle.

    ``relation`` is the property that holds the object. ``link_pos`` is its link's position, or -1
    for the plan and its cost share. Objects without an ID are skipped, but their children are not.
    """
    # The outer explode keeps plans with no links. Plan-level nodes come from the first row only.
    exploded_links = documents.selectExpr(
        "*", "posexplode_outer(linked_plan_services) AS (place, link)"
    )
    ids_sql = ", ".join(f"{prefix}object_id" for _, prefix, _ in RELATIONS.values())
    nodes = exploded_links.selectExpr(
        "*", f"posexplode(array({ids_sql})) AS (kind, node_id)"
    ).filter(f"node_id <> '' AND (kind >= {_PLAN_LEVEL} OR coalesce(place, 0) = 0)")
    return nodes.selectExpr(
        *keep,
        f"{_case_by_kind_sql(map(repr, RELATIONS))} AS relation",
        f"if(kind < {_PLAN_LEVEL}, -1, place) AS link_pos",
        "object_id AS root_id",
        f"coalesce({_case_by_kind_sql(parent for *_, parent in RELATIONS.values())}, '') AS parent_id",
        *[f"{_node_field_sql(name)} AS {name}" for name in NODE_FIELDS],
    )


def may_have_duplicate_nodes() -> Column:
    """Return whether a document may contain two nodes with the same parent and ID.

    Hash collisions can cause false positives, but there are no false negatives.
    """
    hash_exprs = [
        f"if({prefix}object_id <> '', xxhash64(coalesce({parent}, ''), {prefix}object_id), NULL)"
        for _, prefix, parent in RELATIONS.values()
    ]
    plan_sql, link_sql = (
        ", ".join(exprs)
        for exprs in (hash_exprs[:_PLAN_LEVEL], hash_exprs[_PLAN_LEVEL:])
    )
    all_links_sql = (
        f"flatten(transform(linked_plan_services, link -> array({link_sql})))"
    )
    node_hashes = F.expr(
        f"array_compact(array({plan_sql}) || coalesce({all_links_sql}, array()))"
    )
    return F.exists(
        F.array(node_hashes),
        lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes),
    )


def matches(field: str | None = None, value: object = None) -> Column:
    """Return whether a node's ``field`` matches ``value``. All nodes match if ``field`` is None."""
    if field is None:
        return F.lit(True)
    return has_token(field, value) if field in TEXT_FIELDS else F.col(field) == value


def search(
    nodes: DataFrame, field: str | None, value: object, ids: DataFrame
) -> DataFrame:
    """Search nodes by field value and by a single-column DataFrame of IDs, without ranking.

    A node is returned once for each search it matches, with the matched field's name in ``search``.
    """
    field_matches = nodes.filter(matches(field, value)).select(
        F.lit(field or "all").alias("search"), "*"
    )
    return field_matches.union(
        filter_by_ids(nodes, ids).select(F.lit("object_id"), "*")
    )


def find_plans_with_service(
    documents: DataFrame, term: str, max_copay: float
) -> DataFrame:
    """Find plans with a link whose service name matches ``term`` and copay is at most ``max_copay``.

    Both conditions are evaluated on the same element of the nested array, so no join is needed.
    """
    copays = F.zip_with(
        "linked_plan_services.linked_service.service_name",
        "linked_plan_services.planservice_cost_shares.copay",
        lambda name, copay: F.when((copay <= max_copay) & has_token(name, term), copay),
    )
    with_copays = documents.select(
        "*", F.explode(F.array(F.array_compact(copays))).alias("copays")
    )
    return with_copays.filter("size(copays) > 0").selectExpr(
        "doc_id",
        "object_id AS plan_id",
        "plan_type",
        "bigint(size(copays)) AS matching_links",
        "array_min(copays) AS lowest_copay",
    )


def cascade_delete(documents: DataFrame, plan_ids: DataFrame) -> DataFrame:
    """Return the nodes that remain after deleting the plans in the single-column ``plan_ids``.

    Nodes are deleted by root plan ID rather than their own ID, so services shared with other plans
    are retained. This also allows documents to be filtered out before they are flattened.
    """
    deleted_ids = plan_ids.toDF("object_id").distinct()
    return flatten(
        lookup_join(documents, deleted_ids, "object_id", ["doc_id"], "left_anti")
    )


def build_deletion_report(
    remaining_nodes: DataFrame, removed_nodes: DataFrame
) -> DataFrame:
    """Count nodes per relation, including remaining nodes that share an ID with a removed node."""
    all_nodes = remaining_nodes.selectExpr(
        "object_id", "relation", "true AS is_kept"
    ).union(removed_nodes.selectExpr("object_id", "relation", "false"))
    # Pre-aggregate so that each ID's window partition has at most one row per relation.
    counts = all_nodes.groupBy("object_id", "relation").agg(
        F.count_if("is_kept").alias("kept"), F.expr("count_if(NOT is_kept) AS gone")
    )
    is_shared = F.max("gone").over(Window.partitionBy("object_id")) > 0
    with_shared_counts = counts.withColumn(
        "shared", F.when(is_shared, F.col("kept")).otherwise(0)
    )
    return with_shared_counts.groupBy("relation").agg(
        F.expr("sum(kept + gone)").alias("nodes_before"),
        F.sum("gone").alias("nodes_removed"),
        F.sum("kept").alias("nodes_after"),
        F.sum("shared").alias("shared_kept"),
    )


def build_summary_rows(plans: DataFrame) -> DataFrame:
    """Build the flat index: one row per plan (``link_pos`` -1) and one per link that has a service.

    ``plans`` must have the top-level plan fields; ``creation_date`` may be a date or the raw string.
    """
    parents = plans.selectExpr(
        "object_id AS plan_id",
        "-1 AS link_pos",
        "plan_type",
        "org AS organization",
        "creation_date",
        "coalesce(array_size(linked_plan_services), 0) AS services_count",
        "string(NULL) AS service_id",
        "string(NULL) AS service_name",
        "plan_cost_shares.deductible",
        "plan_cost_shares.copay",
    )
    children = (
        plans.selectExpr(
            "object_id", "posexplode(linked_plan_services) AS (link_pos, link)"
        )
        .filter("link.linked_service IS NOT NULL")
        .selectExpr(
            "object_id AS plan_id",
            "link_pos",
            "link.linked_service.object_id AS service_id",
            "link.linked_service.service_name",
            "link.planservice_cost_shares.deductible",
            "link.planservice_cost_shares.copay",
        )
    )
    return parents.unionByName(children, allowMissingColumns=True)


def _case_by_kind_sql(values: Iterable[str]) -> str:
    cases = " ".join(f"WHEN {kind} THEN {value}" for kind, value in enumerate(values))
    return f"CASE kind {cases} END"


def _node_field_sql(name: str) -> str:
    return _case_by_kind_sql(
        prefix + name if name in schema.names else "NULL"
        for schema, prefix, _ in RELATIONS.values()
    )
