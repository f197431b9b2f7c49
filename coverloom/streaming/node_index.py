"""Queue consumer that keeps the parent/child search index up to date.

A PUT replaces a plan's whole subtree and a DELETE removes it. Each plan's latest message stays in
the streaming state, with deletes kept as tombstones, so a late or duplicate message cannot restore
a deleted plan and a batch needs no lookups in the index.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.operators import nodes
from coverloom.operators.decoding import extract_index_commands
from coverloom.schemas import PLAN
from coverloom.sources.frames import create_empty_df
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.runner import start_merge_stream

NODES = "nodes"


def bootstrap_index(
    documents_df: DataFrame, index: Store, is_bucketed: bool = False
) -> None:
    """Index a collection that has one document per plan id, unless the index already exists.

    Set ``is_bucketed`` to skip the shuffle if it is bucketed by plan id, as the write path's is.
    """
    index.partitions[NODES] = bucket_by(index.spark, "root_id")
    if NODES not in index.written:
        with index.commit() as tables:
            tables.replace(
                NODES,
                _build_subtrees(documents_df.filter("object_id <> ''")),
                is_bucketed,
            )


def start(
    queue: DataFrame, index: Store, interval: str | None = None
) -> StreamingQuery:
    """Start consuming the queue. Invalid messages are skipped."""
    index.partitions[NODES] = bucket_by(index.spark, "root_id")
    messages_df = extract_index_commands(queue).selectExpr(
        "plan.object_id AS root_id",
        "msg_seq",
        "if(message_type = 'PUT', plan, NULL) AS plan",
    )
    latest_df = messages_df.groupBy("root_id").agg(
        F.max_by("plan", "msg_seq").alias("plan")
    )
    return start_merge_stream(
        latest_df, index, "node_index", _merge_batch, interval, aggregates=True
    )


def read(index: Tables) -> DataFrame:
    """Return one node per ``root_id``, ``parent_id`` and ``object_id``. A new index is empty."""
    empty_df = _build_subtrees(create_empty_df(index.spark, PLAN))
    return index.read(NODES, empty_df).filter("NOT is_shadowed").drop("is_shadowed")


def _merge_batch(tables: Draft, changed: DataFrame) -> None:
    subtrees_df = _build_subtrees(changed.filter("plan IS NOT NULL").select("plan.*"))
    tables.upsert(NODES, subtrees_df, ["root_id"], changed)


def _build_subtrees(plans_df: DataFrame) -> DataFrame:
    """Flatten plans into nodes, flagging all but the last duplicate as ``is_shadowed``.

    Duplicates have the same id and parent. Each plan is a single document, so only the nodes of
    documents that may contain duplicates are ranked.
    """
    relation_order = F.array_position(F.lit(list(nodes.RELATIONS)), F.col("relation"))
    dedup_window = Window.partitionBy("root_id", "parent_id", "object_id").orderBy(
        F.desc("link_pos"), relation_order.desc()
    )
    is_shadowed = F.row_number().over(dedup_window) > 1
    may_have_duplicates = nodes.may_have_duplicate_nodes()
    unique_df = nodes.flatten(
        plans_df.filter(~may_have_duplicates), keep=()
    ).withColumn("is_shadowed", F.lit(False))
    candidates_df = nodes.flatten(plans_df.filter(may_have_duplicates), keep=())
    return unique_df.unionByName(candidates_df.withColumn("is_shadowed", is_shadowed))
