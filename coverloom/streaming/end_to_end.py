"""End-to-end pipeline: request handling, publishing, index maintenance and warehouse refresh.

The index and the warehouse receive changes only through the published queue messages. Each of
the three stages has its own checkpoint, so the pipeline can be stopped at any point and rerun.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.jobs.warehouse import open_warehouse
from coverloom.operators import decoding, encoding
from coverloom.operators.requests import deduplicate_by_plan_id
from coverloom.schemas import TABLES
from coverloom.session import run_concurrently
from coverloom.sources import files
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.frames import union_all
from coverloom.sources.store import Store
from coverloom.streaming import node_index, warehouse_sync, write_path


@dataclass(frozen=True)
class Flow:
    """The pipeline's three stores and the file-based message queue that connects them."""

    collection: Store
    index: Store
    warehouse: Store
    queue: Endpoint

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Flow":
        """Create a pipeline whose stores and queue are subdirectories of ``root``."""
        return cls(
            Store(spark, f"{root}/collection"),
            Store(spark, f"{root}/index"),
            open_warehouse(spark, f"{root}/warehouse"),
            Endpoint(f"{root}/queue"),
        )

    def catch_up(self, documents_df: DataFrame, requests_df: DataFrame) -> None:
        """Apply pending requests to all stores, bootstrapping new ones from ``documents_df``."""
        spark = self.collection.spark
        write_path.bootstrap_collection(documents_df, self.collection)
        snapshot_df = self.collection.read(write_path.COLLECTION)
        if has_processed_requests := write_path.OUTCOMES in self.collection.written:
            # The collection is past its initial snapshot, but an interrupted run may not have
            # bootstrapped the other stores.
            snapshot_df = deduplicate_by_plan_id(documents_df)
        publishers = [write_path.Publisher(encoding.queue_messages, self.queue)]
        run_concurrently(
            spark,
            lambda: node_index.bootstrap_index(
                snapshot_df, self.index, is_bucketed=not has_processed_requests
            ),
            lambda: warehouse_sync.run_initial_load(snapshot_df, self.warehouse),
            lambda: write_path.start(
                requests_df, self.collection, publishers
            ).awaitTermination(),
        )
        if not files.exists(spark, self.queue.path):
            return

        messages_df = self.queue.published().stream(spark, TABLES["queue_messages"])
        changes_df = decoding.extract_index_commands(messages_df).selectExpr(
            "msg_seq AS change_id",
            "enqueued_at AS changed_at",
            "if(message_type = 'PUT', 'replace', 'delete') AS operation_type",
            "string(NULL) AS doc_id",
            "plan AS full_document",
        )
        run_concurrently(
            spark,
            lambda: node_index.start(messages_df, self.index).awaitTermination(),
            lambda: warehouse_sync.start(changes_df, self.warehouse).awaitTermination(),
        )

    def whereabouts(self) -> DataFrame:
        """Report which of the three stores currently contain each plan that was ever stored."""
        nodes_df = self.index.read(node_index.NODES)
        indexed_df = nodes_df.filter(
            "relation IN ('plan', 'linkedPlanServices')"
        ).selectExpr(
            "root_id AS plan_id",
            "if(relation = 'plan', 'index', 'link') AS seen",
            "if(relation = 'plan', NULL, object_id) AS link_id",
        )
        presence_dfs = [
            self.collection.read(write_path.COLLECTION).selectExpr(
                "object_id", "'store'"
            ),
            self.warehouse.read("dim_plan").selectExpr("plan_id", "'warehouse'"),
        ]
        if write_path.OUTCOMES in self.collection.written:
            deleted_df = self.collection.read(write_path.OUTCOMES).filter(
                "outcome = 'deleted'"
            )
            presence_dfs.append(deleted_df.selectExpr("target_id", "'deleted'"))
        return (
            union_all(
                [indexed_df, *(df.toDF("plan_id", "seen") for df in presence_dfs)]
            )
            .filter("plan_id <> ''")
            .groupBy("plan_id")
            .agg(
                F.expr("bool_or(seen = 'store') AS in_store"),
                F.expr("bool_or(seen = 'index') AS in_index"),
                # A plan's nodes come from one document, so that row's size bounds collect_set.
                F.expr("bigint(size(collect_set(link_id))) AS indexed_links"),
                F.expr("bool_or(seen = 'warehouse') AS in_warehouse"),
            )
        )
