"""Queries that read and write the plan collection and publish the resulting change events.

The publishing queries take a ``sink`` directory and a ``store`` path, which defaults to a location
inside the sink. Rerunning with the same sink and store resumes from the last checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.functions.plan import services_count, total_cost_or_null, tag
from coverloom.jobs.snapshots import write_bulk_edit, write_snapshot
from coverloom.operators import bulk_edits, decoding, encoding, requests
from coverloom.operators.replay import replay_requests
from coverloom.plans.workspace import create_store, read_published_messages
from coverloom.schemas import TABLES
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.scratch import new_folder
from coverloom.sources.store import Store
from coverloom.sources.tables import read_documents, read_table, stream_table
from coverloom.streaming import write_path
from coverloom.streaming.end_to_end import Flow
from coverloom.streaming.write_path import Publisher


def conditional_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each conditional GET request against the collection snapshot."""
    return requests.evaluate_conditional_reads(*_read_inputs(spark, data_dir))


def lookup_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored plan for each plan ID in the request log."""
    documents, request_log = _read_inputs(spark, data_dir)
    return _summarize_documents(
        requests.find_plans(documents, request_log.select("plan_id"))
    )


def insert_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all POST requests as one batch and summarize each created plan."""
    edit = bulk_edits.insert_plans(*_read_inputs(spark, data_dir))
    return _write_and_summarize_edit(
        edit, "after", "plan_type", "total_cost", "services_count"
    )


def replace_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all PUT requests as one batch and summarize each replaced plan."""
    edit = bulk_edits.replace_plans(*_read_inputs(spark, data_dir))
    return _write_and_summarize_edit(
        edit, "after", "plan_type", "total_cost", "services_count", "new_tag"
    )


def append_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all PATCH requests as one batch and summarize each updated plan."""
    edit = bulk_edits.append_services(*_read_inputs(spark, data_dir))
    return _write_and_summarize_edit(
        edit, "after", "links_added", "services_count", "new_tag"
    )


def delete_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all DELETE requests as one batch and summarize each deleted document."""
    edit = bulk_edits.delete_plans(*_read_inputs(spark, data_dir))
    return _write_and_summarize_edit(
        edit, "before", "doc_id", "plan_type", "services_count"
    )


def collection_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log in order and summarize the resulting collection."""
    snapshot = replay_requests(*_read_inputs(spark, data_dir)).snapshot()
    return _summarize_documents(
        write_snapshot(snapshot, new_folder(spark, "collection"))
    )


def plan_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests through the full write path and return the outcome of each."""
    outbox = Endpoint(new_folder(spark, "published"))
    store = create_store(spark, "write-path")
    _run_write_path(
        store,
        data_dir,
        Publisher(encoding.queue_messages, outbox.table("index_queue")),
        Publisher(encoding.compact_events, outbox.table("compact_events")),
    )
    return write_path.read_outcomes(store)


def publish_compact_events(
    spark: SparkSession,
    data_dir: str,
    sink: Endpoint | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish a compact event per applied change to a file sink and return the decoded events."""
    records = _publish_and_read_back(
        spark, data_dir, encoding.compact_events, "topic_messages", sink, store
    )
    return decoding.compact_events(records).select(
        F.col("msg_offset").alias("request_id"),
        "topic",
        "msg_key",
        F.expr(decoding.header_value_sql("event-type")).alias("event_type"),
        F.expr(decoding.header_value_sql("correlation-id")).alias("correlation_id"),
        "msg_value",
        "fields.plan_type",
        "fields.deductible",
        "fields.services_count",
    )


def publish_full_events(
    spark: SparkSession,
    data_dir: str,
    sink: Endpoint | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish a full-plan event per applied change to a file sink and return the decoded events."""
    records = _publish_and_read_back(
        spark, data_dir, encoding.full_events, "topic_messages", sink, store
    )
    return decoding.full_events(records).select(
        F.col("msg_offset").alias("request_id"),
        "topic",
        "msg_key",
        F.expr(decoding.header_value_sql("event-time")).alias("event_time"),
        "msg_value",
        F.get_json_object("msg_value", "$.eventType").alias("event_type"),
        tag("plan").alias("plan_tag"),
    )


def publish_index_messages(
    spark: SparkSession,
    data_dir: str,
    sink: Endpoint | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish an index message per applied change to a file sink and return them decoded."""
    messages = _publish_and_read_back(
        spark, data_dir, encoding.queue_messages, "queue_messages", sink, store
    )
    return decoding.queue_messages(messages).select(
        F.col("msg_seq").alias("request_id"),
        "body",
        "message_type",
        F.col("plan.object_id").alias("plan_id"),
        tag("plan").alias("plan_tag"),
    )


def end_to_end_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request, publish, index and warehouse stages and return each plan's final state."""
    flow = Flow.under(spark, new_folder(spark, "flow"))
    flow.catch_up(
        read_documents(spark, data_dir), stream_table(spark, data_dir, "plan_requests")
    )
    return flow.whereabouts()


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir), read_table(spark, data_dir, "plan_requests")


def _summarize_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("object_id").alias("plan_id"),
        "org",
        "plan_type",
        "creation_date",
        "plan_cost_shares.deductible",
        "plan_cost_shares.copay",
        services_count().alias("services_count"),
        tag().alias("tag"),
    )


def _write_and_summarize_edit(
    edit: bulk_edits.BulkEdit, plan: str, *wanted: str
) -> DataFrame:
    """Write a bulk edit and return its outcomes with the ``wanted`` summary columns.

    ``plan`` names the struct column to summarize, either "before" or "after".
    """
    write_bulk_edit(edit, new_folder(edit.documents.sparkSession, "edit"))
    summary_exprs = {
        "doc_id": F.col("doc_id"),
        "plan_type": F.col(f"{plan}.plan_type"),
        "total_cost": total_cost_or_null(plan),
        "services_count": services_count(plan),
        "links_added": services_count("after") - services_count("before"),
        "new_tag": tag(plan),
    }
    summary_cols = [
        F.when(F.isnotnull("doc_id"), summary_exprs[name]).alias(name)
        for name in wanted
    ]
    return edit.outcomes.select("request_id", "plan_id", "outcome", *summary_cols)


def _run_write_path(store: Store, data_dir: str, *publishers: Publisher) -> None:
    write_path.bootstrap_collection(read_documents(store.spark, data_dir), store)
    request_stream = stream_table(store.spark, data_dir, "plan_requests")
    write_path.start(request_stream, store, publishers).awaitTermination()


def _publish_and_read_back(
    spark: SparkSession,
    data_dir: str,
    envelope: Callable[[DataFrame], DataFrame],
    like_table: str,
    sink: Endpoint | None,
    store: str | None,
) -> DataFrame:
    sink = sink or Endpoint(new_folder(spark, "published"))
    table_store = Store(spark, store or sink.table("_store").path)
    _run_write_path(table_store, data_dir, Publisher(envelope, sink))
    return read_published_messages(spark, sink, TABLES[like_table])
