"""Tests that incremental I/O scales with the changed data and joins avoid unnecessary shuffles."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from coverloom.jobs import staged_exports, warehouse
from coverloom.jobs.audit import AUDIT_LOG_TABLE, CHECK_LOG_TABLE
from coverloom.operators import admission, encoding, nodes, star
from coverloom.operators.joins import MAX_BROADCAST_BYTES
from coverloom.operators.skew import MIN_BLOCK_ROWS
from coverloom.schemas import PLAN_FIELDS, TABLES
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.scratch import materialize
from coverloom.sources.store import BUCKETS, Store, bucket_by
from coverloom.streaming import (
    compact_index,
    live_costs,
    live_plans,
    node_index,
    service_links,
    summary_index,
    warehouse_sync,
    write_path,
)
from tests.support.builders import (
    make_change,
    documents,
    link,
    plan,
    make_request,
    table,
    write_parquet_file,
)
from tests.support.compare import assert_rows_equal

NUM_PLANS = 4000
RUN_DATE = date(2026, 1, 1)


@pytest.fixture(scope="module")
def collection(spark):
    """Yield plans with IDs plan-0, plan-1, etc., created on consecutive days from 2017-01-01."""
    original_buckets = spark.conf.get(BUCKETS)
    spark.conf.set(BUCKETS, "24")
    template_df = documents(spark, plan("plan", links=[link("a"), link("b")]))
    plans_df = template_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_PLANS - 1})) AS n"
    ).withColumns(
        {
            "doc_id": F.expr("'doc-' || n"),
            "object_id": F.expr("'plan-' || n"),
            "creation_date": F.expr("date '2017-01-01' + n"),
        }
    )
    yield materialize(plans_df.drop("n"))
    spark.conf.set(BUCKETS, original_buckets)


def measure_row_io(spark, action):
    """Run ``action`` and return the input and shuffle-write record counts across all tasks."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        while stages_newest_first.nonEmpty():
            yield stages_newest_first.head()
            stages_newest_first = stages_newest_first.tail()

    last_stage_id = next(iter_stages()).stageId()
    rows_read = 0
    rows_shuffled = 0
    action()
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        rows_read = rows_read + stage.inputRecords()
        rows_shuffled = rows_shuffled + stage.shuffleWriteRecords()
    return rows_read, rows_shuffled


def assert_incremental_read(store, action):
    total_rows = sum(store.read(name).count() for name in store.written)
    rows_read, _ = measure_row_io(store.spark, action)
    assert 0 < rows_read < total_rows / 4


def test_unchanged_nightly_load_writes_no_facts_and_sync_reads_incrementally(
    spark, collection, tmp_path
):
    store = warehouse.open_warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.nightly_load(collection, store, RUN_DATE)
    written_before = store.written
    warehouse.nightly_load(collection, store, RUN_DATE)
    rewritten_tables = {
        name for name in written_before if store.written[name] != written_before[name]
    }
    assert rewritten_tables == {
        AUDIT_LOG_TABLE,
        CHECK_LOG_TABLE,
        warehouse.QUARANTINE_TABLE,
    }

    price_change = make_change(1, "doc-7", plan("plan-7", 5.0, links=[link("a")]))
    write_parquet_file(
        tmp_path / "feed" / "part.parquet", "plan_changes", [price_change]
    )
    feed_df = Endpoint(str(tmp_path / "feed")).stream(spark, TABLES["plan_changes"])
    assert_incremental_read(
        store, lambda: warehouse_sync.start(feed_df, store).awaitTermination()
    )
    for name in ("dim_organization", "dim_plan_type", "dim_service", "dim_date"):
        assert store.written[name] == written_before[name]

    single_year_df = star.denormalize_plan_costs(store).filter("year = 2020")
    assert (
        "PartitionFilters: [isnotnull(year"
        in single_year_df._jdf.queryExecution().simpleString()
    )
    assert single_year_df.count() == 366 + 1


def test_single_request_reads_incrementally(spark, collection, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    write_path.bootstrap_collection(collection, store)
    request_log = [make_request(1, "DELETE", "plan-7")]
    write_parquet_file(tmp_path / "feed" / "part.parquet", "plan_requests", request_log)
    feed_df = Endpoint(str(tmp_path / "feed")).stream(spark, TABLES["plan_requests"])
    assert_incremental_read(
        store, lambda: write_path.start(feed_df, store, []).awaitTermination()
    )
    assert store.read(write_path.COLLECTION).count() == NUM_PLANS - 1


@pytest.mark.parametrize("start", [live_costs.start_daily_costs, service_links.start])
def test_single_change_reads_incrementally(spark, collection, tmp_path, start):
    (tmp_path / "feed").mkdir()
    store = Store(spark, str(tmp_path / "store"))
    feed_df = Endpoint(str(tmp_path / "feed")).stream(spark, TABLES["plan_changes"])
    start(collection, feed_df, store).awaitTermination()
    write_parquet_file(
        tmp_path / "feed" / "part.parquet",
        "plan_changes",
        [make_change(1, "doc-7", None)],
    )
    assert_incremental_read(
        store, lambda: start(collection, feed_df, store).awaitTermination()
    )


@pytest.mark.parametrize(
    ("consumer", "envelope"),
    [
        (node_index, encoding.queue_messages),
        (summary_index, encoding.full_events),
        (compact_index, encoding.compact_events),
        (live_plans, encoding.compact_events),
    ],
)
def test_single_message_reads_incrementally(
    spark, collection, tmp_path, consumer, envelope
):
    created_df = collection.selectExpr(
        "bigint(unix_date(creation_date)) AS request_id",
        "timestamp_ntz '2024-01-01' + request_id * interval 1 hour AS received_at",
        "object_id AS target_id",
        "'created' AS outcome",
        f"struct({', '.join(PLAN_FIELDS)}) AS plan",
    )
    deleted_df = created_df.filter("target_id = 'plan-7'").selectExpr(
        "99999L", "timestamp_ntz '2027-01-01'", "target_id", "'deleted'", "plan"
    )
    store = Store(spark, str(tmp_path / "store"))
    sink = Endpoint(str(tmp_path / "messages"))
    sink.publish(envelope(created_df), "test", 0)
    messages_df = sink.published().stream(spark, envelope(created_df).schema)
    consumer.start(messages_df, store).awaitTermination()
    sink.publish(envelope(deleted_df.toDF(*created_df.columns)), "test", 1)
    assert_incremental_read(
        store, lambda: consumer.start(messages_df, store).awaitTermination()
    )


def test_staged_load_reads_only_newly_staged_rows(spark, tmp_path):
    def stage_rows(staging_ids):
        payload = {"plan_data": "{}", "load_timestamp": datetime(2026, 1, 1)}
        rows = [{"staging_id": staging_id, **payload} for staging_id in staging_ids]
        staged_exports.stage_payloads(table(spark, "staged_plans", rows), store)

    store = warehouse.open_warehouse(spark, str(tmp_path))
    stage_rows(range(NUM_PLANS))
    staged_exports.load(store)
    stage_rows([NUM_PLANS])
    rows_read, _ = measure_row_io(spark, lambda: staged_exports.load(store))
    assert rows_read < store.read("dim_date").count() + 100
    assert (
        staged_exports.read_staging_table(store)
        .filter("outcome = 'missing_id'")
        .count()
        == NUM_PLANS + 1
    )


def test_large_joins_avoid_shuffling_all_nodes_or_loaded_documents(
    spark, collection, as_if_huge
):
    def count_shuffled(build_df):
        return measure_row_io(
            spark, lambda: build_df().write.save(format="noop", mode="append")
        )[1]

    spark.conf.unset(MIN_BLOCK_ROWS)
    spark.conf.set(MAX_BROADCAST_BYTES, "2000")
    ids_df = spark.range(1000).selectExpr("'plan-' || id * 100")
    physical_plan = (
        nodes.cascade_delete(collection, ids_df)._jdf.queryExecution().simpleString()
    )
    assert physical_plan.rindex("posexplode") < physical_plan.index("LeftAnti")
    id_shuffle_rows = 2 * ids_df.count()
    index_df = nodes.flatten(collection)
    assert (
        count_shuffled(lambda: nodes.cascade_delete(collection, ids_df))
        - id_shuffle_rows
        < 1.1 * NUM_PLANS
    )
    assert (
        count_shuffled(lambda: nodes.search(index_df, "org", "x", ids_df))
        - id_shuffle_rows
        < index_df.count() / 10
    )
    with_duplicates_df = collection.union(
        documents(spark, *[plan(f"plan-{n}") for n in range(300)])
    )
    assert (
        count_shuffled(lambda: admission.rejected(with_duplicates_df)) < 1.6 * NUM_PLANS
    )


def test_index_bootstrap_shuffles_only_plans_with_duplicate_nodes(
    spark, collection, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    index_store = Store(spark, str(tmp_path / "index"))
    duplicate_link_df = documents(
        spark, plan("plan-7", links=[link("a", 1.0), None, link("a", 2.0)])
    )
    write_path.bootstrap_collection(collection.unionByName(duplicate_link_df), store)
    stored_df = store.read(write_path.COLLECTION)
    _, rows_shuffled = measure_row_io(
        spark,
        lambda: node_index.bootstrap_index(stored_df, index_store, is_bucketed=True),
    )
    assert rows_shuffled == 8
    assert node_index.read(index_store).count() == 8 * NUM_PLANS - 3
    cost_share_df = node_index.read(index_store).filter(
        "root_id = 'plan-7' AND object_id = 'lc-a'"
    )
    assert_rows_equal(cost_share_df.select("link_pos", "deductible"), [(2, 2.0)])


@pytest.mark.parametrize("max_broadcast", [0, 2**20])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, as_if_huge, max_broadcast
):
    def make_keyed_rows(count, value):
        return spark.range(count).selectExpr(
            "nullif(id, 0) AS key", f"'{value}' AS value"
        )

    spark.conf.set(MAX_BROADCAST_BYTES, str(max_broadcast))
    store = Store(spark, str(tmp_path))
    store.partitions["table"] = bucket_by(spark, "key")
    with store.commit() as transaction:
        transaction.replace("table", make_keyed_rows(NUM_PLANS, "old"))
        updates_df = make_keyed_rows(100, "new")
        _, rows_shuffled = measure_row_io(
            spark, lambda: transaction.upsert("table", updates_df, ["key"])
        )
    assert rows_shuffled < NUM_PLANS / 4
    assert_rows_equal(
        store.read("table").groupBy("value").count(),
        [("old", NUM_PLANS - 100), ("new", 100)],
    )
