"""Check that jobs avoid redundant scans and recomputation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverloom.jobs import warehouse
from coverloom.jobs.audit import CHECK_LOG_TABLE, get_latest_checks
from coverloom.operators import dimensions, star
from coverloom.operators.warehouse_checks import CHECKS, compute_check_counts
from coverloom.schemas import TABLES
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.scratch import materialize
from coverloom.streaming import node_index, warehouse_sync, write_path
from coverloom.streaming.end_to_end import Flow
from tests.support.builders import (
    make_change,
    documents,
    link,
    plan,
    table,
    write_parquet_file,
)
from tests.support.compare import assert_rows_equal
from tests.test_incremental import measure_row_io

RUN_DATE = date(2026, 1, 1)


def with_read_counter(df, column):
    """Return a DataFrame with the same rows and an accumulator that counts row reads."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda _: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(count_read_udf(column)), read_counter


def test_load_and_quarantine_share_document_scans(spark, tmp_path):
    plans = [
        ("d0", plan("single", 1.0, org=None, plan_type="")),
        ("d1", plan(None)),
        ("d2", plan(None)),
        ("d3", plan("")),
        ("d4", plan("mended", creation_date=None)),
        ("d5", plan("mended", 2.0)),
        *[("d6", plan("copied", 3.0))] * 2,
        (None, plan("repeated", 4.0)),
        ("d7", plan("repeated", 5.0)),
        ("d8", plan("repeated", 6.0)),
        ("d9", plan("too dear", 1e9)),
    ]
    docs_df = table(
        spark, "plan_docs", [{"doc_id": doc_id, **doc} for doc_id, doc in plans]
    )
    counted_df, read_counter = with_read_counter(
        materialize(docs_df.coalesce(2)), "doc_id"
    )
    store = warehouse.open_warehouse(spark, str(tmp_path))
    warehouse.nightly_load(counted_df, store, RUN_DATE)

    loaded_df = star.build_plan_overview(store).selectExpr("plan_id", "int(deductible)")
    assert_rows_equal(
        loaded_df, [("single", 1), ("mended", 2), ("copied", 3), ("repeated", 4)]
    )
    missing_id_rows = [(doc_id, "missing_id") for doc_id in ("d1", "d2", "d3")]
    assert_rows_equal(
        store.read(warehouse.QUARANTINE_TABLE).select("doc_id", "reason"),
        [
            *missing_id_rows,
            ("d4", "bad_date"),
            ("d8", "duplicate_id"),
            ("d9", "overflow"),
        ],
    )
    organizations_df = store.read("dim_organization").select("org_id")
    assert_rows_equal(organizations_df, [("mutual.example",), ("unknown",)])
    assert read_counter.value <= 3 * len(plans)


@pytest.mark.parametrize(
    ("stored", "referred_to", "first"),
    [
        ("NULL", "NULL", 1),
        ("-9", "NULL", -8),
        ("NULL", "4", 5),
        ("7", "3", 8),
        ("7", "40", 41),
    ],
)
def test_reading_assigned_surrogate_keys_takes_one_scan(
    spark, stored, referred_to, first
):
    used_key_dfs = [
        spark.sql(f"SELECT bigint({key}) AS key") for key in (stored, referred_to)
    ]
    df = spark.range(5, numPartitions=8).selectExpr("bigint(NULL) AS key")
    keyed_df = dimensions.assign_surrogate_keys(df, "key", *used_key_dfs)
    assert_rows_equal(keyed_df, [(first + offset,) for offset in range(5)])
    assert dimensions.assign_surrogate_keys(df.limit(0), "key", *used_key_dfs).isEmpty()
    assert measure_row_io(spark, keyed_df.select("*").collect) == (5, 0)


def test_quality_checks_scan_each_table_once(spark):
    versions_df = spark.sql(
        """VALUES (1, 'a', 1), (1, 'a', 1), (2, NULL, 1), (NULL, 'b', NULL)
        AS versions(plan_key, plan_id, plan_type_key)"""
    )
    facts_df = spark.sql(
        """VALUES (1, -1, 0), (3, 5, 5), (3, NULL, NULL), (NULL, 100001, 0)
        AS facts(plan_key, deductible, copay)"""
    )
    counts_df = compute_check_counts(materialize(versions_df), materialize(facts_df))
    assert_rows_equal(
        counts_df, [("null_keys", 4, 2), ("cost_range", 5, 3), ("orphan_facts", 5, 3)]
    )
    assert_rows_equal(
        compute_check_counts(versions_df.limit(0), facts_df.limit(0)),
        [(name, 0, 0) for name in CHECKS],
    )
    rows_read, _ = measure_row_io(spark, counts_df.select("*").collect)
    assert rows_read == 8


def test_plan_sync_status_scans_index_once(spark, tmp_path):
    links_without_id = [None, link("b", object_id=None), link("c", object_id="")]
    edge_case_plan = plan(
        "odd",
        links=[link("a"), link("a"), link("d", object_id="odd"), *links_without_id],
    )
    docs_df = documents(
        spark,
        edge_case_plan,
        plan("bare", links=None),
        plan("bare"),
        plan(""),
        plan(None),
    )
    flow = Flow.under(spark, str(tmp_path))
    write_path.bootstrap_collection(docs_df, flow.collection)
    collection_df = flow.collection.read(write_path.COLLECTION)
    node_index.bootstrap_index(collection_df, flow.index)

    assert_rows_equal(
        flow.whereabouts(),
        [("odd", True, True, 2, False), ("bare", True, True, 0, False)],
    )
    rows_read, _ = measure_row_io(spark, flow.whereabouts().collect)
    assert (
        rows_read <= collection_df.count() + flow.index.read(node_index.NODES).count()
    )


def test_incremental_refresh_looks_up_dimension_keys_once(spark, tmp_path):
    known_orgs = [{"org_key": key, "org_id": f"org-{key}"} for key in range(3000)]
    existing_tables = {"dim_organization": table(spark, "known_orgs", known_orgs)}
    store = warehouse.open_warehouse(
        spark, str(tmp_path / "warehouse"), existing_tables
    )
    warehouse.nightly_load(documents(spark, plan("a", org=None)), store, RUN_DATE)
    changes = [
        *[make_change(1, "d000", plan("a", -1.0, org=None))] * 2,
        make_change(2, "d001", plan("b", links=None, org="", plan_cost_shares=None)),
        make_change(3, "d002", plan(None)),
        make_change(4, "d000", None),
    ]
    write_parquet_file(tmp_path / "feed" / "part.parquet", "plan_changes", changes)
    change_stream = Endpoint(str(tmp_path / "feed")).stream(
        spark, TABLES["plan_changes"]
    )
    rows_read, _ = measure_row_io(
        spark, lambda: warehouse_sync.start(change_stream, store).awaitTermination()
    )

    versions_df = store.read("dim_plan").select("plan_id", "plan_version", "is_current")
    assert_rows_equal(versions_df, [("a", 1, False), ("a", 2, True), ("b", 1, True)])
    checks_df = get_latest_checks(store.read(CHECK_LOG_TABLE))
    assert_rows_equal(
        checks_df.select("check_name", "records_checked", "actual_value"),
        [("null_keys", 3, 0), ("cost_range", 2, 1), ("orphan_facts", 2, 0)],
    )
    # Detecting new dimension members takes one extra scan each of dim_organization and dim_date.
    assert rows_read < store.read("dim_date").count() + 3 * len(known_orgs)
