"""Tests for warehouse loads across multiple runs: history, idempotency, failures and logging."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coverloom.jobs import staged_exports, warehouse
from coverloom.jobs.audit import AUDIT_LOG_TABLE, CHECK_LOG_TABLE
from coverloom.operators import admission, dimensions, facts, history, logs, star, views
from coverloom.plans import loading_sql
from coverloom.plans.workspace import create_seeded_warehouse
from coverloom.sources.tables import read_documents, read_table
from tests.support import model
from tests.support.builders import make_change, documents, link, plan, table
from tests.support.compare import assert_rows_equal, collect_rows, run_sql

NEW_YEAR = date(2026, 1, 1)
NEXT_DAY = date(2026, 1, 2)
CREATED = date(2020, 5, 17)


@pytest.fixture
def store(spark, tmp_path):
    return warehouse.open_warehouse(spark, str(tmp_path))


def staged_load(spark, data_dir, store):
    staged_exports.stage_payloads(read_table(spark, data_dir, "staged_plans"), store)
    staged_exports.load(store)


def nightly_load(spark, data_dir, store):
    warehouse.nightly_load(read_documents(spark, data_dir), store, NEW_YEAR)


def overwrite_load(spark, data_dir, store):
    warehouse.overwrite_load(read_documents(spark, data_dir), store)


def insert_load(spark, data_dir, store):
    warehouse.insert_load(read_documents(spark, data_dir), store)


@pytest.mark.parametrize(
    "load", [nightly_load, overwrite_load, insert_load, staged_load]
)
def test_load_is_idempotent_except_for_logs(spark, hostile, load):
    first_store = create_seeded_warehouse(spark, hostile)
    load(spark, hostile, first_store)
    second_store = warehouse.open_warehouse(spark, first_store.root)
    load(spark, hostile, second_store)
    assert set(second_store.written) == set(first_store.written)
    for name in set(first_store.written) - {AUDIT_LOG_TABLE, CHECK_LOG_TABLE}:
        assert_rows_equal(
            second_store.read(name).select(first_store.read(name).columns),
            collect_rows(first_store.read(name)),
        )
    assert second_store.read(AUDIT_LOG_TABLE).select("audit_id").distinct().count() == 2


def test_consecutive_nightly_loads_track_scd2_history(spark, store):
    initial_plans = [
        plan("moved", links=[link("a")]),
        plan("repriced", links=[link("a")]),
        plan("gone"),
    ]
    updated_plans = [
        plan("moved", 7.0, plan_type="ppo"),
        plan("repriced", 8.0),
        plan("new"),
        plan(None),
    ]
    warehouse.nightly_load(documents(spark, *initial_plans), store, NEW_YEAR)
    warehouse.nightly_load(documents(spark, *updated_plans), store, NEXT_DAY)

    versions_df = star.get_plans_with_natural_keys(store).join(
        store.read("fact_plan_costs"), "plan_key"
    )
    version_cols = [
        "plan_id",
        "plan_version",
        "plan_type_code",
        "effective_date",
        "expiration_date",
    ]
    assert_rows_equal(
        versions_df.select(*version_cols, F.col("deductible").cast("int")),
        [
            ("moved", 1, "hmo", CREATED, NEXT_DAY, 100),
            ("moved", 2, "ppo", NEXT_DAY, None, 7),
            ("repriced", 1, "hmo", CREATED, None, 8),
            ("gone", 1, "hmo", CREATED, None, 100),
            ("new", 1, "hmo", CREATED, None, 100),
        ],
    )
    services_df = star.denormalize_service_costs(store)
    assert_rows_equal(
        views.service_costs(services_df).select("plan_type_name", "service_count"),
        [("HMO", 1)],
    )
    assert views.service_costs(services_df, current_only=True).isEmpty()
    count_cols = [
        f"records_{metric}" for metric in ("processed", "inserted", "updated", "failed")
    ]
    assert_rows_equal(
        store.read(AUDIT_LOG_TABLE).select("status", *count_cols),
        [("SUCCESS", 3, 3, 0, 0), ("PARTIAL_SUCCESS", 4, 1, 2, 1)],
    )
    assert (
        logs.get_recent_load_runs(store.read(AUDIT_LOG_TABLE), limit=1).first().status
        == "PARTIAL_SUCCESS"
    )
    assert (
        logs.get_recent_quality_checks(
            store.read(CHECK_LOG_TABLE), "PASSED", limit=9
        ).count()
        == 6
    )


def test_failed_load_writes_only_audit_row(spark, store):
    failing_df = documents(spark, plan("plan-01")).withColumn(
        "org", F.raise_error("made-up fault").cast("string")
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        warehouse.nightly_load(failing_df, store, NEW_YEAR)
    assert list(store.written) == [AUDIT_LOG_TABLE]
    (audit_row,) = store.read(AUDIT_LOG_TABLE).collect()
    assert audit_row.status == "FAILED" and "made-up fault" in audit_row.error_message
    assert audit_row.start_time <= audit_row.end_time


def test_stages_payloads_as_unprocessed_and_loads_only_first_per_plan(spark, store):
    def stage_payloads(*payloads):
        payloads_df = spark.range(1).select(F.explode(F.lit(list(payloads))))
        staged_exports.stage_raw_payloads(payloads_df, "portal_upload", store)

    def make_payload(deductible, service_name):
        service_link = link("a")
        service_link["linked_service"]["service_name"] = service_name
        return json.dumps(
            model.to_json(plan("plan-01", deductible, links=[service_link]))
        )

    stage_payloads(make_payload(1.0, "First name"), "made-up junk")
    assert_rows_equal(
        staged_exports.read_staging_table(store).select("processed", "outcome"),
        [(False, None)] * 2,
    )
    staged_exports.load(store)
    stage_payloads(make_payload(2.0, "Second name"))
    staged_exports.load(store)
    assert_rows_equal(
        staged_exports.read_staging_table(store).selectExpr(
            "outcome", "processed", "isnull(error_message)"
        ),
        [("inserted", True, True), ("unreadable", False, False), ("known", True, True)],
    )
    assert_rows_equal(
        store.read("fact_plan_costs").select("deductible"), [(Decimal("1.00"),)]
    )
    assert_rows_equal(
        star.denormalize_service_costs(store).select("service_name"), [("First name",)]
    )


def test_star_schema_aggregates_match_source_documents(spark, hostile):
    store = create_seeded_warehouse(spark, hostile)
    warehouse.nightly_load(read_documents(spark, hostile), store, NEW_YEAR)
    warehouse.refresh_monthly_service_costs(store)
    monthly_df = store.read("agg_monthly_service_costs").join(
        store.read("dim_service"), "service_key"
    )
    for aggregate_df, reference_sql in [
        (store.read("agg_daily_plan_costs"), loading_sql.AGG_DAILY_PLAN_COSTS),
        (monthly_df, loading_sql.AGG_MONTHLY_SERVICE_COSTS),
    ]:
        columns, expected = run_sql(reference_sql, hostile)
        actual_df = aggregate_df.join(store.read("dim_plan_type"), "plan_type_key")
        assert_rows_equal(actual_df.select(*dict(columns)), expected)


def test_rerunning_a_snapshot_date_replaces_its_rows(spark, store):
    def run_snapshot(snapshot_dates, *plans):
        changes_df = table(
            spark, "plan_changes", [make_change(2, "d000", plan("plan-01", 5.0))]
        )
        warehouse.write_plan_metrics_snapshot(
            history.plan_states(documents(spark, *plans), changes_df),
            store,
            snapshot_dates,
        )
        return store.read("fact_plan_metrics").selectExpr(
            "snapshot_date_key", "int(total_plan_value)"
        )

    assert_rows_equal(
        run_snapshot([NEW_YEAR, NEXT_DAY], plan("plan-01")),
        [(20260101, 100), (20260102, 5)],
    )
    assert_rows_equal(
        run_snapshot([NEW_YEAR], plan("plan-01", creation_date=NEXT_DAY)),
        [(20260102, 5)],
    )


def test_overflow_check_applies_to_rounded_amounts_and_sums(spark):
    plans = [
        plan("fits", 99_999_999.994),
        plan("rounds up", 99_999_999.995),
        plan("sum", 6e7, 4e7),
        plan("cancels", 1e8, -5.0),
        plan("link", links=[None, link("a", -1e300)]),
        plan("link"),
        plan("link"),
    ]
    assert_rows_equal(
        admission.rejected(documents(spark, *plans)).select("doc_id", "reason"),
        [
            *[(f"d00{index}", "overflow") for index in (1, 2, 3, 4)],
            ("d006", "duplicate_id"),
        ],
    )


def test_averages_are_rounded_once_half_away_from_zero(spark):
    amount_expr = "CAST(if(id < 10000, sign * 0.01, 0) AS decimal(10,2))"
    cases_df = spark.sql(
        "VALUES ('half', 20000, 1), ('minus half', 20000, -1), ('under', 20001, 1)"
    )
    plans_df = cases_df.toDF("kind", "plans", "sign").selectExpr(
        "*", "explode(sequence(0, plans - 1)) AS id"
    )
    amount_cols = [
        f"{amount_expr} AS {name}"
        for name in ("deductible", "copay", "total_cost_shares")
    ]
    daily_df = facts.aggregate_daily_plan_costs(
        plans_df.selectExpr("kind", "1 AS creation_date_key", *amount_cols), "kind"
    )
    expected = [
        ("half", Decimal("0.01")),
        ("minus half", Decimal("-0.01")),
        ("under", Decimal("0.00")),
    ]
    assert_rows_equal(daily_df.select("kind", "avg_copay"), expected)


def test_new_surrogate_keys_are_contiguous(spark):
    existing_df = spark.range(5, 8).toDF("key")
    incoming_df = spark.range(100, numPartitions=7).selectExpr(
        "if(id BETWEEN 5 AND 7, id, NULL) AS key"
    )
    assert_rows_equal(
        dimensions.assign_surrogate_keys(incoming_df, "key", existing_df),
        [(key,) for key in range(5, 105)],
    )
