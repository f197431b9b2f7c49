"""Test interleaved nightly loads and change feed updates on a shared warehouse."""

from datetime import date

import pytest

from coverloom.jobs import warehouse
from coverloom.jobs.audit import AUDIT_LOG_TABLE, CHECK_LOG_TABLE, get_latest_checks
from coverloom.jobs.load_steps import DAILY_COSTS_TABLE
from coverloom.operators import star
from coverloom.plans.workspace import create_seeded_warehouse
from coverloom.schemas import FACTS, TABLES
from coverloom.sources.endpoints import Endpoint
from coverloom.streaming import warehouse_sync
from tests.support.builders import (
    make_change,
    documents,
    link,
    plan,
    table,
    write_parquet_file,
)
from tests.support.compare import assert_rows_equal
from tests.support.parallel import run_cases_in_parallel

NEW_YEAR = date(2026, 1, 1)
SPRING = date(2026, 4, 1)


def feed(store, feed_dir, *changes):
    """Stream the changes into the warehouse as one micro-batch."""
    write_parquet_file(
        feed_dir / f"part-{len(list(feed_dir.glob('*')))}.parquet",
        "plan_changes",
        changes,
    )
    change_stream = Endpoint(str(feed_dir)).stream(store.spark, TABLES["plan_changes"])
    warehouse_sync.start(change_stream, store).awaitTermination()


def test_interleaved_nightly_loads_and_change_feed_updates(spark, tmp_path):
    orphan_fact = {
        "fact_key": 1,
        "plan_key": 41,
        "plan_type_key": 1,
        "creation_date_key": 20190101,
    }
    existing_tables = {
        "fact_plan_costs": table(spark, "known_plan_facts", [orphan_fact])
    }
    store = warehouse.open_warehouse(
        spark, str(tmp_path / "warehouse"), existing_tables
    )

    def assert_state(versions, daily_total):
        costs_df = star.denormalize_plan_costs(store)
        version_exprs = [
            "plan_key",
            "plan_version",
            "is_current",
            "int(deductible)",
            "int(copay)",
        ]
        assert_rows_equal(costs_df.selectExpr(version_exprs), versions)
        daily_exprs = ["date_key", "total_plans", "int(total_cost_shares)"]
        daily_df = store.read(DAILY_COSTS_TABLE).selectExpr(daily_exprs)
        assert_rows_equal(
            daily_df, [(20190101, 1, None), (20200517, len(versions), daily_total)]
        )
        checks_df = get_latest_checks(store.read(CHECK_LOG_TABLE))
        assert_rows_equal(
            checks_df.select("check_name", "records_checked", "status"),
            [
                ("null_keys", len(versions), "PASSED"),
                ("cost_range", len(versions) + 1, "PASSED"),
                ("orphan_facts", len(versions) + 1, "FAILED"),
            ],
        )

    original = plan("plan-01", 2000.0, 23.0)
    updated = plan("plan-01", 2500.0, 25.0)
    warehouse.nightly_load(documents(spark, original), store, NEW_YEAR)
    assert_state([(42, 1, True, 2000, 23)], 2023)
    feed(
        store,
        tmp_path / "feed",
        make_change(1, "d000", original),
        make_change(5, "d000", updated),
    )
    assert_state([(42, 1, False, 2000, 23), (44, 2, True, 2500, 25)], 4548)
    warehouse.nightly_load(documents(spark, plan("plan-01", 7.0)), store, SPRING)
    assert_state([(42, 1, False, 2000, 23), (44, 2, True, 7, 0)], 2030)

    stale_changes = [
        make_change(3, "d000", plan("plan-01", 1.0)),
        make_change(5, "d000", updated),
    ]
    feed(store, tmp_path / "feed", *stale_changes, make_change(6, "d000", updated))
    assert_state(
        [(42, 1, False, 2000, 23), (44, 2, False, 7, 0), (45, 3, True, 2500, 25)], 4555
    )
    assert_rows_equal(
        store.read(AUDIT_LOG_TABLE).select("audit_id"), [(1,), (2,), (3,), (4,)]
    )


def test_service_dimension_is_independent_of_arrival_order(spark, tmp_path):
    def make_service_change(change_id, name):
        service_link = link("a")
        service_link["linked_service"] |= {
            "service_name": name,
            "object_type": f"{name} type",
        }
        return make_change(change_id, name, plan(f"plan-{name}", links=[service_link]))

    def load_services(direction):
        store = warehouse.open_warehouse(spark, str(tmp_path / f"warehouse{direction}"))
        for change in [make_service_change(1, "old"), make_service_change(2, "new")][
            ::direction
        ]:
            feed(store, tmp_path / f"feed{direction}", change)
        return store.read("dim_service").select(
            "service_key", "service_name", "service_type"
        )

    for future in run_cases_in_parallel(load_services, [1, -1]).values():
        assert_rows_equal(future.result(), [(1, "new", "old type")])


@pytest.mark.usefixtures("as_if_huge")
def test_clean_facts_is_idempotent(spark, hostile):
    store = create_seeded_warehouse(spark, hostile, ["dim_plan", *FACTS])
    counts = []
    for _ in range(2):
        warehouse.clean_facts(store)
        table_names = [*FACTS, *warehouse.REMOVED_FACT_TABLES.values()]
        counts.append([store.read(name).count() for name in table_names])
    assert counts[0] == counts[1] and all(counts[0])
    statuses = dict(
        get_latest_checks(store.read(CHECK_LOG_TABLE))
        .select("check_name", "status")
        .collect()
    )
    assert statuses["orphan_facts"] == "PASSED"
