"""Streams give the batch result whatever the arrival order, and across crashes and restarts."""

import threading
from functools import partial

import pytest

from coverloom.jobs.audit import CHECK_LOG_TABLE, get_latest_checks
from coverloom.jobs.warehouse import open_warehouse
from coverloom.operators import star
from coverloom.plans import (
    loading_sql,
    requests,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    workspace,
)
from coverloom.schemas import TABLES
from coverloom.sources import files
from coverloom.sources.store import Store
from tests.support.builders import write_parquet_file
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tests.support.parallel import run_cases_in_parallel

STREAMED_TABLES = ("plan_changes", "topic_messages", "queue_messages", "plan_requests")
NUM_BATCHES = 3

WRITE_PATH_QUERIES = [
    requests.end_to_end_sync,
    requests.plan_request_replay,
    requests.publish_full_events,
]
MERGE_QUERIES = [
    upkeep.shared_warehouse_daily_costs,
    streams.change_feed_warehouse_sync,
    streams.event_counters,
    streams.hourly_event_windows,
    streams.live_plan_metrics,
    streams.node_index_sync,
    streams.summary_index_sync,
    streams.compact_index_sync,
    streams.live_daily_plan_costs,
    streams.stream_cost_anomalies,
    streams.service_link_changes,
]
APPEND_QUERIES = [
    streams.route_events,
    streams.event_metrics,
    streams.event_quality_alerts,
]


def write_input_batch(source, folder, number):
    """Add the next third of each stream to a folder. Only the requests come in order."""
    for name in STREAMED_TABLES:
        rows = sorted(
            read_table_rows(source, name), key=lambda row: row.get("request_id", 0)
        )
        part = rows[
            len(rows) * number // NUM_BATCHES : len(rows) * (number + 1) // NUM_BATCHES
        ]
        write_parquet_file(
            folder / f"{name}.parquet" / f"part-{number}.parquet", name, part
        )


def crash_at_commit(run, after_writing):
    """Let each stream die around its store's commit, before its checkpoint hears of the batch."""

    def crash(create_text, *arguments):
        if after_writing:
            create_text(*arguments)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", partial(crash, files.create_text))
        for crashed in run_cases_in_parallel(
            run, WRITE_PATH_QUERIES + MERGE_QUERIES
        ).values():
            assert "made-up crash" in str(crashed.exception())


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("restarts")


@pytest.fixture(scope="module")
def resumed(spark, hostile, home):
    """Each query's result after three deliveries, one crash just after a commit and one before."""
    data_dir, own = home / "input", threading.local()
    for name in TABLES.keys() - STREAMED_TABLES:
        write_parquet_file(
            data_dir / f"{name}.parquet", name, read_table_rows(hostile, name)
        )

    def run(query):
        own.folder = home / query.__name__
        return query(spark, str(data_dir))

    with pytest.MonkeyPatch.context() as patch:
        # A query that is called again finds its earlier output instead of a fresh folder.
        for module in (workspace, streams, requests):
            patch.setattr(
                module, "new_folder", lambda _, label: str(own.folder / label)
            )
        for number in range(NUM_BATCHES):
            write_input_batch(hostile, data_dir, number)
            if number:
                crash_at_commit(run, after_writing=number == 1)
            for finished in run_cases_in_parallel(
                run, WRITE_PATH_QUERIES + MERGE_QUERIES + APPEND_QUERIES
            ).values():
                finished.result()
        return run_cases_in_parallel(
            run, WRITE_PATH_QUERIES + MERGE_QUERIES + APPEND_QUERIES
        )


@pytest.mark.parametrize("query", MERGE_QUERIES + APPEND_QUERIES)
def test_a_resumed_stream_gives_the_batch_result(resumed, hostile, query):
    statement = (vars(streams_sql) | vars(upkeep_sql))[query.__name__.upper()]
    assert_matches_sql(resumed[query].result(), statement, hostile)


@pytest.mark.parametrize("query", WRITE_PATH_QUERIES)
def test_no_request_is_applied_or_published_twice(spark, resumed, hostile, query):
    assert_rows_equal(resumed[query].result(), collect_rows(query(spark, hostile)))


def test_the_summary_consumer_monitors_each_event_once(spark, resumed, hostile, home):
    index = Store(spark, str(home / "summary_index_sync" / "summary-index"))
    assert_matches_sql(index.read("event_metrics"), streams_sql.EVENT_METRICS, hostile)
    assert_matches_sql(
        index.read("quality_alerts"), streams_sql.EVENT_QUALITY_ALERTS, hostile
    )
    assert_matches_sql(
        index.read("event_counters"), streams_sql.EVENT_COUNTERS, hostile
    )


def test_late_changes_rewrite_the_version_history(spark, resumed, hostile, home):
    warehouse = open_warehouse(
        spark, str(home / "change_feed_warehouse_sync" / "warehouse")
    )
    columns, history = run_sql(loading_sql.PLAN_VERSION_HISTORY, hostile)
    costs = warehouse.read("fact_plan_costs")
    versions = star.get_plans_with_natural_keys(warehouse).join(
        costs, "plan_key", "full"
    )
    assert_rows_equal(versions.select(*dict(columns)), history)
    assert (
        warehouse.read("fact_service_costs")
        .join(versions, "plan_key", "left_anti")
        .isEmpty()
    )

    runs = warehouse.read("etl_audit_log").collect()
    assert len(runs) == 1 + NUM_BATCHES
    set_aside = [
        warehouse.read(f"quarantined_{kind}").count()
        for kind in ("documents", "changes")
    ]
    assert sum(run.records_failed for run in runs) == sum(set_aside) > 0


def test_the_checks_stay_right_through_late_changes(spark, resumed, hostile, home):
    warehouse = open_warehouse(
        spark, str(home / "shared_warehouse_daily_costs" / "warehouse")
    )
    columns, expected = run_sql(upkeep_sql.SHARED_WAREHOUSE_CHECKS, hostile)
    newest = get_latest_checks(warehouse.read(CHECK_LOG_TABLE)).select(
        *dict(columns[1:])
    )
    assert_rows_equal(newest, [row[1:] for row in expected if row[0] == "feed"])
