"""Tests for sources, sinks and the CLI."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from coverloom import cli
from coverloom.jobs.reports import REPORTS
from coverloom.jobs.warehouse import IMPORTABLE_TABLES, KEYED_DIMENSIONS
from coverloom.operators import encoding
from coverloom.operators.replay import replay_requests
from coverloom.plans import (
    analytics,
    analytics_sql,
    reports_sql,
    requests,
    streams,
    streams_sql,
)
from coverloom.schemas import TABLES
from coverloom.sources.collection import export_json, scan_plans
from coverloom.sources.endpoints import (
    Endpoint,
    create_jdbc_endpoint,
    from_kafka,
    in_memory_database_url,
    to_kafka,
)
from coverloom.sources.store import Store
from coverloom.sources.tables import read_documents, read_table
from coverloom.streaming import compact_index, node_index, summary_index
from tests.support import model
from tests.support.builders import (
    make_change,
    documents,
    link,
    plan,
    make_request,
    table,
    write_parquet_file,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)
from tests.support.parallel import run_cases_in_parallel


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command in the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(" ".join(args).split())


def test_json_export_round_trip_is_lossless(spark, hostile, tmp_path):
    documents_df = read_documents(spark, hostile)
    export_dir = str(tmp_path / "export")
    export_json(documents_df, export_dir)
    assert_rows_equal(
        scan_plans(spark, Endpoint(export_dir, "json")), collect_rows(documents_df)
    )
    exported_fields = {
        name
        for row in spark.read.text(export_dir).collect()
        for name in json.loads(row.value)
    }
    assert exported_fields == {"_id", *model.PLAN_SPEC}


def test_second_database_write_overwrites_table(spark, sample, hostile):
    analytics.results_to_database(spark, sample, table="twice")
    overwritten_df = analytics.results_to_database(spark, hostile, table="twice")
    assert_matches_sql(overwritten_df, analytics_sql.MONTHLY_METRICS, hostile)


def test_kafka_round_trip_preserves_record_content(spark, hostile):
    records_df = read_table(spark, hostile, "topic_messages")
    broker_columns = [
        "1 AS partition",
        "2L AS offset",
        "timestamp_micros(1500001) AS timestamp",
    ]
    received_df = from_kafka(to_kafka(records_df).selectExpr("*", *broker_columns))
    assert received_df.schema.simpleString() == TABLES["topic_messages"].simpleString()
    content_columns = ["topic", "msg_key", "msg_value", "headers"]
    assert_rows_equal(
        received_df.select(content_columns),
        collect_rows(records_df.select(content_columns)),
    )
    assert received_df.first().logged_at == datetime(1970, 1, 1, 0, 0, 1, 500001)


def test_event_time_orders_events_with_equal_kafka_timestamps(spark, tmp_path):
    original_plan = plan("plan-01")
    request_log = [
        make_request(1, "POST", body=original_plan),
        make_request(
            2, "PUT", "plan-01", model.tag(original_plan), plan("plan-01", 2.0)
        ),
        make_request(3, "DELETE", "plan-01"),
    ]
    event_times = [datetime(2026, 3, 8, 2, 30, second) for second in range(3)]
    timed_requests = [
        request | {"received_at": time}
        for request, time in zip(request_log, event_times)
    ]
    changes_df = replay_requests(
        documents(spark), table(spark, "plan_requests", timed_requests)
    ).changes()
    broker_columns = [
        "0 AS partition",
        "0L AS offset",
        "timestamp_seconds(1.8e9) AS timestamp",
    ]
    records_df = to_kafka(encoding.full_events(changes_df)).selectExpr(
        "*", *broker_columns
    )
    received_df = from_kafka(records_df)
    broker = Endpoint(f"{tmp_path}/in")
    assert sorted(row.event_time for row in received_df.collect()) == event_times
    broker.create(received_df)
    index_store = Store(spark, f"{tmp_path}/index")
    summary_index.start(
        broker.stream(spark, received_df.schema), index_store
    ).awaitTermination()
    assert summary_index.read(index_store).isEmpty()


def test_rerun_publishes_only_new_messages(spark, tmp_path):
    def publish(*request_log, query=requests.publish_index_messages, **options):
        requests_dir = tmp_path / "plan_requests.parquet"
        write_parquet_file(
            requests_dir / f"{len(list(requests_dir.glob('*')))}.parquet",
            "plan_requests",
            request_log,
        )
        return query(
            spark, str(tmp_path), Endpoint(f"{tmp_path}/sink"), **options
        ).collect()

    stored_docs = [{"doc_id": name, **plan(name, links=None)} for name in "ab"]
    write_parquet_file(tmp_path / "plan_docs.parquet", "plan_docs", stored_docs)
    (delete_message,) = publish(make_request(2, "DELETE", "a"))
    assert "linkedPlanServices" not in json.loads(delete_message.body)["document"]
    all_messages = publish(
        make_request(2, "DELETE", "a"), make_request(3, "DELETE", "b")
    )
    assert sorted(row.request_id for row in all_messages) == [2, 3]

    with pytest.raises(StreamingQueryException, match="another store or envelope"):
        publish(store=f"{tmp_path}/other-store")
    with pytest.raises(StreamingQueryException, match="another store or envelope"):
        publish(query=requests.publish_full_events)
    with pytest.raises(StreamingQueryException, match="Request 1 is out of order"):
        publish(make_request(1, "POST", body=plan("c")))


def test_late_change_retracts_invalidated_service_events(spark, tmp_path):
    write_parquet_file(tmp_path / "plan_docs.parquet", "plan_docs", [])
    for change_id in (2, 1):
        link_change = make_change(change_id, "d000", plan("plan-01", links=[link("a")]))
        path = tmp_path / "plan_changes.parquet" / f"{change_id}.parquet"
        write_parquet_file(path, "plan_changes", [link_change])
        records_df = streams.publish_service_events(
            spark, str(tmp_path), Endpoint(f"{tmp_path}/sink")
        )
    events_df = records_df.selectExpr(
        "msg_offset", "json_tuple(msg_value, 'changeId', 'withdrawn')"
    )
    assert_rows_equal(
        events_df, [(1, "2", "false"), (2, "1", "false"), (3, "2", "true")]
    )


def test_streams_treat_empty_directories_as_empty_tables(spark, empty, tmp_path):
    def check_query(name):
        result_df = getattr(streams, name.lower())(spark, str(tmp_path))
        assert_matches_sql(result_df, getattr(streams_sql, name), empty)

    write_parquet_file(tmp_path / "plan_docs.parquet", "plan_docs", [])
    for name in ("topic_messages", "queue_messages", "plan_changes", "plan_requests"):
        (tmp_path / f"{name}.parquet").mkdir()
    query_names = [
        name
        for name in vars(streams_sql)
        if name.isupper() and name.lower() in cli.QUERIES
    ]
    for future in run_cases_in_parallel(check_query, query_names).values():
        future.result()
    for query in (requests.plan_request_replay, requests.publish_full_events):
        assert query(spark, str(tmp_path)).isEmpty()


def test_reports_on_imported_warehouse_are_written_as_parquet(
    spark, run, hostile, tmp_path
):
    for name, source_table in IMPORTABLE_TABLES.items():
        read_table(spark, hostile, source_table).write.parquet(f"{tmp_path}/old/{name}")
    extra_tables = ",".join(IMPORTABLE_TABLES.keys() - KEYED_DIMENSIONS.keys())
    run(
        f"adopt-warehouse --source {tmp_path}/old --warehouse {tmp_path}/new --also {extra_tables}"
    )
    written_before = Store(spark, f"{tmp_path}/new").written
    for name in REPORTS:
        run(
            f"warehouse-report --warehouse {tmp_path}/new --report {name}",
            f"--target {tmp_path}/{name}",
            "--year 2024 --plan-type Network --table fact_plan_costs --status",
            "SUCCESS" if name == "recent_runs" else "PASSED",
        )
    report_dfs = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in REPORTS}
    monthly_df = report_dfs["monthly_costs"].select("year", "plan_type_name")
    assert_rows_equal(monthly_df.distinct(), [(2024, "Network")])
    assert_matches_sql(report_dfs["recent_runs"], reports_sql.RECENT_LOAD_RUNS, hostile)
    checks_df = report_dfs["recent_checks"].drop("records_checked")
    assert_matches_sql(checks_df, reports_sql.RECENT_QUALITY_CHECKS, hostile)
    assert Store(spark, f"{tmp_path}/new").written == written_before
    with pytest.raises(FileNotFoundError):
        run(f"warehouse-report --warehouse {tmp_path}/absent --report recent_runs")


def test_service_events_are_published_for_every_link_change(spark, data_dir):
    records = streams.publish_service_events(spark, data_dir).collect()
    assert all(record.topic == "benefits.services" for record in records)
    assert sorted(record.msg_offset for record in records) == list(
        range(1, len(records) + 1)
    )
    events = [
        (record.msg_key, json.loads(record.msg_value)["documentId"], record.event_type)
        for record in records
    ]
    assert_rows_equal(
        events,
        [row[1:] for row in run_sql(streams_sql.SERVICE_LINK_CHANGES, data_dir)[1]],
    )


def test_analytics_events_contain_cost_trend_metrics(spark, data_dir):
    records = streams.publish_analytics_events(spark, data_dir).collect()
    assert all(
        (record.topic, record.event_type) == ("benefits.analytics", "analytics.event")
        for record in records
    )
    columns, expected = run_sql(analytics_sql.COST_TRENDS, data_dir)
    assert_rows_equal(
        [
            tuple(map(json.loads(record.msg_value).get, dict(columns)))
            for record in records
        ],
        expected,
    )


def test_parses_endpoint_strings():
    assert cli.endpoint("/data/day=1") == Endpoint("/data/day=1")
    assert cli.endpoint("json=/data") == Endpoint("/data", "json")
    kafka_endpoint = Endpoint(
        None, "kafka", {"subscribe": "a,b", "startingOffsets": "latest"}
    )
    assert cli.endpoint("kafka=,subscribe=a,b,startingOffsets=latest") == kafka_endpoint
    assert Endpoint(format="mongodb").table("plans").options == {"collection": "plans"}


def test_query_command_prints_result(run, sample, capsys):
    run(f"query --name collection_checks --data-dir {sample}")
    assert "COMPLETENESS" in capsys.readouterr().out


def test_index_is_empty_before_first_message(spark, tmp_path):
    index_store = Store(spark, str(tmp_path))
    assert (
        node_index.read(index_store).isEmpty()
        and compact_index.read(index_store).isEmpty()
    )


def test_published_messages_update_all_three_indexes(spark, run, tmp_path):
    original_plan = plan("plan-01", 1.0)
    updated_plan = plan("plan-01", 2.0, links=[link("a")])
    request_log = [
        make_request(1, "POST", body=original_plan),
        make_request(2, "PUT", "plan-01", model.tag(original_plan), updated_plan),
        make_request(3, "POST", body=plan("plan-02")),
        make_request(4, "DELETE", "plan-02"),
        make_request(5, "POST", body="made-up junk"),
    ]
    write_parquet_file(
        tmp_path / "requests" / "part.parquet", "plan_requests", request_log
    )
    write_parquet_file(tmp_path / "plans.parquet", "plan_docs", [])
    consumers = {
        "queue": "node-index",
        "compact": "compact-index",
        "full": "summary-index",
    }
    run(
        f"apply-requests --source {tmp_path}/plans.parquet --feed {tmp_path}/requests",
        f"--store {tmp_path}/store",
        *[f"--{sink}-sink {tmp_path}/{sink}" for sink in consumers],
    )
    for sink, consumer in consumers.items():
        run(
            f"consume --consumer {consumer} --feed {tmp_path}/{sink}/batch-* --store {tmp_path}/index"
        )

    index_store = Store(spark, f"{tmp_path}/index")
    assert_rows_equal(
        node_index.read(index_store).select("root_id"), [("plan-01",)] * 5
    )
    assert_rows_equal(
        compact_index.read(index_store).select("deductible", "services_count"),
        [(2.0, 1)],
    )
    summaries_df = index_store.read(summary_index.SUMMARIES)
    assert_rows_equal(
        summaries_df.select("link_pos", "deductible"), [(-1, 2.0), (0, 10.0)]
    )
    rejected_df = Store(spark, f"{tmp_path}/store").read("rejected_requests")
    assert_rows_equal(
        rejected_df.select("body", "violations.problem"),
        [("made-up junk", ["unreadable"])],
    )


def test_jdbc_warehouse_import_preserves_surrogate_keys(spark, run, hostile, tmp_path):
    url = in_memory_database_url(spark)
    for name, source_table in KEYED_DIMENSIONS.items():
        create_jdbc_endpoint(url).table(name).overwrite(
            read_table(spark, hostile, source_table)
        )
    run(f"adopt-warehouse --source jdbc=,url={url} --warehouse {tmp_path}")
    run(f"insert-load --source {hostile}/plan_docs.parquet --warehouse {tmp_path}")
    existing_df = read_table(spark, hostile, "known_plans")
    loaded_df = Store(spark, str(tmp_path)).read("dim_plan")
    assert existing_df.exceptAll(loaded_df.select(existing_df.columns)).isEmpty()
    with pytest.raises(ValueError, match="not new"):
        run(f"adopt-warehouse --source jdbc=,url={url} --warehouse {tmp_path}")


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "grade-plans {source} --store {out} --run-date 2026-01-01",
            "validation_history",
        ),
        (
            "nightly-load {source} --warehouse {out} --run-date 2026-01-01",
            "agg_daily_plan_costs",
        ),
        ("overwrite-load {source} --warehouse {out}", "plan_totals"),
        (
            "staged-load --source {data}/staged_plans.parquet --warehouse {out}",
            "staging_results",
        ),
        ("sync-warehouse {source} {feed} --warehouse {out}", "quarantined_changes"),
        ("follow --follower anomalies {source} {feed} --store {out}", "cost_anomalies"),
        (
            "bulk-edit --edit delete {source} --requests {data}/plan_requests.parquet"
            " --target {out}",
            "outcomes",
        ),
        (
            "route --topics {data}/topic_messages.parquet --queue {data}/queue_messages.parquet"
            " --sink json={out}/changes --checkpoint {out}/checkpoint",
            "changes",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_cli_command_writes_expected_output(run, hostile, tmp_path, command, written):
    source_arg = f"--source {hostile}/plan_docs.parquet"
    feed_arg = f"--feed {hostile}/plan_changes.parquet"
    run(command.format(source=source_arg, feed=feed_arg, data=hostile, out=tmp_path))
    assert any((tmp_path / written).rglob("part-*"))
