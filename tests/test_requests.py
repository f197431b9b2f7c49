"""Test validation, bulk edits, replay and publishing against a sequential reference model."""

import json
from collections import Counter
from datetime import datetime, timedelta
from functools import cache

import pytest
from pyspark.sql import functions as F

from coverloom.jobs.snapshots import write_bulk_edit
from coverloom.operators import bulk_edits
from coverloom.operators.replay import replay_requests
from coverloom.plans import quality, requests
from coverloom.sources.scratch import materialize
from tests.support import model
from tests.support.builders import documents, link, plan, make_request, table
from tests.support.compare import assert_rows_equal, collect_rows, read_table_rows
from tests.support.parallel import run_cases_in_parallel

WRITING_QUERIES = [
    requests.end_to_end_sync,
    requests.plan_request_replay,
    requests.collection_after_requests,
    requests.publish_compact_events,
    requests.publish_full_events,
    requests.publish_index_messages,
    requests.insert_plans,
    requests.replace_plans,
    requests.append_services,
]


@pytest.fixture(scope="module")
def result_of(spark):
    """Run all write queries for a data directory on first use and cache the results."""

    @cache
    def run_queries(data_dir):
        return run_cases_in_parallel(
            lambda query: query(spark, data_dir), WRITING_QUERIES
        )

    return lambda query, data_dir: run_queries(data_dir)[query].result()


def read_request_log(data_dir, *methods):
    log = sorted(
        read_table_rows(data_dir, "plan_requests"), key=lambda req: req["request_id"]
    )
    return [req for req in log if not methods or req["http_method"] in methods]


def get_applied_changes(data_dir):
    """Return (request, outcome, plan) for each request that modifies the collection."""
    collection = model.Collection(read_table_rows(data_dir, "plan_docs"))
    results = [(req, *collection.apply(req)) for req in read_request_log(data_dir)]
    return [
        (req, outcome, changed_plan)
        for req, outcome, changed_plan in results
        if changed_plan
    ]


def replay_bulk_call(data_dir, method):
    """Yield ((request ID, plan ID, outcome), old plan, new plan) per request in a bulk call."""
    collection = model.Collection(read_table_rows(data_dir, "plan_docs"))
    seen_ids = set()
    for req in read_request_log(data_dir, method):
        plan_id = model.get_target_plan_id(req)
        is_valid = not model.violations(req)
        old_plan = collection.plans.get(plan_id)
        is_duplicate = is_valid and plan_id in seen_ids
        outcome, new_plan = (
            ("conflict", None) if is_duplicate else collection.apply(req)
        )
        if is_valid and plan_id is not None:
            seen_ids.add(plan_id)
        yield (req["request_id"], plan_id, outcome), old_plan, new_plan


def get_cost_amounts(plan_doc):
    cost_shares = plan_doc["plan_cost_shares"] or {}
    return cost_shares.get("deductible"), cost_shares.get("copay")


@pytest.mark.parametrize(
    ("query", "methods"),
    [
        (quality.validate_plan_bodies, ("POST", "PUT")),
        (quality.validate_patch_bodies, ("PATCH",)),
    ],
    ids=["plan", "patch"],
)
def test_all_violations_are_listed(spark, data_dir, query, methods):
    log = read_request_log(data_dir, *methods)
    expected = [
        (req["request_id"], *violation)
        for req in log
        for violation in model.violations(req)
    ]
    assert_rows_equal(query(spark, data_dir), expected)


def test_bulk_insert(result_of, data_dir):
    def summarize(new):
        return new["plan_type"], sum(get_cost_amounts(new)), model.count_links(new)

    results = replay_bulk_call(data_dir, "POST")
    expected = [
        (*prefix, *(summarize(new) if new else [None] * 3))
        for prefix, _, new in results
    ]
    assert_rows_equal(result_of(requests.insert_plans, data_dir), expected)


def test_bulk_replace(result_of, data_dir):
    def summarize(new):
        return (
            new["plan_type"],
            sum(get_cost_amounts(new)),
            model.count_links(new),
            model.tag(new),
        )

    results = replay_bulk_call(data_dir, "PUT")
    expected = [
        (*prefix, *(summarize(new) if new else [None] * 4))
        for prefix, _, new in results
    ]
    assert_rows_equal(result_of(requests.replace_plans, data_dir), expected)


def test_bulk_append(result_of, data_dir):
    def summarize(old, new):
        return (
            model.count_links(new) - model.count_links(old),
            model.count_links(new),
            model.tag(new),
        )

    results = replay_bulk_call(data_dir, "PATCH")
    expected = [
        (*prefix, *(summarize(old, new) if new else [None] * 3))
        for prefix, old, new in results
    ]
    assert_rows_equal(result_of(requests.append_services, data_dir), expected)


def test_replay_outcomes(result_of, data_dir):
    collection = model.Collection(read_table_rows(data_dir, "plan_docs"))
    expected = []
    for req in read_request_log(data_dir):
        outcome, _ = collection.apply(req)
        plan_id = model.get_target_plan_id(req)
        stored_plan = collection.plans.get(plan_id)
        expected.append(
            (
                req["request_id"],
                plan_id,
                outcome,
                stored_plan and model.count_links(stored_plan),
            )
        )
    assert_rows_equal(result_of(requests.plan_request_replay, data_dir), expected)


def test_collection_after_replay(result_of, data_dir):
    collection = model.Collection(read_table_rows(data_dir, "plan_docs"))
    for req in read_request_log(data_dir):
        collection.apply(req)
    expected = [
        (plan_id, p["org"], p["plan_type"], p["creation_date"], *get_cost_amounts(p))
        + (model.count_links(p), model.tag(p))
        for plan_id, p in collection.plans.items()
    ]
    assert_rows_equal(result_of(requests.collection_after_requests, data_dir), expected)


def test_compact_events(result_of, data_dir):
    records = result_of(requests.publish_compact_events, data_dir).collect()
    records_by_request_id = {row.request_id: row for row in records}
    changes = get_applied_changes(data_dir)
    assert len(records) == len(changes)
    for req, outcome, changed_plan in changes:
        row, plan_id = (
            records_by_request_id[req["request_id"]],
            changed_plan["object_id"],
        )
        epoch_millis = (req["received_at"] - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        )
        assert row[1:5] == (
            "benefits.plans",
            plan_id,
            f"plan.{outcome}",
            f"evt-{epoch_millis}",
        )
        plan_fields = (
            changed_plan["plan_type"],
            get_cost_amounts(changed_plan)[0],
            model.count_links(changed_plan),
        )
        assert row[6:] == ((None,) * 3 if outcome == "deleted" else plan_fields)
        payload = json.loads(row.msg_value)
        assert payload["entityId"] == payload["planId"] == plan_id
        assert {"eventType", "timestamp", "source", "metadata"} <= set(payload)
        assert ("updates" in payload) == (outcome == "updated")
        assert ("organization" in payload) == (outcome == "created")


def test_full_events(result_of, data_dir):
    records = result_of(requests.publish_full_events, data_dir).collect()
    records_by_request_id = {row.request_id: row for row in records}
    changes = get_applied_changes(data_dir)
    assert len(records) == len(changes)
    for req, outcome, changed_plan in changes:
        row, plan_id = (
            records_by_request_id[req["request_id"]],
            changed_plan["object_id"],
        )
        timestamp = req["received_at"].isoformat(timespec="milliseconds") + "Z"
        assert row[1:4] == (f"plan-{outcome}", plan_id, timestamp)
        assert row[5:] == (f"PLAN_{outcome.upper()}", model.tag(changed_plan))
        payload = json.loads(row.msg_value)
        assert payload["timestamp"] == timestamp
        assert payload.get("planId") == (plan_id if outcome == "deleted" else None)
        assert model.tag(model.from_json(payload["plan"])) == model.tag(changed_plan)


def test_index_messages(result_of, data_dir):
    records = result_of(requests.publish_index_messages, data_dir).collect()
    records_by_request_id = {row.request_id: row for row in records}
    changes = get_applied_changes(data_dir)
    assert len(records) == len(changes)
    for req, outcome, changed_plan in changes:
        row, message_type = records_by_request_id[req["request_id"]], (
            "DELETE" if outcome == "deleted" else "PUT"
        )
        assert row[2:] == (
            message_type,
            changed_plan["object_id"],
            model.tag(changed_plan),
        )
        body = json.loads(row.body)
        assert (body["seq"], body["type"]) == (req["request_id"], message_type)
        assert set(body["document"]) <= set(model.PLAN_SPEC)


def test_every_change_propagates_to_index_and_warehouse(result_of, data_dir):
    collection = model.Collection(read_table_rows(data_dir, "plan_docs"))
    all_versions = list(collection.plans.values())
    all_versions += filter(
        None, [collection.apply(req)[1] for req in read_request_log(data_dir)]
    )
    loaded_ids = {
        version["object_id"] for version in all_versions if model.is_loadable(version)
    }
    expected = []
    for plan_id in {version["object_id"] for version in all_versions} - {""}:
        stored_plan = collection.plans.get(plan_id)
        links = stored_plan and stored_plan["linked_plan_services"] or []
        link_ids = {
            service_link["object_id"] for service_link in links if service_link
        } - {None, ""}
        expected.append(
            (
                plan_id,
                bool(stored_plan),
                bool(stored_plan),
                len(link_ids),
                plan_id in loaded_ids,
            )
        )
    assert_rows_equal(result_of(requests.end_to_end_sync, data_dir), expected)


def test_single_plan_lifecycle(spark):
    original = plan("plan-01", 2000.0, 23.0, [link("checkup"), link("baby")])
    updated = plan(
        "plan-01", 3000.0, 50.0, [link("checkup"), link("baby")], plan_type="ppo"
    )
    patch_body = plan(
        "plan-01", links=[link("baby", 999.0), link("urgent"), link("urgent")]
    )
    steps = [
        (make_request(1, "POST", body=original), "created", 2),
        (make_request(2, "GET", "plan-01", model.tag(original)), "not_modified", 2),
        (
            make_request(
                3, "PUT", "plan-01", model.tag(original), {**updated, "object_id": "x"}
            ),
            "updated",
            2,
        ),
        (make_request(4, "PUT", "plan-01", None, original), "precondition_failed", 2),
        (
            make_request(5, "PATCH", "plan-01", model.tag(updated), patch_body),
            "updated",
            4,
        ),
        (make_request(6, "GET", "plan-01", model.tag(updated)), "modified", 4),
        (make_request(7, "DELETE", "plan-01"), "deleted", None),
        (make_request(8, "GET", "plan-01"), "not_found", None),
    ]
    result = replay_requests(
        documents(spark), table(spark, "plan_requests", [step[0] for step in steps])
    )
    assert_rows_equal(
        result.outcomes(),
        [(req["request_id"], "plan-01", *rest) for req, *rest in steps],
    )
    deleted_rows = collect_rows(
        result.changes().filter("outcome = 'deleted'").select("plan")
    )
    links = [link("checkup"), link("baby"), link("urgent"), link("urgent")]
    assert deleted_rows == [({**updated, "linked_plan_services": links},)]


@pytest.mark.parametrize(
    ("edit", "method", "left_of_oldest"),
    [
        (bulk_edits.replace_plans, "PUT", plan("plan-01", 7.0, links=[link("new")])),
        (
            bulk_edits.append_services,
            "PATCH",
            plan("plan-01", 1.0, links=[link("new")]),
        ),
        (bulk_edits.delete_plans, "DELETE", None),
    ],
    ids=["replace", "append", "delete"],
)
def test_bulk_edit_modifies_only_oldest_document(
    spark, tmp_path, edit, method, left_of_oldest
):
    oldest = plan("plan-01", 1.0, links=None)
    others = [plan("plan-01", 2.0), plan(None)]
    body = plan("plan-01", 7.0, links=[link("new")])
    requests_df = table(
        spark,
        "plan_requests",
        [make_request(1, method, "plan-01", model.tag(oldest), body)],
    )
    write_bulk_edit(edit(documents(spark, oldest, *others), requests_df), str(tmp_path))

    expected = collect_rows(documents(spark, left_of_oldest or oldest, *others))
    written_df = spark.read.parquet(str(tmp_path / "collection"))
    assert_rows_equal(written_df, expected if left_of_oldest else expected[1:])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "removed")),
        collect_rows(documents(spark, oldest)),
    )


def test_bulk_insert_adds_one_document_per_new_plan(spark):
    log = [
        make_request(i, "POST", body=plan(plan_id)) for i, plan_id in enumerate("abca")
    ]
    edit = bulk_edits.insert_plans(
        documents(spark, plan("b")), table(spark, "plan_requests", log)
    )
    snapshot = edit.snapshot().collect()
    assert sorted(row.object_id for row in snapshot) == ["a", "b", "c"]
    assert len({row.doc_id for row in snapshot}) == 3


@pytest.mark.parametrize(
    "chain_is_rooted", [True, False], ids=["applies", "never_applies"]
)
def test_replay_of_long_write_chain_on_hot_key(spark, as_if_huge, chain_is_rooted):
    original = plan("plan-hot")
    client = model.Collection([{"doc_id": "d", **original}])
    log = []
    for i in range(120):
        body = plan("plan-hot", float(i), links=[link(str(i))])
        first_etag = "made-up" if i % 11 == 3 else model.tag(client.plans["plan-hot"])
        for attempt, etag in enumerate(
            [first_etag, model.tag(client.plans["plan-hot"])]
        ):
            method = "PATCH" if i % 3 else "PUT"
            log.append(make_request(2 * i + attempt, method, "plan-hot", etag, body))
            client.apply(log[-1])

    stored_plan = original if chain_is_rooted else plan("plan-hot", 0.5)
    server = model.Collection([{"doc_id": "d", **stored_plan}])
    result = replay_requests(
        documents(spark, stored_plan), table(spark, "plan_requests", log)
    )
    expected = [(req["request_id"], server.apply(req)[0]) for req in log]
    assert_rows_equal(result.outcomes().select("request_id", "outcome"), expected)
    assert_rows_equal(
        result.snapshot(), collect_rows(documents(spark, server.plans["plan-hot"]))
    )
    assert (
        max(Counter(row.stretch for row in result.decisions.collect()).values())
        < len(log) / 4
    )


def test_distinct_stale_writes_to_hot_key_are_split_across_tasks(spark):
    original = plan("plan-hot")
    server = model.Collection([{"doc_id": "d", **original}])
    log = []
    expected = []
    for i in range(30_000):
        has_current_etag = i % 9000 == 10
        etag = (
            model.tag(server.plans["plan-hot"]) if has_current_etag else f"made-up-{i}"
        )
        body = plan("plan-hot", links=[link(str(i))] * has_current_etag)
        log.append(make_request(i, "PATCH", "plan-hot", etag, body))
        expected.append((i, server.apply(log[-1])[0]))
    requests_df = materialize(table(spark, "plan_requests", log))
    result = replay_requests(documents(spark, original), requests_df)
    assert_rows_equal(result.outcomes().select("request_id", "outcome"), expected)
    assert_rows_equal(
        result.snapshot(), collect_rows(documents(spark, server.plans["plan-hot"]))
    )
    assert (
        max(size for _, size in result.decisions.groupBy("stretch").count().collect())
        <= 10_000
    )


def test_versions_of_long_append_chain_are_built_across_tasks(spark):
    original = plan("plan-hot", links=None)
    client = model.Collection([{"doc_id": "d", **original}])
    log = []
    for i in range(400):
        body = plan("plan-hot", links=[link(str(i))])
        log.append(
            make_request(
                i, "PATCH", "plan-hot", model.tag(client.plans["plan-hot"]), body
            )
        )
        client.apply(log[-1])
    result = replay_requests(
        documents(spark, original), table(spark, "plan_requests", log)
    )
    link_count = F.size("plan.linked_plan_services")
    links_per_partition = dict(
        result.changes()
        .groupBy(F.spark_partition_id())
        .agg(F.sum(link_count))
        .collect()
    )
    assert (
        sum(links_per_partition.values())
        == 400 * 401 / 2
        >= 2 * max(links_per_partition.values())
    )
    assert_rows_equal(
        result.snapshot(), collect_rows(documents(spark, client.plans["plan-hot"]))
    )


def test_replay_handles_retry_storms(spark, as_if_huge):
    original = plan("plan-hot", 1.0)
    updated = plan("plan-hot", 2.0)
    request_specs = [
        ("POST", None, original),
        ("PUT", model.tag(original), updated),
        ("PATCH", model.tag(updated), updated),
        ("PUT", model.tag(updated), plan("plan-hot", 2.001)),
        ("PATCH", model.tag(updated), plan("plan-hot", links=[link("a")])),
    ]
    attempts = [spec for spec in request_specs for _ in range(30)]
    log = [
        make_request(i, method, "plan-hot", *rest)
        for i, (method, *rest) in enumerate(attempts)
    ]
    server = model.Collection([])
    expected = [(req["request_id"], *server.apply(req)) for req in log]
    result = replay_requests(documents(spark), table(spark, "plan_requests", log))
    assert_rows_equal(
        result.outcomes().select("request_id", "outcome"), [row[:2] for row in expected]
    )
    changes_df = result.changes().select("request_id", "outcome", "plan")
    assert_rows_equal(changes_df, [row for row in expected if row[2]])
