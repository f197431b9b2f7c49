"""Tests for approximate aggregates, ML models and shared-ID groups.

Estimates are checked against exact counts, models against their expected behavior, and groups
against a union-find reference implementation.
"""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from coverloom.operators import estimates
from coverloom.operators.cost_model import fit_cost_model
from coverloom.operators.cost_tiers import assign_cost_tiers
from coverloom.operators.shared_ids import find_shared_id_groups
from coverloom.operators.type_suggestion import suggest_plan_types
from coverloom.plans import insights
from coverloom.schemas import PLAN_TYPES
from coverloom.sources.tables import read_documents
from tests.support.builders import documents, link, plan
from tests.support.compare import assert_rows_equal, collect_rows, read_table_rows


def links(document):
    return [
        plan_link for plan_link in document["linked_plan_services"] or [] if plan_link
    ]


def service_ids(document):
    return [
        plan_link["linked_service"]["object_id"]
        for plan_link in links(document)
        if plan_link["linked_service"]
    ]


def get_cost_amounts(document):
    cost_shares = document["plan_cost_shares"] or {}
    return cost_shares.get("deductible"), cost_shares.get("copay")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = {(True, None): read_table_rows(data_dir, "plan_docs")}
    for document in groups[True, None]:
        groups.setdefault((False, document["plan_type"]), []).append(document)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(insights.approx_distinct_counts(spark, data_dir))
    }
    assert set(actual) == set(groups)
    for group_key, docs in groups.items():
        distinct_values = [
            {doc[column] for doc in docs} for column in ("object_id", "org")
        ]
        distinct_values.append(
            {service_id for doc in docs for service_id in service_ids(doc)}
        )
        assert actual[group_key][0] == len(docs)
        assert actual[group_key][1:] == pytest.approx(
            [len(v - {None}) for v in distinct_values], rel=0.05, abs=2
        )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    totals = defaultdict(list)
    for document in read_table_rows(data_dir, "plan_docs"):
        if None not in get_cost_amounts(document):
            totals[document["plan_type"]].append(sum(get_cost_amounts(document)))
    actual = collect_rows(insights.approx_cost_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in totals.items()
    }
    for plan_type, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in totals[plan_type]
            assert (
                sum(total < value for total in totals[plan_type])
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(total <= value for total in totals[plan_type])
                >= (probability - 0.001) * count - 1
            )


def test_frequent_services_are_found(spark, data_dir):
    exact_counts = Counter(
        service_id
        for doc in read_table_rows(data_dir, "plan_docs")
        for service_id in service_ids(doc)
        if service_id
    )
    actual = collect_rows(insights.approx_frequent_services(spark, data_dir))
    total = exact_counts.total()
    assert {
        service_id
        for service_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= {r[0] for r in actual}
    for service_id, estimate, total_uses in actual:
        assert total_uses == total and exact_counts[service_id] >= 0.004 * total
        assert abs(estimate - exact_counts[service_id]) <= 0.001 * total


def test_frequent_service_is_found_when_cardinality_exceeds_sketch_size(spark):
    service_id_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 260 = 1 THEN 'seldom' ELSE string(id) END"
    links_expr = (
        f"array(struct(struct({service_id_expr} AS object_id) AS linked_service))"
    )
    plans_df = spark.range(400_000).selectExpr(f"{links_expr} AS linked_plan_services")
    assert collect_rows(estimates.estimate_frequent_services(plans_df)) == [
        ("often", pytest.approx(2000, abs=400), 400_000)
    ]


def test_shared_id_groups_match_union_find(spark, data_dir):
    parents, first_owner = {}, {}

    def find(doc_id):
        return (
            doc_id
            if parents.setdefault(doc_id, doc_id) == doc_id
            else find(parents[doc_id])
        )

    for document in read_table_rows(data_dir, "plan_docs"):
        cost_shares = [
            plan_link["planservice_cost_shares"] for plan_link in links(document)
        ]
        for node in [
            document,
            document["plan_cost_shares"],
            *links(document),
            *cost_shares,
        ]:
            if node and node["object_id"]:
                owner = first_owner.setdefault(node["object_id"], document["doc_id"])
                min_root, max_root = sorted([find(owner), find(document["doc_id"])])
                parents[max_root] = min_root
    sizes = Counter(map(find, parents))
    expected = [
        (doc_id, find(doc_id), sizes[find(doc_id)])
        for doc_id in parents
        if sizes[find(doc_id)] > 1
    ]
    assert_rows_equal(insights.shared_id_groups(spark, data_dir), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_one_connected_component(spark, shuffled):
    chain = [
        plan(f"plan-{n}", links=[link(f"{n}"), link(f"{n + 1}")]) for n in range(300)
    ]
    if shuffled:
        random.Random(3).shuffle(chain)
    groups_df = find_shared_id_groups(
        documents(spark, *chain, plan("alone", links=[link("x"), link("x")]))
    )
    assert_rows_equal(groups_df, [(f"d{i:03}", "d000", 300) for i in range(300)])


def test_cost_model_recovers_known_coefficients_and_returns_null_for_collinear_inputs(
    spark,
):
    def make_priced_plan(plan_type, years, num_services):
        creation_date = date(2017 + years, 6, 1)
        total = 1000.0 + 40 * years - 3 * num_services
        return plan(
            "p",
            total,
            0.0,
            [link("a")] * num_services,
            plan_type=plan_type,
            creation_date=creation_date,
        )

    plans = [make_priced_plan("exact", n % 7, n % 4) for n in range(30)]
    plans += [make_priced_plan("collinear", n % 7, 3 * (n % 7) + 1) for n in range(31)]
    plans += [make_priced_plan("constant", 3, n % 4) for n in range(30)]
    plans += [make_priced_plan("too few", n % 7, n % 4) for n in range(29)]
    assert_rows_equal(
        fit_cost_model(documents(spark, *plans)),
        [
            ("exact", 30, 1000.0, 40.0, -3.0, 0.0),
            ("collinear", 31, None, None, None, None),
            ("constant", 30, None, None, None, None),
        ],
    )


def test_cost_tiers_are_converged_kmeans_clusters(spark, data_dir):
    costs = {
        doc["doc_id"]: get_cost_amounts(doc)
        for doc in read_table_rows(data_dir, "plan_docs")
    }
    valid_costs = {
        k: v
        for k, v in costs.items()
        if None not in v and min(v) >= 0 and sum(v) <= 50000
    }
    actual = collect_rows(insights.cost_tier_clusters(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(valid_costs)
    if not valid_costs:
        return
    tiers = sorted({row[1:] for row in actual}, key=lambda tier: tier[1:])
    assert [tier[0] for tier in tiers] == [1, 2, 3, 4]
    points = np.array([valid_costs[row[0]] for row in actual])
    centroids = np.array([tier[1:] for tier in tiers]) / points.std(axis=0)
    points = points / points.std(axis=0)
    labels = np.array([row[1] - 1 for row in actual])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances[np.arange(len(labels)), labels], distances.min(axis=1))
    for tier, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == tier].mean(axis=0) - centroid) <= 0.05
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_fewer_distinct_prices_than_tiers_yields_one_tier_per_price(spark):
    plans = [
        plan("a", 9.0, 0.1),
        plan("b", 2.0, 0.1),
        plan("c", 9.0, 0.1),
        plan("d", -1.0),
    ]
    expected = [("d000", 2, 9.0, 0.1), ("d001", 1, 2.0, 0.1), ("d002", 2, 9.0, 0.1)]
    assert_rows_equal(assign_cost_tiers(documents(spark, *plans)), expected)


def is_training(document):
    creation_date = document["creation_date"] or date.max
    return document["plan_type"] in PLAN_TYPES and creation_date < date(2025, 1, 1)


def test_every_non_training_plan_gets_valid_suggestion(spark, data_dir):
    non_training_docs = [
        doc for doc in read_table_rows(data_dir, "plan_docs") if not is_training(doc)
    ]
    actual = collect_rows(insights.plan_type_suggestion(spark, data_dir))
    expected_roles = [
        (d["doc_id"], "test" if d["plan_type"] in PLAN_TYPES else "repair")
        for d in non_training_docs
    ]
    assert_rows_equal([row[:2] for row in actual], expected_roles)
    assert all(
        suggested_type in PLAN_TYPES and 0 <= confidence <= 1
        for *_, suggested_type, confidence in actual
    )


def test_suggestions_match_or_beat_majority_class_baseline_on_holdout_set(
    spark, sample
):
    def get_copay_bin(document):
        return get_cost_amounts(document)[1] and get_cost_amounts(document)[1] // 10

    docs_by_id = {doc["doc_id"]: doc for doc in read_table_rows(sample, "plan_docs")}
    type_counts = defaultdict(lambda: Counter({"inNetwork": 0}))
    for document in filter(is_training, docs_by_id.values()):
        type_counts[get_copay_bin(document)][document["plan_type"]] += 1
    holdout_rows = (
        insights.plan_type_suggestion(spark, sample).filter("role = 'test'").collect()
    )
    predictions = [(docs_by_id[row.doc_id], row.suggested_type) for row in holdout_rows]
    baseline_correct = sum(
        d["plan_type"] == type_counts[get_copay_bin(d)].most_common(1)[0][0]
        for d, _ in predictions
    )
    assert (
        sum(d["plan_type"] == suggested for d, suggested in predictions)
        >= baseline_correct
        > 0
    )


def test_suggestions_do_not_depend_on_partitioning(spark, sample):
    documents_df = read_documents(spark, sample)
    cutoff = date(2025, 1, 1)
    repartitioned_result_df = suggest_plan_types(documents_df.repartition(7), cutoff)
    assert sorted(repartitioned_result_df.collect()) == sorted(
        suggest_plan_types(documents_df, cutoff).collect()
    )
