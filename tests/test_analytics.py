"""Example-based tests for cost analytics, data quality rules and the search index."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverloom.functions.text import slug, title_case
from coverloom.jobs import plan_quality
from coverloom.operators import nodes, outliers, quality
from coverloom.operators.quality_rules import RULES, QualityRule
from coverloom.plans import reports
from coverloom.sources.store import Store
from tests.support.builders import (
    make_change,
    documents,
    link,
    plan,
    make_cost_share,
    table,
)
from tests.support.compare import assert_rows_equal

RUN_DATE = date(2026, 1, 1)


def make_documents_with_totals(spark, *totals):
    return documents(spark, *[plan("plan-01", total) for total in totals])


@pytest.mark.parametrize(
    "find",
    [
        outliers.cost_anomalies,
        outliers.global_anomalies,
        outliers.repeated_sigma_anomalies,
    ],
)
def test_equal_totals_are_never_outliers(spark, find):
    assert find(make_documents_with_totals(spark, *[0.1] * 50).repartition(7)).isEmpty()


def test_masked_outlier_is_detected_in_second_round(spark):
    outliers_df = outliers.repeated_sigma_anomalies(
        make_documents_with_totals(spark, *[100.0] * 9, 200.0, 90000.0)
    )
    assert_rows_equal(
        outliers_df.select("total_cost", "found_in_round"), [(90000.0, 1), (200.0, 2)]
    )


def test_title_case_and_slug_format_codes(spark):
    codes = [
        "short-term",
        "HMO",
        "out_of  network",
        "inNetwork2b",
        "économique",
        "a\t\nb",
        "",
    ]
    codes_df = spark.range(1).select(F.explode(F.lit(codes)).alias("code"))
    expected = [
        (code.replace("_", " ").title(), "_".join(code.lower().split()))
        for code in codes
    ]
    assert_rows_equal(codes_df.select(title_case("code"), slug("code")), expected)


def test_each_rule_violation_is_detected_independently(spark):
    shared_cost_id_links = [
        link(name, planservice_cost_shares=make_cost_share("x", 1.0, 1.0))
        for name in "ab"
    ]
    cases = [
        (
            plan(
                "plan-01", 50_000.0, links=shared_cost_id_links, creation_date=RUN_DATE
            ),
            "passed",
            "",
        ),
        (plan("plan-01", org=""), "failed", "required_fields_present"),
        (plan("plan-01", copay=None), "failed", "cost_shares_present"),
        (plan("plan-01", plan_type="HMO"), "failed", "valid_plan_type"),
        (plan("short"), "warning", "object_id_format"),
        (plan("plan-01", copay=-5.0), "failed", "positive_costs"),
        (plan("plan-01", 50_000.01), "warning", "reasonable_cost_ranges"),
        (
            plan("plan-01", links=[link("a", None, -1.0)]),
            "warning",
            "service_costs_consistency",
        ),
        (
            plan("plan-01", links=[link("a", object_id="plan-01")]),
            "failed",
            "unique_object_ids",
        ),
        (plan("plan-01", links=[None], org=None), "error", "required_fields_present"),
        (
            plan("plan-01", links=[None], creation_date=date.max),
            "failed",
            "recent_creation_date",
        ),
    ]
    results_df = quality.evaluate_rules(
        documents(spark, *[case[0] for case in cases]), F.lit(RUN_DATE)
    )
    actual_df = results_df.select(
        "doc_id", "status", F.concat("failed_rules", "warning_rules")
    )
    assert_rows_equal(
        actual_df, [(f"d{i:03}", *case[1:]) for i, case in enumerate(cases)]
    )


def test_custom_rule_is_evaluated(spark):
    low_copay_rule = QualityRule(
        "low_copay", "pricing", "low", "plan_cost_shares.copay < 9", "'Too dear'"
    )
    results_df = quality.evaluate_rules(
        documents(spark, plan("plan-01", 1.0, 9.0)),
        F.lit(RUN_DATE),
        [*RULES, low_copay_rule],
    )
    expected = [("d000", "low_copay", "pricing", "low", "warning", None, "Too dear")]
    assert_rows_equal(quality.explode_rule_violations(results_df), expected)


@pytest.mark.parametrize("kind", ["collection", "changes"])
def test_history_appends_each_run_and_retries_are_idempotent(spark, tmp_path, kind):
    store = Store(spark, str(tmp_path))
    for count, run_id in [(3, None), (1, "evening"), (1, "evening")]:
        if kind == "collection":
            plans_df = documents(spark, *[plan("plan-01")] * count)
            plan_quality.validate_collection(plans_df, store, RUN_DATE, run_id=run_id)
        else:
            changes_df = table(
                spark, "plan_changes", [make_change(1, "d000", plan("plan-01"))] * count
            )
            plan_quality.validate_changes(changes_df, store, run_id=run_id)
    assert store.read(plan_quality.HISTORY_TABLE).count() == 4


def test_quality_job_writes_summary_and_detailed_results(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    plans_df = documents(spark, plan("short", links=[None]))
    plan_quality.validate_collection(plans_df, store, RUN_DATE)
    assert_rows_equal(
        store.read(plan_quality.SUMMARY_TABLE).filter("is_total"),
        [(True, None, 1, 0, 0, 0, 1)],
    )
    results_df = store.read(plan_quality.RESULTS_TABLE)
    assert results_df.select(F.inline("results")).filter(
        "message <> ''"
    ).count() == len(RULES)
    assert_rows_equal(
        results_df.select(F.inline("categories")),
        [
            ("completeness", 2, 0, 0),
            ("validity", 2, 0, 1),
            ("consistency", 2, 1, 0),
            ("uniqueness", 0, 1, 0),
            ("timeliness", 1, 0, 0),
        ],
    )


def test_search_matches_whole_tokens_and_exact_ids(spark):
    index_df = nodes.flatten(
        documents(spark, plan("plan-01", links=[link("Well-baby"), link("babysit")]))
    )
    assert index_df.filter(nodes.matches()).count() == 8
    assert_rows_equal(
        index_df.filter(nodes.matches("service_name", "BABY")).select("object_id"),
        [("sv-Well-baby",)],
    )
    assert index_df.filter(nodes.matches("object_id", "plan-01")).count() == 1
    assert index_df.filter(nodes.matches("object_id", "plan")).isEmpty()


def test_dashboard_refresh_registers_queryable_views(spark, sample):
    charts_df = reports.dashboard_refresh(spark, sample)
    total_plans = charts_df.filter("chart = 'total_plans'").first().metric_value
    assert (
        spark.sql("SELECT count(*) FROM v_current_plans_analysis").first()[0]
        == total_plans
    )
    assert (
        spark.sql("SELECT sum(plans_count) FROM v_monthly_cost_trends").first()[0]
        == total_plans
    )
    assert spark.sql("SELECT count(*) FROM v_service_cost_analysis").first()[0] > 0
