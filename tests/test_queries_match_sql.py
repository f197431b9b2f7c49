"""Verify that each built-in query with a SQL equivalent matches DuckDB's schema and rows."""

from functools import cache, partial
from importlib import import_module
from inspect import getmembers, isfunction

import pytest
from pyspark.sql import functions as F

from coverloom.plans import loading, loading_sql, quality, quality_sql
from tests.support.compare import assert_matches_sql
from tests.support.parallel import run_cases_in_parallel

QUERY_MODULE_NAMES = (
    "upkeep loading streams reports analytics insights quality requests search".split()
)


def get_query_sql_pairs():
    """Yield a pytest parameter set pairing each query with the SQL statement of the same name."""
    for module_name in QUERY_MODULE_NAMES:
        module_path = f"coverloom.plans.{module_name}"
        statements = vars(import_module(f"{module_path}_sql"))
        for name, query in getmembers(import_module(module_path), isfunction):
            if (
                query.__module__ == module_path
                and name[0] != "_"
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return a cached function that runs all selected comparisons once per data directory."""
    sql_by_query = {
        item.callspec.params["query"]: item.callspec.params["statement"]
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    }

    def compare_with_sql(data_dir, query):
        assert_matches_sql(query(spark, data_dir), sql_by_query[query], data_dir)

    return cache(
        lambda data_dir: run_cases_in_parallel(
            partial(compare_with_sql, data_dir), sql_by_query
        )
    )


@pytest.mark.parametrize(("query", "statement"), list(get_query_sql_pairs()))
def test_query_matches_its_statement(comparisons, data_dir, query, statement):
    comparisons(data_dir)[query].result()


@pytest.mark.parametrize(
    ("query", "statement", "key", "is_stored"),
    [
        pytest.param(
            loading.dim_organization_upsert,
            loading_sql.ORGANIZATIONS_WITH_STORED_KEYS,
            "org_key",
            "action <> 'inserted'",
            id="organizations",
        ),
        pytest.param(
            loading.dim_plan_type_upsert,
            loading_sql.PLAN_TYPES_WITH_STORED_KEYS,
            "plan_type_key",
            "NOT is_new",
            id="plan_types",
        ),
        pytest.param(
            loading.dim_service_upsert,
            loading_sql.SERVICES_WITH_STORED_KEYS,
            "service_key",
            "action <> 'inserted'",
            id="services",
        ),
    ],
)
def test_upsert_preserves_existing_keys_and_assigns_unique_new_keys(
    spark, data_dir, query, statement, key, is_stored
):
    upserted_df = query(spark, data_dir)
    surrogate_keys = [row[key] for row in upserted_df.collect()]
    assert None not in surrogate_keys and len(set(surrogate_keys)) == len(
        surrogate_keys
    )
    new_keys_masked_df = upserted_df.withColumn(
        key, F.expr(f"if({is_stored}, {key}, NULL)")
    )
    assert_matches_sql(new_keys_masked_df, statement, data_dir)


def test_all_rule_violations_are_reported_with_a_message(spark, data_dir):
    violations_df = quality.quality_rule_results(spark, data_dir)
    assert violations_df.filter("coalesce(message, '') = ''").isEmpty()
    assert_matches_sql(
        violations_df.drop("message"),
        quality_sql.RULE_BREACHES_WITHOUT_MESSAGES,
        data_dir,
    )
