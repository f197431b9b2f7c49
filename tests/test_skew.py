"""Check that skew-aware operators match plain Spark results and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import (
    RunningColumns,
    first_per_key,
    in_blocks,
    in_order,
    with_global_row_number,
    top,
)
from coverloom.operators.skew import find_hot_keys
from coverloom.plans import analytics
from tests.support.compare import assert_rows_equal, collect_rows

NUM_ROWS = 900


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one-third hot keys, one-third null keys and a mostly null column."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 97) END AS key",
        "if(id % 101 = 0, id, NULL) AS rare",
        "id % 5 - 2 AS step",
    )


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_keys_are_detected_by_share_of_rows(skewed, as_if_huge):
    assert_rows_equal(find_hot_keys(skewed, "key").select("key"), [("hot",), (None,)])
    assert find_hot_keys(skewed.selectExpr("id % 50 AS key"), "key").isEmpty()


def test_small_table_has_no_hot_keys(skewed):
    assert find_hot_keys(skewed, "key").isEmpty()


@pytest.mark.parametrize(
    ("running", "key"),
    [(in_order, "key"), (in_blocks, ["key"]), (in_blocks, [])],
    ids=["hot_keys_in_blocks", "all_keys_in_blocks", "whole_table"],
)
def test_running_columns_match_window_functions(skewed, as_if_huge, running, key):
    window = Window.partitionBy(key).orderBy("id")
    expected_df = skewed.select(
        "*",
        F.last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("id").over(window),
        F.sum("step").over(window),
    )
    running_columns = RunningColumns(
        previous={"last": "rare"}, following={"next": "id"}, total={"sum": "step"}
    )
    result_df = running(skewed, key, ["id"], running_columns)
    assert_rows_equal(result_df, collect_rows(expected_df))
    rows_with_partition_id = result_df.select(
        "*", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == "hot"}) > 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('4', 2), ('unused', 3), (NULL, 4) AS t(key, label)"
    )
    assert_rows_equal(
        lookup_join(skewed, lookup_df, "key", ["id"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_lookup_join_distributes_hot_and_null_keys(
    spark, skewed, as_if_huge, capsys
):
    joined_df = lookup_join(
        skewed, spark.sql("VALUES ('hot', 1) AS t(key, label)"), "key", ["id"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df, capsys)
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < NUM_ROWS / 4


def test_global_row_number_matches_window_on_skewed_sort_key(skewed, as_if_huge):
    order_by = [F.desc("key"), "id"]
    expected_df = skewed.select("id", F.row_number().over(Window.orderBy(*order_by)))
    assert_rows_equal(
        with_global_row_number(skewed, order_by).select("id", "place"),
        collect_rows(expected_df),
    )


def test_first_per_key_reduces_before_shuffle(skewed, capsys):
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_per_key(skewed, ["key"], ["id"]), capsys
    )


def test_top_n_avoids_full_sort(skewed, capsys):
    assert "TakeOrderedAndProject" in get_physical_plan(
        top(skewed, ["step", "id"], 3), capsys
    )


def test_predicate_pushdown_and_nested_column_pruning(spark, sample, capsys):
    physical_plan = get_physical_plan(analytics.monthly_trends(spark, sample), capsys)
    assert "GreaterThanOrEqual(creation_date,2024-01-01)" in physical_plan
    assert "EqualTo(plan_type,inNetwork)" in physical_plan
    for query in (
        analytics.cost_trends,
        analytics.top_services,
        analytics.collection_metrics,
    ):
        assert "object_id" not in get_physical_plan(query(spark, sample), capsys)
