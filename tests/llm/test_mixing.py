"""Tests for source mixing against a reference that sorts documents by their random draw."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from coverloom.llm import mixing
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, collect_rows


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    weights_df = mixing.assign_round_robin_weights(
        documents(spark, make_edge_case_rows()), [1, 2, 3]
    )
    assert_rows_equal(
        weights_df, [("", 1), ("books", 2), ("web", 3), ("Éé", 1), ("😀", 2), (None, 3)]
    )


def test_only_ascii_whitespace_separates_tokens(spark):
    rows = [(1, "a\x0bb\x0c c\r\n"), (2, "a\u00a0b\u2003c\x1fd"), (3, None), (4, " ")]
    stats_df = mixing.compute_document_stats(documents(spark, rows))
    assert_rows_equal(
        stats_df.select("doc_id", "size"), [(1, 3), (2, 1), (3, 0), (4, 0)]
    )


def test_redistributes_shortfall_of_small_sources(spark):
    source_sizes = {"tiny": 10, "small": 80, "large": 810, "unlisted": 100, "void": 0}
    rows = [(1, "word " * size, "en", source) for source, size in source_sizes.items()]
    weights_df = spark.sql(
        "VALUES ('tiny', 3), ('small', 1), ('large', 1), ('void', 1) AS t(source, weight)"
    )
    plan_df = mixing.plan_mix(
        mixing.compute_document_stats(documents(spark, rows)), weights_df
    )
    expected = {
        "tiny": 30.0,
        "small": 240.0,
        "large": 730.0,
        "unlisted": 0.0,
        "void": 0.0,
    }
    assert_rows_equal(plan_df.select("source", "target"), expected.items())


def test_thresholds_minimize_target_error_and_samples_are_nested(spark, as_if_huge):
    rng, budgets = random.Random(2), [0.1, 0.35, 1.0]
    sources = ["hot"] * 8 + ["cold", None]
    rows = [
        (n, "w " * rng.randrange(40), "en", rng.choice(sources)) for n in range(9000)
    ]
    stats_df = mixing.compute_document_stats(documents(spark, rows))
    plan_df = mixing.plan_mix(
        stats_df, mixing.assign_round_robin_weights(stats_df, [1, 4, 1]), budgets
    )
    previous_copies = Counter()
    for budget in budgets:
        mixed_rows = sorted(
            mixing.with_copies(stats_df, plan_df, budget).collect(),
            key=lambda row: row.draw,
        )
        for source in set(sources):
            source_rows = [row for row in mixed_rows if row.source == source]
            cumulative_tokens = accumulate(
                [row.size for row in source_rows] * 3, initial=0
            )
            min_error = min(
                abs(tokens - source_rows[0].target) for tokens in cumulative_tokens
            )
            sampled_tokens = sum(row.size * row.copies for row in source_rows)
            assert abs(sampled_tokens - source_rows[0].target) == pytest.approx(
                min_error, abs=1
            )
        copies = Counter({row.doc_id: row.copies for row in mixed_rows})
        assert copies >= previous_copies
        previous_copies = copies


def test_mix_upsamples_whole_rows_and_is_order_independent(spark):
    rng = random.Random(3)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, 30), "en", "books") for n in range(30)
    ]
    input_df = documents(spark, rows)
    weights_df = mixing.assign_round_robin_weights(input_df, [1, 2, 3])
    mixed_df = mixing.mix(input_df, weights_df)
    assert mixed_df.dtypes == input_df.dtypes
    output_counts = Counter(collect_rows(mixed_df))
    input_counts = Counter(collect_rows(input_df))
    assert max(count / input_counts[row] for row, count in output_counts.items()) == 3
    assert_rows_equal(
        mixing.mix(documents(spark, rows[::-1]), weights_df), output_counts.elements()
    )
