"""Tests for line deduplication against a brute-force pairwise reference."""

import random
import re
from fractions import Fraction

import pytest

from coverloom.llm import line_dedup
from coverloom.llm.line_dedup import (
    MAX_BUCKET,
    _build_distinct_signatures,
    _find_candidates,
    remove_duplicate_lines,
)
from coverloom.sources.frames import estimate_size_bytes
from coverloom.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows


def reference_line_dedup(rows, threshold):
    seen_token_sets = []
    for doc_id, text, *_ in rows:
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate(text.split("\n")):
            tokens = set(re.findall(r"[^\W_]+", line.lower()))
            if tokens and any(
                len(tokens & seen) >= threshold * len(tokens | seen)
                for seen in seen_token_sets
            ):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        yield doc_id, "\n".join(kept_lines), removed_lines


@pytest.mark.parametrize(
    ("threshold", "max_bucket"), [("0.8", MAX_BUCKET), ("0.55", 6)]
)
def test_removes_lines_similar_to_earlier_lines(spark, threshold, max_bucket):
    rng = random.Random(1)
    base_texts = [
        generate_text(rng, num_words) for num_words in (3, 5, 9, 10, 18, 40, 300)
    ]
    lines = [
        replace_random_words(rng, base, rng.randrange(len(base) // 25 + 2))
        for base in base_texts * 40
    ]
    lines += [
        " ".join(rng.sample("abcdefghijkl", rng.randrange(12))) for _ in range(250)
    ]
    lines += ["---", "---", "Über uns", "uns, ÜBER!\r", "v w x y", "v w x y z"]
    rng.shuffle(lines)
    rows = make_document_rows(
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    )
    deduped_df = remove_duplicate_lines(
        documents(spark, rows), float(threshold), max_bucket
    )
    expected = reference_line_dedup(rows, Fraction(threshold))
    assert_rows_equal(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_edge_case_rows_without_duplicates_are_unchanged(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduped_df = remove_duplicate_lines(
        input_df.selectExpr("*", "'replaced' AS removed_lines")
    )
    assert_rows_equal(deduped_df, [(*row, []) for row in collect_rows(input_df)])


def test_length_filter_prunes_candidate_pairs(spark):
    # Their other words are all frequent, so "shared" is in the prefix of all six lines containing it.
    common_words = [f"w{i}" for i in range(60)]
    lines = [
        " ".join([*common_words, *(f"x{line}y{i}" for i in range(20))])
        for line in range(30)
    ]
    lines += [
        " ".join(["shared", *common_words[i : i + n]])
        for n in (2, 12, 50)
        for i in (0, 1)
    ]
    threshold = Fraction("0.8")
    signatures_df = _build_distinct_signatures(
        documents(spark, make_document_rows(lines)), threshold
    )
    candidates_df = _find_candidates(signatures_df, threshold, max_bucket=1)
    assert {row.members for row in candidates_df.collect()} == {2}


@pytest.mark.parametrize("threshold", ["1", "0.8", "0.3"])
def test_finds_duplicates_across_line_lengths_and_separators(spark, threshold):
    rng, lines = random.Random(2), []
    separators = [" ", " ", "  ", ", ", "\t", "-", "_", "\u00a0", "。", "😀"]
    for size in range(1, 70):
        max_match_size = int(size / Fraction(threshold))
        for other_size in (max_match_size, max_match_size + 1):
            words = [
                f"{rng.choice('aÜж中𐐀')}{size}x{other_size}x{i}"
                for i in range(other_size)
            ]
            for line_words in (words[:size], words):
                lines.append(
                    "".join(word + rng.choice(separators) for word in line_words)
                )
    rng.shuffle(lines)
    rows = make_document_rows(
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    )
    deduped_df = remove_duplicate_lines(documents(spark, rows), float(threshold))
    expected = reference_line_dedup(rows, Fraction(threshold))
    assert_rows_equal(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_word_hashes_are_not_materialized_or_left_cached(spark, monkeypatch):
    materialized_sizes = []

    def materialize_spy(df, **options):
        materialized_df = materialize(df, **options)
        materialized_sizes.append(estimate_size_bytes(materialized_df))
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    lines = [" ".join(f"w{line}x{i}" for i in range(200)) for line in range(1000)]
    signatures_df = _build_distinct_signatures(
        documents(spark, make_document_rows(lines)), Fraction("0.8")
    )
    assert_rows_equal(
        signatures_df.selectExpr("size", "size(prefix)"), [(200, 41)] * 1000
    )
    total_hash_bytes = 8 * 200 * 1000
    assert sum(materialized_sizes) < total_hash_bytes / 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
