"""Tests for substring deduplication and its suffix index against a sliding-window reference."""

import random
import re
from collections import Counter

import pytest

from coverloom.llm.substring_dedup import (
    MAX_GROUP_SIZE,
    remove_repeated_substrings,
    repeated_spans,
)
from coverloom.llm.suffix_index import SuffixIndex, sample_suffixes
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal


def reference_substring_dedup(rows, width):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        runs = re.finditer(b"\1+", removal_mask)
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield row[0], len(text), spans, kept_bytes


def test_removes_long_repeated_substrings_exactly(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 70, "de")
    base = generate_text(rng, 300, "es")
    texts = [
        f"{generate_text(rng, 40)} {passage[offset:]} {generate_text(rng, 40)}"
        for offset in range(0, 400, 9)
    ]
    texts += [replace_random_words(rng, base, 4) for _ in range(12)]
    boundary_text = generate_text(rng, 90)
    texts += [
        f"1{boundary_text[:200]}2",
        f"3{boundary_text[:200]}4",
        f"5{boundary_text[-199:]}6",
        f"7{boundary_text[-199:]}8",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 150,
        "\0" * 300,
        2 * generate_text(rng, 60, "de"),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    assert_rows_equal(
        remove_repeated_substrings(documents(spark, rows)),
        reference_substring_dedup(rows, 200),
    )


@pytest.mark.parametrize(("width", "max_group"), [(12, MAX_GROUP_SIZE), (48, 2)])
def test_oversized_groups_do_not_affect_results(spark, width, max_group):
    rng = random.Random(2)
    fragments = [
        "".join(rng.choices("ab", k=rng.randrange(1, width))) for _ in range(9)
    ]
    rows = make_document_rows(
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(80)
    )
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), width, batches=1, max_group=max_group
    )
    assert_rows_equal(deduped_df, reference_substring_dedup(rows, width))


def test_index_levels_merge_like_a_binary_counter_across_runs(spark, tmp_path):
    rng = random.Random(3)
    passage = generate_text(rng, 50)
    rows = make_document_rows(
        generate_text(rng, 3000) + passage * (i in (0, 4)) for i in range(5)
    )
    for count, row in enumerate(rows, 1):
        index = SuffixIndex(spark, str(tmp_path), buckets=3)
        index.add(sample_suffixes(documents(spark, [row])))
        assert len(index.levels) == count.bit_count()
    spans_df = repeated_spans(documents(spark, rows), index.matches())
    expected = [
        (doc_id, spans)
        for doc_id, _, spans, _ in reference_substring_dedup(rows, 200)
        if spans
    ]
    assert_rows_equal(spans_df.select("doc_key.doc_id", "spans"), expected)

    physical_plan = (
        index._joined(*index.levels, "inner")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in physical_plan and "Exchange" not in physical_plan
