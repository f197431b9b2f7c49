"""Test benchmark decontamination against a brute-force n-gram scan."""

import random

import pytest

from coverloom.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support.compare import assert_rows_equal, collect_rows

QUESTION = "Which of these ten or more made up words comes first in Ünïcode order?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, QUESTION[6:]),
    (2, "the of"),
    (3, "?"),
    (4, None),
    (None, "lone"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def compute_expected_contamination(text):
    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens = tokenize(item_text)
        n = min(len(item_tokens), 10)
        item_ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1) if n
        }
        for i in range(len(tokens) - n + 1):
            if tuple(tokens[i : i + n]) in item_ngrams:
                matched_positions.update(range(i, i + n))
                matched_item_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize("max_hashes", [4, 1000], ids=["in_parts", "at_once"])
def test_contamination_matches_brute_force_scan(spark, as_if_huge, max_hashes):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 9)} {QUESTION[offset:].replace(' ', ', ')} x"
        for offset in range(0, 40, 3)
    ]
    texts += [QUESTION.upper(), QUESTION * 2, "the", "of", "LONE!", "the of the of"]
    rows = make_document_rows(texts) + make_edge_case_rows()
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark), 10, max_hashes
    )
    assert_rows_equal(
        result_df.drop("spans"),
        [(row[0], *compute_expected_contamination(row[1])) for row in rows],
    )


def test_removes_only_contaminated_spans(spark):
    texts = [
        f"é <{QUESTION}> and <{QUESTION.lower().replace('ü', 'Ü')}>",
        "clean",
        None,
        "",
    ]
    cleaned_df = remove_contaminated_spans(
        documents(spark, make_document_rows(texts)), benchmark(spark)
    )
    assert_rows_equal(
        cleaned_df,
        collect_rows(
            documents(spark, make_document_rows(["é <?> and <?>", *texts[1:]]))
        ),
    )


def test_removes_only_contaminated_rows(spark):
    input_df = documents(
        spark, [*make_edge_case_rows(), *[(-4, QUESTION, "en", "web")] * 2]
    )
    cleaned_df = remove_contaminated_documents(
        input_df, benchmark(spark, BENCHMARK_ITEMS[:2])
    )
    assert cleaned_df.dtypes == input_df.dtypes
    assert_rows_equal(cleaned_df, collect_rows(documents(spark, make_edge_case_rows())))
    assert (
        remove_contaminated_documents(input_df, benchmark(spark, [])).count()
        == input_df.count()
    )
