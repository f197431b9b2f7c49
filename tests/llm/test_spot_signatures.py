"""Tests for spot signatures and document matching against a pure-Python reference."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from coverloom.llm.spot_signatures import (
    ANCHOR_WORDS,
    fingerprint,
    jaccard_similarity,
    match_documents,
)
from tests.llm.corpus import (
    cluster_by_similarity,
    documents,
    replace_random_words,
    jaccard,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support.compare import assert_rows_equal


def signature_bag(text):
    words = tokenize((text or "").lower())
    bag = Counter()
    chain = ()
    for word in reversed(words):
        if word not in ANCHOR_WORDS:
            chain = (word, *chain[:2])
        elif chain:
            bag[word, chain] += 1
    shingles = [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    return bag or Counter(shingles if words else [text or ""])


@pytest.mark.parametrize("at_least", [0.0, 0.7])
def test_similarity_equals_jaccard_of_signatures(spark, at_least):
    rng = random.Random(1)
    base = generate_text(rng, 200)
    texts = [
        base,
        replace_random_words(rng, base, 9),
        base * 2,
        base[:300],
        "no anchors here",
        "no anchors",
    ]
    texts += ["the", "THE!", None, *[row[1] for row in make_edge_case_rows()]]
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(pairwise(texts))]
    similarity_col = jaccard_similarity(
        fingerprint("text"), fingerprint("lang"), at_least
    )
    expected = []
    for pair_id, *pair in pairs:
        smaller, larger = sorted(map(signature_bag, pair), key=Counter.total)
        passes_length_filter = smaller.total() >= at_least * larger.total()
        expected.append(
            (pair_id, float(passes_length_filter * jaccard(smaller, larger)))
        )
    assert_rows_equal(
        documents(spark, pairs).select("doc_id", similarity_col), expected
    )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The mayor opened a new bridge over quiet water."
    texts = [article, f"Home | News | Login\n{article.upper()}\nImprint | Contact"]
    assert (
        documents(spark, make_document_rows(texts))
        .select(fingerprint("text"))
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_finds_all_matches_across_length_partitions(spark, threshold):
    rng = random.Random(2)
    base_texts = [
        generate_text(rng, num_words) for num_words in (60, 130, 250, 480, 900)
    ]
    texts = [
        replace_random_words(rng, base, rng.randrange(9))[
            : int(len(base) * rng.uniform(0.2, 1))
        ]
        for base in base_texts * 9
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    bags = [signature_bag(row[1]) for row in rows]
    clusters_df = match_documents(documents(spark, rows), threshold).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(
        clusters_df, cluster_by_similarity([row[0] for row in rows], bags, threshold)
    )
