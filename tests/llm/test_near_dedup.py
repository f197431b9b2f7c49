"""Tests for BagMinHash against exact weighted Jaccard and all-pairs clustering."""

import random
from collections import Counter

import numpy as np
import pytest

from coverloom.llm.arrays import Multisets
from coverloom.llm.documents import doc_key
from coverloom.llm.near_dedup import (
    weighted_minhash,
    drop_near_duplicates,
    build_shingle_measure,
)
from coverloom.llm.similarity_classes import (
    BLOCK_BYTES,
    to_duplicate_labels,
    deduplicate_by_cluster,
    similarity_classes,
)
from coverloom.sources.scratch import materialize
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
from tests.support.compare import assert_rows_equal, collect_rows


def count_shingles(text):
    words = tokenize((text or "").lower())
    shingles = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
    return Counter(shingles if words else [text or ""])


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1, 2: 1}, {2: 1, 3: 1}),
        ({1: 3}, {1: 4}),
        ({1: 5, 2: 1000}, {1: 11, 2: 700, 3: 40}),
        (dict.fromkeys(range(9000), 2), dict.fromkeys(range(1000, 9500), 3)),
    ],
    ids=["sets", "one_element", "heavy", "many"],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    bags = Counter(one), Counter(other)
    elements = np.array(
        [element for bag in bags for element in bag.elements()], np.uint64
    )
    row_ids = np.repeat([0, 1], [bag.total() for bag in bags])
    signatures = weighted_minhash(Multisets(row_ids, elements), 2, 8192)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        jaccard(*bags), abs=0.02
    )
    single_row_signatures = weighted_minhash(
        Multisets(row_ids[row_ids == 0], elements[row_ids == 0]), 1, 8192
    )
    assert (single_row_signatures[0] == signatures[0]).all()


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 4000], ids=["whole_groups", "tiny_blocks"]
)
def test_clusters_match_all_pairs_reference(spark, block_bytes):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    template = generate_text(rng, 100)
    chain = [generate_text(rng, 120)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [replace_random_words(rng, base, rng.randrange(7)) for _ in range(90)]
    texts = [
        *chain,
        *variants,
        *[replace_random_words(rng, text, 1) for text in variants[:40]],
    ]
    texts += [f"{template} {generate_text(rng, 20)}" for _ in range(60)]
    texts += ["la " * count for count in (4, 5, 104, 129, 130, 200)] + [
        "Hi, you",
        "hi you!",
        "??",
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts) + make_edge_case_rows()
    clusters_df = to_duplicate_labels(
        similarity_classes(documents(spark, rows), build_shingle_measure(), block_bytes)
    )
    expected = cluster_by_similarity(
        [row[0] for row in rows], [count_shingles(row[1]) for row in rows], 0.8
    )
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), expected)


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    unique_rows = [
        (3, text, "en", "a"),
        (7, other_text, None, None),
        (8, None, "en", "a"),
    ]
    duplicate_rows = [
        unique_rows[0],
        (7, replace_random_words(rng, text, 1), "en", "b"),
        (9, "", "en", "a"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, duplicate_rows + unique_rows))
    assert_rows_equal(deduped_df, collect_rows(documents(spark, unique_rows)))


def test_deduplication_shuffles_documents_once(spark, as_if_huge, capsys):
    input_df = materialize(documents(spark, make_document_rows(["one", "two"])))
    clusters_df = materialize(input_df.select(doc_key(), doc_key().alias("class_key")))
    deduplicate_by_cluster(input_df, clusters_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="too few"):
        build_shingle_measure(threshold=0.1)
