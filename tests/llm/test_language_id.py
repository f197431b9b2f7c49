"""Test Kneser-Ney models against the reference formula, and language ID on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coverloom.llm import kneser_ney
from coverloom.llm.language_id import (
    drop_rejected,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows

UNSUPPORTED_LANGUAGE_TEXTS = [
    "zażółć gęślą jaźń pchnąć w tę łódź jeża",
    "съешь же ещё этих мягких булок",
]
NON_ALPHABETIC_TEXTS = [None, "", "12 + 3 = 15 😀"]


def make_labelled_rows(seed, num_rows):
    rng = random.Random(seed)
    languages = rng.choices(sorted(SYLLABLES), k=num_rows)
    texts = [generate_text(rng, rng.randrange(8, 60), lang) for lang in languages]
    return list(zip(range(num_rows), texts, languages))


def extract_ngrams(*texts):
    return kneser_ney.extract_char_ngrams(
        pa.array(texts), kneser_ney.build_symbol_table()
    ).values


def compute_expected_ngrams(text):
    padded = "   " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = probability(Counter(other[1:] for other in counts), ngram[1:])
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(
        documents(spark, make_labelled_rows(1, 600) + make_edge_case_rows())
    )


def test_surprisal_matches_reference_formula():
    training_texts = [generate_text(random.Random(1), 80), "?", "Über 3 Öfen"]
    text = "The öther, new thing"
    model = kneser_ney.estimate_model(
        *np.unique(extract_ngrams(*training_texts), return_counts=True)
    )
    counts = Counter(
        ngram
        for training_text in training_texts
        for ngram in compute_expected_ngrams(training_text)
    )
    expected = [
        -math.log2(probability(counts, ngram))
        for ngram in compute_expected_ngrams(text)
    ]
    assert kneser_ney.compute_surprisal(model, extract_ngrams(text)) == pytest.approx(
        expected, rel=1e-5
    )


def test_next_symbol_probabilities_sum_to_one():
    ngrams = extract_ngrams(generate_text(random.Random(1), 200))
    model = kneser_ney.estimate_model(ngrams, np.ones(len(ngrams)))
    for ngram in [*ngrams[:5], *extract_ngrams("quartz")]:
        continuations = ngram >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
        assert np.exp2(
            -kneser_ney.compute_surprisal(model, continuations)
        ).sum() == pytest.approx(1, rel=1e-5)


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, models):
    rows = make_labelled_rows(2, 300)
    predictions = identify_languages(
        documents(spark, rows).drop("lang"), models
    ).collect()
    assert all(
        prediction.lang_pred == rows[prediction.doc_id][2] for prediction in predictions
    )
    assert all(
        0.9 < prediction.score <= 1 and not prediction.rejected
        for prediction in predictions
    )


def test_prediction_uses_full_text(spark, models):
    rng = random.Random(3)
    text = generate_text(rng, 20_000, "de") + " " + generate_text(rng, 200_000, "es")
    assert (
        identify_languages(documents(spark, make_document_rows([text])), models)
        .first()
        .lang_pred
        == "es"
    )


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark, models):
    unknown_df = documents(
        spark, make_document_rows(UNSUPPORTED_LANGUAGE_TEXTS + NON_ALPHABETIC_TEXTS)
    )
    predictions = identify_languages(unknown_df, models).selectExpr(
        "lang_pred = 'und'", "rejected"
    )
    assert_rows_equal(predictions, [(False, True)] * 2 + [(True, True)] * 3)
    known_df = documents(spark, make_labelled_rows(4, 5) * 2)
    assert_rows_equal(
        drop_rejected(unknown_df.union(known_df), models), collect_rows(known_df)
    )


def test_models_with_broadcast_limit_classify_correctly(spark):
    bounded_models = fit_language_models(
        documents(spark, make_labelled_rows(1, 300)), max_grams=900
    )
    assert 0 < bounded_models.models.bits.size <= 900
    rows = make_labelled_rows(2, 50)
    predictions = identify_languages(documents(spark, rows), bounded_models)
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


@pytest.mark.parametrize("max_grams", [0, 900])
def test_broadcast_limit_does_not_change_results(spark, max_grams):
    # These characters set the most significant bit of an encoded n-gram.
    korean_rows = [(700, "한국어 문장 한국어로 쓴 문장", "ko")]
    training_df = documents(spark, make_labelled_rows(1, 300) + korean_rows)
    full_models = fit_language_models(training_df)
    bounded_models = fit_language_models(training_df, max_grams=max_grams)
    assert (bounded_models.languages, bounded_models.limits) == (
        full_models.languages,
        full_models.limits,
    )
    extra_rows = make_document_rows(
        [*UNSUPPORTED_LANGUAGE_TEXTS, *NON_ALPHABETIC_TEXTS, "er", "o"]
    )
    input_df = documents(
        spark,
        make_labelled_rows(2, 100) + korean_rows + extra_rows + make_edge_case_rows(),
    )
    for transform in (identify_languages, drop_rejected):
        assert (
            transform(input_df, full_models).dtypes
            == (result_df := transform(input_df, bounded_models)).dtypes
        )
        assert_rows_equal(result_df, collect_rows(transform(input_df, full_models)))


def test_predicts_undetermined_without_labelled_training_text(spark):
    input_df = documents(spark, [(1, "some words", None), (2, "12", "en")])
    predictions = identify_languages(input_df, fit_language_models(input_df))
    assert_rows_equal(
        predictions, [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)]
    )
