"""Tests for URL rules and the tree-based classifier on held-out URLs. All URLs are synthetic."""

import random

from coverloom.llm.queries import URL_RULES
from coverloom.llm.url_filter import fit_url_model, classify_urls, label_by_rules
from tests.llm.corpus import documents
from tests.support.compare import assert_rows_equal

URL_RULE_CASES = {
    "https://WWW.Example.COM/en/a?x=/es/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://awww.example.com/en/1": ("awww.example.com", "/en/1", "example.com/en/"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "x://net/es/a\nb://c": ("net", "/es/a\nb://c", "net/es/"),
    "http://example.com?/en/": ("example.com", "", None),
    "http://u@É.net:80/fr/": ("u@É.net:80", "/fr/", None),
    "http://a.org/" + "9/" * 50_000: ("a.org", "/" + "9/" * 50_000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def pages(spark, urls):
    column_mapping = {
        "doc_id": "page_id",
        "text": "url",
        "lang": "host",
        "source": "features",
    }
    return documents(spark, list(enumerate(urls))).withColumnsRenamed(column_mapping)


def generate_urls(seed, count):
    """Yield article-like URLs at even indices and tracking-spam URLs at odd indices."""
    rng = random.Random(seed)
    for i in range(count):
        site = "".join(rng.choices("abcdefgh", k=6))
        if i % 2:
            query = "&".join(
                f"p{n}={rng.getrandbits(30)}" for n in range(rng.randrange(4))
            )
            yield f"http://{site}-{i}.{rng.choice(['test', 'invalid'])}/go.php?{query}"
        else:
            path = "/".join(
                rng.choices(["news", "2031", "science"], k=rng.randrange(4))
            )
            yield f"http://{site}.{rng.choice(['test', 'example'])}/{path}"


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    input_df = pages(spark, [*URL_RULE_CASES, *URL_RULE_CASES])
    model = fit_url_model(label_by_rules(input_df, URL_RULES), trees=3)
    predictions = classify_urls(input_df, model, URL_RULES).collect()
    assert_rows_equal([row[1:4] for row in predictions], [*URL_RULE_CASES.values()] * 2)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in predictions:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_model_trained_on_sample_generalizes_to_unseen_hosts(spark):
    labelled_df = pages(spark, generate_urls(1, 900)).selectExpr(
        "*", "page_id % 2 = 1 AS blocked"
    )
    model = fit_url_model(labelled_df, max_training_rows=300, trees=5)
    predictions = classify_urls(pages(spark, generate_urls(2, 300)), model).collect()
    assert (
        sum((row.verdict == "block") == row.page_id % 2 for row in predictions)
        >= 0.97 * 300
    )


def test_single_class_labels_produce_constant_prediction(spark):
    input_df = pages(spark, URL_RULE_CASES)
    for label, verdict in [
        ("true", "block"),
        ("false", "allow"),
        ("boolean(NULL)", "allow"),
    ]:
        model = fit_url_model(input_df.selectExpr("url", f"{label} AS blocked"))
        assert {row.verdict for row in classify_urls(input_df, model).collect()} == {
            verdict
        }
