"""URL classification using allow/block rules, with gradient-boosted trees as the fallback.

Features are derived from the URL string alone, so the model can run before a page is fetched. A
null URL, or one without ``://``, has an empty host and path and is classified like any other.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join
from coverloom.sources.scratch import materialize

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Host and path affixes whose block rate and frequency are used as features, as (column, regex).
_AFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
    "first_label": ("host", r"^([^.]*)"),
    "first_folder": ("path", r"^/([^/]*+)/"),
}
# Pseudo-count used to smooth each affix's block rate toward the overall rate.
_PRIOR_WEIGHT = 10


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model, the label counts for each affix type, and the overall block rate.

    ``trees`` is None if the training data had a single class; every URL then scores ``block_rate``.
    """

    trees: GBTClassificationModel | None
    affixes: Mapping[str, DataFrame]
    block_rate: float


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group) for group in (1, 2, 3)
    )
    return df.select(
        *passthrough_cols,
        url.alias("url"),
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, breaking ties by input order."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*rule_matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the ``url`` and ``blocked`` label of each page that matches a rule."""
    blocked = (_longest_matching_rule(rules)["verdict"] == "block").alias("blocked")
    return _parse_urls(pages).select("url", blocked).filter("blocked IS NOT NULL")


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.try_divide(F.length(F.replace(text, char)), F.length(text))
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def _lexical_features() -> list[Column]:
    def count_matches(name: str, pattern: str) -> Column:
        return F.regexp_count(name, F.lit(pattern))

    return [
        *[F.length(name) for name in ("url", "host", "path", "query")],
        *[
            F.try_divide(count_matches(name, "[0-9]"), F.length(name))
            for name in ("url", "host")
        ],
        *[_entropy(F.col(name)) for name in ("url", "host")],
        count_matches("path", "[^/]+"),
        count_matches("host", "[^.]+"),
        count_matches("host", "-"),
        count_matches("query", "[^&]+"),
        count_matches("query", "(^|&)utm_"),
        count_matches("url", "^(?i)https:"),
    ]


def _with_features(
    urls: DataFrame,
    affix_counts: Mapping[str, DataFrame],
    block_rate: float,
    first_half: Column,
) -> DataFrame:
    """Add ``features``, weighting fold 0's counts by ``first_half`` and fold 1's by the remainder."""
    features = _lexical_features()
    for affix_type, counts in affix_counts.items():
        urls = urls.withColumn(
            "affix", F.regexp_extract(*_AFFIX_PATTERNS[affix_type], 1)
        )
        urls = lookup_join(urls, counts.toDF("affix", affix_type), "affix", ["url"])
        url_count, blocked_count = (
            F.zeroifnull(
                fold_counts[0] * first_half + fold_counts[1] * (1 - first_half)
            )
            for fold_counts in (F.col(affix_type)["seen"], F.col(affix_type)["blocked"])
        )
        features += [
            (blocked_count + _PRIOR_WEIGHT * block_rate) / (url_count + _PRIOR_WEIGHT),
            F.log1p(url_count),
        ]
    feature_array = F.array(
        *[F.zeroifnull(feature).cast("double") for feature in features]
    )
    return urls.withColumn("features", array_to_vector(feature_array))


def _count_affixes(urls: DataFrame) -> dict[str, DataFrame]:
    def count_by_fold(condition: Column) -> Column:
        return F.array(
            *[F.count_if(condition & (F.col("half") == fold)) for fold in (0, 1)]
        )

    affixes = F.array(
        *[
            F.regexp_extract(*col_and_pattern, 1)
            for col_and_pattern in _AFFIX_PATTERNS.values()
        ]
    )
    count_cols = count_by_fold(F.lit(True)).alias("seen"), count_by_fold(
        F.col("blocked")
    ).alias("blocked")
    counts = materialize(
        urls.select("blocked", "half", F.posexplode(affixes).alias("kind", "affix"))
        .groupBy("kind", "affix")
        .agg(F.struct(*count_cols).alias("counts"))
    )
    return {
        affix_type: counts.filter(F.col("kind") == i).drop("kind")
        for i, affix_type in enumerate(_AFFIX_PATTERNS)
    }


def fit_url_model(
    labelled_urls: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 20,
    depth: int = 4,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked`` label, skipping rows with a null label.

    Affixes are counted over all distinct rows. The trees are fitted on a hash-based sample of at
    most ``max_training_rows``. URLs are split into two folds and each training row uses only
    out-of-fold counts; otherwise a rare affix would leak the row's own label.
    """
    distinct_labels = (
        labelled_urls.select("url", "blocked").filter("blocked IS NOT NULL").distinct()
    )
    urls = materialize(
        _parse_urls(distinct_labels, "blocked").withColumn(
            "half", F.pmod(F.hash("url"), 2)
        )
    )
    (block_rate,) = urls.agg(F.zeroifnull(F.avg(F.col("blocked").cast("int")))).first()
    affix_counts = _count_affixes(urls)
    if block_rate in (0, 1):
        return UrlModel(None, affix_counts, block_rate)

    sample = materialize(
        urls.orderBy(F.xxhash64("url"), "blocked").limit(max_training_rows)
    )
    training_df = _with_features(
        sample, affix_counts, block_rate, first_half=F.col("half")
    )
    training_df = materialize(
        training_df.selectExpr("features", "double(blocked) AS label")
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=0)
    return UrlModel(classifier.fit(training_df), affix_counts, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule sets the verdict. If none matches, a URL is blocked when its score
    exceeds ``threshold``. Rows are not deduplicated, and columns other than ``page_id`` and
    ``url`` are ignored.
    """
    urls = _parse_urls(pages, "page_id")
    score = F.lit(float(model.block_rate))
    if model.trees:
        urls = _with_features(
            urls, model.affixes, model.block_rate, first_half=F.lit(0.5)
        )
        urls = model.trees.transform(urls)
        score = vector_to_array(F.col("probability"))[1]
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return urls.withColumns(
        {"ruling": _longest_matching_rule(rules), "block_score": score}
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", model_verdict).alias("verdict"),
        "block_score",
    )
