"""Plan type prediction from a plan's costs and services.

The model is naive Bayes over binned features. Training only counts rows per type, feature and bin,
so suggestions are deterministic and do not depend on how the input is partitioned.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import services_count
from coverloom.schemas import PLAN_TYPES

_SORTED_PLAN_TYPES = sorted(PLAN_TYPES)
# Number of bins per feature, which bounds the model size. Bin 0 holds missing values.
_NUM_BINS = 64
# Pseudo-count added to each bin, distributed across plan types according to their priors.
_SMOOTHING = 10


def suggest_plan_types(documents: DataFrame, trained_before: date) -> DataFrame:
    """Train on plans with a valid type created before a date, and predict a type for all others.

    ``role`` is ``test`` where the plan's own type is valid, so that accuracy can be measured, and
    ``repair`` where it is not. ``confidence`` is the suggested type's posterior probability.
    """
    has_valid_type = F.coalesce(
        F.col("plan_type").isin(_SORTED_PLAN_TYPES), F.lit(False)
    )
    is_training = has_valid_type & F.coalesce(
        F.col("creation_date") < trained_before, F.lit(False)
    )
    binned_df = documents.withColumn("bands", F.array(*_feature_bins()))
    scored_df = binned_df.filter(~is_training).withColumn(
        "scores", _log_scores(binned_df.filter(is_training))
    )
    max_score = F.array_max("scores")
    normalizer = sum(
        F.exp(F.col("scores")[i] - max_score) for i in range(len(_SORTED_PLAN_TYPES))
    )
    return scored_df.select(
        "doc_id",
        F.when(has_valid_type, "test").otherwise("repair").alias("role"),
        F.get(
            F.lit(_SORTED_PLAN_TYPES),
            F.array_position("scores", max_score).cast("int") - 1,
        ).alias("suggested_type"),
        (1 / normalizer).alias("confidence"),
    )


def _feature_bins() -> list[Column]:
    """Bin copay in steps of 5, deductible in steps of about 25% and service count by log scale."""

    def to_bin(scaled_value: Column) -> Column:
        clamped = F.least(F.greatest(scaled_value, F.lit(-1)), F.lit(_NUM_BINS - 3))
        return F.when(scaled_value.isNull(), 0).otherwise(
            F.floor(clamped).cast("int") + 2
        )

    deductible = F.col("plan_cost_shares.deductible")
    return [
        to_bin(F.col("plan_cost_shares.copay") / 5),
        to_bin(F.signum(deductible) * F.log2(F.abs(deductible) + 1) * 3),
        to_bin(F.log2(services_count() + 1) * 2),
    ]


def _log_scores(training_df: DataFrame) -> Column:
    """Score each type as its log prior plus the log-likelihood ratios of a row's ``bands``."""
    exploded_df = training_df.select(
        "plan_type", F.posexplode("bands").alias("feature", "band")
    )
    count_rows = exploded_df.groupBy("plan_type", "feature", "band").count().collect()
    num_features = len(_feature_bins())
    counts = {
        label: [[0] * _NUM_BINS for _ in range(num_features)]
        for label in _SORTED_PLAN_TYPES
    }
    for plan_type, feature, bin_index, plan_count in count_rows:
        counts[plan_type][feature][bin_index] = plan_count

    class_counts = {label: sum(counts[label][0]) + 1 for label in _SORTED_PLAN_TYPES}
    scores = []
    for label in _SORTED_PLAN_TYPES:
        prior = class_counts[label] / sum(class_counts.values())
        terms = [f"{math.log(prior)}d"]
        for feature in range(num_features):
            bin_totals = [
                sum(counts[other][feature][i] for other in _SORTED_PLAN_TYPES)
                for i in range(_NUM_BINS)
            ]
            log_ratios = [
                f"{math.log((bin_count / prior + _SMOOTHING) / (bin_total + _SMOOTHING))}d"
                for bin_count, bin_total in zip(
                    counts[label][feature], bin_totals, strict=True
                )
            ]
            terms.append(f"array({', '.join(log_ratios)})[bands[{feature}]]")
        scores.append(F.expr(" + ".join(terms)))
    return F.array(*scores)
