"""Frequent pair mining for services covered by the same plan."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join
from coverloom.operators.projections import service_ids
from coverloom.sources.scratch import materialize


def find_frequent_service_pairs(
    documents: DataFrame, min_support: float = 0.001, min_plans: int = 2
) -> DataFrame:
    """Return service pairs that meet the minimum support among plans with services, with their lift.

    A pair cannot be more frequent than its members (Agrawal and Srikant, 1994), so infrequent
    services are pruned first. Pruning is lossless and leaves at most the mean basket size divided
    by ``min_support`` services. Each remaining service is then shuffled with the suffix of its
    sorted basket. That shuffle is quadratic in basket size, but identical suffixes are combined
    first, and it distributes a large basket across the cluster. Pairs are counted in the partition
    where the suffixes are exploded.
    """
    plan_services = documents.select(
        "doc_id", F.posexplode(service_ids()).alias("place", "service_id")
    )
    service_counts = materialize(
        plan_services.groupBy("service_id").agg(
            F.count("*").alias("plans"), F.expr("count_if(place = 0)").alias("as_first")
        )
    )
    num_baskets = service_counts.agg(F.zeroifnull(F.sum("as_first"))).first()[0]
    min_count = max(min_plans, math.ceil(Fraction(str(min_support)) * num_baskets))
    frequent_services = service_counts.filter(F.col("plans") >= min_count).drop(
        "as_first"
    )

    baskets = (
        lookup_join(
            plan_services, frequent_services, "service_id", ["doc_id"], "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("service_id")).alias("basket"))
    )
    suffix_counts = (
        baskets.select("basket", F.posexplode("basket").alias("place", "service_a"))
        .filter("place + 1 < size(basket)")
        .groupBy(
            "service_a",
            F.expr("slice(basket, place + 2, size(basket))").alias("partners"),
        )
        .count()
    )
    pairs = (
        suffix_counts.select(
            "service_a", F.explode("partners").alias("service_b"), "count"
        )
        .groupBy("service_a", "service_b")
        .agg(F.sum("count").alias("plans_together"))
        .filter(F.col("plans_together") >= min_count)
    )
    pair_cols = ["service_a", "service_b"]
    pairs = lookup_join(
        pairs, frequent_services.toDF("service_a", "plans_a"), "service_a", pair_cols
    )
    pairs = lookup_join(
        pairs, frequent_services.toDF("service_b", "plans_b"), "service_b", pair_cols
    )
    lift = F.expr(
        f"double(plans_together) * {num_baskets} / (double(plans_a) * plans_b)"
    )
    return pairs.select(
        *pair_cols, "plans_together", "plans_a", "plans_b", lift.alias("lift")
    )
