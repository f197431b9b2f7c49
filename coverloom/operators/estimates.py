"""Approximate dashboard metrics using mergeable sketches.

The input is scanned once and only the sketches are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import total_cost_or_null
from coverloom.functions.text import is_non_empty
from coverloom.operators.projections import LINK_FIELDS, links

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate distinct plan, organization and service counts, per plan type and overall."""
    services = F.posexplode_outer(LINK_FIELDS["service_id"]).alias(
        "link_pos", "service_id"
    )
    is_first_document_row = F.expr("coalesce(link_pos, 0) = 0")
    sketch_inputs = {
        "approx_plans": F.when(is_first_document_row, F.col("object_id")),
        "approx_organizations": F.when(is_first_document_row, F.col("org")),
        "approx_services": F.col("service_id"),
    }
    sketches = (
        documents.select("plan_type", "object_id", "org", services)
        .groupBy("plan_type")
        .agg(
            F.count_if(is_first_document_row).alias("document_count"),
            *[_hll_sketch(value).alias(name) for name, value in sketch_inputs.items()],
        )
    )
    overall = sketches.agg(
        F.lit(None).cast("string").alias("plan_type"),
        F.zeroifnull(F.sum("document_count")).alias("document_count"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
    )
    all_sketches = sketches.withColumn("is_total", F.lit(False)).unionByName(
        overall.withColumn("is_total", F.lit(True))
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs]
    return all_sketches.select("is_total", "plan_type", "document_count", *estimates)


def estimate_cost_percentiles(
    documents: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate the p50, p90 and p99 total cost per plan type."""
    totals = documents.select("plan_type", total_cost_or_null().alias("total")).filter(
        "total IS NOT NULL"
    )
    quantiles = F.percentile_approx(
        "total", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return totals.groupBy("plan_type").agg(
        F.count("*").alias("plan_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def estimate_frequent_services(
    documents: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find services that account for at least ``min_share`` of all links, using a top-k sketch.

    The result may include less frequent services, but none below ``min_share - tolerance``.
    """
    cutoff = min_share - tolerance / 2
    # The sketch error is at most 3.5 / max_tracked of all links, which is under half the tolerance.
    max_tracked = math.ceil(10 / tolerance)
    service_links = links(documents, [], ["service_id"]).filter(
        is_non_empty("service_id")
    )
    top_k = service_links.agg(
        F.expr(
            f"approx_top_k(service_id, {math.ceil(2 / cutoff)}, {max_tracked})"
        ).alias("leaders"),
        F.count("*").alias("total_uses"),
    )
    candidates = top_k.select(
        F.inline("leaders").alias("service_id", "approx_uses"), "total_uses"
    )
    return candidates.filter(F.col("approx_uses") >= cutoff * F.col("total_uses"))


def _hll_sketch(value: Column) -> Column:
    # HLL sketches ignore empty strings, so hash the values first.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )
