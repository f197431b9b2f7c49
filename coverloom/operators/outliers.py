"""Z-score outlier detection for plan and service costs.

Groups are few and large, so their statistics are aggregated and joined back. A window partitioned
by group would send all rows of a group to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import total_cost_or_null
from coverloom.functions.text import is_non_empty
from coverloom.operators.joins import lookup_join
from coverloom.operators.projections import links, flatten_plan_costs
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import materialize

Z_SCORE_THRESHOLD = 2.0
# In small groups a z-score can be exactly 2. The epsilon stops floating-point error from flagging it.
Z_SCORE_THRESHOLD_WITH_EPSILON = 2.000000001


def get_typed_plan_totals(
    documents: DataFrame, row_id_col: str = "doc_id"
) -> DataFrame:
    """Return the total cost of each plan with a non-null type, deductible and copay."""
    totals = documents.select(
        row_id_col,
        F.col("object_id").alias("plan_id"),
        "plan_type",
        total_cost_or_null().alias("total_cost"),
    )
    return totals.filter("plan_type IS NOT NULL AND total_cost IS NOT NULL")


def compute_cost_statistics(df: DataFrame, group_col: str, cost_col: str) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum cost per group.

    Groups whose costs are all equal are excluded.
    """
    stats_df = df.groupBy(group_col).agg(
        F.avg(cost_col).alias("mean_cost"),
        F.stddev_samp(cost_col).alias("deviation"),
        F.min(cost_col).alias("lowest"),
        F.max(cost_col).alias("highest"),
    )
    return stats_df.filter("lowest < highest")


def filter_by_z_score(df: DataFrame, cost_col: str, threshold: float) -> DataFrame:
    """Add ``z_score`` and keep the rows where its absolute value exceeds ``threshold``.

    ``df`` must already be joined to the output of :func:`compute_cost_statistics`.
    """
    z_score = F.expr(f"try_divide({cost_col} - mean_cost, deviation)")
    outliers_df = df.withColumn("z_score", z_score).filter(F.abs("z_score") > threshold)
    return outliers_df.drop("deviation", "lowest", "highest")


def cost_anomalies(
    documents: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Find plans whose total is over ``threshold`` sample standard deviations from their type's mean."""
    return _find_outliers(
        get_typed_plan_totals(documents), "plan_type", "total_cost", threshold
    )


def find_service_price_outliers(
    documents: DataFrame, threshold: float = Z_SCORE_THRESHOLD_WITH_EPSILON
) -> DataFrame:
    """Find service links whose price is an outlier among all links to the same service."""
    service_links = links(
        documents, ["doc_id"], ["service_id", "service_deductible", "service_copay"]
    )
    service_costs = service_links.selectExpr(
        "doc_id",
        "link_pos",
        "service_id",
        "service_deductible + service_copay AS service_cost",
    ).filter(is_non_empty("service_id") & F.isnotnull("service_cost"))
    return _find_outliers(service_costs, "service_id", "service_cost", threshold)


def global_anomalies(
    documents: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Find outliers across all plans, using the population standard deviation of zero-filled totals."""
    costs = flatten_plan_costs(documents).drop("strict_total_cost")
    total_cost = F.col("total_cost")
    stats_struct = F.struct(
        F.avg(total_cost).alias("mean"), F.stddev_pop(total_cost).alias("deviation")
    )
    global_stats = costs.agg(
        F.when(F.min(total_cost) < F.max(total_cost), stats_struct)
    ).scalar()
    return costs.filter(
        F.abs(total_cost - global_stats["mean"]) > threshold * global_stats["deviation"]
    )


def repeated_sigma_anomalies(
    documents: DataFrame,
    threshold: float = Z_SCORE_THRESHOLD_WITH_EPSILON,
    max_passes: int = 5,
) -> DataFrame:
    """Find outliers by iterative sigma clipping, since large outliers can mask smaller ones.

    The plans remaining after a pass are defined by a range of totals per type. Each pass therefore
    materializes only one row of statistics per type, and plans are scored against all passes at
    the end.
    """
    totals = materialize(get_typed_plan_totals(documents))
    inliers_df, pass_stats = totals, []
    for pass_number in range(1, max_passes + 1):
        stats_df = materialize(
            compute_cost_statistics(inliers_df, "plan_type", "total_cost")
        )
        pass_stats.append(stats_df.withColumn("found_in_round", F.lit(pass_number)))
        joined_df = lookup_join(totals, stats_df, "plan_type", ["doc_id"], "inner")
        inliers_df = joined_df.filter(
            "total_cost BETWEEN lowest AND highest"
            f" AND abs(try_divide(total_cost - mean_cost, deviation)) <= {threshold}d"
        )

    stats_by_type = union_all(pass_stats).groupBy("plan_type")
    stats_history = stats_by_type.agg(
        F.expr("collect_list(struct(* EXCEPT (plan_type)))").alias("passes")
    )
    joined_df = (
        lookup_join(totals, stats_history, "plan_type", ["doc_id"], "inner")
        .select(*totals.columns, F.inline("passes"))
        .filter("total_cost BETWEEN lowest AND highest")
    )
    outliers_df = filter_by_z_score(joined_df, "total_cost", threshold)
    return outliers_df.select(*totals.columns, "found_in_round", "z_score")


def _find_outliers(
    df: DataFrame, group_col: str, cost_col: str, threshold: float
) -> DataFrame:
    joined_df = lookup_join(
        df,
        compute_cost_statistics(df, group_col, cost_col),
        group_col,
        ["doc_id"],
        "inner",
    )
    return filter_by_z_score(joined_df, cost_col, threshold).select(
        *df.columns, "mean_cost", "z_score"
    )
