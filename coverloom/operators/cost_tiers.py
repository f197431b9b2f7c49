"""K-means clustering of plans into cost tiers by deductible and copay."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.operators.quality_rules import MAX_REASONABLE_TOTAL
from coverloom.sources.scratch import materialize

Point = tuple[float, float]

_FEATURE_COLUMNS = ("deductible", "copay")
_MAX_INIT_ATTEMPTS = 10
# Maximum distance between a centroid and its cluster's mean, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def assign_cost_tiers(
    documents: DataFrame, num_tiers: int = 4, seed: int = 1
) -> DataFrame:
    """Assign a k-means tier to each plan with in-range amounts, numbered by ascending deductible.

    Each feature is scaled by its standard deviation so that the deductible does not dominate. Many
    plans share the same amounts, so centroids are fitted on distinct points weighted by count.
    """
    amounts = documents.select(
        "doc_id", *[f"plan_cost_shares.{name}" for name in _FEATURE_COLUMNS]
    ).filter(
        f"deductible >= 0 AND copay >= 0 AND deductible + copay <= {MAX_REASONABLE_TOTAL}"
    )
    points = materialize(amounts.groupBy(*_FEATURE_COLUMNS).count())
    scales = tuple(
        amounts.agg(*[_scale_factor(name) for name in _FEATURE_COLUMNS]).first()
    )
    centroids = [
        tuple(row) for row in points.select(*_FEATURE_COLUMNS).take(num_tiers + 1)
    ]
    if len(centroids) > num_tiers:
        centroids = _fit_centroids(points, scales, num_tiers, seed)
    tier = _nearest_centroid(centroids or [(0.0, 0.0)], scales)
    return amounts.select("doc_id", tier.alias("nearest")).select(
        "doc_id", "nearest.tier", "nearest.centre_deductible", "nearest.centre_copay"
    )


def _scale_factor(col_name: str) -> Column:
    return F.expr(f"if(min({col_name}) < max({col_name}), stddev_pop({col_name}), 1d)")


def _fit_centroids(
    points: DataFrame, scales: Point, num_tiers: int, seed: int
) -> list[Point]:
    """Return centroids in original units, retrying with a new seed if k-means does not converge."""
    scaled_features = F.array(
        *[
            F.col(name) / scale
            for name, scale in zip(_FEATURE_COLUMNS, scales, strict=True)
        ]
    )
    training_df = points.withColumn("features", array_to_vector(scaled_features))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_tiers,
            weightCol="count",
            seed=seed + attempt,
            tol=_CONVERGENCE_TOLERANCE / 4,
            maxIter=200,
        )
        scaled_centroids = kmeans.fit(training_df).clusterCenters()
        centroids = [
            tuple(map(float, centroid * scales)) for centroid in scaled_centroids
        ]
        if _count_converged_tiers(points, centroids, scales) == num_tiers:
            return centroids
    raise RuntimeError(
        f"None of {_MAX_INIT_ATTEMPTS} starts settled into {num_tiers} tiers."
    )


def _count_converged_tiers(
    points: DataFrame, centroids: Sequence[Point], scales: Point
) -> int:
    """Count the non-empty tiers whose centroid is within tolerance of the cluster mean."""
    assignments = points.withColumn("nearest", _nearest_centroid(centroids, scales))
    offsets = [
        F.expr(f"sum(({name} - nearest.centre_{name}) * count) / sum(count)") / scale
        for name, scale in zip(_FEATURE_COLUMNS, scales, strict=True)
    ]
    centroid_shifts = assignments.groupBy("nearest.tier").agg(
        F.hypot(*offsets).alias("drift")
    )
    return centroid_shifts.filter(F.col("drift") <= _CONVERGENCE_TOLERANCE).count()


def _nearest_centroid(centroids: Sequence[Point], scales: Point) -> Column:
    candidates = [
        f"""struct(
            pow((deductible - {deductible}d) / {scales[0]}d, 2)
                + pow((copay - {copay}d) / {scales[1]}d, 2) AS squared_distance,
            {tier} AS tier, {deductible}d AS centre_deductible, {copay}d AS centre_copay)"""
        for tier, (deductible, copay) in enumerate(sorted(centroids), 1)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")
