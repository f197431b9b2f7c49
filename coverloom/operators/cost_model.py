"""Linear regression of plan cost on year and service count, per plan type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import services_count, total_cost_or_null
from coverloom.operators.joins import lookup_join
from coverloom.operators.quality_rules import MAX_REASONABLE_TOTAL

_MODEL_COLUMNS = ["plan_type", "training_rows", "intercept", "per_year", "per_service"]


def fit_cost_model(
    documents: DataFrame, base_year: int = 2017, min_rows: int = 30
) -> DataFrame:
    """Fit a least-squares model of total cost for each plan type with at least ``min_rows`` plans.

    All plan types are fitted at once from aggregated moments. The coefficients and ``rmse`` are
    null if either feature is constant or the two are collinear.
    """
    training_df = documents.select(
        "doc_id",
        "plan_type",
        (F.year("creation_date") - base_year).cast("bigint").alias("years"),
        services_count().cast("bigint").alias("services"),
        total_cost_or_null().alias("total"),
    ).filter(
        "plan_type IS NOT NULL AND years IS NOT NULL"
        f" AND total BETWEEN 0 AND {MAX_REASONABLE_TOTAL}"
    )
    coefficients = _solve_normal_equations(
        _compute_moments(training_df).filter(F.col("training_rows") >= min_rows)
    )
    # Compute residuals directly: using the moments causes catastrophic cancellation for a good fit.
    residual = F.expr("total - intercept - per_year * years - per_service * services")
    return (
        lookup_join(training_df, coefficients, "plan_type", ["doc_id"], "inner")
        .groupBy(*_MODEL_COLUMNS)
        .agg(F.sqrt(F.avg(F.pow(residual, 2))).alias("rmse"))
    )


def _compute_moments(training_df: DataFrame) -> DataFrame:
    """Compute each plan type's means, and its covariances scaled by the squared row count."""

    def exact_scaled_covariance(left: str, right: str) -> Column:
        """Use exact arithmetic on the integer features so that singular fits are detected reliably."""
        decimal_type = "decimal(38,0)"
        return F.expr(
            f"double(CAST(count(*) AS {decimal_type}) * sum({left} * {right})"
            f" - CAST(sum({left}) AS {decimal_type}) * sum({right}))"
        )

    def scaled_covariance_with_total(name: str) -> Column:
        return F.expr(f"covar_pop({name}, total) * pow(count(*), 2)")

    return training_df.groupBy("plan_type").agg(
        F.count("*").alias("training_rows"),
        *[F.avg(name).alias(f"mean_{name}") for name in ("years", "services", "total")],
        exact_scaled_covariance("years", "years").alias("yy"),
        exact_scaled_covariance("services", "services").alias("ss"),
        exact_scaled_covariance("years", "services").alias("ys"),
        scaled_covariance_with_total("years").alias("yt"),
        scaled_covariance_with_total("services").alias("st"),
    )


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve by Cramer's rule, treating a determinant within rounding error of 0 as singular."""
    determinant = "if(yy * ss - ys * ys > 1e-15 * yy * ss, yy * ss - ys * ys, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"(ss * yt - ys * st) / {determinant} AS per_year",
        f"(yy * st - ys * yt) / {determinant} AS per_service",
    )
    intercept = F.expr(
        "mean_total - per_year * mean_years - per_service * mean_services"
    )
    return slopes.withColumn("intercept", intercept).select(*_MODEL_COLUMNS)
