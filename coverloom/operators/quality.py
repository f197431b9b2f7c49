"""Evaluate data quality rules on plan documents and aggregate the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.functions.amounts import zero_if_null, rounded_ratio
from coverloom.functions.text import is_non_empty
from coverloom.operators.quality_rules import (
    MISSING_FIELDS_SQL,
    REQUIRED_FIELDS_PRESENT,
    RULES,
    QualityRule,
)

# Maps each count column to the status it counts.
_STATUS_BY_COUNT_COLUMN = {
    "passed": "passed",
    "warnings": "warning",
    "failed": "failed",
    "errors": "error",
}


def evaluate_rules(
    documents: DataFrame, batch_date: Column, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Evaluate every rule on every document in a single pass, without a shuffle.

    Adds ``batch_date``, ``status``, the rule names in ``failed_rules`` and ``warning_rules``, and
    ``results``, an array with one entry per rule. The last rule that fails or errors determines the
    status. If there is none, the status is ``warning`` if any rule warns and ``passed`` otherwise.
    """
    evaluated_df = documents.withColumn("batch_date", batch_date).selectExpr(
        "*", *[f"{rule.result} AS {rule.name}" for rule in rules]
    )
    rule_names = [rule.name for rule in rules]
    failure_exprs = [
        f"if({name} IN ('failed', 'error'), {name}, NULL)"
        for name in reversed(rule_names)
    ]
    fallback_status_sql = (
        f"if('warning' IN ({', '.join(rule_names)}), 'warning', 'passed')"
    )

    def build_rule_names_sql(result: str) -> str:
        return f"concat_ws(',', {', '.join(f'if({n} = {result!r}, {n!r}, NULL)' for n in rule_names)})"

    return evaluated_df.selectExpr(
        f"* EXCEPT ({', '.join(rule_names)})",
        f"coalesce({', '.join(failure_exprs)}, {fallback_status_sql}) AS status",
        f"{build_rule_names_sql('failed')} AS failed_rules",
        f"{build_rule_names_sql('warning')} AS warning_rules",
        f"array({', '.join(map(_rule_result_sql, rules))}) AS results",
    )


def explode_rule_violations(evaluated_df: DataFrame) -> DataFrame:
    """Return one row for each rule that a document does not pass."""
    results_df = evaluated_df.select(
        "doc_id", F.inline(F.expr("if(status = 'passed', NULL, results)"))
    )
    return results_df.filter("result <> 'passed'")


def category_counts(rules: Sequence[QualityRule] = RULES) -> Column:
    """Count a document's passed, failed and warning results per category. Errors count as failures."""

    def build_count_sql(category: str, *results: str) -> str:
        results_sql = ", ".join(map(repr, results))
        rule_indices = [
            index for index, rule in enumerate(rules) if rule.category == category
        ]
        return " + ".join(
            f"int(results[{index}].result IN ({results_sql}))" for index in rule_indices
        )

    category_structs = [
        f"""struct('{category}' AS category, {build_count_sql(category, "passed")} AS passed,
            {build_count_sql(category, "failed", "error")} AS failed,
            {build_count_sql(category, "warning")} AS warnings)"""
        for category in dict.fromkeys(rule.category for rule in rules)
    ]
    return F.expr(f"array({', '.join(category_structs)})")


def summarize_validation(evaluated_df: DataFrame) -> DataFrame:
    """Count documents by status per organization, plus a batch total row flagged by ``is_total``."""
    org_counts = evaluated_df.groupBy("org").agg(
        F.count("*").alias("total_plans"), *_status_counts()
    )
    count_cols = org_counts.columns[1:]
    batch_totals = org_counts.agg(
        F.lit(True).alias("is_total"),
        F.lit(None).cast("string").alias("org"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols],
    )
    return batch_totals.unionByName(org_counts.withColumn("is_total", F.lit(False)))


def compute_cumulative_statistics(history: DataFrame) -> DataFrame:
    """Compute cumulative validation counts and the pass rate, as a percentage, for each batch date."""
    daily_counts = history.groupBy("batch_date").agg(
        F.count("*").alias("total_validations"), *_status_counts()
    )
    # There is only one row per calendar day, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_df = daily_counts.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in daily_counts.columns[1:]}
    )
    return cumulative_df.withColumn(
        "pass_rate", rounded_ratio("(100 * passed)", "total_validations")
    )


def collection_checks(documents: DataFrame) -> DataFrame:
    """Run collection-level completeness and validity checks."""
    checks = {
        "COMPLETENESS": is_non_empty("object_id")
        & is_non_empty("plan_type")
        & is_non_empty("org"),
        "VALIDITY": zero_if_null("plan_cost_shares.deductible") >= 0,
    }
    counts = documents.agg(
        F.count("*").alias("total_records"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    return counts.unpivot(
        "total_records", list(checks), "check_type", "passed_records"
    ).selectExpr(
        "check_type",
        "total_records",
        "passed_records",
        "total_records - passed_records AS failed_records",
        "if(total_records = passed_records, 'PASSED', 'FAILED') AS status",
    )


def _rule_result_sql(rule: QualityRule) -> str:
    missing_fields_sql = (
        f"nullif({MISSING_FIELDS_SQL}, '')"
        if rule == REQUIRED_FIELDS_PRESENT
        else "string(NULL)"
    )
    return f"""struct(
        '{rule.name}' AS rule_name,
        '{rule.category}' AS category,
        '{rule.severity}' AS severity,
        {rule.name} AS result,
        {missing_fields_sql} AS missing_fields,
        CASE {rule.name}
            WHEN 'passed' THEN 'The rule is met'
            WHEN 'error' THEN 'The document is too damaged to check the rule'
            ELSE {rule.message} END AS message)"""


def _status_counts() -> list[Column]:
    return [
        F.expr(f"count_if(status = '{status}') AS {name}")
        for name, status in _STATUS_BY_COUNT_COLUMN.items()
    ]
