"""DuckDB SQL equivalents of the data quality queries."""

from coverloom.plans.common_sql import (
    COPAY,
    DEDUCTIBLE,
    json_date,
    json_items,
    json_number,
    json_object,
    json_text,
)

_FAILURE_RULES = (
    "required_fields_present",
    "cost_shares_present",
    "valid_plan_type",
    "valid_date_format",
    "positive_costs",
    "unique_object_ids",
    "recent_creation_date",
)
_WARNING_RULES = (
    "object_id_format",
    "reasonable_cost_ranges",
    "service_costs_consistency",
)
_STATUS_BY_COUNT_COLUMN = {
    "passed": "passed",
    "warnings": "warning",
    "failed": "failed",
    "errors": "error",
}


def _violated_rules_sql(rules: tuple[str, ...]) -> str:
    return (
        f"concat_ws(',', {', '.join(f'if({rule}, NULL, {rule!r})' for rule in rules)})"
    )


def _cost_shares_sql(document: str, path: str) -> str:
    return f"""struct_pack(object_id := {json_text(document, f"{path}.objectId")},
        deductible := {json_number(document, f"{path}.deductible")},
        copay := {json_number(document, f"{path}.copay")})"""


def _rule_evaluation_cte(documents_query: str) -> str:
    """Build CTEs with one column per rule, true if the rule passes or cannot be evaluated."""
    return f"""judged AS (
    SELECT doc_id, object_id, org, batch_date,
           concat_ws(', ', if(object_id <> '', NULL, 'objectId'),
               if(object_type <> '', NULL, 'objectType'), if(plan_type <> '', NULL, 'planType'),
               if(creation_date IS NULL, 'creationDate', NULL), if(org <> '', NULL, '_org'))
               AS missing,
           list_count(links) < len(links) AS has_null_link,
           missing = '' AS required_fields_present,
           plan_cost_shares.deductible + plan_cost_shares.copay IS NOT NULL AS cost_shares_present,
           plan_type IN ('inNetwork', 'outOfNetwork', 'hmo', 'ppo', 'epo') AS valid_plan_type,
           creation_date IS NOT NULL AS valid_date_format,
           length(object_id) > 5 AS object_id_format,
           least({DEDUCTIBLE}, {COPAY}) >= 0 AS positive_costs,
           {DEDUCTIBLE} + {COPAY} BETWEEN 0 AND 50000 AS reasonable_cost_ranges,
           has_null_link OR len([1 for l in links if l.planservice_cost_shares.deductible < 0
               OR l.planservice_cost_shares.copay < 0]) = 0 AS service_costs_consistency,
           [id for id in [object_id, plan_cost_shares.object_id] || [l.object_id for l in links]
               || [l.linked_service.object_id for l in links] if id <> ''] AS ids,
           has_null_link OR len(ids) = list_unique(ids) AS unique_object_ids,
           creation_date <= batch_date AS recent_creation_date
    FROM (SELECT *, coalesce(linked_plan_services, []) AS links FROM ({documents_query}))),
graded AS (
    SELECT *, {_violated_rules_sql(_FAILURE_RULES)} AS failed_rules, {_violated_rules_sql(_WARNING_RULES)} AS warning_rules,
           CASE WHEN has_null_link AND recent_creation_date THEN 'error'
               WHEN failed_rules <> '' THEN 'failed'
               WHEN warning_rules <> '' THEN 'warning' ELSE 'passed' END AS status
    FROM judged)"""


_COLLECTION_RESULTS_CTE = _rule_evaluation_cte(
    "SELECT *, DATE '2026-01-01' AS batch_date FROM plan_docs"
)
_CHANGE_RESULTS_CTE = _rule_evaluation_cte("""
    SELECT doc_id, changed_at::DATE AS batch_date, unnest(full_document) FROM plan_changes
    WHERE full_document IS NOT NULL""")
_PAYLOAD_RESULTS_CTE = _rule_evaluation_cte(f"""
    SELECT staging_id AS doc_id, DATE '2026-01-01' AS batch_date, {json_text("j", "$._org")} AS org,
           {json_text("j", "$.objectId")} AS object_id, {json_date("j")} AS creation_date,
           {json_text("j", "$.objectType")} AS object_type,
           {json_text("j", "$.planType")} AS plan_type,
           {_cost_shares_sql("j", "$.planCostShares")} AS plan_cost_shares,
           [CASE json_type(l) WHEN 'OBJECT' THEN struct_pack(
                object_id := {json_text("l", "$.objectId")},
                linked_service :=
                    struct_pack(object_id := {json_text("l", "$.linkedService.objectId")}),
                planservice_cost_shares := {_cost_shares_sql("l", "$.planserviceCostShares")}) END
            for l in {json_items("j", "$.linkedPlanServices")}] AS linked_plan_services
    FROM (SELECT staging_id, {json_object("plan_data")} AS j FROM staged_plans)""")
_STATUS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (status = '{status}') AS {column}"
    for column, status in _STATUS_BY_COUNT_COLUMN.items()
)

PLAN_QUALITY_JOB = f"""
WITH {_COLLECTION_RESULTS_CTE}
SELECT doc_id, object_id AS plan_id, status, failed_rules, warning_rules FROM graded"""

STAGED_QUALITY_JOB = f"""
WITH {_PAYLOAD_RESULTS_CTE}
SELECT doc_id AS staging_id, object_id AS plan_id, status, failed_rules, warning_rules
FROM graded"""

RULE_BREACHES_WITHOUT_MESSAGES = f"""
WITH {_COLLECTION_RESULTS_CTE}
SELECT doc_id, rule_name, category, severity,
       CASE WHEN errs THEN 'error' WHEN severity = 'medium' THEN 'warning' ELSE 'failed' END
           AS result,
       if(rule_name = 'required_fields_present', missing, NULL) AS missing_fields
FROM graded, LATERAL (VALUES
    ('required_fields_present', 'completeness', 'critical', required_fields_present, false),
    ('cost_shares_present', 'completeness', 'high', cost_shares_present, false),
    ('valid_plan_type', 'validity', 'high', valid_plan_type, false),
    ('valid_date_format', 'validity', 'critical', valid_date_format, false),
    ('object_id_format', 'validity', 'medium', object_id_format, false),
    ('positive_costs', 'consistency', 'high', positive_costs, false),
    ('reasonable_cost_ranges', 'consistency', 'medium', reasonable_cost_ranges, false),
    ('service_costs_consistency', 'consistency', 'medium', service_costs_consistency,
     has_null_link),
    ('unique_object_ids', 'uniqueness', 'high', unique_object_ids, has_null_link),
    ('recent_creation_date', 'timeliness', 'high', recent_creation_date, false)
) AS rules (rule_name, category, severity, is_met, errs)
WHERE errs OR is_met IS NOT TRUE"""

VALIDATION_SUMMARY = f"""
WITH {_COLLECTION_RESULTS_CTE}
SELECT grouping(org) = 1 AS is_total, org, count(*) AS total_plans, {_STATUS_COUNTS_SQL}
FROM graded GROUP BY ROLLUP (org)"""

VALIDATION_STATISTICS = f"""
WITH {_CHANGE_RESULTS_CTE}
SELECT *, ((20000 * passed + total_validations) // (2 * total_validations) * 0.01)::DECIMAL(10,2)
    AS pass_rate
FROM (SELECT days.batch_date, count(*) AS total_validations, {_STATUS_COUNTS_SQL}
      FROM (SELECT DISTINCT batch_date FROM graded) days
      JOIN graded ON graded.batch_date <= days.batch_date GROUP BY days.batch_date)"""

COLLECTION_CHECKS = f"""
SELECT *, total_records - passed_records AS failed_records,
       if(failed_records = 0, 'PASSED', 'FAILED') AS status
FROM (SELECT 'COMPLETENESS' AS check_type, count(*) AS total_records,
             count(*) FILTER (object_id <> '' AND plan_type <> '' AND org <> '') AS passed_records
      FROM plan_docs
      UNION ALL SELECT 'VALIDITY', count(*), count(*) FILTER ({DEDUCTIBLE} >= 0) FROM plan_docs)"""
