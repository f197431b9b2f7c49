"""DuckDB SQL reference queries for the cost analytics."""

from coverloom.plans.common_sql import (
    COPAY,
    DEDUCTIBLE,
    LINK_COUNT,
    LINKS_CTE,
    ETAG,
    TOTAL_COST,
)

_SERVICE_USAGE_CTE = f"""{LINKS_CTE},
uses AS (
    SELECT coalesce(nullif(service_name, ''), 'Unknown') AS service_name, plan_type,
           coalesce(link_copay, 0) AS copay, coalesce(link_deductible, 0) AS deductible
    FROM links)"""
_SERVICE_MEASURES = """sum(copay) AS total_copay, sum(deductible) AS total_deductible,
    sum(copay + deductible) AS total_cost, avg(copay) AS avg_copay,
    avg(deductible) AS avg_deductible"""
_PLAN_TOTALS_QUERY = f"""
    SELECT doc_id, object_id AS plan_id, plan_type, {TOTAL_COST} AS total_cost FROM plan_docs
    WHERE plan_type IS NOT NULL AND total_cost IS NOT NULL"""


def _z_score_sql(query: str, group_col: str, cost_col: str) -> str:
    return f"""
    SELECT *, avg({cost_col}) OVER peers AS mean_cost,
           CASE WHEN min({cost_col}) OVER peers < max({cost_col}) OVER peers
               THEN ({cost_col} - mean_cost) / stddev_samp({cost_col}) OVER peers ELSE 0 END AS z_score
    FROM ({query}) WINDOW peers AS (PARTITION BY {group_col})"""


def _round_two_decimals(expr: str) -> str:
    return f"coalesce(TRY_CAST(({expr})::VARCHAR AS DECIMAL(18,2))::DOUBLE, {expr})"


def _sigma_pass_cte(pass_number: int) -> str:
    inliers_query = f"""
    SELECT * EXCLUDE (mean_cost, z_score) FROM pass_{pass_number - 1}
    WHERE abs(z_score) <= 2.000000001"""
    scored_query = _z_score_sql(
        inliers_query if pass_number > 1 else _PLAN_TOTALS_QUERY,
        "plan_type",
        "total_cost",
    )
    return f"pass_{pass_number} AS ({scored_query})"


COST_TRENDS = f"""
SELECT plan_type, count(*) AS plan_count, avg(plan_cost_shares.deductible) AS avg_deductible,
       avg(plan_cost_shares.copay) AS avg_copay, avg({TOTAL_COST}) AS avg_total_cost,
       min({TOTAL_COST}) AS min_total_cost, max({TOTAL_COST}) AS max_total_cost,
       stddev_samp({TOTAL_COST}) AS stddev_total_cost
FROM plan_docs GROUP BY plan_type"""

SERVICE_PATTERNS = f"""
WITH {LINKS_CTE}
SELECT service_name, count(*) AS frequency, avg(link_copay) AS avg_copay,
       avg(link_deductible) AS avg_deductible
FROM links GROUP BY service_name"""

MONTHLY_METRICS = f"""
SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month, plan_type,
       count(*) AS plans_created, avg({TOTAL_COST}) AS avg_total_cost, sum({TOTAL_COST}) AS total_revenue
FROM plan_docs GROUP BY ALL"""

MONTHLY_TRENDS = f"""
SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month,
       monthname(creation_date) AS month_name, count(*) AS plans_count,
       sum({DEDUCTIBLE}) AS total_deductible, sum({COPAY}) AS total_copay,
       avg({DEDUCTIBLE}) AS avg_deductible, avg({COPAY}) AS avg_copay
FROM plan_docs WHERE year(creation_date) = 2024 AND plan_type = 'inNetwork' GROUP BY ALL"""

SERVICE_ANALYSIS = f"""
WITH {_SERVICE_USAGE_CTE}
SELECT service_name, coalesce(nullif(plan_type, ''), 'Unknown') AS plan_type_name,
       count(*) AS service_count, {_SERVICE_MEASURES}
FROM uses GROUP BY ALL"""

COLLECTION_METRICS = f"""
SELECT count(*) AS total_plans, count(DISTINCT [plan_type]) AS plan_types_count,
       count(DISTINCT [org]) AS organizations_count,
       coalesce(avg({DEDUCTIBLE}), 0) AS avg_deductible, coalesce(avg({COPAY}), 0) AS avg_copay,
       coalesce(sum({DEDUCTIBLE} + {COPAY}), 0) AS total_cost,
       coalesce(sum({LINK_COUNT}), 0)::BIGINT AS total_services
FROM plan_docs"""

COST_DISTRIBUTION = f"""
SELECT count(*) AS total_plans, {_round_two_decimals("avg(total)")} AS average_cost,
       {_round_two_decimals("stddev_pop(total)")} AS std_deviation,
       min(total) AS min_cost, max(total) AS max_cost,
       {_round_two_decimals("avg(total) + 2 * stddev_pop(total)")} AS threshold_high,
       {_round_two_decimals("avg(total) - 2 * stddev_pop(total)")} AS threshold_low
FROM (SELECT {DEDUCTIBLE} + {COPAY} AS total FROM plan_docs)"""

TOP_SERVICES = f"""
WITH {_SERVICE_USAGE_CTE}
SELECT service_name, (row_number() OVER (ORDER BY total_cost DESC, service_name))::INT AS place,
       * EXCLUDE (service_name)
FROM (SELECT service_name, count(*) AS usage_count, {_SERVICE_MEASURES} FROM uses GROUP BY ALL)
QUALIFY place <= 10"""

SERVICE_USAGE = f"""
WITH {_SERVICE_USAGE_CTE}
SELECT service_name, count(*) AS usage_count, sum(deductible + copay) AS total_cost,
       avg(deductible + copay) AS avg_cost_per_use, count(DISTINCT [plan_type]) AS plan_types_count
FROM uses GROUP BY ALL"""

MOST_USED_SERVICES = f"""
SELECT service_name, (row_number() OVER (ORDER BY usage_count DESC, service_name))::INT AS place,
       * EXCLUDE (service_name), count(*) OVER () AS unique_services
FROM ({SERVICE_USAGE}) QUALIFY place <= 5"""

RECENT_PLANS = f"""
SELECT doc_id,
       (row_number() OVER (
           ORDER BY creation_date DESC NULLS LAST, object_id NULLS LAST, doc_id))::INT AS place,
       object_id AS plan_id, plan_type AS plan_type_name, org AS org_name,
       {DEDUCTIBLE} AS deductible, {COPAY} AS copay, creation_date, {LINK_COUNT} AS services_count
FROM plan_docs QUALIFY place <= 100"""

PLAN_COSTS = f"""
SELECT doc_id, object_id AS plan_id, plan_type, org AS organization, {DEDUCTIBLE} AS deductible,
       {COPAY} AS copay, {DEDUCTIBLE} + {COPAY} AS total_cost, {TOTAL_COST} AS strict_total_cost,
       creation_date AS created_at, {LINK_COUNT} AS services_count
FROM plan_docs"""

PLAN_SERVICES = f"""
WITH {LINKS_CTE}
SELECT doc_id, link_pos, object_id AS plan_id, plan_type, service_name,
       link.linked_service.object_type AS service_type, link_copay AS service_copay,
       link_deductible AS service_deductible
FROM links"""

COST_ANOMALIES = f"""
FROM ({_z_score_sql(_PLAN_TOTALS_QUERY, "plan_type", "total_cost")}) WHERE abs(z_score) > 2"""

GLOBAL_ANOMALIES = f"""
SELECT * EXCLUDE (strict_total_cost) FROM ({PLAN_COSTS})
QUALIFY abs(total_cost - avg(total_cost) OVER ()) > 2 * stddev_pop(total_cost) OVER ()
    AND min(total_cost) OVER () < max(total_cost) OVER ()"""

REPEATED_SIGMA_ANOMALIES = f"""
WITH {", ".join(_sigma_pass_cte(pass_number) for pass_number in range(1, 6))}
SELECT doc_id, plan_id, plan_type, total_cost, found_in_round, z_score
FROM ({" UNION ALL ".join(f"SELECT *, {n} AS found_in_round FROM pass_{n}" for n in range(1, 6))})
WHERE abs(z_score) > 2.000000001"""

_SERVICE_PRICES_QUERY = """
    SELECT doc_id, link_pos, service_id, link_deductible + link_copay AS service_cost FROM links
    WHERE service_id <> '' AND service_cost IS NOT NULL"""

SERVICE_PRICE_OUTLIERS = f"""
WITH {LINKS_CTE}
FROM ({_z_score_sql(_SERVICE_PRICES_QUERY, "service_id", "service_cost")}) WHERE abs(z_score) > 2.000000001"""

COST_ANALYTICS_JOB = f"""
SELECT 'analytics_cost_trends' AS result_name, count(*) AS row_count,
       coalesce(sum(plan_count), 0)::BIGINT AS covered
FROM ({COST_TRENDS})
UNION ALL SELECT 'analytics_service_patterns', count(*), coalesce(sum(frequency), 0)::BIGINT
FROM ({SERVICE_PATTERNS})
UNION ALL SELECT 'analytics_anomalies', count(*), count(*) FROM ({COST_ANOMALIES})
UNION ALL SELECT 'analytics_monthly_metrics', count(*), coalesce(sum(plans_created), 0)::BIGINT
FROM ({MONTHLY_METRICS})"""

EXPORT_COLLECTION_JSON = f"""
SELECT doc_id, object_id AS plan_id, creation_date,
       len(linked_plan_services)::INT AS services_count, {ETAG} AS tag
FROM plan_docs"""

RESULTS_TO_DATABASE = MONTHLY_METRICS
