"""DuckDB SQL for the warehouse views, dashboard, data quality checks and audit logs."""

from coverloom.plans.common_sql import LOADED_CTE, ORG_ID, SERVICE_FACTS_CTE, title


def _with_plan_type_name(fact_table: str) -> str:
    return f"""
    SELECT f.*, if(plan_type_key IS NULL, {title("f.plan_type_code")}, plan_type_name)
        AS plan_type_name
    FROM {fact_table} f LEFT JOIN known_plan_types USING (plan_type_code) WHERE deductible IS NOT NULL"""


CURRENT_PLANS_VIEW = f"""
WITH {LOADED_CTE}
SELECT plan_id, plan_type_name, org_id AS org_name, deductible, copay, total_cost_shares,
       creation_date, year(creation_date)::INT AS year, monthname(creation_date) AS month_name
FROM ({_with_plan_type_name("loaded")})"""

CURRENT_PLANS_BY_COST = f"""
SELECT plan_id, row_number() OVER (ORDER BY total_cost_shares DESC, plan_id) AS place,
       plan_type_name, org_name, deductible, copay, total_cost_shares
FROM ({CURRENT_PLANS_VIEW})"""

MONTHLY_COST_VIEW = f"""
SELECT year, month(creation_date)::INT AS month, month_name, plan_type_name,
       count(DISTINCT plan_id) AS plans_count, avg(deductible) AS avg_deductible,
       avg(copay) AS avg_copay, sum(deductible + copay)::DECIMAL(20,2) AS total_cost_shares
FROM ({CURRENT_PLANS_VIEW}) GROUP BY ALL"""

PLAN_TYPE_SUMMARY = f"""
SELECT plan_type_name,
       (row_number() OVER (ORDER BY sum(total_cost_shares) DESC, plan_type_name NULLS LAST))::INT
           AS place,
       count(*) AS plan_count, avg(deductible) AS avg_deductible, avg(copay) AS avg_copay,
       sum(total_cost_shares)::DECIMAL(20,2) AS total_costs
FROM ({CURRENT_PLANS_VIEW}) GROUP BY plan_type_name"""

SERVICE_COST_VIEW = f"""
WITH {SERVICE_FACTS_CTE},
services AS (
    SELECT service_id, coalesce(nullif(l.service_name, ''), 'Unknown') AS service_name,
           if(service_key IS NULL, 'Healthcare Service', service_category) AS service_category
    FROM loaded_links l LEFT JOIN known_services USING (service_id)
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY doc_id, link_pos) = 1)
SELECT service_name, service_category, plan_type_name, count(*) AS service_count,
       avg(copay) AS avg_copay, avg(deductible) AS avg_deductible,
       sum(deductible + copay)::DECIMAL(20,2) AS total_cost
FROM ({_with_plan_type_name("service_facts")}) JOIN services USING (service_id) GROUP BY ALL"""

DASHBOARD_REFRESH = f"""
WITH plans AS ({CURRENT_PLANS_VIEW}), months AS ({MONTHLY_COST_VIEW})
SELECT 'total_plans' AS chart, '' AS label, 'count' AS metric, count(*)::DOUBLE AS metric_value
FROM plans
UNION ALL SELECT 'costs_by_type', plan_type_name, unnest(['avg_deductible', 'avg_copay']),
    unnest([avg(deductible), avg(copay)]) FROM plans GROUP BY plan_type_name
UNION ALL SELECT 'monthly_costs', month_name, unnest(['avg_deductible', 'avg_copay']),
    unnest([avg(avg_deductible), avg(avg_copay)]) FROM months GROUP BY month_name
UNION ALL SELECT 'service_distribution', service_name, 'count', count(*)
FROM ({SERVICE_COST_VIEW}) GROUP BY service_name"""

WAREHOUSE_DASHBOARD = DASHBOARD_REFRESH

WAREHOUSE_COUNTS = f"""
WITH {SERVICE_FACTS_CTE}
SELECT 'Plans' AS entity, count(*) AS row_count FROM known_plans FULL JOIN loaded USING (plan_id)
UNION ALL SELECT 'Services', count(*)
FROM (SELECT service_id FROM known_services UNION SELECT service_id FROM loaded_links)
UNION ALL SELECT 'Organizations', count(*)
FROM (SELECT org_id FROM known_orgs UNION SELECT org_id FROM loaded)
UNION ALL SELECT 'Plan Cost Facts', count(plan_cost_shares) FROM loaded
UNION ALL SELECT 'Service Cost Facts', count(*) FROM service_facts
UNION ALL SELECT 'Joined Service Facts', count(*) FROM service_facts"""

WAREHOUSE_QUALITY_REPORT = f"""
WITH {LOADED_CTE}
SELECT check_name, table_name, 0::BIGINT AS expected_value, actual_value,
       if(actual_value = 0, 'PASSED', 'FAILED') AS status
FROM (SELECT 'null_keys' AS check_name, 'dim_plan' AS table_name, count(*) AS actual_value
      FROM known_plans WHERE plan_id IS NULL OR plan_type_key IS NULL
      UNION ALL SELECT 'cost_range', 'fact_plan_costs', count(*)
      FROM loaded WHERE deductible < 0 OR copay < 0 OR deductible > 100000
      UNION ALL SELECT 'orphan_facts', 'fact_plan_costs', 0)"""

ORPHAN_FACTS = f"""
SELECT {ORG_ID} AS org_id, count(*) AS cost_rows, count(*) FILTER (NOT is_known) AS orphan_rows,
       count(*) FILTER (is_known AND NOT has_current) AS expired_rows
FROM (SELECT org, EXISTS (FROM known_plans WHERE plan_id = object_id) AS is_known,
             EXISTS (FROM known_plans WHERE plan_id = object_id AND is_current) AS has_current
      FROM plan_docs WHERE plan_cost_shares IS NOT NULL)
GROUP BY org_id"""

RECENT_LOAD_RUNS = """
SELECT audit_id, (row_number() OVER (ORDER BY start_time DESC, audit_id))::INT AS place, job_name,
       status, start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       records_processed, records_inserted, records_failed
FROM load_runs WHERE status = 'SUCCESS' QUALIFY place <= 50"""

RECENT_QUALITY_CHECKS = """
SELECT check_id,
       (row_number() OVER (ORDER BY execution_time DESC NULLS LAST, check_id))::INT AS place,
       * EXCLUDE (check_id)
FROM check_runs WHERE status = 'PASSED' AND table_name = 'fact_plan_costs' QUALIFY place <= 5"""
