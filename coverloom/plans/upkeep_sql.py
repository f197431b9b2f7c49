"""DuckDB SQL for the state of the stored warehouse after further loads and change feed runs.

Plan versions are identified by ``version_id`` and ordered by ``age``; a greater ``age`` is newer.
"""

from coverloom.plans.common_sql import (
    LIVE_CTE,
    VERSIONS_CTE,
    round_to_cents,
    to_date_key,
    unnest_links,
    select_loadable_plans,
    mean_rounded_to_cents,
)

_MONEY = "DECIMAL(10,2)"

_STORED = f"""dim_0 AS (
    SELECT plan_key::VARCHAR AS version_id, [0, plan_key] AS age, plan_id, plan_version,
           is_current, org_id, plan_type_code
    FROM known_plans
    LEFT JOIN known_orgs USING (org_key) LEFT JOIN known_plan_types USING (plan_type_key)),
stored_facts AS (
    SELECT 'plan' AS fact_kind, *, creation_date_key AS date_key,
           total_cost_shares::{_MONEY} AS total_cost
    FROM known_plan_facts
    UNION ALL BY NAME
    SELECT 'service' AS fact_kind, *, total_service_cost::{_MONEY} AS total_cost
    FROM known_service_facts),
facts_0 AS (
    SELECT fact_kind, plan_key::VARCHAR AS version_id, org_id, plan_type_code, service_id, date_key,
           deductible::{_MONEY} AS deductible, copay::{_MONEY} AS copay, total_cost
    FROM stored_facts LEFT JOIN known_orgs USING (org_key)
    LEFT JOIN known_plan_types USING (plan_type_key)
    LEFT JOIN known_services USING (service_key))"""


def _build_run_sql(number: int, new_versions_sql: str, fact_source_sql: str) -> str:
    """Build the CTEs for a run that adds plan versions and upserts facts by ``version_id``."""
    deductible = round_to_cents("link_deductible")
    copay = round_to_cents("link_copay")
    return f"""opened_{number} AS (
    SELECT *, concat_ws(' ', 'run', {number}, nth, plan_id) AS version_id FROM ({new_versions_sql})),
dim_{number} AS (
    SELECT * REPLACE (if(is_current AND plan_id IN (SELECT plan_id FROM opened_{number}),
                         false, is_current) AS is_current)
    FROM dim_{number - 1}
    UNION ALL
    SELECT version_id, [{number}, nth], plan_id, (coalesce(highest, 0) + nth)::INT,
           nth = max(nth) OVER (PARTITION BY plan_id), org_id, plan_type_code
    FROM opened_{number}
    LEFT JOIN (SELECT plan_id, max(plan_version) AS highest FROM dim_{number - 1} GROUP BY plan_id)
        USING (plan_id)),
written_{number} AS ({fact_source_sql}),
facts_{number} AS (
    FROM facts_{number - 1} ANTI JOIN written_{number} USING (version_id)
    UNION ALL
    SELECT 'plan', version_id, org_id, plan_type_code, NULL, {to_date_key("creation_date")},
           deductible, copay, total_cost_shares
    FROM written_{number} WHERE plan_cost_shares IS NOT NULL
    UNION ALL
    SELECT 'service', version_id, org_id, NULL, service_id, {to_date_key("creation_date")},
           {deductible}::{_MONEY}, {copay}::{_MONEY}, ({deductible} + {copay})::{_MONEY}
    FROM ({unnest_links(f"written_{number}")})
    WHERE service_id <> '' AND link.planservice_cost_shares IS NOT NULL)"""


def _build_current_versions_sql(number: int) -> str:
    is_latest = "age = max(age) OVER (PARTITION BY plan_id)"
    return f"(FROM dim_{number} WHERE is_current QUALIFY {is_latest})"


def _build_nightly_load_sql(number: int, source_table: str) -> str:
    new_versions_sql = f"""SELECT *, 1 AS nth FROM {source_table}
        ANTI JOIN {_build_current_versions_sql(number - 1)} USING (plan_id, org_id, plan_type_code)"""
    fact_source_sql = f"SELECT {source_table}.*, version_id FROM {source_table} JOIN {_build_current_versions_sql(number)} USING (plan_id)"
    return _build_run_sql(number, new_versions_sql, fact_source_sql)


_FED = """SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY change_id) AS nth
    FROM versions WHERE change_id IS NOT NULL"""
_TWO_RUNS = f"{VERSIONS_CTE}, {_STORED}, {_build_nightly_load_sql(1, 'loaded')}, {_build_run_sql(2, _FED, 'FROM opened_2')}"

WAREHOUSE_SECOND_NIGHT = f"""
WITH {_TWO_RUNS}
SELECT fact_kind, TRY_CAST(version_id AS BIGINT) AS stored_key, plan_id, plan_version, is_current,
       facts_1.* EXCLUDE (fact_kind, version_id)
FROM facts_1 LEFT JOIN dim_1 USING (version_id)"""

WAREHOUSE_SHARED_SYNC = f"""
WITH {_TWO_RUNS},
reloaded AS (
    SELECT * FROM ({select_loadable_plans(f"(WITH {LIVE_CTE} FROM live)")})
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY object_id)),
{_build_nightly_load_sql(3, "reloaded")},
own AS (
    SELECT now.* EXCLUDE (version_id, age, is_current), fact_kind, deductible, copay, total_cost,
           now.version_id = every.version_id AS is_now
    FROM {_build_current_versions_sql(3)} AS now JOIN dim_3 AS every USING (plan_id)
    LEFT JOIN facts_3 ON facts_3.version_id = every.version_id
    WHERE plan_id IN (SELECT plan_id FROM states UNION SELECT plan_id FROM reloaded))
SELECT plan_id, plan_version, org_id, plan_type_code,
       max(deductible) FILTER (is_now AND fact_kind = 'plan') AS deductible,
       max(copay) FILTER (is_now AND fact_kind = 'plan') AS copay,
       count(*) FILTER (is_now AND fact_kind = 'service') AS service_facts,
       coalesce(sum(total_cost) FILTER (is_now AND fact_kind = 'service'), 0)::DECIMAL(20,2)
           AS total_service_cost,
       count(*) FILTER (NOT is_now AND fact_kind = 'plan') AS earlier_plan_facts
FROM own GROUP BY plan_id, plan_version, org_id, plan_type_code"""

SHARED_WAREHOUSE_DAILY_COSTS = f"""
WITH {_TWO_RUNS}
SELECT date_key, plan_type_code, count(DISTINCT version_id) AS total_plans,
       {mean_rounded_to_cents("deductible")} AS avg_deductible, {mean_rounded_to_cents("copay")} AS avg_copay,
       sum(total_cost)::DECIMAL(20,2) AS total_cost_shares
FROM facts_2 WHERE fact_kind = 'plan' GROUP BY date_key, plan_type_code"""


def _build_checks_sql(stage: str, number: int) -> str:
    return f"""
    SELECT '{stage}' AS stage, 'null_keys' AS check_name, 'dim_plan' AS table_name,
           count(*) AS records_checked,
           (SELECT count(*) FROM known_plans WHERE plan_type_key IS NULL) AS actual_value
    FROM dim_{number}
    UNION ALL
    SELECT '{stage}', 'cost_range', 'fact_plan_costs', count(*),
           count(*) FILTER (deductible < 0 OR copay < 0 OR deductible > 100000)
    FROM facts_{number} WHERE fact_kind = 'plan'
    UNION ALL
    SELECT '{stage}', 'orphan_facts', 'fact_plan_costs', count(*), count(*) FILTER (age IS NULL)
    FROM facts_{number} LEFT JOIN dim_{number} USING (version_id) WHERE fact_kind = 'plan'"""


SHARED_WAREHOUSE_CHECKS = f"""
WITH {_TWO_RUNS}
SELECT *, if(actual_value = 0, 'PASSED', 'FAILED') AS status
FROM ({_build_checks_sql("load", 1)} UNION ALL {_build_checks_sql("feed", 2)})"""

STORED_WAREHOUSE_REPORTS = f"""
WITH {_STORED},
plan_facts AS (
    SELECT stored_facts.*, plan_id, plan_version, is_current, plan_type_name, org_name,
           date_key // 10000 AS year, date_key // 100 % 100 AS month
    FROM stored_facts JOIN known_plan_types USING (plan_type_key) JOIN known_orgs USING (org_key)
    JOIN known_plans USING (plan_key))
SELECT report, fact_key, plan_id, plan_type_name, org_name, service_name, service_category, year,
       month, item_count, deductible, copay, total_cost::DECIMAL(20,2) AS total_cost
FROM (SELECT 'current_plans' AS report, * FROM plan_facts WHERE is_current
      UNION ALL BY NAME
      SELECT 'monthly_costs' AS report, year, month, plan_type_name,
             count(DISTINCT plan_id) AS item_count, avg(deductible) AS deductible,
             avg(copay) AS copay, sum(total_cost) AS total_cost
      FROM plan_facts GROUP BY year, month, plan_type_name
      UNION ALL BY NAME
      SELECT 'service_costs' AS report, service_name, service_category, plan_type_name,
             count(*) AS item_count, avg(deductible) AS deductible, avg(copay) AS copay,
             sum(total_service_cost::{_MONEY}) AS total_cost
      FROM known_service_facts JOIN known_services USING (service_key)
      JOIN known_plans USING (plan_key) JOIN known_plan_types USING (plan_type_key)
      GROUP BY service_name, service_category, plan_type_name
      UNION ALL BY NAME
      SELECT 'latest_costs' AS report, plan_id, deductible, copay FROM plan_facts
      QUALIFY 1 = row_number() OVER (
          PARTITION BY plan_id
          ORDER BY date_key DESC, plan_version DESC NULLS LAST, fact_key DESC))"""

STORED_FACT_CLEANUP = f"""
WITH {_STORED}
SELECT fact_kind, fact_key, plan_key, plan_id,
       CASE WHEN plan_id IS NULL THEN 'orphan'
            WHEN created_at < max(created_at) OVER (PARTITION BY plan_key) THEN 'superseded'
            WHEN fact_kind = 'plan'
             AND fact_key < max(fact_key) OVER (PARTITION BY plan_key, fact_kind, created_at)
                THEN 'duplicate'
            ELSE 'kept' END AS outcome,
       total_cost
FROM stored_facts LEFT JOIN known_plans USING (plan_key)"""
