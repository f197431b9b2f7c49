"""DuckDB SQL for the expected output of the warehouse loads."""

from coverloom.plans.common_sql import (
    LINK_COUNT,
    LINKS_CTE,
    LOADED_CTE,
    ORG_ID,
    SERVICE_FACTS_CTE,
    STATES_CTE,
    TYPE_CODE,
    VERSIONS_CTE,
    to_date_key,
    fits,
    json_date,
    json_items,
    json_number,
    json_object,
    json_text,
    select_loadable_plans,
    mean_rounded_to_cents,
    title,
)

_KNOWN_PLANS_CTE = """known AS (
    SELECT known_plans.*, org_id, plan_type_code FROM known_plans
    LEFT JOIN known_orgs USING (org_key) LEFT JOIN known_plan_types USING (plan_type_key))"""

_PAYLOADS_CTE = f"""payloads AS (
    SELECT staging_id, load_timestamp, j IS NOT NULL AS is_readable,
           coalesce({json_text("j", "$._id")}, {json_text("j", '$._id."$oid"')}) AS store_id,
           {json_text("j", "$.objectId")} AS plan_id, {json_text("j", "$._org")} AS org,
           {json_text("j", "$.planType")} AS plan_type,
           {json_date("j")} AS creation_date,
           {json_number("j", "$.planCostShares.deductible")} AS deductible,
           {json_number("j", "$.planCostShares.copay")} AS copay,
           [[coalesce({json_number("l", "$.planserviceCostShares.deductible")}, 0),
             coalesce({json_number("l", "$.planserviceCostShares.copay")}, 0)]
            for l in {json_items("j", "$.linkedPlanServices")}] AS prices
    FROM (SELECT *, {json_object("plan_data")} AS j FROM staged_plans))"""

_VALIDATED_PAYLOADS_CTE = f"""{_PAYLOADS_CTE},
faults AS (
    SELECT *, CASE WHEN NOT is_readable THEN 'unreadable'
        WHEN coalesce(plan_id, '') = '' THEN 'missing_id'
        WHEN creation_date IS NULL THEN 'bad_date'
        WHEN NOT {fits("deductible", "copay")}
            OR NOT list_bool_and([{fits("p[1]", "p[2]")} for p in prices]) THEN 'overflow'
        END AS fault
    FROM payloads),
judged AS (
    SELECT *, fault IS NULL AND staging_id = min(staging_id) OVER (PARTITION BY plan_id, fault)
        AS is_first
    FROM faults)"""

WAREHOUSE_NIGHTLY_LOAD = f"""
WITH {SERVICE_FACTS_CTE}
SELECT plan_id, org_id, plan_type_code,
       if(deductible IS NULL, NULL, {to_date_key("creation_date")}) AS creation_date_key,
       deductible, copay, total_cost_shares, loaded.service_facts,
       coalesce(cost, 0)::DECIMAL(20,2) AS total_service_cost
FROM loaded LEFT JOIN (
    SELECT plan_id, sum(deductible + copay) AS cost FROM service_facts GROUP BY plan_id
) USING (plan_id)"""

PLAN_TOTALS = f"""
WITH {LOADED_CTE}
SELECT plan_id, org_id, {to_date_key("creation_date")} AS creation_date_key,
       {LINK_COUNT} AS total_services, coalesce(deductible, 0)::DECIMAL(10,2) AS total_deductible,
       coalesce(copay, 0)::DECIMAL(10,2) AS total_copay,
       coalesce(total_cost_shares, 0)::DECIMAL(10,2) AS total_cost
FROM loaded"""

WAREHOUSE_OVERWRITE_LOAD = f"""
WITH {LOADED_CTE}, {_KNOWN_PLANS_CTE}
SELECT plan_id, plan_key AS stored_key, coalesce(loaded.org_id, known.org_id) AS org_id,
       coalesce(loaded.plan_type_code, known.plan_type_code) AS plan_type_code,
       coalesce(effective_date, creation_date) AS effective_date,
       total_services, total_deductible, total_copay, total_cost
FROM known FULL JOIN loaded USING (plan_id) LEFT JOIN ({PLAN_TOTALS}) USING (plan_id)"""

STAGED_EXPORT_LOAD = f"""
WITH {_VALIDATED_PAYLOADS_CTE}
SELECT staging_id, plan_id,
       coalesce(fault, if(is_first AND plan_id NOT IN (SELECT k.plan_id FROM known_plans k),
                          'inserted', 'known')) AS outcome,
       fault IS NULL AS processed,
       if(processed, {to_date_key("creation_date")}, NULL) AS creation_date_key
FROM judged"""

STAGED_LOAD_AUDIT = f"""
WITH {_VALIDATED_PAYLOADS_CTE}
SELECT load_timestamp::DATE AS load_date, count(*) AS records_processed,
       count(*) FILTER (is_first) AS records_inserted,
       count(*) FILTER (fault IS NULL AND NOT is_first) AS records_updated,
       count(fault) AS records_failed,
       if(records_failed = 0, 'SUCCESS', 'PARTIAL_SUCCESS') AS status,
       nullif(records_failed, 0) || ' plans failed to load' AS error_message
FROM judged GROUP BY load_date"""

NORMALIZE_EXPORT = f"""
WITH {_PAYLOADS_CTE}
SELECT staging_id, store_id, plan_id, org, plan_type, creation_date, deductible, copay,
       len(prices)::INT AS services_count, coalesce(list_sum(flatten(prices)), 0) AS service_cost
FROM payloads WHERE is_readable"""

QUARANTINE_PLANS = f"""
WITH {LOADED_CTE}
SELECT doc_id, object_id AS plan_id,
       CASE WHEN coalesce(object_id, '') = '' THEN 'missing_id'
           WHEN creation_date IS NULL THEN 'bad_date'
           WHEN doc_id IN (SELECT doc_id FROM ({select_loadable_plans("plan_docs")})) THEN 'duplicate_id'
           ELSE 'overflow' END AS reason
FROM plan_docs ANTI JOIN loaded USING (doc_id)"""

DIM_DATE_BUILD = f"""
SELECT {to_date_key("d")} AS date_key, d AS date_value, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
       day(d)::INT AS day, dayofweek(d)::INT AS day_of_week, dayname(d) AS day_name,
       weekofyear(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend, false AS is_holiday
FROM (SELECT unnest(generate_series(
          DATE '2017-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d
      UNION SELECT creation_date FROM plan_docs WHERE creation_date IS NOT NULL)"""

HASHED_SURROGATE_KEYS = f"""
WITH {LINKS_CTE}
SELECT *, md5(natural_key)[:16] AS surrogate_key
FROM (SELECT 'organization' AS dimension, {ORG_ID} AS natural_key FROM plan_docs
      UNION SELECT 'plan_type', {TYPE_CODE} FROM plan_docs
      UNION SELECT 'service', service_id FROM links WHERE service_id <> ''
      UNION SELECT 'plan', object_id || '|1' FROM plan_docs WHERE object_id <> '')"""

# New dimension rows may get any unused surrogate key, so the next three queries leave it null.
ORGANIZATIONS_WITH_STORED_KEYS = f"""
SELECT org_id, org_key, coalesce(incoming.org_id, org_name) AS org_name,
       CASE WHEN incoming.org_id IS NULL THEN 'kept' WHEN org_key IS NULL THEN 'inserted'
           ELSE 'updated' END AS action
FROM known_orgs FULL JOIN (SELECT DISTINCT {ORG_ID} AS org_id FROM plan_docs) incoming
USING (org_id)"""

PLAN_TYPES_WITH_STORED_KEYS = rf"""
SELECT plan_type_code, plan_type_key,
       if(plan_type_key IS NULL, {title("plan_type_code")}, plan_type_name) AS plan_type_name,
       plan_type_description,
       regexp_replace(lower(plan_type_code), '[[:space:]]+', '_', 'g') AS slug,
       plan_type_key IS NULL AS is_new
FROM (FROM known_plan_types
      FULL JOIN (SELECT DISTINCT {TYPE_CODE} AS plan_type_code FROM plan_docs)
      USING (plan_type_code))"""

SERVICES_WITH_STORED_KEYS = f"""
WITH {LINKS_CTE},
incoming AS (
    SELECT service_id, coalesce(nullif(service_name, ''), 'Unknown') AS name,
           coalesce(nullif(link.linked_service.object_type, ''), 'service') AS kind
    FROM links WHERE service_id <> ''
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY doc_id, link_pos) = 1)
SELECT service_id, service_key, coalesce(name, service_name) AS service_name,
       if(service_key IS NULL, 'Healthcare Service', service_category) AS service_category,
       if(service_key IS NULL, kind, service_type) AS service_type,
       CASE WHEN name IS NULL THEN 'kept' WHEN service_key IS NULL THEN 'inserted'
           ELSE 'updated' END AS action
FROM known_services FULL JOIN incoming USING (service_id)"""

DIM_PLAN_HISTORY_MERGE = f"""
WITH {LOADED_CTE}, {_KNOWN_PLANS_CTE},
current AS (
    FROM known WHERE is_current QUALIFY plan_key = max(plan_key) OVER (PARTITION BY plan_id)),
changed AS (FROM loaded ANTI JOIN current USING (plan_id, org_id, plan_type_code))
SELECT plan_id, plan_key AS stored_key, org_id, plan_type_code, plan_version,
       if(closes, false, is_current) AS is_current, effective_date,
       if(closes, DATE '2026-01-01', expiration_date) AS expiration_date
FROM (SELECT *, is_current AND plan_id IN (SELECT plan_id FROM changed) AS closes FROM known)
UNION ALL
SELECT plan_id, NULL, changed.org_id, changed.plan_type_code, coalesce(max(plan_version), 0) + 1,
       true, if(count(plan_key) = 0, creation_date, DATE '2026-01-01'), NULL
FROM changed LEFT JOIN known USING (plan_id)
GROUP BY plan_id, changed.org_id, changed.plan_type_code, creation_date"""

FACT_PLAN_COSTS = f"""
WITH {LOADED_CTE}
SELECT plan_id, org_id, plan_type_code, {to_date_key("creation_date")} AS creation_date_key,
       deductible, copay, total_cost_shares
FROM loaded WHERE plan_cost_shares IS NOT NULL"""

FACT_SERVICE_COSTS = f"""
WITH {SERVICE_FACTS_CTE}
SELECT plan_id, link_pos, service_id, org_id, {to_date_key("creation_date")} AS date_key, deductible,
       copay, (deductible + copay)::DECIMAL(10,2) AS total_service_cost
FROM service_facts"""

RESOLVE_SERVICE_KEYS = f"""
WITH {LINKS_CTE}
SELECT doc_id, link_pos, plan_key, service_key, org_key, plan_type_key,
       {to_date_key("creation_date")} AS date_key
FROM links JOIN known_services USING (service_id)
JOIN (SELECT plan_id, max(plan_key) AS plan_key FROM known_plans WHERE is_current GROUP BY plan_id)
    ON plan_id = object_id
LEFT JOIN known_orgs ON org_id = {ORG_ID}
LEFT JOIN known_plan_types ON plan_type_code = {TYPE_CODE}"""

AGG_DAILY_PLAN_COSTS = f"""
SELECT creation_date_key AS date_key, plan_type_code, count(*) AS total_plans,
       {mean_rounded_to_cents("deductible")} AS avg_deductible, {mean_rounded_to_cents("copay")} AS avg_copay,
       sum(deductible + copay)::DECIMAL(20,2) AS total_cost_shares
FROM ({FACT_PLAN_COSTS}) GROUP BY ALL"""

AGG_MONTHLY_SERVICE_COSTS = f"""
WITH {SERVICE_FACTS_CTE}
SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month, service_id,
       plan_type_code, count(*) AS total_services,
       {mean_rounded_to_cents("deductible + copay")} AS avg_service_cost,
       sum(copay)::DECIMAL(20,2) AS total_copay, sum(deductible)::DECIMAL(20,2) AS total_deductible
FROM service_facts GROUP BY ALL"""

PLAN_VERSION_HISTORY = f"""
WITH {VERSIONS_CTE}
SELECT plan_id, plan_version, org_id, plan_type_code, total_cost_shares,
       if(plan_version = 1, creation_date, changed_at::DATE) AS effective_date,
       lead(changed_at::DATE) OVER (PARTITION BY plan_id ORDER BY step) AS expiration_date,
       plan_version = max(plan_version) OVER (PARTITION BY plan_id) AS is_current
FROM versions"""

LATEST_PLAN_COSTS = f"""
WITH {STATES_CTE}
SELECT plan_id, deductible, copay, {to_date_key("creation_date")} AS creation_date_key
FROM states WHERE plan_cost_shares IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY creation_date DESC, step DESC) = 1"""

PLAN_METRICS_SNAPSHOTS = f"""
WITH {STATES_CTE},
in_effect AS (
    FROM (SELECT *, unnest([DATE '2026-01-31', DATE '2026-02-28', DATE '2026-03-31']) AS day
          FROM states)
    WHERE if(step = 1, creation_date, changed_at::DATE) <= day
    QUALIFY step = max(step) OVER (PARTITION BY plan_id, day))
SELECT {to_date_key("day")} AS snapshot_date_key, plan_type_code, org_id,
       count(*) AS total_plans_count, sum(service_facts)::BIGINT AS total_services_count,
       {mean_rounded_to_cents("deductible")} AS avg_deductible, {mean_rounded_to_cents("copay")} AS avg_copay,
       min(deductible) AS min_deductible, max(deductible) AS max_deductible,
       sum(total_cost_shares)::DECIMAL(20,2) AS total_plan_value
FROM in_effect GROUP BY ALL"""
