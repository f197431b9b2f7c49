"""DuckDB SQL for the read and delete requests."""

from coverloom.plans.common_sql import LINK_COUNT, STORED_CTE, ETAG

CONDITIONAL_READS = f"""
WITH {STORED_CTE}
SELECT request_id, plan_id,
       CASE WHEN doc_id IS NULL THEN 'not_found'
           WHEN etag = current_tag THEN 'not_modified' ELSE 'modified' END AS outcome,
       doc_id, current_tag, if(outcome = 'modified', plan_type, NULL) AS plan_type,
       if(outcome = 'modified', plan_cost_shares.deductible, NULL) AS deductible,
       if(outcome = 'modified', plan_cost_shares.copay, NULL) AS copay
FROM plan_requests LEFT JOIN (SELECT *, {ETAG} AS current_tag FROM stored) ON plan_id = object_id
WHERE http_method = 'GET'"""

LOOKUP_PLANS = f"""
WITH {STORED_CTE}
SELECT object_id AS plan_id, org, plan_type, creation_date, plan_cost_shares.deductible,
       plan_cost_shares.copay, {LINK_COUNT} AS services_count, {ETAG} AS tag
FROM stored WHERE object_id IN (SELECT plan_requests.plan_id FROM plan_requests)"""

DELETE_PLANS = f"""
WITH {STORED_CTE},
deletes AS (
    SELECT *, plan_id IS NOT NULL AND request_id > min(request_id) OVER (PARTITION BY plan_id)
        AS is_repeat
    FROM plan_requests WHERE http_method = 'DELETE')
SELECT request_id, plan_id,
       CASE WHEN is_repeat THEN 'conflict' WHEN doc_id IS NULL THEN 'not_found' ELSE 'deleted' END
           AS outcome,
       doc_id, plan_type, if(doc_id IS NULL, NULL, {LINK_COUNT}) AS services_count
FROM deletes LEFT JOIN stored ON plan_id = object_id AND NOT is_repeat"""
