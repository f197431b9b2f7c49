"""DuckDB SQL for the search index and its reconciliation with the source."""

from coverloom.plans.common_sql import (
    LAST_COMMANDS_CTE,
    LINK_COUNT,
    LINKS_CTE,
    LIVE_CTE,
    STORED_CTE,
    json_items,
    json_number,
    json_text,
    unnest_links,
    tokens,
)

_NODES_CTE = f"""{LINKS_CTE},
objects AS (
    SELECT 'plan' AS relation, -1 AS link_pos, object_id AS root_id,
           * EXCLUDE (plan_cost_shares, linked_plan_services)
    FROM plan_docs
    UNION ALL BY NAME
    SELECT doc_id, 'planCostShares' AS relation, -1 AS link_pos, object_id AS root_id,
           object_id AS parent, unnest(plan_cost_shares)
    FROM plan_docs
    UNION ALL BY NAME
    SELECT doc_id, 'linkedPlanServices' AS relation, link_pos, links.object_id AS root_id,
           links.object_id AS parent, link.org, link.object_id, link.object_type
    FROM links
    UNION ALL BY NAME
    SELECT doc_id, 'linkedService' AS relation, link_pos, object_id AS root_id,
           link.object_id AS parent, unnest(link.linked_service)
    FROM links
    UNION ALL BY NAME
    SELECT doc_id, 'planserviceCostShares' AS relation, link_pos, object_id AS root_id,
           link.object_id AS parent, unnest(link.planservice_cost_shares)
    FROM links),
nodes AS (
    SELECT doc_id, relation, link_pos, root_id, coalesce(parent, '') AS parent_id, object_id, org,
           object_type, plan_type, creation_date, service_name, deductible, copay
    FROM objects WHERE object_id <> '')"""

_COMPARISON_COLUMNS = f"""object_id AS plan_id, plan_type, plan_cost_shares.deductible,
    plan_cost_shares.copay, {LINK_COUNT} AS services"""
_SOURCE_AND_INDEX_CTE = f"""{LIVE_CTE}, {STORED_CTE}, {LAST_COMMANDS_CTE},
source AS (
    SELECT {_COMPARISON_COLUMNS} FROM live WHERE object_id <> ''
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY object_id)),
indexed AS (
    SELECT {_COMPARISON_COLUMNS} FROM stored
    WHERE object_id <> '' AND object_id NOT IN (SELECT last_commands.plan_id FROM last_commands)
    UNION ALL
    SELECT plan_id, {json_text("document", "$.planType")},
           {json_number("document", "$.planCostShares.deductible")},
           {json_number("document", "$.planCostShares.copay")},
           coalesce(len({json_items("document", "$.linkedPlanServices")}), 0)::INT
    FROM last_commands WHERE command = 'PUT')"""

FLATTEN_NODES = f"WITH {_NODES_CTE} FROM nodes"

SUMMARY_DOCUMENTS = f"""
WITH {STORED_CTE}
SELECT object_id AS plan_id, -1 AS link_pos, plan_type, org AS organization, creation_date,
       {LINK_COUNT} AS services_count, NULL AS service_id, NULL AS service_name,
       plan_cost_shares.deductible, plan_cost_shares.copay
FROM stored
UNION ALL
SELECT object_id, link_pos, NULL, NULL, NULL, NULL, service_id, service_name, link_deductible,
       link_copay
FROM ({unnest_links("stored")}) WHERE link.linked_service IS NOT NULL"""

SEARCH_NODES = f"""
WITH {_NODES_CTE}
SELECT 'plan_type' AS search, doc_id, relation, link_pos, object_id FROM nodes
WHERE list_contains({tokens("plan_type")}, 'innetwork')
UNION ALL
SELECT 'object_id', doc_id, relation, link_pos, object_id FROM nodes
WHERE object_id IN (SELECT plan_id FROM plan_requests WHERE http_method = 'GET')"""

SEARCH_PLANS_BY_CHILD = f"""
WITH {LINKS_CTE}
SELECT doc_id, object_id AS plan_id, plan_type, count(*) AS matching_links,
       min(link_copay) AS lowest_copay
FROM links WHERE link_copay <= 25 AND list_contains({tokens("service_name")}, 'imaging')
GROUP BY ALL"""

CASCADE_DELETE = f"""
WITH {_NODES_CTE},
marked AS (
    SELECT *, EXISTS (FROM plan_requests WHERE http_method = 'DELETE' AND plan_id = root_id) AS goes
    FROM nodes)
SELECT relation, count(*) AS nodes_before, count(*) FILTER (goes) AS nodes_removed,
       count(*) FILTER (NOT goes) AS nodes_after,
       count(*) FILTER (NOT goes AND id_goes) AS shared_kept
FROM (SELECT *, bool_or(goes) OVER (PARTITION BY object_id) AS id_goes FROM marked)
GROUP BY relation"""

RECONCILE_COUNTS = f"""
WITH {_SOURCE_AND_INDEX_CTE},
warehouse AS (SELECT DISTINCT plan_id FROM known_plans WHERE is_current AND plan_id <> '')
""" + " UNION ALL ".join(
    f"""
SELECT '{store}' AS store, (SELECT count(*) FROM {cte_name}) AS plan_count,
       (SELECT count(*) FROM source ANTI JOIN {cte_name} AS copy USING (plan_id)) AS missing_plans,
       (SELECT count(*) FROM {cte_name} AS copy ANTI JOIN source USING (plan_id)) AS extra_plans"""
    for store, cte_name in {
        "source": "source",
        "index": "indexed",
        "warehouse": "warehouse",
    }.items()
)

INDEX_DRIFT = f"""
WITH {_SOURCE_AND_INDEX_CTE}
SELECT plan_id,
       CASE WHEN i.plan_id IS NULL THEN 'missing' WHEN s.plan_id IS NULL THEN 'extra'
           ELSE 'stale' END AS drift,
       s.services AS source_services, i.services AS index_services
FROM source s FULL JOIN indexed i USING (plan_id)
WHERE (s.plan_type, s.deductible, s.copay, s.services)
    IS DISTINCT FROM (i.plan_type, i.deductible, i.copay, i.services)"""
