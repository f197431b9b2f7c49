"""DuckDB SQL for the final state of each stream consumer."""

from coverloom.plans.common_sql import (
    COPAY,
    DEDUCTIBLE,
    DOCUMENT_STATES_CTE,
    LAST_COMMANDS_CTE,
    LIVE_CTE,
    TOTAL_COST,
    VERSIONS_CTE,
    WRITES_CTE,
    json_items,
    json_number,
    json_object,
    json_text,
)

_RECORDS = f"""records AS (
    SELECT *, {json_object("msg_value")} AS j,
           topic IN ('plan-created', 'plan-updated', 'plan-deleted') AS is_full,
           topic IN ('benefits.plans', 'benefits.services', 'benefits.analytics') AS is_compact,
           coalesce(nullif([h.header_value for h in headers if h.header_key = 'event-type'][1], ''),
                    {json_text("j", "$.eventType")}) AS kind,
           coalesce(nullif({json_text("j", "$.planId")}, ''),
                    nullif({json_text("j", "$.entityId")}, '')) AS subject
    FROM topic_messages)"""

_FULL = f"""{_RECORDS},
full_events AS (
    SELECT *, coalesce(json_type(j, '$.plan') = 'OBJECT', false) AS has_plan,
           {json_text("j", "$.plan.objectId")} AS plan_id,
           {json_text("j", "$.plan.planType")} AS plan_type,
           {json_text("j", "$.plan._org")} AS organization,
           {json_text("j", "$.plan.creationDate")} AS creation_date,
           {json_number("j", "$.plan.planCostShares.deductible")} AS deductible,
           {json_number("j", "$.plan.planCostShares.copay")} AS copay,
           coalesce(deductible, 0) + coalesce(copay, 0) AS total_cost,
           {json_items("j", "$.plan.linkedPlanServices")} AS links,
           coalesce(len(links), 0)::INT AS services_count
    FROM records WHERE is_full)"""

_COMPACT = f"""{_RECORDS},
compact AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, topic, msg_partition, msg_offset) AS step
    FROM (SELECT DISTINCT * FROM records WHERE is_compact AND subject IS NOT NULL))"""

ROUTE_EVENTS = f"""
WITH {_RECORDS},
routed AS (
    SELECT topic AS channel, msg_offset AS msg_position, j,
           CASE WHEN is_full THEN topic[6:11]
               WHEN is_compact AND kind IN ('plan.created', 'plan.updated', 'plan.deleted')
                   THEN kind[6:11] END AS operation,
           if(is_full, {json_text("j", "$.plan.objectId")}, subject) AS id
    FROM records
    UNION ALL
    SELECT 'queue', msg_seq, j,
           CASE {json_text("j", "$.type")} WHEN 'PUT' THEN 'update' WHEN 'DELETE' THEN 'delete' END,
           {json_text("j", "$.document.objectId")}
    FROM (SELECT *, {json_object("body")} AS j FROM queue_messages))
SELECT channel, msg_position,
       CASE WHEN j IS NULL THEN 'invalid' WHEN operation IS NULL THEN 'other'
           WHEN id <> '' THEN operation ELSE 'invalid' END AS op,
       if(op = operation, id, NULL) AS plan_id
FROM routed"""

EVENT_METRICS = f"""
WITH {_FULL}
SELECT topic[6:11] AS operation, msg_partition, msg_offset, event_time, plan_type, organization,
       total_cost, services_count
FROM full_events WHERE has_plan"""

EVENT_QUALITY_ALERTS = f"""
WITH {_FULL}
SELECT msg_partition, msg_offset, plan_id,
       concat_ws('; ', if(plan_id <> '', NULL, 'Missing objectId'),
           if(plan_type <> '', NULL, 'Missing planType'),
           if(creation_date <> '', NULL, 'Missing creationDate'),
           if(total_cost < 0, 'Negative cost values', NULL),
           if(total_cost > 100000, 'Unusually high cost values', NULL),
           if(services_count = 0, 'No linked services', NULL)) AS issues
FROM full_events WHERE has_plan AND topic = 'plan-created' AND issues <> ''"""

EVENT_COUNTERS = f"""
WITH {_FULL}
SELECT count(*) FILTER (good AND topic = 'plan-created') AS plans_created,
       count(*) FILTER (good AND topic = 'plan-updated') AS plans_updated,
       count(*) FILTER (good AND topic = 'plan-deleted') AS plans_deleted,
       count(*) FILTER (NOT good) AS errors_encountered,
       max(event_time) FILTER (good) AS last_event_time
FROM (SELECT *, has_plan OR (topic = 'plan-deleted' AND j IS NOT NULL) AS good FROM full_events)"""

HOURLY_EVENT_WINDOWS = """
SELECT topic, date_trunc('hour', event_time) AS window_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS event_count, count(*) FILTER (lag > 60) AS late_events,
       max(lag) AS max_lag_seconds
FROM (SELECT topic, event_time, count(*) AS copies,
             (epoch_us(min(logged_at)) - epoch_us(event_time)) / 1e6 AS lag
      FROM topic_messages GROUP BY topic, event_time, msg_key, msg_value)
GROUP BY ALL"""

LIVE_PLAN_METRICS = f"""
WITH {_COMPACT},
lifecycle AS (
    SELECT *, (kind = 'plan.created')::INT AS is_live,
           is_live - lag(is_live, 1, 0) OVER (PARTITION BY subject ORDER BY step) AS gain
    FROM compact WHERE kind IN ('plan.created', 'plan.deleted'))
SELECT topic, msg_partition, msg_offset, subject AS plan_id,
       (sum(gain) OVER (ORDER BY step))::BIGINT AS live_plans,
       coalesce({json_number("j", "$.planCostShares.deductible")}, 0) AS deductible,
       coalesce({json_number("j", "$.planCostShares.copay")}, 0) AS copay
FROM lifecycle QUALIFY is_live = 1"""

NODE_INDEX_SYNC = f"""
WITH {LAST_COMMANDS_CTE},
plans AS (
    SELECT plan_id AS root_id, document, {json_items("document", "$.linkedPlanServices")} AS items
    FROM last_commands WHERE command = 'PUT'),
links AS (SELECT root_id, unnest(items) AS link, generate_subscripts(items, 1) AS place FROM plans),
objects (root_id, parent, relation, place, step, node) AS (
    SELECT root_id, '', 'plan', 0, 1, document FROM plans
    UNION ALL SELECT root_id, root_id, 'planCostShares', 0, 2, document -> '$.planCostShares'
    FROM plans
    UNION ALL SELECT root_id, root_id, 'linkedPlanServices', place, 3, link FROM links
    UNION ALL SELECT root_id, {json_text("link", "$.objectId")}, 'linkedService', place, 4,
        link -> '$.linkedService' FROM links
    UNION ALL SELECT root_id, {json_text("link", "$.objectId")}, 'planserviceCostShares', place, 5,
        link -> '$.planserviceCostShares' FROM links)
SELECT root_id, coalesce(parent, '') AS parent_id, {json_text("node", "$.objectId")} AS object_id,
       relation, {json_text("node", "$._org")} AS org,
       {json_text("node", "$.objectType")} AS object_type,
       if(step = 1, {json_text("node", "$.planType")}, NULL) AS plan_type,
       if(step = 4, {json_text("node", "$.name")}, NULL) AS service_name,
       if(step IN (2, 5), {json_number("node", "$.deductible")}, NULL) AS deductible,
       if(step IN (2, 5), {json_number("node", "$.copay")}, NULL) AS copay
FROM objects WHERE object_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY root_id, parent_id, object_id ORDER BY place DESC, step DESC) = 1"""

SUMMARY_INDEX_SYNC = f"""
WITH {_FULL},
plans AS (
    FROM full_events WHERE plan_id <> ''
    QUALIFY topic <> 'plan-deleted' AND row_number() OVER (PARTITION BY plan_id
        ORDER BY event_time DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT plan_id, -1 AS link_pos, plan_type, organization, creation_date, services_count,
       NULL AS service_id, NULL AS service_name, deductible, copay
FROM plans
UNION ALL
SELECT plan_id, (place - 1)::INT, NULL, NULL, NULL, NULL,
       {json_text("link", "$.linkedService.objectId")}, {json_text("link", "$.linkedService.name")},
       {json_number("link", "$.planserviceCostShares.deductible")},
       {json_number("link", "$.planserviceCostShares.copay")}
FROM (SELECT plan_id, unnest(links) AS link, generate_subscripts(links, 1) AS place FROM plans)
WHERE json_type(link, '$.linkedService') = 'OBJECT'"""

_SENT_COUNT = json_number("j", "$.servicesCount")
# Maps each compact record field to its (create event, update event) SQL expressions.
_COMPACT_FIELDS = {
    "plan_type": (json_text("j", "$.planType"), json_text("j", "$.updates.planType")),
    "organization": (
        json_text("j", "$.organization"),
        json_text("j", "$.updates._org"),
    ),
    "creation_date": (
        json_text("j", "$.creationDate"),
        json_text("j", "$.updates.creationDate"),
    ),
    "deductible": (
        json_number("j", "$.planCostShares.deductible"),
        json_number("j", "$.updates.planCostShares.deductible"),
    ),
    "copay": (
        json_number("j", "$.planCostShares.copay"),
        json_number("j", "$.updates.planCostShares.copay"),
    ),
    "services_count": (
        f"if({_SENT_COUNT} = trunc({_SENT_COUNT}), TRY_CAST({_SENT_COUNT} AS INT), NULL)",
        f"len({json_items('j', '$.updates.linkedPlanServices')})::INT",
    ),
}
_MERGED_FIELDS = ", ".join(
    f"arg_max(if(kind = 'plan.created', {create_expr}, {update_expr}), step) AS {name}"
    for name, (create_expr, update_expr) in _COMPACT_FIELDS.items()
)

COMPACT_INDEX_SYNC = f"""
WITH {_COMPACT},
since_reset AS (
    FROM compact WHERE kind IN ('plan.created', 'plan.updated', 'plan.deleted')
    QUALIFY step >= max(step) FILTER (kind <> 'plan.updated') OVER (PARTITION BY subject))
SELECT subject AS plan_id, {_MERGED_FIELDS}
FROM since_reset GROUP BY subject HAVING arg_min(kind, step) = 'plan.created'"""

CHANGE_FEED_WAREHOUSE_SYNC = f"""
WITH {VERSIONS_CTE}
SELECT plan_id, plan_version, org_id, plan_type_code, total_cost_shares, service_facts
FROM versions QUALIFY plan_version = max(plan_version) OVER (PARTITION BY plan_id)"""

LIVE_DAILY_PLAN_COSTS = f"""
WITH {LIVE_CTE}
SELECT creation_date, plan_type, count(*) AS total_plans, avg({DEDUCTIBLE}) AS avg_deductible,
       avg({COPAY}) AS avg_copay, sum({DEDUCTIBLE} + {COPAY}) AS total_cost
FROM live GROUP BY ALL"""

STREAM_COST_ANOMALIES = f"""
WITH {WRITES_CTE},
baseline AS (
    SELECT plan_type, avg({TOTAL_COST}) AS mean_cost, stddev_samp({TOTAL_COST}) AS deviation
    FROM plan_docs GROUP BY plan_type HAVING min({TOTAL_COST}) < max({TOTAL_COST}))
SELECT change_id, object_id AS plan_id, plan_type, {TOTAL_COST} AS total_cost, mean_cost,
       (total_cost - mean_cost) / deviation AS z_score
FROM writes JOIN baseline USING (plan_type) WHERE abs(z_score) > 2"""

SERVICE_LINK_CHANGES = f"""
WITH {DOCUMENT_STATES_CTE},
covered AS (
    SELECT change_id, doc_id,
           list_distinct([nullif(l.linked_service.object_id, '')
               for l in coalesce(linked_plan_services, [])]) AS has
    FROM document_states),
compared AS (
    SELECT *, lag(has, 1, []) OVER (PARTITION BY doc_id ORDER BY change_id NULLS FIRST) AS had
    FROM covered QUALIFY change_id IS NOT NULL)
SELECT change_id, service_id, doc_id,
       if(list_contains(has, service_id), 'service.linked', 'service.unlinked') AS event_type
FROM (SELECT *, unnest(has || had) AS service_id FROM compared)
WHERE list_contains(has, service_id) <> list_contains(had, service_id)"""
