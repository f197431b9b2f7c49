"""DuckDB SQL expressions and CTEs shared by multiple queries."""

TOTAL_COST = "(plan_cost_shares.deductible + plan_cost_shares.copay)"
DEDUCTIBLE = "coalesce(plan_cost_shares.deductible, 0)"
COPAY = "coalesce(plan_cost_shares.copay, 0)"
LINK_COUNT = "coalesce(len(linked_plan_services), 0)::INT"
ORG_ID = "coalesce(nullif(org, ''), 'unknown')"
TYPE_CODE = "coalesce(nullif(plan_type, ''), 'unknown')"


def round_to_cents(amount: str) -> str:
    """Round an amount to cents via its string form, treating null as 0; null on overflow."""
    return f"TRY_CAST(coalesce({amount}, 0)::VARCHAR AS DECIMAL(33,2))"


def fits(deductible: str, copay: str) -> str:
    """Build a predicate that both amounts and their sum fit the warehouse's DECIMAL(10,2)."""
    amounts = [
        round_to_cents(deductible),
        round_to_cents(copay),
        f"{round_to_cents(deductible)} + {round_to_cents(copay)}",
    ]
    return f"coalesce({' AND '.join(f'abs({amount}) < 100000000' for amount in amounts)}, false)"


def mean_rounded_to_cents(amount: str) -> str:
    """Compute the exact mean of an amount, rounded to cents half away from zero."""
    abs_mean_cents = f"(abs(sum({amount}) * 200)::HUGEINT + count({amount})) // (2 * count({amount}))"
    return f"(sign(sum({amount})) * ({abs_mean_cents}) * 0.01)::DECIMAL(10,2)"


def to_date_key(date_expr: str) -> str:
    """Convert a date to an integer yyyyMMdd key."""
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def title(code: str) -> str:
    """Convert a code to title case, replacing underscores with spaces."""
    return rf"""array_to_string([upper(run[1]) || lower(run[2:])
        for run in regexp_extract_all(replace({code}, '_', ' '), '\pL+|\PL')], '')"""


def tokens(text: str) -> str:
    """Split text into lowercase alphanumeric tokens."""
    return rf"[lower(run) for run in regexp_extract_all({text}, '[\pL\p{{Nd}}]+')]"


def json_text(document: str, path: str) -> str:
    """Extract the string at a JSON path, or null for any other type."""
    return f"CASE json_type({document}, '{path}') WHEN 'VARCHAR' THEN {document} ->> '{path}' END"


def json_number(document: str, path: str) -> str:
    """Extract the number at a JSON path, or null for any other type."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({document} ->> '{path}')::DOUBLE END"""


def json_date(document: str) -> str:
    """Parse a payload's ISO or MM-dd-yyyy creation date from a string or ``$date`` object."""
    plain_path = "$.creationDate"
    extended_json_path = '$.creationDate."$date"'
    text = f"coalesce({json_text(document, plain_path)}, {json_text(document, extended_json_path)})"
    return rf"""CASE WHEN regexp_matches({text}, '^0000|^\d+-\d+-0000$') THEN NULL
        WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') THEN TRY_CAST(left({text}, 10) AS DATE)
        WHEN regexp_full_match({text}, '\d\d?-\d\d?-\d{{4}}')
            THEN try_strptime({text}, '%m-%d-%Y')::DATE END"""


def json_items(document: str, path: str) -> str:
    """Extract the elements of the array at a JSON path, or null for any other type."""
    return f"""CASE json_type({document}, '{path}')
        WHEN 'ARRAY' THEN json_extract({document}, '{path}[*]') END"""


def json_object(text: str) -> str:
    """Cast text to JSON, or return null if it is not a valid JSON object."""
    return f"""CASE WHEN json_valid({text})
        THEN if(json_type({text}) = 'OBJECT', {text}::JSON, NULL) END"""


def _leaf_values_sql(prefix: str, *extra_exprs: str) -> str:
    exprs = [f"{prefix}{name}" for name in ("org", "object_id", "object_type")] + list(
        extra_exprs
    )
    return ", ".join(f"coalesce({expr}, '')" for expr in exprs)


def _cost_share_leaf_values_sql(cost_shares: str) -> str:
    amounts = [f"{cost_shares}.deductible", f"{cost_shares}.copay"]
    amounts_in_cents = [
        f"if({amount} IS NULL, NULL, ({round_to_cents(amount)} * 100)::HUGEINT::VARCHAR)"
        for amount in amounts
    ]
    return _leaf_values_sql(f"{cost_shares}.", *amounts_in_cents)


ETAG = f"""md5(array_to_string(
    [{_leaf_values_sql("", "plan_type", "creation_date::VARCHAR")}, {_cost_share_leaf_values_sql("plan_cost_shares")}]
    || flatten([
        [{_leaf_values_sql("l.")}, {_leaf_values_sql("l.linked_service.", "l.linked_service.service_name")},
         {_cost_share_leaf_values_sql("l.planservice_cost_shares")}]
        for l in coalesce(linked_plan_services, [])]), '|'))[:16]"""


def unnest_links(plans_table: str) -> str:
    """Unnest a table of plans into one row per linked service."""
    return f"""
SELECT *, link.linked_service.object_id AS service_id, link.linked_service.service_name,
       link.planservice_cost_shares.deductible AS link_deductible,
       link.planservice_cost_shares.copay AS link_copay
FROM (SELECT * EXCLUDE (linked_plan_services), unnest(linked_plan_services) AS link,
             (generate_subscripts(linked_plan_services, 1) - 1)::INT AS link_pos
      FROM {plans_table})"""


def select_loadable_plans(plans_table: str) -> str:
    """Select the plans that pass load validation and derive their warehouse columns."""
    link_amounts_in_range = fits(
        "l.planservice_cost_shares.deductible", "l.planservice_cost_shares.copay"
    )
    return f"""
SELECT *, object_id AS plan_id, {ORG_ID} AS org_id, {TYPE_CODE} AS plan_type_code,
       if(plan_cost_shares IS NULL, NULL, {round_to_cents(DEDUCTIBLE)})::DECIMAL(10,2) AS deductible,
       if(plan_cost_shares IS NULL, NULL, {round_to_cents(COPAY)})::DECIMAL(10,2) AS copay,
       (deductible + copay)::DECIMAL(10,2) AS total_cost_shares,
       coalesce(len([1 for l in linked_plan_services
           if l.linked_service.object_id <> '' AND l.planservice_cost_shares IS NOT NULL]), 0)
           AS service_facts
FROM {plans_table}
WHERE object_id <> '' AND creation_date IS NOT NULL AND {fits(DEDUCTIBLE, COPAY)}
  AND coalesce(list_bool_and([{link_amounts_in_range} for l in linked_plan_services]), true)"""


LINKS_CTE = f"links AS ({unnest_links('plan_docs')})"

LOADED_CTE = f"""loaded AS (
    SELECT * FROM ({select_loadable_plans("plan_docs")})
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY object_id))"""

SERVICE_FACTS_CTE = f"""{LOADED_CTE},
loaded_links AS (SELECT * FROM ({unnest_links("loaded")}) WHERE service_id <> ''),
service_facts AS (
    SELECT plan_id, link_pos, service_id, org_id, plan_type_code, creation_date,
           {round_to_cents("link_deductible")}::DECIMAL(10,2) AS deductible,
           {round_to_cents("link_copay")}::DECIMAL(10,2) AS copay
    FROM loaded_links WHERE link.planservice_cost_shares IS NOT NULL)"""

WRITES_CTE = """writes AS (
    SELECT DISTINCT change_id, changed_at, doc_id, unnest(full_document) FROM plan_changes
    WHERE operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)"""

STATES_CTE = f"""{LOADED_CTE}, {WRITES_CTE},
states AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY change_id NULLS FIRST) AS step
    FROM (FROM loaded UNION ALL BY NAME {select_loadable_plans("writes")}))"""

VERSIONS_CTE = f"""{STATES_CTE},
contents AS (
    SELECT *, (org, object_type, plan_type, creation_date, plan_cost_shares, linked_plan_services)
        AS content
    FROM states),
versions AS (
    SELECT *, (row_number() OVER (PARTITION BY plan_id ORDER BY step))::INT AS plan_version
    FROM (FROM contents
          QUALIFY content
              IS DISTINCT FROM lag(content) OVER (PARTITION BY plan_id ORDER BY step)))"""

DOCUMENT_STATES_CTE = f"""{WRITES_CTE},
document_states AS (
    SELECT *, true AS is_live FROM plan_docs
    UNION ALL BY NAME SELECT *, true AS is_live FROM writes WHERE doc_id IS NOT NULL
    UNION ALL BY NAME SELECT DISTINCT change_id, doc_id, false AS is_live FROM plan_changes
        WHERE operation_type = 'delete' AND doc_id IS NOT NULL)"""

LIVE_CTE = f"""{DOCUMENT_STATES_CTE},
live AS (
    FROM document_states
    QUALIFY is_live
        AND row_number() OVER (PARTITION BY doc_id ORDER BY change_id DESC NULLS LAST) = 1)"""

STORED_CTE = """stored AS (
    FROM plan_docs WHERE object_id IS NOT NULL
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY object_id))"""

LAST_COMMANDS_CTE = f"""last_commands AS (
    SELECT {json_text("j", "$.document.objectId")} AS plan_id,
           {json_text("j", "$.type")} AS command, j -> '$.document' AS document
    FROM (SELECT msg_seq, {json_object("body")} AS j FROM queue_messages)
    WHERE plan_id <> '' AND command IN ('PUT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY msg_seq DESC) = 1)"""
