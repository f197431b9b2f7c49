"""Pure-Python reference model of the library, processing one request or payload at a time.

Plans are represented as dicts keyed by table column name.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

_IDENTITY_SPEC = {
    "_org": ("org", str),
    "objectId": ("object_id", str),
    "objectType": ("object_type", str),
}
_COST_SHARE_SPEC = {
    **_IDENTITY_SPEC,
    "deductible": ("deductible", float),
    "copay": ("copay", float),
}
_LINK_SPEC = {
    **_IDENTITY_SPEC,
    "linkedService": (
        "linked_service",
        {**_IDENTITY_SPEC, "name": ("service_name", str)},
    ),
    "planserviceCostShares": ("planservice_cost_shares", _COST_SHARE_SPEC),
}
PLAN_SPEC = {
    **_IDENTITY_SPEC,
    "planType": ("plan_type", str),
    "creationDate": ("creation_date", date),
    "planCostShares": ("plan_cost_shares", _COST_SHARE_SPEC),
    "linkedPlanServices": ("linked_plan_services", [_LINK_SPEC]),
}
PATCH = {
    name: PLAN_SPEC[name] for name in ("objectId", "objectType", "linkedPlanServices")
}
INVALID_JSON = object()


def parse_strict_json(text: str | None) -> object:
    """Parse strict JSON, returning ``INVALID_JSON`` if the text is missing or malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def to_json(value: object, spec: object = PLAN_SPEC) -> object:
    """Convert a plan to a JSON-serializable value with the JSON field names."""
    if value is None:
        return None
    if isinstance(spec, dict):
        return {
            name: to_json(value[column], field_spec)
            for name, (column, field_spec) in spec.items()
        }
    if isinstance(spec, list):
        return [to_json(item, spec[0]) for item in value]
    return value.isoformat() if spec is date else value


def from_json(value: object, spec: object = PLAN_SPEC) -> object:
    """Convert parsed, well-typed JSON to a plan. Missing fields become null."""
    if value is None:
        return None
    if isinstance(spec, dict):
        return {
            column: from_json(value.get(name), field_spec)
            for name, (column, field_spec) in spec.items()
        }
    if isinstance(spec, list):
        return [from_json(item, spec[0]) for item in value]
    return date.fromisoformat(value) if spec is date else spec(value)


def tag(plan: dict) -> str:
    """Compute the plan's ETag."""
    return hashlib.md5(
        "|".join(_iter_leaf_values(plan, PLAN_SPEC)).encode()
    ).hexdigest()[:16]


def count_links(plan: dict) -> int:
    """Return the number of linked plan services."""
    return len(plan["linked_plan_services"] or [])


def is_loadable(plan: dict) -> bool:
    """Return whether the plan has a creation date and no amount too large for the warehouse."""
    links = filter(None, plan["linked_plan_services"] or [])
    cost_shares = filter(
        None,
        [
            plan["plan_cost_shares"],
            *[link["planservice_cost_shares"] for link in links],
        ],
    )
    cost_pairs = [
        (_to_cents(share["deductible"] or 0), _to_cents(share["copay"] or 0))
        for share in cost_shares
    ]
    in_range = all(
        abs(amount) < 10**10 for pair in cost_pairs for amount in (*pair, sum(pair))
    )
    return in_range and plan["creation_date"] is not None


def violations(request: dict) -> list[tuple[str, str]]:
    """Validate the request body and return its schema violations as (path, problem) pairs."""
    spec = {"POST": PLAN_SPEC, "PUT": PLAN_SPEC, "PATCH": PATCH}.get(
        request["http_method"]
    )
    body = parse_strict_json(request["body"])
    if spec is None:
        return []
    if body is INVALID_JSON:
        return [("", "unreadable")]
    errors = list(_iter_schema_violations(body, spec, ""))
    if spec is PATCH and isinstance(body, dict):
        errors += [(f"/{name}", "not_allowed") for name in body if name not in PATCH]
    return errors


def get_target_plan_id(request: dict) -> str | None:
    """Return the ID of the plan that the request targets."""
    if request["http_method"] != "POST":
        return request["plan_id"]
    body = parse_strict_json(request["body"])
    plan_id = body.get("objectId") if isinstance(body, dict) else None
    return plan_id if isinstance(plan_id, str) else None


class Collection:
    """In-memory plan store keyed by object ID."""

    def __init__(self, documents: Iterable[dict]):
        self.plans = {}
        for document in sorted(
            documents, key=lambda doc: doc["doc_id"].encode(), reverse=True
        ):
            if document["object_id"] is not None:
                self.plans[document["object_id"]] = {
                    c: document[c] for c, _ in PLAN_SPEC.values()
                }

    def apply(self, request: dict) -> tuple[str, dict | None]:
        """Apply a request and return its outcome and the plan it wrote or deleted, if any."""
        method = request["http_method"]
        plan_id = get_target_plan_id(request)
        stored_plan = self.plans.get(plan_id)
        if method not in ("GET", "POST", "PUT", "PATCH", "DELETE"):
            return "unsupported", None
        if violations(request):
            return "invalid", None
        if method == "POST":
            if stored_plan:
                return "already_exists", None
            self.plans[plan_id] = from_json(parse_strict_json(request["body"]))
            return "created", self.plans[plan_id]
        if not stored_plan:
            return "not_found", None
        if method == "GET":
            return (
                "not_modified" if request["etag"] == tag(stored_plan) else "modified"
            ), None
        if method == "DELETE":
            return "deleted", self.plans.pop(plan_id)
        if request["etag"] != tag(stored_plan):
            return "precondition_failed", None
        new_plan = from_json(parse_strict_json(request["body"]))
        if method == "PATCH":
            links = stored_plan["linked_plan_services"] or []
            existing_ids = [link["object_id"] for link in links if link]
            new_links = [
                link
                for link in new_plan["linked_plan_services"]
                if link["object_id"] not in existing_ids
            ]
            new_plan = (
                {**stored_plan, "linked_plan_services": links + new_links}
                if new_links
                else stored_plan
            )
        self.plans[plan_id] = {**new_plan, "object_id": plan_id}
        return "updated", self.plans[plan_id]


def iter_payload_nodes(
    value: object,
    path: str = "",
    parent: object = "",
    relation: str = "plan",
    depth: int = 0,
) -> Iterator[tuple]:
    """Recursively yield a node for each JSON object with a non-empty string ``objectId``."""
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_payload_nodes(
                item, f"{path}/{index}", parent, relation, depth
            )
    elif isinstance(value, dict):
        object_id = value.get("objectId")
        object_type = value.get("objectType")
        if isinstance(object_id, str) and object_id:
            parent_id = parent if isinstance(parent, str) else ""
            yield path, object_id, parent_id, relation, depth, (
                object_type if isinstance(object_type, str) else None
            )
        for name, child in value.items():
            escaped_name = name.replace("~", "~0").replace("/", "~1")
            yield from iter_payload_nodes(
                child, f"{path}/{escaped_name}", object_id, name, depth + 1
            )


def _to_cents(amount: float) -> int:
    return int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))


def _iter_leaf_values(value: object, spec: object) -> Iterator[str]:
    if isinstance(spec, dict):
        for column, field_spec in spec.values():
            yield from _iter_leaf_values(value and value[column], field_spec)
    elif isinstance(spec, list):
        for item in value or []:
            yield from _iter_leaf_values(item, spec[0])
    elif value is None:
        yield ""
    elif spec is float:
        yield str(_to_cents(value))
    else:
        yield str(value)


def _iter_schema_violations(
    value: object, spec: object, path: str
) -> Iterator[tuple[str, str]]:
    if isinstance(spec, dict) and isinstance(value, dict):
        for name, (_, field_spec) in spec.items():
            if name in value:
                yield from _iter_schema_violations(
                    value[name], field_spec, f"{path}/{name}"
                )
            else:
                yield f"{path}/{name}", "missing"
    elif isinstance(spec, list) and isinstance(value, list):
        for index, item in enumerate(value):
            yield from _iter_schema_violations(item, spec[0], f"{path}/{index}")
    elif spec is date and isinstance(value, str):
        if not _is_iso_date(value):
            yield path, "bad_format"
    elif not (type(value) is spec or (spec is float and type(value) is int)):
        yield path, "wrong_type"


def _is_iso_date(text: str) -> bool:
    try:
        return bool(
            re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False
