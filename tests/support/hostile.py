"""Generate a small adversarial dataset for all input tables. Nearly every row is an edge case.

All data, including the deliberately malformed JSON, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import model

_PLAN_IDS = (
    ["plan-hot"] * 12
    + [f"plan-{n:02}" for n in range(24)]
    + ["p|1", "é😀", " plan-01", ""]
)
_PLAN_TYPES = ["inNetwork"] * 6 + ["hmo"] * 4 + ["ppo", "epo", "outOfNetwork"]
_EDGE_CASE_PLAN_TYPES = [
    "HMO",
    "ppo ",
    "",
    "unknown",
    "high_deductible",
    "dental/INNETWORK",
    "éco\t 2b",
    "Unknown",
]
_ORGS = ["a.example"] * 4 + ["b.example", "B.example", "c.example", "", " ", "unknown"]
_SERVICE_NAMES = [
    "Imaging",
    "x-ray/IMAGING, 2",
    "neuroimaging",
    "",
    "Unknown",
    'say "ah"\n',
    "ünï ",
]
_AMOUNTS = [
    0.0,
    5.0,
    10.0,
    25.0,
    25.0,
    100.0,
    100.0,
    250.0,
    1200.0,
    3000.0,
    12.5,
    19.99,
]
_EDGE_CASE_AMOUNTS = [
    -5.0,
    -0.0,
    0.125,
    -0.125,
    1.005,
    0.004,
    1 / 3,
    50000.0,
    100000.01,
    99999999.994,
    1e8,
]
_DATES = [
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2024, 2, 29),
    date(2019, 7, 4),
    date(2025, 3, 9),
]
_EDGE_CASE_DATES = [
    date(1899, 12, 31),
    date(2026, 1, 1),
    date(2026, 1, 2),
    date(2026, 2, 28),
    date(2999, 1, 1),
]
_DATE_STRINGS = [
    "2023-02-29",
    "2024-1-5",
    "1-5-2024",
    "12-31-2024",
    "13-1-2024",
    "0000-01-01",
    "",
    "soon",
    "2024-02-29T23:00:00-05:00",
    "2024-01-05\n",
    " 2024-01-05",
    {"$date": "2021-06-01T00:00:00Z"},
]
_WRONG_TYPE_VALUES = [
    None,
    7,
    2.5,
    "7",
    True,
    [],
    [{"amount": 1}],
    {},
    {"objectId": "inner"},
]
_NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "12",
    '"text"',
    "[]",
    "<p>busy</p>",
    "{'objectId': 'plan-01'}",
]
_START_TIME = datetime(2026, 1, 30)


class AdversarialDataGenerator:
    """Generate the input tables deterministically from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        """Return the rows of every input table, in arbitrary order."""
        documents = [{"doc_id": f"d{n:03}", **self.plan(0.12)} for n in range(160)]
        tables = {
            "plan_docs": documents,
            "staged_plans": [self.payload(n) for n in range(150)],
            "plan_requests": self.requests(documents),
            "plan_changes": self.with_copies(self.changes(documents)),
            "topic_messages": self.with_copies([self.record(n) for n in range(500)]),
            "queue_messages": self.with_copies(
                [self.queue_message(n) for n in range(120)]
            ),
            **self.dimensions(),
            **self.logs(),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables | self.facts()

    def sometimes(
        self, probability: float, alternative: object, default: object
    ) -> object:
        return alternative if self.random.random() < probability else default

    def moment(self) -> datetime:
        days = self.pick([0, 1, 2, 29, 37, 60, 61])
        minutes = self.pick([0, 59, 60, 150])
        return _START_TIME + timedelta(
            days, minutes=minutes, microseconds=self.pick([0, 0, 250999])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def plan(self, error_rate: float, plan_id: str | None = None) -> dict:
        """Generate a plan with some edge-case values and a null rate of ``error_rate / 2``."""

        def sample_value(typical_values: list, edge_cases: list = ()) -> object:
            return self.sometimes(
                error_rate / 2,
                None,
                self.pick(
                    self.sometimes(0.15, edge_cases or typical_values, typical_values)
                ),
            )

        def make_object(
            object_type: str, ids: list[str], **fields: object
        ) -> dict | None:
            common_fields = {
                "object_id": sample_value(ids, ["", "plan-hot", "ln-1"]),
                "org": sample_value(_ORGS),
            }
            return sample_value(
                [
                    {
                        **common_fields,
                        "object_type": sample_value([object_type], [""]),
                        **fields,
                    }
                ]
            )

        def make_cost_share() -> dict | None:
            amounts = {
                name: sample_value(_AMOUNTS, _EDGE_CASE_AMOUNTS)
                for name in ("deductible", "copay")
            }
            return make_object(
                "membercostshare", [f"cs-{self.random.randrange(9000)}"], **amounts
            )

        def make_link() -> dict | None:
            service = make_object(
                "service",
                [f"sv-{n}" for n in range(9)],
                service_name=sample_value(_SERVICE_NAMES),
            )
            ids = [f"ln-{self.random.randrange(self.pick([6, 9000, 9000]))}"]
            return make_object(
                "planservice",
                ids,
                linked_service=service,
                planservice_cost_shares=make_cost_share(),
            )

        return {
            "org": sample_value(_ORGS),
            "object_id": plan_id
            or sample_value(_PLAN_IDS, [f"rare-{self.random.randrange(99)}"]),
            "object_type": sample_value(["plan"], [""]),
            "plan_type": sample_value(_PLAN_TYPES, _EDGE_CASE_PLAN_TYPES),
            "creation_date": sample_value(_DATES, _EDGE_CASE_DATES),
            "plan_cost_shares": make_cost_share(),
            "linked_plan_services": sample_value(
                [[make_link() for _ in range(self.pick([0, 1, 1, 2, 3, 5]))]]
            ),
        }

    def damaged(self, value: object, error_rate: float) -> object:
        """Corrupt a JSON value by randomly dropping, retyping or adding properties."""
        if self.random.random() < error_rate:
            return self.pick(_WRONG_TYPE_VALUES)
        if isinstance(value, list):
            return [self.damaged(item, error_rate) for item in value]
        if not isinstance(value, dict):
            return value
        kept_keys = [name for name in value if self.random.random() >= error_rate]
        result = {
            name: self.damaged(value[name], error_rate)
            for name in self.random.sample(kept_keys, len(kept_keys))
        }
        if "creationDate" in result and self.random.random() < 8 * error_rate:
            result["creationDate"] = self.pick(_DATE_STRINGS)
        if self.random.random() < 3 * error_rate:
            result[self.pick(["a/b~c", "", "ObjectId"])] = [
                [{"x": {"objectId": "deep"}}],
                1,
            ]
        return result

    def text(self, value: object, error_rate: float) -> str:
        """Serialize to JSON that may be corrupted, truncated, followed by garbage or not an object."""
        dump_options = {
            "ensure_ascii": self.pick([True, False]),
            "indent": self.pick([None, 1]),
        }
        json_str = json.dumps(self.damaged(value, error_rate), **dump_options)
        malformed = [
            json_str[: len(json_str) // 2],
            f"{json_str} x",
            f"{json_str},1",
            self.pick(_NON_OBJECT_PAYLOADS),
        ]
        return self.sometimes(3 * error_rate, self.pick(malformed), json_str)

    def payload(self, number: int) -> dict:
        store_metadata = self.pick(
            [{}, {"_id": "abc"}, {"_id": {"$oid": "def"}, "__v": 0}]
        )
        return {
            "staging_id": number * 3 - 20,
            "plan_data": self.text(
                {**model.to_json(self.plan(0.04)), **store_metadata}, 0.03
            ),
            "source_system": self.pick(["store_dump", "broker_feed", None]),
            "load_timestamp": self.sometimes(0.1, None, self.moment()),
        }

    def requests(self, documents: list[dict]) -> list[dict]:
        """Generate requests whose ETags are mostly current, so long sequences of writes succeed."""
        collection = model.Collection(documents)
        etag_history = ["0" * 16, None]
        request_log = []
        methods = ["GET", "POST", "PUT", "PUT", "PATCH", "PATCH", "PATCH"] * 3 + [
            "DELETE"
        ] * 2
        for i in range(600):
            method = self.pick([*methods, "get"])
            plan_id = self.pick([*_PLAN_IDS, None, "nobody"])
            stored_plan = collection.plans.get(plan_id)
            etag_history.append(stored_plan and model.tag(stored_plan))
            body = model.to_json(
                self.plan(0), model.PATCH if method == "PATCH" else model.PLAN_SPEC
            )
            request = {
                "request_id": i * 7 - 100,
                "received_at": self.moment(),
                "http_method": method,
                "plan_id": (
                    self.sometimes(0.9, None, plan_id) if method == "POST" else plan_id
                ),
                "etag": self.sometimes(0.2, self.pick(etag_history), etag_history[-1]),
                "body": self.sometimes(
                    0.03, None, self.text(body, self.pick([0, 0, 0, 0.04]))
                ),
            }
            if request_log and self.random.random() < 0.1:
                request = {
                    **self.pick(request_log[-5:]),
                    "request_id": request["request_id"],
                }
            collection.apply(request)
            request_log.append(request)
        return request_log

    def changes(self, documents: list[dict]) -> list[dict]:
        """Generate change events that often repeat or restore earlier content."""
        contents = [
            {k: v for k, v in doc.items() if k != "doc_id"} for doc in documents[:25]
        ]
        operations = ["update"] * 5 + [
            "insert",
            "replace",
            "delete",
            "delete",
            "drop",
            "UPDATE",
        ]
        doc_ids = ["d000"] * 15 + [f"d{n:03}" for n in range(0, 200, 7)] + [None]
        return [
            {
                "change_id": i * 5 - 50,
                "changed_at": self.moment().replace(microsecond=0),
                "operation_type": self.pick(operations),
                "doc_id": self.pick(doc_ids),
                "full_document": self.pick(
                    [None, *[self.plan(0.1), self.pick(contents)] * 5]
                ),
            }
            for i in range(260)
        ]

    def record(self, number: int) -> dict:
        plan = model.to_json(self.plan(0.08))
        action = self.pick(["created", "updated"] * 2 + ["deleted"])
        topic = self.pick(
            [f"plan-{action}", "benefits.plans"] * 4 + ["benefits.services", "audit"]
        )
        value = {"eventType": f"plan.{action}", "plan": plan}
        if topic.startswith("benefits"):
            value = {
                **plan,
                "eventType": self.sometimes(0.1, "analytics.event", f"plan.{action}"),
                "planId": self.sometimes(0.1, "", plan["objectId"]),
                "entityId": self.pick(_PLAN_IDS),
                "organization": self.pick(_ORGS),
                "servicesCount": self.pick([0, 3, 3, 4.0, 2**40]),
                "updates": self.damaged(model.to_json(self.plan(0.5)), 0.05),
            }
        event_type_headers = [
            {"header_key": "event-type", "header_value": v}
            for v in ("", None, "plan.deleted")
        ]
        headers = self.random.sample(
            [*event_type_headers, None, {"header_key": "x", "header_value": "y"}], 2
        )
        event_time = self.moment()
        return {
            "topic": topic,
            "msg_partition": self.pick([0, 1, 2]),
            "msg_offset": number,
            "event_time": event_time,
            "logged_at": event_time
            + timedelta(seconds=self.pick([-1, 0, 0, 60, 60.000001, 200000])),
            "msg_key": self.pick([None, "", "plan-hot"]),
            "msg_value": self.sometimes(
                0.08, self.pick([None, ""]), self.text(value, 0.02)
            ),
            "headers": self.pick([None, [], [], headers]),
        }

    def queue_message(self, number: int) -> dict:
        message_type = self.pick(["PUT"] * 6 + ["DELETE", "DELETE", "put"])
        body = self.text(
            {"type": message_type, "document": model.to_json(self.plan(0.08))}, 0.02
        )
        return {"msg_seq": number * 2 - 9, "enqueued_at": self.moment(), "body": body}

    def dimensions(self) -> dict[str, list[dict]]:
        plan_types = {
            "inNetwork": "Network",
            "hmo": "Network",
            "ppo": None,
            "": "Blank",
            "old": "Hmo",
        }
        return {
            "known_orgs": [
                {"org_key": key, "org_id": org, "org_name": self.pick([None, "A name"])}
                for key, org in enumerate(
                    ["a.example", "b.example", "", "gone.example"], -1
                )
            ],
            "known_plan_types": [
                {"plan_type_key": key, "plan_type_code": code, "plan_type_name": name}
                for key, (code, name) in enumerate(plan_types.items())
            ],
            "known_services": [
                {
                    "service_key": i * 10,
                    "service_id": f"sv-{i}",
                    "service_name": "Outdated",
                    "service_category": self.pick([None, "Prevention"]),
                }
                for i in (1, 2, 3, 4, 77)
            ],
            "known_plans": [
                {
                    "plan_key": key,
                    "plan_id": self.pick([*_PLAN_IDS[:30], "", "gone"]),
                    "plan_type_key": self.pick([0, 0, 0, 1, 1, 2, 5, 6, None]),
                    "org_key": self.pick([-1, -1, -1, 0, 1, 3, 4, None]),
                    "plan_version": self.pick([1, 2, 5, None]),
                    "is_current": self.pick([True, True, False, None]),
                    "effective_date": self.pick(_DATES),
                    "expiration_date": self.pick([None, date(2025, 6, 1)]),
                }
                for key in range(-3, 50)
            ],
        }

    def facts(self) -> dict[str, list[dict]]:
        def make_fact(
            key: int, date_key_col: str, total_col: str, **foreign_keys: int
        ) -> dict:
            amounts = [*_AMOUNTS, None, -5.0, 100000.01, 99999999.99]
            return {
                "fact_key": key,
                "plan_key": self.pick([7, 7, 7, -9, 50, 52, *range(-3, 40)]),
                "org_key": self.pick([-1, 0, 1, 2]),
                date_key_col: self.pick([20240101, 20240229, 20190704, 18000101]),
                **{
                    name: self.pick(amounts)
                    for name in ("deductible", "copay", total_col)
                },
                "created_at": _START_TIME - timedelta(self.pick([1, 1, 30])),
                **foreign_keys,
            }

        return {
            "known_plan_facts": [
                make_fact(
                    key, "creation_date_key", "total_cost_shares", plan_type_key=key % 5
                )
                for key in range(90)
            ],
            "known_service_facts": [
                make_fact(
                    key,
                    "date_key",
                    "total_service_cost",
                    service_key=self.pick([10, 20, 770]),
                )
                for key in range(120)
            ],
        }

    def logs(self) -> dict[str, list[dict]]:
        return {
            "load_runs": [
                {
                    "audit_id": i,
                    "job_name": "nightly_load",
                    "start_time": self.moment(),
                    "end_time": self.pick([None, self.moment()]),
                    "status": self.pick(["SUCCESS"] * 5 + ["success", "FAILED", None]),
                    "records_processed": self.pick([None, 12]),
                }
                for i in range(120)
            ],
            "check_runs": [
                {
                    "check_id": i,
                    "table_name": self.pick(["fact_plan_costs", "dim_plan"]),
                    "check_type": "VALIDITY",
                    "status": self.pick(["PASSED", "PASSED", "passed", None]),
                    "execution_time": self.pick([None, self.moment()]),
                }
                for i in range(24)
            ],
        }
