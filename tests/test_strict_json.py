"""Tests for parsing untrusted JSON. All payloads are synthetic, and most are deliberately invalid."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from coverloom.functions.oversized_json import parse_oversized_json
from coverloom.operators.exports import decode_exports
from coverloom.operators.payload_tree import flatten_payloads
from coverloom.operators.requests import find_body_violations
from coverloom.plans import search
from tests.support import model
from tests.support.builders import link, plan, make_request, table
from tests.support.compare import assert_rows_equal, collect_rows, read_table_rows

INVALID_JSON_OBJECTS = [
    '{"objectId": "a"} trailing',
    '{"objectId": "a"}{"objectId": "b"}',
    '{"objectId": "a"}, 1',
    '{"objectId": "a"}, 1] [',
    '{"objectId": "a",}',
    "{'objectId': 'a'}",
    '{objectId: "a"}',
    '{"objectId": "a", "n": NaN}',
    '{"objectId": "a", "n": 01}',
    '{"objectId": "a"} // note',
    '{"objectId": "raw\ttab"}',
    '[{"objectId": "a"}]',
    "null",
    "",
]


def make_staged_plans(spark, *payloads):
    rows = [
        {"staging_id": staging_id, "plan_data": payload}
        for staging_id, payload in enumerate(payloads)
    ]
    return table(spark, "staged_plans", rows)


def decode_field(spark, field, *payloads):
    decoded_df = (
        decode_exports(make_staged_plans(spark, *payloads))
        .orderBy("staging_id")
        .select(field)
    )
    return [value for (value,) in collect_rows(decoded_df)]


def test_rejects_invalid_json_objects(spark):
    assert decode_field(spark, "plan", *INVALID_JSON_OBJECTS) == [None] * len(
        INVALID_JSON_OBJECTS
    )
    assert flatten_payloads(make_staged_plans(spark, *INVALID_JSON_OBJECTS)).isEmpty()


def test_duplicate_keys_use_last_value(spark):
    payloads = [
        '{"objectId": 1, "objectId": "b"}',
        ' {"objectId": "a", "objectId": 2}\n',
    ]
    assert decode_field(spark, "plan.object_id", *payloads) == ["b", None]
    assert_rows_equal(
        flatten_payloads(make_staged_plans(spark, *payloads)),
        [(0, "", "b", "", "plan", 0, None)],
    )


def test_does_not_coerce_value_types(spark):
    values = ['"7"', "true", "[7]", "7", "7.25", "-1E2", "1" + "0" * 40]
    payloads = [f'{{"planCostShares": {{"copay": {value}}}}}' for value in values]
    expected = [None, None, None, 7.0, 7.25, -100.0, 1e40]
    assert decode_field(spark, "plan.plan_cost_shares.copay", *payloads) == expected


def test_malformed_link_does_not_affect_other_links(spark):
    payload = (
        '{"linkedPlanServices": ["x", {"objectId": "l"}, [1], null], "objectId": "p"}'
    )
    (link_ids,) = decode_field(spark, "plan.linked_plan_services.object_id", payload)
    assert link_ids == [None, "l", None, None]


def test_parses_only_supported_date_formats(spark):
    expected_dates = {
        '"2024-02-29"': date(2024, 2, 29),
        '"2024-02-29T23:30:00-08:00"': date(2024, 2, 29),
        '{"$date": "2017-12-12T00:00:00.000Z"}': date(2017, 12, 12),
        '"1-5-2018"': date(2018, 1, 5),
        '"2023-02-29"': None,
        '"2024-2-9"': None,
        '"1-5-2018 "': None,
        '{"$date": 1513036800000}': None,
        "20240229": None,
    }
    payloads = [f'{{"creationDate": {raw_date}}}' for raw_date in expected_dates]
    assert decode_field(spark, "plan.creation_date", *payloads) == list(
        expected_dates.values()
    )


def test_export_decodes_to_full_plan_without_store_metadata(spark):
    original = plan("plan-01", links=[link("a"), link("b")])
    payload = json.dumps(model.to_json(original)).replace(
        "{", '{"_id": {"$oid": "0a1b"}, "__v": 0, '
    )
    assert decode_field(spark, "plan", payload) == [original]
    assert decode_field(spark, "store_id", payload) == ["0a1b"]


def test_reports_all_violations_for_partial_body(spark):
    body = '{"objectId": "partial", "planCostShares": {"deductible": "much", "copay": -100}}'
    missing_paths = [
        "_org",
        "objectType",
        "planType",
        "creationDate",
        "linkedPlanServices",
    ]
    missing_paths += [
        f"planCostShares/{name}" for name in ("_org", "objectId", "objectType")
    ]
    expected = [(1, f"/{path}", "missing") for path in missing_paths]
    violations_df = find_body_violations(
        table(spark, "plan_requests", [make_request(1, "POST", body=body)])
    )
    assert_rows_equal(
        violations_df, [*expected, (1, "/planCostShares/deductible", "wrong_type")]
    )


def test_payload_nodes_match_recursive_traversal(spark, data_dir):
    roots = {
        row["staging_id"]: model.parse_strict_json(row["plan_data"])
        for row in read_table_rows(data_dir, "staged_plans")
    }
    objects = {
        staging_id: root for staging_id, root in roots.items() if isinstance(root, dict)
    }
    expected = [
        (staging_id, *node)
        for staging_id, root in objects.items()
        for node in model.iter_payload_nodes(root)
    ]
    assert_rows_equal(search.flatten_payload_tree(spark, data_dir), expected)


@pytest.mark.parametrize("depth", [3, 900, 1500, 25_000])
def test_parses_deeply_nested_unknown_fields(spark, depth):
    prefix = '{"objectId": "top", "x": ' + '{"x": ' * (depth - 1)
    payload = prefix + '{"objectId": "deep"}' + "}" * depth
    assert decode_field(spark, "plan.object_id", payload) == ["top"]
    expected = [
        (0, "", "top", "", "plan", 0, None),
        (0, "/x" * depth, "deep", "", "x", depth, None),
    ]
    assert_rows_equal(flatten_payloads(make_staged_plans(spark, payload)), expected)


@pytest.mark.parametrize(
    ("innermost", "is_json"),
    [(r'"}]\"{"', True), ("'x'", False), ("[1,]", False), ("{", False)],
)
def test_deeply_nested_unknown_field_is_validated_and_dropped(
    spark, innermost, is_json
):
    original = plan("plan-01", links=[link("a"), link('b "[{')])
    extra_field = '"extra": ' + '[{"x": ' * 3000 + innermost + "}]" * 3000
    body = json.dumps(model.to_json(original)).replace(
        '"name"', f'{extra_field}, "name"', 1
    )
    assert decode_field(spark, "plan", body) == [original if is_json else None]
    violations_df = find_body_violations(
        table(spark, "plan_requests", [make_request(1, "POST", body=body)])
    )
    assert_rows_equal(violations_df, [] if is_json else [(1, "", "unreadable")])


def test_parses_payload_with_oversized_string(spark):
    payload = json.dumps({"remark": "x" * 21_000_000, "objectId": "plan-01"})
    assert decode_field(spark, "plan.object_id", payload) == ["plan-01"]


@pytest.mark.parametrize(
    ("name", "value"),
    [("n", "9" * 1001), ("n" * 50_001, "9" * 5000)],
    ids=["number", "name"],
)
def test_oversized_number_or_key_is_treated_as_regular_property(spark, name, value):
    def make_body(schema):
        return (
            f'{{"{name}": {value}, ' + json.dumps(model.to_json(original, schema))[1:]
        )

    original = plan("plan-01", 1 / 3, 12.5, [link("a"), link("😀")])
    assert decode_field(spark, "plan", make_body(model.PLAN_SPEC)) == [original]
    requests = [
        make_request(1, "POST", body=make_body(model.PLAN_SPEC)),
        make_request(2, "PATCH", body=make_body(model.PATCH)),
    ]
    violations_df = find_body_violations(table(spark, "plan_requests", requests))
    assert_rows_equal(violations_df, [(2, f"/{name}", "not_allowed")])


def test_deeply_nested_array_is_reported_as_wrong_type(spark):
    depths = [50, 250, 30_000]
    requests = [
        make_request(depth, "POST", body="[" * depth + "]" * depth) for depth in depths
    ]
    violations_df = find_body_violations(table(spark, "plan_requests", requests))
    assert_rows_equal(violations_df, [(depth, "", "wrong_type") for depth in depths])


def test_oversized_json_parser_matches_strict_parser(spark):
    def parse_strict(payload):
        try:
            return [json.loads(payload, parse_constant=int)]
        except ValueError:
            return None

    rng = random.Random(1)
    payloads = list(INVALID_JSON_OBJECTS)
    for _ in range(2000):
        chars = list(
            r'{"a": [1, -0.5e1, {"b": null}, [], {}], "c\n": "\u00e9", "d": true}'
        )
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(len(chars))] = rng.choice([*'{}[]:," 0', ""])
        payloads.append("".join(chars))
    round_trip_col = F.to_json(parse_oversized_json(F.col("plan_data"), levels=9))
    parsed_df = make_staged_plans(spark, *payloads).select("plan_data", round_trip_col)
    for payload, actual in parsed_df.collect():
        assert (actual and [json.loads(actual)]) == parse_strict(payload), payload
