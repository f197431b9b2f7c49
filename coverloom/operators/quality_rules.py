"""Data quality rule definitions for plan documents."""

from dataclasses import dataclass

from coverloom.functions.strict_json import json_name
from coverloom.schemas import PLAN_TYPES

MAX_REASONABLE_TOTAL = 50_000
MIN_PLAN_ID_LENGTH = 6
SERIOUS_SEVERITIES = ("critical", "high")
REQUIRED_FIELDS = ("object_id", "object_type", "plan_type", "creation_date", "org")


@dataclass(frozen=True)
class QualityRule:
    """A data quality rule, defined as SQL expressions over a document's columns and ``batch_date``.

    ``passes`` is the pass condition; a null result counts as a violation. ``errs`` is true when the
    rule cannot be evaluated, and ``message`` describes a violation.
    """

    name: str
    category: str
    severity: str
    passes: str
    message: str
    errs: str = "false"

    @property
    def result(self) -> str:
        """SQL expression that evaluates to ``passed``, ``warning``, ``failed`` or ``error``."""
        violation_status = (
            "failed" if self.severity in SERIOUS_SEVERITIES else "warning"
        )
        return (
            f"CASE WHEN {self.errs} THEN 'error' WHEN {self.passes} THEN 'passed'"
            f" ELSE '{violation_status}' END"
        )


MISSING_FIELDS_SQL = "concat_ws(', ', {})".format(
    ", ".join(
        f"if(string({name}) <> '', NULL, '{json_name(name)}')"
        for name in REQUIRED_FIELDS
    )
)
_DEDUCTIBLE = "coalesce(plan_cost_shares.deductible, 0d)"
_COPAY = "coalesce(plan_cost_shares.copay, 0d)"
_MIN_LINK_AMOUNT = """least(
    array_min(linked_plan_services.planservice_cost_shares.deductible),
    array_min(linked_plan_services.planservice_cost_shares.copay),
    0d)"""
_HAS_NULL_LINK = "exists(linked_plan_services, link -> link IS NULL)"
# Link-level cost share ids are excluded because they are allowed to have duplicates.
_OBJECT_IDS = """filter(
    concat(
        array(object_id, plan_cost_shares.object_id),
        coalesce(linked_plan_services.object_id, array()),
        coalesce(linked_plan_services.linked_service.object_id, array())),
    id -> id <> '')"""
_DUPLICATE_ID_COUNT = f"size({_OBJECT_IDS}) - size(array_distinct({_OBJECT_IDS}))"

REQUIRED_FIELDS_PRESENT = QualityRule(
    "required_fields_present",
    "completeness",
    "critical",
    passes=f"{MISSING_FIELDS_SQL} = ''",
    message=f"concat('The plan lacks ', {MISSING_FIELDS_SQL})",
)

RULES = (
    REQUIRED_FIELDS_PRESENT,
    QualityRule(
        "cost_shares_present",
        "completeness",
        "high",
        passes="plan_cost_shares.deductible IS NOT NULL AND plan_cost_shares.copay IS NOT NULL",
        message="'The plan lacks a deductible or a copay'",
    ),
    QualityRule(
        "valid_plan_type",
        "validity",
        "high",
        passes=f"plan_type IN {tuple(PLAN_TYPES)}",
        message="concat('There is no plan type ', coalesce(plan_type, 'null'))",
    ),
    QualityRule(
        "valid_date_format",
        "validity",
        "critical",
        passes="creation_date IS NOT NULL",
        message="'The creation date is missing or could not be read'",
    ),
    QualityRule(
        "object_id_format",
        "validity",
        "medium",
        passes=f"length(object_id) >= {MIN_PLAN_ID_LENGTH}",
        message=f"'The plan id has fewer than {MIN_PLAN_ID_LENGTH} characters'",
    ),
    QualityRule(
        "positive_costs",
        "consistency",
        "high",
        passes=f"{_DEDUCTIBLE} >= 0 AND {_COPAY} >= 0",
        message=f"concat('The plan has an amount of ', least({_DEDUCTIBLE}, {_COPAY}))",
    ),
    QualityRule(
        "reasonable_cost_ranges",
        "consistency",
        "medium",
        passes=f"{_DEDUCTIBLE} + {_COPAY} BETWEEN 0 AND {MAX_REASONABLE_TOTAL}",
        message=f"concat('A total cost of ', {_DEDUCTIBLE} + {_COPAY}, ' is out of range')",
    ),
    QualityRule(
        "service_costs_consistency",
        "consistency",
        "medium",
        passes=f"{_MIN_LINK_AMOUNT} >= 0",
        message=f"concat('A service has an amount of ', {_MIN_LINK_AMOUNT})",
        errs=_HAS_NULL_LINK,
    ),
    QualityRule(
        "unique_object_ids",
        "uniqueness",
        "high",
        passes=f"{_DUPLICATE_ID_COUNT} = 0",
        message=f"concat('Ids are repeated within the plan: ', {_DUPLICATE_ID_COUNT})",
        errs=_HAS_NULL_LINK,
    ),
    QualityRule(
        "recent_creation_date",
        "timeliness",
        "high",
        passes="creation_date <= batch_date",
        message="concat('The creation date is missing or after ', batch_date)",
    ),
)
