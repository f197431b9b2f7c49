"""Read-only reports on the warehouse's current and historical data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coverloom.jobs.audit import AUDIT_LOG_TABLE, CHECK_LOG_TABLE
from coverloom.operators import logs, star, views
from coverloom.operators.projections import filter_by_values
from coverloom.sources.store import Tables


@dataclass(frozen=True)
class Filters:
    """Optional report filters. Each report ignores the filters that do not apply to it.

    ``year`` is the plan creation year and ``plan_type`` is a plan type name. ``status``, ``table``
    and ``limit`` apply to the audit and check log reports.
    """

    year: int | None = None
    plan_type: str | None = None
    status: str | None = None
    table: str | None = None
    limit: int | None = None


def current_plans(warehouse: Tables, filters: Filters) -> DataFrame:
    """Return the current plans view, including the key and month of each fact."""
    costs = _filter_facts(star.denormalize_plan_costs(warehouse), filters)
    return views.current_plans(costs, also=["fact_key", "month"])


def monthly_costs(warehouse: Tables, filters: Filters) -> DataFrame:
    """Return plan costs by month and plan type across all versions."""
    return views.monthly_costs(
        _filter_facts(star.denormalize_plan_costs(warehouse), filters)
    )


def service_costs(warehouse: Tables, filters: Filters) -> DataFrame:
    """Return service costs by service and plan type across all versions."""
    return views.service_costs(
        _filter_facts(star.denormalize_service_costs(warehouse), filters)
    )


def latest_costs(warehouse: Tables, filters: Filters) -> DataFrame:
    """Return the latest deductible and copay for each plan."""
    return views.latest_costs(
        _filter_facts(star.denormalize_plan_costs(warehouse), filters)
    )


def recent_runs(warehouse: Tables, filters: Filters) -> DataFrame:
    """Return the most recent runs from the audit log."""
    return logs.get_recent_load_runs(
        warehouse.read(AUDIT_LOG_TABLE), filters.status, **_limit_kwargs(filters)
    )


def recent_checks(warehouse: Tables, filters: Filters) -> DataFrame:
    """Return the most recent results from the data quality check log."""
    checks = warehouse.read(CHECK_LOG_TABLE)
    return logs.get_recent_quality_checks(
        checks, filters.status, filters.table, **_limit_kwargs(filters)
    )


REPORTS: dict[str, Callable[[Tables, Filters], DataFrame]] = {
    "current_plans": current_plans,
    "monthly_costs": monthly_costs,
    "service_costs": service_costs,
    "latest_costs": latest_costs,
    "recent_runs": recent_runs,
    "recent_checks": recent_checks,
}


def _filter_facts(facts: DataFrame, filters: Filters) -> DataFrame:
    return filter_by_values(facts, year=filters.year, plan_type_name=filters.plan_type)


def _limit_kwargs(filters: Filters) -> dict[str, int]:
    return {} if filters.limit is None else {"limit": filters.limit}
