"""Builders for minimal, valid plans and requests, for tests with explicit expected values."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coverloom.schemas import TABLES
from tests.support import model

ORG = "mutual.example"


def make_cost_share(
    object_id: str | None, deductible: float | None, copay: float | None
) -> dict:
    """Build a cost share record."""
    common_fields = {
        "org": ORG,
        "object_id": object_id,
        "object_type": "membercostshare",
    }
    return {**common_fields, "deductible": deductible, "copay": copay}


def link(
    name: str, deductible: float | None = 10.0, copay: float | None = 5.0, **overrides
) -> dict:
    """Build a plan-service link to the service ``sv-<name>``."""
    service = {
        "org": ORG,
        "object_id": f"sv-{name}",
        "object_type": "service",
        "service_name": name,
    }
    return {
        "org": ORG,
        "object_id": f"ln-{name}",
        "object_type": "planservice",
        "linked_service": service,
        "planservice_cost_shares": make_cost_share(f"lc-{name}", deductible, copay),
        **overrides,
    }


def plan(
    plan_id: str | None,
    deductible: float | None = 100.0,
    copay: float | None = 0.0,
    links: Iterable[dict | None] | None = (),
    **overrides,
) -> dict:
    """Build a plan whose defaults pass every validation rule."""
    return {
        "org": ORG,
        "object_id": plan_id,
        "object_type": "plan",
        "plan_type": "hmo",
        "creation_date": date(2020, 5, 17),
        "plan_cost_shares": make_cost_share(f"cs-{plan_id}", deductible, copay),
        "linked_plan_services": None if links is None else list(links),
        **overrides,
    }


def make_request(
    request_id: int,
    method: str,
    plan_id: str | None = None,
    etag: str | None = None,
    body=None,
) -> dict:
    """Build a request record. A dict ``body`` is treated as a plan and serialized to JSON."""
    if isinstance(body, dict):
        body = json.dumps(
            model.to_json(body, model.PATCH if method == "PATCH" else model.PLAN_SPEC)
        )
    return {
        "request_id": request_id,
        "received_at": datetime(2026, 1, 31, 9, 5, 0, 250999),
        "http_method": method,
        "plan_id": plan_id,
        "etag": etag,
        "body": body,
    }


def make_change(change_id: int, doc_id: str, document: dict | None) -> dict:
    """Build an update event (a delete if there is no document) on day ``change_id`` of January 2026."""
    return {
        "change_id": change_id,
        "changed_at": datetime(2026, 1, change_id, 12),
        "operation_type": "update" if document else "delete",
        "doc_id": doc_id,
        "full_document": document,
    }


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def documents(spark: SparkSession, *plans: dict) -> DataFrame:
    """Create a ``plan_docs`` DataFrame with sequential ``doc_id`` values (d000, d001, ...)."""
    rows = [{"doc_id": f"d{i:03}", **plan_doc} for i, plan_doc in enumerate(plans)]
    return table(spark, "plan_docs", rows)


def write_parquet_file(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))
