"""Column expressions for a single plan.

``plan_col`` names the struct column containing the plan. If omitted, the plan's fields are read
from top-level columns.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from coverloom.functions.text import digest
from coverloom.schemas import LINK, DOUBLE, PLAN, PLAN_FIELDS

ETAG_LENGTH = 16
ETAG_SEPARATOR = "|"


def _field_path(plan_col: str | None, field_name: str) -> str:
    return f"{plan_col}.{field_name}" if plan_col else field_name


def plan_struct() -> Column:
    """Combine the top-level plan fields into a struct."""
    return F.struct(*PLAN_FIELDS)


def total_cost_or_null(plan_col: str | None = None) -> Column:
    """Return the plan-level deductible plus copay, or null if either is null. Excludes services."""
    cost_shares = _field_path(plan_col, "plan_cost_shares")
    return F.expr(f"{cost_shares}.deductible + {cost_shares}.copay")


def total_cost_null_as_zero(plan_col: str | None = None) -> Column:
    """Return the plan-level deductible plus copay, treating null amounts as 0."""
    cost_shares = _field_path(plan_col, "plan_cost_shares")
    return F.expr(
        f"coalesce({cost_shares}.deductible, 0d) + coalesce({cost_shares}.copay, 0d)"
    )


def services_count(plan_col: str | None = None) -> Column:
    """Return the number of linked services, or 0 if the array is null."""
    # Count a single small leaf field so nested column pruning can skip the rest of each link.
    return F.expr(
        f"coalesce(array_size({_field_path(plan_col, 'linked_plan_services')}.object_type), 0)"
    )


def _serialize_leaves(path: str, data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _serialize_leaves(f"{path}.{field.name}", field.dataType)
    elif data_type == DOUBLE:
        yield f"""CASE
            WHEN {path} IS NULL THEN ''
            WHEN {path} = rint({path}) AND abs({path}) < 1e15 THEN string(bigint({path}) * 100)
            WHEN abs({path}) < 1e30
                THEN string(CAST(CAST({path} AS decimal(33,2)) * 100 AS decimal(38,0)))
            ELSE format_string('%.0f00', {path}) END"""
    else:
        yield f"coalesce(string({path}), '')"


def _joined(exprs: list[str]) -> str:
    return f"concat_ws('{ETAG_SEPARATOR}', {', '.join(exprs)})"


def serialize_plan_header(plan_col: str | None = None) -> Column:
    """Serialize all plan fields except the linked services, as input to the ETag."""
    header_fields = [field for field in PLAN if field.name != "linked_plan_services"]
    leaf_exprs = [
        expr
        for field in header_fields
        for expr in _serialize_leaves(_field_path(plan_col, field.name), field.dataType)
    ]
    return F.expr(_joined(leaf_exprs))


def link_texts(plan_col: str | None = None) -> Column:
    """Serialize each linked service to a string, as input to the ETag."""
    link_sql = _joined(list(_serialize_leaves("link", LINK)))
    return F.expr(
        f"transform({_field_path(plan_col, 'linked_plan_services')}, link -> {link_sql})"
    )


def tag(plan_col: str | None = None) -> Column:
    """Compute the ETag that clients use for optimistic locking and conditional reads.

    The ETag is a prefix of the MD5 hash of all leaf values in depth-first order, with amounts
    serialized as whole cents and nulls as empty strings.
    """
    return etag_from_parts(serialize_plan_header(plan_col), link_texts(plan_col))


def etag_from_parts(header: Column, links: Column) -> Column:
    """Compute the ETag (see :func:`tag`) from :func:`serialize_plan_header` and :func:`link_texts`."""
    return F.substring(
        F.md5(F.concat_ws(ETAG_SEPARATOR, header, links)), 1, ETAG_LENGTH
    )


def content_hash() -> Column:
    """Hash the plan. Unlike the ETag, this detects null vs. empty and sub-cent differences."""
    plan_json = F.to_json(plan_struct(), {"ignoreNullFields": "true"})
    normalized_json = F.regexp_replace(
        plan_json, r'":-0\.0(?<=(deductible|copay)":-0\.0)\b', '":0.0'
    )
    return digest(normalized_json)
