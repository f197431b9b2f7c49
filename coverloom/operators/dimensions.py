"""Build the organization, plan type, service and date dimensions and their surrogate keys.

In a merged dimension, new rows have a null key and ``is_changed`` marks the rows to be written.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.functions.dates import date_key, month_name
from coverloom.functions.text import is_non_empty, default_if_empty, title_case
from coverloom.operators.admission import org_id, plan_type_code
from coverloom.operators.ordering import first_per_key, with_row_number_where
from coverloom.operators.projections import links, service_ids
from coverloom.sources.frames import union_all

CALENDAR_START = date(2017, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Defaults for the attributes of a new service that its link does not provide.
DEFAULT_SERVICE_NAME = "Unknown"
DEFAULT_SERVICE_TYPE = "service"
DEFAULT_SERVICE_CATEGORY = "Healthcare Service"


def assign_surrogate_keys(df: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """Fill null ``key`` values with sequential numbers above the maximum key in ``tables``.

    Include the tables that reference the key, or an orphaned foreign key could end up pointing to
    a new row. Keys are computed once; reading the result only scans a scratch table.
    """
    numbered_df, new_row_count = with_row_number_where(df, F.isnull(key))
    next_key = F.col("place") + (_get_max_key(key, tables) if new_row_count else 0)
    return numbered_df.withColumn(key, F.coalesce(key, next_key)).select(df.columns)


def hashed_key(natural_key: Column | str) -> Column:
    """Return a deterministic, row-independent key: the first 16 hex digits of the natural key's MD5."""
    return F.substring(F.md5(natural_key), 1, 16)


def build_hashed_keys(documents: DataFrame) -> DataFrame:
    """Compute :func:`hashed_key` for every organization, plan type, service and first plan version."""
    natural_keys = {
        "organization": org_id(),
        "plan_type": plan_type_code(),
        "service": F.explode(service_ids()),
        "plan": F.expr("concat(nullif(object_id, ''), '|1')"),
    }
    members = union_all(
        documents.select(F.lit(dimension), natural_key).toDF("dimension", "natural_key")
        for dimension, natural_key in natural_keys.items()
    )
    distinct_members = members.filter("natural_key IS NOT NULL").distinct()
    return distinct_members.withColumn("surrogate_key", hashed_key("natural_key"))


def get_distinct_members(plans: DataFrame) -> DataFrame:
    """Return each distinct ``org_id``, ``plan_type_code`` and ``creation_date``, with the other two null."""
    columns = ["org_id", "plan_type_code", "creation_date"]
    return (
        plans.groupingSets([[name] for name in columns], *columns)
        .count()
        .select(columns)
    )


def merge_organizations(
    existing: DataFrame, incoming: DataFrame, update_names: bool = True
) -> DataFrame:
    """Upsert organizations by ``org_id``, using the id as the name.

    Existing names are overwritten only if ``update_names`` is set. ``action`` records whether a row
    was inserted, updated or kept.
    """
    incoming_orgs = incoming.select(
        "org_id", F.lit(True).alias("is_incoming")
    ).distinct()
    name = F.expr(
        f"if(org_key IS NULL OR is_incoming AND {update_names}, org_id, org_name)"
    )
    return existing.join(incoming_orgs, "org_id", "full").select(
        "org_id",
        "org_key",
        name.alias("org_name"),
        _merge_action("org_key"),
        _is_changed(name, "org_name"),
    )


def merge_plan_types(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new ``plan_type_code`` values from ``incoming``; existing rows are never updated."""
    codes = incoming.select("plan_type_code").distinct()
    new_rows = codes.join(existing, "plan_type_code", "left_anti").withColumns(
        {"plan_type_name": title_case("plan_type_code"), "is_changed": F.lit(True)}
    )
    return union_all([existing.withColumn("is_changed", F.lit(False)), new_rows])


def service_mentions(documents: DataFrame) -> DataFrame:
    """Return each link's service reference, as input for :func:`get_first_service_references`."""
    load_order = F.col("doc_id").alias("load_order")
    references = links(
        documents, [load_order], ["service_id", "service_name", "service_type"]
    )
    return references.filter(is_non_empty("service_id"))


def get_first_service_references(references: DataFrame) -> DataFrame:
    """Return each service's name and type from its first link, by ``load_order`` and ``link_pos``."""
    return first_per_key(references, ["service_id"], ["load_order", "link_pos"]).select(
        "service_id",
        default_if_empty("service_name", DEFAULT_SERVICE_NAME).alias("new_name"),
        default_if_empty("service_type", DEFAULT_SERVICE_TYPE).alias("new_type"),
    )


def get_first_and_last_service_references(references: DataFrame) -> DataFrame:
    """Return each service's first and last ``change_id``, with its first type and latest name."""
    service_name = default_if_empty("service_name", DEFAULT_SERVICE_NAME)
    service_type = default_if_empty("service_type", DEFAULT_SERVICE_TYPE)
    return references.groupBy("service_id").agg(
        F.min("change_id").alias("first_change"),
        F.max("change_id").alias("last_change"),
        F.min_by(service_type, F.struct("change_id", "link_pos")).alias("new_type"),
        F.max_by(service_name, F.struct("change_id", -F.col("link_pos"))).alias(
            "new_name"
        ),
    )


def merge_services(
    existing: DataFrame, incoming: DataFrame, update_names: bool = True
) -> DataFrame:
    """Upsert the services returned by :func:`get_first_service_references`.

    Existing names are overwritten only if ``update_names`` is set. ``action`` records whether a row
    was inserted, updated or kept.
    """
    incoming_services = incoming.withColumn("is_incoming", F.lit(True))
    is_new = F.isnull("service_key")
    name = F.coalesce(F.when(is_new | update_names, F.col("new_name")), "service_name")
    return existing.join(incoming_services, "service_id", "full").select(
        "service_id",
        "service_key",
        name.alias("service_name"),
        F.when(is_new, DEFAULT_SERVICE_CATEGORY)
        .otherwise(F.col("service_category"))
        .alias("service_category"),
        F.when(is_new, F.col("new_type"))
        .otherwise(F.col("service_type"))
        .alias("service_type"),
        _merge_action("service_key"),
        _is_changed(name, "service_name"),
    )


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from ``start`` to ``end``, both inclusive."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1)
    return _build_date_attributes(
        days.selectExpr(f"date '{start}' + int(id) AS date_value")
    )


def build_missing_date_rows(existing: DataFrame, plans: DataFrame) -> DataFrame:
    """Build rows for creation dates missing from the date dimension, without filling gaps between them."""
    dates = plans.selectExpr("creation_date AS date_value").dropna().distinct()
    return _build_date_attributes(dates.join(existing, "date_value", "left_anti"))


def _get_max_key(key: str, tables: Sequence[DataFrame]) -> int:
    """Return the maximum key, filtering each table above the running maximum to enable file skipping."""
    max_key = None
    for table in tables:
        candidates = table if max_key is None else table.filter(F.col(key) > max_key)
        max_key = candidates.agg(F.coalesce(F.max(key), F.lit(max_key))).first()[0]
    return max_key or 0


def _build_date_attributes(dates: DataFrame) -> DataFrame:
    date_col = "date_value"
    weekday = F.dayofweek(date_col) - 1
    return dates.select(
        date_key(date_col).alias("date_key"),
        date_col,
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        F.day(date_col).alias("day"),
        weekday.alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        F.weekofyear(date_col).alias("week_of_year"),
        weekday.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def _merge_action(key: str) -> Column:
    return F.expr(
        f"CASE WHEN {key} IS NULL THEN 'inserted' WHEN is_incoming THEN 'updated' ELSE 'kept' END"
    ).alias("action")


def _is_changed(new_value: Column, existing_col: str) -> Column:
    return (~new_value.eqNullSafe(F.col(existing_col))).alias("is_changed")
