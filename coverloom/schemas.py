"""Schemas for the plan document and related tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map field names to data types, for use as keyword arguments to :func:`record`."""
    return {field.name: field.dataType for field in schema}


_IDENTITY_FIELDS = {"org": STRING, "object_id": STRING, "object_type": STRING}

AMOUNTS = record(deductible=DOUBLE, copay=DOUBLE)
COST_SHARE = record(**_IDENTITY_FIELDS, **get_field_types(AMOUNTS))
SERVICE = record(**_IDENTITY_FIELDS, service_name=STRING)
LINK = record(
    **_IDENTITY_FIELDS, linked_service=SERVICE, planservice_cost_shares=COST_SHARE
)
PLAN = record(
    **_IDENTITY_FIELDS,
    plan_type=STRING,
    creation_date=DATE,
    plan_cost_shares=COST_SHARE,
    linked_plan_services=ArrayType(LINK),
)
PATCH = record(
    object_id=STRING, object_type=STRING, linked_plan_services=ArrayType(LINK)
)
PLAN_FIELDS = PLAN.fieldNames()

# Property names in plan JSON, where they differ from the column names.
JSON_NAMES = {
    "doc_id": "_id",
    "org": "_org",
    "object_id": "objectId",
    "object_type": "objectType",
    "plan_type": "planType",
    "creation_date": "creationDate",
    "plan_cost_shares": "planCostShares",
    "linked_plan_services": "linkedPlanServices",
    "linked_service": "linkedService",
    "planservice_cost_shares": "planserviceCostShares",
    "service_name": "name",
}

# Valid plan type codes, with their display names and descriptions.
PLAN_TYPES = {
    "inNetwork": ("In Network", "Services provided by in-network providers"),
    "outOfNetwork": ("Out of Network", "Services provided by out-of-network providers"),
    "hmo": ("HMO", "Health Maintenance Organization"),
    "ppo": ("PPO", "Preferred Provider Organization"),
    "epo": ("EPO", "Exclusive Provider Organization"),
}

# Sentinel position that sorts snapshot rows before every change, request or message.
SNAPSHOT_POSITION = -(2**63)

DOCUMENT = record(doc_id=STRING, **get_field_types(PLAN))

TABLES = {
    "plan_docs": DOCUMENT,
    "staged_plans": record(
        staging_id=LONG,
        plan_data=STRING,
        source_system=STRING,
        load_timestamp=TIMESTAMP_NTZ,
    ),
    "plan_requests": record(
        request_id=LONG,
        received_at=TIMESTAMP_NTZ,
        http_method=STRING,
        plan_id=STRING,
        etag=STRING,
        body=STRING,
    ),
    "plan_changes": record(
        change_id=LONG,
        changed_at=TIMESTAMP_NTZ,
        operation_type=STRING,
        doc_id=STRING,
        full_document=PLAN,
    ),
    "topic_messages": record(
        topic=STRING,
        msg_partition=INT,
        msg_offset=LONG,
        event_time=TIMESTAMP_NTZ,
        logged_at=TIMESTAMP_NTZ,
        msg_key=STRING,
        msg_value=STRING,
        headers=ArrayType(record(header_key=STRING, header_value=STRING)),
    ),
    "queue_messages": record(msg_seq=LONG, enqueued_at=TIMESTAMP_NTZ, body=STRING),
    "known_plans": record(
        plan_key=LONG,
        plan_id=STRING,
        plan_type_key=LONG,
        org_key=LONG,
        plan_version=INT,
        is_current=BOOLEAN,
        effective_date=DATE,
        expiration_date=DATE,
    ),
    "known_orgs": record(org_key=LONG, org_id=STRING, org_name=STRING),
    "known_plan_types": record(
        plan_type_key=LONG,
        plan_type_code=STRING,
        plan_type_name=STRING,
        plan_type_description=STRING,
    ),
    "known_services": record(
        service_key=LONG,
        service_id=STRING,
        service_name=STRING,
        service_category=STRING,
        service_type=STRING,
    ),
    "known_plan_facts": record(
        fact_key=LONG,
        plan_key=LONG,
        org_key=LONG,
        plan_type_key=LONG,
        creation_date_key=INT,
        deductible=DOUBLE,
        copay=DOUBLE,
        total_cost_shares=DOUBLE,
        created_at=TIMESTAMP_NTZ,
    ),
    "known_service_facts": record(
        fact_key=LONG,
        plan_key=LONG,
        service_key=LONG,
        org_key=LONG,
        date_key=INT,
        deductible=DOUBLE,
        copay=DOUBLE,
        total_service_cost=DOUBLE,
        created_at=TIMESTAMP_NTZ,
    ),
    "load_runs": record(
        audit_id=LONG,
        job_name=STRING,
        job_type=STRING,
        start_time=TIMESTAMP_NTZ,
        end_time=TIMESTAMP_NTZ,
        status=STRING,
        records_processed=LONG,
        records_inserted=LONG,
        records_updated=LONG,
        records_failed=LONG,
        error_message=STRING,
    ),
    "check_runs": record(
        check_id=LONG,
        table_name=STRING,
        check_type=STRING,
        check_description=STRING,
        expected_value=STRING,
        actual_value=STRING,
        status=STRING,
        execution_time=TIMESTAMP_NTZ,
    ),
}


def _get_decimal_field_types(table: str) -> dict[str, DataType]:
    fields = get_field_types(TABLES[table])
    return {
        name: DecimalType(10, 2) if data_type == DOUBLE else data_type
        for name, data_type in fields.items()
    }


# Warehouse tables. A plan version references the change feed events that opened and closed it.
# Only imported facts have a fact_key; facts from a load are keyed by version and link position.
PLAN_VERSION = record(
    **get_field_types(TABLES["known_plans"]), opened_by=LONG, closed_by=LONG
)
FACTS = {
    "fact_plan_costs": record(**_get_decimal_field_types("known_plan_facts")),
    "fact_service_costs": record(
        **_get_decimal_field_types("known_service_facts"), link_pos=INT
    ),
}
AUDIT_ROW = record(**get_field_types(TABLES["load_runs"]), load_date=DATE)
CHECK_ROW = record(**get_field_types(TABLES["check_runs"]), records_checked=LONG)
