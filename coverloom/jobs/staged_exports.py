"""Load the warehouse from staged JSON exports.

Payloads are staged in one commit and loaded in a second, so a failed load is safe to rerun. The raw
payload is written once, and its load outcome is tracked in a separate narrow table. Each landing
batch has its own partition, and a load reads only the partitions added since the previous load.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.functions.dates import timestamp_literal, utc_now
from coverloom.jobs import load_steps as steps
from coverloom.jobs.audit import audited
from coverloom.operators import exports
from coverloom.operators.dimensions import assign_surrogate_keys
from coverloom.operators.history import build_initial_states
from coverloom.operators.logs import build_audit_entries
from coverloom.operators.ordering import filter_from_batch_start
from coverloom.schemas import BOOLEAN, INT, LONG, TABLES, STRING, TIMESTAMP_NTZ, record
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, PartitionSpec, Store, Tables

_JOB_NAME = "staged_load"
_PAYLOADS_TABLE = "staging_payloads"
_RESULTS_TABLE = "staging_results"
_RESULT_SCHEMA = record(
    staging_id=LONG,
    plan_id=STRING,
    outcome=STRING,
    creation_date_key=INT,
    processed=BOOLEAN,
    processed_at=TIMESTAMP_NTZ,
    error_message=STRING,
)
_ERROR_MESSAGES = {
    "unreadable": "The payload is not a JSON object",
    "missing_id": "The plan has no id",
    "bad_date": "The creation date is missing or is not a real date",
    "overflow": "An amount is too large for the warehouse",
}


def stage_payloads(payloads: DataFrame, warehouse: Store) -> None:
    """Stage payloads as unprocessed, skipping any whose ``staging_id`` is already staged."""
    with _begin_landing_commit(warehouse) as tables:
        existing = filter_from_batch_start(
            tables.read(_PAYLOADS_TABLE, payloads), payloads, "staging_id"
        )
        _append_payloads(tables, payloads.join(existing, "staging_id", "left_anti"))


def stage_raw_payloads(
    raw_payloads: DataFrame, source_system: str, warehouse: Store
) -> None:
    """Stage a single-column DataFrame of raw payloads, such as export lines, with new staging IDs."""
    schema = TABLES["staged_plans"]
    metadata_cols = [F.lit(source_system), timestamp_literal(utc_now())]
    payloads = raw_payloads.select(F.lit(None).cast(LONG), "*", *metadata_cols).toDF(
        *schema.names
    )
    with _begin_landing_commit(warehouse) as tables:
        _append_payloads(
            tables,
            assign_surrogate_keys(
                payloads, "staging_id", tables.read(_PAYLOADS_TABLE, payloads)
            ),
        )


def read_staging_table(warehouse: Tables) -> DataFrame:
    """Return all staged payloads with their load results. ``outcome`` is null for pending payloads."""
    results = warehouse.read(
        _RESULTS_TABLE, create_empty_df(warehouse.spark, _RESULT_SCHEMA)
    )
    return (
        warehouse.read(_PAYLOADS_TABLE)
        .join(results, "staging_id", "left")
        .fillna(False, "processed")
    )


def load(warehouse: Store) -> None:
    """Load pending payloads in insert-only mode, skipping invalid ones."""
    batch_id = warehouse.last_batch("landing")
    is_new = F.col("landing") > warehouse.last_batch(_JOB_NAME)
    with audited(warehouse, _JOB_NAME, "INCREMENTAL") as run, warehouse.commit(
        _JOB_NAME, batch_id
    ) as tables:
        pending = tables.read(_PAYLOADS_TABLE, only=is_new)
        documents = materialize(exports.parse_staged_documents(pending))
        outcomes = exports.classify_load_outcomes(documents, tables.read("dim_plan"))
        audit_entries, *_ = run_concurrently(
            tables.spark,
            lambda: materialize(build_audit_entries(outcomes)),
            lambda: tables.append(_RESULTS_TABLE, _build_staging_results(outcomes)),
            lambda: _insert_plans(tables, documents),
        )
        run.log(tables, audit_entries)


def log_daily_audits(payloads: DataFrame, warehouse: Store) -> None:
    """Log one audit row per landing date without loading the payloads."""
    with audited(
        warehouse, _JOB_NAME, "INCREMENTAL"
    ) as run, warehouse.commit() as tables:
        documents = exports.parse_staged_documents(payloads, exports.ADMISSION_SCHEMA)
        validated = materialize(
            documents.drop("plan_cost_shares", "linked_plan_services")
        )
        outcomes = exports.classify_load_outcomes(validated, tables.read("dim_plan"))
        run.log(tables, build_audit_entries(outcomes, ["load_date"]))


def _begin_landing_commit(warehouse: Store) -> AbstractContextManager[Draft]:
    warehouse.partitions[_PAYLOADS_TABLE] = PartitionSpec(
        "landing", "landing_id", "landing_id", False
    )
    return warehouse.commit("landing", warehouse.last_batch("landing") + 1)


def _append_payloads(tables: Draft, payloads: DataFrame) -> None:
    tables.append(
        _PAYLOADS_TABLE, payloads.withColumn("landing_id", F.lit(tables.batch_id))
    )


def _insert_plans(tables: Draft, documents: DataFrame) -> None:
    states = materialize(
        build_initial_states(documents.withColumn("doc_id", F.col("staging_id")))
    )
    steps.update_dimensions(tables, states, rename=False)
    steps.insert_missing(tables, steps.with_dimension_keys(tables, states))


def _build_staging_results(outcomes: DataFrame) -> DataFrame:
    error_map = F.map_from_arrays(
        F.lit(list(_ERROR_MESSAGES)), F.lit(list(_ERROR_MESSAGES.values()))
    )
    return outcomes.withColumns(
        {
            "processed": F.col("effect") != "failed",
            "processed_at": timestamp_literal(utc_now()),
            "error_message": F.try_element_at(error_map, "outcome"),
        }
    ).select(_RESULT_SCHEMA.names)
