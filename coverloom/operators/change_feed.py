"""Derive document state from the collection's change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.ordering import first_per_key_in_place
from coverloom.schemas import SNAPSHOT_POSITION, TIMESTAMP_NTZ

_IS_WRITE_SQL = (
    "operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL"
)


def get_written_documents(changes: DataFrame) -> DataFrame:
    """Return the post-image of each insert, update and replace, with ``change_id`` and ``changed_at``."""
    return changes.filter(_IS_WRITE_SQL).select(
        "change_id", "changed_at", "doc_id", "full_document.*"
    )


def document_states(changes: DataFrame) -> DataFrame:
    """Return the document state after each change. Plan columns are valid only if ``is_live``."""
    effective_changes = changes.filter(
        f"doc_id IS NOT NULL AND (operation_type = 'delete' OR {_IS_WRITE_SQL})"
    )
    is_live = F.expr("operation_type <> 'delete'").alias("is_live")
    return effective_changes.select(
        "doc_id", "change_id", "changed_at", is_live, "full_document.*"
    )


def snapshot_to_states(documents: DataFrame) -> DataFrame:
    """Convert a snapshot to :func:`document_states` rows that sort before every change."""
    return documents.withColumns(
        {
            "change_id": F.lit(SNAPSHOT_POSITION),
            "changed_at": F.lit(None).cast(TIMESTAMP_NTZ),
            "is_live": F.lit(True),
        }
    )


def get_current_documents(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the snapshot and return the current documents."""
    states = snapshot_to_states(documents).unionByName(document_states(changes))
    latest_states = first_per_key_in_place(states, ["doc_id"], [F.desc("change_id")])
    return latest_states.filter("is_live").select(documents.columns)
