"""Write collection snapshots after a change. Each goes to a new directory, leaving the source intact."""

from pyspark.sql import DataFrame

from coverloom.operators.bulk_edits import BulkEdit
from coverloom.schemas import DOCUMENT
from coverloom.session import run_concurrently


def write_snapshot(documents: DataFrame, path: str) -> DataFrame:
    """Write documents as Parquet and read them back. ``path`` must not already exist."""
    documents.write.parquet(path, mode="errorifexists")
    return documents.sparkSession.read.schema(DOCUMENT).parquet(path)


def write_bulk_edit(edit: BulkEdit, output_dir: str) -> None:
    """Write the ``outcomes``, the updated ``collection`` and the ``removed`` documents (for the index)."""
    outcomes = edit.outcomes.drop("before", "after")
    run_concurrently(
        edit.documents.sparkSession,
        lambda: outcomes.write.parquet(f"{output_dir}/outcomes", mode="errorifexists"),
        lambda: write_snapshot(edit.snapshot(), f"{output_dir}/collection"),
        lambda: write_snapshot(edit.removed(), f"{output_dir}/removed"),
    )
