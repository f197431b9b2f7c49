"""Tests that applying the change feed to a snapshot does not shuffle unchanged documents."""

from pyspark.sql import functions as F

from coverloom.operators.change_feed import get_current_documents
from coverloom.sources.scratch import materialize
from tests.support.builders import make_change, documents, plan, table
from tests.support.compare import assert_rows_equal
from tests.test_incremental import measure_row_io


def test_reading_current_documents_does_not_shuffle(spark):
    documents_df = documents(spark, plan("old")).withColumn(
        "doc_id", F.expr("explode(sequence(1, 500))")
    )
    snapshot_df = materialize(
        documents_df.withColumn("doc_id", F.expr("'doc-' || doc_id"))
    )
    changes = [
        make_change(2, "doc-1", plan("later")),
        make_change(2, "doc-1", plan("later")),
        make_change(1, "doc-1", plan("earlier")),
        make_change(3, "doc-2", None),
        make_change(4, "doc-new", plan("added")),
        make_change(5, "doc-unknown", None),
    ]
    current_df = get_current_documents(
        snapshot_df, table(spark, "plan_changes", changes)
    )
    _, rows_shuffled = measure_row_io(
        spark, lambda: current_df.write.save(format="noop", mode="append")
    )
    assert rows_shuffled == 0
    assert_rows_equal(
        current_df.groupBy("object_id").count(),
        [("old", 498), ("later", 1), ("added", 1)],
    )
