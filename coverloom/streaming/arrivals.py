"""Helpers for reconciling late and duplicate records with the state stored by earlier batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import first_per_key, filter_from_batch_start
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Tables


def get_latest_updates(
    batch_df: DataFrame, tables: Tables, table_name: str, key: str, position: str
) -> DataFrame:
    """Return the batch's latest record per key, unless the stored row is at least as recent.

    The table must have one row per key.
    """
    latest_df = materialize(first_per_key(batch_df, [key], [F.desc(position)]))
    if table_name not in tables.written:
        return latest_df
    stored = tables.read_near(table_name, latest_df)
    incoming_df = latest_df.select(key, F.col(position).alias("_offered"))
    stale_df = stored.join(incoming_df, key).filter(f"_offered <= {position}")
    return materialize(latest_df.join(stale_df.select(key), key, "left_anti"))


def get_new_records(
    batch_df: DataFrame, tables: Tables, table_name: str, position: str
) -> DataFrame:
    """Deduplicate the batch by ``position`` and drop the records already in the table."""
    deduplicated_df = materialize(first_per_key(batch_df, [position], [position]))
    if table_name not in tables.written:
        return deduplicated_df
    recent_df = filter_from_batch_start(
        tables.read_near(table_name, deduplicated_df), deduplicated_df, position
    )
    if recent_df.isEmpty():
        return deduplicated_df
    return materialize(
        deduplicated_df.join(recent_df.select(position), position, "left_anti")
    )


def to_revisit(
    stored: DataFrame, arrived: DataFrame, key: str, position: str
) -> DataFrame:
    """Return the stored rows that must be reprocessed because of the ``arrived`` rows.

    Regardless of the length of a key's history, these are the rows from its first new position
    onward, plus the last preceding row for comparison. Only that row has ``is_settled`` true.
    """
    first_new_df = arrived.groupBy(key).agg(F.min(position).alias("_first_new"))
    affected_df = lookup_join(stored, first_new_df, key, [position], "inner").select(
        *stored.columns, F.expr(f"{position} < _first_new").alias("is_settled")
    )
    # Put each unsettled row in its own group, so one scan finds these and the last settled row.
    grouped_df = affected_df.withColumn(
        "_own", F.expr(f"if(is_settled, NULL, {position})")
    )
    reprocess_df = first_per_key(grouped_df, [key, "_own"], [F.desc(position)]).drop(
        "_own"
    )
    return materialize(reprocess_df)
