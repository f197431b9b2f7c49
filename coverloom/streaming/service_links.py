"""Service linked and unlinked events, derived from successive versions of each document.

A late-arriving change also affects which services the next change added and removed, so a
document's events are recomputed from its earliest new change onward.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.operators.change_feed import document_states, snapshot_to_states
from coverloom.operators.encoding import service_events
from coverloom.operators.ordering import (
    RunningColumns,
    in_order,
    with_global_row_number,
)
from coverloom.operators.projections import service_ids
from coverloom.schemas import LONG, STRING, TIMESTAMP_NTZ, record
from coverloom.session import run_concurrently
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.frames import create_literal_df, create_empty_df
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.arrivals import to_revisit, get_new_records
from coverloom.streaming.runner import start_merge_stream

_LINK_EVENTS = "service_link_events"
_VERSIONS = "document_services"
_LAST_OFFSET = "last_service_offset"
_EVENT_SCHEMA = record(
    change_id=LONG,
    service_id=STRING,
    doc_id=STRING,
    event_type=STRING,
    changed_at=TIMESTAMP_NTZ,
)


def start(
    documents: DataFrame,
    changes: DataFrame,
    store: Store,
    interval: str | None = None,
    sink: Endpoint | None = None,
) -> StreamingQuery:
    """Start consuming the change feed, using ``documents`` as the initial snapshot.

    If ``sink`` is given, events are also published as they are derived, with contiguous offsets.
    An event invalidated by a late change is republished as withdrawn.
    """
    store.partitions[_VERSIONS] = bucket_by(store.spark, "doc_id")
    store.partitions[_LINK_EVENTS] = bucket_by(store.spark, "change_id")
    if _VERSIONS not in store.written:
        with store.commit() as tables:
            tables.replace(_VERSIONS, _extract_services(snapshot_to_states(documents)))
    versions = _extract_services(document_states(changes))
    return start_merge_stream(
        versions, store, "service_links", partial(_merge_batch, sink), interval
    )


def read(store: Tables) -> DataFrame:
    """Return the current events, one per change and service; empty before the first change."""
    return store.read(_LINK_EVENTS, create_empty_df(store.spark, _EVENT_SCHEMA))


def _extract_services(states: DataFrame) -> DataFrame:
    services = F.when(F.col("is_live"), service_ids()).otherwise(F.array())
    return states.select(
        "change_id", "changed_at", "doc_id", services.alias("services")
    )


def _merge_batch(sink: Endpoint | None, tables: Draft, batch: DataFrame) -> None:
    new_versions = get_new_records(batch, tables, _VERSIONS, "change_id")
    affected_versions = to_revisit(
        tables.read_near(_VERSIONS, new_versions), new_versions, "doc_id", "change_id"
    )
    events = _derive_link_events(
        affected_versions.unionByName(
            new_versions.withColumn("is_settled", F.lit(False))
        )
    )
    recomputed_versions = affected_versions.filter("NOT is_settled")
    run_concurrently(
        tables.spark,
        lambda: tables.append(_VERSIONS, new_versions),
        lambda: tables.upsert(_LINK_EVENTS, events, ["change_id"], recomputed_versions),
    )
    if sink:
        _publish_events(
            sink, tables, before=_derive_link_events(affected_versions), after=events
        )


def _publish_events(
    sink: Endpoint, tables: Draft, before: DataFrame, after: DataFrame
) -> None:
    new_events = after.subtract(before).withColumn("is_withdrawn", F.lit(False))
    withdrawn_events = before.subtract(after).withColumn("is_withdrawn", F.lit(True))
    numbered = with_global_row_number(
        new_events.union(withdrawn_events), ["change_id", "service_id", "event_type"]
    )
    last_offset = (
        tables.read(_LAST_OFFSET).first()[0] if _LAST_OFFSET in tables.written else 0
    )
    records = service_events(
        numbered.withColumn("msg_offset", F.col("place") + last_offset)
    )
    sink.publish(records, f"{tables.identity} service_events", tables.batch_id)
    offset_rows = [(last_offset + numbered.count(),)]
    tables.replace(
        _LAST_OFFSET,
        create_literal_df(tables.spark, record(msg_offset=LONG), offset_rows),
    )


def _derive_link_events(versions: DataFrame) -> DataFrame:
    with_previous = in_order(
        versions, "doc_id", ["change_id"], RunningColumns(previous={"had": "services"})
    )
    service_diffs = with_previous.filter("NOT is_settled").selectExpr(
        "*",
        """stack(2,
            'service.linked', array_except(services, coalesce(had, array())),
            'service.unlinked', array_except(had, services)) AS (event_type, service_ids)""",
    )
    return service_diffs.selectExpr(
        "change_id",
        "explode(service_ids) AS service_id",
        "doc_id",
        "event_type",
        "changed_at",
    )
