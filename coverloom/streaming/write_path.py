"""The write path: validate requests, apply them in order, store the result and publish it.

The store holds the ``collection``, one row per request in ``request_outcomes``, and the
``rejected_requests`` with their violations. Requests must arrive in ``request_id`` order across
micro-batches; order within a micro-batch does not matter. Redelivered requests are skipped. An
out-of-order request fails the stream, because later requests were already processed without it.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.operators.ordering import first_per_key_in_place, filter_from_batch_start
from coverloom.operators.replay import replay_parsed_requests
from coverloom.operators.requests import deduplicate_by_plan_id, parse_requests
from coverloom.schemas import INT, LONG, STRING, record
from coverloom.session import run_concurrently, configure
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.runner import start_merge_stream

COLLECTION = "collection"
OUTCOMES = "request_outcomes"
REJECTED = "rejected_requests"
_LAST_REQUEST = "last_request"
_OUTCOME_SCHEMA = record(
    request_id=LONG, target_id=STRING, outcome=STRING, services_count=INT
)


class Publisher(NamedTuple):
    """An encoder from ``operators.encoding`` paired with the sink for its messages."""

    envelope: Callable[[DataFrame], DataFrame]
    sink: Endpoint

    def publish(self, changes: DataFrame, tables: Draft) -> None:
        """Encode and publish the changes of the batch being committed."""
        writer_id = f"{tables.identity} {self.envelope.__name__}"
        self.sink.publish(self.envelope(changes), writer_id, tables.batch_id)


def bootstrap_collection(documents: DataFrame, store: Store) -> None:
    """Initialize a new store's collection with the oldest document for each plan id."""
    if COLLECTION not in store.written:
        store.partitions[COLLECTION] = bucket_by(store.spark, "object_id")
        with store.commit() as tables:
            tables.replace(
                COLLECTION, deduplicate_by_plan_id(documents, first_per_key_in_place)
            )


def start(
    requests: DataFrame,
    store: Store,
    publishers: Sequence[Publisher],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of requests to a bootstrapped store and publish each applied change."""
    configure(requests.sparkSession)
    return start_merge_stream(
        requests, store, "write_path", partial(_apply, publishers), interval
    )


def read_outcomes(store: Tables) -> DataFrame:
    """Return the outcome of every request processed so far."""
    return store.read(OUTCOMES, create_empty_df(store.spark, _OUTCOME_SCHEMA))


def _filter_unprocessed_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    last_request_id = (
        tables.read(_LAST_REQUEST).first()[0]
        if _LAST_REQUEST in tables.written
        else None
    )
    if last_request_id is None:
        return requests
    stale_ids = materialize(
        requests.filter(F.col("request_id") <= last_request_id).select("request_id")
    )
    if not stale_ids.isEmpty():
        processed_requests = filter_from_batch_start(
            tables.read(OUTCOMES), stale_ids, "request_id"
        )
        if late_request := stale_ids.join(
            processed_requests, "request_id", "left_anti"
        ).first():
            raise ValueError(
                f"Request {late_request[0]} is out of order: {last_request_id} is answered already."
            )
    return requests.filter(F.col("request_id") > last_request_id)


def _apply(publishers: Sequence[Publisher], tables: Draft, requests: DataFrame) -> None:
    """Apply a micro-batch of requests and publish the resulting changes.

    Messages are published before the commit. A retried batch produces identical messages.
    """
    parsed_requests = materialize(
        parse_requests(_filter_unprocessed_requests(tables, requests))
    )
    stored_documents = tables.read_near(
        COLLECTION, parsed_requests.selectExpr("target_id AS object_id")
    )
    replay_result = replay_parsed_requests(stored_documents, parsed_requests)
    request_ids = parsed_requests.select("request_id")
    last_request_df = (
        tables.read(_LAST_REQUEST, request_ids)
        .union(request_ids)
        .agg(F.max("request_id").alias("request_id"))
    )

    def upsert_and_publish() -> None:
        changes = materialize(replay_result.changes())
        documents = replay_result.changed_documents(changes)
        run_concurrently(
            tables.spark,
            partial(
                tables.upsert,
                COLLECTION,
                documents,
                ["object_id"],
                replay_result.changed_ids(),
            ),
            *[partial(publisher.publish, changes, tables) for publisher in publishers],
        )

    run_concurrently(
        tables.spark,
        upsert_and_publish,
        lambda: tables.append(OUTCOMES, replay_result.outcomes()),
        lambda: tables.append(REJECTED, replay_result.rejected()),
        lambda: tables.replace(_LAST_REQUEST, last_request_df),
    )
