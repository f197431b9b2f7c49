"""Helpers for starting checkpointed streams that resume without losing or duplicating output.

Every ``start`` function in this package takes a trigger ``interval`` such as ``"30 seconds"``.
Without one, the stream processes all available data and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coverloom.sources.endpoints import Endpoint
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Store


def start_merge_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
    aggregates: bool = False,
) -> StreamingQuery:
    """Commit each micro-batch to a store exactly once.

    The checkpoint is kept inside the store, because the batch ids in both must stay in sync. Set
    ``aggregates`` for a streaming aggregation, whose groups are kept in Spark's state store and
    whose batches contain the updated groups. Such a batch must be evaluated exactly once, even if
    it is already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_batch(name, batch_id):
            with store.commit(name, batch_id) as tables:
                merge_batch(tables, materialize(batch_df) if aggregates else batch_df)
        elif aggregates:
            batch_df.write.save(format="noop", mode="append")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return _start_query(writer, f"{store.root}/_checkpoints/{name}", interval)


def start_append_stream(
    stream_df: DataFrame, sink: Endpoint, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to a sink, with exactly-once delivery for file sinks."""
    writer = stream_df.writeStream.format(sink.format).options(**sink.options)
    return _start_query(
        writer.option("path", sink.path) if sink.path else writer, checkpoint, interval
    )


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
