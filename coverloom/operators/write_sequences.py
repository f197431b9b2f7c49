"""Resolution of each plan's conditional writes into applied and rejected ones.

A write applies if its ETag matches the state left by the previous write, so this requires a
sequential scan. A regular plan is scanned as a single *segment*, identified by the ``stretch``
column. A hot plan's writes are split into equal-sized segments, regardless of their content, and
all segments are scanned in parallel:

1. A segment's start state is initially unknown, so the scan synchronizes at a DELETE, or at a write
   whose ETag matches the preceding body. It emits its end state (``handed_on``) if that changed.
2. Each segment is rescanned from the last end state emitted before it, and again whenever that
   start state changes.

The first segment is correct after one such pass and each further pass finalizes at least one more,
so the result is exact. Stale writes emit no end state, and multiple passes are needed only if a
chain of appends spans several segments, or a chain of replacements never applies.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from coverloom.functions.plan import (
    ETAG_LENGTH,
    ETAG_SEPARATOR,
    serialize_plan_header,
    link_texts,
)
from coverloom.operators.ordering import range_partition_blocks
from coverloom.operators.skew import transform_with_skew_split
from coverloom.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ, record
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import materialize

_SEGMENT_KEY = ["target_id", "stretch"]
_REQUEST_FIELDS = {
    "request_id": LONG,
    "received_at": TIMESTAMP_NTZ,
    "http_method": STRING,
    "etag": STRING,
}
_WRITE_FIELDS = {"target_id": STRING, "stretch": INT, **_REQUEST_FIELDS}
# Plan state tracked by the scan. A null head means that the plan does not exist.
_CONTENT_SCHEMA = record(
    base_id=LONG, head=STRING, link_ids=ArrayType(STRING), link_texts=ArrayType(STRING)
)
_DECISION_SCHEMA = record(
    **_WRITE_FIELDS,
    is_applied=BOOLEAN,
    base_id=LONG,
    added=ArrayType(INT),
    tag=STRING,
    services_count=INT,
    handed_on=_CONTENT_SCHEMA,
)


def resolve_writes(writes: DataFrame) -> DataFrame:
    """Compute ``is_applied`` and the resulting ``tag`` and ``services_count`` per valid write.

    ``base_id`` is the request that last created or replaced the plan, and ``added`` holds the
    positions of the links that a PATCH appended, or is null if there were none.
    """
    link_ids = "plan.linked_plan_services.object_id"
    content = F.struct(
        "request_id", serialize_plan_header("plan"), link_ids, link_texts("plan")
    )
    texts = writes.select(
        "target_id", *_REQUEST_FIELDS, content.cast(_CONTENT_SCHEMA).alias("content")
    )
    return transform_with_skew_split(
        texts, "target_id", _resolve_unsegmented, _resolve_hot_keys
    ).drop("handed_on")


def _resolve_unsegmented(texts: DataFrame) -> DataFrame:
    return materialize(_scan(texts.withColumn("stretch", F.lit(None).cast(INT))))


def _resolve_hot_keys(texts: DataFrame) -> DataFrame:
    writes_df = range_partition_blocks(
        texts, ["target_id", "request_id"]
    ).withColumnRenamed("_block", "stretch")
    scanned_df = materialize(_scan(writes_df))
    start_states_df = changed_df = materialize(_get_segment_start_states(scanned_df))
    while not changed_df.isEmpty():
        # There are at most two segments per block, so their keys are small enough to broadcast.
        keys_df = F.broadcast(changed_df.select(_SEGMENT_KEY))
        rescanned_df = _scan(
            union_all([changed_df, writes_df.join(keys_df, _SEGMENT_KEY, "left_semi")])
        )
        scanned_df = materialize(
            scanned_df.join(keys_df, _SEGMENT_KEY, "left_anti").unionByName(
                rescanned_df
            )
        )
        previous_states_df = start_states_df
        start_states_df = materialize(_get_segment_start_states(scanned_df))
        changed_df = materialize(start_states_df.subtract(previous_states_df))
    return scanned_df.where("request_id IS NOT NULL")


def _get_segment_start_states(scanned_df: DataFrame) -> DataFrame:
    """Return each segment's start ``content``: the last end state emitted by an earlier segment."""
    window = Window.partitionBy("target_id").orderBy("stretch")
    content = F.last("handed_on", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return scanned_df.where("request_id IS NULL").select(
        *_SEGMENT_KEY, content.alias("content")
    )


def _scan(texts: DataFrame) -> DataFrame:
    """Resolve the writes of each segment in request order.

    A row with a null ``request_id`` holds the segment's start state in the input and its end state
    in the output.
    """
    arrow_schema = to_arrow_schema(_DECISION_SCHEMA)

    # These are nested so that they are serialized with the task and workers need not import them.
    class StoredPlan:
        def __init__(self, content: dict):
            self.base_id = content["base_id"]
            self.head = content["head"]
            self.known = set()
            self.link_ids = []
            self.texts = []
            self.tag = None
            self.digest = hashlib.md5(self.head.encode(), usedforsecurity=False)
            self.append(content)

        def append(self, content: dict) -> list[int]:
            ids = content["link_ids"] or []
            new_positions = [
                pos for pos, link_id in enumerate(ids) if link_id not in self.known
            ]
            new_texts = [content["link_texts"][pos] for pos in new_positions]
            self.known.update(ids)
            self.link_ids += [ids[pos] for pos in new_positions]
            self.texts += new_texts
            self.digest.update(
                "".join(ETAG_SEPARATOR + text for text in new_texts).encode()
            )
            self.tag = self.digest.hexdigest()[:ETAG_LENGTH]
            return new_positions

        def content(self) -> tuple:
            return self.base_id, self.head, self.link_ids, self.texts

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            write_columns = batch.select(list(_WRITE_FIELDS)).to_pydict().values()
            yield from zip(*write_columns, batch["content"], strict=True)

    def resolve_segment(
        target_id: str, segment_id: int | None, rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        state = None
        is_state_known = segment_id is None
        is_changed = False
        for *write, content in rows:
            request_id, _, method, etag = write[2:]
            if state is None:
                is_applied = method == "POST" and is_state_known
            else:
                is_applied = method == "DELETE" or (
                    method != "POST" and etag == state.tag
                )

            if request_id is None or (
                method in ("POST", "PUT") and (is_applied or not is_state_known)
            ):
                full_plan = content.as_py()
                state = (
                    StoredPlan(full_plan) if full_plan and full_plan["head"] else None
                )
            base_id = state and state.base_id
            added_positions = (
                state.append(content.as_py())
                if is_applied and method == "PATCH"
                else None
            )
            if method == "DELETE":
                state = None
            is_changed |= (
                bool(added_positions)
                or method == "DELETE"
                or (is_applied and method != "PATCH")
            )
            is_state_known |= is_applied or method in (None, "DELETE")
            if request_id is not None:
                tag_and_count = (state.tag, len(state.texts)) if state else (None, None)
                yield *write, is_applied, base_id, added_positions or None, *tag_and_count, None
        if segment_id is not None:
            end_state = state.content() if state else (None,) * len(_CONTENT_SCHEMA)
            yield target_id, segment_id, *[None] * (len(arrow_schema) - 3), (
                end_state if is_changed else None
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = groupby(iter_rows(batches), lambda row: row[:2])
        decisions = (
            row
            for segment_key, rows in segments
            for row in resolve_segment(*segment_key, rows)
        )
        for rows in batched(decisions, 10_000):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    partitioned_df = texts.select(*_WRITE_FIELDS, "content").repartition(*_SEGMENT_KEY)
    return partitioned_df.sortWithinPartitions(*_SEGMENT_KEY, "request_id").mapInArrow(
        scan_partition, _DECISION_SCHEMA
    )
