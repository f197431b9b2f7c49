"""Flatten raw JSON payloads with an unknown schema into parent/child nodes."""

import json
import sys
from collections.abc import Iterator
from itertools import batched
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from coverloom.schemas import INT, LONG, STRING, record

_NODES_PER_BATCH = 2000
_NODE_SCHEMA = record(
    staging_id=LONG,
    path=STRING,
    object_id=STRING,
    parent_id=STRING,
    relation=STRING,
    depth=INT,
    object_type=STRING,
)


def flatten_payloads(staged_df: DataFrame) -> DataFrame:
    """Return one row per JSON object with an ``objectId``, at any depth and including arrays.

    ``path`` is the object's JSON Pointer, ``relation`` is the nearest enclosing property and
    ``depth`` is the number of enclosing objects. Spark expressions cannot recurse, and one job per
    level would copy each subtree once per level, so each payload is traversed once within a task.
    """
    arrow_schema = to_arrow_schema(_NODE_SCHEMA)

    # The helpers are nested so they are serialized with the task and workers need not import them.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_payload(payload: str) -> object:
        decoder = json.JSONDecoder(parse_constant=reject_constant, parse_int=float)
        try:
            return decoder.decode(payload)
        except RecursionError:
            # The C scanner has a fixed depth limit; the pure-Python scanner's limit can be raised.
            decoder.scan_once = py_make_scanner(decoder)
            original_limit = sys.getrecursionlimit()
            sys.setrecursionlimit(original_limit + 2 * len(payload))
            try:
                return decoder.decode(payload)
            finally:
                sys.setrecursionlimit(original_limit)

    def encode_string(value: object) -> bytes | None:
        return value.encode(errors="replace") if isinstance(value, str) else None

    def iter_nodes(root: dict) -> Iterator[tuple]:
        stack = [(root, "", None, "plan", 0)]
        while stack:
            value, path, parent_id, relation, depth = stack.pop()
            if isinstance(value, list):
                for index, item in enumerate(value):
                    if isinstance(item, dict | list):
                        stack.append(
                            (item, f"{path}/{index}", parent_id, relation, depth)
                        )
                continue
            object_id = encode_string(value.get("objectId"))
            object_type = encode_string(value.get("objectType"))
            if object_id:
                yield encode_string(path), object_id, parent_id or b"", encode_string(
                    relation
                ), depth, object_type
            for key, child in value.items():
                if isinstance(child, dict | list):
                    escaped_key = key.replace("~", "~0").replace("/", "~1")
                    stack.append(
                        (child, f"{path}/{escaped_key}", object_id, key, depth + 1)
                    )

    def iter_node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for staging_id, payload in zip(batch[0].to_pylist(), batch[1], strict=True):
                try:
                    root = parse_payload(payload.as_py() or "")
                except ValueError:
                    continue
                if isinstance(root, dict):
                    yield from ((staging_id, *node) for node in iter_nodes(root))

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in batched(iter_node_rows(batches), _NODES_PER_BATCH):
            yield pa.record_batch(list(zip(*nodes, strict=True)), schema=arrow_schema)

    return staged_df.select("staging_id", "plan_data").mapInArrow(
        flatten_batches, _NODE_SCHEMA
    )
