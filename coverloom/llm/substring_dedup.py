"""Remove every long byte substring that occurs more than once in a corpus.

The suffix index identifies suffixes that share a prefix. Only their contexts are read from the
texts, and the windows of those candidates are sorted on their full contents to find exact matches.

Texts are processed as UTF-8 bytes, and null is treated as empty. Matches never cross document
boundaries, but may overlap or occur within one document. All occurrences are removed, including
the first, so duplicate rows all end up empty.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.llm import spans
from coverloom.llm.arrays import (
    counts_to_offsets,
    chunk_batches,
    spread,
    to_utf8_buffer,
)
from coverloom.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from coverloom.llm.suffix_index import (
    MIN_REPEAT_BYTES,
    SuffixIndex,
    find_overlapping_runs,
    prefix_bytes,
    sample_suffixes,
)
from coverloom.operators.joins import lookup_join, salted_join
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import leaving_only_result, materialize, new_work_path

NUM_BATCHES = 4
MAX_GROUP_SIZE = 512

_SPAN_SCHEMA = f"doc_key {DOC_KEY_TYPE}, start bigint, end bigint"
_CONTEXTS_PER_SORT = 512


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    batches: int = NUM_BATCHES,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal repeated ``spans`` and ``kept`` bytes.

    A span may begin or end inside a multi-byte character. The corpus is indexed in ``batches``
    batches, and no task compares more than ``max_group`` contexts as a group; neither setting
    affects the result. Other columns are ignored, and empty input produces no rows.
    """
    doc_spans = repeated_spans(
        documents, _matches(documents, min_bytes, batches), min_bytes, max_group
    )
    texts = select_keyed_texts(documents).join(doc_spans, "doc_key", "left")
    return texts.withColumn("spans", spans.empty_if_null("spans")).select(
        "doc_key.doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "spans",
        spans.remove_byte_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


@leaving_only_result
def _matches(documents: DataFrame, min_bytes: int, batches: int) -> DataFrame:
    spark = documents.sparkSession
    index = SuffixIndex(spark, new_work_path(spark))
    entries = materialize(sample_suffixes(documents, min_bytes))
    for batch_id in range(batches):
        index.add(
            entries.filter(
                F.pmod(F.xxhash64("suffix.doc_key"), F.lit(batches)) == batch_id
            )
        )
    return index.matches()


@leaving_only_result
def repeated_spans(
    documents: DataFrame,
    matches: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_key`` and ``spans`` for documents with repeats, given their index matches.

    Identical contexts are marked as repeats in full, and only one copy is compared further.
    Distinct contexts are grouped by the bytes that all their windows contain. Contexts in an
    oversized group are split into shorter ones whose windows share more bytes, until in the limit
    each window is grouped by its full contents.
    """
    suffixes = matches.select("suffix.*")
    span_dfs = [suffixes.filter("lead IS NULL").drop("lead")]
    contexts = _fetch_contexts(documents, suffixes.filter("lead IS NOT NULL"))
    stride = min_bytes
    while True:
        contexts = materialize(_split_contexts(contexts, stride, min_bytes))
        distinct_contexts = materialize(
            contexts.groupBy("context", "lead", "core")
            .agg(
                F.min(F.struct("doc_key", "start")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("context", "lead", "core", "first.*", "copies")
        )
        duplicate_contexts = distinct_contexts.filter("copies > 1").select("context")
        occurrences = salted_join(
            contexts, duplicate_contexts, "context", ["doc_key", "start"], "left_semi"
        )
        duplicate_spans = occurrences.selectExpr(
            "doc_key", "start", "start + length(context) AS end"
        )
        span_dfs.append(materialize(duplicate_spans))

        group_sizes = distinct_contexts.groupBy("core").count()
        oversized_groups = materialize(
            group_sizes.filter(F.col("count") > max_group).select("core")
        )
        small_group_contexts = lookup_join(
            distinct_contexts,
            oversized_groups,
            "core",
            ["doc_key", "start"],
            "left_anti",
        )
        span_dfs.append(
            materialize(_find_repeated_spans(small_group_contexts, min_bytes))
        )
        if oversized_groups.isEmpty():
            merged_spans = spans.merge_spans("start", "end").alias("spans")
            return union_all(span_dfs).groupBy("doc_key").agg(merged_spans)
        contexts = lookup_join(
            distinct_contexts,
            oversized_groups,
            "core",
            ["doc_key", "start"],
            "left_semi",
        )
        stride = max(stride // 6, 1)


def _fetch_contexts(documents: DataFrame, suffixes: DataFrame) -> DataFrame:
    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            data, offsets = to_utf8_buffer(batch["text"])
            rows = spread(batch["places"].value_lengths().to_numpy())[0]
            start, end, lead = batch["places"].flatten().flatten()
            ranges = zip(
                *[(offsets[rows] + bound.to_numpy()).tolist() for bound in (start, end)]
            )
            contexts = pa.array([data[lo:hi] for lo, hi in ranges], pa.binary())
            columns = [batch["doc_key"].take(rows), start, lead, contexts]
            yield pa.record_batch(columns, ["doc_key", "start", "lead", "context"])

    locations = F.collect_set(F.struct("start", "end", "lead")).alias("places")
    texts = select_keyed_texts(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    matched_texts = texts.join(suffixes.groupBy("doc_key").agg(locations), "doc_key")
    return matched_texts.mapInArrow(
        extract_contexts,
        f"doc_key {DOC_KEY_TYPE}, start bigint, lead bigint, context binary",
    )


def _split_contexts(contexts: DataFrame, stride: int, width: int) -> DataFrame:
    """Split contexts so the suffix starts in the same ``stride``-byte range of all their windows.

    ``core`` hashes the bytes common to all such windows, so equal windows have the same ``core``.
    """
    max_lead = width - prefix_bytes(width)
    return (
        contexts.selectExpr("*", f"lead + {width} - length(context) AS least")
        .selectExpr(
            "*", f"explode(sequence(least - least % {stride}, lead, {stride})) AS low"
        )
        .selectExpr("*", f"least(low + {stride - 1}, {max_lead}) AS high")
        .selectExpr("*", "least(lead, high) AS first", "greatest(least, low) AS last")
        .selectExpr(
            "doc_key",
            "start + lead - first AS start",
            "first AS lead",
            f"substring(context, lead - first + 1, first - last + {width}) AS context",
            f"xxhash64(low, substring(context, lead - low + 1, low - high + {width})) AS core",
        )
    )


def _find_repeated_spans(contexts: DataFrame, width: int) -> DataFrame:
    groups = contexts.groupBy("core").agg(
        F.collect_list(F.struct("doc_key", "start", "context")).alias("pieces")
    )
    return groups.filter("size(pieces) > 1").mapInArrow(
        partial(_compare_context_batches, width=width), _SPAN_SCHEMA
    )


def _compare_context_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_offsets = counts_to_offsets(batch["pieces"].value_lengths().to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(np.diff(group_offsets // _CONTEXTS_PER_SORT)) + 1
        for group_indices in np.split(np.arange(len(batch)), split_points):
            yield _find_equal_windows(
                *batch["pieces"].take(group_indices).flatten().flatten(), width
            )


def _find_equal_windows(
    doc_keys: pa.Array, starts: pa.Array, contexts: pa.Array, width: int
) -> pa.RecordBatch:
    """Sort all ``width``-byte windows of the contexts and return spans covering the duplicates."""
    data, offsets = to_utf8_buffer(contexts)
    rows, positions = spread(np.diff(offsets) - width + 1)
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)[
        offsets[rows] + positions
    ]
    _, ranks, counts = np.unique(windows, return_inverse=True, return_counts=True)
    is_repeat = counts[ranks] > 1
    rows = rows[is_repeat]
    positions = positions[is_repeat] + starts.to_numpy()[rows]
    first, last = find_overlapping_runs(rows, positions, positions + width)
    columns = [doc_keys.take(rows[first]), positions[first], positions[last] + width]
    return pa.record_batch(columns, ["doc_key", "start", "end"])
