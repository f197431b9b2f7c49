"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast as a set, and every document
window is looked up in it. Candidate matches are verified by joining to the benchmark on window text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text
has no words. A benchmark item with at least one word but less than a full window counts as one window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.llm import spans
from coverloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    make_window_hasher,
    chunk_batches,
    tokenize_words,
    spread,
    word_windows,
)
from coverloom.llm.documents import (
    DOC_KEY_TYPE,
    pack_keyed_rows,
    select_keyed_texts,
    unpack_row_columns,
)
from coverloom.operators.joins import lookup_join
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import leaving_only_result, materialize

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

_MATCH_SCHEMA = (
    "struct<first: bigint, last: bigint, start: bigint, end: bigint, words: binary>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Compute the overlap between each row of ``documents`` and ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids``
    (sorted non-null strings) and ``spans`` (UTF-8 byte ranges). Duplicate rows each get a result,
    other columns are ignored, and an empty benchmark produces no matches. A benchmark with more
    windows than ``max_broadcast_hashes`` is broadcast in shards, with one document scan per shard.
    """
    contamination = _compute_contamination(
        documents, benchmark, window, max_broadcast_hashes
    )
    return contamination.select(
        "doc_key.doc_id", "n_words", "n_hit", "item_ids", "spans"
    )


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that share a window with the benchmark and return the rest unchanged."""
    return _join_contaminated_spans(documents, benchmark, window, "left_anti").select(
        "row.*"
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with contaminated spans removed from ``text``. Nulls are preserved."""
    text = F.col("row.text")
    cleaned_text = spans.remove_byte_spans(text, F.col("spans")).cast("string")
    columns = unpack_row_columns(
        documents, text=F.when(F.isnull("spans"), text).otherwise(cleaned_text)
    )
    return _join_contaminated_spans(documents, benchmark, window, "left").select(
        columns
    )


def _join_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int, how: str
) -> DataFrame:
    contamination = _compute_contamination(
        documents, benchmark, window, MAX_BROADCAST_HASHES
    )
    contaminated_spans = (
        contamination.where("n_hit > 0").select("doc_key", "spans").distinct()
    )
    return lookup_join(
        pack_keyed_rows(documents), contaminated_spans, "doc_key", ["doc_key"], how
    )


@leaving_only_result
def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, max_hashes: int
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = materialize(
        items.mapInArrow(
            partial(_hash_benchmark_windows, width=window),
            "item_id string, words binary, length bigint, hash bigint",
        )
        .groupBy("words", "length", "hash")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    num_windows, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    num_shards = num_windows // max_hashes + 1
    scans = [
        _scan(
            documents,
            windows.where(F.pmod("hash", F.lit(num_shards)) == shard),
            lengths,
        )
        for shard in range(num_shards)
    ]

    candidates = union_all(scans).select("doc_key", F.inline("hits"))
    verified = lookup_join(
        candidates, windows.select("words", "item_ids"), "words", ["doc_key"], "inner"
    )
    matches_by_doc = verified.groupBy("doc_key").agg(
        spans.total_length(spans.merge_spans("first", "last")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        spans.merge_spans("start", "end").alias("spans"),
    )
    all_docs = scans[0].select("doc_key", "n_words")
    return all_docs.join(matches_by_doc, "doc_key", "left").withColumns(
        {
            "n_hit": F.zeroifnull("n_hit"),
            "item_ids": F.coalesce("item_ids", F.array()),
            "spans": spans.empty_if_null("spans"),
        }
    )


def _scan(
    documents: DataFrame, benchmark_windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return each document's word count and its windows whose hash appears in ``benchmark_windows``."""
    hashes = benchmark_windows.select("hash").distinct().toArrow()["hash"].to_numpy()
    broadcast_hashes = documents.sparkSession.sparkContext.broadcast(hashes)
    scanned = select_keyed_texts(documents).mapInArrow(
        partial(_find_window_matches, hashes=broadcast_hashes, lengths=lengths),
        f"doc_key {DOC_KEY_TYPE}, n_words bigint, hits array<{_MATCH_SCHEMA}>",
    )
    try:
        return materialize(scanned)
    finally:
        broadcast_hashes.destroy()


def _extract_window_texts(
    words: TokenizedTexts, first_word: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    byte_ranges = zip(
        words.starts[first_word].tolist(), words.ends[first_word + lengths - 1].tolist()
    )
    return pa.array(
        [b" ".join(words.data[start:end].split()) for start, end in byte_ranges],
        pa.binary(),
    )


def _hash_benchmark_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = tokenize_words(batch["text"])
        row_ids, first_word, lengths = word_windows(words, width)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(row_ids),
                "words": _extract_window_texts(words, first_word, lengths),
                "length": lengths,
                "hash": make_window_hasher(words.hashes)(first_word, lengths).view(
                    np.int64
                ),
            }
        )


def _find_window_matches(
    batches: Iterator[pa.RecordBatch], hashes: Broadcast, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    hash_index = pd.Index(hashes.value)
    for batch in chunk_batches(batches):
        words = tokenize_words(batch["text"])
        word_counts = np.diff(words.first)
        hash_windows = make_window_hasher(words.hashes)
        row_ids, positions = spread(word_counts)
        is_match = np.zeros((len(row_ids), len(lengths)), bool)
        for length_index, length in enumerate(lengths):
            valid_starts = np.flatnonzero(positions + length <= word_counts[row_ids])
            match_indices = hash_index.get_indexer(
                hash_windows(valid_starts, length).view(np.int64)
            )
            is_match[valid_starts[match_indices >= 0], length_index] = True

        first_word, length_indices = np.nonzero(is_match)
        match_lengths = np.array(lengths, np.int64)[length_indices]
        text_offsets = words.bounds[row_ids[first_word]]
        matches = pa.record_batch(
            {
                "first": positions[first_word],
                "last": positions[first_word] + match_lengths,
                "start": words.starts[first_word] - text_offsets,
                "end": words.ends[first_word + match_lengths - 1] - text_offsets,
                "words": _extract_window_texts(words, first_word, match_lengths),
            }
        )
        matches_by_doc = to_list_array(
            row_ids[first_word], matches.to_struct_array(), len(batch)
        )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "n_words": word_counts,
                "hits": matches_by_doc,
            }
        )
