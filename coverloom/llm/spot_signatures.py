"""Fingerprint prose while ignoring surrounding boilerplate such as menus and lists.

Stop words indicate prose and serve as anchors. A spot signature is an anchor plus the chain of
content words after it, and a fingerprint is the multiset of a text's signatures, as in Theobald,
Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008).

Case and ASCII punctuation are ignored. A text without signatures falls back to word shingles, and
a text without words to its own hash, so no fingerprint is empty. Null is treated as empty.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.llm.arrays import (
    Multisets,
    multisets_to_sets,
    merge_multisets,
    to_list_array,
    mix64,
    make_window_hasher,
    salted_hashes,
    shingles,
    chunk_batches,
    chunk_slices,
    tokenize_words,
    spread,
)
from coverloom.llm.similarity_classes import (
    SimilarityMeasure,
    to_duplicate_labels,
    similarity_classes,
)

# Articles and the most common auxiliaries and connectives in English, French, German and Spanish.
ANCHOR_WORDS = (
    *"a an and are be can do had has have is of that the to was were will".split(),
    *"de des du est et la le les que sont un une".split(),
    *"das dem den der die ein eine ist sind und von".split(),
    *"del el es las los una y".split(),
)
CHAIN_WORDS = 3

_SIGNATURE_BITS = 48
_NUM_COUNTERS = 2**18
_COUNTERS_PER_ROW = 32
_EPSILON = 1e-9


def spot_signatures(
    texts: pa.Array, anchors: Sequence[str] = ANCHOR_WORDS, chain: int = CHAIN_WORDS
) -> Multisets:
    """Compute signatures for a batch of texts. Chains skip anchors and stop at the text's end."""
    words = tokenize_words(pc.utf8_lower(texts))
    anchor_hashes = tokenize_words(pc.utf8_lower(pa.array(anchors, pa.string()))).hashes
    is_anchor = pc.is_in(words.hashes, pa.array(anchor_hashes)).to_numpy(
        zero_copy_only=False
    )
    anchor_indices = np.flatnonzero(is_anchor)
    content_indices = np.flatnonzero(~is_anchor)

    rows = np.searchsorted(words.first, anchor_indices, "right") - 1
    starts = anchor_indices - np.arange(len(anchor_indices))
    lengths = np.minimum(
        np.searchsorted(content_indices, words.first)[rows + 1] - starts, chain
    )
    rows, anchor_indices, starts, lengths = np.stack(
        [rows, anchor_indices, starts, lengths]
    )[:, lengths > 0]
    chain_hashes = make_window_hasher(words.hashes[content_indices])(starts, lengths)

    fallback_rows = np.setdiff1d(np.arange(len(texts)), rows)
    fallback_shingles = shingles(texts.take(fallback_rows), chain)
    signatures = Multisets(rows, mix64(chain_hashes + words.hashes[anchor_indices]))
    return merge_multisets(
        signatures,
        Multisets(fallback_rows[fallback_shingles.rows], fallback_shingles.elements),
    )


def fingerprint(
    text: Column | str, anchors: Sequence[str] = ANCHOR_WORDS, chain: int = CHAIN_WORDS
) -> Column:
    """Return a text's signatures as a sorted array of hashes, with a distinct hash per repeat."""

    def hash_signatures(texts: pa.Array) -> pa.Array:
        rows, elements = multisets_to_sets(spot_signatures(texts, anchors, chain))
        return to_list_array(
            rows, (elements >> (64 - _SIGNATURE_BITS)).view(np.int64), len(texts)
        )

    @F.arrow_udf("array<bigint>")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_signatures(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    return F.sort_array(signatures(F.make_valid_utf8(text)))


def fingerprint_to_hex(fingerprints: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(fingerprints, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return two fingerprints' multiset Jaccard, or 0 if their lengths rule out ``threshold``."""
    sizes = F.size(left), F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    passes_length_filter = F.least(*sizes) >= (threshold - _EPSILON) * F.greatest(
        *sizes
    )
    return F.when(
        passes_length_filter,
        intersection_size / (sizes[0] + sizes[1] - intersection_size),
    ).otherwise(0.0)


def match_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    anchors: Sequence[str] = ANCHOR_WORDS,
    chain: int = CHAIN_WORDS,
) -> DataFrame:
    """Cluster documents transitively by fingerprint similarity.

    Returns each row's ``doc_id``, ``class_id`` and ``is_duplicate``. No pair with a
    :func:`jaccard_similarity` of at least ``threshold`` is missed. Documents are partitioned by
    fingerprint length, and within a partition indexed by just enough of their rarest signatures
    that any two similar documents must share some (prefix filtering). ``class_id`` is the lowest
    id in the cluster, nulls first. Duplicate rows get the same result, and other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}."
        )
    to_bags = partial(spot_signatures, anchors=anchors, chain=chain)
    counters = documents.sparkSession.sparkContext.broadcast(
        _count_document_frequencies(documents, to_bags)
    )
    to_buckets = partial(
        _build_index_keys,
        to_bags=to_bags,
        counters=counters,
        least=threshold - _EPSILON,
    )
    return to_duplicate_labels(
        similarity_classes(documents, SimilarityMeasure(to_bags, to_buckets, threshold))
    )


def _counter_index(elements: np.ndarray) -> np.ndarray:
    return elements.view(np.int64) & (_NUM_COUNTERS - 1)


def _count_document_frequencies(
    documents: DataFrame, to_bags: Callable[[pa.Array], Multisets]
) -> np.ndarray:
    """Estimate each signature's document frequency using a fixed number of hashed counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in chunk_batches(batches):
            np.add.at(
                counters,
                _counter_index(multisets_to_sets(to_bags(batch["text"])).elements),
                1,
            )
        counter_matrix = counters.reshape(-1, _COUNTERS_PER_ROW)
        nonzero_rows = np.flatnonzero(counter_matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counter_matrix[nonzero_rows].T.copy()],
            ["row", *counter_cols],
        )

    counter_cols = [f"counter_{i}" for i in range(_COUNTERS_PER_ROW)]
    texts = documents.select(F.make_valid_utf8("text").alias("text"))
    schema = ", ".join(f"{name} bigint" for name in ["row", *counter_cols])
    partial_counts = texts.mapInArrow(count_partition, schema)
    sums = (
        partial_counts.groupBy("row")
        .sum(*counter_cols)
        .toArrow()
        .to_pandas()
        .to_numpy(np.int64)
    )
    counters = np.zeros(
        (_NUM_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.int64
    )
    counters[sums[:, 0]] = sums[:, 1:]
    return counters.ravel()


def _build_index_keys(
    texts: pa.Array,
    to_bags: Callable[[pa.Array], Multisets],
    counters: Broadcast,
    least: float,
) -> tuple[Multisets, np.ndarray]:
    """Return each text's index keys and the minimum number of them that a match must share.

    The rarest signatures are indexed in the text's own length partition and in those of longer
    potential matches. The indexed prefix extends a few signatures beyond the number that a match
    may lack, so a match must share at least that many. Unrelated texts often share one signature,
    but rarely that many.
    """

    def prefix_extension(size: np.ndarray) -> np.ndarray:
        return 2 + size // 20

    rows, elements = multisets_to_sets(to_bags(texts))
    elements = elements[
        np.lexsort([elements, counters.value[_counter_index(elements)], rows])
    ]
    sizes = np.bincount(rows)
    min_overlap = np.ceil(least * sizes).astype(np.int64)
    is_indexed = (
        spread(sizes)[1] < (sizes - min_overlap + prefix_extension(sizes))[rows]
    )
    rows = rows[is_indexed]
    elements = elements[is_indexed]

    own_partition = np.frexp(sizes)[1]
    max_partition = np.frexp(sizes / least)[1]
    entry_indices, partition_offsets = spread((max_partition - own_partition + 1)[rows])
    keys = salted_hashes(
        elements[entry_indices], own_partition[rows[entry_indices]] + partition_offsets
    )
    return Multisets(rows[entry_indices], keys), np.minimum(
        prefix_extension(min_overlap), min_overlap
    )
