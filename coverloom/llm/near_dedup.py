"""Near-duplicate document detection using the weighted Jaccard similarity of word shingles.

Each shingle is weighted by its occurrence count. Signatures follow Ertl, "BagMinHash: Minwise
Hashing Algorithm for Weighted Sets" (2018). Documents that share an LSH band are compared exactly.

Case and ASCII punctuation are ignored. A text shorter than a shingle forms a single shingle, a text
without words matches only identical texts, and null is treated as empty.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverloom.llm.arrays import (
    Multisets,
    count_elements,
    mix64,
    salted_hashes,
    shingles,
    spread,
)
from coverloom.llm.similarity_classes import (
    SimilarityMeasure,
    to_duplicate_labels,
    deduplicate_by_cluster,
    similarity_classes,
)

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def weighted_minhash(
    multisets: Multisets, num_rows: int, num_hashes: int
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` values for each of ``num_rows`` multisets.

    Two signatures agree at any position with probability equal to the weighted Jaccard similarity.

    An element's weight is split into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each range
    is a Poisson process with a rate equal to its width, so a weight of w needs log w processes.
    Random bits assign each point a level within its range, and the point is accepted if the weight
    reaches that level. Each signature slot keeps its earliest point, and a process stops once its
    time has passed that of every slot.
    """
    distinct, weights = count_elements(multisets)
    element_indices, range_indices = spread(np.frexp(weights - 1)[1] + 1)
    rows = distinct.rows[element_indices]
    seeds = salted_hashes(distinct.elements[element_indices], range_indices)
    lower_bounds = (1 << range_indices) >> 1
    rates = np.maximum(lower_bounds, 1)
    levels = weights[element_indices] - lower_bounds

    min_points = np.full(num_rows * num_hashes, 2**64 - 1, np.uint64)
    last_times = np.zeros(len(seeds), np.float32)
    num_drawn = 0
    while len(seeds):
        random_bits = salted_hashes(
            seeds, np.arange(num_drawn, 2 * num_drawn + 1)[:, None]
        )
        wait_times = -np.log(((random_bits >> 40).astype(np.float32) + 1) / (2**24 + 2))
        times = last_times + np.cumsum(wait_times, axis=0) / rates.astype(np.float32)
        point_ids = mix64(random_bits) & _LOW_32_BITS_MASK
        # Positive floats sort like their bit patterns, so one minimum yields both time and id.
        points = times.view(np.uint32).astype(np.uint64) << 32 | point_ids
        slots = rows * num_hashes + (
            (random_bits & _LOW_32_BITS_MASK).view(np.int64) * num_hashes >> 32
        )
        is_accepted = (point_ids.view(np.int64) & (rates - 1)) < levels
        np.minimum.at(min_points, slots[is_accepted], points[is_accepted])

        is_active = (
            points[-1] < min_points.reshape(num_rows, num_hashes).max(axis=1)[rows]
        )
        rows = rows[is_active]
        seeds = seeds[is_active]
        rates = rates[is_active]
        levels = levels[is_active]
        last_times = times[-1, is_active]
        num_drawn = 2 * num_drawn + 1
    return (min_points & _LOW_32_BITS_MASK).reshape(num_rows, num_hashes)


def _compute_band_hashes(
    texts: pa.Array, shingle_words: int, bands: int, band_size: int
) -> tuple[Multisets, np.ndarray]:
    num_hashes = bands * band_size
    signatures = weighted_minhash(
        shingles(texts, shingle_words), len(texts), num_hashes
    )
    band_hashes = (
        salted_hashes(signatures, np.arange(num_hashes))
        .reshape(-1, band_size)
        .sum(axis=1)
    )
    return Multisets(np.repeat(np.arange(len(texts)), bands), band_hashes), np.ones(
        len(texts), np.int64
    )


def build_shingle_measure(
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 32,
    miss_rate: float = 1e-4,
) -> SimilarityMeasure:
    """Build a shingle similarity measure with the largest LSH band size ``miss_rate`` allows.

    ``miss_rate`` is the maximum false negative rate for a pair exactly at the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}."
        )
    valid_band_sizes = [
        size for size in range(1, 17) if (1 - threshold**size) ** bands <= miss_rate
    ]
    if not valid_band_sizes:
        raise ValueError(f"{bands} bands are too few for a threshold of {threshold}.")
    bucket_fn = partial(
        _compute_band_hashes,
        shingle_words=shingle_words,
        bands=bands,
        band_size=valid_band_sizes[-1],
    )
    return SimilarityMeasure(
        partial(shingles, width=shingle_words), bucket_fn, threshold
    )


def cluster_near_duplicates(
    documents: DataFrame, measure: SimilarityMeasure | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's lowest id as ``class_id``, and ``is_duplicate``.

    A cluster is a connected component of similar texts; ``measure`` defaults to
    :func:`build_shingle_measure`. Null ids sort first. Duplicate rows get the same result, and
    other columns are ignored.
    """
    return to_duplicate_labels(
        similarity_classes(documents, measure or build_shingle_measure())
    )


def drop_near_duplicates(
    documents: DataFrame, measure: SimilarityMeasure | None = None
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest id, with all of its columns."""
    return deduplicate_by_cluster(
        documents, similarity_classes(documents, measure or build_shingle_measure())
    )
