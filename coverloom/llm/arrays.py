"""Vectorized byte, tokenization and hashing utilities for processing Arrow text batches on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

# Lowercases A-Z, keeps a-z, digits and non-ASCII bytes, and maps every other byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
# Added to each row's size when chunking, to bound the row count of chunks with very short texts.
_ROW_OVERHEAD_BYTES = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def salted_hashes(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash the values with an independent hash function for each integer in ``salts``."""
    return mix64(values + (salts + 1).astype(np.uint64) * np.uint64(GOLDEN_GAMMA))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def to_list_array(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. The values must be sorted by ``row_ids``."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_ids, minlength=row_count)), values
    )


def chunk_slices(texts: pa.Array, max_bytes: int = 2**19) -> Iterator[slice]:
    """Split a batch at row boundaries so that memory scales with the longest text, not the batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to its ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    block_counts = np.maximum((ends - starts + 7) >> 3, 1)
    range_ids, block_indices = spread(block_counts)
    positions = starts[range_ids] + 8 * block_indices
    excess_bits = 8 * np.maximum(positions + 8 - ends[range_ids], 0)
    block_hashes = salted_hashes(
        sliding_uint64(data)[positions] << excess_bits.astype(np.uint64), block_indices
    )
    return np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1]) + (
        ends - starts
    ).astype(np.uint64)


def make_window_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that computes rolling hashes over ``hashes`` from window starts and lengths."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(GOLDEN_GAMMA, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return lambda starts, lengths: mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


class TokenizedTexts(NamedTuple):
    """Texts tokenized into words, which are runs of ASCII letters, digits and non-ASCII characters.

    ``data`` holds the concatenated texts at offsets ``bounds``, with A-Z lowercased and separators
    replaced by spaces. Text ``i`` contains the words in the range ``first[i]:first[i + 1]``.
    """

    data: bytes
    bounds: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words and hash each word."""
    data, offsets = to_utf8_buffer(texts)
    data = data.translate(_WORD_TRANSLATION_TABLE)
    in_word = np.frombuffer(b" " + data + b" ", np.uint8) != 32
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    first_word = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data, offsets, first_word, starts, ends, hash_ranges(data, starts, ends)
    )


def word_windows(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and length of every sliding window of ``width`` words.

    A text with at least one but fewer than ``width`` words produces a single window.
    """
    word_counts = np.diff(words.first)
    row_ids, positions = spread(np.maximum(word_counts - width + 1, word_counts > 0))
    return (
        row_ids,
        words.first[row_ids] + positions,
        np.minimum(word_counts, width)[row_ids],
    )


class Multisets(NamedTuple):
    """One multiset of hashes per text, stored as ``elements`` sorted by their row index in ``rows``."""

    rows: np.ndarray
    elements: np.ndarray


def merge_multisets(*multisets: Multisets) -> Multisets:
    """Return the multiset sum of the inputs for each text."""
    row_ids, elements = (
        np.concatenate(column) for column in zip(*multisets, strict=True)
    )
    order = np.argsort(row_ids, kind="stable")
    return Multisets(row_ids[order], elements[order])


def shingles(texts: pa.Array, width: int) -> Multisets:
    """Hash each shingle of ``width`` lowercased words. A text with no words is its own single shingle."""
    words = tokenize_words(pc.utf8_lower(texts))
    row_ids, starts, lengths = word_windows(words, width)
    wordless_rows = np.flatnonzero(np.diff(words.first) == 0)
    text_hashes = hash_ranges(*_get_byte_ranges(texts, wordless_rows))
    return merge_multisets(
        Multisets(row_ids, make_window_hasher(words.hashes)(starts, lengths)),
        Multisets(wordless_rows, text_hashes),
    )


def _get_byte_ranges(
    texts: pa.Array, row_ids: np.ndarray
) -> tuple[bytes, np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    return data, offsets[row_ids], offsets[row_ids + 1]


def count_elements(multisets: Multisets) -> tuple[Multisets, np.ndarray]:
    """Return each text's distinct elements in ascending order, along with their counts."""
    elements = multisets.elements.copy()
    for start, end in pairwise(counts_to_offsets(np.bincount(multisets.rows)).tolist()):
        elements[start:end].sort()
    is_first = np.diff(multisets.rows, prepend=-1) != 0
    is_first[1:] |= elements[1:] != elements[:-1]
    starts = np.flatnonzero(is_first)
    return Multisets(multisets.rows[starts], elements[starts]), np.diff(
        starts, append=len(elements)
    )


def multisets_to_sets(multisets: Multisets) -> Multisets:
    """Salt each element with its occurrence index so that set Jaccard equals multiset Jaccard."""
    distinct, counts = count_elements(multisets)
    element_indices, occurrence_indices = spread(counts)
    return Multisets(
        multisets.rows,
        salted_hashes(distinct.elements[element_indices], occurrence_indices),
    )
