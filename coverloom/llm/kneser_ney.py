"""Interpolated Kneser-Ney character models, stored as sorted hash arrays.

An n-gram is ``NGRAM_ORDER`` symbols packed into 64 bits, with the last symbol in the lowest bits.
A symbol encodes a lowercase letter, or is 0 for a run of non-letter characters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverloom.llm.arrays import mix64, counts_to_offsets, to_utf8_buffer

NGRAM_ORDER = 4
SYMBOL_BITS = 64 // NGRAM_ORDER
DISCOUNT_RANGE = 0.1, 0.9

# Sorted key hashes and their corresponding values.
HashLookup = tuple[np.ndarray, np.ndarray]
# One entry per order, starting at 1: discounted n-gram probabilities and context backoff weights.
CharacterModel = list[tuple[HashLookup, HashLookup]]


class NGrams(NamedTuple):
    """The concatenated n-grams of a batch of texts, with the offsets that delimit each text."""

    values: np.ndarray
    bounds: np.ndarray


def build_symbol_table() -> np.ndarray:
    """Map every code point to a symbol. Letters outside the BMP can collide with other letters."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    symbols = code_points % (2**SYMBOL_BITS - 1) + 1
    return (symbols * np.char.isalpha(code_points.view("U1"))).astype(np.uint16)


def extract_char_ngrams(texts: pa.Array, symbol_table: np.ndarray) -> NGrams:
    """Extract one n-gram per letter and per word ending. Texts without letters yield none."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(" " * (NGRAM_ORDER - 1), lowered, " ", "")
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    symbols = symbol_table[
        np.frombuffer(to_utf8_buffer(padded)[0].decode().encode("utf-32-le"), np.uint32)
    ]

    is_scored = symbols != 0
    is_scored[1:] |= symbols[:-1] != 0
    keep_mask = is_scored.copy()
    keep_mask[offsets[:-1, None] + np.arange(NGRAM_ORDER - 1)] = True
    packed = symbols[keep_mask].astype(">u2")
    ngrams = np.ndarray(
        len(packed) - NGRAM_ORDER + 1, ">u8", packed, strides=packed.itemsize
    )
    counts = np.add.reduceat(is_scored, offsets[:-1], dtype=np.int64)
    return NGrams(
        ngrams.astype(np.uint64)[is_scored[keep_mask][NGRAM_ORDER - 1 :]],
        counts_to_offsets(counts),
    )


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (SYMBOL_BITS * length) - 1)


def _build_hash_lookup(keys: np.ndarray, values: np.ndarray) -> HashLookup:
    hashes = mix64(keys)
    sort_order = np.argsort(hashes)
    return hashes[sort_order], values[sort_order].astype(np.float32)


def _lookup_values(lookup: HashLookup, keys: np.ndarray, default: float) -> np.ndarray:
    (hashes, values), key_hashes = lookup, mix64(keys)
    indices = np.minimum(np.searchsorted(hashes, key_hashes), len(hashes) - 1)
    return np.where(hashes[indices] == key_hashes, values[indices], default)


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate a model from n-gram counts. ``ngrams`` may contain duplicates.

    Lower orders use continuation counts (the number of distinct symbols that precede an n-gram)
    instead of occurrence counts.
    """
    model = []
    for order in range(NGRAM_ORDER, 0, -1):
        ngrams, ngram_indices = np.unique(
            _ngram_suffix(ngrams, order), return_inverse=True
        )
        counts = np.bincount(ngram_indices, counts if order == NGRAM_ORDER else None)
        n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), *DISCOUNT_RANGE)
        contexts, context_indices = np.unique(
            ngrams >> SYMBOL_BITS, return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        distinct_counts = np.bincount(context_indices)
        discounted_probs = _build_hash_lookup(
            ngrams, (counts - discount) / totals[context_indices]
        )
        model.insert(
            0,
            (
                discounted_probs,
                _build_hash_lookup(contexts, discount * distinct_counts / totals),
            ),
        )
    return model


def compute_surprisal(model: CharacterModel, ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
    probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
    for order, (discounted_probs, backoff_weights) in enumerate(model, 1):
        suffixes = _ngram_suffix(ngrams, order)
        probability *= _lookup_values(backoff_weights, suffixes >> SYMBOL_BITS, 1.0)
        probability += _lookup_values(discounted_probs, suffixes, 0.0)
    return -np.log2(probability)
