"""Fuzzy hashing of 23-bit words with the perfect (23, 12, 7) Golay code.

Every word is within Hamming distance 3 of exactly one codeword. If two words differ in at most two bits, some
intermediate word is within distance 1 of both, so its codeword is within distance 4 of both. List decoding with
radius 4, which yields either one or six codewords, therefore gives any two such words a common hash key.
"""

from __future__ import annotations

import itertools

import numpy as np

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_LIST_RADIUS = 4
_LIST_SIZE = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight at most 4. A single pattern is repeated to fill its row."""
    bit_combinations = (
        itertools.combinations(range(WORD_BITS), weight)
        for weight in range(_LIST_RADIUS + 1)
    )
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in itertools.chain(*bit_combinations)],
        np.int32,
    )
    syndromes = _compute_syndromes(errors)
    counts = np.bincount(syndromes)[:, None]
    return errors[np.argsort(syndromes)][
        np.cumsum(counts, axis=0) - 1 - np.arange(_LIST_SIZE) % counts
    ]


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within distance 4 of each word, as six possibly identical values."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS
