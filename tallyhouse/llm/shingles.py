"""Represent a text as a set of hashed word shingles (n-grams)."""

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles of UTF-8 text, lower-casing ASCII only.

    A text with fewer than ``width`` words has a single shingle of all of them, and a text without words has none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + n_shingles]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> _HALF_WIDTH_BITS
    sorted_hashes = np.sort(hashes.view(np.int64))
    return sorted_hashes[is_run_start(sorted_hashes)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
