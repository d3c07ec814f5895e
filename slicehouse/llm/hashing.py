"""Hash words and word n-grams into arrays of 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB


def hash_words(sequences: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes and the lengths of one or more sequences."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in sequences
    ]
    return np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64, len(hashes))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * np.uint64(GOLDEN) + right
    for shift, multiplier in ((30, FIRST_MIX), (27, SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words, wrapping around the end of the array."""
    hashes, current_size = word_hashes, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        current_size += step
    return hashes


def positions_in_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index in its own sequence, for concatenated sequences."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
