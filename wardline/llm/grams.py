"""Word n-grams of texts as 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.random.default_rng(11).integers(1 << 62, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One fingerprint for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray, step: int = 0) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    values = (values ^ values >> np.uint64(31)) * _ODD[step % 16]
    return values ^ values >> np.uint64(29)


def joined(values: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` consecutive values; none if there are fewer."""
    runs = np.zeros(max(0, len(values) - size + 1), np.uint64)
    for i in range(size):
        runs = mixed(runs, i) + values[i : i + len(runs)]
    return mixed(runs, size)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles of a text; a shorter text is one shingle, and one without words has none."""
    words = word_hashes(text.lower().split())
    return np.unique(joined(words, min(size, len(words)))) if len(words) else words
