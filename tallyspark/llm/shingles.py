"""Word shingles of a text as sorted sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words of a UTF-8 text.

    A-Z are lower-cased and ASCII white space separates words.  A text of fewer
    words is one shingle; a null text or one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = len(words) - width + 1
    state = np.full(runs, width, np.uint64)
    for at in range(width):
        state = mixed(state * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + runs])
    return np.unique(state)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signature: per coordinate the least value of its own hash of the set."""
    factors = mixed(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(coordinates, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(lowest, np.multiply.outer(factors, shingles[at:at + 4096]).min(axis=1), out=lowest)
    return lowest
