"""Per-word results remembered between batches, and batches cut to bounded size.

Texts repeat their words far more often than they introduce new ones, so the
operators that work word by word compute each word once per Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


class WordMemo:
    """Values of words, computed in lists of unseen words.

    Two generations of at most ``limit`` words each bound the memory: when the
    young one is full it becomes the old one, and words found there move back.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 300_000):
        self.compute = compute
        self.limit = limit
        self.young: dict = {}
        self.old: dict = {}

    def load(self, words: Iterable) -> dict:
        """A dictionary that holds the value of every word in ``words``."""
        if len(self.young) > self.limit:
            self.young, self.old = {}, self.young
        unseen = set(filterfalse(self.young.__contains__, words))
        self.young.update([(w, self.old[w]) for w in unseen if w in self.old])
        new = [w for w in unseen if w not in self.old]
        if new:
            self.young.update(zip(new, self.compute(new)))
        return self.young


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = held = 0
    for at, length in enumerate(lengths):
        if held and held + length > size:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += length
    if start < len(lengths):
        yield batch.slice(start)
