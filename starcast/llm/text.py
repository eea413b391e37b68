"""Word and n-gram hashes of whole Arrow batches of texts, without a loop over words.

A batch is handled as one array of UTF-8 bytes.  Word hashes are differences
of one running polynomial hash, so their cost does not depend on word length.
All hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19

#: The ASCII white space that separates words: tab to carriage return, and space.
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True

#: Everything in ASCII that is neither letter nor digit.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first powers of the hash base, or of its inverse, modulo 2**64."""
    size = max(SLICE_BYTES * 2, 1 << n.bit_length())
    return _powers(size, pow(BASE, -1, 1 << 64) if inverse else BASE)


@dataclass
class Texts:
    """Consecutive texts as bytes: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.bounds])


@dataclass
class Spans:
    """Parts of texts: their byte ranges, hashes and the text each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """All texts of a column in order, about ``limit`` bytes at a time; null is empty.

    A longer text comes whole, in a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield Texts(at, data[bounds[at] : bounds[stop]], bounds[at : stop + 1] - bounds[at])
        at = stop


def spans(texts: Texts, breaks: np.ndarray) -> Spans:
    """The longest runs of bytes that are not ``breaks`` (a flag per byte value)."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~breaks[texts.data]
    begins = inside[1:] & ~inside[:-1]
    begins[texts.bounds] |= inside[1:][texts.bounds]
    ends = inside[:-1] & ~inside[1:]
    ends[texts.bounds] |= inside[:-1][texts.bounds]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    running = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * powers(len(texts.data))[: len(texts.data)], out=running[1:])
    hashes = mix((running[end] - running[start]) * powers(len(texts.data), inverse=True)[start])
    return Spans(start, end, np.searchsorted(texts.bounds, start, "right") - 1, hashes)


def windows(words: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``n`` words that lie in one text."""
    count = max(0, len(words.hash) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + words.hash[k : k + count]
    whole = np.flatnonzero(words.text[:count] == words.text[n - 1 : n - 1 + count])
    return whole, mix(total[whole])
