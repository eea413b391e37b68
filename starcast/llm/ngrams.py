"""Hashed byte trigrams of texts, the features of the language and quality models."""

from __future__ import annotations

import numpy as np

from starcast.llm.text import Texts

BUCKETS = 1 << 14


def trigrams(texts: Texts) -> np.ndarray:
    """The bucket of the trigram that begins at each byte; ``BUCKETS`` where none fits into the text."""
    data = texts.data.astype(np.uint32)
    found = np.full(len(data), BUCKETS, np.int32)
    if len(data) > 2:
        value = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        found[:-2] = (value * np.uint32(2654435761)) >> np.uint32(18)
        for back in (1, 2):
            at = texts.bounds[1:] - back
            found[at[at >= 0]] = BUCKETS
    return found


def sums(texts: Texts, values: np.ndarray) -> np.ndarray:
    """Per text, the sum of the values (one row per byte) over its bytes."""
    out = np.zeros((len(texts), *values.shape[1:]))
    filled = np.diff(texts.bounds) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, texts.bounds[:-1][filled], axis=0)
    return out


def weighted_sums(texts: Texts, grams: np.ndarray, weights: np.ndarray, piece: int = 1 << 19) -> np.ndarray:
    """Per text, the sum of its trigrams' ``weights``, taken up piece by piece however long a text is."""
    out = np.zeros((len(texts), *weights.shape[1:]))
    for first in range(0, len(grams), piece):
        values = weights[grams[first : first + piece]]
        bounds = np.clip(texts.bounds - first, 0, len(values))
        filled = np.diff(bounds) > 0
        out[filled] += np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out
