"""Hashed character n-gram counts of whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from basketscope.llm.word_hashes import pieces, text_buffer

#: Number of hashed n-gram slots.
SLOTS = 4096

#: Texts counted at once.
ROWS = 256

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_PLAIN = np.arange(256, dtype=np.uint32)


def trigram_counts(texts: pa.Array, lower: bool) -> Iterator[tuple[int, int, np.ndarray]]:
    """Counts of three-byte runs of whole texts, as (first row, end row, rows x SLOTS).

    Runs do not cross from one text to the next.  With ``lower``, A to Z count as a to z.
    """
    data, offsets = text_buffer(texts)
    codes = _LOWER if lower else _PLAIN
    for first, last in pieces(offsets, texts=ROWS):
        own = codes[data[offsets[first] : offsets[last]]]
        n, rows = max(0, len(own) - 2), last - first
        if n == 0:
            yield first, last, np.zeros((rows, SLOTS), np.float32)
            continue
        grams = own[:n] | own[1 : n + 1] << np.uint32(8) | own[2:] << np.uint32(16)
        slots = (grams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
        starts = offsets[first : last + 1] - offsets[first]
        inside = np.ones(len(own), bool)
        for back in (1, 2):
            inside[np.maximum(starts[1:] - back, 0)] = False
        slots += np.repeat(np.arange(rows) * SLOTS, np.diff(starts))[:n]
        counts = np.bincount(slots[inside[:n]], minlength=rows * SLOTS)
        yield first, last, counts.reshape(rows, SLOTS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    length = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(length > 0, length, 1)


def inverse_frequency(found: np.ndarray, texts: int) -> np.ndarray:
    """TF-IDF weight of each slot, from the number of texts it was found in."""
    return (np.log((1 + texts) / (1 + found)) + 0.1).astype(np.float32)


def tf_idf(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Normalised vectors with damped counts."""
    return unit(np.log1p(counts) * weights)
