"""Hashes of the words of whole Arrow batches, without a Python loop over words.

Words are the runs of characters other than the ASCII white space
characters (space, tab to carriage return).  A word's hash is a rolling
polynomial over its bytes, taken from one running sum over the batch, so
the cost is a few array passes per byte whatever the texts look like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 20

_powers = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(PIECE_BYTES, 1 << (n - 1).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * PIECE_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a one-to-one map)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, most: int = PIECE_BYTES, texts: int = 1 << 40):
    """Ranges (first, last) of at most ``texts`` texts and ``most`` bytes, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), first + texts, n)
        yield first, last
        first = last


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the number of words of each text.

    With ``lower``, the letters A to Z count as a to z.
    """
    data, offsets = text_buffer(texts)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    found, counts = [], np.zeros(len(offsets) - 1, np.int64)
    for first, last in pieces(offsets):
        own = data[offsets[first] : offsets[last]]
        if len(own) == 0:
            continue
        bounds = offsets[first : last + 1] - offsets[first]
        inside = ~_SPACE[own]
        breaks = np.zeros(len(own) + 1, bool)
        breaks[bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | breaks[1:-1]
        ends = inside
        ends[:-1] &= ~inside[1:] | breaks[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(codes[own] * _power_table(_BASE, len(own))[: len(own)], out=sums[1:])
        words = (sums[ends + 1] - sums[starts]) * _power_table(_BASE_INVERSE, len(own))[starts]
        found.append(mix(words + (ends - starts).astype(np.uint64)))
        counts[first:last] = np.diff(np.searchsorted(starts, bounds))
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), counts


def shingle_sets(words: np.ndarray, counts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words of each text, as sorted hashes, and their number.

    A text with fewer words has one shorter run; a text without words has none.
    """
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    starts = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - starts[text]
    left = counts[text] - place
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        part = np.where(left > k, padded[k : k + len(words)], np.uint64(k + 1))
        runs = runs * _BASE + part
        runs ^= runs >> np.uint64(29)
    keep = (left >= width) | (place == 0)
    runs, text = mix(runs[keep]), text[keep]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.bincount(text[new], minlength=len(counts))
