"""CRC-32 of many byte spans at once, and the hashed word features of whole texts.

CRC-32 is linear: the checksum of a span is the XOR of what each byte adds, which depends only on the
byte and its distance from the span's end, and of a constant for the span's length.  So the parts are
looked up in a table by distance and byte, and XORed together per span.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa

from basketscope.llm.word_hashes import text_buffer

#: Distances in the table.  Longer spans are cut into blocks of this many bytes, counted from the end.
BLOCK = 64

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _constant(length: int) -> int:
    return zlib.crc32(bytes(length))


@functools.cache
def _position_table() -> np.ndarray:
    """What a byte adds to the checksum, at [256 * distance from the end + byte]."""
    spans = ((distance + 1, bytes([byte]) + bytes(distance)) for distance in range(BLOCK) for byte in range(256))
    return np.array([zlib.crc32(span) ^ _constant(length) for length, span in spans], np.uint32)


def _moved(parts: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``parts`` as they count with more bytes behind them; ``by`` says so for each byte of a part."""
    return np.bitwise_xor.reduce([by[i][(parts >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)])


@functools.cache
def _length_constants() -> np.ndarray:
    return np.array([_constant(n) for n in range(BLOCK + 1)], np.uint32)


def _folded(parts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The XOR of each span's ``counts`` blocks, each moved to its distance from the end.

    Neighbouring blocks are joined, then neighbouring pairs, and so on, so the rounds are few.
    """
    # A part moves by one block as if its four bytes began a block of zeros.
    table = _position_table().reshape(BLOCK, 256)
    by = np.stack([table[BLOCK - 1 - i] for i in range(4)])
    while len(parts) > len(counts):
        span = np.repeat(np.arange(len(counts)), counts)
        left = np.repeat(np.cumsum(counts), counts) - 1 - np.arange(len(parts))
        odd = left % 2 == 1
        parts = np.where(odd, _moved(parts, by), parts)
        first = odd | (left == counts[span] - 1)
        parts = np.bitwise_xor.reduceat(parts, np.flatnonzero(first))
        counts = (counts + 1) // 2
        by = np.stack([_moved(x, by) for x in by])
    return parts


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start : end] for every span; no span is empty, and they may overlap."""
    if not len(starts):
        return np.empty(0, np.uint32)
    sizes = ends - starts
    after = np.cumsum(sizes)
    at = np.arange(after[-1])
    distance = np.repeat(after, sizes) - 1 - at
    added = data[at + np.repeat(starts - (after - sizes), sizes)]
    added = _position_table()[(distance % BLOCK) << 8 | added]
    firsts = np.zeros(len(at), bool)
    firsts[after - sizes] = True
    if sizes.max() <= BLOCK:
        return np.bitwise_xor.reduceat(added, np.flatnonzero(firsts)) ^ _length_constants()[sizes]
    firsts |= distance % BLOCK == BLOCK - 1
    parts = _folded(np.bitwise_xor.reduceat(added, np.flatnonzero(firsts)), -(-sizes // BLOCK))
    lengths, place = np.unique(sizes, return_inverse=True)
    return parts ^ np.array([_constant(n) for n in lengths.tolist()], np.uint32)[place]


def word_features(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksums of all features, the feature's text for each, and the number of words of every text.

    Words are runs of digits, letters and characters outside ASCII, with A to Z in lower case.
    Features are the runs of 1 to ``longest`` consecutive words, joined by one space.
    """
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    text = np.repeat(np.arange(len(counts)), counts)
    if longest > 1:
        # Runs of words are spans only where one space stands between them.
        sizes = ends - starts + 1
        after = np.cumsum(sizes)
        joined = np.full(after[-1] if len(after) else 0, 32, np.uint8)
        inner = np.arange(len(joined)) != np.repeat(after - 1, sizes)
        joined[inner] = data[inside[1:-1]]
        data, starts, ends = joined, after - sizes, after - 1
    checksums, owners = [], []
    for more in range(min(longest, len(starts) or 1)):
        first = np.flatnonzero(text[: len(text) - more] == text[more:])
        checksums.append(span_checksums(data, starts[first], ends[first + more]))
        owners.append(text[first])
    return np.concatenate(checksums), np.concatenate(owners), counts
