"""Word shingles of whole Arrow text columns as 64-bit hashes, computed for a batch of texts at once.

A word is a run of bytes other than the ASCII white space characters (tab to carriage return, and space);
A to Z are lower-cased first. Everything works on UTF-8 bytes, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the working memory. A longer single text is still taken whole.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte, the same for both cases of A to Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; each salt gives another order of the same values."""
    x = x + np.uint64((salt * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = _byte_values()
#: For each byte, itself if it is of a letter, a digit or a line's end, and else a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, b, np.uint64)))) for b in (_BASE, _BASE_INVERSE))
        return cls.up, cls.down


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts data[bounds[i]:bounds[i + 1]], and where each text's words begin."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts_here[edges] |= inside[1:-1][edges]  # a text begins a new word even where the one before ends without a space
    starts = np.flatnonzero(starts_here)
    ends_here = inside[1:-1] & ~inside[2:]
    last = edges[1:] - 1 if len(edges) else edges
    ends_here[last] |= inside[1:-1][last]
    ends = np.flatnonzero(ends_here) + 1
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, bounds)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) for runs of rows of about ``size`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def joined(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of k words that start at each word but the last k - 1."""
    n = len(words) - k + 1
    out = words[:n].copy()
    for i in range(1, k):
        out = mix(out) + words[i : n + i]
    return out


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct k-word shingles as sorted hashes; a shorter text has its whole word sequence as one."""
    for first, end, data, bounds in text_chunks(column):
        words, at = word_hashes(data, bounds)
        runs = joined(words, k) if len(words) >= k else words[:0]
        for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if e - s >= k:
                yield np.unique(runs[s : e - k + 1])
            else:
                yield joined(words[s:e], e - s) if e > s else words[:0]
