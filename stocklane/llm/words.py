"""Words of Arrow text columns as arrays of 64-bit hashes.

A word is a run of digits, ASCII letters (folded to lower case) and characters outside ASCII.
Texts are read from Arrow's buffers without making Python strings, so a task handles tens of
megabytes a second and holds one slice of its texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one slice holds, unless a single text is longer. Its words take some 35 times as much memory.
SLICE_BYTES = 2 << 20

_FOLD = np.zeros(256, dtype=np.uint8)
_FOLD[0x30:0x3A] = np.arange(0x30, 0x3A)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _weights(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text makes a range of its own."""
    ends = np.cumsum(_lengths(texts))
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield first, last
        first = last


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the offsets at which each text's words begin (one more than texts).

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = _FOLD[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    kept = np.flatnonzero(inside)
    letters = data[kept].astype(np.uint64)
    first = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(first, len(kept)))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    letters *= _weights(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, first)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words for each text, sorted, with their offsets.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), shingles)
    ends = np.cumsum(shingles)
    place = np.arange(len(rows)) - np.repeat(ends - shingles, shingles)
    start = offsets[:-1][rows] + place
    padded = np.append(words, np.zeros(size, dtype=np.uint64))
    weights = _weights(size)
    total = np.zeros(len(rows), dtype=np.uint64)
    short = counts[rows] < size
    for k in range(size):
        part = padded[start + k] * weights[k]
        if short.any():
            part[short & (k >= counts[rows])] = 0
        total += part
    total = mix(total)
    order = np.lexsort((total, rows))
    total, rows = total[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    total, rows = total[new], rows[new]
    return total, np.searchsorted(rows, np.arange(len(counts) + 1))
