"""Vectorised words and hashes over the texts of an Arrow batch.

A batch's texts lie end to end in one byte array, so words are found and hashed
for many documents at once, without a Python loop over words. White space is
``[\\x20\\x09-\\x0D]``; every other byte belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
NEWLINE = (0x0A,)
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_table(members) -> np.ndarray:
    """True at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each begins (one more bound at the end); null is empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, bounds) for runs of texts of about ``size`` bytes.

    A longer text stands alone and whole, so memory follows the longest text, not the batch.
    """
    data, bounds = utf8(column)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def runs(data: np.ndarray, bounds: np.ndarray, separators=SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every maximal run without separators, and each text's first run (one more bound at the end)."""
    inside = ~byte_table(separators)[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | cut[1:-1]
    end[:-1] &= ~inside[1:] | cut[1:-1]
    begins = np.flatnonzero(begin)
    return begins, np.flatnonzero(end) + 1, np.searchsorted(begins, bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _steps(n: int) -> np.ndarray:
    """One scrambled number for each of the first ``n`` places."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _combined(values: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each run of ``lengths`` values, which follow each other run by run; ``sizes`` tell runs apart too.

    Every value is scrambled together with its place before they are added up, so unlike in a
    polynomial no pattern of repeats cancels out.
    """
    ends = np.cumsum(lengths)
    place = np.arange(len(values)) - np.repeat(ends - lengths, lengths)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values ^ _steps(int(lengths.max()) if len(lengths) else 0)[place]), out=total[1:])
    return mixed(total[ends] - total[ends - lengths] + sizes.astype(np.uint64) * np.uint64(_MULTIPLIER))


def hash_runs(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run; equal content, equal hash."""
    sizes = ends - begins
    parts = -(-sizes // 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    within = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * 8
    left = np.minimum(np.repeat(sizes, parts) - within, 8).astype(np.uint64)
    values = eights[np.repeat(begins, parts) + within] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))
    return _combined(values, parts, sizes)


def hash_spans(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of consecutive words, given the words' hashes."""
    sizes = ends - begins
    at = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    return _combined(words[at], sizes, sizes)


def hash_windows(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``width`` consecutive words of one text, and the index of its first word.

    ``firsts`` holds each text's first word, as :func:`runs` returns it. Hashes of 1, 2, 4 ... words are
    made from two halves each, and those that add up to ``width`` are joined.
    """
    count = np.maximum(np.diff(firsts) - width + 1, 0)
    begins = np.repeat(firsts[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    if not len(begins):
        return np.empty(0, np.uint64), begins
    found, done, size, part = None, 0, 1, words
    while size <= width:
        if width & size:
            here = part[begins + done]
            found = here if found is None else mixed(found * np.uint64(_MULTIPLIER) + here)
            done += size
        if 2 * size <= width:
            part = mixed(part[:-size] * np.uint64(_MULTIPLIER) + part[size:])
        size *= 2
    return found, begins
