"""Vectorised access to the text of Arrow columns: bytes, words and shingle hashes.

Everything here works on one Arrow batch inside a Spark task. Texts are
handled as one flat byte array plus document offsets, so no Python object is
made for each word. Words are maximal runs of bytes other than space and
0x09-0x0D; A-Z count as a-z. Null texts count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset where each text starts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of documents holding about ``limit`` bytes, or a single longer document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        grown = []
        for factor in (_MULTIPLIER, _INVERSE):
            table = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        if n > 4 * SLICE_BYTES:
            return tuple(grown)
        _powers = tuple(grown)
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each document the index of its first word (plus the total)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> Iterator[np.ndarray]:
    """For each document, the sorted distinct hashes of its word shingles.

    A document with fewer than ``words`` words has its whole word sequence as
    its only shingle; one without words has none.
    """
    hashes, bounds = word_hashes(data, offsets)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled, prefixes = np.zeros(len(hashes), np.uint64), []
    for k in range(words):
        rolled = rolled * _SHINGLE + padded[k:k + len(hashes)]
        prefixes.append(rolled)
    full = mix(rolled)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        count = end - begin
        if count >= words:
            yield distinct(full[begin:end - words + 1])
        elif count:
            yield mix(prefixes[count - 1][begin:begin + 1] ^ np.uint64(count))
        else:
            yield full[:0]


def column_shingles(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a string column, in row order."""
    data, offsets = byte_view(column)
    for first, last in slices(offsets):
        part = data[offsets[first]:offsets[last]]
        yield from shingle_hashes(part, offsets[first:last + 1] - offsets[first], words)
