"""Words and word shingles of whole texts as 64-bit hashes, computed per Arrow batch.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A text is never cut: batches are walked in
slices of whole rows, so memory follows the longest text, not the batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False

_random = np.random.default_rng(20_240_501)
# One random value per byte; A-Z share those of a-z, which lower-cases them.
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base modulo 2**64, kept for the longest slice so far."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * SLICE_BYTES), self.base, np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps)
        return self.known[:n]


_power, _inverse = _Powers(_BASE), _Powers(_BASE_INVERSE)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, bytes, offsets)`` for runs of whole rows.

    ``offsets`` has one entry more than there are rows; a null row is empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and for each row the number of
    words before it (one entry more than rows). No word spans two rows."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= inside[1:] != inside[:-1]
    cuts = np.flatnonzero(edge)
    runs = inside[cuts[:-1]]
    starts, ends = cuts[:-1][runs], cuts[1:][runs]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, ignoring the case of A-Z."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power.upto(len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _inverse.upto(len(data) + 1)[starts])


def row_shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> list[np.ndarray]:
    """Distinct shingles of ``width`` words per row, sorted. A row with fewer
    words has its whole sequence as its one shingle, a row without words none."""
    joined = hashes.copy()
    for k in range(1, width):
        joined[:-k or None] = joined[:-k or None] * _JOIN + np.append(hashes, np.zeros(width, np.uint64))[k:len(hashes)]
    joined = mix(joined)
    out = []
    for first, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - first >= width:
            out.append(np.unique(joined[first:end - width + 1]))
        elif end > first:
            whole = hashes[first]
            for h in hashes[first + 1:end]:
                whole = np.multiply(whole, _JOIN) + h
            out.append(mix(np.array([whole ^ np.uint64(end - first)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first_row, sets)`` for each slice of a text column."""
    with np.errstate(over="ignore"):
        for first, _, data, offsets in text_slices(column):
            starts, ends, rows = word_bounds(data, offsets)
            yield first, row_shingles(word_hashes(data, starts, ends), rows, width)
