"""Vectorised word hashing of UTF-8 text in Arrow batches.

A *word* is a maximal run of bytes outside a separator set.  Every separator
is an ASCII byte, so splitting the UTF-8 bytes splits the text in the same
places.  Words become 64-bit hashes in a handful of NumPy passes; nothing
here loops over words or rows, and texts are taken in slices of a quarter of a
megabyte so that a batch of very long texts needs no more memory than one
long text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and lower-case letters (texts are folded first).
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Text bytes hashed at a time.
SLICE_BYTES = 1 << 18
#: Most texts hashed at a time, so that a row's number fits into 16 bits.
SLICE_ROWS = (1 << 16) - 1

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``;
    ``starts`` and ``ends`` are byte positions in ``data``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


_POWERS = _powers(_MULTIPLIER, SLICE_BYTES + 1)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), SLICE_BYTES + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its ``n + 1`` offsets; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each, and 1 to :data:`SLICE_ROWS` rows."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_ROWS, len(column))
        yield start, stop
        start = stop


def find_words(column: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = False) -> Words:
    """Split the texts of a column slice, without hashes; ``fold`` lower-cases A-Z first."""
    data, offsets = text_bytes(column)
    if fold:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    # A word starts where it follows a separator or where its text begins.
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | first[1:-1]
    end[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(np.zeros(0, np.uint64), np.searchsorted(starts, offsets), starts, ends, data)


def hash_words(column: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = False) -> Words:
    """Split and hash the texts of a column slice; ``fold`` lower-cases A-Z first."""
    global _POWERS, _INVERSES
    words = find_words(column, separators, fold)
    _, _, starts, ends, data = words
    if len(data) >= len(_POWERS):
        _POWERS = _powers(_MULTIPLIER, 2 * len(data))
        _INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), 2 * len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64))
    return words._replace(hashes=hashes)


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in which order matters."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words; entry ``i`` starts at word ``i``.
    Windows that run over the end of a text are the caller's to leave out."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    out, have, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - have)
                out = chain(out[:n], power[have : have + n])
            have += width
        if have == size:
            return out[: len(hashes) - size + 1]
        power = chain(power[:-width], power[width:])
        width *= 2


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Word positions at which a window of ``size`` words fits into its text."""
    n = int(bounds[-1])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return np.flatnonzero(room >= size)
