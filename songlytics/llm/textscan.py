"""Vectorised word scanning over Arrow string columns.

Tasks receive Arrow batches; these helpers look at the UTF-8 bytes of about half a
megabyte of text at a time with numpy, so memory follows the chunk size and
the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def byte_table(members: Iterator[int] | range | set[int]) -> np.ndarray:
    """A lookup of 256 booleans, true for the byte values in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes of words that are split at blanks, tabs and line ends.
NOT_BLANK = ~byte_table({0x20, *range(0x09, 0x0E)})
#: Bytes of words made of ASCII letters, digits and every other character beyond ASCII.
LETTERS = byte_table({*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)})
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Texts:
    """A run of texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self, chosen: np.ndarray) -> Texts:
        """The texts marked in ``chosen``."""
        lengths = np.diff(self.offsets)
        return Texts(self.data[np.repeat(chosen, lengths)], np.append(0, np.cumsum(lengths[chosen])))


@dataclass
class Words:
    """Words of a run of texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Row ranges of ``column`` holding about ``limit`` bytes each; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop, Texts(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def find_words(texts: Texts, members: np.ndarray) -> Words:
    """Maximal runs of the bytes in ``members``; no run crosses two texts."""
    inside = members[texts.data]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, texts.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Odd factors that tell the places of a window apart.
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < size:
        def grown(base: int) -> np.ndarray:
            out = np.full(size, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)
        if size > 4 * CHUNK_BYTES:  # one very long text: not kept for later
            return grown(_BASE), grown(pow(_BASE, -1, 2**64))
        _POWERS, _INVERSES = grown(_BASE), grown(pow(_BASE, -1, 2**64))
    return _POWERS, _INVERSES


class SpanHasher:
    """64-bit hashes of ``data[start:end]`` for many spans at once."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverses = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def every(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` bytes, by start."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.inverses[:count])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(data)(starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; window ``i`` starts at word ``i``.

    Windows that cross two texts are included; callers cut them by the word
    ranges of each text.
    """
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * _PLACES[k]
    return mix(total)


def code_points(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every character of UTF-8 text."""
    return (data & 0xC0) != 0x80
