"""Words of whole texts as 64-bit hashes, a column of texts at a time.

Texts arrive as Arrow string arrays. Instead of a Python string per word, the
UTF-8 bytes are classified with a 256-entry table and every word is hashed with
one vectorised pass, so reading the words of a corpus costs nanoseconds per byte.
A text is never cut; only the number of texts handled at once is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64))
_BASE = np.uint64(0xD6E8FEB86659FD93)

#: Lower-cases A-Z and leaves every other byte, so other letters stay as written.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_table(*separators: tuple[int, int]) -> np.ndarray:
    """True for bytes that belong to words: all but the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in separators:
        table[low:high + 1] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACE_SEPARATED = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of lower-case ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Word hashes of several texts; text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``.
    ``first`` and ``last`` are the byte span of each word within its own text."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.starts[i]:self.starts[i + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def read_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Hash the words of every text, A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    starts = np.searchsorted(at, offsets)
    if not len(at):
        empty = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), starts, empty, empty)
    kept = np.flatnonzero(inside)
    packed = np.searchsorted(kept, at)
    lengths = np.diff(np.append(packed, len(kept)))
    place = np.arange(len(kept)) - np.repeat(packed, lengths)
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = mix(np.add.reduceat(_BYTE_CODE[data[kept]] * powers[place], packed))
    first = at - np.repeat(offsets[:-1], np.diff(starts))
    return Words(hashes, starts, first, first + lengths)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, in order; a shorter text
    is one run; no words, no runs."""
    n = len(words)
    if n == 0:
        return np.empty(0, np.uint64)
    width = min(size, n)
    total = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k:n - width + 1 + k]
    return mix(total + np.uint64(width))


def pieces(column: pa.Array, limit: int = 1 << 20) -> Iterator[slice]:
    """Slices of a string column holding about ``limit`` bytes each; a longer text
    has a slice of its own."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield slice(start, stop)
        start = stop
