"""Vectorised words of whole Arrow text columns, as byte positions and 64-bit hashes.

Two word rules are in use. Both lower-case A-Z only and compare every other
character as it is, so words can be cut on the UTF-8 bytes: bytes from 0x80 up
always belong to a character outside ASCII, which both rules count as part of a
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are cut into groups of about this many bytes, which bounds the arrays held at once.
CHUNK_BYTES = 250_000


def _byte_table(separators: list[int]) -> np.ndarray:
    """For each byte, the byte that a word holds for it; 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[separators] = 0
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = _byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, letters and characters outside ASCII.
ALPHANUMERIC = _byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cached: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cached.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        _cached["up"], _cached["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cached["up"][:n], _cached["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts.

    ``first`` and ``last`` number the texts [first, last) in their column;
    text ``i`` has the words ``bounds[i - first]`` to ``bounds[i - first + 1]``.
    ``starts`` and ``ends`` are byte positions in ``data``, the texts' UTF-8 bytes.
    """

    first: int
    last: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Where each text begins in ``data``, and the end of the last.
    text_starts: np.ndarray
    #: Running sums from which the hash of any stretch of bytes follows.
    sums: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the limits of its texts; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), limits


def text_groups(limits: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or of one longer text."""
    i, n = 0, len(limits) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(limits, limits[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """All words of a text column, a bounded group of texts at a time."""
    data, limits = text_bytes(texts)
    for i, j in text_groups(limits):
        part = data[limits[i] : limits[j]]
        at = limits[i : j + 1] - limits[i]
        low = table[part]
        inside = low != 0
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[at] = True
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(low.astype(np.uint64) * up[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(i, j, np.searchsorted(starts, at), hashes, starts, ends, part, at, sums)


def prefix_hashes(group: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word, or of the whole word if it is shorter."""
    ends = np.minimum(group.starts + size, group.ends)
    return mix((group.sums[ends] - group.sums[group.starts]) * _power_tables(len(group.sums))[1][group.starts])


def suffix_hashes(group: Words, size: int) -> np.ndarray:
    """Hashes of the last ``size`` bytes of each word, or of the whole word if it is shorter."""
    starts = np.maximum(group.ends - size, group.starts)
    return mix((group.sums[group.ends] - group.sums[starts]) * _power_tables(len(group.sums))[1][starts])
