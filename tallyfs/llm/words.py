"""Words and word shingles of whole text batches as numpy hash arrays.

Spark hands texts over as Arrow columns. Here a column's UTF-8 bytes are cut
into words and hashed with array operations, so no Python object is made per
word. All separators used are ASCII, which makes cutting bytes the same as
cutting characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text turned into arrays at once; temporaries take about 20 times it.
SLICE_BYTES = 1 << 20
# Words are hashed in stretches that fit a processor cache. Longer words are
# hashed one by one.
STRETCH = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = (1 << 64) - 1


def _byte_table(separators) -> np.ndarray:
    """Lower-cased byte for each byte, 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words between white space: space, tab, line feed, vertical tab, form feed, return.
# NUL is a word character there, so it is mapped to a byte that UTF-8 never uses.
SPACED = _byte_table([0x20, *range(0x09, 0x0E)])
SPACED[0] = 0xFF
# Words of letters and digits; every character beyond ASCII counts as a letter.
ALNUM = _byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _powers(base: int) -> np.ndarray:
    out = np.full(STRETCH + 1, base & _U64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random permutation of 64-bit numbers, another one for each seed."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & _U64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data`` and in ``lower``, the same
    in lower case with 0 for separators; words of text ``i``
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    lower: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the position where each text starts
    (one more position at the end). Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()).cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def take_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


def text_slices(column, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a column holding at most ``limit`` bytes, or one row."""
    bounds = text_bytes(column)[1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, to
        at = to


def find_words(column, table: np.ndarray) -> Words:
    """Cut the texts of ``column`` into words by ``table`` and hash each word."""
    data, bounds = text_bytes(column)
    low = table[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(low, 0, out=inside[:-1])
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    # a text's end also ends its last word
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & before[cuts]])
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(before & ~inside)
    if len(joined):
        starts = np.sort(np.concatenate([starts, joined]), kind="stable")
        ends = np.sort(np.concatenate([ends, joined]), kind="stable")
    return Words(data, low, bounds, starts, ends, np.searchsorted(starts, bounds), hash_ranges(low, starts, ends))


def hash_ranges(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of the bytes of each range, from differences of running
    sums. Ranges are in order, not empty, and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + STRETCH, "right"))
        if to == at:
            digest = hashlib.blake2b(low[base:ends[at]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        part = low[base:ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * _UP[:len(part)], out=sums[1:])
        a, b = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[b] - sums[a]) * _DOWN[a]
        at = to
    return mix(out)


def gram_hashes(hashes: np.ndarray, n: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``n`` words from each position on, or from those of ``starts``.

    Positions whose grams would pass the end are left out. The caller drops grams
    that cross texts.
    """
    count = max(0, len(hashes) - n + 1)
    out = np.full(count if starts is None else len(starts), n, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k:k + count] if starts is None else hashes[starts + k]
        out ^= out >> np.uint64(29)
    return mix(out, n)


def winnow(values: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value, the first of equal ones, of some
    window of ``width`` values. The windows start at the positions ``inside`` marks."""
    count = max(0, len(values) - width + 1)
    low, at = values[:count].copy(), np.arange(count)
    for k in range(1, width):
        less = values[k:k + count] < low
        low[less] = values[k:k + count][less]
        at[less] = np.flatnonzero(less) + k
    chosen = np.zeros(len(values), bool)
    chosen[at[inside[:count]]] = True
    return np.flatnonzero(chosen)


def shingles(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's ``n``-word shingles in order, and where each text's start.

    A text of fewer words has its whole sequence as one shingle, a text
    without words has none.
    """
    sizes = np.diff(words.first)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    grams = gram_hashes(words.hashes, n)
    out = np.empty(first[-1], np.uint64)
    full = np.repeat(sizes >= n, counts)
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], counts)
    out[full] = grams[at[full]]
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        out[first[i]] = gram_hashes(words.hashes[words.first[i]:words.first[i + 1]], int(sizes[i]))[0]
    return out, first
