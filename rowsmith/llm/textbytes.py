"""Vectorised scans of UTF-8 text held in Arrow columns.

Every function here works on one *block*: the concatenated bytes of some texts and the offsets
that separate them. A block holds a quarter of a megabyte, or one text if that is longer, so memory does
not depend on how many rows an Arrow batch carries.

Hashes are polynomials modulo 2**64 over a fixed random table, which lets the hash of any
substring be taken from two prefix sums. They are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

# Bytes that separate words: space and the ASCII controls tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of at most ``limit`` bytes; null is empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        # Only this block is copied, never all texts.
        block = texts.slice(first, last - first).cast(pa.large_binary())
        data = np.frombuffer(b"".join(block.drop_null().to_pylist()), np.uint8)
        yield first, data, np.append(0, ends[first:last] - before)
        first = last


def pieces(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with at most ``limit`` bytes in ``column``, or one longer row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``. Those for blocks of the usual size are kept, longer ones are not."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) == BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = _TABLE[data]
    terms *= _power(_BASE, len(data))
    np.cumsum(terms, out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each substring ``[start, end)``, equal for equal bytes anywhere."""
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``substring_hashes`` of words in the order of ``data``. Sums are kept for one block of it at a time."""
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        sums = prefix_sums(data[begin : ends[last - 1]])
        hashes[first:last] = substring_hashes(sums, starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return hashes


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every substring of ``length`` bytes."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mixed((sums[length:] - sums[:n]) * _power(_INVERSE, n))


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, text number)`` of the maximal runs without a break byte, per text."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    A-Z is lower-cased first.
    """
    data = LOWER[data]
    starts, ends, owner = words(data, offsets)
    hashes = substring_hashes(prefix_sums(data), starts, ends)
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = mixed(rolled + hashes[k : k + len(rolled)] + np.uint64(k + 1))
    out = []
    for i, n in enumerate(counts):
        if n >= size:
            out.append(np.unique(rolled[first[i] : first[i] + n - size + 1]))
        elif n:
            h = np.array([n], np.uint64)
            for word in hashes[first[i] : first[i] + n]:
                h = mixed(h * np.uint64(size + 2) + word)
            out.append(h)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
