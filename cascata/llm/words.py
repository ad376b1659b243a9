"""Vectorised word splitting and hashing over Arrow string columns.

The operators that look at every word of every text share these helpers.  They work on the
UTF-8 bytes of a whole slice of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM = np.zeros(256, dtype=bool)
for _low, _high in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _ALNUM[_low : _high + 1] = True

# Byte classes: 0 separates words; neighbouring bytes of one class form a word.
WORDS_ONLY = _ALNUM.astype(np.uint8)
WORDS_AND_MARKS = np.where(_SPACE, 0, np.where(_ALNUM, 1, 2)).astype(np.uint8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a slice of texts: 64-bit hashes in order, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray  # len(texts) + 1 positions in ``hashes``
    starts: np.ndarray  # byte positions in the slice
    ends: np.ndarray
    sums: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text within the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def stems(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word."""
        return _finish(self.sums, self.starts, np.minimum(self.starts + length, self.ends))


_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64; kept for the common slice size only."""
    known = _POWERS.get(name)
    if known is None or len(known) < size:
        known = np.full(max(size, 2 * SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 2 * SLICE_BYTES:
            _POWERS[name] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX
    return values ^ (values >> np.uint64(29))


def combine(first: np.ndarray, second: np.ndarray, kind: int) -> np.ndarray:
    """Hash of an ordered pair of hashes; ``kind`` keeps sorts of pairs apart."""
    return mix(first * np.uint64(2 * kind + 3) + (second ^ (second >> np.uint64(31))) * _BASE)


def _finish(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # A word's part of the running sum, scaled back so that its position does not matter.
    return mix((sums[ends] - sums[starts]) * _powers("inverse", _INVERSE, len(sums))[starts])


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of a string column of about ``limit`` bytes, each with its first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def split(texts: pa.Array, classes: np.ndarray = WORDS_ONLY, lower: bool = True) -> Words:
    """Words of the texts of one slice: longest runs of bytes of one class."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    kind = classes[data]
    change = np.ones(size + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:size])
    change[edges] = True
    cuts = np.flatnonzero(change)
    kept = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][kept], cuts[1:][kept]
    sums = np.zeros(size + 1, dtype=np.uint64)
    values = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    np.cumsum(values * _powers("base", _BASE, size), out=sums[1:])
    return Words(_finish(sums, starts, ends), np.searchsorted(starts, edges), starts, ends, sums)


def runs(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` word hashes from each of ``starts`` on, whatever the length."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers("base", _BASE, len(hashes)), out=sums[1:])
    return _finish(sums, starts, starts + length)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (empty if there are fewer)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total = total * _BASE + hashes[place : place + count]
    return mix(total)
