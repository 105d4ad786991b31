"""Words, shingles and byte hashes of whole batches of texts, without a Python loop per word.

A word is a maximal run of bytes other than the ASCII white space 0x20 and
0x09 to 0x0D; ASCII capitals count as small letters.  All hashes are the same
in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = (1 << 20) - 1
"""Texts are scanned in groups of about this size, so that memory stays bounded."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class _Powers:
    """Powers of BASE and of its inverse modulo 2^64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(BASE, -1, 1 << 64)
            tables = []
            for factor in (BASE, inverse):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps, dtype=np.uint64))
            self.up, self.down = tables
        return self.up[:n], self.down[:n]


_powers = _Powers()


class RangeHash:
    """Hashes of any byte ranges of one buffer after a single pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers.get(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUE[data] * up[:-1], dtype=np.uint64, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the offsets between them; null counts as empty."""
    array = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows in groups of about ``size`` bytes (one longer text stays whole): rows, bytes, offsets."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of a group of texts in order: byte ranges, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> Words:
    """Find and hash the words of texts given as bytes and offsets; ``gaps`` marks the bytes between words."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(gaps[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    tails = heads[1:] - 1
    stops[tails] = inside[tails]
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, RangeHash(data)(starts, ends), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text's runs begin.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    end = np.repeat(words.first[1:], runs)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), first


def distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text's begin."""
    hashes = hashes.copy()
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[begin:end].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[first[:-1][first[:-1] < first[1:]]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[first]
