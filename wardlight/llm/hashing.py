"""Vectorised 64-bit hashes of words and other stretches of byte arrays."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every output bit depends on all input bits."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class StretchHash:
    """Hashes of any stretches of a byte array after one pass over it."""

    def __init__(self):
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) <= size:
            for name, factor in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size + 1, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def read(self, data: np.ndarray) -> None:
        self._grow(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[starts[i]:ends[i]]``; equal stretches have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))


def word_table() -> np.ndarray:
    """For every byte, itself in lower case if words hold it, else 0.

    Words are runs of ASCII letters and digits and of non-ASCII characters.
    """
    table = np.zeros(256, np.uint8)
    table[48:58] = np.arange(48, 58)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def plain_words(table: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """All words of a block of texts as one byte array, with single spaces between them.

    Every text begins with a space and ends with a line break, and the places of the
    line breaks are returned too.
    """
    texts = len(offsets) - 1
    lowered = table[data]
    lowered[lowered == 0] = 32
    padded = np.full(len(data) + 3 * texts, 32, np.uint8)
    padded[np.arange(len(data)) + np.repeat(3 * np.arange(texts) + 1, np.diff(offsets))] = lowered
    padded[offsets[1:] + 3 * np.arange(texts) + 2] = 10
    kept = np.ones(len(padded), bool)
    kept[1:] = (padded[1:] != 32) | (padded[:-1] != 32)
    plain = padded[kept]
    return plain, np.flatnonzero(plain == 10)


def word_hashes(hasher: StretchHash, table: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Hashes of all words of a block of texts, and the first word of every text."""
    lowered = table[data]
    inside = lowered != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hasher.read(lowered)
    return hasher.of(starts, stops), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int):
    """Hashes of all runs of ``size`` words within a text, and the text of each.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + bounds[:-1][owner]
    found = np.zeros(len(owner), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        found = mix(found + np.where(first + k < bounds[1:][owner], padded[first + k], np.uint64(k + 1)))
    return found, owner
