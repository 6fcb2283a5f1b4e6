"""Rabin-Karp hashes of every run of consecutive words, from prefix sums."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words))


class RollingHash:
    """hashes(values, size)[i] depends on values[i:i + size] alone; powers of the base are kept between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def hashes(self, values: np.ndarray, size: int) -> np.ndarray:
        n = len(values)
        if n < size:
            return np.empty(0, np.uint64)
        sums = self._sums(values)
        return mixed((sums[size:] - sums[:-size]) * self._up[:n - size + 1])

    def between(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each run values[first:end]."""
        sums = self._sums(values)
        return mixed((sums[end] - sums[first]) * self._up[first])

    def _sums(self, values: np.ndarray) -> np.ndarray:
        n = len(values)
        if n >= len(self._up):
            self._up, self._down = (np.cumprod(np.r_[np.uint64(1), np.full(2 * n + 1, b, np.uint64)]) for b in (_BASE, _INVERSE))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._down[:n], out=sums[1:])
        return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """The values scrambled in place, so that every bit depends on all bits."""
    values ^= values >> np.uint64(31)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values
