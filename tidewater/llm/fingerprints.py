"""Fingerprints of byte ranges, computed for whole buffers at once."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    inverse = pow(_BASE, -1, 2 ** 64)
    out = []
    for base in (_BASE, inverse):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Fingerprints:
    """Fingerprints of any byte range of a buffer, from running sums."""

    def __init__(self, buffer: np.ndarray):
        size = 1 << max(16, int(len(buffer)).bit_length())
        powers, self._inverse = _powers(size)
        letters = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(_BASE)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(letters[buffer] * powers[:len(buffer)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))

    def grams(self, size: int) -> np.ndarray:
        at = len(self._sums) - size
        value = (self._sums[size:] - self._sums[:at]) * self._inverse[:at]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))
