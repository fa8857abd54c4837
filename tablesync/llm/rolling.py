"""Hashes of byte ranges in constant time, after one pass over the bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class RangeHash:
    """Hashes of any ranges of ``data``: equal bytes give equal hashes.

    Hashes are polynomials over random values of the bytes, modulo 2**64. ``seed``
    picks the values; two seeds give independent hashes.
    """

    def __init__(self, data: np.ndarray, seed: int = 1):
        values = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._back = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:n]) * self._back[:n]) if n > 0 else np.zeros(0, np.uint64)
