"""Hashes of many byte ranges at once, from running sums over the bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def _bases(n: int) -> np.ndarray:
    """BASE and its inverse to the powers 0..n."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.empty((2, 2 * n + 1), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, BASE, pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a reversible mix)."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class RangeHashes:
    """64-bit hashes of any ranges of an array; equal content gives equal hashes wherever it lies."""

    def __init__(self, values: np.ndarray):
        powers = _bases(len(values) + 1)
        self.forward = powers[0]
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[1][: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.forward[starts] + (ends - starts).astype(np.uint64))
