"""64-bit hashes of many substrings at once, with numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_U = np.uint64
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def substring_hashes(data: np.ndarray, starts, ends) -> np.ndarray:
    """Hashes of ``data[start:end]`` for all pairs of index arrays (or slices) at once."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * _power(BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])
