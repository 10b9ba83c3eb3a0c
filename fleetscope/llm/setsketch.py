"""SetSketch registers: mergeable, locality-sensitive summaries of sets of 64-bit hashes.

Each register draws an exponential number per element and keeps the least, rounded
down on a logarithmic scale: ``floor(1 - log_b(least))``, cut off to 16 bits. Two
sets agree in a register about as often as their Jaccard similarity, the registers
of a union are the larger of each pair, and from the counts of larger, smaller and
equal registers of two sets the similarity can be estimated by likelihood.
"""

from __future__ import annotations

import numpy as np

BAND = 4  # registers in a band; four 16-bit registers make one 64-bit band value
BANDS = 20
REGISTERS = BAND * BANDS
BASE = 1.001  # spacing of the register scale
RATE = 20.0  # rate of the exponential numbers
TOP = (1 << 16) - 1

_MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = np.random.default_rng(21).integers(0, 1 << 63, REGISTERS, np.uint64)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers (rows x REGISTERS, uint16) of the non-empty sets hashes[bounds[i]:bounds[i + 1]].

    ``-log(1 - u)`` grows with u, so the least exponential number comes from the least
    uniform one, and only that is transformed.
    """
    least = np.empty((REGISTERS, len(bounds) - 1), np.uint64)
    scratch = np.empty_like(hashes)
    for k in range(REGISTERS):
        np.bitwise_xor(hashes, _OFFSETS[k], out=scratch)
        np.multiply(scratch, _MULTIPLIERS[k], out=scratch)
        np.minimum.reduceat(scratch, bounds[:-1], out=least[k])
    uniform = (least.T.astype(np.float64) + 1) / 2.0 ** 64
    value = np.floor(1 - np.log(-np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE) / np.log(BASE))
    return np.ascontiguousarray(np.clip(value, 0, TOP).astype(np.uint16))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def band_values(found: np.ndarray) -> np.ndarray:
    """The registers of each band as one 64-bit integer (rows x BANDS); lossless."""
    return found.view(np.int64)


def _log_likelihood(similarity, share, larger, smaller, equal):
    """Of the counts, when the first set has ``share`` of the two sizes' sum."""
    def exceeds(x):
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    up = np.maximum(exceeds(np.maximum(share - (1 - share) * similarity, 0)), 1e-12)
    down = np.maximum(exceeds(np.maximum(1 - share - share * similarity, 0)), 1e-12)
    return larger * np.log(up) + smaller * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sets, given their registers and sizes.

    The likelihood has one peak, which a golden-section search narrows to 0.0001.
    """
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - larger - smaller
    share = size_a / (size_a + size_b)
    low, high = np.zeros(len(a)), np.minimum(size_a / size_b, size_b / size_a).astype(float)
    ratio = (np.sqrt(5) - 1) / 2
    for _ in range(20):
        left, right = high - ratio * (high - low), low + ratio * (high - low)
        rising = _log_likelihood(left, share, larger, smaller, equal) < _log_likelihood(right, share, larger, smaller, equal)
        low, high = np.where(rising, left, low), np.where(rising, high, right)
    return (low + high) / 2
