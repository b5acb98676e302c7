"""Hashes of any byte range of a block, from one pass over its bytes."""

from __future__ import annotations

import numpy as np

from motionscope.llm.words import mix

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_values(seed: int = 11) -> np.ndarray:
    """A random odd number for each byte, the same on every machine."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class ByteHashes:
    """Equal byte ranges have equal 64-bit hashes; ``powers`` carries the tables from one block to the next."""

    def __init__(self, data: np.ndarray, values: np.ndarray, powers: dict[int, np.ndarray]):
        for base in (_BASE, _INVERSE):
            if len(powers.get(base, ())) <= len(data):
                steps = np.full(len(data) + 1, base, np.uint64)
                steps[0] = 1
                powers[base] = np.cumprod(steps, dtype=np.uint64)
        self.inverse = powers[_INVERSE]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[_BASE][:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the ranges from ``start`` to ``end``, given as positions or as two slices of them."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[:len(self.sums)][start])


def cut_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges one after the other, and each range's bounds in them."""
    ends = np.concatenate(([0], np.cumsum(end - start)))
    return data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)], ends
