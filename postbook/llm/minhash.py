"""MinHash signatures of shingle sets, vectorised over hash permutations."""

from __future__ import annotations

import numpy as np


class MinHasher:
    """`size` universal hash functions ``(a * x + b) mod 2**32`` with odd ``a``."""

    def __init__(self, size: int, seed: int = 1) -> None:
        random = np.random.Generator(np.random.PCG64(seed))
        self.factors = random.integers(0, 2**31, (size, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = random.integers(0, 2**32, (size, 1), np.uint32)

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        """The smallest value of each function over the set; all ones for an empty set."""
        values = (shingle_set >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for start in range(0, len(values), 1024):
            part = self.factors * values[start : start + 1024] + self.offsets
            np.minimum(least, part.min(axis=1), out=least)
        return least
