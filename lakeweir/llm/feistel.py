"""A keyed permutation of `0 .. size - 1` that each task can evaluate independently (Black and Rogaway, 2002)."""

import hashlib

import numpy as np

from lakeweir.llm.arrays import splitmix64_finalize

ROUNDS = 6


class FeistelPermutation:
    """A balanced Feistel network over the next power of four. Cycle-walking brings results back into range."""

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._round_keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest(), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys)

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only 0 to {self._size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ splitmix64_finalize(right + round_key) & mask
        return right << self._half_bits | left
