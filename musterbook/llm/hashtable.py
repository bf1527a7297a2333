"""An open-addressing hash table backed by two flat arrays, for compact broadcasts and vectorized lookups."""

from __future__ import annotations

import numpy as np

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing of integer keys.
FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Maps distinct 64-bit keys to their indices by linear probing. A higher ``slots_per_key`` speeds up misses."""

    def __init__(self, keys: np.ndarray, slots_per_key: int = 2):
        self._bits = max(len(keys) * slots_per_key, 1).bit_length()
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slot = self._home(keys)
        while len(pending):
            is_empty = self._slots[slot] < 0
            self._slots[slot[is_empty]] = pending[is_empty]
            collided = self._slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array the table was built from, or -1 if it is missing."""
        keys, slot = keys.view(np.uint64), self._home(keys)
        indices = self._slots.take(slot).astype(np.intp)
        pending = np.flatnonzero((indices >= 0) & (self._keys.take(indices) != keys))
        slot = slot[pending]
        while len(pending):
            slot = (slot + 1) % len(self._slots)
            indices[pending] = candidates = self._slots[slot]
            collided = (candidates >= 0) & (self._keys[candidates] != keys[pending])
            pending, slot = pending[collided], slot[collided]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * FIBONACCI_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)
