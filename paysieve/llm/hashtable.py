"""An array-backed hash table that is cheap to broadcast and supports vectorized lookups."""

from collections.abc import Sequence

import numpy as np

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """An open-addressing hash table with linear probing and a maximum load factor of 0.5.

    Each key consists of one or more 64-bit words and is stored in full.
    """

    def __init__(self, *words: np.ndarray, room: int = 0):
        """Index distinct keys, given as one array per word, and reserve capacity for `room` more keys."""
        capacity = len(words[0]) + room
        self.size = 0
        self._bits = (2 * capacity + 1).bit_length()
        # Allocate one extra key so that the empty-slot sentinel, -1, is a valid index.
        self._words = [np.zeros(capacity + 1, word.dtype) for word in words]
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self.add(*words)

    def add(self, *words: np.ndarray) -> None:
        """Insert keys and assign them the next consecutive indices. Keys must be new and distinct."""
        pending = self.size + np.arange(len(words[0]))
        slots = self._first_slots(words)
        for stored, word in zip(self._words, words, strict=True):
            stored[pending] = word
        self.size += len(pending)
        while pending.size:
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = self._next_slots(slots[collided])

    def find(self, *words: np.ndarray) -> np.ndarray:
        """Return the insertion index of each key, or -1 if it is missing."""
        slots = self._first_slots(words)
        indices = self._slots[slots]
        pending = np.flatnonzero(self._holds_other_key(indices, words))
        slots = slots[pending]
        while pending.size:
            slots = self._next_slots(slots)
            indices[pending] = self._slots[slots]
            collided = self._holds_other_key(
                indices[pending], [word[pending] for word in words]
            )
            pending, slots = pending[collided], slots[collided]
        return indices

    def _first_slots(self, words: Sequence[np.ndarray]) -> np.ndarray:
        hashes = words[0].view(np.uint64) * GOLDEN_RATIO_MULTIPLIER
        for word in words[1:]:
            hashes = (
                hashes ^ (hashes >> 32) ^ word.view(np.uint64)
            ) * GOLDEN_RATIO_MULTIPLIER
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)

    def _holds_other_key(
        self, indices: np.ndarray, words: Sequence[np.ndarray]
    ) -> np.ndarray:
        mismatches = [
            stored[indices] != word
            for stored, word in zip(self._words, words, strict=True)
        ]
        return (indices >= 0) & np.logical_or.reduce(mismatches)
