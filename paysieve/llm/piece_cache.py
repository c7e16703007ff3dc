"""An array-backed cache of token ids for short pieces of text."""

import numpy as np
import pyarrow as pa

from paysieve.llm.hashtable import HashTable
from paysieve.llm.ragged import Ragged

# A key is three 64-bit words: the piece's bytes followed by its length.
MAX_KEY_BYTES = 23
IDS_PER_PIECE = 6

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_cache_keys(pieces: pa.Array) -> list[np.ndarray]:
    """Build keys as one array per word. Pieces over `MAX_KEY_BYTES` never collide with pieces within the limit."""
    raw = Ragged.of_strings(pieces)
    padded = np.append(raw.values, np.zeros(MAX_KEY_BYTES + 1, np.uint8))
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = raw.offsets[:-1]
    lengths = np.minimum(raw.lengths, MAX_KEY_BYTES)
    words = [
        word_view[starts + i] & _LOW_BYTE_MASKS[(lengths - i).clip(0, 8)]
        for i in range(0, MAX_KEY_BYTES, 8)
    ]
    words[-1] |= np.minimum(raw.lengths, MAX_KEY_BYTES + 1).astype(np.uint64) << 56
    return words


class PieceCache:
    """A token id cache for up to `capacity` pieces, at about 60 bytes each. Evicts all entries when full."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._ids = Ragged(
            np.zeros(IDS_PER_PIECE * capacity, np.uint32),
            np.zeros(capacity + 1, np.int32),
        )
        self._clear()

    def get(self, pieces: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return a mask of cache hits and the token ids for those hits."""
        indices = self._table.find(*build_cache_keys(pieces))
        return indices >= 0, self._ids.take(indices[indices >= 0])

    def put(self, pieces: pa.Array, ids: Ragged) -> None:
        """Cache token ids, skipping pieces longer than `MAX_KEY_BYTES`. Pieces must be new and distinct."""
        cacheable = np.flatnonzero(Ragged.of_strings(pieces).lengths <= MAX_KEY_BYTES)
        ids = ids.take(cacheable)
        if not self._has_room(ids):
            self._clear()
        if self._has_room(ids):
            next_index = self._table.size
            start = self._ids.offsets[self._table.size]
            self._ids.values[start : start + len(ids.values)] = ids.values
            self._ids.offsets[next_index : next_index + len(ids.offsets)] = (
                start + ids.offsets
            )
            self._table.add(*build_cache_keys(pieces.take(cacheable)))

    def _has_room(self, ids: Ragged) -> bool:
        free_id_slots = len(self._ids.values) - self._ids.offsets[self._table.size]
        return (
            self._table.size + ids.size <= self._capacity
            and len(ids.values) <= free_id_slots
        )

    def _clear(self) -> None:
        self._table = HashTable(
            *build_cache_keys(pa.array([], pa.binary())), room=self._capacity
        )
