"""Ragged arrays stored as flat values plus offsets, matching Arrow's layout for lists and strings."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunk_bounds(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) sequence indices for chunks of up to `max_values`. A longer sequence gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


class Ragged(NamedTuple):
    """A ragged array where sequence `i` is `values[offsets[i]:offsets[i + 1]]`. Texts are stored as UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_strings(cls, strings: pa.Array) -> Self:
        """Wrap the bytes of an Arrow string or binary array without copying them. The array must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build a ragged array from a numeric Arrow list array. Null lists are treated as empty."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_buffers(cls, buffers: list[bytes], dtype: type = np.uint8) -> Self:
        """Build a ragged array with one sequence per buffer, interpreting the raw bytes as `dtype`."""
        sizes = np.fromiter(map(len, buffers), np.int64, len(buffers))
        return cls(
            np.frombuffer(b"".join(buffers), dtype),
            lengths_to_offsets(sizes // np.dtype(dtype).itemsize),
        )

    @property
    def size(self) -> int:
        """The number of sequences."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(self.size), self.lengths)

    def at(self, index: int) -> np.ndarray:
        """Return the sequence at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> Self:
        """Return the sequences at `indices`."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def filter(self, mask: np.ndarray) -> Self:
        """Filter the values within each sequence using a boolean mask over the flat values."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def followed_by(self, other: Self) -> Self:
        """Return the concatenation of this ragged array and `other`."""
        offsets = np.append(self.offsets[:-1], len(self.values) + other.offsets)
        return Ragged(np.append(self.values, other.values), offsets)

    def expand(self, table: Self) -> Self:
        """Return a copy with each value replaced by all values of the sequence at that index in `table`."""
        parts = table.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def ended_with(self, value: int) -> Self:
        """Return a copy with `value` appended to each sequence."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(self.size + 1),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` per sequence. `terms` holds one integer for each flat value."""
        return np.diff(lengths_to_offsets(terms)[self.offsets])

    def chunks(self, max_values: int) -> Iterator[Self]:
        """Yield chunks of whole sequences with up to `max_values` values. A longer sequence gets its own chunk."""
        for start, stop in iter_chunk_bounds(self.offsets, max_values):
            offsets = self.offsets[start : stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def to_strings(self) -> pa.Array:
        """Convert sequences of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.large_string())


def dictionary_encode(items: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Return the distinct items and the sequences as dictionary indices, so each item is processed only once."""
    encoded = items.dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)
