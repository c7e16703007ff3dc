"""Code lengths under an adaptive byte-context trie that starts empty for each text and is updated after each symbol.

The trie's state at any position is determined by the prior occurrence counts of its nodes and edges. Sorting the
occurrences therefore allows all positions to be computed at once, one depth at a time.
"""

from typing import NamedTuple

import numpy as np

from paysieve.llm.ragged import Ragged

ALPHABET_SIZE = 256


class OccurrenceIndex:
    """A sorted index of the positions at which integer keys occur. All positions must be less than `end`."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray, end: int):
        self._end = end
        self._events = np.sort(keys * end + positions)

    def count_before(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key before the corresponding position."""
        starts = keys * self._end
        return np.searchsorted(self._events, starts + positions) - np.searchsorted(
            self._events, starts
        )


class TrieLevel(NamedTuple):
    """One trie level: the edge taken and its node's mass at each position, plus an index of edge occurrences."""

    edges: np.ndarray
    mass: np.ndarray
    history: OccurrenceIndex


def code_lengths(ngrams: Ragged, order: int) -> np.ndarray:
    """Return the code length in bits of each n-gram's last symbol, given the preceding n-grams of the same text."""
    end = len(ngrams.values)
    positions = np.arange(end)
    bits = np.full(end, np.log2(ALPHABET_SIZE))
    nodes, parent = ngrams.owners, None
    for depth in range(order + 1):
        if depth:
            nodes = np.unique(
                nodes << 8 | ngrams.values >> 8 * depth & 0xFF, return_inverse=True
            )[1]
        edges = nodes << 8 | ngrams.values & 0xFF
        history = OccurrenceIndex(edges, positions, end)
        counts = history.count_before(edges, positions)
        is_known = counts > 0
        escape_positions = np.flatnonzero(counts == 0)
        distinct_counts = OccurrenceIndex(
            nodes[escape_positions], escape_positions, end
        ).count_before(nodes, positions)
        mass = (
            OccurrenceIndex(nodes, positions, end).count_before(nodes, positions)
            + distinct_counts
        )

        escape_positions = escape_positions[
            np.argsort(nodes[escape_positions], kind="stable")
        ]
        # Escaping from a context with no observations costs zero bits.
        escape_prob = np.maximum(distinct_counts[escape_positions], 1) / np.maximum(
            mass[escape_positions], 1
        )
        bits[escape_positions] -= np.log2(
            escape_prob
            / (
                1
                - _excluded_mass_fraction(
                    escape_positions, distinct_counts[escape_positions], parent
                )
            )
        )
        bits[is_known] = np.log2(mass[is_known] / counts[is_known])
        parent = TrieLevel(edges, mass, history)
    return bits


def _excluded_mass_fraction(
    escape_positions: np.ndarray, distinct_counts: np.ndarray, parent: TrieLevel | None
) -> np.ndarray:
    """For each escape, return the fraction of the parent's mass assigned to symbols already seen at the node.

    `escape_positions` is sorted by node and position, so those symbols occur at the preceding `distinct_counts` entries.
    """
    if parent is None:
        return distinct_counts / ALPHABET_SIZE
    excluded = np.zeros(len(escape_positions), np.int64)
    indices = np.arange(len(escape_positions))
    for lag in range(1, distinct_counts.max() + 1):
        indices = indices[distinct_counts[indices] >= lag]
        excluded[indices] += parent.history.count_before(
            parent.edges[escape_positions[indices - lag]], escape_positions[indices]
        )
    return excluded / np.maximum(parent.mass[escape_positions], 1)
