"""Exact nearest-neighbour search by inner product, using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from paysieve.llm.ragged import Ragged, concat_ranges


class BlockMaxIndex:
    """An inverted index of sparse vectors with positive weights, assigned sequential ids and grouped into blocks.

    Each term's posting list is split into one segment per block, and each segment stores its maximum weight. These
    maxima give an upper bound on a block's scores, so a search can skip blocks that cannot contain a top-k result.
    """

    def __init__(
        self,
        terms: Ragged,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 32,
    ):
        order = np.argsort(terms.values, kind="stable")
        self._vectors = terms.owners[order]
        self._weights = weights[order]
        self._blocks = terms.size // block_size + 1
        keys = (
            terms.values[order].astype(np.int64) * self._blocks
            + self._vectors // block_size
        )
        segments, self._segment_starts, self._segment_lengths = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._segment_blocks = segments % self._blocks
        self._segment_maxima = np.maximum.reduceat(self._weights, self._segment_starts)
        self._first_segments = np.searchsorted(
            segments // self._blocks, np.arange(vocabulary_size + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors sharing a term with the query. Lower ids win ties."""
        counts = self._first_segments[terms + 1] - self._first_segments[terms]
        segments = concat_ranges(self._first_segments[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments], self._blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = k
        while pending_blocks.size:
            block_mask = np.zeros(self._blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            segment_mask = block_mask[blocks]
            batch_ids, batch_scores = self._score(
                segments[segment_mask], query_weights[segment_mask]
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._segment_lengths[segments]
        postings = concat_ranges(self._segment_starts[segments], lengths)
        scores = np.bincount(
            self._vectors[postings],
            np.repeat(query_weights, lengths) * self._weights[postings],
        )
        matched_ids = np.flatnonzero(scores)
        return matched_ids, scores[matched_ids]
