"""A block-max inverted index for exact nearest-neighbour search that skips most postings.

Examples are assigned sequential ids and partitioned into blocks. The maximum weight of each term in
a block gives an upper bound on the similarity of its examples. Blocks are scored in descending
order of that bound, stopping once none can improve the result. See Ding and Suel, "Faster Top-k
Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from layerwarden.llm import arrays


class SparseVector(NamedTuple):
    """A sparse vector of ascending term ids and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class Neighbours(NamedTuple):
    examples: np.ndarray
    similarities: np.ndarray
    blocks_read: int


class BlockMaxIndex:
    """A top-k search index. Pruning works best when similar ``examples`` are adjacent."""

    def __init__(
        self, examples: Sequence[SparseVector], term_count: int, block_size: int = 64
    ):
        self._block_size = block_size
        self._block_count = -(-len(examples) // block_size)
        terms = np.concatenate(
            [np.zeros(0, int), *(example.terms for example in examples)]
        )
        weights = np.concatenate(
            [np.zeros(0), *(example.weights for example in examples)]
        )
        example_ids = np.repeat(
            np.arange(len(examples)), [len(example.terms) for example in examples]
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        blocks = example_ids[order] // block_size
        self._owners = example_ids[order].astype(np.int32)
        self._weights = weights[order]

        # A run holds the postings of one term in one block.
        self._run_starts, self._run_lengths = arrays.find_runs(
            terms * self._block_count + blocks
        )
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_run = np.searchsorted(
            terms[self._run_starts], np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> Neighbours:
        """Return the top ``k`` examples by positive dot product, breaking ties by lowest id."""
        first_runs = self._first_run[query.terms]
        run_counts = self._first_run[query.terms + 1] - first_runs
        runs = arrays.concat_ranges(first_runs, run_counts)
        query_weights = query.weights.repeat(run_counts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._block_count
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_k = (np.zeros(0, int), np.zeros(0))
        blocks_read = 0
        while len(pending_blocks):
            # Double the batch size on each iteration to keep the number of NumPy calls small.
            batch, pending_blocks = np.split(pending_blocks, [blocks_read + 2])
            blocks_read += len(batch)
            block_mask = np.zeros(self._block_count, bool)
            block_mask[batch] = True
            run_mask = block_mask[blocks]
            candidates = self._scores(runs[run_mask], query_weights[run_mask])
            example_ids, scores = map(np.concatenate, zip(top_k, candidates))
            top_indices = np.lexsort((example_ids, -scores))[:k]
            top_k = example_ids[top_indices], scores[top_indices]
            if len(top_indices) == k:
                kth_id = top_k[0][-1]
                kth_score = top_k[1][-1]
                pending_bounds = upper_bounds[pending_blocks]
                pending_blocks = pending_blocks[
                    (pending_bounds > kth_score)
                    | (
                        (pending_bounds == kth_score)
                        & (pending_blocks * self._block_size < kth_id)
                    )
                ]
        return Neighbours(*top_k, blocks_read)

    def _scores(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score examples, summing in the same term order as the bounds so rounding can't exceed them."""
        lengths = self._run_lengths[runs]
        postings = arrays.concat_ranges(self._run_starts[runs], lengths)
        example_ids, inverse_indices = np.unique(
            self._owners[postings], return_inverse=True
        )
        return example_ids, np.bincount(
            inverse_indices, query_weights.repeat(lengths) * self._weights[postings]
        )
