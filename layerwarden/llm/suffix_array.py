"""Batched suffix array construction by greedy grouping (GSACA).

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
(2016), which requires neither recursion nor symbol renaming:

1. Group suffixes by their first byte and process the groups in descending order. Each member's
   prefix is appended to that of its previous smaller suffix, which then moves to a new group
   directly above its old one. After this phase, the suffixes in a group share the same longest
   Lyndon prefix.
2. Order the members of each group by the suffixes following that prefix. These are all smaller,
   so a single ascending pass emits every group in its final order.

Both phases are sequential within a text, so they are vectorized across texts instead. All texts
advance in lockstep, which works best for many texts of similar length.
"""

from __future__ import annotations

import numpy as np

from layerwarden.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    runs_from_breaks,
)

_INDEX = np.int32


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))).astype(_INDEX)


class _SuffixGroups:
    """An ordered partition of suffixes. Each group is identified by its lowest rank.

    Members are stored in an append-only list, and stale entries remain when a suffix changes
    group. Each suffix causes at most one move, so the list needs at most two entries per suffix.
    """

    def __init__(self, first_symbols: np.ndarray):
        count = len(first_symbols)
        self.of_suffix, self.ending_at, self._size, self._listed_at, self._listed = (
            np.zeros((5, count), _INDEX)
        )
        self._list = np.zeros(2 * count, _INDEX)
        self._list_end = 0
        order = _stable_argsort(first_symbols)
        starts, sizes = find_runs(first_symbols[order])
        self._create(starts, sizes, order, starts)

    def _create(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        member_offsets: np.ndarray,
    ) -> None:
        self.of_suffix[members] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._listed[groups] = sizes
        self._listed_at[groups] = self._list_end + member_offsets
        self._list[self._list_end : self._list_end + len(members)] = members
        self._list_end += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by position within each group."""
        counts = self._listed.take(groups)
        entries = self._list.take(concat_ranges(self._listed_at.take(groups), counts))
        return entries[self.of_suffix.take(entries) == groups.repeat(counts)]

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Split suffixes into new groups at the top of their old rank ranges, one per level."""
        keys = self.of_suffix.take(suffixes).astype(np.int64) << 32 | levels
        order = keys.argsort(kind="stable")
        keys = keys.take(order)
        suffixes = suffixes.take(order)
        run_starts, n_moved = find_runs(keys >> 32)
        old_groups = keys.take(run_starts) >> 32
        n_remaining = self._size.take(old_groups) - n_moved
        self._size[old_groups] = n_remaining
        is_nonempty = n_remaining > 0
        self.ending_at[(old_groups + n_remaining - 1)[is_nonempty]] = old_groups[
            is_nonempty
        ]
        run_starts, sizes = find_runs(keys)
        self._create(
            concat_ranges(old_groups + n_remaining, n_moved).take(run_starts),
            sizes,
            suffixes,
            run_starts,
        )


def _group_by_lyndon_prefix(
    symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group and the end position of its Lyndon prefix."""
    groups = _SuffixGroups(symbols)
    is_text = np.ones(len(symbols), bool)
    is_text[sentinels] = False
    # Unprocessed suffixes form a doubly linked list. All larger suffixes are already unlinked, so
    # the node before a run of members is the previous smaller suffix of the whole run.
    prev_links = np.arange(-1, len(symbols) - 1, dtype=_INDEX)
    next_links = prev_links + 2
    max_rank = sentinels[1:]
    min_rank = sentinels[:-1] + 1
    while (active := max_rank > min_rank).any():
        current_groups = groups.ending_at.take(max_rank[active])
        min_rank = min_rank[active]
        members = groups.members(current_groups)
        predecessors = prev_links.take(members)
        run_starts, run_lengths = runs_from_breaks(predecessors[1:] != members[:-1])
        previous_smaller = predecessors.take(run_starts)
        successors = next_links.take(members.take(run_starts + run_lengths - 1))
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )
        should_promote = is_text.take(previous_smaller)
        groups.promote(previous_smaller[should_promote], run_lengths[should_promote])
        max_rank = current_groups - 1
    next_links[sentinels] = 0
    return groups.of_suffix, next_links


def _emit_groups(
    group_ids: np.ndarray, prefix_end: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Scan ranks in ascending order, inducing suffixes whose Lyndon prefix ends at the current one."""
    buckets = _stable_argsort(prefix_end)
    bucket_offsets = lengths_to_offsets(
        np.bincount(prefix_end, minlength=len(prefix_end))
    ).astype(_INDEX)
    order = np.zeros(len(group_ids), _INDEX)
    next_rank = np.arange(len(group_ids), dtype=_INDEX)
    rank, max_rank = sentinels[:-1] + 1, sentinels[1:]
    order[rank] = max_rank
    while (active := rank < max_rank).any():
        rank, max_rank = rank[active], max_rank[active]
        suffixes = order.take(rank)
        starts = bucket_offsets.take(suffixes)
        induced = buckets.take(
            concat_ranges(starts, bucket_offsets.take(suffixes + 1) - starts)
        )
        groups = group_ids.take(induced)
        ranks = next_rank.take(groups)
        order[ranks], next_rank[groups] = induced, ranks + 1
        rank = rank + 1
    return order


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each text in ``data``, a concatenation of texts of ``lengths`` bytes.

    Returns positions in ``data``, grouped by text in input order and sorted by suffix within each
    text. Suffixes never cross text boundaries.
    """
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(len(lengths) + 1)
    # Insert a sentinel, smaller than any byte, before the first text and after every text.
    sentinels = offsets + indices
    text_ids = indices.repeat(np.diff(sentinels, prepend=-1))
    symbols = np.insert(data.astype(_INDEX) + 1, offsets, 0) + 257 * text_ids
    order = _emit_groups(*_group_by_lyndon_prefix(symbols, sentinels), sentinels)
    return np.delete(order - text_ids, np.append(0, sentinels[:-1] + 1))
