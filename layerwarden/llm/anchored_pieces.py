"""Split text into pieces by minimizer and find duplicate byte windows across those pieces.

A window's *anchor* (minimizer) is its short substring with the smallest hash, leftmost on ties. It
depends only on the window's bytes, so equal windows have equal anchors at the same offset. A
*piece* is the text covered by consecutive windows that share an anchor. Only pieces with equal
anchors can share a window, so many small suffix arrays can replace one for the whole corpus.

See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from layerwarden.llm import arrays
from layerwarden.llm.suffix_array import build_suffix_arrays

_BYTES_PER_SCAN = 1 << 15
_BYTES_PER_SUFFIX_ARRAY = 4096
_SORT_BATCH_BYTES = 1 << 19
_PAIR_BATCH_SIZE = 1 << 14


def anchor_length(width: int) -> int:
    return min(32, (width + 1) // 2)


class PieceBoundaries(NamedTuple):
    """Start position, window count, anchor offset and anchor hash of each piece in a block."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    hashes: np.ndarray

    def take(self, selector: np.ndarray) -> PieceBoundaries:
        return self._make(column[selector] for column in self)

    def window_starts(self) -> np.ndarray:
        return arrays.concat_ranges(self.starts, self.windows)


def _find_anchor_changes(
    data: np.ndarray, scan_start: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the window start, anchor position and anchor hash of each anchor change in a scan."""
    hashes = arrays.window_hashes(
        data[scan_start : scan_start + _BYTES_PER_SCAN + width - 1],
        anchor_length(width),
    )
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    candidate_count = width - anchor_length(width) + 1
    while span < candidate_count:
        step = min(span, candidate_count - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    changes, _ = arrays.find_runs(minimizers)
    anchors = (minimizers[changes] & np.uint64(0xFFFFFFFF)).view(np.int64)
    return scan_start + changes, scan_start + anchors, hashes[anchors]


def split_into_pieces(text: bytes, offsets: np.ndarray, width: int) -> PieceBoundaries:
    """Split the documents starting at ``offsets`` so that each window is in exactly one piece."""
    data = np.frombuffer(text, np.uint8)
    window_count = len(text) - width + 1
    scan_starts = range(0, max(window_count, 1), _BYTES_PER_SCAN)
    changes = [
        _find_anchor_changes(data, scan_start, width) for scan_start in scan_starts
    ]
    starts, anchors, hashes = map(np.concatenate, zip(*changes))
    run_starts, _ = arrays.find_runs(anchors)
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    hashes = hashes[run_starts]
    doc_indices = np.searchsorted(offsets, anchors, side="right") - 1
    ends = np.minimum(
        np.append(starts, window_count)[1:], offsets[doc_indices + 1] - width + 1
    )
    starts = np.maximum(starts, offsets[doc_indices])
    return PieceBoundaries(starts, ends - starts, anchors - starts, hashes).take(
        ends > starts
    )


class Piece(NamedTuple):
    """A piece's bytes, its anchor offset, and the index of its first window."""

    text: bytes
    lead: int
    first_window: int


class PieceMatcher:
    """Finds windows that occur more than once among pieces and flags them in ``repeated``."""

    def __init__(self, width: int, window_count: int):
        self._width = width
        self.repeated = np.zeros(window_count, bool)

    def match(self, pieces: Iterable[Piece]) -> None:
        groups = list(
            self._families(pieces, 0, self._width - anchor_length(self._width))
        )
        sizes = np.array(
            [sum(len(piece.text) for piece in group) for group in groups], int
        )
        order = np.argsort(sizes)
        for _, batch in arrays.group_indices_by_value(
            sizes[order].cumsum() // _SORT_BATCH_BYTES
        ):
            batch_pieces = [
                piece for group_index in order[batch] for piece in groups[group_index]
            ]
            self._match_neighbours(batch_pieces, sizes[order[batch]])

    def _families(
        self, pieces: Iterable[Piece], low: int, high: int
    ) -> Iterator[list[Piece]]:
        """Yield small groups of distinct pieces, keeping equal windows in the same group.

        Every window has an anchor offset between ``low`` and ``high``, so all cover the same
        context around the anchor, and pieces with different contexts share no window. Oversized
        groups are split recursively by halving the offset range, which lengthens the context.
        Duplicate pieces are flagged directly and sorted only once.
        """
        pieces_by_context: dict[bytes, dict[bytes, Piece]] = defaultdict(dict)
        for piece in pieces:
            context = piece.text[piece.lead - low : piece.lead - high + self._width]
            original = pieces_by_context[context].setdefault(piece.text, piece)
            if original is not piece:
                window_count = len(piece.text) - self._width + 1
                for start in (original.first_window, piece.first_window):
                    self.repeated[start : start + window_count] = True
        middle = (low + high) // 2
        for group in pieces_by_context.values():
            if len(group) == 1:
                continue
            if sum(map(len, group)) <= _BYTES_PER_SUFFIX_ARRAY:
                yield list(group.values())
            else:
                for subrange in ((low, middle), (middle + 1, high)):
                    yield from self._families(
                        self._narrowed(group.values(), *subrange), *subrange
                    )

    def _narrowed(
        self, pieces: Iterable[Piece], low: int, high: int
    ) -> Iterator[Piece]:
        """Trim each piece to the windows whose anchor offset is between ``low`` and ``high``."""
        for text, anchor_offset, first_window in pieces:
            first = max(anchor_offset - high, 0)
            last = min(anchor_offset - low, len(text) - self._width)
            if first <= last:
                yield Piece(
                    text[first : last + self._width],
                    anchor_offset - first,
                    first_window + first,
                )

    def _match_neighbours(
        self, pieces: Sequence[Piece], group_sizes: np.ndarray
    ) -> None:
        """Sort each group's suffixes so that equal windows are adjacent, then flag them."""
        texts, _, first_windows = zip(*pieces)
        text = b"".join(texts)
        lengths = np.array(list(map(len, texts)))
        window_counts = lengths - self._width + 1
        window_ids = np.full(len(text), -1)
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], window_counts
        )
        window_ids[starts] = arrays.concat_ranges(
            np.array(first_windows), window_counts
        )

        suffix_order = build_suffix_arrays(np.frombuffer(text, np.uint8), group_sizes)
        suffix_order = suffix_order[window_ids[suffix_order] >= 0]
        windows = np.ndarray(
            len(text) - self._width + 1, f"S{self._width}", text, strides=1
        )
        for batch_start in range(0, len(suffix_order), _PAIR_BATCH_SIZE):
            positions = suffix_order[batch_start : batch_start + _PAIR_BATCH_SIZE + 1]
            batch_windows = windows[positions]
            (matches,) = np.nonzero(batch_windows[1:] == batch_windows[:-1])
            self.repeated[window_ids[positions[np.append(matches, matches + 1)]]] = True
