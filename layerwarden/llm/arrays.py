"""NumPy helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A quick 64-bit hash of every ``width`` consecutive values; fit for filters, not for proof."""
    hashes = values * np.uint64(GOLDEN_GAMMA)
    covered = 1
    for multiplier in _MULTIPLIERS[: (width - 1).bit_length()]:
        step = min(covered, width - covered)
        doubled = hashes[:-step] * multiplier
        doubled += hashes[step:]
        hashes, covered = doubled, covered + step
    return hashes


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each piece starts when all are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]``, for each i in turn."""
    numbers = (starts - counts.cumsum() + counts).repeat(counts)
    numbers += np.arange(len(numbers))
    return numbers


def runs_from_breaks(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of a sequence that is cut after each i with ``breaks[i]``."""
    edges = np.ones(len(breaks) + 2, bool)
    edges[1:-1] = breaks
    (edges,) = edges.nonzero()
    return edges[:-1], edges[1:] - edges[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return runs_from_breaks(values[1:] != values[:-1])


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the places that hold it, both ascending."""
    order = np.argsort(values, kind="stable")
    for start, count in zip(*find_runs(values[order])):
        yield int(values[order[start]]), order[start : start + count]


def pack(numbers: np.ndarray) -> bytes:
    """Compress numbers that are not negative. Laid out by byte plane, small ones take few bits."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * place for place, plane in enumerate(planes)
    )


def pack_ascending(numbers: np.ndarray) -> bytes:
    """Compress one or more ascending numbers as the first and the gaps between them."""
    return int(numbers[0]).to_bytes(8, "little") + pack(
        np.diff(numbers, prepend=numbers[0])
    )


def unpack_ascending(packed: bytes) -> np.ndarray:
    return int.from_bytes(packed[:8], "little") + unpack(packed[8:]).cumsum()
