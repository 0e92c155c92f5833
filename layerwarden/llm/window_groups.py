"""Find duplicate text windows across blocks.

Each window is shuffled as the 128-bit digest of its bytes plus its position within its block. With
10**13 windows, the probability of any hash collision is below 10**-12. Windows are deduplicated
within their block first, so each block sends even the most frequent window only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from layerwarden.llm import arrays
from layerwarden.llm.shards import Message, ShardLayout

_WINDOW_BATCH_SIZE = 1 << 16


def _hash_windows(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = bytearray()
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
        bounds = zip(starts[batch].tolist(), ends[batch].tolist())
        digests += b"".join([xxh3_128_digest(text[start:end]) for start, end in bounds])
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _find_duplicate_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: first occurrences, and digests that occur more than once."""
    is_first, is_duplicate = np.zeros((2, len(digests)), bool)
    if not len(digests):
        return is_first, is_duplicate
    order = np.lexsort(digests.T)
    sorted_digests = digests[order]
    starts, counts = arrays.runs_from_breaks(
        (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
    )
    is_first[order[starts]] = True
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_first, is_duplicate


def _unpack_digests(messages: list[Message]) -> np.ndarray:
    buffer = b"".join(message["digests"] or b"" for message in messages)
    return np.frombuffer(buffer, "<u8").reshape(-1, 2)


def _build_replies(
    messages: list[Message], is_duplicate: np.ndarray
) -> Iterator[Message]:
    """Yield replies with each sender's duplicate positions.

    ``is_duplicate`` is a mask over ``_unpack_digests(messages)``.
    """
    ends = np.cumsum([len(message["digests"] or b"") // 16 for message in messages])
    for message, mask in zip(messages, np.split(is_duplicate, ends)):
        if message["digests"] is None:
            yield message
        elif mask.any():
            positions = arrays.unpack_ascending(message["positions"])[mask]
            yield {
                "block": message["block"],
                "positions": arrays.pack_ascending(positions),
            }


def build_known_duplicate_messages(
    positions: np.ndarray, shard_ids: np.ndarray
) -> Iterator[Message]:
    """Yield a message of known duplicate positions, which the first shard listed echoes back."""
    if len(positions):
        yield {
            "shard": int(shard_ids[0]),
            "positions": arrays.pack_ascending(positions),
        }


@dataclass(frozen=True)
class DuplicateWindowFinder:
    """Finds duplicate windows by exchanging messages between blocks and shards.

    Each block sends ``messages`` and passes the replies to ``collect_duplicate_positions``.
    """

    shards: ShardLayout

    MESSAGE_FIELDS = "positions binary, digests binary"
    REPLY_FIELDS = "positions binary"

    def messages(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
    ) -> Iterator[Message]:
        """Build lookup messages for the windows ``text[start:end]`` at ascending ``positions``."""
        return self._messages(
            _hash_windows(text, starts, ends), positions, self.shards.span
        )

    def reply(self, messages: list[Message]) -> Iterator[Message]:
        return _build_replies(
            messages, _find_duplicate_digests(_unpack_digests(messages))[1]
        )

    def forward(self, messages: list[Message]) -> Iterator[Message]:
        digests = _unpack_digests(messages)
        return self._messages(digests, np.arange(len(digests)), span=1)

    def hand_back(
        self, messages: list[Message], replies: list[Message]
    ) -> Iterator[Message]:
        is_duplicate = np.zeros(len(_unpack_digests(messages)), bool)
        is_duplicate[collect_duplicate_positions(replies)] = True
        return _build_replies(messages, is_duplicate)

    def _messages(
        self, digests: np.ndarray, positions: np.ndarray, span: int
    ) -> Iterator[Message]:
        is_first, is_duplicate = _find_duplicate_digests(digests)
        digests = digests[is_first]
        shard_ids = digests[:, 0] % np.uint64(self.shards.count) // np.uint64(span)
        yield from build_known_duplicate_messages(positions[is_duplicate], shard_ids)
        positions = positions[is_first]
        for shard_id, indices in arrays.group_indices_by_value(shard_ids):
            yield {
                "shard": shard_id,
                "positions": arrays.pack_ascending(positions[indices]),
                "digests": digests[indices].tobytes(),
            }


def collect_duplicate_positions(replies: list[Message]) -> np.ndarray:
    """Return all positions in one block's replies, sorted in ascending order."""
    position_arrays = [arrays.unpack_ascending(reply["positions"]) for reply in replies]
    return np.sort(np.concatenate([np.zeros(0, np.int64), *position_arrays]))
