"""A distributed count-min sketch whose width scales with the corpus.

Each block builds a sparse sketch of its own items, keeping only non-zero cells. The sketch's
columns are partitioned into fixed-size shards. Each shard sums the blocks' counts for its cells
and replies to each block with the totals of the cells it sent. Nothing is broadcast or collected,
and an item costs one cell per block and row regardless of its frequency.

See Cormode and Muthukrishnan, "An Improved Data Stream Summary: The Count-Min Sketch" (2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from layerwarden.llm import arrays
from layerwarden.llm.shards import Message, ShardLayout

SHARD_CELLS = 1 << 25


def _unpack_totals(replies: Iterable[Message]) -> np.ndarray:
    sorted_replies = sorted(replies, key=lambda reply: reply["shard"])
    return np.concatenate([arrays.unpack(reply["totals"]) for reply in sorted_replies])


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``depth`` rows, each partitioned into ``shards``. Counters saturate at
    ``ceiling``, which must be below 65,536. Each block sends the output of ``sketch`` and passes
    the replies to ``estimate``."""

    depth: int
    shards: ShardLayout
    shard_cells: int
    ceiling: int

    MESSAGE_FIELDS = "cells binary, counts binary"
    REPLY_FIELDS = "totals binary"

    @classmethod
    def of_width(
        cls, spark: SparkSession, width: float, depth: int, ceiling: int
    ) -> CountMinSketch:
        shards = ShardLayout.holding(spark, width, SHARD_CELLS)
        return cls(depth, shards, max(1, math.ceil(width / shards.count)), ceiling)

    def sketch(self, hashes: np.ndarray) -> Iterator[Message]:
        """Sketch one block's item hashes and yield the counts as messages to the shards."""
        for row in range(self.depth):
            cells, counts = np.unique(self._cells(hashes, row), return_counts=True)
            yield from self._messages(cells, counts, self.shards.span)

    def estimate(self, hashes: np.ndarray, replies: list[Message]) -> np.ndarray:
        """Return an upper bound on each sketched item's corpus count, capped at ``ceiling``."""
        estimates = np.full(len(hashes), self.ceiling)
        shards_per_row = self.shards.count // self.shards.span
        for row in range(self.depth if len(hashes) else 0):
            totals = _unpack_totals(
                reply for reply in replies if reply["shard"] // shards_per_row == row
            )
            _, cell_indices = np.unique(self._cells(hashes, row), return_inverse=True)
            np.minimum(estimates, totals[cell_indices], out=estimates)
        return estimates

    def reply(self, messages: list[Message]) -> Iterator[Message]:
        """Merge one shard's partial sketches and reply to each sender with its cells' totals."""
        totals = np.zeros(self.shard_cells, np.uint16)
        shard_offset = messages[0]["shard"] * self.shard_cells
        message_cells = [
            (arrays.unpack_ascending(m["cells"]) - shard_offset).astype(np.int32)
            for m in messages
        ]
        for message, cells in zip(messages, message_cells):
            sums = totals[cells] + arrays.unpack(message["counts"])
            totals[cells] = np.minimum(sums, self.ceiling)
        for message, cells in zip(messages, message_cells):
            yield {"block": message["block"], "totals": arrays.pack(totals[cells])}

    def forward(self, messages: list[Message]) -> Iterator[Message]:
        all_cells = np.concatenate(
            [arrays.unpack_ascending(m["cells"]) for m in messages]
        )
        counts = np.concatenate([arrays.unpack(m["counts"]) for m in messages])
        cells, cell_indices = np.unique(all_cells, return_inverse=True)
        return self._messages(cells, np.bincount(cell_indices, counts), span=1)

    def hand_back(
        self, messages: list[Message], replies: list[Message]
    ) -> Iterator[Message]:
        message_cells = [
            arrays.unpack_ascending(message["cells"]) for message in messages
        ]
        _, cell_indices = np.unique(np.concatenate(message_cells), return_inverse=True)
        totals = np.split(
            _unpack_totals(replies)[cell_indices],
            np.cumsum(list(map(len, message_cells))),
        )
        for message, block_totals in zip(messages, totals):
            yield {"block": message["block"], "totals": arrays.pack(block_totals)}

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        seed = np.uint64((row + 1) * arrays.GOLDEN_GAMMA % 2**64)
        width = self.shards.count * self.shard_cells
        return row * width + (arrays.mix64(hashes + seed) % np.uint64(width)).view(
            np.int64
        )

    def _messages(
        self, cells: np.ndarray, counts: np.ndarray, span: int
    ) -> Iterator[Message]:
        shard_ids = cells // (span * self.shard_cells)
        for start, length in zip(*arrays.find_runs(shard_ids)):
            shard_slice = slice(start, start + length)
            yield {
                "shard": int(shard_ids[start]),
                "cells": arrays.pack_ascending(cells[shard_slice]),
                "counts": arrays.pack(np.minimum(counts[shard_slice], self.ceiling)),
            }
