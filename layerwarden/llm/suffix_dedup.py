"""Byte-level substring deduplication using suffix arrays.

The suffixes of a full corpus cannot be sorted on one machine, so the corpus is split into anchored
pieces (see ``anchored_pieces``), and only pieces that can share a substring are sorted together.

1. Count anchors with a sketch. A piece whose anchor is unique cannot have a match.
2. Deduplicate the remaining pieces within each block and shuffle them by anchor. Each shard builds
   their suffix arrays (see ``suffix_array``) and compares adjacent suffixes byte by byte.
3. Remove the bytes covered by duplicate substrings.

An anchor in boilerplate can be a hot key, with a piece in every third document. To avoid skew, its
windows are distributed across all shards and grouped individually.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.llm import arrays
from layerwarden.llm.anchored_pieces import (
    PieceBoundaries,
    Piece,
    PieceMatcher,
    anchor_length,
    split_into_pieces,
)
from layerwarden.llm.blocks import (
    BLOCK_BYTES,
    Span,
    TextBlocks,
    covered_spans,
    remove_spans,
)
from layerwarden.llm.count_min import CountMinSketch
from layerwarden.llm.frames import group_count, unpack_columns
from layerwarden.llm.shards import (
    Message,
    ShardLayout,
    process_shard_messages,
    query_shards,
)
from layerwarden.llm.window_groups import (
    DuplicateWindowFinder,
    build_known_duplicate_messages,
    collect_duplicate_positions,
)

_PIECE_FIELDS = (
    f"{DuplicateWindowFinder.MESSAGE_FIELDS}, pieces array<binary>, leads binary"
)
_CELLS_PER_ANCHOR = 32
_TEXT_BYTES_PER_SHARD = 12 << 20


def _text_offsets(texts: list[bytes]) -> np.ndarray:
    return arrays.lengths_to_offsets(list(map(len, texts)))


def _build_piece_messages(
    text: bytes, boundaries: PieceBoundaries, width: int, num_shards: int
) -> Iterator[Message]:
    """Yield messages that route each distinct piece of a block to its anchor's shard."""
    first_index_by_piece: dict[bytes, int] = {}
    bounds = enumerate(
        zip(boundaries.starts, boundaries.starts + boundaries.windows + width - 1)
    )
    first_indices = np.fromiter(
        (
            first_index_by_piece.setdefault(text[start:end], index)
            for index, (start, end) in bounds
        ),
        np.int64,
    )
    counts = np.bincount(first_indices)
    shard_ids = arrays.mix64(boundaries.hashes) % np.uint64(num_shards)
    yield from build_known_duplicate_messages(
        boundaries.take(counts[first_indices] > 1).window_starts(), shard_ids
    )

    distinct_indices = np.flatnonzero(counts)
    pieces = list(first_index_by_piece)
    boundaries = boundaries.take(distinct_indices)
    for shard, indices in arrays.group_indices_by_value(shard_ids[distinct_indices]):
        yield {
            "shard": shard,
            "positions": arrays.pack_ascending(boundaries.starts[indices]),
            "pieces": [pieces[index] for index in indices],
            "leads": arrays.pack(boundaries.leads[indices]),
        }


def _build_piece_replies(messages: list[Message], width: int) -> Iterator[Message]:
    """Match one shard's pieces and yield the positions of each block's duplicate windows."""
    texts = [text for message in messages for text in message["pieces"]]
    leads = [
        lead
        for message in messages
        for lead in arrays.unpack(message["leads"]).tolist()
    ]
    window_counts = np.array(list(map(len, texts)), np.int64) - width + 1
    window_offsets = arrays.lengths_to_offsets(window_counts).tolist()
    matcher = PieceMatcher(width, window_offsets[-1])
    matcher.match(map(Piece, texts, leads, window_offsets))

    piece_offsets = arrays.lengths_to_offsets(
        [len(message["pieces"]) for message in messages]
    )
    for message, first, end in zip(messages, piece_offsets, piece_offsets[1:]):
        is_duplicate = matcher.repeated[window_offsets[first] : window_offsets[end]]
        if is_duplicate.any():
            starts = arrays.unpack_ascending(message["positions"])
            positions = arrays.concat_ranges(starts, window_counts[first:end])[
                is_duplicate
            ]
            yield {
                "block": message["block"],
                "positions": arrays.pack_ascending(positions),
            }


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_from: int = 8192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8, and matches never cross documents. Duplicates are detected on the
    original input, and all occurrences are removed, including overlapping ones and those within a
    single document. Removal can split a multibyte character, so the text column is replaced by the
    binary column ``kept``. Adds ``n_bytes`` (before removal), ``n_removed`` and ``removed_spans``
    (maximal runs as zero-based offsets, ``stop`` exclusive).

    Null, empty and short texts are returned unchanged. Identical rows count as duplicates, and
    ids, null or not, do not affect the result. Existing columns with an output column's name are
    overwritten, and empty input produces empty output. The last two parameters only affect
    performance: an anchor with at least ``crowded_from`` pieces is treated as a hot key, and each
    task holds about ``block_bytes`` of text, or a single larger document.
    """
    if min_bytes < 1 or not 2 <= crowded_from < 1 << 16:
        raise ValueError(
            "min_bytes must be positive, and crowded_from between 2 and 65,535"
        )
    spark = docs.sparkSession
    blocks = TextBlocks(docs, id_column, text_column, block_bytes)
    estimated_anchors = (
        2 * blocks.text_bytes / (min_bytes - anchor_length(min_bytes) + 2)
    )
    sketch = CountMinSketch.of_width(
        spark, estimated_anchors * _CELLS_PER_ANCHOR, depth=2, ceiling=crowded_from
    )
    num_shards = group_count(spark, blocks.text_bytes, _TEXT_BYTES_PER_SHARD)
    # Each piece is large enough to justify its own shuffle row, so these messages need no relays.
    finder = DuplicateWindowFinder(ShardLayout(num_shards))

    def sketch_anchors(texts: list[bytes], _: list[Message]) -> Iterator[Message]:
        return sketch.sketch(
            split_into_pieces(b"".join(texts), _text_offsets(texts), min_bytes).hashes
        )

    def send_pieces(texts: list[bytes], totals: list[Message]) -> Iterator[Message]:
        text = b"".join(texts)
        boundaries = split_into_pieces(text, _text_offsets(texts), min_bytes)
        estimates = sketch.estimate(boundaries.hashes, totals)
        is_hot_key = estimates >= crowded_from
        yield from _build_piece_messages(
            text, boundaries.take((estimates > 1) & ~is_hot_key), min_bytes, num_shards
        )
        starts = boundaries.take(is_hot_key).window_starts()
        yield from finder.messages(text, starts, starts + min_bytes, starts)

    def find_duplicates(messages: list[Message]) -> Iterator[Message]:
        yield from finder.reply(
            [message for message in messages if not message["pieces"]]
        )
        yield from _build_piece_replies(
            [message for message in messages if message["pieces"]], min_bytes
        )

    def remove_duplicates(
        texts: list[bytes], replies: list[Message]
    ) -> Iterator[tuple[bytes, int, list[Span]]]:
        spans = covered_spans(
            collect_duplicate_positions(replies), min_bytes, _text_offsets(texts)
        )
        return zip(map(remove_spans, texts, spans), map(len, texts), spans)

    totals = query_shards(sketch, blocks.send(sketch_anchors, sketch.MESSAGE_FIELDS))
    pieces = blocks.send(send_pieces, _PIECE_FIELDS, totals)
    return unpack_columns(
        blocks.rewrite(
            remove_duplicates,
            process_shard_messages(pieces, find_duplicates, finder.REPLY_FIELDS),
        ),
        docs.drop(text_column).columns,
        {
            "kept": F.col("kept"),
            "n_bytes": F.col("length"),
            "n_removed": F.col("removed"),
            "removed_spans": F.col("spans"),
        },
    )
