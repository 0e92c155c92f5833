"""Word-level substring deduplication with a count-min sketch prefilter.

1. Build a sketch of the word windows in each block of documents, then merge the sketches.
2. Group windows with an estimated count of at least two by their words. The sketch never
   underestimates, so no duplicate is missed, and most windows cost a few bits instead of a digest.
3. Remove the words covered by confirmed duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.llm import arrays
from layerwarden.llm.blocks import (
    BLOCK_BYTES,
    Span,
    TextBlocks,
    covered_spans,
    remove_spans,
)
from layerwarden.llm.count_min import CountMinSketch
from layerwarden.llm.frames import unpack_columns
from layerwarden.llm.shards import Message, ShardLayout, query_shards
from layerwarden.llm.window_groups import (
    DuplicateWindowFinder,
    collect_duplicate_positions,
)

_BYTES_PER_WORD = 6
_WINDOWS_PER_SHARD = 2_000_000

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class _WordWindows:
    """Sliding word windows over a block, normalized to exactly one space after each word."""

    def __init__(self, texts: list[bytes], width: int):
        word_counts, normalized_texts = [], []
        for words in map(bytes.split, texts):
            word_counts.append(len(words))
            normalized_texts.append(b" ".join([*words, b""]))
        self.text = b"".join(normalized_texts)
        space_positions = np.flatnonzero(np.frombuffer(self.text, np.uint8) == ord(" "))
        self.word_starts = np.concatenate([[0], space_positions + 1])
        self.positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(word_counts)[:-1],
            np.maximum(np.array(word_counts) - width + 1, 0),
        )
        self.hashes = arrays.window_hashes(self._word_hashes(), width)[self.positions]

    def _word_hashes(self) -> np.ndarray:
        """Hash each word's length and first and last 8 bytes. Collisions only add candidates."""
        starts = self.word_starts[:-1]
        lengths = np.diff(self.word_starts) - 1
        uint64_view = np.ndarray(len(self.text), "<u8", self.text + bytes(8), strides=1)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        hashes = arrays.mix64(uint64_view[starts] << excess_bits) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] += uint64_view[starts[long_words] + lengths[long_words] - 8]
        return hashes


def _remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove spans of words from a text, including each span's trailing whitespace."""
    if not spans:
        return text
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    return remove_spans(text, word_starts[np.array(spans)].tolist())


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_depth: int = 2,
    cells_per_word: float = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and all occurrences are removed, including those within a single document. The
    text column holds the remaining text with its original whitespace. Adds ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (zero-based word indices, ``stop`` exclusive).

    Null, empty and short texts are returned unchanged. Identical rows count as duplicates, and
    ids, null or not, do not affect the result. Existing columns with an output column's name are
    overwritten, and empty input produces empty output. The last three parameters only affect
    performance; each task holds about ``block_bytes`` of text, or a single larger document.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    blocks = TextBlocks(docs, id_column, text_column, block_bytes)
    estimated_words = blocks.text_bytes / _BYTES_PER_WORD
    sketch = CountMinSketch.of_width(
        spark, estimated_words * cells_per_word, sketch_depth, ceiling=2
    )
    finder = DuplicateWindowFinder(
        ShardLayout.holding(spark, estimated_words, _WINDOWS_PER_SHARD)
    )

    def sketch_windows(texts: list[bytes], _: list[Message]) -> Iterator[Message]:
        return sketch.sketch(_WordWindows(texts, window).hashes)

    def send_candidates(texts: list[bytes], totals: list[Message]) -> Iterator[Message]:
        windows = _WordWindows(texts, window)
        candidates = windows.positions[sketch.estimate(windows.hashes, totals) > 1]
        starts = windows.word_starts[candidates]
        ends = windows.word_starts[candidates + window]
        return finder.messages(windows.text, starts, ends, candidates)

    def remove_duplicates(
        texts: list[bytes], replies: list[Message]
    ) -> Iterator[tuple[bytes, int, list[Span]]]:
        word_counts = [len(text.split()) for text in texts]
        spans = covered_spans(
            collect_duplicate_positions(replies),
            window,
            arrays.lengths_to_offsets(word_counts),
        )
        return zip(map(_remove_word_spans, texts, spans), word_counts, spans)

    totals = query_shards(sketch, blocks.send(sketch_windows, sketch.MESSAGE_FIELDS))
    duplicates = query_shards(
        finder, blocks.send(send_candidates, finder.MESSAGE_FIELDS, totals)
    )
    return unpack_columns(
        blocks.rewrite(remove_duplicates, duplicates),
        docs.columns,
        {
            text_column: F.col("kept").cast("string"),
            "n_words": F.col("length"),
            "n_removed": F.col("removed"),
            "removed_spans": F.col("spans"),
        },
    )
