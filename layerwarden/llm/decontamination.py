"""Detect benchmark items in a corpus, including variants with changed names, numbers or units.

Items and documents are normalised to templates (see ``templates``) and joined on token windows.
Matches at the same alignment of an item and a document must fill the slots consistently: a value
repeated in the item must repeat in the document, and distinct names must stay distinct. This
distinguishes a re-parameterised question from one that only shares its phrasing.

A fixed-size bitmap filters out nearly all corpus windows before the join. A very large benchmark
saturates the bitmap and makes the join larger, but never changes the result. Texts are deduplicated
before the join, and common (``stock``) phrases shared by many items are only joined for text-item
pairs that also match on a rarer window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.llm.frames import (
    join_lookup,
    broadcast_if_small,
    text_of,
    unique_column_name,
)
from layerwarden.llm.templates import (
    NAME_PLACEHOLDER,
    WINDOW_FIELDS,
    build_token_sequences,
)
from layerwarden.llm.tokens import text_udf
from layerwarden.session import materialize

_BITMAP_BITS = 26


def _bitmap_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BITMAP_BITS)).view(np.int64)


def _text_digest(text_column: str) -> Column:
    """Return the text's MD5 digest, used as the join key so results do not depend on ids."""
    return F.unhex(F.md5(text_of(text_column)))


def _build_item_windows(
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    window: int,
    min_item_tokens: int,
) -> DataFrame:
    """Return one row per window of each benchmark item, with the ``tokens`` that it covers.

    An item shorter than ``window`` forms a single window. When a name fills a slot, only its last
    word counts as covered.
    """

    def extract_windows(texts: pa.Array) -> list[list[tuple]]:
        (verbatim, slotted), windows_by_text = build_token_sequences(texts), [
            [] for _ in range(len(texts))
        ]
        token_counts = verbatim.lengths.tolist()
        for sequence in (verbatim, slotted):
            widths = np.minimum(sequence.lengths, window)
            for width in np.unique(widths[widths >= min_item_tokens]).tolist():
                positions, hashes = sequence.windows(width)
                columns = (
                    sequence.texts_at(positions),
                    positions,
                    _bitmap_indices(hashes),
                )
                for text_index, position, bit in np.column_stack(columns).tolist():
                    if width == widths[text_index]:
                        window_values = sequence.window(text_index, position, width)
                        tokens = sequence.places[position : position + width].tolist()
                        windows_by_text[text_index].append(
                            (*window_values, tokens, token_counts[text_index], bit)
                        )
        return windows_by_text

    fields = f"{WINDOW_FIELDS}, tokens: array<int>, item_tokens: int, bit: bigint"
    items = benchmark.select(
        col(id_column).alias("id"),
        F.make_valid_utf8(text_of(text_column)).alias("text"),
    ).distinct()
    return materialize(
        items.select(
            F.struct("id", F.xxhash64("text").alias("text_hash")).alias("item"),
            text_udf(extract_windows, f"array<struct<{fields}>>")(F.col("text")).alias(
                "windows"
            ),
        )
        .select("item", F.inline("windows"))
        .withColumnsRenamed({"start": "item_start", "slots": "item_slots"})
    )


def _flag_common_phrases(
    item_windows: DataFrame, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Flag each item's most frequent windows as ``stock``.

    The flagged windows cover too few tokens to meet the threshold on their own, so a text that
    contains the item must also match an unflagged window. Items with too few tokens to ever meet
    the threshold are dropped.
    """
    item_keys = ("item", "item_tokens")
    template_counts = item_windows.groupBy(F.col("template").alias("key")).count()
    counted_df = join_lookup(
        item_windows,
        F.col("template"),
        template_counts,
        lambda match: {"uses": match["count"]},
    )
    cumulative_tokens = F.count("*").over(
        Window.partitionBy(*item_keys).orderBy(F.desc("uses"))
    )
    frequency_cutoffs = (
        counted_df.withColumn("token", F.explode("tokens"))
        .groupBy(*item_keys, "token")
        .agg(F.max("uses").alias("uses"))
        .withColumn("as_common", cumulative_tokens)
        .filter(meets_threshold(F.col("as_common")))
        .groupBy("item")
        .agg(F.max("uses").alias("bound"))
    )
    is_common = (F.col("uses") > F.col("bound")).alias("stock")
    return materialize(
        counted_df.join(frequency_cutoffs, "item").select(
            *item_windows.columns, is_common
        )
    )


def _bitmap(item_windows: DataFrame) -> np.ndarray:
    """Build a bitmap of the window hashes, which is 8 MiB regardless of benchmark size."""
    words = (
        item_windows.groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), "<i8")
    bitmap[np.array(words["word"])] = np.array(words["bits"])
    return bitmap.view(np.uint8)


def _candidate_windows(
    text: Column, bitmap: np.ndarray, widths: Sequence[int]
) -> Column:
    """Return the windows of ``text`` that pass the bitmap filter."""

    def extract_windows(texts: pa.Array) -> list[list[tuple]]:
        windows_by_text = [[] for _ in range(len(texts))]
        for sequence, width in product(build_token_sequences(texts), widths):
            positions, hashes = sequence.windows(width)
            bits = _bitmap_indices(hashes)
            positions = positions[bitmap[bits >> 3] >> (bits & 7) & 1 == 1]
            for text_index, position in zip(
                sequence.texts_at(positions).tolist(), positions.tolist()
            ):
                windows_by_text[text_index].append(
                    sequence.window(text_index, position, width)
                )
        return windows_by_text

    return text_udf(extract_windows, f"array<struct<{WINDOW_FIELDS}>>")(
        F.make_valid_utf8(text)
    )


def _is_consistent_substitution(pairs: Column) -> Column:
    """Check that the distinct (``item_slots``, ``slots``) pairs form a consistent substitution."""
    names = F.filter(pairs["slots"], lambda value: value.startswith(NAME_PLACEHOLDER))
    return (F.size(F.array_distinct(pairs["item_slots"])) == F.size(pairs)) & (
        F.size(F.array_distinct(names)) == F.size(names)
    )


def _match_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join text windows to item windows, skipping text-item pairs with only common phrases."""
    rare_matches = materialize(
        windows.join(item_windows.filter("NOT stock"), "template")
    )
    common_matches = (
        rare_matches.select("key", "item")
        .distinct()
        .join(item_windows.filter("stock"), "item")
        .join(windows, ["key", "template"])
    )
    return rare_matches.unionByName(common_matches)


def _compute_overlaps(matches: DataFrame) -> DataFrame:
    """Count the item tokens covered by consistent matches (``matched_tokens``) per text and item."""
    item_start = F.col("item_start")
    group_keys = ("key", "item", "item_tokens")

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    return (
        matches.groupBy(*group_keys, F.col("start") - item_start, F.size("slots") > 0)
        .agg(
            collect_union(F.col("tokens")).alias("tokens"),
            collect_union(F.arrays_zip("item_slots", "slots")).alias("pairs"),
        )
        .filter(_is_consistent_substitution(F.col("pairs")))
        .groupBy(*group_keys)
        .agg(F.size(collect_union(F.col("tokens"))).alias("matched_tokens"))
    )


class Decontaminator:
    """Detects benchmark items in texts.

    A text contains an item if consistent matches of ``window`` tokens cover at least ``min_tokens``
    of the item's tokens, or at least the fraction ``min_coverage`` of them. Items with fewer than
    ``shortest_item`` tokens, including null and empty ones, are ignored because they would match by
    chance. Duplicate items count once, and items with a null id are treated like any other.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        *,
        window: int = 8,
        min_tokens: int = 13,
        min_coverage: float = 0.7,
        shortest_item: int = 6,
        item_id_column: str = "item_id",
        item_text_column: str = "text",
    ):
        if not 1 <= shortest_item <= window:
            raise ValueError("shortest_item must be between 1 and the window")
        self._min_tokens = min_tokens
        self._min_coverage = min_coverage
        windows = _build_item_windows(
            benchmark, item_id_column, item_text_column, window, shortest_item
        )
        self._items = _flag_common_phrases(windows, self._is_enough)
        self._widths = sorted(
            self._items.agg(F.collect_set(F.size("tokens"))).first()[0]
        )
        self._bitmap = _bitmap(self._items)

    def _is_enough(self, token_count: Column) -> Column:
        return (token_count >= self._min_tokens) | (
            token_count / F.col("item_tokens") >= self._min_coverage
        )

    def matches(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Return the raw matches: one row per window shared by a text and an item.

        Texts are deduplicated by ``key``, their MD5 digest. ``template`` is the window, with
        ``start`` and ``slots`` in the text, and ``item_start`` and ``item_slots`` in ``item``.
        Text-item pairs that share only common phrases are omitted.
        """
        candidates = _candidate_windows(
            text_of(text_column), self._bitmap, self._widths
        )
        windows = docs.select(
            _text_digest(text_column).alias("key"), candidates.alias("windows")
        )
        deduplicated_df = windows.filter(F.size("windows") > 0).dropDuplicates(["key"])
        return _match_windows(
            materialize(deduplicated_df.select("key", F.inline("windows"))), self._items
        )

    def _findings(self, docs: DataFrame, text_column: str) -> DataFrame:
        """Return one row per contaminated text, with its item count and best match."""
        matched_tokens = F.col("matched_tokens")
        coverage = matched_tokens / F.col("item_tokens")
        sort_key = F.struct(
            (-coverage).alias("shortfall"),
            F.col("item.id").alias("item_id"),
            matched_tokens,
        )
        return (
            _compute_overlaps(self.matches(docs, text_column=text_column))
            .filter(self._is_enough(matched_tokens))
            .groupBy("key")
            .agg(F.count("*").alias("n_items"), F.min(sort_key).alias("best"))
        )

    def flag(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``contaminated``, ``n_items``, ``item_id``, ``matched_tokens`` and ``coverage``.

        The last three describe the item with the highest coverage (ties go to the smallest id) and
        are null, 0 and 0 for clean rows.

        Results depend only on the full text, so duplicate rows get the same result and ids may be
        null. Null and empty texts are clean, as is every row if the benchmark is empty. Other
        columns pass through unless a result has the same name. Empty input gives empty output.
        """

        def derive_flag_columns(match: Column) -> dict[str, Column]:
            best = match["best"]
            return {
                "contaminated": match.isNotNull(),
                "n_items": F.coalesce(match["n_items"], F.lit(0)),
                "item_id": best["item_id"],
                "matched_tokens": F.coalesce(best["matched_tokens"], F.lit(0)),
                "coverage": F.coalesce(-best["shortfall"], F.lit(0.0)),
            }

        contaminated_df = broadcast_if_small(self._findings(docs, text_column))
        return join_lookup(
            docs, _text_digest(text_column), contaminated_df, derive_flag_columns
        )

    def clean(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Drop the rows that ``flag`` would mark as contaminated, preserving the input schema."""
        key_column = unique_column_name(docs)
        contaminated_keys = broadcast_if_small(
            self._findings(docs, text_column).select("key").toDF(key_column)
        )
        return docs.join(
            contaminated_keys,
            _text_digest(text_column) == F.col(key_column),
            "left_anti",
        )
