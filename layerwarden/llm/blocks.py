"""Multi-pass processing of a corpus that is hash-partitioned into blocks of a few megabytes.

Between passes, blocks exchange compact messages instead of text. A document's block and its sort
order within it depend only on its id and text, so recomputing a block is deterministic and
positions are stable across passes. All passes run in one plan and share one shuffle of the text.

Rows with the same id and text hash to the same block, which can cause skew. A duplicate group (a
``pile``) larger than a block is replaced by two placeholder rows, enough for the text to still
count as repeated. The placeholders' result is then joined back to every row in the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerwarden.functions.columns import col
from layerwarden.llm.arrays import runs_from_breaks
from layerwarden.llm.frames import join_lookup, broadcast_if_small, group_count
from layerwarden.llm.shards import Message, MessageFormat
from layerwarden.session import materialize

BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 64

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

Span = tuple[int, int]


def _sort_block(block: pa.Table) -> tuple[pa.Table, list[bytes]]:
    pa.default_memory_pool().release_unused()
    block = block.sort_by([("place", "ascending"), ("text", "ascending")])
    return block, [text or b"" for text in block["text"].to_pylist()]


def _expand_placeholder_rows(
    edited_df: DataFrame, skewed_df: DataFrame, result_columns: list[str]
) -> DataFrame:
    """Replace the placeholders in ``edited_df`` with the original rows and their results."""
    group_key = F.col("pile")
    placeholders = (
        edited_df.where(group_key.isNotNull())
        .select(group_key.alias("key"), *result_columns)
        .distinct()
    )
    skewed_df = join_lookup(
        skewed_df,
        group_key,
        placeholders,
        lambda match: {name: match[name] for name in result_columns},
    )
    return edited_df.where(group_key.isNull()).unionByName(skewed_df)


class TextBlocks:
    """The UTF-8 texts of ``docs``, partitioned into blocks by a hash of id and text.

    Hashing the id spreads duplicate texts across blocks.
    """

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, block_bytes: int
    ):
        self._rows = docs.select(
            F.xxhash64(col(id_column), col(text_column)).alias("place"),
            col(text_column).cast("binary").alias("text"),
            F.struct(*map(col, docs.drop(text_column).columns)).alias("rest"),
            F.lit(None).cast("string").alias("pile"),
        )
        group_bytes = F.col("bytes") + F.col("rows") * _BYTES_PER_ROW
        observation = Observation()
        skewed_keys = broadcast_if_small(
            self._rows.groupBy("place")
            .agg(
                F.count("*").alias("rows"),
                F.zeroifnull(F.sum(F.length("text"))).alias("bytes"),
            )
            .withColumn("is_pile", (F.col("rows") > 2) & (group_bytes > block_bytes))
            .observe(
                observation, F.sum("bytes"), F.sum(group_bytes), F.count_if("is_pile")
            )
            .where("is_pile")
            .select("place")
        )
        self.text_bytes, total_bytes, skewed_key_count = (
            total or 0 for total in observation.get.values()
        )
        self._count = group_count(docs.sparkSession, total_bytes, block_bytes)
        self._piled = self._set_aside(skewed_keys) if skewed_key_count else None

    def _set_aside(self, skewed_keys: DataFrame) -> DataFrame:
        """Replace each skewed group with two placeholder rows and return the original rows."""
        digest = F.coalesce(F.sha2("text", 256), F.lit("null"))
        skewed_df = self._rows.join(skewed_keys, "place", "left_semi").withColumn(
            "pile", digest
        )
        placeholders = materialize(skewed_df.dropDuplicates(["pile"]))
        unskewed_df = self._rows.join(skewed_keys, "place", "left_anti")
        self._rows = unskewed_df.unionByName(placeholders).unionByName(placeholders)
        return skewed_df.select("rest", "pile")

    def _grouped(self) -> GroupedData:
        block = F.pmod("place", F.lit(self._count)).cast("int").alias("block")
        return self._rows.select(block, "*").groupBy("block")

    def send(
        self,
        build_messages: Callable[[list[bytes], list[Message]], Iterable[Message]],
        fields: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``build_messages`` to each block's texts and replies, and return the messages.

        Each message contains ``fields`` and its destination ``shard``.
        """
        message_format = MessageFormat(fields)
        schema = message_format.schema

        def process_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            messages = build_messages(_sort_block(block)[1], block_replies.to_pylist())
            return message_format.table(messages, block=block["block"][0])

        if replies is None:
            return self._grouped().applyInArrow(
                lambda block: process_block(block, pa.table({})), schema
            )
        return (
            self._grouped()
            .cogroup(replies.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def rewrite(
        self,
        edit: Callable[
            [list[bytes], list[Message]], Iterable[tuple[bytes, int, list[Span]]]
        ],
        replies: DataFrame,
    ) -> DataFrame:
        """Return one row per document with ``kept`` bytes, ``length`` and ``spans`` from ``edit``.

        ``removed`` is the total length of the spans, and ``rest`` is a struct of the document's
        other columns. Null texts stay null.
        """
        result_schema = StructType.fromDDL(
            f"kept binary, length bigint, spans {SPANS_SCHEMA}"
        )
        schema = StructType(
            [*result_schema, self._rows.schema["rest"], self._rows.schema["pile"]]
        )
        arrow_schema = to_arrow_schema(schema)

        def edit_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            block, texts = _sort_block(block)
            edited_texts, lengths, spans = zip(*edit(texts, block_replies.to_pylist()))
            null_mask = block["text"].is_null().to_numpy()
            columns = [
                pa.array(edited_texts, pa.binary(), mask=null_mask),
                lengths,
                spans,
            ]
            return pa.table(
                [*columns, block["rest"], block["pile"]], schema=arrow_schema
            )

        edited_df = (
            self._grouped()
            .cogroup(replies.groupBy("block"))
            .applyInArrow(edit_block, schema)
        )
        if self._piled is not None:
            edited_df = _expand_placeholder_rows(
                materialize(edited_df), self._piled, result_schema.names
            )
        zero = F.lit(0).cast("bigint")
        return edited_df.drop("pile").withColumn(
            "removed",
            F.aggregate("spans", zero, lambda acc, span: acc + span.stop - span.start),
        )


def covered_spans(
    starts: np.ndarray, width: int, offsets: np.ndarray
) -> list[list[Span]]:
    """Merge overlapping or adjacent windows into spans for each document. ``starts`` holds the
    windows' ascending block positions, and ``offsets`` the documents' start positions.
    """
    spans: list[list[Span]] = [[] for _ in offsets[1:]]
    if len(starts):
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        run_starts, run_lengths = runs_from_breaks(
            (np.diff(starts) > width) | (np.diff(doc_indices) != 0)
        )
        doc_offsets = offsets[doc_indices[run_starts]]
        begins = starts[run_starts] - doc_offsets
        ends = starts[run_starts + run_lengths - 1] + width - doc_offsets
        for doc_index, begin, end in zip(
            doc_indices[run_starts].tolist(), begins.tolist(), ends.tolist()
        ):
            spans[doc_index].append((begin, end))
    return spans


def remove_spans(text: bytes, spans: Iterable[Span]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2]))
