"""Arrow UDFs that process text columns in size-bounded batches, and a batch tokenizer."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from layerwarden.llm import arrays

BATCH_BYTES = 2 << 20

# Captures a number or unit symbol; otherwise matches characters other than letters and spaces.
_NON_WORD_PATTERN = r"(\pN+(?:[.,]\pN+)*|[\p{Sc}%°])|[^\pL\pM\pN\p{Sc}%° ]+"


def text_udf(
    func: Callable[[pa.Array], object], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func`` on batches of whole texts totaling about ``BATCH_BYTES``.

    ``func`` must return one value per text, as a list or an Arrow array.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
        results = [
            pa.array(func(texts.slice(start, count)), arrow_type)
            for start, count in zip(*arrays.find_runs(batch_ids))
        ]
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    return F.arrow_udf(apply_in_batches, spark_type).asNondeterministic()


class TokenBatch(NamedTuple):
    """A batch's tokens in order, dictionary-encoded as ``codes`` into ``distinct``.

    ``texts`` holds the index of each token's source text. ``runs_on`` is true if exactly one space
    separates a token from the next token in the same text.
    """

    texts: np.ndarray
    codes: np.ndarray
    runs_on: np.ndarray
    distinct: pa.Array


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split texts into words, numbers, and currency, percent and degree symbols, preserving case."""
    token_lists = pc.split_pattern(
        pc.replace_substring_regex(texts, _NON_WORD_PATTERN, r" \1 "), " "
    )
    flat_tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    adjacent_to_next = np.zeros(len(is_nonempty), bool)
    adjacent_to_next[:-1] = is_nonempty[1:] & (text_indices[:-1] == text_indices[1:])
    return TokenBatch(
        text_indices[is_nonempty],
        encoded.indices.to_numpy(),
        adjacent_to_next[is_nonempty],
        encoded.dictionary,
    )
