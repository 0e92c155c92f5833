"""Bloom filter prefiltering: drop rows that cannot match a smaller table before any shuffle.

A batch usually touches a small part of history but may still have too many keys to broadcast. Its
keys are therefore hashed into a fixed-size bitmap, a Bloom filter with one hash function. A row
whose bit is unset has no match; the subsequent exact join removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.hashing import key_bucket

# Caps the broadcast size. At 64 bits per word, ten million keys give a 7% false positive rate.
BITMAP_WORDS = 2**21


def _key_types_match(rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> bool:
    """Check that the key types match, since equal values of different types hash differently."""
    return all(
        rows.schema[name].dataType == lookup_df.schema[name].dataType for name in key
    )


def _bitmap(lookup_df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the broadcast key bitmap and the join condition that tests a row's bit in it."""
    bit_position = key_bucket(key, BITMAP_WORDS * 64)
    word_index = F.shiftright(bit_position, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_position.bitwiseAND(63)
    )
    bitmap = F.broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    return bitmap, (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )


def split_by_possible_match(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the keys in ``lookup_df``.

    Null is treated as a regular key value.
    """
    if not _key_types_match(rows, lookup_df, key):
        return rows, rows.limit(0)
    bitmap, is_bit_set = _bitmap(lookup_df, key)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def filter_possible_matches(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key occurs in ``lookup_df``, possibly with false positives."""
    return split_by_possible_match(rows, lookup_df, key)[0]


def mark_possible_matches(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the rows ``filter_possible_matches`` would keep.

    This allows checking against several lookup tables in a single scan.
    """
    if not _key_types_match(rows, lookup_df, key):
        return rows.withColumn(flag_col, F.lit(True))
    joined_df = rows.join(*_bitmap(lookup_df, key), "left")
    return joined_df.withColumn(flag_col, F.col("_bits").isNotNull()).drop(
        "_word", "_bits"
    )
