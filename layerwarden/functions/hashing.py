"""Deterministic key and row hashes, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from layerwarden.functions.columns import col, cols, quote_identifier
from layerwarden.functions.comparing import to_orderable


def key_hash(key_cols: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash, so that (1, null) and (null, 1) hash differently."""
    return F.xxhash64(*cols(key_cols), *(column.isNull() for column in cols(key_cols)))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns like ``key_hash``, with support for any data type."""
    values = (to_orderable(col(field.name), field.dataType) for field in df.schema)
    return F.xxhash64(*values, *(column.isNull() for column in cols(df.columns)))


def key_bucket(key_cols: Sequence[str], num_buckets: int) -> Column:
    """Return the zero-based hash bucket of a key."""
    return F.pmod(key_hash(key_cols), F.lit(num_buckets)).cast("int")


def value_sketch_sql(field: StructField, register_bits: int) -> str:
    """Build a SQL aggregate for the HyperLogLog sketch of a column's non-null values.

    Values are hashed first because Spark's sketch supports few types and ignores empty strings.
    """
    value = quote_identifier(field.name)
    hashable = (
        value if isinstance(field.dataType, AtomicType) else f"CAST({value} AS STRING)"
    )
    return f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({hashable})), {register_bits:d})"


def key_text(key_cols: Sequence[str]) -> Column:
    """Concatenate the key columns with '|', treating nulls as empty strings."""
    return F.concat_ws(
        "|", *(F.coalesce(c.cast("string"), F.lit("")) for c in cols(key_cols))
    )


def portable_bucket(text: Column, num_buckets: int) -> Column:
    """Bucket text by the first 32 bits of its MD5, which any SQL engine can reproduce."""
    leading_bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(leading_bits, F.lit(num_buckets)).cast("int")


def row_digest(column_names: Sequence[str]) -> Column:
    """Return a SHA-256 digest of the columns, used to avoid shuffling wide rows.

    Each non-null value is prefixed with its position and length, so different rows never
    serialize to the same hash input.
    """
    cast_exprs = [f"CAST({quote_identifier(name)} AS STRING)" for name in column_names]
    prefixed_sql = ", ".join(
        f"IF({expr} IS NULL, NULL, concat('{position}:', octet_length({expr}), ':', {expr}))"
        for position, expr in enumerate(cast_exprs)
    )
    return F.unhex(F.sha2(F.expr(f"concat_ws('', {prefixed_sql})"), 256))
