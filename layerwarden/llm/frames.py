"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, cols
from layerwarden.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def text_of(name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name, existing_names = "_work", {name.lower() for name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: ColumnDeriver
) -> DataFrame:
    """Add the columns from ``derive_columns(value)``, evaluating ``value`` once per row."""
    temp_column = unique_column_name(df)
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(derive_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def pack_other_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns and pack all others into the struct ``rest`` to avoid collisions."""
    return df.select(
        *cols(names), F.struct(*cols(df.drop(*names).columns)).alias("rest")
    )


def unpack_columns(
    df: DataFrame, names: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Select the fields ``names`` from the struct ``rest``, followed by ``results``.

    A result with the same name as a field replaces it in place.
    """
    columns = {name.lower(): F.col("rest")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, derive_columns: ColumnDeriver
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns derived from each row's match.

    ``lookup_df`` must be unique on its ``key`` column, and the join is null-safe.
    ``derive_columns`` receives the matching row as a struct, which is null if there is no match.

    A null-safe join never reuses the partitioning of an upstream aggregate, which lets adaptive
    query execution split a skewed key across many tasks.
    """
    temp_column = unique_column_name(df)
    match = F.col(temp_column)
    packed_df = lookup_df.select(F.struct("*").alias(temp_column))
    joined_df = df.join(packed_df, join_key.eqNullSafe(match["key"]), "left")
    return joined_df.withColumns(dict(derive_columns(match))).drop(temp_column)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width columns, with a broadcast hint if it is small enough."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def group_count(spark: SparkSession, total_size: float, group_size: float) -> int:
    """Return the number of groups needed to stay within ``group_size`` and use every core."""
    return max(
        math.ceil(total_size / group_size), 4 * spark.sparkContext.defaultParallelism
    )
