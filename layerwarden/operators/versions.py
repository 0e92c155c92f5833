"""Deduplicate to one row per key.

Keys are declared but not enforced, so ties can occur. Tie-breaking is deterministic: the maximum
row is kept, comparing columns in table order, with nulls lowest and strings compared bytewise.
Maps are compared by their sorted entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import any_null, col, cols, first_matching_label
from layerwarden.functions.comparing import is_orderable, to_orderable
from layerwarden.model import TECH, TechnicalColumns


def _get_ranking_columns(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(name for name in df.columns if name not in key and name not in order_by),
    ]


def ranking_struct(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> Column:
    """Return the non-key columns as a struct that sorts by ``order_by``, then in table order."""
    fields = (df.schema[name] for name in _get_ranking_columns(df, key, order_by))
    return F.struct(
        *(to_orderable(col(f.name), f.dataType).alias(f.name) for f in fields)
    )


def max_row_struct(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    among: Column | None = None,
) -> Column:
    """Aggregate to the non-key columns of the row matching ``among`` with the highest ``ranking_struct``."""
    rank = ranking_struct(df, key, order_by)
    rank = rank if among is None else F.when(among, rank)
    if is_orderable(df.schema):
        return F.max(rank)
    return F.max_by(F.struct(*cols(_get_ranking_columns(df, key, order_by))), rank)


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row for each key, comparing ``order_by`` before the other columns.

    This uses an aggregate, so each task shuffles one row per key regardless of key skew.
    """
    if set(df.columns) <= set(key):
        return df.distinct()
    max_rows_df = df.groupBy(*cols(key)).agg(
        max_row_struct(df, key, order_by).alias("_winner")
    )
    return max_rows_df.select(
        *(
            col(name) if name in key else F.col("_winner")[name].alias(name)
            for name in df.columns
        )
    )


def latest_version(
    df: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the latest row for each key, including tombstones. Null is treated as a regular key value."""
    return get_max_row_per_key(df, key, [tech.stamp])


def get_versionable_rows(
    df: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the rows that can be versioned: those whose key columns and timestamp are all non-null."""
    return df.filter(~any_null([*key, tech.stamp]))


def get_unversionable_rows(
    df: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the rows with a null key column or timestamp, with ``reason`` 'null_key' or 'unstamped'."""
    reason = first_matching_label({"null_key": any_null(key)}).otherwise("unstamped")
    return df.filter(any_null([*key, tech.stamp])).withColumn("reason", reason)


def is_tombstone(deleted_flag: Column) -> Column:
    """Check whether the deleted flag is 1. A null flag does not mark a deletion."""
    return deleted_flag.eqNullSafe(1)
