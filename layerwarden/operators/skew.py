"""Mitigate data skew caused by hot keys.

Aggregations need no special handling, since Spark partially aggregates before the shuffle. Joins
and windows send all rows of a key to one task, so hot keys are split off and processed separately.
Which keys are classified as hot affects only the query plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.functions.columns import all_of, col, cols, sum_where
from layerwarden.functions.hashing import row_hash
from layerwarden.operators.prefilter import (
    filter_possible_matches,
    split_by_possible_match,
)
from layerwarden.session import checkpoint

HOT_KEY_ROWS_SETTING = "spark.layerwarden.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

TASK_ROWS_SETTING = "spark.layerwarden.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Maximum number of hot keys to broadcast. Any others are distributed without a broadcast key list.
BROADCAST_HOT_KEYS = 20_000

# Expected number of sampled rows for a key at the hot key threshold; sets the sampling fraction.
_SAMPLES_PER_HOT_KEY = 200


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Estimate the tasks needed to sort ``row_count`` rows in memory; None if one per core suffices.

    By default, Spark coalesces partitions by compressed size, which is a small fraction of their
    in-memory size, and never exceeds the session's number of shuffle partitions.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = math.ceil(row_count / max(rows_per_task, 1))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(required_tasks, shuffle_partitions)


class RowSubset(NamedTuple):
    """A subset of a table's rows and the number of tasks to sort it in (None lets Spark decide)."""

    rows: DataFrame
    tasks: int | None


class _HotKeys(NamedTuple):
    """Hot key statistics estimated from a sample.

    ``sizes`` holds each hot key as the struct ``_hot_key`` with its estimated row count ``_rows``,
    and ``number`` is the number of hot keys. ``hot_rows`` and ``ordinary_rows`` are the estimated
    total row counts of the hot keys and of all other keys.
    """

    sizes: DataFrame
    number: int
    hot_rows: float
    ordinary_rows: float

    def heaviest(self) -> DataFrame:
        sorted_df = self.sizes.orderBy(F.desc("_rows"), "_hot_key")
        return sorted_df.limit(BROADCAST_HOT_KEYS).select("_hot_key")


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> _HotKeys:
    """Find keys above the threshold. Scans the key columns but shuffles only a small sample."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max(threshold, 1))
    key_size = F.col("_rows")
    is_hot = F.col("_hot_key").isNotNull()
    sizes_df = checkpoint(
        rows.select(*cols(key))
        .sample(sample_fraction, seed=0)
        .groupBy(*cols(key))
        .agg((F.count("*") / sample_fraction).alias("_rows"))
        .groupBy(F.when(key_size > threshold, F.struct(*cols(key))).alias("_hot_key"))
        .agg(F.sum(key_size).alias("_rows"))
    )
    totals_df = sizes_df.agg(
        F.count_if(is_hot), sum_where(is_hot, key_size), sum_where(~is_hot, key_size)
    )
    return _HotKeys(sizes_df.filter(is_hot), *totals_df.first())


def _filter_by_hot_keys(
    rows: DataFrame, hot_keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    join_condition = all_of(
        col(name).eqNullSafe(F.col("_hot_key")[name]) for name in key
    )
    return rows.join(F.broadcast(hot_keys_df), join_condition, how)


def split_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[RowSubset, RowSubset | None]:
    """Divide rows into those of ordinary keys and those of hot keys (None if there are none).

    With too many hot keys to broadcast, all keys count as hot.
    """

    def make_subset(df: DataFrame, row_count: float) -> RowSubset:
        return RowSubset(df, _estimate_task_count(rows.sparkSession, row_count))

    hot_keys = _find_hot_keys(rows, key)
    if not hot_keys.number:
        return make_subset(rows, hot_keys.ordinary_rows), None
    if hot_keys.number > BROADCAST_HOT_KEYS:
        return make_subset(rows.limit(0), 0), make_subset(
            rows, hot_keys.ordinary_rows + hot_keys.hot_rows
        )
    top_keys_df = hot_keys.heaviest()
    return (
        make_subset(
            _filter_by_hot_keys(rows, top_keys_df, key, "left_anti"),
            hot_keys.ordinary_rows,
        ),
        make_subset(
            _filter_by_hot_keys(rows, top_keys_df, key, "left_semi"), hot_keys.hot_rows
        ),
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: list[str], how: str, hot_keys: _HotKeys
) -> DataFrame:
    """Join, salting the hot keys beyond the broadcast limit and replicating their lookup rows."""
    overflow_sizes_df = hot_keys.sizes.join(
        hot_keys.heaviest(), "_hot_key", "left_anti"
    )
    (max_key_size,) = overflow_sizes_df.agg(F.max("_rows")).first()
    num_salts = math.ceil(max_key_size / max(get_hot_key_threshold(df.sparkSession), 1))
    overflow_keys_df = overflow_sizes_df.select("_hot_key.*")
    skewed_df, regular_df = split_by_possible_match(df, overflow_keys_df, key)
    salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    salted_df = skewed_df.withColumn(
        "_salt", F.pmod(row_hash(skewed_df), F.lit(num_salts))
    ).join(
        filter_possible_matches(lookup_df, overflow_keys_df, key).withColumn(
            "_salt", salts
        ),
        [*key, "_salt"],
        how,
    )
    return regular_df.join(lookup_df, key, how).unionByName(salted_df.drop("_salt"))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    row_bound: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key but can be any size.

    Rows with hot keys avoid the shuffle through a broadcast join against only their matching lookup
    rows; the rest use a regular join. ``row_bound`` is an optional upper bound on the rows per key.
    Hot key detection is skipped if it does not exceed the hot key threshold.
    """
    key = list(key)
    may_be_skewed = row_bound is None or row_bound > get_hot_key_threshold(
        df.sparkSession
    )
    hot_keys = _find_hot_keys(df, key) if may_be_skewed else None
    if hot_keys is None or not hot_keys.number:
        return df.join(lookup_df, key, how)
    top_keys_df = hot_keys.heaviest()
    remaining_df = _filter_by_hot_keys(df, top_keys_df, key, "left_anti")
    if hot_keys.number > BROADCAST_HOT_KEYS:
        joined_df = _salted_join(remaining_df, lookup_df, key, how, hot_keys)
    else:
        joined_df = remaining_df.join(lookup_df, key, how)
    hot_lookup_df = F.broadcast(
        _filter_by_hot_keys(lookup_df, top_keys_df, key, "left_semi")
    )
    return joined_df.unionByName(
        _filter_by_hot_keys(df, top_keys_df, key, "left_semi").join(
            hot_lookup_df, key, how
        )
    )


def align_key_types(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Cast the key columns of ``lookup_df`` to their types in ``rows``; failed casts yield null."""
    return lookup_df.withColumns(
        {n: col(n).try_cast(rows.schema[n].dataType) for n in key}
    )


def join_matching_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_bound: int | None = None,
    prefiltered: bool = False,
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df`` on ``key`` using null-safe equality.

    Most non-matching rows are filtered out before the shuffle; set ``prefiltered`` to skip that
    step if it has already been applied. See ``skew_aware_join`` for ``row_bound``.
    """
    lookup_df = align_key_types(rows, lookup_df, key)
    if not prefiltered:
        rows = filter_possible_matches(rows, lookup_df, key)
    key_struct = F.struct(*cols(key))
    candidates_df = rows.withColumn("_key", key_struct)
    keyed_lookup_df = lookup_df.withColumn("_key", key_struct).drop(*key)
    return skew_aware_join(
        candidates_df, keyed_lookup_df, ["_key"], "inner", row_bound
    ).drop("_key")
