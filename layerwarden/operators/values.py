"""Value frequency checks. All are exact and avoid concentrating hot values in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from layerwarden.functions.columns import col, cols, quote_identifier
from layerwarden.functions.hashing import value_sketch_sql
from layerwarden.functions.labels import percent_rounded_down, top_value_label
from layerwarden.functions.text import text_shape
from layerwarden.operators.frames import (
    aggregate_columns,
    create_single_row_df,
    unpivot_printable,
    unpivot_raw,
    row_count_subquery,
    union_with_label,
    union_all,
)
from layerwarden.operators.profile import profile_columns
from layerwarden.operators.sequences import add_running_totals
from layerwarden.operators.sketches import REGISTER_BITS
from layerwarden.operators.skew import get_hot_key_threshold
from layerwarden.session import checkpoint

# Longer values are grouped by a prefix of this many bytes plus a digest of the full value.
_PREFIX_BYTES = 64

# Sentinel for values that occur only once in their column. Real values are prefixed to avoid collisions.
_LONE, _VALUE_PREFIX = "", "="

# Number of most frequent values per column to consider when detecting hot values.
_TOP_VALUES = 1000


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``value_count`` per ``column_name`` and ``value_text``, including nulls."""
    return (
        unpivot_printable(rows, columns)
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("value_count"))
    )


def _value_prefix(value: Column) -> Column:
    return F.substring(value.cast("binary"), 1, _PREFIX_BYTES)


def _compute_column_modes(cells: DataFrame, *value_exprs: Column) -> DataFrame:
    """Return each column's mode, ``top_count`` and ``row_count``. The smallest ``value_exprs`` wins ties."""
    counts_df = cells.groupBy("column_name", *value_exprs).agg(
        F.count("*").alias("value_count")
    )
    value_columns = counts_df.columns[1:-1]
    mode = F.min(F.struct(-F.col("value_count"), *value_columns))
    return counts_df.groupBy("column_name").agg(
        *(mode[name].alias(name) for name in value_columns),
        F.max("value_count").alias("top_count"),
        F.sum("value_count").alias("row_count"),
    )


def find_most_frequent_values(rows: DataFrame) -> DataFrame:
    """Return each column's most frequent value with its count, percentage and a formatted label.

    Null counts as a value. Ties resolve to null, then to the bytewise smallest printed value. Long
    values are shuffled as a prefix and digest. A column is rescanned, filtered on that prefix, only
    if its most frequent value was truncated.
    """
    column_name, raw_value = cols(["column_name", "value_text"])
    digest = F.when(
        F.octet_length(raw_value) > _PREFIX_BYTES, F.unhex(F.sha2(raw_value, 256))
    )
    modes_df = checkpoint(
        _compute_column_modes(
            unpivot_raw(rows, rows.columns),
            _value_prefix(raw_value).alias("head"),
            digest.alias("digest"),
        )
    )
    truncated_modes = (
        modes_df.filter("digest IS NOT NULL").select(column_name, "head").collect()
    )
    mode = F.col("head").cast("string")
    if truncated_modes:
        candidates_df = union_all(
            unpivot_raw(rows, [name]).filter(_value_prefix(raw_value) == prefix)
            for name, prefix in truncated_modes
        )
        modes_df = modes_df.join(
            _compute_column_modes(candidates_df, raw_value).select(
                column_name, raw_value
            ),
            "column_name",
            "left",
        )
        mode = F.coalesce(raw_value, mode)
    is_binary = column_name.isin(
        [column for column, dtype in rows.dtypes if dtype == "binary"]
    )
    value, count, total = cols(["top_value", "top_count", "row_count"])
    return modes_df.select(
        column_name,
        F.when(is_binary, F.hex(mode)).otherwise(mode).alias("top_value"),
        count,
        total,
    ).withColumns(
        {
            "top_percent": percent_rounded_down(count, total),
            "top_value_label": top_value_label(value, count, total),
        }
    )


def frequent_values(rows: DataFrame, columns: Sequence[str], top: int) -> DataFrame:
    """Return each column's ``top`` most frequent values, ranked as in ``find_most_frequent_values``.

    Spark applies the rank limit before the shuffle, so each task sends ``top`` rows per column.
    """
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("value_count"), "value_text"
    )
    return (
        value_counts(rows, columns)
        .withColumn("value_rank", F.row_number().over(rank_window))
        .filter(F.col("value_rank") <= top)
        .select("column_name", "value_rank", "value_text", "value_count")
        .withColumn("row_share", F.col("value_count") / row_count_subquery(rows))
    )


def profile_value_patterns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text column's value patterns with their count, share and smallest example."""
    patterns_df = (
        value_counts(rows, columns)
        .filter(F.col("value_text").isNotNull())
        .groupBy("column_name", text_shape(F.col("value_text")).alias("shape"))
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("value_text").alias("example"),
        )
    )
    column_stats_df = _compute_null_ratios(rows, columns)
    return patterns_df.join(F.broadcast(column_stats_df), "column_name").select(
        "column_name",
        "shape",
        "value_count",
        (F.col("value_count") / F.col("values")).alias("value_share"),
        "example",
    )


def _compute_null_ratios(
    rows: DataFrame, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Return each column's ``null_share`` and its count of non-null ``values``."""
    row_count = F.col("row_count")
    null_count = F.col("null_count")
    return profile_columns(
        rows.select(*cols(columns)), ("row_count", "null_count")
    ).select(
        "column_name",
        F.try_divide(null_count, row_count).alias(f"{prefix}null_share"),
        (row_count - null_count).alias(f"{prefix}values"),
    )


def _find_high_cardinality_columns(texts: DataFrame) -> dict[str, list[int]]:
    """Map each column in which over a third of the rows hold a unique value to the hashes of its
    hot values. Both are estimated with fixed-size sketches and only affect the query plan.
    """

    def build_metric_exprs(field: StructField) -> dict[str, str]:
        quoted_name = quote_identifier(field.name)
        return {
            "row_count": "count(*)",
            "filled": f"count({quoted_name})",
            "kinds": f"hll_sketch_estimate({value_sketch_sql(field, REGISTER_BITS)})",
            "top": f"approx_top_k(xxhash64({quoted_name}), {_TOP_VALUES}, {3 * _TOP_VALUES})"
            f" FILTER (WHERE {quoted_name} IS NOT NULL)",
        }

    hot_hashes_by_column = {}
    threshold = get_hot_key_threshold(texts.sparkSession)
    for stats in aggregate_columns(texts, texts.columns, build_metric_exprs).collect():
        # Assume the worst case: every duplicate outside the top values belongs to a different value.
        extra_duplicates = sum(max(count - 2, 0) for _, count in stats.top)
        max_repeated_values = max(stats.filled - stats.kinds - extra_duplicates, 0)
        if 3 * (stats.kinds - max_repeated_values) > stats.row_count:
            hot_hashes_by_column[stats.column_name] = [
                value_hash for value_hash, count in stats.top if count > threshold
            ]
    return hot_hashes_by_column


def _collapse_singleton_values(texts: DataFrame) -> DataFrame:
    """Replace values that occur only once in a high-cardinality column with ``_LONE``.

    This costs one shuffle per such column. Nulls and hot values do not need to be counted, so
    their rows are salted across all tasks.
    """
    for name, hot_hashes in _find_high_cardinality_columns(texts).items():
        value = col(name)
        is_salted = value.isNull() | F.xxhash64(value).isin(hot_hashes)
        salt = F.when(is_salted, F.hash(*cols(texts.columns), F.spark_partition_id()))
        is_singleton = ~is_salted & (
            F.count("*").over(Window.partitionBy(value, salt)) == 1
        )
        texts = texts.withColumn(name, F.when(is_singleton, _LONE).otherwise(value))
    return texts


def score_functional_dependencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Score how strongly the first column determines the second, for each ordered pair of columns.

    Among rows where both columns are non-null, ``violating_rows`` is the minimum number to remove
    for the dependency to hold, and ``strength`` is the fraction that would remain.

    A value that occurs once forms a single-row group with no violations as a determinant, and
    counts once in its group as a dependent, regardless of the actual value. Such values are
    therefore collapsed to a sentinel instead of being shuffled for every column pair.
    """

    def build_pair_struct(
        determinant: Column,
        dependent: Column,
        determinant_value: Column,
        dependent_value: Column,
    ) -> Column:
        return F.struct(
            determinant.alias("determinant"),
            dependent.alias("dependent"),
            determinant_value.cast("string").alias("given"),
            dependent_value.cast("string").alias("found"),
        )

    pair_key = ["determinant", "dependent"]
    strings_df = rows.select(
        *(
            F.concat(F.lit(_VALUE_PREFIX), col(name).cast("string")).alias(f"_{index}")
            for index, name in enumerate(columns)
        )
    )
    # Count each column pair's value combinations once, then reuse the counts for both directions.
    forward_pairs = [
        build_pair_struct(F.lit(i), F.lit(j), col(f"_{i}"), col(f"_{j}"))
        for i, j in combinations(range(len(columns)), 2)
    ]
    bidirectional_pairs = [
        build_pair_struct(*cols(["determinant", "dependent", "given", "found"])),
        build_pair_struct(*cols(["dependent", "determinant", "found", "given"])),
    ]
    dependent_count = F.when(F.col("found") == _LONE, 1).otherwise(F.col("count"))
    groups_df = (
        _collapse_singleton_values(strings_df)
        .select(F.inline(F.array(*forward_pairs)))
        .dropna()
        .groupBy(*pair_key, "given", "found")
        .count()
        .select(F.inline(F.array(*bidirectional_pairs)), "count")
        .groupBy(*pair_key, "given")
        .agg(F.sum("count").alias("size"), F.max(dependent_count).alias("majority"))
    )
    is_singleton_group = F.col("given") == _LONE
    violation_count = F.when(is_singleton_group, 0).otherwise(
        F.col("size") - F.col("majority")
    )
    pair_name_exprs = [
        F.lit(list(columns))[F.col(role)].alias(role) for role in pair_key
    ]
    metrics_df = groups_df.groupBy(*pair_name_exprs).agg(
        F.sum("size").alias("row_count"),
        F.sum(F.when(is_singleton_group, F.col("size")).otherwise(1)).alias(
            "group_count"
        ),
        F.count_if(violation_count > 0).alias("broken_groups"),
        F.sum(violation_count).alias("violating_rows"),
    )
    all_pairs = F.array(
        *(F.struct(F.lit(a), F.lit(b)) for a, b in permutations(columns, 2))
    )
    all_pairs_df = (
        create_single_row_df(rows.sparkSession)
        .select(F.inline(all_pairs))
        .toDF(*pair_key)
    )
    return (
        all_pairs_df.join(metrics_df, pair_key, "left")
        .fillna(0)
        .withColumn("strength", 1 - F.try_divide("violating_rows", "row_count"))
    )


def compute_distribution_drift(
    history: DataFrame,
    batch: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
) -> DataFrame:
    """Measure each column's drift between history and a batch, from 0 (identical) to 1 (disjoint).

    ``distance`` is the total variation distance for ``categories`` and the Kolmogorov-Smirnov
    statistic for ``numbers``, over non-null values. ``unseen_values`` counts the distinct values
    that appear only in the batch.
    """
    columns = [*categories, *numbers]
    dfs_by_side = {
        "history": history.select(*cols(columns)),
        "batch": batch.select(*cols(columns)),
    }
    combined_df = union_with_label(dfs_by_side, "_side")
    column_stats_df = checkpoint(
        _compute_null_ratios(history, columns, "history_").join(
            _compute_null_ratios(batch, columns, "batch_"), "column_name"
        )
    )

    def count_frequencies(value_exprs: Sequence[Column]) -> DataFrame:
        is_batch = F.col("_side") == "batch"
        return (
            combined_df.select("_side", *value_exprs)
            .unpivot("_side", None, "column_name", "value")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count_if(~is_batch).alias("old"), F.count_if(is_batch).alias("new"))
        )

    def compute_distances(counts_df: DataFrame, distance: Column) -> DataFrame:
        return (
            counts_df.join(F.broadcast(column_stats_df), "column_name")
            .groupBy("column_name")
            .agg(
                distance.alias("distance"),
                F.count_if(F.col("old") == 0).alias("unseen_values"),
            )
        )

    def abs_share_diff(history_column: str, batch_column: str) -> Column:
        return F.abs(
            F.try_divide(history_column, "history_values")
            - F.try_divide(batch_column, "batch_values")
        )

    distance_dfs = []
    if categories:
        counts_df = count_frequencies(
            [col(name).cast("string").alias(name) for name in categories]
        )
        distance_dfs.append(
            compute_distances(counts_df, F.sum(abs_share_diff("old", "new")) / 2)
        )
    if numbers:
        cumulative_df = add_running_totals(
            count_frequencies(cols(numbers)),
            ["column_name"],
            [F.col("value")],
            {"old_so_far": F.col("old"), "new_so_far": F.col("new")},
        )
        distance_dfs.append(
            compute_distances(
                cumulative_df, F.max(abs_share_diff("old_so_far", "new_so_far"))
            )
        )
    return (
        column_stats_df.join(union_all(distance_dfs), "column_name", "left")
        .drop("history_values", "batch_values")
        .fillna(0, "unseen_values")
    )
