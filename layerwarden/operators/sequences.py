"""Skew-resistant window operations: lag/lead, forward fill and running totals.

A window sorts an entire group in one task. Here, large groups are range-partitioned into
consecutive slices, the window runs within each slice, and a per-slice summary propagates state
across slice boundaries. There are fewer boundaries than tasks regardless of the number of groups,
so that summary is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, cols
from layerwarden.operators.skew import RowSubset, split_hot_keys
from layerwarden.operators.versions import get_max_row_per_key
from layerwarden.session import materialize


def _repartition_by_key(subset: RowSubset, key: Sequence[str]) -> DataFrame:
    """Hash-partition the subset by key, using its task count if it has one."""
    df, num_partitions = subset
    return (
        df.repartition(num_partitions, *cols(key))
        if num_partitions
        else df.repartition(*cols(key))
    )


def _assign_range_slices(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_slice``, a struct of the row's key and its range partition ID.

    Range boundaries are sampled, so the result is materialized to keep the IDs stable.
    """
    sort_keys = [*cols(key), *order_by]
    ranged_df = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    materialized_df = materialize(
        ranged_df.withColumn("_range", F.spark_partition_id())
    )
    return materialized_df.withColumn("_slice", F.struct(*cols(key), "_range"))


def _repartition_by_range_id(sliced_df: DataFrame) -> DataFrame:
    """Repartition by range ID for ``_within_slice_window``. By default, Spark would hash some
    ranges to the same partition and coalesce others, because sorted rows compress very well.
    """
    return sliced_df.repartitionById(len(sliced_df.inputFiles()) or 1, "_range")


def _within_slice_window(order_by: Sequence[Column]) -> WindowSpec:
    return Window.partitionBy("_range", "_slice").orderBy(*order_by)


def _across_slices_window(key: Sequence[str]) -> WindowSpec:
    """Return a window over each key's slices, for input with one summary row per slice."""
    return Window.partitionBy(*(F.col("_slice")[name] for name in key)).orderBy(
        "_slice._range"
    )


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def add_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and non-null amount in
    ``totals``. With an empty ``key``, the sums run over the whole table."""
    sliced_df = _assign_range_slices(df, key, order_by)
    preceding_slices = _preceding_rows_window(_across_slices_window(key))
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in totals.items()))
        .select(
            "_slice",
            F.count("*").over(preceding_slices).alias("_earlier_slices"),
            F.struct(
                *(F.sum(name).over(preceding_slices).alias(name) for name in totals)
            ).alias("_offset"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )
    running_window = _so_far(_within_slice_window(order_by))
    with_offsets_df = _repartition_by_range_id(sliced_df).join(
        F.broadcast(offsets_df), "_slice", "left"
    )
    return with_offsets_df.select(
        *cols(df.columns),
        *(
            (
                F.sum(amount).over(running_window)
                + F.coalesce(F.col("_offset")[name], F.lit(0))
            ).alias(name)
            for name, amount in totals.items()
        ),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add global 1-based row numbers without moving all rows to a single partition."""
    return add_running_totals(df, [], order_by, {output_column: F.lit(1)})


def _neighbours(
    df: DataFrame, window: WindowSpec, value_columns: Sequence[str]
) -> DataFrame:
    row = F.struct(*cols(value_columns))
    return df.withColumns(
        {
            "_position": F.row_number().over(window).cast("bigint"),
            "_previous": F.lag(row, 1).over(window),
            "_before_previous": F.lag(row, 2).over(window),
            "_next": F.lead(row, 1).over(window),
        }
    )


def _add_lag_lead_sliced(
    subset: RowSubset,
    key: Sequence[str],
    order_by: Sequence[Column],
    value_columns: Sequence[str],
) -> DataFrame:
    df, num_partitions = subset
    row = F.struct(*cols(value_columns))
    within_slice = _within_slice_window(order_by)
    windowed_df = _neighbours(
        _repartition_by_range_id(
            _assign_range_slices(df, key, order_by, num_partitions)
        ),
        within_slice,
        value_columns,
    )

    across_slices = _across_slices_window(key)
    slice_ends_df = windowed_df.withColumn(
        "_first", F.first(row).over(_so_far(within_slice))
    ).filter(F.col("_next").isNull())
    second_to_last = F.coalesce(
        F.lag("_previous").over(across_slices), F.lag(row, 2).over(across_slices)
    )
    boundaries_df = slice_ends_df.select(
        "_slice",
        F.sum("_position").over(_preceding_rows_window(across_slices)).alias("_offset"),
        F.lag(row).over(across_slices).alias("_last"),
        second_to_last.alias("_last_but_one"),
        F.lead("_first").over(across_slices).alias("_upcoming"),
    ).filter(F.col("_last").isNotNull() | F.col("_upcoming").isNotNull())

    position = F.col("_position")
    return windowed_df.join(F.broadcast(boundaries_df), "_slice", "left").select(
        *cols(df.columns),
        (position + F.coalesce("_offset", F.lit(0))).alias("_position"),
        F.coalesce("_previous", "_last").alias("_previous"),
        F.when(position == 1, F.col("_last_but_one"))
        .when(position == 2, F.col("_last"))
        .otherwise(F.col("_before_previous"))
        .alias("_before_previous"),
        F.coalesce("_next", "_upcoming").alias("_next"),
    )


def add_lag_lead(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add lag and lead columns per key, keeping only the greatest row among ``order_by`` ties.

    Adds the 1-based ``_position`` and the structs ``_current``, ``_previous``,
    ``_before_previous`` and ``_next``. Each struct holds the non-key columns of that row, or is
    null if there is no such row.
    """
    value_columns = [name for name in df.columns if name not in key]
    regular_subset, hot_subset = split_hot_keys(df, key)
    # Partitioning by key first lets the deduplication and the window share one shuffle.
    result_df = _neighbours(
        get_max_row_per_key(
            _repartition_by_key(regular_subset, key), [*key, *order_by]
        ),
        Window.partitionBy(*cols(key)).orderBy(*cols(order_by)),
        value_columns,
    )
    if hot_subset is not None:
        deduped_subset = RowSubset(
            get_max_row_per_key(hot_subset.rows, [*key, *order_by]), hot_subset.tasks
        )
        result_df = result_df.unionByName(
            _add_lag_lead_sliced(deduped_subset, key, cols(order_by), value_columns)
        )
    return result_df.withColumn("_current", F.struct(*cols(value_columns)))


def fill_forward(
    events_df: DataFrame,
    key: Sequence[str],
    moment: str,
    merged: Sequence[Column],
    carried: str,
) -> DataFrame:
    """Aggregate events by ``key`` and the time column ``moment`` using the ``merged`` expressions,
    then forward-fill nulls in the aggregate named ``carried`` within each key."""

    def aggregate_by_time(df: DataFrame) -> DataFrame:
        return df.groupBy(*cols([*key, moment])).agg(*merged)

    def last_non_null(window: WindowSpec) -> Column:
        return F.last(col(carried), ignorenulls=True).over(window)

    regular_subset, hot_subset = split_hot_keys(events_df, key)
    result_df = aggregate_by_time(_repartition_by_key(regular_subset, key)).withColumn(
        carried,
        last_non_null(_so_far(Window.partitionBy(*cols(key)).orderBy(col(moment)))),
    )
    if hot_subset is None:
        return result_df

    sliced_df = _assign_range_slices(
        aggregate_by_time(hot_subset.rows), key, [col(moment)], hot_subset.tasks
    )
    timestamped_value = F.when(
        col(carried).isNotNull(), F.struct(col(moment), col(carried))
    )
    carryover_df = (
        sliced_df.groupBy("_slice")
        .agg(F.max(timestamped_value)[carried].alias(carried))
        .select(
            "_slice",
            last_non_null(_preceding_rows_window(_across_slices_window(key))).alias(
                "_inherited"
            ),
        )
        .filter(F.col("_inherited").isNotNull())
    )
    running_window = _so_far(_within_slice_window([col(moment)]))
    return result_df.unionByName(
        _repartition_by_range_id(sliced_df)
        .join(F.broadcast(carryover_df), "_slice", "left")
        .withColumn(
            carried, F.coalesce(last_non_null(running_window), F.col("_inherited"))
        )
        .drop("_range", "_slice", "_inherited")
    )
