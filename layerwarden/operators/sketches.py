"""Approximate metrics for tables on which exact checks are too expensive.

Each task aggregates its rows into fixed-size sketches, so raw values are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from layerwarden.functions.columns import col, quote_identifier
from layerwarden.functions.hashing import key_bucket, key_hash, value_sketch_sql
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import aggregate_columns, union_with_label
from layerwarden.operators.keys import count_rows_per_key
from layerwarden.operators.profile import get_text_columns

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and takes 16 KiB. When a
# table needs only one sketch, 2^16 registers are affordable and halve the error.
REGISTER_BITS = 14
WHOLE_TABLE_REGISTER_BITS = 16


def key_sketch(key: Sequence[str], register_bits: int = REGISTER_BITS) -> Column:
    """Return a HyperLogLog sketch aggregate of the key's distinct values, including null."""
    return F.hll_sketch_agg(key_hash(key), register_bits)


def estimate_key_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the exact ``row_count`` and approximate distinct ``key_estimate``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(key_sketch(key, WHOLE_TABLE_REGISTER_BITS)).alias(
            "key_estimate"
        ),
    )


def estimate_column_cardinality(
    history_df: DataFrame, staging_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null count per layer and estimated distinct count per layer and
    across both."""

    def build_metrics(field: StructField) -> dict[str, str]:
        sketch_sql = value_sketch_sql(field, REGISTER_BITS)
        return {
            "filled": f"count({quote_identifier(field.name)})",
            "sketch": sketch_sql,
        }

    def layer_metric(layer: str, metric: Column) -> Column:
        return F.max(F.when(F.col("layer") == layer, metric))

    # Hashes depend on the data type, so cast both layers to a common schema.
    common_schema = (
        history_df.select(*map(col, columns))
        .union(staging_df.select(*map(col, columns)))
        .schema
    )
    cast_columns = [
        col(field.name).cast(field.dataType).alias(field.name)
        for field in common_schema
    ]
    layer_dfs = {
        "ods": aggregate_columns(
            history_df.select(*cast_columns), columns, build_metrics
        ),
        "stg": aggregate_columns(
            staging_df.select(*cast_columns), columns, build_metrics
        ),
    }
    return (
        union_with_label(layer_dfs, "layer")
        .groupBy("column_name")
        .agg(
            *(
                layer_metric(layer, F.col("filled")).alias(f"{layer}_values")
                for layer in layer_dfs
            ),
            *(
                layer_metric(layer, F.hll_sketch_estimate("sketch")).alias(
                    f"{layer}_distinct"
                )
                for layer in layer_dfs
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("union_distinct"),
        )
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.02,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return every value that occurs in at least a ``min_support`` fraction of the rows, and none
    that occurs in less than ``min_support - tolerance``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is
    sized to keep the error well within half the tolerance, the margin used for the threshold.
    """
    threshold = min_support - tolerance / 2
    max_values = math.ceil(1 / (min_support - tolerance))
    num_counters = max(math.ceil(20 / tolerance), max_values)

    def build_metrics(field: StructField) -> dict[str, str]:
        top_k_sql = f"approx_top_k({quote_identifier(field.name)}, {max_values}, {num_counters})"
        return {
            "top": f"CAST({top_k_sql} AS ARRAY<STRUCT<value_text: STRING, count_estimate: BIGINT>>)",
            "row_count": "count(*)",
        }

    return (
        aggregate_columns(df, columns, build_metrics)
        .select("column_name", F.inline("top"), "row_count")
        .filter(F.col("count_estimate") >= threshold * F.col("row_count"))
    )


def estimate_length_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate byte-length percentiles, within 0.1% rank error, for text columns with values."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)

    def build_metrics(field: StructField) -> dict[str, str]:
        length_sql = f"CAST(octet_length({quote_identifier(field.name)}) AS BIGINT)"
        return {
            "value_count": f"count({length_sql})",
            "quantiles": f"percentile_approx({length_sql}, array({fractions_sql}), 2000)",
            "longest_bytes": f"max({length_sql})",
        }

    return (
        aggregate_columns(df, get_text_columns(df), build_metrics)
        .filter(F.col("value_count") > 0)
        .select(
            "column_name",
            "value_count",
            *(
                F.col("quantiles")[i].alias(f"p{p}_bytes")
                for i, p in enumerate(percentiles)
            ),
            "longest_bytes",
        )
    )


def daily_key_sketches(
    df: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the ``row_count`` and a ``sketch`` of the distinct keys for each ``load_date``."""
    return (
        df.filter(col(tech.stamp).isNotNull())
        .groupBy(col(tech.stamp).cast("date").alias("load_date"))
        .agg(F.count("*").alias("row_count"), key_sketch(key).alias("sketch"))
    )


def estimate_rolling_key_counts(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct keys from ``daily_key_sketches``.

    The unpartitioned window is safe because the input has only one small row per day.
    """
    date_window = Window.orderBy(F.unix_date("load_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches_df.select(
        "load_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("week_keys"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("total_keys"),
    )


def sample_by_key_hash(
    df: DataFrame, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Sample one in ``num_buckets`` keys by hash, keeping all their rows to preserve duplicates."""
    return df.filter(key_bucket(key, num_buckets) == 0)


def estimate_from_key_sample(
    sample_df: DataFrame, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Extrapolate one row of distinct and duplicate key counts from ``sample_by_key_hash``."""
    return count_rows_per_key(sample_df, key).agg(
        (F.count("*") * num_buckets).alias("key_estimate"),
        (F.count_if(F.col("_rows") > 1) * num_buckets).alias("doubles_estimate"),
    )
