"""Approximate checks for cases where the exact checks are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.jobs import core
from layerwarden.model import TECH
from layerwarden.operators import sketches
from layerwarden.operators.frames import row_count_subquery, union_with_label


def approx_business_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct business key count of each keyed history table, to about 1%."""
    return core.check_source_tables(
        spark,
        data_dir,
        core.BUSINESS_KEYS,
        lambda name, df: sketches.estimate_key_count(df, core.BUSINESS_KEYS[name]),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality per layer and across both layers, to show what a batch adds."""

    def estimate_cardinality(name: str) -> DataFrame:
        history, staging = core.read_pair(spark, data_dir, name)
        return sketches.estimate_column_cardinality(
            history, staging, TECH.business_columns(history)
        )

    return union_with_label(
        {name: estimate_cardinality(name) for name in ("holder", "balance")},
        "table_name",
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values with a frequency of at least 2% in each balance column."""
    balances = core.read(spark, data_dir, "ods_balance")
    return sketches.find_frequent_values(balances, TECH.business_columns(balances))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles for every history text column, to help size its length limit."""
    return core.check_source_tables(
        spark,
        data_dir,
        core.HISTORY_TABLES,
        lambda _, df: sketches.estimate_length_quantiles(df),
    )


def approx_rolling_key_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily balance key sketches and use them to estimate daily, weekly and total counts."""
    sketch_table = core.create_output_table(spark, output_dir, "daily_key_sketches")
    balances = core.read(spark, data_dir, "ods_balance")
    sketch_table.replace(sketches.daily_key_sketches(balances, core.BALANCE_KEY))
    return sketches.estimate_rolling_key_counts(sketch_table.read())


def sampled_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, one_in: int = 10
) -> DataFrame:
    """Write a deterministic sample by key hash and estimate key and duplicate counts from it."""
    output_path = core.resolve_output_dir(spark, output_dir)

    def sample_and_estimate(name: str, df: DataFrame) -> DataFrame:
        key = core.HISTORY_KEYS[name]
        sample_table = core.create_output_table(spark, output_path, f"{name}_sample")
        sample_table.replace(sketches.sample_by_key_hash(df, key, one_in))
        estimates = sketches.estimate_from_key_sample(sample_table.read(), key, one_in)
        return estimates.select(row_count_subquery(df).alias("row_count"), "*")

    return core.check_source_tables(
        spark, data_dir, ["ods_holder", "ods_balance"], sample_and_estimate
    )
