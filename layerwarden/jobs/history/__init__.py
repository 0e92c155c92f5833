"""Jobs that analyse key versions and load activity across a full history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.jobs.core import (
    BALANCE_KEY,
    HISTORY_TABLES,
    HOLDER_KEY,
    read,
    read_tables,
)
from layerwarden.operators import freshness, timeline


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every balance version with its validity interval, for point-in-time lookups."""
    balances = read(spark, data_dir, "ods_balance")
    return timeline.version_intervals(balances, BALANCE_KEY, shown=["status", "amount"])


def state_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance control totals per currency as of each month end."""
    balances = read(spark, data_dir, "ods_balance")
    return timeline.compute_month_end_totals(
        balances, BALANCE_KEY, group="currency", amount="amount"
    )


def load_change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily holder changes, including redundant versions and orphan tombstones."""
    return timeline.summarize_daily_changes(
        read(spark, data_dir, "ods_holder"), HOLDER_KEY
    )


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each balance column causes a new version, becomes null or reverts."""
    return timeline.count_column_changes(
        read(spark, data_dir, "ods_balance"), BALANCE_KEY
    )


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which history tables were loaded and which were stale on each day."""
    tables = read_tables(spark, data_dir, HISTORY_TABLES)
    return freshness.build_load_calendar(dict(zip(HISTORY_TABLES, tables)))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between business date and load date for balances, by month and product."""
    balances = read(spark, data_dir, "ods_balance")
    return freshness.profile_late_arrivals(
        balances, business_date="value_date", group="product"
    )
