"""Table-level and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.jobs import core
from layerwarden.model import TECH, Table
from layerwarden.operators import keys
from layerwarden.operators.frames import create_single_row_df, union_with_label
from layerwarden.operators.key_discovery import find_candidate_keys

# Candidate segmentation (distribution) keys for the balance table.
SEGMENTATION_CANDIDATES = (
    ("account_id", "currency"),
    ("account_id", "value_date"),
    ("holder_id",),
    ("currency",),
    ("value_date",),
)

# Columns that could plausibly be part of a key for filings.
FILING_KEY_CANDIDATES = (
    "filing_no",
    "sheet_no",
    "holder_id",
    "form_code",
    "filed_on",
    "subject",
    TECH.stamp,
)


def _history_and_staging_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    pairs = core.warehouse(spark, data_dir).pairs()
    return [table for pair in pairs for table in (pair.history, pair.staging)]


def _null_metric_row(spark: SparkSession, metric_name: str) -> DataFrame:
    return create_single_row_df(spark).select(
        F.lit(None).cast("bigint").alias(metric_name)
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every table, including old versions and tombstones (checks 10 and 11)."""
    return core.check_catalog_tables(
        _history_and_staging_tables(spark, data_dir),
        lambda table: keys.summarize_load(table.rows, table.stamp).select("row_count"),
    )


def latest_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load date of every table (checks 5 and 14)."""
    return core.check_catalog_tables(
        _history_and_staging_tables(spark, data_dir),
        lambda table: keys.summarize_load(table.rows, table.stamp).select("max_ts"),
    )


def table_is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is empty without counting its rows."""
    return core.check_catalog_tables(
        _history_and_staging_tables(spark, data_dir),
        lambda table: keys.check_empty(table.rows),
    )


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys per table; null if no key is declared (checks 1 and 13)."""

    def check_table(table: Table) -> DataFrame:
        if not table.primary_key:
            return _null_metric_row(spark, "pk_doubles")
        return keys.count_duplicate_keys(table.rows, table.primary_key)

    return core.check_catalog_tables(
        _history_and_staging_tables(spark, data_dir), check_table
    )


def business_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time distinct business keys per history table; null without a key (check 12)."""

    def check_table(table: Table) -> DataFrame:
        if not table.business_key:
            return _null_metric_row(spark, "bk_counts")
        return keys.count_business_keys(table.rows, table.business_key)

    pairs = core.warehouse(spark, data_dir).pairs()
    return core.check_catalog_tables([pair.history for pair in pairs], check_table)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate balance keys in each layer, distinguishing exact duplicates from conflicts."""
    history, staging = core.read_pair(spark, data_dir, "balance")
    duplicates_by_layer = {
        "ods": keys.find_duplicate_keys(history, core.HISTORY_KEYS["ods_balance"]),
        "stg": keys.find_duplicate_keys(staging, core.BALANCE_KEY),
    }
    return union_with_label(duplicates_by_layer, "layer")


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each keyed history table would be distributed across eight nodes."""
    return core.check_source_tables(
        spark,
        data_dir,
        core.HISTORY_KEYS,
        lambda name, df: keys.compute_key_distribution(df, core.HISTORY_KEYS[name]),
    )


def key_skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data skew of the balance table for each candidate segmentation key."""
    return keys.summarize_key_skew(
        core.read(spark, data_dir, "ods_balance"), SEGMENTATION_CANDIDATES
    )


def hot_business_keys(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Find the balance keys with the most versions, which bloat history and cause data skew."""
    return keys.find_hot_business_keys(
        core.read(spark, data_dir, "ods_balance"), core.BALANCE_KEY, top
    )


def duplicate_rows_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate filings, which key checks miss because the table has no primary key."""
    return keys.find_duplicate_records(
        core.read(spark, data_dir, "ods_filing"), core.FILING_SHEET_KEY
    )


def near_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offer codes that differ only in case, padding or homoglyphs."""
    history, staging = core.read_pair(spark, data_dir, "offer")
    return keys.find_near_duplicate_keys({"ods": history, "stg": staging}, "offer_code")


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that are approximately unique in the filing table."""
    return find_candidate_keys(
        core.read(spark, data_dir, "ods_filing"), FILING_KEY_CANDIDATES
    )
