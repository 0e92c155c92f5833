"""Change detection and reconciliation of expected and actual rows for the latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.jobs.core import BALANCE_KEY, HOLDER_KEY, read, read_pair
from layerwarden.operators import increments, versions


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each balance."""
    return versions.latest_version(read(spark, data_dir, "ods_balance"), BALANCE_KEY)


def state_before_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the holders in history just before the staged batch started."""
    return increments.get_state_before_batch(
        *read_pair(spark, data_dir, "holder"), HOLDER_KEY
    )


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance rows attributed to the latest load."""
    return increments.loaded_rows(*read_pair(spark, data_dir, "balance"))


def detect_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged holders that are new or reinserted after a delete."""
    return increments.detect_inserts(*read_pair(spark, data_dir, "holder"), HOLDER_KEY)


def detect_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged balances that differ from history, with the columns that changed."""
    history, staging = read_pair(spark, data_dir, "balance")
    return increments.detect_updates(history, staging, BALANCE_KEY, shown=["amount"])


def detect_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active holders that are missing from the staged snapshot."""
    return increments.detect_deletes(*read_pair(spark, data_dir, "holder"), HOLDER_KEY)


def incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged balances missing from history, such as rows a load dropped or corrupted."""
    return increments.incremental_delta(
        *read_pair(spark, data_dir, "balance"), BALANCE_KEY
    )


def reconcile_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile holder inserts, updates and deletes against the loaded rows (check 6)."""
    return increments.reconcile(*read_pair(spark, data_dir, "holder"), HOLDER_KEY)


def reconcile_without_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the balance load, treating keys absent from staging as unchanged (check 6)."""
    return increments.reconcile(*read_pair(spark, data_dir, "balance"), BALANCE_KEY)


def reconcile_keys_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holders that the latest load dropped, duplicated, misflagged or wrote redundantly."""
    return increments.reconcile_keys(*read_pair(spark, data_dir, "holder"), HOLDER_KEY)


def reconcile_values_without_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level mismatches between loaded and staged balances."""
    return increments.reconcile_values(
        *read_pair(spark, data_dir, "balance"), BALANCE_KEY
    )
