"""Load and cleanup jobs. Changes to history tables are applied to a copy under ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.jobs import core
from layerwarden.model import TECH, Table
from layerwarden.operators.frames import prepend_literal_columns, union_all
from layerwarden.operators.increments import get_state_before_batch
from layerwarden.operators.versions import get_versionable_rows, get_unversionable_rows
from layerwarden.plans import intake, loads, maintenance
from layerwarden.session import run_concurrently
from layerwarden.sources.stored import ParquetOrigin, StoredTable


def _copy_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_name: str,
    predicate: str = "true",
) -> StoredTable:
    origin = ParquetOrigin.of(spark, core.table_path(data_dir, table_name), predicate)
    return core.create_output_table(spark, output_dir, table_name, origin)


def history_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new, reinserted and changed staged offers to history and return the full table."""
    history = _copy_table(spark, data_dir, output_dir, "ods_offer")
    loads.append_batch(history, core.read(spark, data_dir, "stg_offer"), core.OFFER_KEY)
    return history.read()


def snapshot_load_with_tombstones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun the latest holder load against the prior history and return the changes written."""
    snapshot = core.read(spark, data_dir, "stg_holder")
    (batch_start,) = snapshot.agg(F.min(TECH.stamp).cast("string")).first()
    before_batch_filter = f"{TECH.stamp} < '{batch_start}'" if batch_start else "false"
    history = _copy_table(
        spark, data_dir, output_dir, "ods_holder", before_batch_filter
    )
    return loads.load_snapshot(history, snapshot, core.HOLDER_KEY).drop(TECH.job)


def snapshot_backlog_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the offer history from its pending snapshots and return every change."""
    history = _copy_table(spark, data_dir, output_dir, "ods_offer")
    snapshots = core.read(spark, data_dir, "stg_offer")
    return loads.replay_backlog(history, snapshots, core.OFFER_KEY).drop(TECH.job)


def current_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a current-state balance table from prior history and upsert the staged batch."""
    history, staging = core.read_pair(spark, data_dir, "balance")
    key = core.BALANCE_KEY
    current_table = core.create_output_table(spark, output_dir, "current_balance")
    current_table.replace(
        get_state_before_batch(
            get_versionable_rows(history, key), get_versionable_rows(staging, key), key
        ),
        "from-history",
        quarantine=get_unversionable_rows(history, key),
    )
    loads.upsert_batch(current_table, staging, key)
    return current_table.read()


def landing_to_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse landed balance extracts into staging and return the staged and quarantined lines."""
    staging = core.create_output_table(spark, output_dir, "stg_balance")
    layout = core.BALANCE_EXTRACT
    intake.stage_landed_files(
        staging, core.read(spark, data_dir, "landed_balance"), layout
    )
    return union_all([staging.read(), staging.side_table("quarantine")]).select(
        *intake.LINE_ID_COLUMNS, "reject_reason", *layout.fields.names, TECH.stamp
    )


def staging_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data quality gate on every staged batch and return the validation results."""
    warehouse = core.warehouse(spark, data_dir)
    output_path = core.resolve_output_dir(spark, output_dir)
    history_limits = warehouse.text_limits(core.HISTORY_SCHEMA)

    def validate_and_publish(table: Table) -> DataFrame:
        result_df = intake.validate_and_publish_batch(
            table,
            history_limits.get(table.name, {}),
            published=StoredTable(spark, f"{output_path}/published/{table.name}"),
            verdicts=StoredTable(spark, f"{output_path}/verdicts/{table.name}"),
        )
        return prepend_literal_columns(result_df, table_name=table.name)

    return union_all(
        run_concurrently(
            spark, validate_and_publish, warehouse.tables(core.STAGING_SCHEMA)
        )
    )


def history_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the balance history on its primary key and return the removed rows."""
    history = _copy_table(spark, data_dir, output_dir, "ods_balance")
    return maintenance.deduplicate(history, core.HISTORY_KEYS["ods_balance"])


def history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove unchanged versions from the balance history and return the compacted table."""
    history = _copy_table(spark, data_dir, output_dir, "ods_balance")
    maintenance.compact(history, core.BALANCE_KEY)
    return history.read()


def load_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll back the job that loaded the staged holders and return each holder's restored state."""
    history = _copy_table(spark, data_dir, output_dir, "ods_holder")
    (last_job_id,) = (
        core.read(spark, data_dir, "stg_holder").agg(F.max(TECH.job)).first()
    )
    restored = F.col("restored")
    return maintenance.roll_back(history, last_job_id, core.HOLDER_KEY).select(
        *core.HOLDER_KEY,
        "removed_rows",
        "remaining_rows",
        restored[TECH.stamp].alias("restored_ts"),
        restored[TECH.deleted].alias("restored_flag"),
        restored["credit_limit"].alias("restored_credit_limit"),
    )


def invalid_utf8_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair invalid UTF-8 in the filings table and return the repaired values."""
    filings = _copy_table(spark, data_dir, output_dir, "ods_filing")
    repairs = maintenance.repair_encoding(
        filings, core.FILING_TEXT_COLUMNS, core.FILING_SHEET_KEY
    )
    return repairs.drop("original")
