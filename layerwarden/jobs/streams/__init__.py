"""Streaming jobs. Each processes all available files and returns its stored result.
A rerun with the same ``output_dir`` reads only new files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.jobs import core
from layerwarden.model import TECH
from layerwarden.sources.files import read_file_stream
from layerwarden.streaming import loads, monitors
from layerwarden.streaming.runner import StreamOutput

_LOAD_COLUMNS = "tech_load_ts timestamp_ntz, tech_job_id bigint"
_BALANCE_COLUMNS = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in core.BALANCE_EXTRACT.fields
)

# Schemas must be explicit because a stream may start before its first file arrives.
SCHEMAS = {
    "ods_balance": f"{_BALANCE_COLUMNS}, {_LOAD_COLUMNS}",
    "stg_balance": f"{_BALANCE_COLUMNS}, {_LOAD_COLUMNS}",
    "ods_holder": (
        "holder_id bigint, parent_id bigint, full_name string, tax_code string, email string, "
        "city string, region_code string, segment string, credit_limit decimal(18,2), "
        f"opened_on date, is_resident boolean, note string, {_LOAD_COLUMNS}, tech_is_deleted int"
    ),
    "ods_filing": (
        "filing_no bigint, sheet_no bigint, holder_id bigint, form_code string, filed_on date, "
        "withdrawn_on date, subject binary, body binary, "
        + "".join(f"{name} string, " for name in core.FILING_FLEX_COLUMNS)
        + _LOAD_COLUMNS
    ),
    "landed_balance": (
        "file_name string, line_no bigint, received_ts timestamp_ntz, raw_line binary"
    ),
}

# Process a backlog in micro-batches of this size to limit the work lost on failure.
BYTES_PER_BATCH = 64 * 2**30


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = core.table_path(data_dir, table_name)
    return read_file_stream(
        spark, path, SCHEMAS[table_name], maxBytesPerTrigger=str(BYTES_PER_BATCH)
    )


def _create_stream_output(spark: SparkSession, output_dir: str | None) -> StreamOutput:
    return StreamOutput(core.resolve_output_dir(spark, output_dir))


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor balance row counts, null keys and freshness per layer and load date."""
    layers = {
        layer: _read_stream(spark, data_dir, f"{layer}_balance")
        for layer in ("ods", "stg")
    }
    return monitors.monitor_loads(
        layers, core.BALANCE_KEY, _create_stream_output(spark, output_dir)
    ).finish()


def stream_column_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the empty-column, length and encoding checks on every filing column."""
    length_limits = (
        core.warehouse(spark, data_dir)
        .text_limits(core.HISTORY_SCHEMA)
        .get("filing", {})
    )
    filings = _read_stream(spark, data_dir, "ods_filing")
    check_results = monitors.monitor_columns(
        filings, length_limits, _create_stream_output(spark, output_dir)
    ).finish()
    return check_results.select(
        "column_name",
        "row_count",
        "null_cols",
        "longest_bytes",
        "max_length",
        "malformed_count",
    )


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for every duplicate holder version, regardless of the time between arrivals."""
    holders = _read_stream(spark, data_dir, "ods_holder")
    key = core.HISTORY_KEYS["ods_holder"]
    return monitors.monitor_duplicate_keys(
        holders, key, _create_stream_output(spark, output_dir)
    ).finish()


def stream_latest_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of active holders from their versions and tombstones."""
    return loads.maintain_current_state(
        _read_stream(spark, data_dir, "ods_holder"),
        core.HOLDER_KEY,
        _create_stream_output(spark, output_dir),
    ).finish()


def stream_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2024, 6, 28),
) -> DataFrame:
    """Append new and changed staged balance versions, starting from history before ``first_day``."""
    history = core.read(spark, data_dir, "ods_balance").filter(
        F.col(TECH.stamp) < F.lit(first_day)
    )
    staging = _read_stream(spark, data_dir, "stg_balance")
    output = _create_stream_output(spark, output_dir)
    return loads.append_changed_versions(
        staging, history, core.BALANCE_KEY, output
    ).finish()


def stream_increment_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each staged balance was loaded into history, and with what latency."""
    return loads.match_increments(
        _read_stream(spark, data_dir, "stg_balance"),
        _read_stream(spark, data_dir, "ods_balance"),
        core.BALANCE_KEY,
        _create_stream_output(spark, output_dir),
    ).finish()


def stream_landing_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a validation result for every landed balance extract."""
    return monitors.monitor_landed_files(
        _read_stream(spark, data_dir, "landed_balance"),
        core.BALANCE_EXTRACT,
        _create_stream_output(spark, output_dir),
    ).finish()


def stream_load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize balance loads per product using load timestamps instead of job ids."""
    balances = _read_stream(spark, data_dir, "ods_balance")
    return monitors.monitor_load_sessions(
        balances, "product", _create_stream_output(spark, output_dir)
    ).finish()
