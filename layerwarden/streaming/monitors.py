"""Streaming monitors that update audit metrics incrementally."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import any_null, col, cols, count_by_class
from layerwarden.functions.stamps import load_date
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import union_with_label
from layerwarden.operators.profile import (
    BASIC_METRICS,
    TextLimits,
    flag_columns,
    profile_columns,
)
from layerwarden.operators.validation import ExtractLayout, prevalidate_lines
from layerwarden.plans.statistics import RunningProfile
from layerwarden.session import materialize
from layerwarden.sources.stored import StoredTable
from layerwarden.streaming.runner import (
    StreamJob,
    StreamOutput,
    discard_batch,
    start_foreach_batch,
    start_upsert_stream,
    create_empty_batch,
)

REJECT_REASON_COLUMNS = {
    "encoding": "bad_encoding",
    "field_count": "bad_field_count",
    "missing_key": "missing_key",
}


def monitor_loads(
    layers: Mapping[str, DataFrame],
    key: Sequence[str],
    output: StreamOutput,
    tech: TechnicalColumns = TECH,
) -> StreamJob:
    """Track the row count, null key count and timestamp range per layer and load date."""
    load_ts = col(tech.stamp)
    projected_layers = {
        name: df.select(*cols(key), load_ts) for name, df in layers.items()
    }
    daily_stats_df = (
        union_with_label(projected_layers, "layer")
        .groupBy("layer", load_date(load_ts).alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(any_null(key)).alias("null_key_rows"),
            F.min(load_ts).alias("first_ts"),
            F.max(load_ts).alias("last_ts"),
        )
    )
    return start_upsert_stream(
        daily_stats_df, ["layer", "load_date"], output, small_state=True
    )


def monitor_columns(
    df: DataFrame, text_limits: TextLimits, output: StreamOutput
) -> StreamJob:
    """Profile and flag every column, merging each micro-batch into the stored profile."""
    profile = RunningProfile(df.sparkSession, output.folder("result"), text_limits)

    def profile_batch(batch_df: DataFrame) -> DataFrame:
        return profile_columns(
            batch_df, (*BASIC_METRICS, "malformed_count"), text_limits
        )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Materialize first: profiling takes several scans, and micro-batches lack column pruning.
        profile.add(profile_batch(materialize(batch_df)), f"batch-{batch_no}")

    def create_empty_result() -> DataFrame:
        return flag_columns(profile_batch(create_empty_batch(df)), text_limits).limit(0)

    return StreamJob(
        [start_foreach_batch(df, write_batch, output)], profile, create_empty_result
    )


def monitor_duplicate_keys(
    df: DataFrame,
    key: Sequence[str],
    output: StreamOutput,
    tech: TechnicalColumns = TECH,
) -> StreamJob:
    """Emit one alert per duplicate key, with its row count and job ID range.

    A duplicate can arrive at any time, so the state retains three values for every key ever seen.
    """
    alerts_df = (
        df.groupBy(*cols(key))
        .agg(
            F.count("*").alias("row_count"),
            F.min(col(tech.job)).alias("first_job_id"),
            F.max(col(tech.job)).alias("last_job_id"),
        )
        .filter(F.col("row_count") > 1)
    )
    return start_upsert_stream(alerts_df, key, output)


def monitor_landed_files(
    lines: DataFrame,
    layout: ExtractLayout,
    output: StreamOutput,
    min_good_percent: int = 95,
) -> StreamJob:
    """Validate each extract file, quarantining invalid lines with their bytes and reject reason."""
    reject_reason = F.col("reject_reason")
    validated_df = prevalidate_lines(lines, layout)
    data_lines = F.count_if(layout.is_data_line())
    good_lines = data_lines - F.count(reject_reason)
    file_summary_df = validated_df.groupBy("file_name").agg(
        data_lines.alias("data_lines"),
        *count_by_class(reject_reason, REJECT_REASON_COLUMNS),
        good_lines.alias("good_lines"),
        ((data_lines > 0) & (good_lines * 100 >= data_lines * min_good_percent)).alias(
            "accepted"
        ),
    )
    rejected_df = validated_df.filter(reject_reason.isNotNull())
    return start_upsert_stream(
        file_summary_df, ["file_name"], output, quarantine=rejected_df
    )


def _sessionize(buckets_df: DataFrame, group_col: str, gap: timedelta) -> DataFrame:
    window = Window.partitionBy(col(group_col)).orderBy("first_ts")
    is_new_session = F.col("first_ts") > F.lag("last_ts").over(window) + F.lit(gap)
    return (
        buckets_df.withColumn("_after_pause", is_new_session)
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(col(group_col), "_session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_count").alias("row_count"),
            F.sum("jobless_rows").alias("jobless_rows"),
        )
        .drop("_session")
    )


def monitor_load_sessions(
    df: DataFrame,
    group_col: str,
    output: StreamOutput,
    gap: timedelta = timedelta(minutes=30),
    tech: TechnicalColumns = TECH,
) -> StreamJob:
    """Sessionize loads per ``group_col``, splitting on inactivity longer than ``gap``.

    Spark's session windows need a watermark to emit updates and process each group in one task.
    Instead, rows are aggregated into tumbling windows of length ``gap``, which cannot contain a
    session boundary. State therefore grows with time rather than row count, and adjacent windows
    are merged into sessions after each batch.
    """
    load_ts = col(tech.stamp)
    time_bucket = F.window(load_ts, f"{gap // timedelta(microseconds=1)} microseconds")
    buckets_df = (
        df.filter(load_ts.isNotNull())
        .groupBy(col(group_col), time_bucket)
        .agg(
            F.min(load_ts).alias("first_ts"),
            F.max(load_ts).alias("last_ts"),
            F.count("*").alias("row_count"),
            F.count_if(col(tech.job).isNull()).alias("jobless_rows"),
        )
    )
    sessions_table = StoredTable(df.sparkSession, output.folder("result"))

    def write_batch(all_buckets_df: DataFrame, batch_no: int) -> None:
        label = f"batch-{batch_no}"
        if sessions_table.has(label):
            discard_batch(all_buckets_df)
        else:
            sessions_table.replace(_sessionize(all_buckets_df, group_col, gap), label)

    query = start_foreach_batch(
        buckets_df, write_batch, output, "complete", small_state=True
    )
    return StreamJob(
        [query],
        sessions_table,
        lambda: _sessionize(create_empty_batch(buckets_df), group_col, gap),
    )
