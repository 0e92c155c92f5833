"""Ingestion ahead of the history load: parse landed files into staging and apply the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import cols
from layerwarden.model import TECH, Table, TechnicalColumns
from layerwarden.operators import validation
from layerwarden.operators.profile import TextLimits
from layerwarden.operators.skew import skew_aware_join
from layerwarden.operators.versions import get_max_row_per_key
from layerwarden.plans.loads import fingerprint
from layerwarden.session import checkpoint, materialize, materialization_scope
from layerwarden.sources.stored import StoredTable

LINE_ID_COLUMNS = ["file_name", "line_no"]


def stage_landed_files(
    staging: StoredTable,
    lines_df: DataFrame,
    layout: validation.ExtractLayout,
    tech: TechnicalColumns = TECH,
) -> None:
    """Parse files that have not been loaded yet and append their valid lines to ``staging``.

    Rejected lines go to the ``quarantine`` side table with their raw bytes and reject reason. The
    names of the processed files are recorded in the ``files`` side table.
    """
    files_df = lines_df.select("file_name").distinct()
    if staging.exists():
        files_df = checkpoint(
            files_df.join(staging.side_table("files"), "file_name", "left_anti")
        )
        if files_df.isEmpty():
            return
        lines_df = skew_aware_join(lines_df, files_df, ["file_name"], "left_semi")
    parsed_df = validation.parse_lines(lines_df, layout).withColumnRenamed(
        "received_ts", tech.stamp
    )
    is_valid = F.col("reject_reason").isNull()
    with materialization_scope(staging.spark):
        # Parse once for both output tables, keeping the raw bytes only for rejected lines.
        parsed_df = materialize(
            parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
        )
        staging.append(
            parsed_df.filter(is_valid).select(
                *cols([*LINE_ID_COLUMNS, *layout.fields.names, tech.stamp])
            ),
            fingerprint(files_df),
            quarantine=parsed_df.filter(~is_valid).drop(*layout.fields.names),
            files=files_df,
        )


def validate_and_publish_batch(
    staging: Table,
    history_limits: TextLimits,
    published: StoredTable,
    verdicts: StoredTable,
    max_bad_percent: float = 1,
    load_id: str | None = None,
) -> DataFrame:
    """Publish a staged batch's valid rows if its share of invalid rows is within ``max_bad_percent``.

    In either case, the ``summarize_quality_gate`` result is appended to ``verdicts`` and returned,
    and invalid rows go to that table's ``quarantine`` side table. Each batch is validated once,
    identified by its ``load_id`` or, without one, by its content fingerprint.
    """
    label = load_id or fingerprint(staging.rows)
    key = staging.primary_key
    if not verdicts.has(label):
        validated_df = validation.validate_staged_rows(staging, history_limits)
        summary_df = checkpoint(
            validation.summarize_quality_gate(validated_df, key, max_bad_percent)
        )
        if summary_df.first().published:
            valid_df = validated_df.filter(F.col("reason").isNull()).drop("reason")
            published.replace(
                (
                    get_max_row_per_key(valid_df, key, [staging.tech.stamp])
                    if key
                    else valid_df
                ),
                label,
            )
        verdicts.append(
            summary_df, label, quarantine=validated_df.dropna(subset="reason")
        )
    return verdicts.written_by(label)
