"""Maintenance operations that rewrite a history table.

The old table stays readable until the new one is complete. Invalid rows removed by a rewrite are
published with it in the ``quarantine`` side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators import changes, timeline, validation
from layerwarden.operators.keys import count_duplicate_keys
from layerwarden.plans.loads import ROLLBACK, VerificationError, get_rollback_labels
from layerwarden.session import materialization_scope
from layerwarden.sources.stored import StoredTable


def deduplicate(history: StoredTable, key: Sequence[str]) -> DataFrame:
    """Deduplicate on the declared ``key`` and return the removed rows with their ``reason``."""

    def verify_unique_keys(written_df: DataFrame) -> None:
        duplicate_count = count_duplicate_keys(written_df, key).first().pk_doubles
        if duplicate_count:
            raise VerificationError(f"{duplicate_count} keys are still repeated")

    with materialization_scope(history.spark):
        deduplicated_df, removed_df = changes.split_duplicates(history.read(), key)
        label = history.replace(
            deduplicated_df, verify=verify_unique_keys, quarantine=removed_df
        )
    return history.written_by(label, "quarantine")


def compact(
    history: StoredTable, key: Sequence[str], tech: TechnicalColumns = TECH
) -> None:
    """Drop the redundant (unchanged) versions of each business ``key``."""
    with materialization_scope(history.spark):
        history.replace(timeline.compact_history(history.read(), key, tech))


def roll_back(
    history: StoredTable,
    job_id: int | None,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Remove a job's rows and return the ``summarize_rollback`` result. Rows with a null job id are kept.

    Rerunning writes nothing and returns the same summary, unless the job has been reloaded.
    """
    history_df = history.read()
    labels = get_rollback_labels(history, job_id)
    is_target_job = col(tech.job).isNotNull() & col(tech.job).eqNullSafe(job_id)
    removed_df = history_df.filter(is_target_job).withColumn(
        "reason", F.lit("rolled_back")
    )
    if not labels or not removed_df.isEmpty():
        labels.append(f"{ROLLBACK}-{job_id}-{len(labels) + 1}")
        history.replace(
            history_df.filter(~is_target_job), labels[-1], quarantine=removed_df
        )
    return changes.summarize_rollback(
        history.written_by(labels[-1]),
        history.written_by(labels[-1], "quarantine"),
        key,
        tech,
    )


def repair_encoding(
    table: StoredTable, columns: Sequence[str], context_columns: Sequence[str]
) -> DataFrame:
    """Repair malformed UTF-8 in ``columns`` and return the ``find_malformed_values`` result, which
    is also saved, including the original bytes, in the ``original_values`` side table.
    """
    df = table.read()
    label = table.replace(
        validation.repair_malformed_text(df, columns),
        original_values=validation.find_malformed_values(df, columns, context_columns),
    )
    return table.written_by(label, "original_values")
