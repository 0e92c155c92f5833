"""Load staged rows into history and current-state tables.

Each load is a single atomic write labelled with a ``load_id``. The label defaults to a fingerprint
of the staged rows, so retries are idempotent even for rows with null keys, which never match their
previously written copies. A batch can be reloaded after its job has been rolled back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.functions.hashing import row_hash
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators import changes, increments
from layerwarden.operators.frames import union_all
from layerwarden.operators.versions import get_versionable_rows, get_unversionable_rows
from layerwarden.session import materialize, materialization_scope
from layerwarden.sources.stored import StoredTable

ROLLBACK = "rollback"
_BACKLOG = "backlog"


class VerificationError(RuntimeError):
    """Raised when written rows fail verification and are not published."""


def fingerprint(df: DataFrame) -> str:
    """Return a content-based label for a batch that is independent of row order."""
    hash_sum = F.sum(row_hash(df).cast("decimal(20,0)"))
    row_count, checksum = df.agg(F.count("*"), hash_sum).first()
    return f"rows-{row_count}-{int(checksum or 0) % 2**64:016x}"


def get_rollback_labels(history: StoredTable, job_id: int | None) -> list[str]:
    """Return the labels of the writes that rolled back a job, oldest first."""
    labels = [write.label for write in history.writes()]
    return [label for label in labels if label.startswith(f"{ROLLBACK}-{job_id}-")]


def _build_batch_label(
    history: StoredTable, staging: DataFrame, tech: TechnicalColumns
) -> str:
    rollback_labels = []
    if any(write.label.startswith(ROLLBACK) for write in history.writes()):
        (job_id,) = staging.agg(changes.max_job_id(staging, tech)).first()
        rollback_labels = get_rollback_labels(history, job_id)
    return f"{fingerprint(staging)}-attempt-{len(rollback_labels) + 1}"


def append_batch(
    history: StoredTable,
    staging: DataFrame,
    key: Sequence[str],
    load_id: str | None = None,
    tech: TechnicalColumns = TECH,
) -> None:
    """Append a batch's new, reinserted and changed keys. No tombstones are written for missing keys."""
    history_df = history.read()
    delta_df = increments.incremental_delta(history_df, staging, key, tech)
    if tech.deleted in history_df.columns:
        delta_df = delta_df.withColumn(tech.deleted, F.lit(0))
    history.append(delta_df, load_id or _build_batch_label(history, staging, tech))


def load_snapshot(
    history: StoredTable,
    snapshot: DataFrame,
    key: Sequence[str],
    load_id: str | None = None,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Append a full snapshot's inserts, updates and tombstones, and return them.

    The write is published only if its row count matches what the increment check expects, based
    on the state before the snapshot began.
    """
    history_df = history.read()
    label = load_id or _build_batch_label(history, snapshot, tech)

    def verify_row_count(written_df: DataFrame) -> None:
        counts = increments.reconcile(history_df, snapshot, key, tech).first()
        expected = counts.inserts + counts.updates + counts.deletes
        actual = written_df.count()
        if actual != expected:
            raise VerificationError(f"wrote {actual} rows for {expected} changes")

    if not history.has(label):
        with materialization_scope(history.spark):
            changes_df = materialize(
                changes.compute_snapshot_changes(history_df, snapshot, key, tech)
            )
            history.append(
                changes_df.drop("change_type"),
                label,
                verify_row_count,
                changes=changes_df,
            )
    return history.written_by(label, "changes")


def _get_active_replayed_changes(
    history: StoredTable, tech: TechnicalColumns
) -> DataFrame:
    """Return the changes written by backlog replays that have not since been rolled back."""
    rolled_back_jobs, active_dfs = [], []
    for write in reversed(history.writes()):
        write_type, _, suffix = write.label.partition("-")
        if write_type == ROLLBACK:
            rolled_back_jobs.append(suffix.rpartition("-")[0])
        elif write_type == _BACKLOG:
            changes_df = history.written_by(write.label, "changes")
            is_rolled_back = (
                col(tech.job).cast("string").isin(rolled_back_jobs).eqNullSafe(True)
            )
            active_dfs.append(
                changes_df.filter(~is_rolled_back) if rolled_back_jobs else changes_df
            )
    return union_all(active_dfs)


def replay_backlog(
    history: StoredTable,
    staging: DataFrame,
    key: Sequence[str],
    through: datetime | None = None,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Apply pending snapshots up to and including ``through``, and return all replayed changes.

    A later call resumes after the last applied change, even if more snapshots have been staged
    since, and reapplies any that were rolled back. Rows with a null key or timestamp go to the
    ``quarantine`` side table.
    """
    backlog_prefix = f"{_BACKLOG}-{fingerprint(staging)}"
    timestamp = col(tech.stamp)
    labels = [write.label for write in history.writes()]
    attempt = 1 + sum(write_label.startswith(f"{ROLLBACK}-") for write_label in labels)
    scope = f"{through:%Y%m%dT%H%M%S.%f}" if through else "all"
    label = f"{backlog_prefix}-{scope}-attempt-{attempt}"
    replay_labels = [
        write_label for write_label in labels if write_label.startswith(f"{_BACKLOG}-")
    ]

    is_pending = F.lit(True)
    if through:
        is_pending &= timestamp <= F.lit(through.isoformat()).cast(
            staging.schema[tech.stamp].dataType
        )
    if replay_labels:
        applied_timestamps = (
            _get_active_replayed_changes(history, tech)
            .agg(F.collect_set(timestamp))
            .scalar()
        )
        written_timestamps = (
            history.side_table("changes", replay_labels)
            .agg(F.collect_set(timestamp))
            .scalar()
        )
        is_rolled_back = F.array_contains(
            written_timestamps, timestamp
        ) & ~F.array_contains(applied_timestamps, timestamp)
        is_pending &= is_rolled_back | F.coalesce(
            timestamp > F.array_max(applied_timestamps), F.lit(True)
        )
    invalid_df = get_unversionable_rows(staging, key, tech)
    if any(write_label.startswith(backlog_prefix) for write_label in replay_labels):
        invalid_df = invalid_df.limit(0)

    if label not in replay_labels:
        with materialization_scope(history.spark):
            pending_df = changes.compute_backlog_changes(
                history.read(), staging, key, tech
            ).filter(is_pending)
            history.append(
                pending_df.drop("change_type"),
                label,
                changes=pending_df,
                quarantine=invalid_df,
            )
    return _get_active_replayed_changes(history, tech)


def upsert_batch(
    target: StoredTable,
    staging: DataFrame,
    key: Sequence[str],
    load_id: str | None = None,
    tech: TechnicalColumns = TECH,
) -> None:
    """Upsert a batch into a table with one row per key, creating the table if it does not exist.

    The ``merge_action`` column records what the last merge did to each row. Rows with a null key
    or timestamp go to the ``quarantine`` side table.
    """
    valid_df = get_versionable_rows(staging, key, tech)
    existing_df = target.read() if target.exists() else valid_df.limit(0)
    target.replace(
        changes.merge_into_current_state(existing_df, valid_df, key, tech),
        load_id or fingerprint(staging),
        quarantine=get_unversionable_rows(staging, key, tech),
    )
