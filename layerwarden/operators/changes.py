"""Compute the rows that a load must write or a cleanup must remove."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import (
    any_null,
    col,
    cols,
    any_field_differs,
    first_matching_label,
)
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import union_all
from layerwarden.operators.increments import (
    BatchComparison,
    batch_end,
    get_state_before_batch,
)
from layerwarden.operators.keys import get_duplicate_key_counts
from layerwarden.operators.prefilter import (
    filter_possible_matches,
    split_by_possible_match,
)
from layerwarden.operators.sequences import add_row_numbers, add_lag_lead
from layerwarden.operators.skew import skew_aware_join
from layerwarden.operators.timeline import differs_from_previous
from layerwarden.operators.versions import max_row_struct, get_versionable_rows
from layerwarden.session import materialize


def max_job_id(df: DataFrame, tech: TechnicalColumns = TECH) -> Column:
    """Return an aggregate for the maximum job ID, which is null if there is no job column."""
    return F.max(
        col(tech.job) if tech.job in df.columns else F.lit(None).cast("bigint")
    )


def compute_snapshot_changes(
    history: DataFrame,
    snapshot: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return the rows that sync ``history`` with a full snapshot, labeled by ``change_type``.

    Inserts and updates use the snapshot's values; tombstones keep the last live values. All rows
    get the snapshot's latest load timestamp and job ID, as the increment check expects.
    """
    comparison = BatchComparison(history, snapshot, key, "full", tech)
    technical_values = {
        tech.stamp: batch_end(snapshot, tech),
        tech.job: snapshot.agg(max_job_id(snapshot, tech)).scalar(),
        tech.deleted: comparison.staged.isNull().cast("int"),
    }

    def resolve_value(name: str) -> Column:
        if name in technical_values:
            return technical_values[name]
        staged_value = comparison.staged[name].cast(
            history.schema.toNullable()[name].dataType
        )
        return F.when(comparison.staged.isNull(), comparison.stored[name]).otherwise(
            staged_value
        )

    return comparison.rows.select(
        comparison.change.alias("change_type"),
        *(resolve_value(name).alias(name) for name in history.columns),
    ).dropna(subset="change_type")


def compute_backlog_changes(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return all changes in a backlog of full snapshots, one per load timestamp in ``staging``.

    Each snapshot fully defines the state, so they need not be applied sequentially. With the live
    history state as snapshot 0, a key missing from the previous snapshot is an insert, and a key
    missing from the next is deleted in that one. The plan is the same for any number of snapshots.
    """
    staged_df = get_versionable_rows(staging, key, tech)
    value_columns = tech.business_columns(staging, key)
    snapshots = materialize(
        add_row_numbers(
            staged_df.groupBy(col(tech.stamp)).agg(
                max_job_id(staged_df, tech).alias(tech.job)
            ),
            [col(tech.stamp)],
            "_snapshot",
        )
    )
    initial_state = (
        get_state_before_batch(
            get_versionable_rows(history, key, tech), staged_df, key, tech
        )
        .filter(col(tech.deleted) == 0)
        .withColumn("_snapshot", F.lit(0))
    )
    backlog_df = skew_aware_join(
        staged_df, snapshots.drop(tech.job), [tech.stamp], "inner"
    )
    snapshot_rows = materialize(
        union_all(
            df.select(*cols([*key, "_snapshot", *value_columns]))
            for df in (initial_state, backlog_df)
        )
    )

    snapshot_no = F.col("_snapshot")
    in_previous = F.col("_previous._snapshot").eqNullSafe(snapshot_no - 1)
    in_next = F.col("_next._snapshot").eqNullSafe(snapshot_no + 1)
    upsert_type = first_matching_label(
        {"insert": ~in_previous, "update": differs_from_previous(value_columns)}
    )
    delete_type = F.when(~in_next, "delete")
    change_events = F.array(
        F.struct(
            F.when(snapshot_no > 0, upsert_type).alias("change_type"),
            snapshot_no.alias("_snapshot"),
        ),
        F.struct(
            delete_type.alias("change_type"), (snapshot_no + 1).alias("_snapshot")
        ),
    )
    last_snapshot_no = snapshots.agg(F.max("_snapshot")).scalar()
    changes = materialize(
        add_lag_lead(snapshot_rows, key, ["_snapshot"])
        .select(*cols([*key, *value_columns]), F.inline(change_events))
        .filter(F.col("change_type").isNotNull() & (snapshot_no <= last_snapshot_no))
    )
    return (
        skew_aware_join(changes, snapshots, ["_snapshot"], "inner")
        .withColumn(tech.deleted, (F.col("change_type") == "delete").cast("int"))
        .select("change_type", *cols(history.columns))
    )


def merge_into_current_state(
    current: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Upsert the latest staging row per key into ``current``; no rows are deleted.

    ``merge_action`` is 'inserted', 'updated' or 'kept'. A 'kept' row retains its original load
    timestamp and job ID.
    """
    column_names = staging.columns
    comparison = BatchComparison(
        current.select(*cols(column_names)), staging, key, "full", tech
    )
    action = first_matching_label(
        {"inserted": comparison.is_insert, "updated": comparison.is_update}
    )
    merged_row = F.when(F.col("merge_action") == "kept", comparison.stored).otherwise(
        comparison.staged
    )
    return (
        comparison.rows.withColumn("merge_action", action.otherwise("kept"))
        .select(merged_row.alias("_winner"), "merge_action")
        .select("_winner.*", "merge_action")
    )


def split_duplicates(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows (the max row per fully non-null ``key``) and the rejected rows.

    The rejection ``reason`` is 'null_key', 'copy' (of the retained row) or 'conflict'. Only rows
    whose key may be duplicated are shuffled in full. They get IDs, materialized to keep them
    stable, so that identical rows can be distinguished without moving them to one partition.
    """
    valid_key_df = df.filter(~any_null(key))
    columns = cols(df.columns)
    duplicate_keys = materialize(get_duplicate_key_counts(valid_key_df, key))
    (max_rows_per_key,) = duplicate_keys.agg(
        F.coalesce(F.max("_rows"), F.lit(1))
    ).first()
    possible_duplicates, unique_df = split_by_possible_match(
        valid_key_df, duplicate_keys, key
    )
    candidates_df = materialize(
        possible_duplicates.withColumn("_id", F.monotonically_increasing_id())
    )
    candidate_row = F.struct(*columns, "_id")
    retained_row = F.col("_winner")
    retained_df = materialize(
        candidates_df.groupBy(*cols(key)).agg(F.max(candidate_row).alias("_winner"))
    )
    reason = F.when(
        any_field_differs(candidate_row, retained_row, df.columns), "conflict"
    ).otherwise("copy")
    rejected_df = (
        skew_aware_join(candidates_df, retained_df, key, "inner", max_rows_per_key)
        .filter(F.col("_id") != retained_row["_id"])
        .select(*columns, reason.alias("reason"))
    )
    return (
        unique_df.unionByName(retained_df.select("_winner.*").drop("_id")),
        rejected_df.unionByName(
            df.filter(any_null(key)).withColumn("reason", F.lit("null_key"))
        ),
    )


def summarize_rollback(
    remaining: DataFrame,
    removed: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """For each key with removed rows, return ``removed_rows``, ``remaining_rows`` and the latest
    remaining row as the struct ``restored``."""
    is_removed = F.col("_removed")
    affected_df = filter_possible_matches(remaining, removed, key)
    combined_df = affected_df.withColumn("_removed", F.lit(False)).unionByName(
        removed.select(*cols(remaining.columns), F.lit(True).alias("_removed"))
    )
    return (
        combined_df.groupBy(*cols(key))
        .agg(
            F.count_if(is_removed).alias("removed_rows"),
            F.count_if(~is_removed).alias("remaining_rows"),
            max_row_struct(remaining, key, [tech.stamp], among=~is_removed).alias(
                "restored"
            ),
        )
        .filter(F.col("removed_rows") > 0)
    )
