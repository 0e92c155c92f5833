"""Change detection and reconciliation of the last load between a staged batch and history.

* The *batch* is the latest staging row per key.
* The *prior* state is the latest history row per key before the batch's earliest load timestamp.
* The *loaded* rows are all history rows at or after the batch's latest load timestamp.

Null keys are grouped within a layer but never match across layers. Value comparisons are null-safe.
A column whose type differs between the layers is cast to their ``common_type``; a value that fails
the cast counts as changed, and a key that fails the cast matches nothing.

If history has a delete flag, 0 means active and 1 means deleted; keys with any other flag are
ignored. Both sides are deduplicated to one row per key before the join, so hot keys cannot skew it
and it reuses the partitioning from deduplication. Unless deletes are being detected, history is
first prefiltered on the staged keys.
"""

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
    count_by_class,
)
from layerwarden.functions.comparing import (
    common_type,
    cast_to_common_type,
    to_orderable,
)
from layerwarden.functions.text import is_text_type
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import combine_summaries
from layerwarden.operators.prefilter import filter_possible_matches
from layerwarden.operators.versions import is_tombstone, latest_version

CHANGE_COUNT_COLUMNS = {"insert": "inserts", "update": "updates", "delete": "deletes"}


def batch_start(staging: DataFrame, tech: TechnicalColumns = TECH) -> Column:
    """Return staging's earliest load timestamp as a scalar subquery.

    Spark pushes the subquery down into the history scan.
    """
    return staging.agg(F.min(col(tech.stamp))).scalar()


def batch_end(staging: DataFrame, tech: TechnicalColumns = TECH) -> Column:
    """Return staging's latest load timestamp as a scalar subquery."""
    return staging.agg(F.max(col(tech.stamp))).scalar()


def get_rows_before_batch(
    history: DataFrame, staging: DataFrame, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the history rows with a load timestamp strictly before the batch start."""
    return history.filter(col(tech.stamp) < batch_start(staging, tech))


def get_state_before_batch(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return the latest history row per key before the batch start, including tombstones."""
    return latest_version(get_rows_before_batch(history, staging, tech), key, tech)


def loaded_rows(
    history: DataFrame, staging: DataFrame, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the history rows attributed to the last load, without deduplication."""
    return history.filter(col(tech.stamp) >= batch_end(staging, tech))


class BatchComparison:
    """Joins the latest staging row for each key to its latest history row.

    ``rows`` holds the key columns and both full rows as structs, accessed through ``staged`` and
    ``stored``; a side that lacks the key is null. ``how`` is the join type, with staging on the
    left. A ``snapshot`` contains nearly all keys, so prefiltering history is skipped for it.
    """

    def __init__(
        self,
        history: DataFrame,
        staging: DataFrame,
        key: Sequence[str],
        how: str = "full",
        tech: TechnicalColumns = TECH,
        snapshot: bool = False,
    ):
        self.compared = [
            n for n in tech.business_columns(staging, key) if n in history.columns
        ]
        column_types = {
            name: (staging.schema[name].dataType, history.schema[name].dataType)
            for name in (*key, *self.compared)
        }

        def cast_join_key(name: str) -> Column:
            non_text_types = [
                data_type
                for data_type in column_types[name]
                if not is_text_type(data_type)
            ]
            return (
                cast_to_common_type(col(name), *non_text_types).alias(name)
                if len(non_text_types) == 1
                else col(name)
            )

        def to_comparable(name: str, layer: str) -> Column:
            target_type = common_type(*column_types[name])
            if target_type is None:
                return to_orderable(col(name), column_types[name][0]).alias(name)
            cast_value = cast_to_common_type(col(name), target_type)
            failed_layer = F.when(cast_value.isNull() & col(name).isNotNull(), layer)
            return F.struct(
                cast_value.alias("value"), failed_layer.alias("failed_in")
            ).alias(name)

        # Pack the compared values into a separate struct. With a field-by-field comparison,
        # Catalyst would infer a constraint for every subset of the fields selected downstream.
        def prepare_join_side(df: DataFrame, layer: str) -> DataFrame:
            return latest_version(df, key, tech).select(
                *map(cast_join_key, key),
                F.struct("*").alias(layer),
                F.struct(*(to_comparable(name, layer) for name in self.compared)).alias(
                    f"{layer}_values"
                ),
            )

        if how != "full" and not snapshot:
            history = filter_possible_matches(history, staging, key)
        self.rows = prepare_join_side(staging, "_staged").join(
            prepare_join_side(history, "_stored"), list(key), how
        )
        self.staged = F.col("_staged")
        self.stored = F.col("_stored")
        self.tracks_deletes = tech.deleted in history.columns
        self.stored_flag = (
            self.stored[tech.deleted] if self.tracks_deletes else F.lit(0)
        )

    @classmethod
    def with_prior(
        cls,
        history: DataFrame,
        staging: DataFrame,
        key: Sequence[str],
        how: str = "full",
        tech: TechnicalColumns = TECH,
    ) -> BatchComparison:
        """Compare the batch with the state of history before the batch start."""
        prior_df = get_rows_before_batch(history, staging, tech)
        return cls(
            prior_df, staging, key, how, tech, snapshot=tech.deleted in history.columns
        )

    @property
    def values_differ(self) -> Column:
        return ~F.col("_staged_values").eqNullSafe(F.col("_stored_values"))

    def differs_in(self, name: str) -> Column:
        return any_field_differs(
            F.col("_staged_values"), F.col("_stored_values"), [name]
        )

    @property
    def is_insert(self) -> Column:
        return self.staged.isNotNull() & (
            self.stored.isNull() | is_tombstone(self.stored_flag)
        )

    @property
    def is_update(self) -> Column:
        is_matched = self.staged.isNotNull() & self.stored.isNotNull()
        return is_matched & (self.stored_flag == 0) & self.values_differ

    @property
    def is_delete(self) -> Column:
        return (
            F.lit(self.tracks_deletes) & self.staged.isNull() & (self.stored_flag == 0)
        )

    @property
    def change(self) -> Column:
        """The change type: 'insert', 'update', 'delete' or null."""
        return first_matching_label(
            {
                "insert": self.is_insert,
                "update": self.is_update,
                "delete": self.is_delete,
            }
        )


def detect_inserts(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return the batch rows that are inserts.

    ``insert_kind`` is 'new', or 'revived' if the key was previously deleted at ``deleted_ts``.
    """
    comparison = BatchComparison.with_prior(history, staging, key, "left", tech)
    return comparison.rows.filter(comparison.is_insert).select(
        "_staged.*",
        F.when(comparison.stored.isNull(), "new")
        .otherwise("revived")
        .alias("insert_kind"),
        comparison.stored[tech.stamp].alias("deleted_ts"),
    )


def detect_updates(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    shown: Sequence[str] = (),
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return active keys whose values changed, with ``changed_columns``, both load timestamps,
    and the prior and batch values of each column in ``shown``."""
    comparison = BatchComparison.with_prior(history, staging, key, "inner", tech)
    changed_columns = [
        F.when(comparison.differs_in(name), name) for name in comparison.compared
    ]
    sides = {"prior": comparison.stored, "batch": comparison.staged}
    return comparison.rows.filter(comparison.is_update).select(
        *cols(key),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        *(row[tech.stamp].alias(f"{side}_ts") for side, row in sides.items()),
        *(
            row[name].alias(f"{side}_{name}")
            for name in shown
            for side, row in sides.items()
        ),
    )


def detect_deletes(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return active prior rows whose key is missing from a full snapshot.

    Only the key and load timestamp are read from staging.
    """
    active_df = get_state_before_batch(history, staging, key, tech).filter(
        col(tech.deleted) == 0
    )
    staged_keys = staging.select(*cols(key)).distinct()
    deleted_df = active_df.join(staged_keys, list(key), "left_anti")
    return deleted_df.select(*cols(history.columns)).drop(tech.deleted)


def reconcile(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return one row with ``inserts``, ``updates``, ``deletes``, ``loaded`` and ``is_consistent``.

    Deletes are expected only if history has a delete flag. Only totals are compared, so errors
    can cancel out; use ``reconcile_keys`` to detect those.
    """
    how = "full" if tech.deleted in history.columns else "left"
    comparison = BatchComparison.with_prior(history, staging, key, how, tech)
    expected_df = comparison.rows.select(comparison.change.alias("change")).agg(
        *count_by_class(F.col("change"), CHANGE_COUNT_COLUMNS)
    )
    loaded_df = loaded_rows(history, staging, tech).agg(F.count("*").alias("loaded"))
    return combine_summaries([expected_df, loaded_df]).withColumn(
        "is_consistent",
        F.col("inserts") + F.col("updates") + F.col("deletes") == F.col("loaded"),
    )


def reconcile_keys(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return incorrectly loaded keys, as 'missing', 'unexpected', 'repeated' or 'wrong_flag'."""
    comparison = BatchComparison.with_prior(history, staging, key, "full", tech)
    expected_df = comparison.rows.select(
        *cols(key), comparison.change.alias("_change")
    ).dropna(subset="_change")
    delete_flag = col(tech.deleted) if comparison.tracks_deletes else F.lit(0)
    loaded_df = (
        loaded_rows(history, staging, tech)
        .groupBy(*cols(key))
        .agg(F.count("*").alias("_loaded"), F.max(delete_flag).alias("_flag"))
    )
    change = F.col("_change")
    loaded_count = F.coalesce("_loaded", F.lit(0))
    finding = first_matching_label(
        {
            "missing": loaded_count == 0,
            "unexpected": change.isNull(),
            "repeated": loaded_count > 1,
            "wrong_flag": ~F.col("_flag").eqNullSafe((change == "delete").cast("int")),
        }
    )
    return (
        expected_df.join(loaded_df, list(key), "full")
        .filter(~any_null(key) & finding.isNotNull())
        .select(
            *cols(key),
            F.coalesce(change, F.lit("none")).alias("expected_change"),
            loaded_count.alias("loaded"),
            finding.alias("finding"),
        )
    )


def reconcile_values(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return each value mismatch between a key's latest loaded row and batch row, as strings."""
    comparison = BatchComparison(
        loaded_rows(history, staging, tech), staging, key, "inner", tech
    )
    column_diffs = [
        F.struct(
            F.lit(name),
            comparison.staged[name].cast("string"),
            comparison.stored[name].cast("string"),
            comparison.differs_in(name),
        )
        for name in comparison.compared
    ]
    diff_schema = "struct<column_name string, staged_value string, loaded_value string, _wrong boolean>"
    return (
        comparison.rows.filter(comparison.values_differ)
        .select(
            *cols(key), F.inline(F.array(*column_diffs).cast(f"array<{diff_schema}>"))
        )
        .filter("_wrong")
        .drop("_wrong")
    )


def incremental_delta(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return batch rows whose key is new, tombstoned or changed relative to the full history."""
    comparison = BatchComparison(history, staging, key, "left", tech)
    return comparison.rows.filter(
        comparison.is_insert | comparison.values_differ
    ).select("_staged.*")
