"""Analyze a history table as a sequence of versions per key.

Rows with a null key column or load timestamp cannot be sequenced and are ignored. Rows with the
same key and timestamp are deduplicated by keeping the greatest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import (
    any_null,
    col,
    cols,
    any_field_differs,
    first_matching_label,
    quote_identifier,
    sum_where,
    count_by_class,
)
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import create_names_df
from layerwarden.operators.sequences import add_lag_lead
from layerwarden.operators.versions import (
    is_tombstone,
    latest_version,
    get_versionable_rows,
)
from layerwarden.session import materialize

CHANGE_CATEGORIES = (
    "inserts",
    "revivals",
    "updates",
    "unchanged",
    "deletes",
    "stray_tombstones",
)


def versions(
    rows: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return one row per version, with the columns added by ``add_lag_lead``."""
    return add_lag_lead(get_versionable_rows(rows, key, tech), key, [tech.stamp])


def differs_from_previous(columns: Sequence[str]) -> Column:
    """Return a predicate on ``versions`` output: any of ``columns`` differs from the prior version."""
    return any_field_differs(F.col("_current"), F.col("_previous"), columns)


def _prune_trailing_columns(
    rows: DataFrame, key: Sequence[str], wanted: Sequence[str], tech: TechnicalColumns
) -> DataFrame:
    """Drop the columns after the last ``wanted`` column, except the key and load timestamp.

    They would only break ties between rows that already match on every ``wanted`` column.
    """
    last_index = max(map(rows.columns.index, wanted), default=-1)
    return rows.drop(
        *(
            name
            for name in rows.columns[last_index + 1 :]
            if name not in (*key, tech.stamp)
        )
    )


def version_intervals(
    rows: DataFrame,
    key: Sequence[str],
    shown: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return numbered versions with SCD Type 2 intervals; ``valid_to`` is null for the latest."""
    return versions(_prune_trailing_columns(rows, key, shown, tech), key, tech).select(
        *cols(key),
        F.col("_position").alias("version_no"),
        col(tech.stamp).alias("valid_from"),
        F.col("_next")[tech.stamp].alias("valid_to"),
        *cols(shown),
    )


def summarize_daily_changes(
    rows: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Count the versions in each of the ``CHANGE_CATEGORIES`` per ``load_date``."""

    def is_deleted(version: str) -> Column:
        has_delete_flag = tech.deleted in rows.columns
        return (
            is_tombstone(F.col(version)[tech.deleted])
            if has_delete_flag
            else F.lit(False)
        )

    is_first = F.col("_previous").isNull()
    change_category = first_matching_label(
        {
            "stray_tombstones": is_deleted("_current")
            & (is_first | is_deleted("_previous")),
            "deletes": is_deleted("_current"),
            "inserts": is_first,
            "revivals": is_deleted("_previous"),
            "updates": differs_from_previous(tech.business_columns(rows, key)),
        }
    ).otherwise("unchanged")
    return (
        versions(rows, key, tech)
        .select(
            col(tech.stamp).cast("date").alias("load_date"),
            change_category.alias("effect"),
        )
        .groupBy("load_date")
        .agg(
            *count_by_class(F.col("effect"), {name: name for name in CHANGE_CATEGORIES})
        )
    )


def count_column_changes(
    rows: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Count the changes to each business column between consecutive versions.

    Of the ``change_count`` transitions that changed the column, ``sole_changes`` changed no other
    column, ``to_null`` set it to null, ``from_null`` replaced a null, and ``flip_backs`` reverted
    the previous transition.
    """
    business_columns = tech.business_columns(rows, key)

    def change_code_sql(name: str) -> str:
        """Build SQL for a change code: '-' unchanged, 't' to null, 'f' from null, 'v' new value.
        The code is uppercase if the change reverts the previous one."""
        current, previous, before_previous = (
            f"{version}.{quote_identifier(name)}"
            for version in ("_current", "_previous", "_before_previous")
        )
        code_index = f"CASE WHEN {current} IS NULL THEN 1 WHEN {previous} IS NULL THEN 2 ELSE 3 END"
        is_revert = f"_before_previous IS NOT NULL AND {current} <=> {before_previous}"
        return f"IF({current} <=> {previous}, '-', substr(IF({is_revert}, 'TFV', 'tfv'), {code_index}, 1))"

    # There are few distinct change patterns (e.g. '--v-T'), so aggregate before exploding them.
    patterns_df = (
        versions(rows, key, tech)
        .filter(F.col("_previous").isNotNull())
        .selectExpr(
            f"concat({', '.join(map(change_code_sql, business_columns))}) AS pattern"
        )
        .groupBy("pattern")
        .count()
    )
    transition_count = F.col("count")
    code = F.col("code")
    conditions = {
        "change_count": code != "-",
        "sole_changes": (code != "-")
        & (F.length(F.replace("pattern", F.lit("-"))) == 1),
        "to_null": code.isin("t", "T"),
        "from_null": code.isin("f", "F"),
        "flip_backs": code.isin("T", "F", "V"),
    }
    counts_df = (
        patterns_df.select(
            "*", F.posexplode(F.split("pattern", "")).alias("position", "code")
        )
        .groupBy(F.lit(business_columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum(transition_count).alias("step_count"),
            *(
                sum_where(condition, transition_count).alias(metric)
                for metric, condition in conditions.items()
            ),
        )
    )
    all_columns_df = create_names_df(rows.sparkSession, business_columns, "column_name")
    return all_columns_df.join(counts_df, "column_name", "left").fillna(0)


def compact_history(
    rows: DataFrame, key: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Drop rows whose business values are unchanged from the key's previous row.

    Unlike in ``versions``, conflicting rows with the same timestamp are all compared, in ascending
    order, and rows with a null key or timestamp are kept. This preserves point-in-time state.
    """
    order_by = [
        tech.stamp,
        *(name for name in rows.columns if name not in (*key, tech.stamp)),
    ]
    is_new_or_changed = F.col("_previous").isNull() | differs_from_previous(
        tech.business_columns(rows, key)
    )
    return (
        add_lag_lead(get_versionable_rows(rows, key, tech), key, order_by)
        .filter(is_new_or_changed)
        .select(*cols(rows.columns))
        .unionByName(rows.filter(any_null([*key, tech.stamp])))
    )


def compute_month_end_totals(
    rows: DataFrame,
    key: Sequence[str],
    group: str,
    amount: str,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Compute control totals per ``group`` as of the end of each month that has versions.

    A key's last version in a month stays valid until the next month in which it has a version.
    These intervals are aggregated before being exploded into months, so keys are never replicated
    per month. The window processes only one row per key and month, even for hot keys.
    """
    rows = _prune_trailing_columns(rows, key, [group, amount], tech)
    month_end_df = latest_version(
        get_versionable_rows(rows, key, tech).withColumn(
            "_month", F.trunc(col(tech.stamp).cast("date"), "month")
        ),
        [*key, "_month"],
        tech,
    )
    month_window = Window.partitionBy(*cols(key)).orderBy("_month")
    intervals_df = materialize(
        month_end_df.withColumn("_until", F.lead("_month").over(month_window))
        .groupBy(col(group), "_month", "_until")
        .agg(F.count("*").alias("_keys"), F.sum(col(amount)).alias("_amount"))
    )
    valid_from, valid_to, key_count = cols(["_month", "_until", "_keys"])
    covered_months = F.filter(
        "_months", lambda m: (m >= valid_from) & (valid_to.isNull() | (m < valid_to))
    )
    return (
        intervals_df.withColumn(
            "_months", intervals_df.agg(F.collect_set("_month")).scalar()
        )
        .withColumn("_covered", F.explode(covered_months))
        .groupBy(F.last_day("_covered").alias("month_end"), col(group))
        .agg(
            F.sum(key_count).alias("key_count"),
            F.sum(
                F.when(F.col("_covered") == valid_from, key_count).otherwise(0)
            ).alias("touched_keys"),
            F.sum("_amount").alias("amount_total"),
        )
    )
