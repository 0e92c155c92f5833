"""Referential integrity checks against a history table, where keys are unknown, live or deleted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, first_matching_label, count_by_class
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import union_with_label, union_all
from layerwarden.operators.sequences import fill_forward
from layerwarden.operators.versions import (
    is_tombstone,
    latest_version,
    get_versionable_rows,
    ranking_struct,
)

TARGET_STATES = ("null", "unknown", "early", "deleted", "live")


def find_orphan_references(
    child_tables: Mapping[str, tuple[DataFrame, str]],
    target: DataFrame,
    key: str,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return referenced keys that never existed in ``target`` ('unknown') or are now 'deleted'.

    ``child_tables`` maps a name to a table and its foreign key column.
    """
    foreign_key_dfs = {
        name: df.select(col(foreign_key).alias(key), col(tech.stamp))
        for name, (df, foreign_key) in child_tables.items()
    }
    referenced_keys = (
        union_with_label(foreign_key_dfs, "referrer")
        .filter(col(key).isNotNull())
        .groupBy("referrer", col(key))
        .agg(F.count("*").alias("row_count"), F.max(col(tech.stamp)).alias("last_ts"))
    )
    target_keys = latest_version(target, [key], tech).select(
        col(key), is_tombstone(col(tech.deleted)).alias("_gone")
    )
    problem = first_matching_label(
        {"unknown": F.col("_gone").isNull(), "deleted": F.col("_gone")}
    )
    return (
        referenced_keys.join(target_keys, key, "left")
        .select("referrer", col(key), problem.alias("problem"), "row_count", "last_ts")
        .dropna(subset="problem")
    )


def classify_references_as_of_load(
    child_df: DataFrame,
    foreign_key: str,
    target: DataFrame,
    key: str,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Count child rows per ``load_date`` by the state of their target as of their load time.

    The state is 'early' if all target versions are later than the row, and 'unknown' if there are
    none. Joining rows to versions would fan out on a hot key. Instead both are unioned into one
    timeline per key, and the latest state is forward-filled.
    """
    load_ts = col(tech.stamp)
    reference_events = child_df.filter(load_ts.isNotNull()).select(
        col(foreign_key).alias("_key"), load_ts.alias("_at"), F.lit(1).alias("_rows")
    )
    target_versions = get_versionable_rows(target, [key], tech)
    change_events = target_versions.select(
        col(key).alias("_key"),
        load_ts.alias("_at"),
        ranking_struct(target_versions, [key], [tech.stamp]).alias("_version"),
    )
    # Null timestamps sort first, so these sentinel events start the timeline of every known key.
    sentinel_events = target_versions.select(col(key).alias("_key"))

    version = F.max("_version")
    state = first_matching_label(
        {
            "early": F.col("_at").isNull(),
            "deleted": is_tombstone(version[tech.deleted]),
            "live": version.isNotNull(),
        }
    )
    timeline = fill_forward(
        union_all(
            [
                reference_events.filter(F.col("_key").isNotNull()),
                change_events,
                sentinel_events,
            ]
        ),
        key=["_key"],
        moment="_at",
        merged=[F.sum("_rows").alias("_rows"), state.alias("_state")],
        carried="_state",
    )
    null_key_df = reference_events.filter(F.col("_key").isNull()).withColumn(
        "_state", F.lit("null")
    )
    return (
        union_all(
            [timeline.dropna(subset="_rows").fillna("unknown", "_state"), null_key_df]
        )
        .groupBy(F.col("_at").cast("date").alias("load_date"))
        .agg(
            *count_by_class(
                F.col("_state"), {s: f"{s}_rows" for s in TARGET_STATES}, F.col("_rows")
            )
        )
    )
