"""Streaming loads and staging-to-history reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import any_null, col, cols, first_matching_label
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import union_with_label, union_all
from layerwarden.operators.prefilter import filter_possible_matches
from layerwarden.operators.sequences import add_lag_lead
from layerwarden.operators.skew import skew_aware_join
from layerwarden.operators.timeline import differs_from_previous
from layerwarden.operators.versions import (
    get_max_row_per_key,
    is_tombstone,
    latest_version,
    get_versionable_rows,
    get_unversionable_rows,
)
from layerwarden.session import materialize
from layerwarden.sources.stored import UpsertTable
from layerwarden.streaming.runner import (
    StreamJob,
    StreamOutput,
    start_foreach_batch,
    start_upsert_stream,
    create_empty_batch,
)
from layerwarden.streaming.time_log import TimeIndexedLog, make_monotonic_clock


def maintain_current_state(
    versions: DataFrame,
    key: Sequence[str],
    output: StreamOutput,
    tech: TechnicalColumns = TECH,
) -> StreamJob:
    """Maintain a table of the latest row per key, excluding keys whose latest row is a tombstone.

    Tombstones are retained in state, so a late-arriving older version cannot restore a deleted key.
    Rows with a null key are quarantined.
    """
    return start_upsert_stream(
        latest_version(versions.filter(~any_null(key)), key, tech),
        key,
        output,
        delete_where=(
            is_tombstone(col(tech.deleted))
            if tech.deleted in versions.columns
            else None
        ),
        quarantine=versions.filter(any_null(key)).withColumn(
            "reason", F.lit("null_key")
        ),
    )


def append_changed_versions(
    staged: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    output: StreamOutput,
    tech: TechnicalColumns = TECH,
) -> StreamJob:
    """Capture the staged versions that add a key ('insert') or change its values ('update').

    A key's first staged version is compared with its latest version in the static ``history``. A
    late-arriving version can turn its successor into a change or a duplicate, so the successor is
    reclassified. Rows with a null key or timestamp go to the ``quarantine`` side table of the
    ``versions`` table.

    The latest version per key is stored in one table, and older versions are indexed by the time
    they were superseded. A batch only needs the versions valid at or after its earliest timestamp,
    so its cost depends on how late its rows are, not on how long the stream has been running.
    """
    spark = staged.sparkSession
    load_ts = col(tech.stamp)
    columns = cols(staged.columns)
    to_seconds = make_monotonic_clock(staged.schema[tech.stamp].dataType)
    superseded_log = TimeIndexedLog(spark, output.folder("versions"))
    latest_table = UpsertTable(spark, output.folder("newest"), key)
    result_table = UpsertTable(spark, output.folder("result"), [*key, tech.stamp])

    # Null out the timestamp so that the history version sorts before every staged version.
    baseline_df = latest_version(
        get_versionable_rows(history, key, tech), key, tech
    ).withColumn(tech.stamp, F.lit(None).cast(staged.schema[tech.stamp].dataType))
    latest_table.upsert(baseline_df.select(*columns), batch_no=-1)

    value_cols = tech.business_columns(staged, key)
    is_new = F.col("_new")
    change_type = first_matching_label(
        {
            "insert": F.col("_previous").isNull(),
            "update": differs_from_previous(value_cols),
        }
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        # This table is committed last, so a partially written batch sees the same state on retry.
        if latest_table.has(batch_no):
            return
        incoming_df = materialize(get_versionable_rows(batch_df, key, tech))
        (min_seconds,) = incoming_df.agg(F.min(to_seconds(load_ts))).first()
        superseded_dfs = (
            filter_possible_matches(df, incoming_df, key)
            for df in superseded_log.since(min_seconds, batch_no)
        )
        existing_df = union_all(
            [latest_table.read(like=incoming_df), *superseded_dfs]
        ).select(*columns)
        versions_df = existing_df.withColumn("_new", F.lit(False)).union(
            incoming_df.withColumn("_new", F.lit(True))
        )
        successor = F.col("_next")
        affected_df = materialize(
            add_lag_lead(versions_df, key, [tech.stamp])
            .select(
                change_type.alias("change_type"),
                *columns,
                (is_new | F.col("_previous._new")).alias("_judged"),
                F.when(
                    is_new | successor["_new"], to_seconds(successor[tech.stamp])
                ).alias("_filed"),
                (is_new & successor.isNull()).alias("_newest"),
            )
            .filter("_judged OR _filed IS NOT NULL")
        )
        classified_df = affected_df.filter("_judged").select("change_type", *columns)
        result_table.upsert(
            classified_df, batch_no, delete_where=F.col("change_type").isNull()
        )
        superseded_log.append(
            affected_df.filter("_filed IS NOT NULL").select(*columns, "_filed"),
            batch_no,
            quarantine=get_unversionable_rows(batch_df, key, tech),
        )
        latest_table.upsert(affected_df.filter("_newest").select(*columns), batch_no)

    def create_empty_result() -> DataFrame:
        return create_empty_batch(staged).select(F.lit("").alias("change_type"), "*")

    return StreamJob(
        [start_foreach_batch(staged, write_batch, output)],
        result_table,
        create_empty_result,
    )


def match_increments(
    staged: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    output: StreamOutput,
    max_delay: timedelta = timedelta(hours=3),
    tech: TechnicalColumns = TECH,
) -> StreamJob:
    """Match each staged key to the history rows loaded within ``max_delay`` after it was staged.

    The result has the key's latest staging timestamp (``staged_ts``), the number of matching
    history rows (``loaded``), their earliest timestamp (``loaded_ts``), and the ``delay_seconds``
    between the two timestamps.

    History timestamps are stored in a time-indexed log. A key with a new staging timestamp reads
    the log from that time onward. Other keys add the batch's rows to their stored aggregates, so
    old timestamps are not rescanned.
    """
    spark = staged.sparkSession
    load_ts = col(tech.stamp)
    staged_ts = F.col("staged_ts")
    to_seconds = make_monotonic_clock(history.schema[tech.stamp].dataType)
    history_log = TimeIndexedLog(spark, output.folder("stamps"))
    result_table = UpsertTable(spark, output.folder("result"), key)
    layers = {
        name: get_versionable_rows(df, key, tech).select(*cols(key), load_ts)
        for name, df in (("staged", staged), ("history", history))
    }

    def init_state(staged_df: DataFrame) -> DataFrame:
        return staged_df.groupBy(*cols(key)).agg(
            F.max(load_ts).alias("staged_ts"),
            F.lit(0).cast("bigint").alias("loaded"),
            F.lit(None).cast(history.schema[tech.stamp].dataType).alias("loaded_ts"),
        )

    def aggregate_matches(partials_df: DataFrame) -> DataFrame:
        return (
            partials_df.groupBy(*cols(key), staged_ts)
            .agg(F.sum("loaded").alias("loaded"), F.min("loaded_ts").alias("loaded_ts"))
            .withColumn(
                "delay_seconds", (F.col("loaded_ts") - staged_ts).cast("bigint")
            )
        )

    def find_matches(history_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return (
            skew_aware_join(
                filter_possible_matches(history_df, state_df, key),
                state_df,
                key,
                "inner",
            )
            .filter(load_ts.between(staged_ts, staged_ts + F.lit(max_delay)))
            .select(
                *cols(key),
                staged_ts,
                F.lit(1).alias("loaded"),
                load_ts.alias("loaded_ts"),
            )
        )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if result_table.has(batch_no):
            return
        incoming_df = materialize(batch_df.withColumn("_filed", to_seconds(load_ts)))
        staged_df, history_df = (
            incoming_df.filter(F.col("_layer") == n).drop("_layer") for n in layers
        )
        history_log.append(history_df, batch_no)
        state_dfs = [init_state(staged_df).withColumn("_stored", F.lit(False))]
        if result_table.exists():
            state_dfs.append(
                result_table.read(like=incoming_df).withColumn("_stored", F.lit(True))
            )
        state_df = materialize(
            get_max_row_per_key(union_all(state_dfs), key, ["staged_ts", "_stored"])
        )
        newly_staged_df = state_df.filter(~F.col("_stored"))
        (min_seconds,) = newly_staged_df.agg(F.min(to_seconds(staged_ts))).first()
        prior_matches = (
            find_matches(df, newly_staged_df)
            for df in history_log.since(min_seconds, batch_no)
        )
        result_table.upsert(
            aggregate_matches(
                union_all(
                    [state_df, find_matches(history_df, state_df), *prior_matches]
                )
            ),
            batch_no,
        )

    query = start_foreach_batch(union_with_label(layers, "_layer"), write_batch, output)
    return StreamJob(
        [query],
        result_table,
        lambda: aggregate_matches(init_state(create_empty_batch(staged))),
    )
