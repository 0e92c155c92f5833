"""Build a table's General and Detail reports, including only the selected checks in the plan."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from layerwarden.checks import (
    DEFAULT_CHECKS,
    DETAIL_COLUMNS,
    GENERAL_COLUMNS,
    Check,
    ReportColumn,
    select_report_columns,
)
from layerwarden.model import Table, TablePair
from layerwarden.operators import keys
from layerwarden.operators.frames import (
    prepend_literal_columns,
    create_names_df,
    create_single_row_df,
    combine_summaries,
    union_all,
)
from layerwarden.operators.increments import CHANGE_COUNT_COLUMNS, reconcile
from layerwarden.operators.profile import flag_columns, profile_columns
from layerwarden.operators.values import find_most_frequent_values

# Checks that are computed from a column profile.
PROFILE_CHECKS = frozenset(
    {Check.EMPTY_COLUMNS, Check.LENGTH_LIMIT, Check.ENCODING, Check.LENGTH_USE}
)

# Maps each Detail report flag to the General report column that holds its total.
FLAG_TOTAL_COLUMNS = {
    "null_cols": "ods_null_fields",
    "max_length": "ods_max_length",
    "not_utf8": "ods_not_utf8",
}

_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)


def prepend_table_id(table: Table, df: DataFrame) -> DataFrame:
    """Prepend the table's ``table_schema`` and ``table_name`` as columns of ``df``."""
    return prepend_literal_columns(df, table_schema=table.schema, table_name=table.name)


def _conform_to_layout(
    metrics_df: DataFrame, layout: Sequence[ReportColumn]
) -> DataFrame:
    """Order and cast the report columns, filling missing metrics with null."""
    available_columns = set(metrics_df.columns)
    return metrics_df.selectExpr(
        *(
            f"CAST({name if name in available_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type, _ in layout
        )
    )


def get_required_profile_metrics(table: Table, checks: Collection[Check]) -> list[str]:
    """Return the minimal list of profile metrics needed to evaluate ``checks``."""
    length_metric = (
        "longest_characters" if table.limits_count_characters else "longest_bytes"
    )
    required = {
        Check.EMPTY_COLUMNS: ("row_count", "null_count", "empty_count"),
        Check.LENGTH_LIMIT: (length_metric,),
        Check.LENGTH_USE: ("longest_bytes", length_metric),
        Check.ENCODING: ("malformed_count",),
    }
    return list(
        dict.fromkeys(
            name for check in required if check in checks for name in required[check]
        )
    )


def _profile_table(
    table: Table, checks: Collection[Check], date_columns: Collection[str] = ()
) -> DataFrame:
    """Return one profile row per column. Only the empty-columns check scans non-text columns."""
    df = table.rows
    scan_all = Check.EMPTY_COLUMNS in checks
    scanned_columns = [
        name for name in df.columns if scan_all or name in table.text_limits
    ]
    skipped_columns = [name for name in df.columns if name not in scanned_columns]
    profile_dfs = (
        [create_names_df(df.sparkSession, skipped_columns, "column_name")]
        if skipped_columns
        else []
    )
    if scanned_columns:
        metrics = get_required_profile_metrics(table, checks) + (
            ["latest_date"] if date_columns else []
        )
        pruned_df = df.drop(*skipped_columns)
        profile_dfs.append(
            profile_columns(
                pruned_df, metrics, table.text_limits, date_columns=date_columns
            )
        )
    return union_all(profile_dfs)


def build_shared_profile(table: Table, checks: Collection[Check]) -> DataFrame:
    """Build a profile shared by both reports. ``checks`` must include the empty-columns check.

    That check already scans the load timestamp, so the latest load can be computed in the same
    pass. A timestamp stored as text is left for ``summarize_load`` to parse.
    """
    is_temporal = table.stamp and isinstance(
        table.rows.schema[table.stamp].dataType, _TEMPORAL_TYPES
    )
    date_columns = (
        [table.stamp] if is_temporal and Check.HISTORY_LATEST_LOAD in checks else []
    )
    return _profile_table(table, checks, date_columns)


def build_detail_report(
    table: Table,
    checks: Collection[Check] = DEFAULT_CHECKS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Build the Detail report, with one row per column.

    To avoid the profiling scan, pass an up-to-date ``profile`` that contains the metrics from
    ``get_required_profile_metrics``.
    """
    if PROFILE_CHECKS.isdisjoint(checks):
        metrics_df = create_names_df(
            table.rows.sparkSession, table.rows.columns, "column_name"
        )
    else:
        profile = _profile_table(table, checks) if profile is None else profile
        metrics_df = flag_columns(profile, table.text_limits).drop("row_count")
    if Check.TOP_VALUE in checks:
        metrics_df = metrics_df.join(
            find_most_frequent_values(table.rows), "column_name", "left"
        )
    return _conform_to_layout(
        prepend_table_id(table, metrics_df),
        select_report_columns(DETAIL_COLUMNS, checks),
    )


def count_flagged_columns(detail: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the flagged columns for each flag present in a Detail report."""
    flags = [flag for flag in FLAG_TOTAL_COLUMNS if flag in detail.columns]
    return detail.groupBy(*group_by).agg(
        *(F.sum(flag).alias(FLAG_TOTAL_COLUMNS[flag]) for flag in flags)
    )


def has_increment(pair: TablePair) -> bool:
    """Return whether staging has rows and a business key, and both layers have a load timestamp."""
    staging = pair.staging
    is_comparable = (
        staging and staging.business_key and staging.stamp and pair.history.stamp
    )
    return bool(is_comparable) and not staging.rows.isEmpty()


def reconcile_increment(pair: TablePair) -> DataFrame:
    """Run ``reconcile`` on the staging business key; return nulls if ``has_increment`` is false."""
    history, staging = pair.history, pair.staging
    if has_increment(pair):
        return reconcile(history.rows, staging.rows, staging.business_key, history.tech)
    return create_single_row_df(history.rows.sparkSession).select(
        *(
            F.lit(None).cast("bigint").alias(name)
            for name in [*CHANGE_COUNT_COLUMNS.values(), "loaded"]
        ),
        F.lit(None).cast("boolean").alias("is_consistent"),
    )


def _iter_history_key_metrics(
    table: Table, checks: set[Check], buckets: int
) -> Iterator[DataFrame]:
    df = table.rows
    primary_key = table.primary_key
    business_key = table.business_key
    key_checks = {Check.HISTORY_DUPLICATE_KEYS, Check.BUSINESS_KEYS, Check.SEGMENTATION}
    if business_key and key_checks <= checks:
        yield keys.summarize_keys(df, primary_key, business_key, buckets)
        return
    counts = {}
    if primary_key and Check.HISTORY_DUPLICATE_KEYS in checks:
        counts["pk_doubles"] = keys.count_duplicate_keys(df, primary_key).scalar()
    if business_key and Check.BUSINESS_KEYS in checks:
        counts["bk_counts"] = keys.count_business_keys(df, business_key).scalar()
    if counts:
        # Spark merges scalar subqueries that group by the same key into one scan and one shuffle.
        yield create_single_row_df(df.sparkSession).withColumns(counts)
    if primary_key and Check.SEGMENTATION in checks:
        yield keys.segmentation(df, primary_key, buckets)


def _iter_table_metrics(
    pair: TablePair, checks: set[Check], buckets: int, profile: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield single-row DataFrames of the selected table-level metrics, named as in the report."""
    history, staging = pair.history, pair.staging
    if checks & {Check.HISTORY_ROWS, Check.HISTORY_LATEST_LOAD}:
        timestamp_column = (
            history.stamp if Check.HISTORY_LATEST_LOAD in checks else None
        )
        yield keys.summarize_load(history.rows, timestamp_column, profile).toDF(
            "ods_row_count", "max_ts_ods"
        )
    for metrics_df in _iter_history_key_metrics(history, checks, buckets):
        yield metrics_df.withColumnRenamed("pk_doubles", "ods_pk_doubles")
    if staging is None:
        return
    if checks & {Check.STAGING_ROWS, Check.STAGING_LATEST_LOAD}:
        yield keys.summarize_load(staging.rows, staging.stamp).toDF(
            "stg_row_count", "max_ts_stg"
        )
    if staging.primary_key and Check.STAGING_DUPLICATE_KEYS in checks:
        yield keys.count_duplicate_keys(staging.rows, staging.primary_key).toDF(
            "stg_pk_doubles"
        )
    if Check.INCREMENT in checks:
        yield reconcile_increment(pair).select(
            F.col("is_consistent").alias("increment_ok")
        )


def build_general_report(
    pair: TablePair,
    checks: Collection[Check] = DEFAULT_CHECKS,
    detail: DataFrame | None = None,
    buckets: int = keys.DEFAULT_BUCKETS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Build the General report: a single row of metrics for both layers.

    A precomputed ``detail`` report avoids the column scan. A precomputed ``profile`` from
    ``build_shared_profile`` avoids the scan for the history row count and latest load.
    """
    history = pair.history
    table_id_df = prepend_table_id(
        history, create_single_row_df(history.rows.sparkSession)
    )
    metric_dfs = [
        table_id_df,
        *_iter_table_metrics(pair, set(checks), buckets, profile),
    ]
    layout = select_report_columns(GENERAL_COLUMNS, checks)
    if any(column.name in FLAG_TOTAL_COLUMNS.values() for column in layout):
        if detail is None:
            detail = build_detail_report(history, PROFILE_CHECKS.intersection(checks))
        metric_dfs.append(count_flagged_columns(detail))
    return _conform_to_layout(combine_summaries(metric_dfs), layout)


def diff_reports(
    earlier_df: DataFrame, later_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return the numeric ``metrics`` that differ between two Detail reports; nulls count as 0."""
    id_columns = ["table_schema", "table_name", "column_name"]

    def unpivot_metrics(detail: DataFrame, value_column: str) -> DataFrame:
        metric_values = [
            F.coalesce(F.col(m).cast("bigint"), F.lit(0)).alias(m) for m in metrics
        ]
        return detail.select(*id_columns, *metric_values).unpivot(
            id_columns, None, "metric", value_column
        )

    return (
        unpivot_metrics(earlier_df, "earlier_value")
        .join(unpivot_metrics(later_df, "later_value"), [*id_columns, "metric"], "full")
        .filter(~F.col("earlier_value").eqNullSafe(F.col("later_value")))
    )
