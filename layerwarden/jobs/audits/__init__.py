"""End-to-end audit and reporting jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.checks import ALL_CHECKS, DEFAULT_CHECKS, Check
from layerwarden.functions.text import ascii_lower
from layerwarden.jobs import core
from layerwarden.model import HISTORY_PREFIX, TECH, Table, TablePair
from layerwarden.operators import reports
from layerwarden.operators.catalog import TABLE_ID_COLUMNS
from layerwarden.operators.frames import union_all
from layerwarden.operators.profile import get_text_columns
from layerwarden.plans.follow_up import FOLLOW_UP_CHECKS, follow_up
from layerwarden.plans.worklist import audit_worklist, list_tables_by_name
from layerwarden.session import run_concurrently
from layerwarden.sources.files import file_table

COLUMN_CHECKS = reports.PROFILE_CHECKS | {Check.TOP_VALUE}

# The first entries of the ``audit_worklist_export`` worklist, mimicking raw user input.
WORKLIST = tuple(
    f"ODS_CORE.{name}" for name in ("offer", "filing", "absent", "holder", "offer")
)

# Key columns and load timestamp column for each file-based table.
FILE_TABLES = {
    "lineitem": (("l_orderkey", "l_linenumber"), "l_shipdate"),
    "orders": (("o_orderkey",), "o_orderdate"),
    "events": (("user_id", "ts"), "ts"),
    "documents": (("doc_id",), None),
    "conversations": (("conv_id", "turn"), None),
    "pages": ((), None),
}


def _with_detail_row_counts(
    general_df: DataFrame, detail_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    counts_df = detail_df.groupBy(*join_keys).agg(F.count("*").alias("detail_rows"))
    return general_df.join(counts_df, join_keys, "left")


def general_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default checks for all table pairs as one lazy plan, without writing a report."""
    return core.check_nonempty_pairs(spark, data_dir, reports.build_general_report)


def column_flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each history table's columns that are empty, at their length limit or invalid UTF-8."""
    detail_df = core.check_nonempty_pairs(
        spark,
        data_dir,
        lambda pair: reports.build_detail_report(pair.history, reports.PROFILE_CHECKS),
    )
    return reports.count_flagged_columns(detail_df, TABLE_ID_COLUMNS)


def increment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pair's latest load against the row count expected from its staging batch."""
    return core.check_nonempty_pairs(
        spark,
        data_dir,
        lambda pair: reports.prepend_table_id(
            pair.history, reports.reconcile_increment(pair)
        ),
    )


def audit_report_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_from: date = date(2024, 6, 1),
) -> DataFrame:
    """Write detail reports for the older and the recent loads, and return their differences."""
    history_dfs = core.read_tables(spark, data_dir, core.HISTORY_TABLES)
    tables = [
        Table(
            core.HISTORY_SCHEMA,
            name,
            df,
            text_limits=dict.fromkeys(get_text_columns(df)),
        )
        for name, df in zip(core.HISTORY_TABLES, history_dfs)
    ]
    is_recent = F.col(TECH.stamp) >= F.lit(recent_from)
    period_filters = {"earlier": ~is_recent, "later": is_recent}
    report_dir = core.resolve_output_dir(spark, output_dir)

    def write_period_report(period: str) -> DataFrame:
        period_tables = [
            replace(table, rows=table.rows.filter(period_filters[period]))
            for table in tables
        ]
        output_table = core.create_output_table(spark, report_dir, period)
        output_table.replace(
            union_all(
                reports.build_detail_report(t, reports.PROFILE_CHECKS)
                for t in period_tables
            )
        )
        return output_table.read()

    earlier_df, later_df = run_concurrently(spark, write_period_report, period_filters)
    diff_df = reports.diff_reports(
        earlier_df, later_df, ["null_cols", "not_utf8", "longest_bytes"]
    )
    return diff_df.drop("table_schema").withColumnRenamed("table_name", "source_table")
