"""Column-level data-quality checks and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.checks import Check
from layerwarden.jobs import core
from layerwarden.model import TECH, Table, TablePair
from layerwarden.operators import profile, reports, values
from layerwarden.operators.increments import get_rows_before_batch


def _run_column_check(
    spark: SparkSession, data_dir: str, check: Check, text_only: bool
) -> DataFrame:
    def build_report(pair: TablePair) -> DataFrame:
        detail_df = reports.build_detail_report(pair.history, {check})
        is_text = F.col("column_name").isin(list(pair.history.text_limits))
        return detail_df.filter(is_text) if text_only else detail_df

    return core.check_nonempty_pairs(spark, data_dir, build_report)


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 2: flag history columns that contain only nulls and empty strings."""
    return _run_column_check(spark, data_dir, Check.EMPTY_COLUMNS, text_only=False)


def length_limit_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 3: flag text columns with a value at the length limit, a sign of silent truncation."""
    return _run_column_check(spark, data_dir, Check.LENGTH_LIMIT, text_only=True)


def invalid_utf8_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 4: flag text columns that contain malformed UTF-8."""
    return _run_column_check(spark, data_dir, Check.ENCODING, text_only=True)


def most_frequent_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 7: report each history column's most frequent value and its percentage of rows."""
    return _run_column_check(spark, data_dir, Check.TOP_VALUE, text_only=False)


def length_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 8: report each text column's maximum value length and its declared limit."""
    return _run_column_check(spark, data_dir, Check.LENGTH_USE, text_only=True)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness in both layers, separating nulls, empty strings and blanks."""
    return core.check_source_tables(
        spark,
        data_dir,
        [*core.HISTORY_TABLES, *core.STAGING_TABLES],
        lambda _, df: profile.compute_column_completeness(df),
    )


def length_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of its declared length each history text column uses."""
    tables = core.warehouse(spark, data_dir).tables(core.HISTORY_SCHEMA)
    return core.check_catalog_tables(
        [table for table in tables if table.text_limits],
        lambda table: profile.compute_length_headroom(table.rows, table.text_limits),
    ).drop("table_schema")


def truncation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect staged text that the history length limits would truncate on load."""
    warehouse = core.warehouse(spark, data_dir)
    limits = warehouse.text_limits(core.HISTORY_SCHEMA)
    staging_tables = [
        Table(core.STAGING_SCHEMA, name, warehouse.read(core.STAGING_SCHEMA, name))
        for name in limits
        if warehouse.holds(core.STAGING_SCHEMA, name)
    ]
    return core.check_catalog_tables(
        [
            table
            for table in staging_tables
            if profile.get_applicable_limits(table.rows, limits[table.name])
        ],
        lambda table: profile.assess_truncation_risk(table.rows, limits[table.name]),
    ).drop("table_schema")


def frequent_values(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """List each business column's most frequent values to reveal defaults and placeholders."""
    return core.check_source_tables(
        spark,
        data_dir,
        ["ods_holder", "ods_balance", "ods_offer"],
        lambda _, df: values.frequent_values(df, TECH.business_columns(df), top_n),
    )


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of holder names, codes and addresses to reveal outliers."""
    return values.profile_value_patterns(
        core.read(spark, data_dir, "ods_holder"),
        ["full_name", "tax_code", "email", "city", "region_code"],
    )


def text_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which of the filing table's flex text columns contain numbers, dates or booleans."""
    filings_df = core.read(spark, data_dir, "ods_filing")
    return profile.infer_text_types(filings_df, core.FILING_FLEX_COLUMNS)


def column_dependency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score functional dependencies (e.g. city -> region) in staged holders by violation rate."""
    return values.score_functional_dependencies(
        core.read(spark, data_dir, "stg_holder"),
        ["holder_id", "tax_code", "city", "region_code", "segment", "is_resident"],
    )


def batch_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the staged balances and the preceding history."""
    history_df, staging_df = core.read_pair(spark, data_dir, "balance")
    return values.compute_distribution_drift(
        get_rows_before_batch(history_df, staging_df),
        staging_df,
        categories=["currency", "product", "status"],
        numbers=["amount", "operation_count"],
    )
