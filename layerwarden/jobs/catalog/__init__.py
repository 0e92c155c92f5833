"""Jobs for catalog metadata, catalog consistency checks and table statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.jobs import core
from layerwarden.model import Table
from layerwarden.operators import catalog


def _read_catalog_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return core.read_tables(spark, data_dir, [f"meta_{name}" for name in names])


def table_scan(
    spark: SparkSession,
    data_dir: str,
    schema: str = core.HISTORY_SCHEMA,
    name: str = "holder",
) -> DataFrame:
    """Read a full table by its catalog schema and name."""
    return core.warehouse(spark, data_dir).read(schema, name)


def discover_table_pairs(
    spark: SparkSession, data_dir: str, table_pattern: str = "%report%"
) -> DataFrame:
    """List the matching tables that exist in both layers, with their audit order."""
    tables_df = core.read(spark, data_dir, "meta_tables")
    return catalog.add_audit_order(
        catalog.discover_table_pairs(tables_df, table_pattern=table_pattern)
    )


def unpaired_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that audits skip because they have no counterpart in the other layer."""
    return catalog.find_unpaired_tables(core.read(spark, data_dir, "meta_tables"))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns, text columns and length limits, and whether it tracks deletes."""
    return catalog.build_column_catalog(
        *_read_catalog_tables(spark, data_dir, "tables", "columns")
    )


def key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's primary key and the business key derived from it."""
    return catalog.key_columns(
        *_read_catalog_tables(spark, data_dir, "tables", "primary_keys")
    )


def business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-key, non-technical columns, whose changes create a new row version."""
    return catalog.business_columns(
        *_read_catalog_tables(spark, data_dir, "columns", "primary_keys")
    )


def layer_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns whose definitions differ between staging and history."""
    return catalog.detect_schema_drift(
        *_read_catalog_tables(spark, data_dir, "tables", "columns")
    )


def key_declaration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the table pairs whose declared keys would cause skipped checks or misleading results."""
    return catalog.audit_key_declarations(
        *_read_catalog_tables(spark, data_dir, "tables", "columns", "primary_keys")
    )
