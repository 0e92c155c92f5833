"""Data-quality audits and loads for a warehouse with a staging and a history layer."""

from layerwarden.checks import ALL_CHECKS, DEFAULT_CHECKS, Check
from layerwarden.model import Table, TablePair, TechnicalColumns
from layerwarden.plans.follow_up import follow_up
from layerwarden.plans.worklist import audit_worklist
from layerwarden.sources.files import file_table
from layerwarden.sources.spark_catalog import SparkCatalogWarehouse
from layerwarden.sources.stored import ParquetOrigin, StoredTable
from layerwarden.sources.warehouse import DatabaseWarehouse, ParquetWarehouse

__all__ = [
    "ALL_CHECKS",
    "DEFAULT_CHECKS",
    "Check",
    "DatabaseWarehouse",
    "ParquetOrigin",
    "ParquetWarehouse",
    "SparkCatalogWarehouse",
    "StoredTable",
    "Table",
    "TablePair",
    "TechnicalColumns",
    "audit_worklist",
    "file_table",
    "follow_up",
]
