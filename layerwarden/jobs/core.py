"""The CORE warehouse: four table pairs, landed balance extracts and a catalog, in one directory.

``ODS_CORE.x`` is stored as ``ods_x.parquet`` and ``STG_CORE.x`` as ``stg_x.parquet``.

* holder: account holders; staged as a full snapshot, with deletes
* balance: account balances; staged incrementally (affected keys only), without deletes
* offer: a price list; staged as daily full snapshots, with deletes
* filing: sheets of submitted forms; a wide table with no primary key and text stored as binary
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructType

from layerwarden.model import TECH, Table, TablePair
from layerwarden.operators.frames import (
    prepend_literal_columns,
    union_with_label,
    union_all,
)
from layerwarden.operators.validation import ExtractLayout
from layerwarden.operators.versions import latest_version
from layerwarden.session import run_concurrently, create_scratch_path
from layerwarden.sources.stored import ParquetOrigin, StoredTable
from layerwarden.sources.warehouse import ParquetWarehouse

HISTORY_SCHEMA = "ODS_CORE"
STAGING_SCHEMA = "STG_CORE"
FILE_PREFIXES = {HISTORY_SCHEMA: "ods_", STAGING_SCHEMA: "stg_"}

PAIRS = ("holder", "balance", "offer", "filing")
HISTORY_TABLES = tuple(f"ods_{name}" for name in PAIRS)
STAGING_TABLES = tuple(f"stg_{name}" for name in PAIRS)

HOLDER_KEY = ("holder_id",)
BALANCE_KEY = ("account_id", "currency")
OFFER_KEY = ("offer_code",)
BUSINESS_KEYS = {
    "ods_holder": HOLDER_KEY,
    "ods_balance": BALANCE_KEY,
    "ods_offer": OFFER_KEY,
}
HISTORY_KEYS = {
    "ods_holder": (*HOLDER_KEY, TECH.stamp),
    "ods_balance": (*BALANCE_KEY, TECH.stamp),
    "ods_offer": (TECH.stamp, *OFFER_KEY),
}

# These columns identify a filing row, although they are not a declared key.
FILING_SHEET_KEY = ("filing_no", "sheet_no")
FILING_TEXT_COLUMNS = ("subject", "body")
FILING_FLEX_COLUMNS = tuple(f"flex_{number:03d}" for number in range(1, 101))

BALANCE_EXTRACT = ExtractLayout(
    fields=StructType()
    .add("account_id", LongType())
    .add("currency", StringType())
    .add("holder_id", LongType())
    .add("product", StringType())
    .add("status", StringType())
    .add("amount", DecimalType(18, 2))
    .add("operation_count", LongType())
    .add("value_date", DateType())
    .add("memo", StringType()),
    key=BALANCE_KEY,
    byte_limits={"currency": 3, "product": 16, "status": 10, "memo": 120},
)


def warehouse(spark: SparkSession, data_dir: str) -> ParquetWarehouse:
    return ParquetWarehouse(spark, data_dir, FILE_PREFIXES)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table by its physical name, such as ``ods_holder``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> list[DataFrame]:
    return run_concurrently(
        spark, lambda name: read(spark, data_dir, name), table_names
    )


def read_pair(spark: SparkSession, data_dir: str, name: str) -> list[DataFrame]:
    """Read a pair's history and staging tables, in that order."""
    return read_tables(spark, data_dir, [f"ods_{name}", f"stg_{name}"])


def read_latest_staged_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staging row for each non-null holder ID."""
    return latest_version(
        read(spark, data_dir, "stg_holder").dropna(subset=HOLDER_KEY), HOLDER_KEY
    )


def check_source_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    check_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Union ``check_fn(table_name, df)`` across tables, adding a ``source_table`` column."""
    table_names = list(table_names)
    results = run_concurrently(
        spark, lambda name: check_fn(name, read(spark, data_dir, name)), table_names
    )
    return union_with_label(dict(zip(table_names, results)), "source_table")


def check_catalog_tables(
    tables: Iterable[Table], check_fn: Callable[[Table], DataFrame]
) -> DataFrame:
    """Union ``check_fn(table)`` across tables, prepending ``table_schema`` and ``table_name``."""
    return union_all(
        prepend_literal_columns(
            check_fn(table), table_schema=table.schema, table_name=table.name
        )
        for table in tables
    )


def check_nonempty_pairs(
    spark: SparkSession, data_dir: str, check_fn: Callable[[TablePair], DataFrame]
) -> DataFrame:
    """Union ``check_fn(pair)`` across the catalog's pairs; those with empty history add no rows."""

    def check_pair(pair: TablePair) -> DataFrame:
        return (
            check_fn(pair).limit(0) if pair.history.rows.isEmpty() else check_fn(pair)
        )

    return union_all(
        run_concurrently(spark, check_pair, warehouse(spark, data_dir).pairs())
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared scratch directory."""
    return output_dir or create_scratch_path(spark, "output")


def create_output_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    origin: ParquetOrigin | None = None,
) -> StoredTable:
    """Create a job's single output table, optionally initialized as a copy of ``origin``."""
    return StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/{name}", origin)
