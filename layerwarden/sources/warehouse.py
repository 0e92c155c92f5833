"""Warehouse sources, which provide catalog metadata and read tables by schema and name."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from layerwarden.model import TECH, TablePairRef, Table, TablePair, TechnicalColumns
from layerwarden.operators.catalog import (
    TABLE_ID_COLUMNS,
    Patterns,
    describe_pairs,
    describe_tables,
)
from layerwarden.session import run_concurrently
from layerwarden.sources.database import Database, Split
from layerwarden.sources.folders import Folder

logger = logging.getLogger(__name__)

# Limit the columns used to partition a read: the database scans them whatever a check selects.
SPLIT_COLUMNS = 3


class Catalog(NamedTuple):
    """The three metadata relations documented in ``layerwarden.operators.catalog``."""

    tables: DataFrame
    columns: DataFrame
    primary_keys: DataFrame


def _get_text_limits(entry: Row) -> dict[str, int | None]:
    return {
        column.name: column.byte_limit for column in entry.columns if column.is_text
    }


class Warehouse(ABC):
    """Builds ``Table`` objects from catalog entries.

    Metadata for the selected tables is collected to the driver, one row per table, because each
    table needs its own query plan. Table data is never collected.
    """

    limits_count_characters = False
    columnar = True

    def __init__(self, spark: SparkSession, tech: TechnicalColumns = TECH):
        self.spark = spark
        self.tech = tech

    @abstractmethod
    def catalog(self) -> Catalog:
        """Return the metadata of the tables that this warehouse may contain."""

    @abstractmethod
    def read(self, schema: str, name: str) -> DataFrame:
        """Read a table as a DataFrame."""

    def holds(self, schema: str, name: str) -> bool:
        """Return whether a table in the catalog has stored data."""
        return True

    def analyze(self, table: Table) -> None:
        """Refresh the warehouse's own table statistics, if it maintains any."""

    def declared_tables(self) -> DataFrame:
        """Return every table in the catalog, including those in schemas without data."""
        return self.catalog().tables

    def catalog_for(self, schema_pattern: Patterns, table_pattern: Patterns) -> Catalog:
        """Return the full ``catalog``, or any subset that includes the matching table pairs."""
        return self.catalog()

    def listed_pairs(
        self,
        schema_pattern: Patterns = "%",
        table_pattern: Patterns = "%",
        among: DataFrame | None = None,
    ) -> list[TablePairRef]:
        """List the table pairs whose history table matches the patterns and is in ``among``, if
        given, sorted by schema descending and then by name. Pairs are opened lazily, so a broken
        table does not fail the listing."""
        patterns = schema_pattern, table_pattern
        pairs_df = describe_pairs(*self.catalog_for(*patterns), *patterns)
        pairs = (
            pairs_df
            if among is None
            else pairs_df.join(among, TABLE_ID_COLUMNS, "left_semi")
        ).collect()
        pairs.sort(key=lambda pair: pair.table_name)
        pairs.sort(key=lambda pair: pair.table_schema, reverse=True)
        return [
            TablePairRef(
                pair.table_schema,
                pair.table_name,
                partial(self._open_pair, pair),
                self._is_stored(pair.ods) and self._is_stored(pair.stg),
            )
            for pair in pairs
        ]

    def pairs(
        self, schema_pattern: Patterns = "%", table_pattern: Patterns = "%"
    ) -> list[TablePair]:
        """Open the ``listed_pairs`` for which both tables have stored data."""
        stored_pairs = [
            p for p in self.listed_pairs(schema_pattern, table_pattern) if p.is_stored
        ]
        return run_concurrently(self.spark, lambda pair: pair.open(), stored_pairs)

    def tables(self, schema: str, names: Collection[str] | None = None) -> list[Table]:
        """Open a schema's stored tables, paired or not, optionally limited to ``names``."""
        predicate = F.col("table_schema") == schema
        if names is not None:
            predicate &= F.col("table_name").isin(list(names))
        entries = describe_tables(*self.catalog()).filter(predicate).collect()
        stored_entries = sorted(
            filter(self._is_stored, entries), key=lambda entry: entry.table_name
        )
        return run_concurrently(self.spark, self._open, stored_entries)

    def text_limits(self, schema: str) -> dict[str, dict[str, int | None]]:
        """Return the text column length limits of each table in a schema, using only metadata."""
        tables, columns, _ = self.catalog()
        entries = (
            describe_tables(tables, columns)
            .filter(F.col("table_schema") == schema)
            .collect()
        )
        return {entry.table_name: _get_text_limits(entry) for entry in entries}

    def _is_stored(self, entry: Row) -> bool:
        return self.holds(entry.table_schema, entry.table_name)

    def _open_pair(self, pair: Row) -> TablePair:
        return TablePair(self._open(pair.ods), self._open(pair.stg))

    def _open(self, entry: Row) -> Table:
        schema = entry.table_schema
        name = entry.table_name
        key = tuple(entry.primary_key)
        df = self.read(schema, name)
        if not entry.columns:
            return Table(schema, name, df, key, tech=self.tech, columnar=self.columnar)
        stored_cols = set(df.columns)
        declared_cols = {column.name for column in entry.columns}
        if stored_cols != declared_cols:
            logger.warning(
                "%s.%s: skipping columns that are not both declared and stored: %s",
                schema,
                name,
                sorted(stored_cols ^ declared_cols),
            )
            df = df.drop(*(stored_cols - declared_cols))
        limits = {
            c: limit for c, limit in _get_text_limits(entry).items() if c in stored_cols
        }
        return Table(
            schema,
            name,
            df,
            key,
            limits,
            self.tech,
            self.limits_count_characters,
            declared_columns=tuple(column.name for column in entry.columns),
            fixed_width=tuple(
                c.name for c in entry.columns if c.is_text and not c.varies
            ),
            skipped_columns=tuple(sorted(stored_cols ^ declared_cols)),
            columnar=self.columnar,
        )


class ParquetWarehouse(Warehouse):
    """A folder of Parquet tables, with the catalog in ``meta_tables.parquet``,
    ``meta_columns.parquet`` and ``meta_primary_keys.parquet``.

    ``file_prefixes`` maps each schema to a path prefix: with ``{"ODS_CRM": "crm/ods_"}``, the table
    ``ODS_CRM.client`` is read from ``crm/ods_client.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_prefixes: Mapping[str, str],
        tech: TechnicalColumns = TECH,
    ):
        super().__init__(spark, tech)
        self._folder = Folder(spark, path)
        self._file_prefixes = dict(file_prefixes)

    def catalog(self) -> Catalog:
        def read_relation(relation: str) -> DataFrame:
            df = self.spark.read.parquet(self._folder.child(f"meta_{relation}.parquet"))
            return df.filter(F.col("table_schema").isin(list(self._file_prefixes)))

        return Catalog(*run_concurrently(self.spark, read_relation, Catalog._fields))

    def declared_tables(self) -> DataFrame:
        return self.spark.read.parquet(self._folder.child("meta_tables.parquet"))

    def holds(self, schema: str, name: str) -> bool:
        return schema in self._file_prefixes and self._folder.holds(
            self._file(schema, name)
        )

    def read(self, schema: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self._folder.child(self._file(schema, name)))

    def _file(self, schema: str, name: str) -> str:
        return f"{self._file_prefixes[schema]}{name}.parquet"


class DatabaseWarehouse(Warehouse):
    """A warehouse backed by a SQL database.

    The catalog is read from the relations ``tables``, ``columns`` and ``primary_keys``, unless
    ``catalog_queries`` maps their names to queries that return the same columns.
    ``splits`` maps qualified table names to their read partitioning. Any other table is read over
    ``connections`` parallel connections, partitioned by its first integer columns.
    """

    columnar = False

    def __init__(
        self,
        database: Database,
        catalog_queries: Mapping[str, str] | None = None,
        connections: int = 8,
        tech: TechnicalColumns = TECH,
        splits: Mapping[str, Split] | None = None,
    ):
        super().__init__(database.spark, tech)
        self._database = database
        self._catalog_queries = dict(catalog_queries or {})
        self._connections = connections
        self._splits = dict(splits or {})

    def catalog(self) -> Catalog:
        def read_relation(relation: str) -> DataFrame:
            query = self._catalog_queries.get(relation, f"SELECT * FROM {relation}")
            df = self._database.read_query(query)
            return df.toDF(*(name.lower() for name in df.columns))

        return Catalog(*map(read_relation, Catalog._fields))

    def read(self, schema: str, name: str) -> DataFrame:
        split = self._splits.get(f"{schema}.{name}")
        if split is None:
            fields = self._database.read_table(schema, name).schema
            split = [f.name for f in fields if isinstance(f.dataType, IntegralType)][
                :SPLIT_COLUMNS
            ]
        return self._database.read_table(schema, name, split, self._connections)
