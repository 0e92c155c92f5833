"""Warehouse implementation for auditing tables in the Spark catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from layerwarden.functions.columns import col, quote_identifier
from layerwarden.model import HISTORY_PREFIX, STAGING_PREFIX, Table
from layerwarden.operators.catalog import Patterns, discover_table_pairs
from layerwarden.sources.warehouse import Catalog, Warehouse

# Spark tables cannot declare a primary key, so this table property lists it, comma-separated.
KEY_PROPERTY = "layerwarden.primary_key"

# Field metadata key where Spark records that a string column was declared CHAR(n) or VARCHAR(n).
_DECLARED_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_TABLE_ID_SCHEMA = "table_schema string, table_name string"


def _qualified_table_name(schema: str, name: str) -> str:
    return f"{quote_identifier(schema)}.{quote_identifier(name)}"


def _parse_declared_type(field: StructField) -> tuple[str, int | None]:
    """Return a column's type name and maximum length, if it has one."""
    if not isinstance(field.dataType, StringType):
        return field.dataType.typeName(), None
    match = re.fullmatch(
        r"(\w+)\((\d+)\)", field.metadata.get(_DECLARED_TYPE_METADATA_KEY, "")
    )
    return (match[1], int(match[2])) if match else ("varchar", None)


class SparkCatalogWarehouse(Warehouse):
    """Exposes the current catalog's ``ods_*`` and ``stg_*`` databases under upper-case names.

    Length limits are measured in characters, and ``CHAR(n)`` padding is not audited.
    """

    limits_count_characters = True

    def catalog(self) -> Catalog:
        return self._described(self._layer_tables())

    def declared_tables(self) -> DataFrame:
        return self.spark.createDataFrame(self._layer_tables(), _TABLE_ID_SCHEMA)

    def catalog_for(self, schema_pattern: Patterns, table_pattern: Patterns) -> Catalog:
        """Return metadata for matching pairs, filtering by name first to save metastore calls."""
        pairs = discover_table_pairs(
            self.declared_tables(), schema_pattern, table_pattern
        )
        table_ids = [
            (schema, name)
            for ods, name, stg in pairs.collect()
            for schema in (ods, stg)
        ]
        return self._described(table_ids)

    def _described(self, table_ids: list[tuple[str, str]]) -> Catalog:
        columns, keys = [], []
        for schema, name in table_ids:
            fields = self.spark.table(_qualified_table_name(schema, name)).schema
            for position, field in enumerate(fields, start=1):
                columns.append(
                    (schema, name, field.name, position, *_parse_declared_type(field))
                )
            for position, column in enumerate(
                self._declared_key(schema, name), start=1
            ):
                keys.append((schema, name, column, position))
        column_ddl = f"{_TABLE_ID_SCHEMA}, column_name string, ordinal_position int"
        return Catalog(
            self.spark.createDataFrame(table_ids, _TABLE_ID_SCHEMA),
            self.spark.createDataFrame(
                columns,
                f"{column_ddl}, data_type string, character_maximum_length bigint",
            ),
            self.spark.createDataFrame(keys, column_ddl),
        )

    def read(self, schema: str, name: str) -> DataFrame:
        df = self.spark.table(_qualified_table_name(schema, name))
        char_cols = [
            field.name
            for field in df.schema
            if _parse_declared_type(field)[0] == "char"
        ]
        return df.withColumns({column: F.rtrim(col(column)) for column in char_cols})

    def analyze(self, table: Table) -> None:
        """Refresh Spark's optimizer statistics for the table and its non-nested columns."""
        name = _qualified_table_name(table.schema, table.name)
        if self.spark.catalog.getTable(name).tableType == "VIEW":
            return
        atomic_cols = [
            quote_identifier(c) for c, dtype in table.rows.dtypes if "<" not in dtype
        ]
        columns_clause = f"FOR COLUMNS {', '.join(atomic_cols)}" if atomic_cols else ""
        self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS {columns_clause}")

    def _layer_tables(self) -> list[tuple[str, str]]:
        schemas = [
            database.name.upper() for database in self.spark.catalog.listDatabases()
        ]
        return [
            (schema, table.tableName)
            for schema in schemas
            if schema.startswith((HISTORY_PREFIX, STAGING_PREFIX))
            for table in self.spark.sql(
                f"SHOW TABLES IN {quote_identifier(schema)}"
            ).collect()
            if not table.isTemporary
        ]

    def _declared_key(self, schema: str, name: str) -> list[str]:
        properties_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {_qualified_table_name(schema, name)}"
        )
        key_property = dict(properties_df.collect()).get(KEY_PROPERTY, "")
        return [column.strip() for column in key_property.split(",") if column.strip()]
