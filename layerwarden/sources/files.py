"""File-based tables. There is no catalog, so the caller supplies the table metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerwarden.model import TECH, Table, TechnicalColumns
from layerwarden.sources.folders import escape_glob

# The schema under which file tables appear in reports.
FILE_SCHEMA = "FILES"

# Row-oriented file formats, which cannot be scanned column by column.
ROW_FORMATS = ("avro", "csv", "json", "text", "xml")


def file_table(
    spark: SparkSession,
    path: str,
    key: Sequence[str] = (),
    load_column: str | None = None,
    text_limits: Mapping[str, int | None] | None = None,
    file_format: str = "parquet",
    **reader_options: str,
) -> Table:
    """Load a file or folder as a table to audit, raising if a declared column is missing.

    ``load_column`` is used as the load timestamp column.
    """
    df = spark.read.load(path, format=file_format, **reader_options)
    tech = TechnicalColumns(stamp=load_column) if load_column else TECH
    name = PurePosixPath(path).stem
    columnar = file_format.lower() not in ROW_FORMATS
    table = Table(
        FILE_SCHEMA, name, df, tuple(key), text_limits, tech, columnar=columnar
    )
    table.require_columns([load_column] if load_column else [])
    return table


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **reader_options: str
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a streaming DataFrame.

    Options such as ``maxBytesPerTrigger`` limit the micro-batch size.
    """
    # Spark's streaming file source requires a directory unless the path is a glob.
    parent, name = str(path).rstrip("/").rsplit("/", 1)
    exact_name_glob = "{" + escape_glob(name) + "}"
    reader = spark.readStream.schema(schema).options(**reader_options)
    return reader.parquet(f"{parent}/{exact_name_glob}")
