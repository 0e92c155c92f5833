"""Helpers for unioning and reshaping DataFrames, particularly wide ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from layerwarden.functions.columns import col, tree_reduce, quote_identifier

# Whole-stage code generation is disabled for very wide plans. Batches of this many columns stay
# within its limit and run about twice as fast, and a columnar source still reads each column once.
COLUMNS_PER_SCAN = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    return tree_reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def prepend_literal_columns(rows: DataFrame, **literals: str) -> DataFrame:
    """Return ``rows`` with the given literal columns prepended."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union named DataFrames, recording each one's name in a leading column called ``label``."""
    return union_all(
        prepend_literal_columns(df, **{label: name}) for name, df in dfs.items()
    )


def combine_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(
        *(F.max(col(name)).alias(name) for name in unioned_df.columns)
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return create_single_row_df(spark).select(*null_columns).limit(0)


def string_array_literal(names: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call instead of one per element."""
    return F.expr(
        f"CAST(array({', '.join(map(_sql_string_literal, names))}) AS ARRAY<STRING>)"
    )


def create_names_df(spark: SparkSession, names: Sequence[str], label: str) -> DataFrame:
    """Create a DataFrame with one row per name, in a column called ``label``."""
    return create_single_row_df(spark).select(
        F.explode(string_array_literal(names)).alias(label)
    )


def row_count_subquery(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return rows.agg(F.count("*")).scalar()


def _iter_column_batches(
    rows: DataFrame, column_names: Sequence[str]
) -> Iterator[list[StructField]]:
    if not column_names:
        raise ValueError("at least one column is needed")
    schema = rows.schema
    for start in range(0, len(column_names), COLUMNS_PER_SCAN):
        yield [schema[name] for name in column_names[start : start + COLUMNS_PER_SCAN]]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def aggregate_columns(
    rows: DataFrame,
    column_names: Sequence[str],
    build_aggregates: Callable[[StructField], Mapping[str, str]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column and ``group_by`` group, with ``column_name`` and the aggregates
    that ``build_aggregates`` defines for that column.

    Only one partial aggregate per task is shuffled. The aggregates are SQL strings, because
    building thousands of Column objects for a wide table takes longer than scanning a small one.
    """

    def build_summary_sql(field: StructField) -> str:
        aggregates_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in build_aggregates(field).items()
        )
        return f"struct({_sql_string_literal(field.name)} AS column_name, {aggregates_sql})"

    return union_all(
        rows.groupBy(*group_by)
        .agg(
            F.expr(f"array({', '.join(map(build_summary_sql, fields))})").alias(
                "_summaries"
            )
        )
        .select(*group_by, F.inline("_summaries"))
        for fields in _iter_column_batches(rows, column_names)
    )


def _cells(
    rows: DataFrame, column_names: Sequence[str], to_sql: Callable[[StructField], str]
) -> DataFrame:
    return union_all(
        rows.selectExpr(
            *(f"{to_sql(field)} AS {quote_identifier(field.name)}" for field in fields)
        ).unpivot([], None, "column_name", "value_text")
        for fields in _iter_column_batches(rows, column_names)
    )


def _cast_to_string_sql(field: StructField) -> str:
    return f"CAST({quote_identifier(field.name)} AS STRING)"


def unpivot_raw(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpivot to ``column_name`` and ``value_text`` rows, preserving nulls and raw bytes."""
    return _cells(rows, column_names, _cast_to_string_sql)


def unpivot_printable(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpivot like ``unpivot_raw``, but hex-encode binary columns."""

    def to_printable_sql(field: StructField) -> str:
        is_binary = isinstance(field.dataType, BinaryType)
        return (
            f"hex({quote_identifier(field.name)})"
            if is_binary
            else _cast_to_string_sql(field)
        )

    return _cells(rows, column_names, to_printable_sql)
