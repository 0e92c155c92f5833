"""Validate individual rows and extract file lines before they are loaded into the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwarden.functions.columns import (
    any_null,
    any_of,
    col,
    cols,
    first_matching_label,
    quote_identifier,
    sum_where,
    count_by_class,
)
from layerwarden.functions.parsing import parse_strictly
from layerwarden.functions.text import is_malformed, repair_utf8
from layerwarden.model import Table
from layerwarden.operators.profile import TextLimits, get_applicable_limits

# Reasons for rejecting a staged row, in order of precedence.
GATE_REJECT_REASONS = ("null_key", "unstamped", "too_long")


@dataclass(frozen=True)
class ExtractLayout:
    """Format of a delimited extract file: unquoted fields in a fixed order, empty for null.

    Landed lines have the columns ``file_name``, ``line_no`` (1-based), ``raw_line`` (bytes without
    the line feed) and ``received_ts``.
    """

    fields: StructType
    key: tuple[str, ...]
    byte_limits: Mapping[str, int] = field(default_factory=dict)
    separator: str = "|"
    header_lines: int = 1

    def is_data_line(self) -> Column:
        return ~F.col("line_no").between(1, self.header_lines)

    def split_line(self) -> Column:
        line = F.col("raw_line")
        length = F.length(line) - F.endswith(line, F.lit(b"\r")).cast("int")
        return F.split(
            F.substring(line, 1, length).cast("string"), re.escape(self.separator)
        )

    def text_of(self, parts: Column, field_name: str) -> Column:
        text = F.get(parts, self.fields.names.index(field_name))
        return F.when(text != "", text)

    def structure_faults(self, parts: Column) -> dict[str, Column]:
        return {
            "encoding": is_malformed(F.col("raw_line")),
            "field_count": F.size(parts) != len(self.fields),
        }

    def lacks_key(self, parts: Column) -> Column:
        return any_of(self.text_of(parts, name).isNull() for name in self.key)


def _with_reject_reason(lines: DataFrame, reason: Column) -> DataFrame:
    # The generator blocks predicate pushdown. Without it, a filter on the reason would be pushed
    # below the line split and would re-evaluate the split for every field it checks.
    return lines.withColumn("reject_reason", F.explode(F.array(reason)))


def prevalidate_lines(lines: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Add a ``reject_reason`` from the checks that need no parsing: 'encoding', 'field_count' or
    'missing_key'. It is null for valid lines and headers. Also supports streaming DataFrames.
    """
    parts = F.col("_parts")
    reason = first_matching_label(
        {**layout.structure_faults(parts), "missing_key": layout.lacks_key(parts)}
    )
    split_df = lines.withColumn("_parts", layout.split_line())
    return _with_reject_reason(split_df, F.when(layout.is_data_line(), reason)).drop(
        "_parts"
    )


def parse_lines(lines: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Parse data lines into typed fields; invalid lines get a ``reject_reason`` and null fields.

    The reasons, by precedence, are 'encoding', 'field_count', 'type', 'missing_key', 'too_long'.
    """
    parts = F.col("_parts")
    typed_struct = F.col("_typed")
    raw_fields = {name: layout.text_of(parts, name) for name in layout.fields.names}
    parsed_fields = [
        parse_strictly(raw_fields[f.name], f.dataType).alias(f.name)
        for f in layout.fields
    ]
    reason = first_matching_label(
        {
            **layout.structure_faults(parts),
            "type": any_of(
                raw_fields[name].isNotNull() & typed_struct[name].isNull()
                for name in raw_fields
            ),
            "missing_key": layout.lacks_key(parts),
            "too_long": any_of(
                F.octet_length(raw_fields[name]) > limit
                for name, limit in layout.byte_limits.items()
            ),
        }
    )
    parsed_df = (
        lines.filter(layout.is_data_line())
        .withColumn("_parts", layout.split_line())
        .withColumn("_typed", F.struct(*parsed_fields))
    )
    is_valid = F.col("reject_reason").isNull()
    return _with_reject_reason(parsed_df, reason).select(
        *cols(lines.columns),
        "reject_reason",
        *(F.when(is_valid, typed_struct[name]).alias(name) for name in raw_fields),
    )


def validate_staged_rows(staging: Table, history_limits: TextLimits) -> DataFrame:
    """Add a ``reason`` from ``GATE_REJECT_REASONS`` to the staged rows; null for valid rows."""
    limits = get_applicable_limits(staging.rows, history_limits)
    overflow_exprs = [
        f"octet_length({quote_identifier(name)}) - {limit:d}L"
        for name, limit in limits.items()
    ]
    reject_conditions = (
        any_null(staging.primary_key),
        col(staging.tech.stamp).isNull(),
        F.expr(f"greatest({', '.join(['NULL', '0', *overflow_exprs])}) > 0"),
    )
    return staging.rows.withColumn(
        "reason",
        first_matching_label(dict(zip(GATE_REJECT_REASONS, reject_conditions))),
    )


def summarize_quality_gate(
    validated_df: DataFrame, key: Sequence[str], max_bad_percent: float
) -> DataFrame:
    """Return one row with the row count for each outcome and the pass/fail flag ``published``.

    Each row is rejected for one of three reasons, superseded or accepted. Among the valid rows of
    a key, one is accepted and the rest are superseded.
    """
    reason = F.col("reason")
    group_size = F.col("count")
    is_valid = reason.isNull()
    counts_df = validated_df.groupBy(
        reason, *(F.when(is_valid, key_column) for key_column in cols(key))
    ).count()
    valid_count = sum_where(is_valid, group_size)
    rejected_count = sum_where(~is_valid, group_size)
    accepted_count = F.count_if(is_valid) if key else valid_count
    return counts_df.agg(
        (valid_count + rejected_count).alias("row_count"),
        *count_by_class(
            reason, {name: f"{name}_rows" for name in GATE_REJECT_REASONS}, group_size
        ),
        (valid_count - accepted_count).alias("superseded_rows"),
        accepted_count.alias("accepted_rows"),
        (
            rejected_count * 100 <= (valid_count + rejected_count) * max_bad_percent
        ).alias("published"),
    )


def find_malformed_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per value that is not valid UTF-8, with the source row's ``id_columns``,
    the ``column_name``, the ``original`` bytes, their length ``raw_bytes``, and the ``repaired``
    text."""
    original = F.col("original")
    return (
        df.select(
            *cols(id_columns),
            *(col(name).cast("binary").alias(name) for name in columns),
        )
        .unpivot(cols(id_columns), None, "column_name", "original")
        .filter(is_malformed(original))
        .withColumn("raw_bytes", F.octet_length(original).cast("bigint"))
        .withColumn("repaired", repair_utf8(original))
    )


def repair_malformed_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repair malformed UTF-8 in ``columns``, preserving data types and valid values."""
    return df.withColumns(
        {
            name: repair_utf8(col(name)).cast(df.schema[name].dataType)
            for name in columns
        }
    )
