"""Format report metrics as short, human-readable labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from layerwarden.functions.columns import col

# Report label formats; "из" is Russian for "of".
LENGTH_FORMAT = "Varchar(%s) из (%s)"
TOP_VALUE_FORMAT = "'%s' %s из %s (%s %% )"


def _scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio times ``scale``, using integer division to avoid floating-point error."""
    return F.call_function("div", numerator * scale, F.nullif(denominator, F.lit(0)))


def percent_rounded_down(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, truncated to two decimal places."""
    return (_scaled_ratio(count, total, 10_000).cast("decimal(9,0)") / 100).cast(
        "decimal(5,2)"
    )


def length_label(max_length: Column, limit: Column) -> Column:
    """Format a label like 'Varchar(5) из (10)', or return null if either input is null."""
    both_present = max_length.isNotNull() & limit.isNotNull()
    return F.when(both_present, F.format_string(LENGTH_FORMAT, max_length, limit))


def top_value_label(value: Column, count: Column, total: Column) -> Column:
    """Like "'Oslo' 6 из 12 (50.00 % )"."""
    percent = percent_rounded_down(count, total).cast("string")
    return F.format_string(
        TOP_VALUE_FORMAT, F.coalesce(value, F.lit("NULL")), count, total, percent
    )


def segmentation_label(bucket_size: Column) -> Column:
    """Aggregate per-bucket row counts into their distinct integer percentages, like '12%,13%'."""
    total = F.sum(bucket_size)
    percents = F.transform(
        F.collect_set(bucket_size), lambda size: _scaled_ratio(size, total, 100)
    )
    labels = F.transform(
        F.array_sort(F.array_distinct(percents)),
        lambda percent: F.format_string("%s%%", percent),
    )
    return F.when(total.isNotNull(), F.array_join(labels, ","))


def key_label(key_fields: Sequence[StructField]) -> Column:
    """Format a key like ``7|'QRA'|NULL``, with strings quoted and binary values in hex.

    Returns null if there are no key fields.
    """

    def format_field(field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, StringType):
            return F.concat(F.lit("'"), value, F.lit("'"))
        return (
            F.hex(value)
            if isinstance(field.dataType, BinaryType)
            else value.cast("string")
        )

    parts = [F.coalesce(format_field(field), F.lit("NULL")) for field in key_fields]
    return F.concat_ws("|", *parts) if parts else F.lit(None).cast("string")
