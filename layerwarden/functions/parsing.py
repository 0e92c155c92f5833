"""Strict parsing of numbers, dates and booleans from strings.

Spark's casts accept padding, plus signs and partial dates. A data-quality check must reject
these, so strings are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"\A-?[0-9]{1,18}\z"
    if isinstance(data_type, DecimalType):
        integer_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return rf"\A-?[0-9]{{1,{integer_digits}}}{fraction_pattern}\z"
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    if isinstance(data_type, BooleanType):
        return BOOLEAN_PATTERN
    raise ValueError(f"no text form is defined for {data_type.simpleString()}")


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it does not match the type's format."""
    if isinstance(data_type, StringType):
        return text
    return F.when(text.rlike(_pattern_for_type(data_type)), text.try_cast(data_type))
