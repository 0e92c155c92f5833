"""Type coercion for comparisons: maps are not orderable, and types may differ between layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from layerwarden.functions.text import is_text_type

_MAX_DIGITS, _BIGINT_DIGITS = 38, 19
_EXACT_NUMERIC_TYPES = (IntegralType, DecimalType)
# Ordered from narrowest to widest.
_DATETIME_TYPES = (DateType(), TimestampNTZType(), TimestampType())


def is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def to_orderable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays and variants to JSON strings."""
    if is_orderable(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized = F.transform_values(
            value, lambda _, v: to_orderable(v, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized))
    if isinstance(data_type, ArrayType):
        return F.transform(value, lambda x: to_orderable(x, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = (
            to_orderable(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)


def common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the type to cast both sides to for comparison, or None if the types already match.

    Text is coerced based on the other side's type. Incompatible types are compared as strings.
    """
    if left.simpleString() == right.simpleString():
        return None
    non_text_types = [dtype for dtype in (left, right) if not is_text_type(dtype)]
    if not non_text_types:
        return StringType()
    if all(isinstance(dtype, _EXACT_NUMERIC_TYPES) for dtype in non_text_types):
        integer_digits = max(
            (
                dtype.precision - dtype.scale
                if isinstance(dtype, DecimalType)
                else _BIGINT_DIGITS
            )
            for dtype in non_text_types
        )
        return DecimalType(_MAX_DIGITS, _MAX_DIGITS - integer_digits)
    if all(isinstance(dtype, NumericType) for dtype in non_text_types):
        return non_text_types[0] if len(non_text_types) == 1 else DoubleType()
    if all(dtype in _DATETIME_TYPES for dtype in non_text_types):
        return max(non_text_types, key=_DATETIME_TYPES.index)
    return BooleanType() if BooleanType() in non_text_types else StringType()


def cast_to_common_type(value: Column, data_type: DataType) -> Column:
    """Cast a value via string to a ``common_type`` result, returning null if the cast fails."""
    return value.cast("string").try_cast(data_type)
