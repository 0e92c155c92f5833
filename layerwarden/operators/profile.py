"""Column-level checks that do not shuffle values: completeness, lengths, encoding and types.

Lengths are in bytes unless noted otherwise, and values are not trimmed. All rows are counted,
including old versions and duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from layerwarden.functions import parsing
from layerwarden.functions.columns import first_matching_label, quote_identifier
from layerwarden.functions.hashing import value_sketch_sql
from layerwarden.functions.labels import length_label
from layerwarden.functions.text import is_text_type
from layerwarden.operators.frames import aggregate_columns, string_array_literal

TextLimits = Mapping[str, int | None]

# Metrics used by ``flag_columns``; add "malformed_count" for the encoding flag.
BASIC_METRICS = ("row_count", "null_count", "empty_count", "longest_bytes")
RANGE_METRICS = ("min_value", "max_value", "distinct_estimate")

_RANGED_TYPES = (IntegralType, DecimalType, DateType)
# Each task emits one HyperLogLog sketch per column, so sketches are capped at 2 KiB.
_REGISTER_BITS = 11
_NULL_METRIC_SQL = "CAST(NULL AS BIGINT)"


def _build_metric_exprs(
    field: StructField, is_text: bool, is_date: bool
) -> dict[str, str]:
    column = quote_identifier(field.name)
    text = f"CAST({column} AS STRING)"
    metrics = {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({column})",
        "empty_count": "0L",
        "blank_count": "0L",
        "longest_bytes": _NULL_METRIC_SQL,
        "longest_characters": _NULL_METRIC_SQL,
        "malformed_count": _NULL_METRIC_SQL,
        "min_value": "CAST(NULL AS STRING)",
        "max_value": "CAST(NULL AS STRING)",
        "latest_date": (
            f"max(CAST({column} AS DATE))" if is_date else "CAST(NULL AS DATE)"
        ),
        "distinct_estimate": f"hll_sketch_estimate({value_sketch_sql(field, _REGISTER_BITS)})",
    }
    if is_text_type(field.dataType):
        metrics["empty_count"] = f"count_if(octet_length({column}) = 0)"
        # The cheap comparison short-circuits the regex for almost all values.
        metrics["blank_count"] = (
            rf"count_if({text} < '!' AND {text} RLIKE r'\A[ \t\r\n]+\z')"
        )
    if is_text:
        metrics["longest_bytes"] = f"CAST(max(octet_length({text})) AS BIGINT)"
        metrics["longest_characters"] = f"CAST(max(char_length({text})) AS BIGINT)"
        metrics["malformed_count"] = f"count_if(NOT is_valid_utf8({text}))"
    if isinstance(field.dataType, _RANGED_TYPES):
        metrics["min_value"] = f"CAST(min({column}) AS STRING)"
        metrics["max_value"] = f"CAST(max({column}) AS STRING)"
    return metrics


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string and binary columns."""
    return [field.name for field in df.schema if is_text_type(field.dataType)]


def profile_columns(
    df: DataFrame,
    metrics: Sequence[str] = BASIC_METRICS,
    text_columns: Collection[str] | None = None,
    group_by: Sequence[str] = (),
    date_columns: Collection[str] = (),
) -> DataFrame:
    """Return one row of ``metrics`` per column (and ``group_by`` value), reading each column once.

    * ``row_count``, ``null_count``
    * ``empty_count`` (zero length), ``blank_count`` (only spaces, tabs and line breaks)
    * ``longest_bytes``, ``longest_characters``, ``malformed_count``: null for columns not in
      ``text_columns``, which defaults to the string and binary columns
    * ``min_value``, ``max_value``: cast to string, for integers, decimals and dates
    * ``latest_date``: null for columns not in ``date_columns``
    * ``distinct_estimate``: approximate count of distinct non-null values, with about 2% error
    """
    text_columns = get_text_columns(df) if text_columns is None else text_columns

    def select_metrics(field: StructField) -> dict[str, str]:
        metric_exprs = _build_metric_exprs(
            field, field.name in text_columns, field.name in date_columns
        )
        return {name: metric_exprs[name] for name in metrics}

    return aggregate_columns(
        df,
        [name for name in df.columns if name not in group_by],
        select_metrics,
        group_by,
    )


def merge_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the profiles of two disjoint sets of rows. Supports count and length metrics."""
    metrics = [name for name in left.columns if name != "column_name"]
    if set(metrics) & set(RANGE_METRICS):
        raise ValueError(f"the measures {RANGE_METRICS} cannot be merged")
    agg_exprs = [
        (F.max if "longest" in name else F.sum)(name).alias(name) for name in metrics
    ]
    return left.unionByName(right).groupBy("column_name").agg(*agg_exprs)


def null_or_empty_count() -> Column:
    """Return an expression for the number of null or zero-length values in a profile."""
    return F.col("null_count") + F.col("empty_count")


def flag_columns(profile: DataFrame, text_limits: TextLimits) -> DataFrame:
    """Check a profile against the declared length limits.

    Where the required metrics are present, adds ``declared_limit``, ``length_label`` and the 0/1
    flags ``null_cols`` (all values are null or empty), ``max_length`` (the longest value reaches
    the limit) and ``not_utf8``. The last two are null for non-text columns.
    Limits are in characters if the profile has ``longest_characters``, and in bytes otherwise.
    """
    available_metrics = set(profile.columns)
    column_name = F.col("column_name")
    length_metric = (
        "longest_characters"
        if "longest_characters" in available_metrics
        else "longest_bytes"
    )
    limit_values = string_array_literal(map(str, text_limits.values())).try_cast(
        "array<bigint>"
    )
    limit_map = F.map_from_arrays(string_array_literal(text_limits), limit_values)
    limit = F.try_element_at(limit_map, column_name)
    flags = {}
    if "null_count" in available_metrics:
        flags["null_cols"] = (null_or_empty_count() == F.col("row_count")).cast("int")
    if length_metric in available_metrics:
        limit_reached = F.coalesce(F.col(length_metric) >= limit, F.lit(False))
        flags["max_length"] = F.when(
            F.map_contains_key(limit_map, column_name), limit_reached.cast("int")
        )
        flags["declared_limit"] = limit
        flags["length_label"] = length_label(F.col(length_metric), limit)
    if "malformed_count" in available_metrics:
        flags["not_utf8"] = (F.col("malformed_count") > 0).cast("int")
    return profile.withColumns(flags)


def compute_column_completeness(df: DataFrame) -> DataFrame:
    """Return null, empty and blank counts per column, and the fill rate as ``filled_share``."""
    profile = profile_columns(
        df, ("row_count", "null_count", "empty_count", "blank_count")
    )
    filled_count = F.col("row_count") - null_or_empty_count() - F.col("blank_count")
    return profile.withColumn(
        "filled_share", F.try_divide(filled_count, F.col("row_count"))
    )


def compute_length_headroom(
    df: DataFrame, text_limits: TextLimits, near_percent: int = 90
) -> DataFrame:
    """Return length statistics per text column, with counts of values at or near its limit."""

    def build_metrics(field: StructField) -> dict[str, str]:
        declared_limit = text_limits[field.name]
        limit = _NULL_METRIC_SQL if declared_limit is None else f"{declared_limit:d}L"
        byte_length = f"CAST(octet_length({quote_identifier(field.name)}) AS BIGINT)"
        is_near_limit = f"{byte_length} < {limit} AND {byte_length} * 100 >= {limit} * {near_percent:d}"
        return {
            "declared_limit": limit,
            "value_count": f"count({byte_length})",
            "longest_bytes": f"max({byte_length})",
            "mean_bytes": f"try_divide(sum({byte_length}), count({byte_length}))",
            "at_limit_count": f"count_if({byte_length} >= {limit})",
            "near_limit_count": f"count_if({is_near_limit})",
        }

    return aggregate_columns(df, list(text_limits), build_metrics)


def get_applicable_limits(
    staging: DataFrame, history_limits: TextLimits
) -> dict[str, int]:
    """Return the declared history length limits for the columns present in ``staging``."""
    staging_columns = set(staging.columns)
    return {
        name: limit
        for name, limit in history_limits.items()
        if limit is not None and name in staging_columns
    }


def assess_truncation_risk(staging: DataFrame, history_limits: TextLimits) -> DataFrame:
    """Measure truncation on load per text column, including splits of multibyte characters."""
    limits = get_applicable_limits(staging, history_limits)

    def build_metrics(field: StructField) -> dict[str, str]:
        limit = f"{limits[field.name]:d}L"
        byte_length = f"octet_length({quote_identifier(field.name)})"
        first_truncated_byte = (
            f"substring(CAST({quote_identifier(field.name)} AS BINARY), {limit} + 1, 1)"
        )
        return {
            "history_limit": limit,
            "over_limit_count": f"count_if({byte_length} > {limit})",
            "bytes_lost": f"coalesce(sum(greatest({byte_length} - {limit}, 0)), 0)",
            "split_count": f"count_if({byte_length} > {limit} AND {first_truncated_byte} BETWEEN X'80' AND X'BF')",
            "needed_limit": f"greatest(max({byte_length}), {limit})",
        }

    return aggregate_columns(staging, list(limits), build_metrics)


def infer_text_types(
    df: DataFrame, columns: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Infer each text column's narrowest type that fits ``min_percent`` of its non-empty values."""

    def build_metrics(field: StructField) -> dict[str, str]:
        column = quote_identifier(field.name)
        is_date = f"{column} RLIKE r'{parsing.DATE_PATTERN}' AND try_cast({column} AS DATE) IS NOT NULL"
        return {
            "filled_count": f"count_if({column} != '')",
            "integer_count": f"count_if({column} RLIKE r'{parsing.INTEGER_PATTERN}')",
            "decimal_count": f"count_if({column} RLIKE r'{parsing.DECIMAL_PATTERN}')",
            "date_count": f"count_if({is_date})",
            "boolean_count": f"count_if({column} RLIKE r'{parsing.BOOLEAN_PATTERN}')",
        }

    filled_count = F.col("filled_count")
    match_counts = {
        type_name: F.col(f"{type_name}_count")
        for type_name in ("integer", "decimal", "date", "boolean")
    }
    meets_threshold = {
        type_name: count * 100 >= filled_count * min_percent
        for type_name, count in match_counts.items()
    }
    mismatch_counts = [
        F.when(meets_threshold[type_name], filled_count - count)
        for type_name, count in match_counts.items()
    ]
    suggested_type = first_matching_label(
        {"empty": filled_count == 0, **meets_threshold}
    ).otherwise("text")
    return aggregate_columns(df, columns, build_metrics).withColumns(
        {
            "suggested_type": suggested_type,
            "misfit_count": F.coalesce(*mismatch_counts, F.lit(0)),
        }
    )
