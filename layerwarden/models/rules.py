"""Validation rules inferred from history.

Rules are DataFrame rows, so they can be stored, reviewed and edited. Each has ``column_name``,
``rule_name`` and its parameters in ``known_values``, ``max_bytes``, ``min_value`` or ``max_value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from layerwarden.functions.columns import col
from layerwarden.operators.frames import unpivot_printable, union_all
from layerwarden.operators.profile import BASIC_METRICS, RANGE_METRICS, profile_columns
from layerwarden.session import checkpoint

_RESULT_SCHEMA = (
    "column_name string, rule_name string, checked_rows bigint, violating_rows bigint"
)


def infer_rules(
    history: DataFrame,
    ranged: Sequence[str],
    max_known_values: int = 20,
    null_percent: int = 1,
) -> DataFrame:
    """Infer rules for the columns of ``history`` that have at least one non-null value:

    * 'not_null', where under ``null_percent`` percent of the values are null
    * 'max_bytes', for strings: at most the maximum observed byte length
    * 'known_values', for strings with at most ``max_known_values`` distinct values: only those seen
    * 'in_range', for the integer, decimal or date columns in ``ranged``: observed min to max
    """
    string_columns = [
        field.name for field in history.schema if isinstance(field.dataType, StringType)
    ]
    profile = checkpoint(
        profile_columns(
            history, (*BASIC_METRICS, *RANGE_METRICS), string_columns
        ).filter(F.col("null_count") < F.col("row_count"))
    )

    def build_rules(
        name: str, source: DataFrame, *parameters: Column | str
    ) -> DataFrame:
        return source.select("column_name", F.lit(name).alias("rule_name"), *parameters)

    low_null_profile = profile.filter(
        F.col("null_count") * 100 < F.col("row_count") * null_percent
    )
    string_profile = profile.filter(F.col("column_name").isin(string_columns))
    range_profile = profile.filter(F.col("column_name").isin(list(ranged)))
    rules = [
        build_rules(
            "not_null",
            low_null_profile,
            F.lit(None).cast("array<string>").alias("known_values"),
        ),
        build_rules(
            "max_bytes", string_profile, F.col("longest_bytes").alias("max_bytes")
        ),
        build_rules("in_range", range_profile, "min_value", "max_value"),
    ]
    # Approximate distinct counts are nearly exact at low cardinality. With a wide margin, they
    # identify the columns whose values are safe to collect, without needing a shuffle.
    low_cardinality_profile = string_profile.filter(
        F.col("distinct_estimate") <= 2 * max_known_values
    )
    if categorical_columns := [
        row.column_name for row in low_cardinality_profile.collect()
    ]:
        distinct_values = (
            unpivot_printable(history, categorical_columns)
            .groupBy("column_name")
            .agg(F.sort_array(F.collect_set("value_text")).alias("known_values"))
            .filter(F.size("known_values") <= max_known_values)
        )
        rules.append(build_rules("known_values", distinct_values, "known_values"))
    return union_all(rules)


def _rule_predicate(rule: Row, data_type: DataType) -> Column:
    """Return whether a row satisfies the rule, or null if the rule does not apply to the row."""
    value = col(rule.column_name)
    match rule.rule_name:
        case "not_null":
            return value.isNotNull()
        case "known_values":
            return value.isin(rule.known_values)
        case "max_bytes":
            return F.octet_length(value) <= rule.max_bytes
        case "in_range":
            min_value = F.lit(rule.min_value)
            max_value = F.lit(rule.max_value)
            return value.between(min_value.cast(data_type), max_value.cast(data_type))
    raise ValueError(f"unknown rule {rule.rule_name!r}")


def validate(batch: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``checked_rows`` and ``violating_rows`` per rule. There are only a few rules per
    column, so they are collected and evaluated as aggregates in a single scan."""
    results = []
    for rule in rules.collect():
        is_valid = _rule_predicate(rule, batch.schema[rule.column_name].dataType)
        results.append(
            F.struct(
                F.lit(rule.column_name),
                F.lit(rule.rule_name),
                F.count(is_valid),
                F.count_if(~is_valid),
            )
        )
    all_results = F.array(*results).cast(f"array<struct<{_RESULT_SCHEMA}>>")
    return batch.agg(all_results.alias("results")).select(F.inline("results"))
