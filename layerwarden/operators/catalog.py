"""Warehouse catalog queries. Each handles all tables in a single query plan.

The inputs are the three catalog relations:

* ``tables``: table_schema, table_name
* ``columns``: those two, column_name, data_type, character_maximum_length, ordinal_position
* ``primary_keys``: those two, column_name, ordinal_position

Name comparisons are case-sensitive unless documented otherwise. Only the columns of a single
table are ever collected into an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import any_of, first_matching_label
from layerwarden.functions.text import ascii_lower, matches_pattern
from layerwarden.model import HISTORY_PREFIX, STAGING_PREFIX, TECH, TechnicalColumns
from layerwarden.operators.frames import union_all
from layerwarden.operators.sequences import add_row_numbers

TABLE_ID_COLUMNS = ["table_schema", "table_name"]

# A case-insensitive SQL LIKE pattern (``%`` and ``_``), or several of which any may match.
Patterns = str | Sequence[str]


def _is_history_schema() -> Column:
    return F.col("table_schema").startswith(HISTORY_PREFIX)


def _is_staging_schema() -> Column:
    return F.col("table_schema").startswith(STAGING_PREFIX)


def _replace_layer_prefix(prefix: str) -> Column:
    """Return the schema name with its layer prefix replaced by ``prefix``."""
    return F.regexp_replace(
        "table_schema", rf"\A({HISTORY_PREFIX}|{STAGING_PREFIX})", prefix
    )


def _pivot_layers(df: DataFrame, value: Column, *extra_key: str) -> DataFrame:
    """Pivot ``value`` by layer into ``ods`` and ``stg`` columns, keyed by the history schema."""
    return (
        df.filter(_is_history_schema() | _is_staging_schema())
        .groupBy(
            _replace_layer_prefix(HISTORY_PREFIX).alias("table_schema"),
            "table_name",
            *extra_key,
        )
        .agg(
            F.first(F.when(_is_history_schema(), value), ignorenulls=True).alias("ods"),
            F.first(F.when(_is_staging_schema(), value), ignorenulls=True).alias("stg"),
        )
    )


def _filter_by_patterns(
    tables: DataFrame, schema_pattern: Patterns, table_pattern: Patterns
) -> DataFrame:
    def matches_any(name: str, patterns: Patterns) -> Column:
        patterns = [patterns] if isinstance(patterns, str) else patterns
        return any_of(matches_pattern(F.col(name), pattern) for pattern in patterns)

    return tables.filter(
        matches_any("table_schema", schema_pattern)
        & matches_any("table_name", table_pattern)
    )


def discover_table_pairs(
    tables: DataFrame, schema_pattern: Patterns = "%", table_pattern: Patterns = "%"
) -> DataFrame:
    """Return the history tables that have a staging counterpart, with its ``stg_schema``.

    The patterns apply to the history table, are case-insensitive and use SQL's ``%`` and ``_``.
    """
    pairs = _pivot_layers(tables, F.col("table_schema")).dropna(subset=["ods", "stg"])
    return _filter_by_patterns(pairs, schema_pattern, table_pattern).select(
        *TABLE_ID_COLUMNS, F.col("stg").alias("stg_schema")
    )


def add_audit_order(pairs: DataFrame) -> DataFrame:
    """Add ``audit_order``, a row number ordered by schema descending and then by table name."""
    return add_row_numbers(
        pairs, [F.desc("table_schema"), F.asc("table_name")], "audit_order"
    )


def build_worklist(tables: DataFrame, *table_lists: DataFrame) -> DataFrame:
    """Concatenate table lists, deduplicate by first occurrence and number them as ``entry_no``.

    Each list is ordered by ``position``, if it has that column, and then by schema descending and
    table name. ``outcome`` is 'unknown' for a table missing from ``tables``, and 'unpaired' for one
    without a staging counterpart.
    """
    all_entries = union_all(
        entries.select(
            *TABLE_ID_COLUMNS,
            F.lit(list_index).alias("list_no"),
            (F.col("position") if "position" in entries.columns else F.lit(0)).alias(
                "position"
            ),
        )
        for list_index, entries in enumerate(table_lists)
    )
    deduplicated_df = all_entries.groupBy(*TABLE_ID_COLUMNS).agg(
        F.min(F.struct("list_no", "position")).alias("place")
    )
    known_tables = tables.select(
        *TABLE_ID_COLUMNS, F.lit(True).alias("known")
    ).distinct()
    outcome_conditions = {
        "unknown": F.col("known").isNull(),
        "unpaired": F.col("stg_schema").isNull(),
    }
    classified_df = (
        deduplicated_df.join(known_tables, TABLE_ID_COLUMNS, "left")
        .join(discover_table_pairs(tables), TABLE_ID_COLUMNS, "left")
        .select(
            *TABLE_ID_COLUMNS,
            "place",
            first_matching_label(outcome_conditions).alias("outcome"),
        )
    )
    order_by = [F.asc("place"), F.desc("table_schema"), F.asc("table_name")]
    return add_row_numbers(classified_df, order_by, "entry_no").drop("place")


def find_unpaired_tables(tables: DataFrame) -> DataFrame:
    """Return layer tables with no counterpart; ``near_match`` flags a case-only mismatch."""
    counterpart_schema = F.when(
        _is_history_schema(), _replace_layer_prefix(STAGING_PREFIX)
    ).otherwise(_replace_layer_prefix(HISTORY_PREFIX))
    layer_tables = (
        tables.filter(_is_history_schema() | _is_staging_schema())
        .select(*TABLE_ID_COLUMNS)
        .distinct()
    )
    expected_df = layer_tables.withColumn("expected_schema", counterpart_schema)
    existing_df = tables.select(
        F.col("table_schema").alias("expected_schema"), "table_name"
    )
    lowercase_keys = {
        "folded_schema": ascii_lower(F.col("expected_schema")),
        "folded_name": ascii_lower(F.col("table_name")),
    }
    lowercase_df = (
        existing_df.withColumns(lowercase_keys)
        .select(*lowercase_keys, F.lit(True).alias("found"))
        .distinct()
    )
    return (
        expected_df.join(existing_df, ["expected_schema", "table_name"], "left_anti")
        .withColumns(lowercase_keys)
        .join(lowercase_df, list(lowercase_keys), "left")
        .select(
            *TABLE_ID_COLUMNS,
            "expected_schema",
            F.col("found").isNotNull().alias("near_match"),
        )
    )


def describe_tables(
    tables: DataFrame,
    columns: DataFrame | None = None,
    primary_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per table in ``tables`` with its metadata as ordered arrays, in one shuffle.

    ``columns`` adds an array of the same name, of structs with ``name``, ``is_text``,
    ``byte_limit`` and ``varies`` (variable width). ``primary_keys`` adds ``primary_key``, an array
    of column names.
    """
    metadata_dfs = [tables.select(*TABLE_ID_COLUMNS, F.lit(True).alias("listed"))]
    array_aggs = []
    sort_fields = ["ordinal_position", F.col("column_name").alias("name")]
    if columns is not None:
        column_definition = F.struct(
            *sort_fields,
            ascii_lower(F.col("data_type")).contains("char").alias("is_text"),
            F.col("character_maximum_length").cast("bigint").alias("byte_limit"),
            ascii_lower(F.col("data_type")).contains("var").alias("varies"),
        )
        metadata_dfs.append(
            columns.select(*TABLE_ID_COLUMNS, column_definition.alias("declared"))
        )
        array_aggs.append(F.sort_array(F.collect_list("declared")).alias("columns"))
    if primary_keys is not None:
        metadata_dfs.append(
            primary_keys.select(
                *TABLE_ID_COLUMNS, F.struct(*sort_fields).alias("key_part")
            )
        )
        array_aggs.append(
            F.sort_array(F.collect_list("key_part"))["name"].alias("primary_key")
        )
    return (
        union_all(metadata_dfs)
        .groupBy(*TABLE_ID_COLUMNS)
        .agg(F.max("listed").alias("listed"), *array_aggs)
        .filter("listed")
        .drop("listed")
    )


def describe_pairs(
    tables: DataFrame,
    columns: DataFrame,
    primary_keys: DataFrame,
    schema_pattern: Patterns = "%",
    table_pattern: Patterns = "%",
) -> DataFrame:
    """Return the same pairs as ``discover_table_pairs``, with each layer's
    ``describe_tables`` row as the structs ``ods`` and ``stg``."""
    pivoted_df = _pivot_layers(
        describe_tables(tables, columns, primary_keys), F.struct("*")
    )
    return _filter_by_patterns(
        pivoted_df.dropna(subset=["ods", "stg"]), schema_pattern, table_pattern
    )


def build_column_catalog(
    tables: DataFrame, columns: DataFrame, tech: TechnicalColumns = TECH
) -> DataFrame:
    """List each table's columns, text columns and byte limits, and whether it has a delete flag."""
    column_names = F.col("columns.name")
    text_columns = F.filter("columns", lambda column: column["is_text"])
    return describe_tables(tables, columns).select(
        *TABLE_ID_COLUMNS,
        F.size(column_names).cast("bigint").alias("column_count"),
        F.array_join(column_names, ",").alias("all_columns"),
        F.array_join(text_columns["name"], ",").alias("text_columns"),
        F.array_join(text_columns["byte_limit"].cast("array<string>"), ",", "-").alias(
            "text_limits"
        ),
        F.array_contains(column_names, tech.deleted).alias("has_delete_flag"),
    )


def key_columns(
    tables: DataFrame, primary_keys: DataFrame, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return each table's primary and business keys as comma-separated lists, null when empty."""

    def join_names(names: Column) -> Column:
        return F.when(F.size(names) > 0, F.array_join(names, ","))

    key = F.col("primary_key")
    return describe_tables(tables, primary_keys=primary_keys).select(
        *TABLE_ID_COLUMNS,
        F.size(key).cast("bigint").alias("key_size"),
        join_names(key).alias("primary_key"),
        join_names(F.array_remove(key, tech.stamp)).alias("business_key"),
    )


def business_columns(
    columns: DataFrame, primary_keys: DataFrame, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the columns used for change detection, numbered within each table."""
    table_window = Window.partitionBy(*TABLE_ID_COLUMNS).orderBy(
        "ordinal_position", "column_name"
    )
    return (
        columns.filter(~F.col("column_name").isin(*tech.names))
        .join(primary_keys, [*TABLE_ID_COLUMNS, "column_name"], "left_anti")
        .select(
            *TABLE_ID_COLUMNS,
            "column_name",
            "data_type",
            F.row_number().over(table_window).alias("business_position"),
        )
    )


def detect_schema_drift(
    tables: DataFrame, columns: DataFrame, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the columns whose presence, type or byte limit differs between history and staging."""

    def base_type(definition: Column) -> Column:
        return ascii_lower(F.substring_index(definition["data_type"], "(", 1))

    ods, stg = F.col("ods"), F.col("stg")
    finding = first_matching_label(
        {
            "missing_in_history": ods.isNull(),
            "missing_in_staging": stg.isNull(),
            "type_differs": base_type(ods) != base_type(stg),
            "history_narrower": ods["byte_limit"] < stg["byte_limit"],
            "history_wider": ods["byte_limit"] > stg["byte_limit"],
        }
    )
    column_definition = F.struct(
        "data_type", F.col("character_maximum_length").alias("byte_limit")
    )
    compared_columns = columns.filter(F.col("column_name") != tech.deleted)
    return (
        _pivot_layers(compared_columns, column_definition, "column_name")
        .select(
            *TABLE_ID_COLUMNS,
            "column_name",
            finding.alias("finding"),
            ods["data_type"].alias("ods_type"),
            stg["data_type"].alias("stg_type"),
        )
        .filter(F.col("finding").isNotNull())
        .join(discover_table_pairs(tables), TABLE_ID_COLUMNS, "left_semi")
    )


def audit_key_declarations(
    tables: DataFrame,
    columns: DataFrame,
    primary_keys: DataFrame,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return one row per table pair and key issue that causes skipped or misleading checks."""

    def business_key(key: Column) -> Column:
        return F.sort_array(F.array_remove(key, tech.stamp))

    ods_key = F.col("ods.primary_key")
    stg_key = F.col("stg.primary_key")
    ods_has_key = F.size(ods_key) > 0
    stg_has_key = F.size(stg_key) > 0
    conditions = {
        "history_keyless": ~ods_has_key,
        "staging_keyless": ~stg_has_key,
        "history_key_lacks_ts": ods_has_key & ~F.array_contains(ods_key, tech.stamp),
        "staging_key_has_ts": F.array_contains(stg_key, tech.stamp),
        "business_keys_differ": (
            ods_has_key & stg_has_key & (business_key(ods_key) != business_key(stg_key))
        ),
        "no_load_ts": (F.size("ods.columns") == 0) | (F.size("stg.columns") == 0),
    }
    load_ts_columns = columns.filter(F.col("column_name") == tech.stamp)
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return describe_pairs(tables, load_ts_columns, primary_keys).select(
        *TABLE_ID_COLUMNS, F.explode(findings).alias("finding")
    )
