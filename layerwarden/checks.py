"""The fourteen numbered audit checks and the report columns that each one populates."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from enum import IntEnum
from typing import NamedTuple


class Check(IntEnum):
    HISTORY_DUPLICATE_KEYS = 1
    EMPTY_COLUMNS = 2
    LENGTH_LIMIT = 3
    ENCODING = 4
    HISTORY_LATEST_LOAD = 5
    INCREMENT = 6
    TOP_VALUE = 7
    LENGTH_USE = 8
    SEGMENTATION = 9
    STAGING_ROWS = 10
    HISTORY_ROWS = 11
    BUSINESS_KEYS = 12
    STAGING_DUPLICATE_KEYS = 13
    STAGING_LATEST_LOAD = 14


ALL_CHECKS = frozenset(Check)
# The excluded checks are expensive: they scan all text, or shuffle full rows or distinct values.
DEFAULT_CHECKS = ALL_CHECKS - {Check.ENCODING, Check.INCREMENT, Check.TOP_VALUE}
STAGING_CHECKS = frozenset(
    {
        Check.INCREMENT,
        Check.STAGING_ROWS,
        Check.STAGING_DUPLICATE_KEYS,
        Check.STAGING_LATEST_LOAD,
    }
)


class ReportColumn(NamedTuple):
    """A report column, included if its check is selected or it has no associated check."""

    name: str
    data_type: str
    check: Check | None = None


# General report schema: one row per table.
GENERAL_COLUMNS = (
    ReportColumn("table_schema", "string"),
    ReportColumn("table_name", "string"),
    ReportColumn("ods_pk_doubles", "bigint", Check.HISTORY_DUPLICATE_KEYS),
    ReportColumn("stg_pk_doubles", "bigint", Check.STAGING_DUPLICATE_KEYS),
    ReportColumn("ods_row_count", "bigint", Check.HISTORY_ROWS),
    ReportColumn("stg_row_count", "bigint", Check.STAGING_ROWS),
    ReportColumn("bk_counts", "bigint", Check.BUSINESS_KEYS),
    ReportColumn("max_ts_ods", "date", Check.HISTORY_LATEST_LOAD),
    ReportColumn("max_ts_stg", "date", Check.STAGING_LATEST_LOAD),
    ReportColumn("ods_null_fields", "bigint", Check.EMPTY_COLUMNS),
    ReportColumn("ods_max_length", "bigint", Check.LENGTH_LIMIT),
    ReportColumn("ods_not_utf8", "bigint", Check.ENCODING),
    ReportColumn("segmentation", "string", Check.SEGMENTATION),
    ReportColumn("increment_ok", "boolean", Check.INCREMENT),
)

# Detail report schema: one row per history column.
DETAIL_COLUMNS = (
    ReportColumn("table_schema", "string"),
    ReportColumn("table_name", "string"),
    ReportColumn("column_name", "string"),
    ReportColumn("null_cols", "int", Check.EMPTY_COLUMNS),
    ReportColumn("not_utf8", "int", Check.ENCODING),
    ReportColumn("max_length", "int", Check.LENGTH_LIMIT),
    ReportColumn("top_value", "string", Check.TOP_VALUE),
    ReportColumn("top_count", "bigint", Check.TOP_VALUE),
    ReportColumn("row_count", "bigint", Check.TOP_VALUE),
    ReportColumn("top_percent", "decimal(5,2)", Check.TOP_VALUE),
    ReportColumn("top_value_label", "string", Check.TOP_VALUE),
    ReportColumn("longest_bytes", "bigint", Check.LENGTH_USE),
    ReportColumn("declared_limit", "bigint", Check.LENGTH_USE),
    ReportColumn("length_label", "string", Check.LENGTH_USE),
)

# Follow-up report schema: one row per check, finding and failing key.
FINDING_COLUMNS = (
    *GENERAL_COLUMNS[:2],
    ReportColumn("check_no", "int"),
    ReportColumn("finding", "string"),
    ReportColumn("key_text", "string"),
    ReportColumn("row_count", "bigint"),
)


def parse_checks(numbers: Iterable[int]) -> frozenset[Check]:
    """Validate check numbers and convert them to a set of checks, ignoring duplicates."""
    selected = set(numbers)
    unknown = sorted(selected - ALL_CHECKS)
    if unknown:
        raise ValueError(
            f"unknown check numbers {unknown}; choose from 1 to {len(Check)}"
        )
    return frozenset(map(Check, selected))


def select_report_columns(
    report_columns: Iterable[ReportColumn], checks: Collection[Check]
) -> list[ReportColumn]:
    """Return the report columns to include for ``checks``, preserving their order."""
    return [
        column
        for column in report_columns
        if column.check is None or column.check in checks
    ]
