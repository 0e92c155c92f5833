"""Audit a list of tables, record an outcome for every entry, and export the results in list order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.operators.catalog import (
    TABLE_ID_COLUMNS,
    Patterns,
    discover_table_pairs,
    build_worklist,
)
from layerwarden.operators.frames import (
    string_array_literal,
    create_single_row_df,
    union_with_label,
)
from layerwarden.operators.sequences import add_row_numbers
from layerwarden.plans.audit import AuditReport, AuditSettings, audit_pairs
from layerwarden.plans.statistics import StatisticsStore
from layerwarden.session import materialize, run_concurrently
from layerwarden.sources.reports import COLUMN_NO, CSV_OPTIONS, ReportStore
from layerwarden.sources.warehouse import Warehouse


def list_tables_by_name(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Build a table list from qualified names such as ``ODS_CRM.client``, preserving their order."""
    names = create_single_row_df(spark).select(
        F.posexplode(string_array_literal(names)).alias("position", "name")
    )
    name_parts = F.split("name", r"\.", 2)
    return names.select(
        "position",
        *(F.get(name_parts, i).alias(c) for i, c in enumerate(TABLE_ID_COLUMNS)),
    )


def list_tables_by_pattern(
    warehouse: Warehouse, schema_patterns: Patterns, table_patterns: Patterns
) -> DataFrame:
    """List the history tables that match the patterns and have a staging counterpart."""
    return discover_table_pairs(
        warehouse.declared_tables(), schema_patterns, table_patterns
    )


@dataclass(frozen=True)
class WorklistReport:
    """An audit report and the numbered worklist ``entries``, each with its ``outcome``.

    The outcome is the first of these that applies: 'unknown', 'unpaired', 'unreadable' (either
    layer's data is missing or corrupt), 'empty' or 'audited'.
    """

    entries: DataFrame
    audit: AuditReport

    def export_csv(self, path: str) -> dict[str, DataFrame]:
        """Write the 'general' and 'detail' sheets under a new ``path`` and return them as read back.

        Lines are numbered in worklist order, then in column order. An entry that was not audited
        gets a single line with no metrics.
        """
        store = self.audit.store
        spark = self.entries.sparkSession
        sheets = {
            "general": self.audit.general.withColumn(COLUMN_NO.name, F.lit(0)),
            "detail": store.numbered_detail(self.audit.settings.report_name),
        }

        def export_sheet(sheet: str) -> DataFrame:
            sort_columns = ["entry_no", COLUMN_NO.name]
            joined_df = self.entries.join(sheets[sheet], TABLE_ID_COLUMNS, "left")
            lines_df = add_row_numbers(
                joined_df, list(map(F.col, sort_columns)), "line_no"
            )
            lines_df = lines_df.select(
                "line_no", *joined_df.drop(*sort_columns).columns
            ).orderBy("line_no")
            lines_df.write.options(**CSV_OPTIONS).csv(f"{path}/{sheet}")
            return spark.read.options(**CSV_OPTIONS).csv(
                f"{path}/{sheet}", lines_df.schema
            )

        return dict(zip(sheets, run_concurrently(spark, export_sheet, sheets)))


def audit_worklist(
    warehouse: Warehouse,
    table_lists: Iterable[DataFrame],
    store: ReportStore,
    settings: AuditSettings,
    statistics: StatisticsStore | None = None,
) -> WorklistReport:
    """Audit only the listed tables. A table that cannot be audited does not fail the run.

    Each list comes from ``list_tables_by_name``, ``list_tables_by_pattern``, or any custom query
    that returns ``table_schema`` and ``table_name``. The patterns in ``settings`` are ignored.
    """
    entries_df = materialize(build_worklist(warehouse.declared_tables(), *table_lists))
    pairs = warehouse.listed_pairs(among=entries_df.filter(F.col("outcome").isNull()))
    settings = replace(settings, raise_failures=False)
    report = audit_pairs(pairs, store, settings, statistics, warehouse.analyze)
    audited_df = report.general.select(*TABLE_ID_COLUMNS)
    results_df = union_with_label(
        {"audited": audited_df, "empty": report.empty_tables}, "result"
    )
    outcome = F.coalesce("outcome", "result", F.lit("unreadable"))
    entries_df = (
        entries_df.join(results_df, TABLE_ID_COLUMNS, "left")
        .withColumn("outcome", outcome)
        .drop("result")
    )
    return WorklistReport(entries_df, report)
