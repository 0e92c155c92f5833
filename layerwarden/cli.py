"""Audit a warehouse, follow up or compare its reports, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from layerwarden.checks import ALL_CHECKS, DEFAULT_CHECKS, Check
from layerwarden.jobs import all_jobs, core
from layerwarden.operators.keys import DEFAULT_BUCKETS
from layerwarden.plans.audit import AuditSettings, audit_warehouse
from layerwarden.plans.follow_up import FOLLOW_UP_CHECKS, follow_up
from layerwarden.plans.releases import compare_reports
from layerwarden.plans.statistics import StatisticsStore
from layerwarden.plans.worklist import audit_worklist, list_tables_by_name
from layerwarden.session import (
    MAX_CONCURRENT_TABLES,
    build_session,
    materialization_scope,
)
from layerwarden.sources.database import Database, load_profiles
from layerwarden.sources.reports import ReportStore
from layerwarden.sources.spark_catalog import SparkCatalogWarehouse
from layerwarden.sources.warehouse import DatabaseWarehouse, ParquetWarehouse, Warehouse

MAX_DISPLAY_ROWS = 50


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected a name, '=' and a value")
    return name, value


def _add_run_options(
    parser: argparse.ArgumentParser,
    checks: Collection[Check],
    default_checks: Collection[Check],
) -> None:
    """Add the options for selecting a warehouse, its tables and the checks to run."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="a folder of Parquet tables with their catalog"
    )
    source_group.add_argument(
        "--profiles", help="a JSON file with a JDBC profile per environment"
    )
    source_group.add_argument(
        "--spark-catalog", action="store_true", help="Spark's own catalog"
    )
    parser.add_argument(
        "--file-prefixes",
        nargs="+",
        type=_parse_key_value,
        default=list(core.FILE_PREFIXES.items()),
        metavar="SCHEMA=PREFIX",
        help="where each schema lies under --data-dir (default: ODS_CORE=ods_ STG_CORE=stg_)",
    )
    parser.add_argument(
        "--split-by",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="SCHEMA.TABLE=COLUMN,...",
        help="the integer columns by which a database table's read is divided",
    )
    parser.add_argument(
        "--output-dir", required=True, help="where the results are kept"
    )
    parser.add_argument(
        "--environment", default="DEV", help="names the report and the profile"
    )
    parser.add_argument(
        "--schemas", nargs="+", default="%", help="SQL patterns for schemas"
    )
    parser.add_argument(
        "--tables", nargs="+", default="%", help="SQL patterns for table names"
    )
    parser.add_argument(
        "--checks",
        nargs="+",
        type=int,
        choices=sorted(map(int, checks)),
        default=sorted(default_checks),
        metavar="N",
        help="; ".join(
            f"{c.value} {c.name.lower().replace('_', ' ')}" for c in sorted(checks)
        ),
    )
    parser.add_argument(
        "--started",
        type=datetime.fromisoformat,
        help="the start minute of a run to resume",
    )
    parser.add_argument("--tables-at-once", type=int, default=MAX_CONCURRENT_TABLES)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="layerwarden", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    audit_parser = subparsers.add_parser(
        "audit", help="audit table pairs and store the reports"
    )
    _add_run_options(audit_parser, ALL_CHECKS, DEFAULT_CHECKS)
    audit_parser.add_argument(
        "--list",
        nargs="+",
        metavar="SCHEMA.TABLE",
        help="exact names instead of patterns, in export order; @FILE has one on each line",
    )
    audit_parser.add_argument(
        "--nodes", type=int, default=DEFAULT_BUCKETS, help="buckets for check 9"
    )
    audit_parser.add_argument(
        "--no-statistics", action="store_true", help="do not refresh statistics"
    )
    audit_parser.add_argument("--csv", help="a new folder for a CSV copy of the report")

    follow_up_parser = subparsers.add_parser(
        "follow-up", help="store the keys and rows that fail checks"
    )
    _add_run_options(follow_up_parser, FOLLOW_UP_CHECKS, FOLLOW_UP_CHECKS)
    follow_up_parser.set_defaults(nodes=DEFAULT_BUCKETS)

    compare_parser = subparsers.add_parser(
        "compare", help="show the figures in which two reports differ"
    )
    compare_parser.add_argument("reports", nargs=2, metavar="REPORT")
    compare_parser.add_argument(
        "--output-dir", required=True, help="as given to both audits"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on the CORE warehouse"
    )
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run_parser.add_argument("--data-dir", required=True)
    run_parser.add_argument(
        "--output-dir", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the result, which is otherwise shown"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.profiles:
        database = Database(spark, load_profiles(options.profiles), options.environment)
        split_columns = {
            table: columns.split(",") for table, columns in options.split_by
        }
        return DatabaseWarehouse(database, splits=split_columns)
    if options.spark_catalog:
        return SparkCatalogWarehouse(spark)
    return ParquetWarehouse(spark, options.data_dir, dict(options.file_prefixes))


def _build_settings(options: argparse.Namespace) -> AuditSettings:
    settings = AuditSettings(
        environment=options.environment,
        checks=options.checks,
        schema_pattern=options.schemas,
        table_pattern=options.tables,
        started=options.started or datetime.now(),
        buckets=options.nodes,
        tables_at_once=options.tables_at_once,
        raise_failures=False,
    )
    print(f"Report {settings.report_name}")
    return settings


def _show_sorted(df: DataFrame) -> None:
    df.orderBy(*df.columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _report_unaudited_pairs(unaudited_df: DataFrame) -> None:
    """Show the table pairs that were not audited, and exit with an error if any were unreadable."""
    if not unaudited_df.isEmpty():
        _show_sorted(unaudited_df)
    if failed_count := unaudited_df.filter("outcome = 'unreadable'").count():
        raise SystemExit(
            f"{failed_count} of the tables could not be read; resume with --started"
        )


def _audit_command(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    settings = _build_settings(options)
    store = ReportStore(spark, f"{options.output_dir}/reports")
    stats_store = StatisticsStore(spark, f"{options.output_dir}/statistics")
    stats_store = None if options.no_statistics else stats_store
    if options.list:
        worklists = [list_tables_by_name(spark, options.list)]
        result = audit_worklist(warehouse, worklists, store, settings, stats_store)
        _show_sorted(
            result.entries.select("entry_no", "table_schema", "table_name", "outcome")
        )
        report = result.audit
        export_csv = result.export_csv
    else:
        report = audit_warehouse(warehouse, store, settings, stats_store)
        export_csv = partial(store.export_csv, settings.report_name)
    _show_sorted(report.overview)
    if options.csv:
        export_csv(options.csv)
    _report_unaudited_pairs(report.not_audited)


def _follow_up_command(spark: SparkSession, options: argparse.Namespace) -> None:
    pairs = _build_warehouse(spark, options).listed_pairs(
        options.schemas, options.tables
    )
    store = ReportStore(spark, f"{options.output_dir}/follow_ups")
    report = follow_up(pairs, store, _build_settings(options))
    _show_sorted(report.findings)
    _report_unaudited_pairs(store.not_audited(report.name))


def _compare_command(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ReportStore(spark, f"{options.output_dir}/reports")
    _show_sorted(compare_reports(store, *options.reports).filter("outcome != 'same'"))


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    result_df = all_jobs()[options.job](spark, options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


_COMMANDS = {
    "audit": _audit_command,
    "follow-up": _follow_up_command,
    "compare": _compare_command,
    "run": _run_command,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("layerwarden").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run" and options.output_dir:
        if "output_dir" not in inspect.signature(all_jobs()[options.job]).parameters:
            parser.error(
                f"{options.job} stores no tables; use --save to keep its result"
            )
    spark = build_session()
    with materialization_scope(spark):
        _COMMANDS[options.command](spark, options)
