from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from layerwarden.checks import ALL_CHECKS, DEFAULT_CHECKS, Check, parse_checks
from layerwarden.model import Table, TablePair, TechnicalColumns
from layerwarden.operators.reports import (
    build_detail_report,
    build_general_report,
    diff_reports,
)
from tests import clients
from tests.support import to_multiset, index_by_key, create_df


def create_table(spark, schema, rows, primary_key=(), **options):
    return Table("ODS_X", "t", create_df(spark, schema, rows), primary_key, **options)


def test_general_report_for_client_tables(spark):
    metrics = (
        build_general_report(clients.pair(spark), ALL_CHECKS, buckets=1)
        .first()
        .asDict()
    )
    assert metrics == {
        "table_schema": "ODS_CRM",
        "table_name": "client",
        "ods_pk_doubles": 0,
        "stg_pk_doubles": 1,
        "ods_row_count": 12,
        "stg_row_count": 6,
        "bk_counts": 7,
        "max_ts_ods": date(2024, 3, 11),
        "max_ts_stg": date(2024, 3, 11),
        "ods_null_fields": 1,
        "ods_max_length": 1,
        "ods_not_utf8": 0,
        "segmentation": "100%",
        "increment_ok": True,
    }


def test_detail_report_for_client_history(spark):
    columns = index_by_key(
        build_detail_report(clients.pair(spark).history, ALL_CHECKS), "column_name"
    )
    assert [name for name, row in columns.items() if row.null_cols] == ["note"]
    assert [name for name, row in columns.items() if row.max_length] == ["name"]
    assert columns["name"].length_label == "Varchar(8) из (8)"
    assert columns["note"].length_label == "Varchar(0) из (5)"
    assert columns["city"].top_value_label == "'Oslo' 6 из 12 (50.00 % )"
    assert columns["note"].top_value_label == "'NULL' 9 из 12 (75.00 % )"
    assert (
        columns["tech_load_ts"].top_value_label
        == "'2024-03-01 00:00:00' 5 из 12 (41.66 % )"
    )
    assert columns["name"].top_value == "Bob"
    assert (columns["id"].max_length, columns["id"].not_utf8) == (None, None)


@pytest.mark.parametrize("check", Check)
def test_single_check_matches_full_report(spark, check, all_figures):
    metrics = build_general_report(clients.pair(spark), {check}).first().asDict()
    assert len(metrics) == (2 if check in (Check.TOP_VALUE, Check.LENGTH_USE) else 3)
    assert metrics.items() <= all_figures.items()


@pytest.fixture(scope="module")
def all_figures(spark):
    return build_general_report(clients.pair(spark), ALL_CHECKS).first().asDict()


def test_check_id_defaults_and_parsing():
    assert sorted(ALL_CHECKS - DEFAULT_CHECKS) == [4, 6, 7]
    assert parse_checks([14, 4, 4]) == {Check.ENCODING, Check.STAGING_LATEST_LOAD}
    with pytest.raises(ValueError, match=r"\[0, 15\]"):
        parse_checks([0, 1, 15])


def test_duplicates_are_counted_per_key_with_nulls_as_one_key(spark):
    table = create_table(
        spark, "id int", [(1,), (1,), (1,), (None,), (None,), (2,)], ("id",)
    )
    report = build_general_report(TablePair(table)).first()
    assert (report.ods_pk_doubles, report.bk_counts, report.max_ts_ods) == (2, 3, None)


def test_key_metrics_are_null_without_primary_key(spark):
    pair = clients.pair(spark)
    keyless_pair = TablePair(
        *(replace(table, primary_key=()) for table in (pair.history, pair.staging))
    )
    report = build_general_report(keyless_pair, ALL_CHECKS).first().asDict()
    assert {name for name, value in report.items() if value is None} == {
        "ods_pk_doubles",
        "stg_pk_doubles",
        "bk_counts",
        "segmentation",
        "increment_ok",
    }


def test_timestamp_only_primary_key_has_no_business_key(spark):
    history = replace(clients.pair(spark).history, primary_key=("tech_load_ts",))
    report = build_general_report(TablePair(history)).first()
    assert (report.ods_pk_doubles, report.bk_counts) == (3, None)


def test_empty_staging_is_counted_but_not_reconciled(spark):
    pair = clients.pair(spark)
    pair = replace(pair, staging=replace(pair.staging, rows=clients.staging(spark, [])))
    report = build_general_report(pair, ALL_CHECKS).first()
    assert (report.stg_row_count, report.stg_pk_doubles) == (0, 0)
    assert (report.max_ts_stg, report.increment_ok) == (None, None)


def test_null_load_timestamp_defaults_to_1999(spark):
    table = create_table(
        spark, "tech_load_ts timestamp_ntz", [(None,), (datetime(1990, 5, 5),)]
    )
    report = build_general_report(TablePair(table), {Check.HISTORY_LATEST_LOAD})
    assert report.first().max_ts_ods == date(1999, 1, 1)


def test_whitespace_is_not_empty_and_all_null_column_never_reaches_length_limit(spark):
    limits = {"blank": 1, "void": 0}
    table = create_table(
        spark, "blank string, void string", [(" ", None)], text_limits=limits
    )
    columns = index_by_key(build_detail_report(table), "column_name")
    assert (columns["blank"].null_cols, columns["blank"].max_length) == (0, 1)
    assert (columns["void"].null_cols, columns["void"].max_length) == (1, 0)
    assert columns["void"].length_label is None


def test_encoding_check_covers_string_and_binary_columns(spark):
    # Synthetic invalid UTF-8: an invalid byte, a truncated sequence, an overlong encoding and a surrogate.
    samples = {
        "61": 0,
        "D098": 0,
        "EFBFBD": 0,
        "61FF": 1,
        "D0": 1,
        "C0AF": 1,
        "EDA080": 1,
    }
    df = spark.range(1).select(
        *(
            F.unhex(F.lit(hex_value)).alias(f"binary{hex_value}")
            for hex_value in samples
        ),
        *(
            F.unhex(F.lit(hex_value)).cast("string").alias(f"string{hex_value}")
            for hex_value in samples
        ),
    )
    table = Table("ODS_X", "t", df, text_limits=dict.fromkeys(df.columns))
    for name, row in index_by_key(
        build_detail_report(table, {Check.ENCODING}), "column_name"
    ).items():
        assert row.not_utf8 == samples[name[6:]], name


def test_reports_handle_special_column_names_and_nested_types(spark):
    tech = TechnicalColumns(stamp="loaded.at", job="job id", deleted="gone?")
    df = spark.range(4).selectExpr(
        "id AS `a.b`",
        "'x' AS `it's ``odd`` \\`",
        "array(id) AS column_name",
        "map('k', id) AS value_text",
        "id AS count",
        "timestamp_ntz'2024-03-01' AS `loaded.at`",
    )
    history = Table("ODS_X", "t", df, ("a.b", "loaded.at"), tech=tech)
    assert sorted(
        index_by_key(build_detail_report(history, ALL_CHECKS), "column_name")
    ) == sorted(df.columns)

    pair = TablePair(history, Table("STG_X", "t", df, ("a.b",), tech=tech))
    report = build_general_report(pair, ALL_CHECKS).first()
    assert (report.bk_counts, report.max_ts_ods, report.increment_ok) == (
        4,
        date(2024, 3, 1),
        True,
    )


def test_declared_columns_must_exist(spark):
    with pytest.raises(ValueError, match="nope"):
        create_table(spark, "id int", [], ("nope",))


def test_report_diff_includes_added_and_dropped_columns(spark):
    earlier_df = build_detail_report(
        create_table(spark, "a string, b string", [("x", None)])
    )
    later_df = build_detail_report(
        create_table(spark, "a string, c string", [("xyz", "")])
    )
    diff_df = diff_reports(earlier_df, later_df, ["longest_bytes"])
    assert to_multiset(
        diff_df.select("column_name", "earlier_value", "later_value")
    ) == to_multiset([("a", 1, 3), ("b", 0, None), ("c", None, 0)])


def test_top_value_distinguishes_long_values_with_common_prefix(spark):
    prefix = "é" * 32
    columns = {
        "by_count": [prefix + "b", prefix + "b", prefix + "a", "short"],
        "by_bytes": [prefix + "c", prefix + "a", prefix + "b", "я"],
        "by_length": [prefix + "a", prefix, prefix + "b", "я"],
        "cut_letter": ["x" + prefix] * 4,
    }
    rows = [(*row, row[1].encode()) for row in zip(*columns.values())]
    table = create_table(
        spark, "".join(f"{name} string, " for name in columns) + "raw binary", rows
    )
    top_values_df = build_detail_report(table, {Check.TOP_VALUE}).select(
        "column_name", "top_value", "top_count"
    )
    assert to_multiset(top_values_df) == to_multiset(
        [
            ("by_count", prefix + "b", 2),
            ("by_bytes", prefix + "a", 1),
            ("by_length", prefix, 1),
            ("cut_letter", "x" + prefix, 4),
            ("raw", "C3A9" * 32 + "61", 1),
        ]
    )
