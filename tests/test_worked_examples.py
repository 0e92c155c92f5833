"""Operator tests on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from layerwarden.operators import catalog, keys, profile, timeline, values
from tests import clients
from tests.clients import EARLIER_LOADS, LAST_LOAD
from tests.support import to_multiset, index_by_key, create_df, march_datetime

TABLE_ID_SCHEMA = "table_schema string, table_name string"


@pytest.fixture(scope="module")
def declarations(spark):
    columns = [
        ("b", "VARCHAR(9)", 9, 2),
        ("B", "char", None, 2),
        ("id", "int", None, 1),
        ("tech_load_ts", "timestamp", None, 3),
        ("tech_load_ts_2", "varbinary(4)", 4, 10),
        ("tech_is_deleted", "int", None, 4),
    ]
    primary_key = [("tech_load_ts", 1), ("tech_load_ts_2", 2), ("id", 2)]
    column_id_schema = f"{TABLE_ID_SCHEMA}, column_name string"
    return (
        create_df(
            spark, TABLE_ID_SCHEMA, [("ODS_A", "t"), ("ODS_A", "t"), ("ODS_A", "T")]
        ),
        create_df(
            spark,
            f"{column_id_schema}, data_type string, character_maximum_length bigint, ordinal_position int",
            [("ODS_A", "t", *column) for column in columns],
        ),
        create_df(
            spark,
            f"{column_id_schema}, ordinal_position int",
            [("ODS_A", "t", *part) for part in primary_key],
        ),
    )


def test_column_catalog(declarations):
    column_names = "id,B,b,tech_load_ts,tech_is_deleted,tech_load_ts_2"
    assert to_multiset(catalog.build_column_catalog(*declarations[:2])) == to_multiset(
        [
            ("ODS_A", "t", 6, column_names, "B,b", "-,9", True),
            ("ODS_A", "T", 0, "", "", "", False),
        ]
    )


def test_key_columns(declarations):
    assert to_multiset(
        catalog.key_columns(*declarations[::2]).drop("table_schema")
    ) == to_multiset(
        [
            ("t", 3, "tech_load_ts,id,tech_load_ts_2", "id,tech_load_ts_2"),
            ("T", 0, None, None),
        ]
    )


def test_business_columns(declarations):
    assert to_multiset(catalog.business_columns(*declarations[1:])) == to_multiset(
        [("ODS_A", "t", "B", "char", 1), ("ODS_A", "t", "b", "VARCHAR(9)", 2)]
    )


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicts(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("A", 1),
        ("a ", 1),
        (None, None),
        (None, None),
        (None, 2),
    ]
    duplicates_df = keys.find_duplicate_keys(
        create_df(spark, "k string, v int", rows), ["k"]
    )
    assert to_multiset(duplicates_df) == to_multiset([("a", 2, 1), (None, 3, 2)])


def test_key_skew_summary(spark):
    # The MD5 of '' starts with d41d8cd9, of 'a' with 0cc175b9 and of 'abc' with 90015098,
    # which are 1, 1 and 0 modulo 8.
    df = create_df(
        spark, "k string", [(None,), ("",), ("",), ("a",), ("abc",), ("abc",)]
    )
    assert to_multiset(keys.summarize_key_skew(df, [["k"]])) == to_multiset(
        [("k", 3, 3, 2, 4, "33%,66%")]
    )


def test_truncation_risk(spark):
    rows = [("abc", "x"), ("abcd", None), ("Ива", ""), ("aИв", None), (None, None)]
    risk_df = profile.assess_truncation_risk(
        create_df(spark, "a string, b string", rows), {"a": 3, "b": 5}
    )
    assert to_multiset(risk_df) == to_multiset(
        [("a", 3, 3, 1 + 3 + 2, 1, 6), ("b", 5, 0, 0, 0, 5)]
    )


def test_month_end_totals_carry_old_versions_forward(spark):
    rows = [
        (1, "X", 10, datetime(2024, 1, 5)),
        (1, "X", 20, datetime(2024, 1, 31, 23, 59)),
        (1, "X", 15, datetime(2024, 1, 31, 23, 59)),
        (2, "X", 1, datetime(2024, 1, 9)),
        (2, "X", 2, datetime(2024, 4, 1)),
        (3, "Y", None, datetime(2024, 4, 2)),
        (None, "X", 99, datetime(2024, 2, 2)),
    ]
    df = create_df(
        spark, "id int, unit string, amount int, tech_load_ts timestamp_ntz", rows
    )
    assert to_multiset(
        timeline.compute_month_end_totals(df, ["id", "unit"], "unit", "amount")
    ) == to_multiset(
        [
            (date(2024, 1, 31), "X", 2, 2, 21),
            (date(2024, 4, 30), "X", 2, 1, 22),
            (date(2024, 4, 30), "Y", 1, 1, None),
        ]
    )


def test_daily_change_summary(spark):
    redundant_version = (1, "Ann", "Oslo", None, march_datetime(11), 3, None)
    history_df = clients.history(spark, [*EARLIER_LOADS, *LAST_LOAD, redundant_version])
    assert to_multiset(
        timeline.summarize_daily_changes(history_df, ["id"])
    ) == to_multiset(
        [
            (date(2024, 3, 1), 5, 0, 0, 0, 0, 0),
            (date(2024, 3, 5), 0, 0, 1, 0, 1, 1),
            (date(2024, 3, 11), 1, 1, 1, 1, 1, 0),
        ]
    )


def test_distribution_drift(spark):
    history_df = create_df(
        spark, "kind string, n int", [("a", 1), ("a", 2), ("b", 3), ("b", 4)]
    )
    batch_df = create_df(
        spark, "kind string, n int", [("a", 3), ("c", 4), (None, 9), (None, 9)]
    )
    drift = index_by_key(
        values.compute_distribution_drift(history_df, batch_df, ["kind"], ["n"]),
        "column_name",
    )
    assert drift["kind"][1:] == pytest.approx((0, 0.5, 0.5, 1))
    assert drift["n"][1:] == pytest.approx((0, 0, 0.5, 1))
