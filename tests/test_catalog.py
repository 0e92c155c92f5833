import pytest

from layerwarden.operators import catalog
from tests.support import to_multiset, create_df

TABLES = [
    ("ODS_CRM", "client"),
    ("STG_CRM", "client"),
    ("STG_CRM", "client"),
    ("ODS_CRM", "Отчёт"),
    ("STG_CRM", "Отчёт"),
    ("ODS_SALES", "orders"),
    ("STG_SALES", "orders"),
    ("ODS_SALES", "archive"),
    ("STG_SALES", "Archive"),
    ("STG_SALES", "scratch"),
    ("OLD_STG_SALES", "archive"),
    ("MART", "orders"),
]


@pytest.fixture
def tables(spark):
    return create_df(spark, "table_schema string, table_name string", TABLES)


def test_audit_order_is_schema_descending_then_table_name(tables):
    assert to_multiset(
        catalog.add_audit_order(catalog.discover_table_pairs(tables))
    ) == to_multiset(
        [
            ("ODS_SALES", "orders", "STG_SALES", 1),
            ("ODS_CRM", "client", "STG_CRM", 2),
            ("ODS_CRM", "Отчёт", "STG_CRM", 3),
        ]
    )


@pytest.mark.parametrize(
    ("schemas", "names", "expected"),
    [
        ("ods_s%", "%", ["orders"]),
        ("%", "CL_ENT", ["client"]),
        ("%", "ОТЧ%", ["Отчёт"]),
        ("STG%", "%", []),
    ],
)
def test_patterns_are_case_insensitive_and_apply_to_ods_tables(
    tables, schemas, names, expected
):
    pairs = catalog.discover_table_pairs(tables, schemas, names)
    assert [row.table_name for row in pairs.collect()] == expected


def test_unpaired_tables_distinguish_case_mismatch_from_missing_counterpart(tables):
    assert to_multiset(catalog.find_unpaired_tables(tables)) == to_multiset(
        [
            ("ODS_SALES", "archive", "STG_SALES", True),
            ("STG_SALES", "Archive", "ODS_SALES", True),
            ("STG_SALES", "scratch", "ODS_SALES", False),
        ]
    )
