import json
import uuid
from dataclasses import replace

import pytest

from layerwarden import (
    ParquetWarehouse,
    cli,
    file_table,
)
from layerwarden.jobs import all_jobs
from tests import clients
from tests.support import to_multiset, create_df

TABLE_ID_SCHEMA = "table_schema string, table_name string"


def create_client_catalog(spark):
    """Build a catalog with the client pair, a table with no staging table, and a pair with no data."""
    pair = clients.pair(spark)
    tables = [pair.history, pair.staging]
    table_ids = [(t.schema, t.name) for t in tables] + [("ODS_CRM", "alone")]
    column_rows = [
        (
            t.schema,
            t.name,
            name,
            dtype.replace("string", "varchar"),
            t.text_limits.get(name),
            position,
        )
        for t in tables
        for position, (name, dtype) in enumerate(t.rows.dtypes)
    ]
    key_rows = [
        (t.schema, t.name, name, position)
        for t in tables
        for position, name in enumerate(t.primary_key)
    ]
    column_id_schema = f"{TABLE_ID_SCHEMA}, column_name string"
    return {
        "tables": create_df(
            spark,
            TABLE_ID_SCHEMA,
            [*table_ids, ("ODS_CRM", "ghost"), ("STG_CRM", "ghost")],
        ),
        "columns": create_df(
            spark,
            f"{column_id_schema}, data_type string, character_maximum_length bigint, ordinal_position int",
            column_rows,
        ),
        "primary_keys": create_df(
            spark, f"{column_id_schema}, ordinal_position int", key_rows
        ),
    }


@pytest.fixture
def url():
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_parquet_warehouse_loads_stored_pairs_matching_pattern(spark, tmp_path):
    for relation, df in create_client_catalog(spark).items():
        df.write.parquet(f"{tmp_path}/meta_{relation}.parquet")
    history_df = clients.history(spark).selectExpr("*", "1 AS undeclared")
    history_df.write.parquet(f"{tmp_path}/h/client.parquet")
    clients.staging(spark).write.parquet(f"{tmp_path}/s/client.parquet")
    warehouse = ParquetWarehouse(spark, tmp_path, {"ODS_CRM": "h/", "STG_CRM": "s/"})

    (pair,) = warehouse.pairs("ods_c_m")
    assert pair.history.primary_key == ("id", "tech_load_ts")
    assert pair.history.text_limits == {"name": 8, "city": 10, "note": 5}
    assert pair.history.rows.columns == clients.history(spark).columns
    assert pair.staging.qualified_name == "STG_CRM.client"
    assert warehouse.pairs(table_pattern="clie") == []


def test_file_table_rejects_missing_columns(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("id,sold_on\n1,2024-03-01\n")
    table = file_table(
        spark, str(path), ["id"], "sold_on", file_format="csv", header="true"
    )
    assert (table.name, table.stamp) == ("sales", "sold_on")
    for primary_key, load_column in ((["nope"], None), (["id"], "nope")):
        with pytest.raises(ValueError, match="nope"):
            file_table(
                spark,
                str(path),
                primary_key,
                load_column,
                file_format="csv",
                header="true",
            )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    cli.main(
        [
            "run",
            "loaded_rows",
            "--data-dir",
            awkward_dir,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert to_multiset(saved_df) == to_multiset(
        all_jobs()["loaded_rows"](spark, awkward_dir)
    )
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "loaded_rows",
                "--data-dir",
                awkward_dir,
                "--output-dir",
                str(tmp_path),
            ]
        )
