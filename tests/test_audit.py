import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from layerwarden.jobs import audits
from layerwarden.model import Table
from tests.support import assert_same_rows, run_named_sql

START_TIME = datetime(2024, 6, 28, 6, 0, 59)


def unreadable(table):
    """Return a copy of the table that raises an error when its rows are read."""
    failing_df = table.rows.sparkSession.range(1).filter(
        F.raise_error(F.lit("unreadable")).isNull()
    )
    return replace(
        table, rows=table.rows.unionByName(failing_df, allowMissingColumns=True)
    )


@pytest.mark.parametrize("job", [audits.general_report])
def test_default_audit_matches_reference_sql(spark, data_dir, job):
    report = job(spark, data_dir)
    expected = run_named_sql(data_dir, "general_figures")
    for row in expected:
        del row["ods_not_utf8"]
    assert_same_rows(report.drop("segmentation"), expected)
    segmentation_by_table = dict(report.select("table_name", "segmentation").collect())
    assert segmentation_by_table.pop("filing") is None
    for segmentation in segmentation_by_table.values():
        assert all(
            9 <= int(percentage.removesuffix("%")) <= 16
            for percentage in segmentation.split(",")
        )
