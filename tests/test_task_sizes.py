"""Tests that sorting a longer history increases the number of tasks rather than their size."""

import pytest
from pyspark.sql import functions as F

from layerwarden.operators.sequences import fill_forward
from layerwarden.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from layerwarden.operators.timeline import compact_history
from layerwarden.session import override_settings
from tests.support import to_multiset

ROWS_PER_TASK = 300

pytestmark = [
    pytest.mark.parametrize("count", [3_000, 9_000]),
    pytest.mark.parametrize("per_key", [10, 3_000], ids=["ordinary keys", "hot keys"]),
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with override_settings(
        spark, {TASK_ROWS_SETTING: str(ROWS_PER_TASK), HOT_KEY_ROWS_SETTING: "250"}
    ):
        yield


def create_time_series_df(spark, num_rows, rows_per_key):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"id DIV {rows_per_key} AS k", "id AS t"
    )


def assert_rows_and_task_sizes(result_df, expected):
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    assert max(to_multiset(row[-1:] for row in rows).values()) <= 2 * ROWS_PER_TASK


def test_compact_history_bounds_task_size(spark, count, per_key):
    history_df = create_time_series_df(spark, count, per_key).selectExpr(
        "k", "t AS tech_load_ts", "least(t % 10, 8) AS v"
    )
    expected = [(t // per_key, t, t % 10) for t in range(count) if t % 10 != 9]
    assert_rows_and_task_sizes(compact_history(history_df, ["k"]), expected)


def test_fill_forward_bounds_task_size(spark, count, per_key):
    events_df = create_time_series_df(spark, count, per_key).selectExpr(
        "*", "IF(t % 10 = 0, t, NULL) AS v"
    )
    filled_df = fill_forward(events_df, ["k"], "t", [F.max("v").alias("v")], "v")
    assert_rows_and_task_sizes(
        filled_df, [(t // per_key, t, t - t % 10) for t in range(count)]
    )
