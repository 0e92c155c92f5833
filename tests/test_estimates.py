"""Test that approximate metrics stay within their error bounds of the exact values."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerwarden.jobs import catalog, estimates
from layerwarden.operators import sketches
from tests.support import to_multiset, index_by_key, run_named_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected, key_cols, estimate_cols, tolerance_fn):
    actual_by_key = index_by_key(actual, *key_cols)
    assert len(actual_by_key) == len(expected)
    for row in expected:
        actual_row = actual_by_key[
            tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]
        ].asDict()
        approx_values = {
            c: pytest.approx(row[c], abs=tolerance_fn(row[c])) for c in estimate_cols
        }
        assert actual_row == {**row, **approx_values}


def relative_tolerance(relative_error):
    return lambda exact_value: (
        max(2, relative_error * exact_value) if exact_value else 0
    )


def test_business_key_count(spark, tables):
    exact = run_named_sql(tables, "exact_business_key_count")
    result = estimates.approx_business_key_count(spark, tables)
    assert_estimates_close(
        result, exact, ["source_table"], ["key_estimate"], relative_tolerance(0.03)
    )


def test_column_cardinality(spark, tables):
    exact = run_named_sql(tables, "exact_column_cardinality")
    result = estimates.approx_column_cardinality(spark, tables)
    estimate_cols = ["ods_distinct", "stg_distinct", "union_distinct"]
    assert_estimates_close(
        result,
        exact,
        ["table_name", "column_name"],
        estimate_cols,
        relative_tolerance(0.05),
    )


def test_rolling_key_counts(spark, tables):
    exact = run_named_sql(tables, "exact_rolling_key_counts")
    result = estimates.approx_rolling_key_counts(spark, tables)
    estimate_cols = ["day_keys", "week_keys", "total_keys"]
    assert_estimates_close(
        result, exact, ["load_date"], estimate_cols, relative_tolerance(0.05)
    )


def test_sampled_key_audit(spark, tables):
    assert_estimates_close(
        estimates.sampled_key_audit(spark, tables),
        run_named_sql(tables, "exact_key_audit"),
        ["source_table"],
        ["key_estimate", "doubles_estimate"],
        lambda exact_value: 20 + 15 * math.sqrt(exact_value),
    )


def test_key_sampling_keeps_all_rows_per_key_and_is_deterministic(spark):
    df = spark.range(3000).select((F.col("id") % 1000).alias("k"))
    sample = to_multiset(sketches.sample_by_key_hash(df, ["k"], 10))
    assert set(sample.values()) == {3}
    assert sample == to_multiset(
        sketches.sample_by_key_hash(df.orderBy(F.desc("k")), ["k"], 10)
    )


def test_dominant_values(spark, tables):
    reported = index_by_key(
        estimates.approx_dominant_values(spark, tables), "column_name", "value_text"
    )
    for row in run_named_sql(tables, "exact_value_counts"):
        count = row["value_count"]
        total = row["row_count"]
        actual_row = reported.pop((row["column_name"], row["value_text"]), None)
        if actual_row is None:
            assert count < 0.02 * total
        else:
            assert count >= 0.01 * total >= abs(actual_row.count_estimate - count)
            assert actual_row.row_count == total
    assert not reported


def test_dominant_values_when_cardinality_far_exceeds_counter_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 20, -1).when(bucket < 29, -2).when(bucket >= 49, F.col("id"))
    )
    df = spark.range(400_000, numPartitions=7).select(value.alias("v"))
    result = index_by_key(sketches.find_frequent_values(df, ["v"]), "value_text")
    assert result.keys() == {"-1", None}
    assert all(abs(row.count_estimate - 8000) <= 4000 for row in result.values())


def test_length_quantiles(spark, tables):
    histograms = defaultdict(dict)
    for row in run_named_sql(tables, "exact_length_counts"):
        histograms[row["source_table"], row["column_name"]][row["size"]] = row[
            "value_count"
        ]
    result = index_by_key(
        estimates.approx_length_quantiles(spark, tables), "source_table", "column_name"
    )
    assert result.keys() == histograms.keys()
    for column, histogram in histograms.items():
        row = result[column]
        total = sum(histogram.values())
        assert (row.value_count, row.longest_bytes) == (total, max(histogram))
        assert row.p50_bytes <= row.p90_bytes <= row.p99_bytes
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_bytes"]
            count_below = sum(
                count for size, count in histogram.items() if size < estimate
            )
            assert 100 * count_below / total <= percentile + 0.5
            assert 100 * (count_below + histogram[estimate]) / total >= percentile - 0.5
