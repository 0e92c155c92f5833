import math
import random
from itertools import combinations

import pytest

from layerwarden.jobs import core, tables
from layerwarden.operators import key_discovery, keys
from tests.support import to_multiset, create_df, march_datetime


def test_key_distribution_covers_all_rows_and_is_balanced(spark, data_dir):
    buckets = tables.key_distribution(spark, data_dir).collect()
    for table_name, key_columns in core.HISTORY_KEYS.items():
        key_counts = to_multiset(
            core.read(spark, data_dir, table_name).select(*key_columns)
        ).values()
        table_buckets = [row for row in buckets if row.source_table == table_name]
        assert sorted(row.bucket_no for row in table_buckets) == list(range(8))
        assert sum(row.bucket_rows for row in table_buckets) == sum(key_counts)
        for row in table_buckets:
            assert row.total_rows == sum(key_counts)
            assert row.row_percent == pytest.approx(
                100 * row.bucket_rows / sum(key_counts)
            )
            assert abs(row.bucket_rows - sum(key_counts) / 8) <= 2 * math.sqrt(
                sum(n * n for n in key_counts)
            )


def test_equal_keys_hash_to_same_bucket_and_percentages_sort_numerically(spark):
    df = create_df(
        spark, "a int, b string", [(None, "x")] * 91 + [(1, None)] * 9
    ).repartition(5)
    distribution_df = keys.compute_key_distribution(df, ["a", "b"], buckets=1000)
    assert sorted(row.bucket_rows for row in distribution_df.collect()) == [9, 91]
    assert keys.segmentation(df, ["a", "b"], buckets=1000).first()[0] == "9%,91%"
    assert keys.segmentation(df.limit(0), ["a"]).first()[0] is None


def test_duplicate_detection_compares_column_by_column(spark):
    values = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("", "ab"),
        ("a2:1:b", None),
    ]
    rows = [(1, *pair, march_datetime(1)) for pair in values] + [(1, "ab", None, None)]
    df = create_df(
        spark, "id int, x string, y string, tech_load_ts timestamp_ntz", rows
    )
    assert to_multiset(keys.find_duplicate_records(df, ["id"])) == to_multiset(
        [(1, 2, 1, march_datetime(1), march_datetime(1))]
    )


@pytest.mark.parametrize("guess", ["sketched", "all too low", "all too high", "random"])
def test_candidate_keys_are_exact_regardless_of_cardinality_estimates(
    spark, monkeypatch, guess
):
    rng, column_names = random.Random(4), "abcde"
    rows = [
        tuple(rng.choice([None, *range(n)]) for n in (90, 25, 12, 6, 1))
        for _ in range(100)
    ]
    column_sets = [
        indices for size in range(1, 6) for indices in combinations(range(5), size)
    ]
    distinct_counts = {
        indices: len({tuple(row[i] for i in indices) for row in rows})
        for indices in column_sets
    }
    near_unique_sets = [
        indices for indices in column_sets if distinct_counts[indices] >= 95
    ]
    expected = [
        (
            ",".join(column_names[i] for i in indices),
            len(indices),
            distinct_counts[indices],
            100,
        )
        for indices in near_unique_sets
        if not any(set(other) < set(indices) for other in near_unique_sets)
    ]
    assert len(expected) > 1

    mock_estimates = {"all too low": [0], "all too high": [100], "random": [0, 100]}
    if guess in mock_estimates:
        monkeypatch.setattr(
            key_discovery,
            "_estimate_counts",
            lambda _df, requested_sets: {
                s: rng.choice(mock_estimates[guess]) for s in requested_sets
            },
        )
    df = create_df(spark, ", ".join(f"{name} int" for name in column_names), rows)
    assert to_multiset(
        key_discovery.find_candidate_keys(df, column_names)
    ) == to_multiset(expected)


def test_table_of_duplicate_rows_has_no_candidate_key(spark):
    duplicates_df = create_df(spark, "a int, b int", [(1, 1), (1, 1)])
    assert key_discovery.find_candidate_keys(duplicates_df, ["a", "b"]).collect() == []


def test_finds_candidate_key_in_table_too_wide_for_exhaustive_search(spark):
    filler_columns = (f"(id + {n}) % 2 AS spare_{n}" for n in range(66))
    df = spark.range(400).selectExpr(
        "id DIV 20 AS form", *filler_columns, "id % 20 AS sheet"
    )
    assert to_multiset(key_discovery.find_candidate_keys(df, df.columns)) == {
        ("form,sheet", 2, 400, 400): 1
    }
