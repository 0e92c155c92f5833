"""Test functional dependency scores against a pure Python reference, and check shuffle behavior."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from layerwarden.operators import values
from tests.support import to_multiset, create_df

SCHEMA = "id bigint, `tax.code` string, count string, resident boolean, unused string"


def make_edge_case_rows():
    rng = random.Random(3)
    rows = [
        (
            rng.choice([n] * 12 + [None, -1, n - 1]),
            rng.choice([f"t{n}"] * 12 + [None, "=", f"t{n // 9}"]),
            rng.choice([None, "", "=", "a", "a ", "A", f"c{n}"]),
            rng.choice([None, True, False]),
            None,
        )
        for n in range(300)
    ]
    return [*rows, *rows[:20], (1000, "", "", True, None), (None,) * 5]


def compute_expected_strengths(rows, columns):
    for i, j in permutations(range(len(columns)), 2):
        groups = defaultdict(Counter)
        for row in rows:
            if row[i] is not None and row[j] is not None:
                groups[row[i]][row[j]] += 1
        total = sum(counts.total() for counts in groups.values())
        violating_groups = sum(len(counts) > 1 for counts in groups.values())
        violating_rows = total - sum(max(counts.values()) for counts in groups.values())
        strength = 1 - violating_rows / total if total else None
        yield columns[i], columns[j], total, len(
            groups
        ), violating_groups, violating_rows, strength


@pytest.mark.parametrize("hot", [False, True], ids=["ordinary", "hot values"])
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_edge_case_rows() * 2, make_edge_case_rows()[:1], []],
    ids=["odd", "all twice", "one row", "empty"],
)
def test_dependency_strengths_match_reference(spark, request, rows, hot):
    if hot:
        request.getfixturevalue("hot_keys_everywhere")
    df = create_df(spark, SCHEMA, rows)
    result = values.score_functional_dependencies(df, df.columns)
    assert to_multiset(result) == to_multiset(
        compute_expected_strengths(rows, df.columns)
    )


def count_shuffled_rows(plan):
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_unique_column_is_shuffled_once_not_per_dependency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(5000, numPartitions=2).selectExpr(
        "id", "id % 2", "id % 3", "id % 5"
    )
    result = values.score_functional_dependencies(df, df.columns)
    result.collect()
    assert (
        5000
        <= count_shuffled_rows(result._jdf.queryExecution().executedPlan())
        < 2 * 5000
    )


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("common", ["'hot'", "NULL"])
def test_hot_value_in_high_cardinality_column_is_spread_across_partitions(
    spark, common
):
    skewed_df = spark.range(8000).selectExpr(
        f"IF(id % 3 = 0, {common}, string(id)) AS code", "string(id % 101) AS city"
    )
    collapsed_rows = (
        values._collapse_singleton_values(skewed_df)
        .select("code", F.spark_partition_id())
        .collect()
    )
    assert len({code for code, _ in collapsed_rows}) == 2
    assert (
        max(Counter(partition_id for _, partition_id in collapsed_rows).values()) < 1500
    )
