import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerwarden.llm.mixing import mix_sources, explode_copies
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df

DOCS_SCHEMA = "doc_id bigint, source string, words bigint"


def run_mix(docs, weights, size="words", **options):
    weights_df = create_df(
        docs.sparkSession, "source string, weight double", list(weights)
    )
    return mix_sources(docs, weights_df, F.expr(size), **options)


def group_by_source(df):
    sources = defaultdict(list)
    for row in df.collect():
        sources[row.source].append(row)
    return sources


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 490, None: 400}
    rows = [
        (n, source, 10) for source, size in sizes.items() for n in range(size // 10)
    ]
    sources = group_by_source(
        run_mix(
            create_df(spark, DOCS_SCHEMA, rows),
            [("a", 5), ("b", 2), ("c", 1), (None, 1)],
        )
    )
    # Source b's weighted share (222) only exceeds its cap after it receives half of a's excess.
    for source, target in {"a": 30, "b": 300, "c": 335, None: 335}.items():
        group = sources[source]
        assert (group[0].source_size, group[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in group) - target) <= 5
    assert {row.copies for row in sources["a"] + sources["b"]} == {3}


def test_each_source_approximates_its_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, f"s{max(n % 9, 2)}", int(rng.lognormvariate(4, 1.5))) for n in range(9000)
    ]
    weights = [(f"s{n}", (5, 2, 1)[n % 3]) for n in range(9)]
    result = run_mix(create_df(spark, DOCS_SCHEMA, rows), weights)
    assert to_multiset(result) == to_multiset(
        run_mix(create_df(spark, DOCS_SCHEMA, rows[::-1]).repartition(5), weights)
    )
    for group in group_by_source(result).values():
        target = group[0].target
        base_copies = group[0].target // group[0].source_size
        assert (
            abs(sum(r.taken for r in group) - target) <= max(r.size for r in group) / 2
        )
        assert {row.copies for row in group if row.size} == {
            base_copies,
            base_copies + 1,
        }


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, "a", (1, 2, 5)[n % 3] if n else 10_000) for n in range(30_000)],
    )
    options = {"size": "1", "priority": F.col("words"), "total_share": 0.4}
    result = run_mix(docs, [("a", 1)], **options)
    assert result.agg(F.sum("copies")).first()[0] == 12_000
    rates = dict(result.groupBy("words").agg(F.avg("copies")).collect())
    assert rates == pytest.approx({1: 0.15, 2: 0.3, 5: 0.75, 10_000: 1}, abs=0.04)
    assert to_multiset(run_mix(docs, [("a", 1)], seed=1, **options)) != to_multiset(
        result
    )


def test_handles_edge_case_rows_and_weights_and_column_conflicts(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "a", -4),
        (4, "no weight", 9),
        (5, "wordless", 0),
    ]
    rows += [(None, "a", 6), (None, "a", 6), (6, "null weight", 1)]
    weights = [
        ("a", 1),
        ("a", 2),
        ("wordless", 9),
        ("null weight", None),
        ("absent", 7),
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows),
        "size",
        "target",
        "copies",
        "weight",
        "rank",
    )
    result = run_mix(docs, weights)
    assert_conflicting_columns_preserved(result)
    sampled_df = result.filter("copies > 0").select("doc_id", "copies", "target")
    assert to_multiset(sampled_df) == {(None, 2, 22): 2}
    assert result.count() == len(rows)
    assert to_multiset(explode_copies(result).select("copy")) == {(1,): 2, (2,): 2}

    empty_result = run_mix(docs.limit(0), [])
    assert (empty_result.columns, empty_result.collect()) == (result.columns, [])


def test_every_document_gets_max_copies_when_total_exceeds_all_caps(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "a", 5), (2, "b", 5_000_000_000)])
    assert to_multiset(
        run_mix(docs, [("a", 1), ("b", 1)], total_share=9).select("copies")
    ) == {(3,): 2}
