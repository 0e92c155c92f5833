import numpy as np
import pytest
from pyspark.sql import functions as F

from layerwarden.llm.learning import sample_labelled_docs, sigmoid
from layerwarden.llm.quality_classifier import (
    fit_quality_model,
    compute_text_statistics,
    score_quality,
)
from layerwarden.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, index_by_key, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
ROWS = [
    (n, (generate_prose if n % 4 else generate_low_quality_text)(n, 40 + n))
    for n in range(300)
]
KNOWN_LABELS = [(n, int(n % 4 > 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*KNOWN_LABELS, (None, 1), (9001, 0), (9004, 1), (9005, None)],
    )
    return fit_quality_model(
        add_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS)),
        add_conflicting_columns(labels),
    )


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics("GO GO GO GO!\n#1, ok.\n\n#1, ok.")
    assert stats[:3] == (8, 21 / 8, 8 / 3)
    assert stats[3:] == (
        2 / 8,
        1 / 8,
        2 / 8,
        2 / 8,
        2 / 8,
        4 / 8,
        4 / 8,
        2 / 8,
        0,
        1 / 3,
    )
    assert not any(compute_text_statistics(""))


def test_sparse_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 1] <= 0.6)
    model = fit_rule_ensemble(
        dict(zip("abcd", features[:2000].T)), labels[:2000].astype(int), l1=0.01
    )
    assert len(model.rules) <= 10
    assert {condition.statistic for condition in model.rules[0].conditions} == {
        "a",
        "b",
    }

    test_features = dict(zip("abcd", features[2000:].T))
    margins = model.intercept + sum(
        weight
        * np.all(
            [cond.test(test_features[cond.statistic]) for cond in conditions], axis=0
        )
        for conditions, weight in model.rules
    )
    test_df = create_df(
        spark, "a double, b double, c double, d double", features[2000:].tolist()
    )
    scores = np.array(test_df.select(model.probability()).collect()).ravel()
    assert scores == pytest.approx(sigmoid(margins))
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.98


def test_classifies_held_out_documents_accurately(spark, model):
    scored = score_quality(documents(spark, ROWS[200:]), model).collect()
    assert sum((row.score > 0.5) == (row.doc_id % 4 > 0) for row in scored) >= 98


def test_handles_edge_cases_and_column_conflicts(spark, model):
    noisy_tail_row = (
        1,
        f"{generate_prose(1, 3000)} {generate_low_quality_text(3, 100_000)}",
    )
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, noisy_tail_row]), "score", "words"
    )
    scored = score_quality(docs, model)
    assert_conflicting_columns_preserved(scored)
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS) + 1
    scores = index_by_key(scored.select("text", "score").distinct(), "text")
    assert (
        scores[None].score == scores[""].score and scores[noisy_tail_row[1]].score < 0.3
    )
    assert score_quality(docs.limit(0), model).collect() == []
    # Simulate corrupted text with invalid UTF-8 bytes.
    corrupted_df = spark.range(1).select(
        F.lit(b"a \xff b").cast("string").alias("text")
    )
    assert 0 < score_quality(corrupted_df, model).first().score < 1


def test_predicts_smoothed_prior_with_no_labels_or_single_class(spark):
    docs = documents(spark, ROWS[:30])
    for labels, expected in (([], 0.5), ([(n, 1) for n in range(18)], 19 / 20)):
        scored = score_quality(
            docs, fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
        )
        assert [row.score for row in scored.collect()] == pytest.approx(
            [expected] * 30, abs=1e-3
        )


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    def sample(labels, max_rows):
        tables = documents(spark, ROWS), create_df(spark, LABELS_SCHEMA, labels)
        return sample_labelled_docs(*tables, "quality", max_rows, "doc_id", "text")

    invalid_labels = [(1, 0), (1, 1), (2, None), (None, 1), (3, 7), (777, 1)]
    assert to_multiset(
        sample([*invalid_labels, (4, 0), (4, 0)], 1).select("id", "label")
    ) == {(4, 0): 1}
    assert sample(KNOWN_LABELS, 25).count() == 25
