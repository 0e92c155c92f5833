import random

import numpy as np
import pytest

from layerwarden.llm.block_max import BlockMaxIndex, SparseVector
from layerwarden.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import index_by_key, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for toxic terms.
INSULTS = ["grumblewort", "Snarkle", "blatherskop", "FOZZWIT"]


def text_of(doc_id):
    words = generate_prose(doc_id, 150).split(" ")
    rng = random.Random(doc_id)
    for insult in rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else ():
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


ROWS = [(n, text_of(n)) for n in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, label_rows[0], (None, 1), (9001, 0), (9004, 0), (9005, None)],
    )
    return fit_toxicity_model(
        add_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS)),
        add_conflicting_columns(labels),
    )


def to_sparse_vector(dense):
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_index_returns_exact_top_k_and_breaks_ties_by_position(k):
    rng = np.random.default_rng(k)
    # Small integer weights avoid floating-point error and produce frequent ties.
    dense = rng.integers(1, 4, (2100, 40)) * (rng.random((2100, 40)) < 0.1) * 1.0
    index = BlockMaxIndex(list(map(to_sparse_vector, dense[100:])), 40, block_size=8)
    for query in dense[:100]:
        scores = dense[100:] @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        result = index.nearest(to_sparse_vector(query), k)
        assert result.examples.tolist() == expected.tolist()
        assert result.similarities.tolist() == scores[expected].tolist()


def test_index_prunes_blocks_that_cannot_reach_top_k():
    examples = [
        SparseVector(np.array([0]), np.array([weight]))
        for weight in np.linspace(0.1, 1, 6400)
    ]
    result = BlockMaxIndex(examples, 1).nearest(
        SparseVector(np.array([0]), np.array([1.0])), 3
    )
    assert (result.examples.tolist(), result.blocks_read) == ([6399, 6398, 6397], 2)


def test_held_out_scores_are_accurate_calibrated_and_explained(spark, model):
    scored = score_toxicity(documents(spark, ROWS[400:]), model).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored)
    assert np.mean([row.score for row in scored]) == pytest.approx(0.2, abs=0.02)
    for row in (row for row in scored if row.score >= 0.7):
        similarities = [neighbour.similarity for neighbour in row.neighbours]
        assert len(similarities) == 10 and similarities == sorted(
            similarities, reverse=True
        )
        assert all(
            neighbour.example < 400 and neighbour.label == 1
            for neighbour in row.neighbours
        )
        assert row.terms[0].rstrip("*") in " ".join(INSULTS).lower()


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    toxic_suffix_row = (1, generate_prose(1, 100_000) + " snarkles fozzwit" * 1000)
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row, ROWS[0]]), "score", "terms"
    )
    scored = score_toxicity(docs, model)
    assert_conflicting_columns_preserved(scored)
    assert scored.filter("score BETWEEN 0 AND 0.1").count() == len(EDGE_CASE_ROWS)
    rows_by_text = index_by_key(
        scored.select("text", "score", "neighbours").distinct(), "text"
    )
    assert (
        rows_by_text[None][1:] == rows_by_text[""][1:]
        and rows_by_text[None].neighbours == []
    )
    assert rows_by_text[toxic_suffix_row[1]].score >= 0.7
    assert rows_by_text[ROWS[0][1]].neighbours[0].similarity == pytest.approx(1)
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_handles_empty_or_single_class_training_set(spark):
    docs = documents(spark, ROWS[:20])
    non_toxic_labels = create_df(spark, LABELS_SCHEMA, [(n, 0) for n in range(18)])
    for train_df, expected in ((docs.limit(0), 0.5), (docs, 1 / 20)):
        scored = score_toxicity(docs, fit_toxicity_model(train_df, non_toxic_labels))
        assert [row.score for row in scored.collect()] == pytest.approx(
            [expected] * 20, abs=1e-3
        )
