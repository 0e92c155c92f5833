"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Terms are lowercased
words and their stems, which cover inflections unseen in training. Only terms associated with the
toxic label are used as features, because with the full vocabulary neighbours would match on topic
rather than tone. An extra feature counts all words, so similarity also reflects toxic term density.

Votes are weighted by squared similarity and calibrated to probabilities with Platt scaling. The
calibration is fitted on out-of-fold predictions, with each fold held out from both feature
selection and the index that scores it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.llm import arrays
from layerwarden.llm.block_max import BlockMaxIndex, SparseVector
from layerwarden.llm.frames import text_of, with_derived_columns
from layerwarden.llm.learning import fit_logistic, sample_labelled_docs, sigmoid
from layerwarden.llm.tokens import text_udf, tokenize
from layerwarden.session import materialize, materialization_scope

_STEM_LENGTHS = (4, 6)
_FOLDS = 8
_EVIDENCE_TERMS = 5

# Wildcard term that matches every word, and the fixed weight used in place of its IDF.
_ANY_WORD, _ANY_WORD_WEIGHT = "*", 0.3

# Weight of an extra non-toxic vote, which keeps weak similarities from producing high scores.
_SMOOTHING_WEIGHT = 0.5


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, list[SparseVector]]:
    """Return the vocabulary (by default all terms in the batch) and each text's term counts."""
    tokens = tokenize(texts)
    words = pc.utf8_lower(tokens.distinct)
    stems = (
        pc.utf8_slice_codeunits(words, 0, length) for length in (0, *_STEM_LENGTHS)
    )
    word_forms = [
        words,
        *(pc.binary_join_element_wise(stem, _ANY_WORD, "") for stem in stems),
    ]
    if vocabulary is None:
        vocabulary = pc.unique(pa.concat_arrays(word_forms))
    pairs = []
    for terms in word_forms:
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
        in_vocabulary = term_ids >= 0
        pairs.append(tokens.texts[in_vocabulary] << 32 | term_ids[in_vocabulary])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(1, len(texts)) << 32)
    terms_and_counts = np.split(pairs & 0xFFFFFFFF, bounds), np.split(counts, bounds)
    return vocabulary, list(map(SparseVector, *terms_and_counts))


class Example(NamedTuple):
    id: object
    label: int
    counts: SparseVector


class KnnClassifier:
    """A similarity-weighted k-nearest-neighbours classifier over labelled examples.

    Term 0 is the wildcard term, and terms with an ``idf`` of 0 are ignored.
    """

    def __init__(self, examples: Sequence[Example], idf: np.ndarray, neighbours: int):
        self._idf, self._neighbours = idf, neighbours
        entries = [(self.vector(example.counts), example) for example in examples]
        entries = [
            (vector, example) for vector, example in entries if len(vector.terms)
        ]
        entries.sort(
            key=lambda entry: entry[0].terms[np.argsort(-entry[0].weights)].tolist()
        )
        self.ids = [example.id for _, example in entries]
        self.labels = np.array([example.label for _, example in entries], np.int8)
        self._index = BlockMaxIndex([vector for vector, _ in entries], len(idf))

    def vector(self, counts: SparseVector) -> SparseVector:
        """Return the L2-normalized sqrt(TF) * IDF vector, which is empty if no term is informative."""
        weights = np.sqrt(counts.weights) * self._idf[counts.terms]
        mask = (weights > 0) & weights[1:].any()
        return SparseVector(
            counts.terms[mask], weights[mask] / np.sqrt(weights @ weights)
        )

    def vote(self, vector: SparseVector) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the weighted fraction of toxic votes, the neighbour indices and their similarities."""
        if not len(vector.terms):
            return 0.0, np.zeros(0, int), np.zeros(0)
        neighbour_indices, similarities, _ = self._index.nearest(
            vector, self._neighbours
        )
        weights = similarities**2
        toxic_fraction = (
            weights
            @ self.labels[neighbour_indices]
            / (weights.sum() + _SMOOTHING_WEIGHT)
        )
        return toxic_fraction, neighbour_indices, similarities


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: tuple[str, ...]
    jury: KnnClassifier
    intercept: float
    slope: float
    id_type: str

    def judge(self, texts: pa.Array) -> list[tuple[float, list[str], list[tuple]]]:
        """Return the score, top-weighted terms and nearest neighbours of each text."""
        predictions = []
        for counts in _count_terms(texts, pa.array(self.vocabulary, pa.string()))[1]:
            vector = self.jury.vector(counts)
            toxic_fraction, neighbour_indices, similarities = self.jury.vote(vector)
            ranked_terms = vector.terms[np.argsort(-vector.weights, kind="stable")]
            top_terms = ranked_terms[ranked_terms > 0][:_EVIDENCE_TERMS]
            ids = [self.jury.ids[index] for index in neighbour_indices]
            predictions.append(
                (
                    sigmoid(self.intercept + self.slope * toxic_fraction),
                    [self.vocabulary[term] for term in top_terms],
                    list(
                        zip(
                            ids,
                            self.jury.labels[neighbour_indices].tolist(),
                            similarities.tolist(),
                        )
                    ),
                )
            )
        return predictions


def _g_statistic(
    toxic_count: Column, non_toxic_count: Column, total_toxic: int, total_non_toxic: int
) -> Column:
    """Return a term's G statistic, or 0 unless it is over twice as common in toxic examples."""

    def log_likelihood(successes: Column, trials: int) -> Column:
        summands = (
            n * F.log(n / F.lit(max(trials, 1)))
            for n in (successes, trials - successes)
        )
        return sum(F.coalesce(summand, F.lit(0.0)) for summand in summands)

    per_class_ll = log_likelihood(toxic_count, total_toxic) + log_likelihood(
        non_toxic_count, total_non_toxic
    )
    pooled_ll = log_likelihood(
        toxic_count + non_toxic_count, total_toxic + total_non_toxic
    )
    is_overrepresented = (
        toxic_count * total_non_toxic > 2 * non_toxic_count * total_toxic
    )
    return F.when(is_overrepresented, 2 * (per_class_ll - pooled_ll)).otherwise(0.0)


def _select_informative_terms(
    examples: DataFrame, min_evidence: float, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the vocabulary and a feature mask per held-out fold, plus a final mask for all data."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        vocabulary, counts = _count_terms(texts, None)
        offsets = arrays.lengths_to_offsets([len(vector.terms) for vector in counts])
        terms = vocabulary.take(np.concatenate([vector.terms for vector in counts]))
        return pa.ListArray.from_arrays(offsets, terms)

    count_exprs = {
        f"{name}_without_{fold}": F.count_if(
            (F.col("label") == label) & (F.col("fold") != fold)
        )
        for fold in range(_FOLDS + 1)
        for name, label in (("toxic", 1), ("harmless", 0))
    }
    count_exprs = [expr.alias(name) for name, expr in count_exprs.items()]
    totals = examples.agg(*count_exprs).first()
    column_pairs = [
        (f"toxic_without_{fold}", f"harmless_without_{fold}")
        for fold in range(_FOLDS + 1)
    ]
    g_scores = F.array(
        *(
            _g_statistic(F.col(a), F.col(b), totals[a], totals[b])
            for a, b in column_pairs
        )
    )
    rows = (
        examples.withColumn(
            "terms", text_udf(extract_terms, "array<string>")(F.col("text"))
        )
        .select("label", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .select("term", g_scores.alias("evidence"))
        .filter(F.array_max("evidence") >= min_evidence)
        .orderBy(F.desc(F.array_max("evidence")), "term")
        .limit(max_terms)
        .collect()
    )
    g_scores = np.array([[np.inf] * (_FOLDS + 1), *(row.evidence for row in rows)])
    return [_ANY_WORD, *(row.term for row in rows)], g_scores.T >= min_evidence


def _term_count_vector(vocabulary: Sequence[str], text: Column) -> Column:
    terms = pa.array(vocabulary, pa.string())
    return_type = "struct<terms: array<bigint>, counts: array<bigint>>"
    return text_udf(lambda texts: _count_terms(texts, terms)[1], return_type)(text)


def _compute_idf(
    docs: DataFrame, text: Column, vocabulary: Sequence[str]
) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents containing at least one word."""
    doc_frequencies = dict(
        docs.select(_term_count_vector(vocabulary, text).alias("counts"))
        .select(F.explode("counts.terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    counts = np.array([doc_frequencies.get(term, 0) for term in range(len(vocabulary))])
    return np.append(_ANY_WORD_WEIGHT, 1 + np.log((1 + counts[0]) / (1 + counts[1:])))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    neighbours: int = 10,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    min_evidence: float = 15.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents whose id is labelled 1 (toxic) or 0 in ``labels``.

    Model size is bounded by ``max_examples`` labelled ids and ``max_terms`` terms; document
    frequencies are computed over all of ``docs``. A term is selected only if it is more than twice
    as common in toxic examples as in others and has a G statistic of at least ``min_evidence``.

    Examples are deduplicated. Null ids and null or conflicting labels are ignored. With no
    examples the model scores every text 0.5, and with a single class it predicts that class.
    """
    with materialization_scope(docs.sparkSession):
        sample = materialize(
            sample_labelled_docs(
                docs, labels, label_column, max_examples, id_column, text_column
            )
            .groupBy("text", "label")
            .agg(F.min("id").alias("id"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
        )
        vocabulary, feature_masks = _select_informative_terms(
            sample, min_evidence, max_terms
        )
        vectorized = sample.withColumns(
            {
                "counts": _term_count_vector(vocabulary, F.col("text")),
                "text": F.xxhash64("text"),
            }
        )
        rows = vectorized.orderBy("text", "label").limit(max_examples).collect()
    idf = _compute_idf(docs, F.make_valid_utf8(text_of(text_column)), vocabulary)
    examples = [
        (
            row.fold,
            Example(
                row.id, row.label, SparseVector(*(np.array(v, int) for v in row.counts))
            ),
        )
        for row in rows
    ]

    raw_scores, true_labels = [], []
    for held_out in range(_FOLDS):
        train_examples = [example for fold, example in examples if fold != held_out]
        classifier = KnnClassifier(
            train_examples, idf * feature_masks[held_out], neighbours
        )
        for example in (example for fold, example in examples if fold == held_out):
            raw_scores.append(classifier.vote(classifier.vector(example.counts))[0])
            true_labels.append(example.label)
    intercept, (slope,) = fit_logistic(
        np.array(raw_scores).reshape(-1, 1), np.array(true_labels)
    )
    classifier = KnnClassifier(
        [example for _, example in examples], idf * feature_masks[_FOLDS], neighbours
    )
    id_type = sample.schema["id"].dataType.simpleString()
    return ToxicityModel(
        tuple(vocabulary), classifier, intercept, float(slope), id_type
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic, along with the text's
    top-weighted ``terms`` and its labelled ``neighbours``, nearest first.

    No shuffle is required. The result depends only on the text and ties between neighbours are
    broken deterministically, so duplicate rows get the same result. Texts with no informative
    terms, including null and empty ones, have no neighbours and score the base rate of toxicity
    among such examples. Other columns pass through unless an output column has the same name, and
    empty input produces empty output.
    """
    neighbour_type = f"struct<example: {model.id_type}, label: int, similarity: double>"
    fields = {
        "score": "double",
        "terms": "array<string>",
        "neighbours": f"array<{neighbour_type}>",
    }
    predict_udf = text_udf(
        model.judge, f"struct<{', '.join(map(': '.join, fields.items()))}>"
    )
    return with_derived_columns(
        docs,
        predict_udf(F.make_valid_utf8(text_of(text_column))),
        lambda prediction: {name: prediction[name] for name in fields},
    )
