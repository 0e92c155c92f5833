"""Shared classifier utilities: bounded sampling of labelled texts and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.llm.frames import broadcast_if_small, text_of


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for the rows of up to ``max_examples`` labelled ids.

    Ids are sampled deterministically by hash from those present in ``docs``. Null ids, labels other
    than 0 and 1, and ids with conflicting labels are excluded.
    """
    doc_id = col(id_column).alias("id")
    label = col(label_column).cast("int").alias("label")
    sampled_labels = (
        labels.select(doc_id, label)
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select(doc_id).distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
        .select("id", "label")
    )
    texts = docs.select(doc_id, F.make_valid_utf8(text_of(text_column)).alias("text"))
    return texts.join(broadcast_if_small(sampled_labels), "id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l1: float = 0.0, steps: int = 3000
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression and return its intercept and weights.

    Minimises the mean log loss plus ``l1`` times the weights' L1 norm using accelerated proximal
    gradient descent. Labels are smoothed as in Platt scaling, which keeps the coefficients finite
    when the classes are separable or one is missing. Empty input returns all zeros.
    """
    if not len(labels):
        return 0.0, np.zeros(features.shape[1])
    positives = labels.sum()
    negatives = len(labels) - positives
    smoothed_labels = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    unique_rows, row_indices, counts = np.unique(
        features, axis=0, return_inverse=True, return_counts=True
    )
    row_weights = counts / len(labels)
    targets = np.bincount(row_indices, smoothed_labels) / counts
    feature_means = row_weights @ unique_rows
    design = np.column_stack([np.ones(len(unique_rows)), unique_rows - feature_means])
    step_size = 4 / np.linalg.eigvalsh(design.T @ (design * row_weights[:, None]))[-1]
    shrinkage = np.append(0, np.full(len(feature_means), step_size * l1))

    coefs = lookahead = np.zeros(design.shape[1])
    for step in range(steps):
        next_coefs = lookahead - step_size * (
            (row_weights * (sigmoid(design @ lookahead) - targets)) @ design
        )
        next_coefs = np.sign(next_coefs) * np.maximum(np.abs(next_coefs) - shrinkage, 0)
        coefs, lookahead = next_coefs, next_coefs + step / (step + 3) * (
            next_coefs - coefs
        )
    return float(coefs[0] - feature_means @ coefs[1:]), coefs[1:]
