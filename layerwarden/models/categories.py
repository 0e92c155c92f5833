"""Predict a categorical column from other columns to impute missing labels and flag suspect ones.

The model is naive Bayes over discrete features. Rows are assigned to folds by key, and each fold is
predicted from the counts of the other folds, which prevents label leakage. Because the model
consists only of counts, all folds are fitted in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, cols, first_matching_label, sum_where
from layerwarden.functions.hashing import key_bucket
from layerwarden.models.features import hash_feature
from layerwarden.session import checkpoint

# Every row maps to this slot, so it holds the class counts for the prior.
PRIOR_SLOT = -1
# Pseudo-count added to every feature value, distributed according to the class prior. It keeps
# rare values from being treated as strong evidence.
SMOOTHING_ROWS = 10


def _fit_slot_weights(
    labelled_df: DataFrame,
    slots: Sequence[Column],
    classes: Sequence[str],
    num_folds: int,
) -> DataFrame:
    """Compute each class's log-score weight per ``_slot`` and held-out ``_fold``."""
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("_fold")
    )
    counts = checkpoint(
        labelled_df.select(F.explode(F.array(*slots)).alias("_slot"), "_fold", "_label")
        .groupBy("_slot", "_fold", "_label")
        .count()
        .select("_slot", F.explode(other_folds).alias("_fold"), "_label", "count")
        .groupBy("_slot", "_fold")
        .agg(
            F.array(
                *(sum_where(F.col("_label") == c, F.col("count")) for c in classes)
            ).alias("n"),
            F.sum("count").alias("total"),
        )
    )
    is_prior = F.col("_slot") == PRIOR_SLOT
    total = F.col("total")
    priors = counts.filter(is_prior).select(
        "_fold",
        F.transform("n", lambda n: (n + 1) / (total + len(classes))).alias("prior"),
    )

    def compute_log_weight(n: Column, prior: Column) -> Column:
        posterior = (n + SMOOTHING_ROWS * prior) / (total + SMOOTHING_ROWS)
        return F.log(F.when(is_prior, prior).otherwise(posterior / prior))

    return checkpoint(
        counts.join(F.broadcast(priors), "_fold").select(
            "_slot",
            "_fold",
            F.zip_with("n", "prior", compute_log_weight).alias("_weights"),
        )
    )


def predict_category(
    df: DataFrame,
    key_columns: Sequence[str],
    label: str,
    classes: Sequence[str],
    features: Mapping[str, Column],
    num_folds: int = 5,
    suspect_threshold: float = 0.9,
    slot_count: int = 2**16,
) -> DataFrame:
    """Return each row's key, label, ``predicted_<label>``, ``confidence`` and ``is_suspect``.

    Only rows whose label is in ``classes`` are used for training or can be flagged as suspect. The
    broadcast model has at most ``slot_count`` rows per fold.
    """
    if len(classes) < 2 or num_folds < 2:
        raise ValueError("at least two classes and two folds are needed")
    slots = [F.lit(PRIOR_SLOT).cast("bigint")]
    slots += [hash_feature(slot_count, name, value) for name, value in features.items()]
    is_labelled = F.coalesce(col(label).isin(list(classes)), F.lit(False))
    scored = df.withColumns(
        {"_fold": key_bucket(key_columns, num_folds), "_label": col(label)}
    )
    model = F.broadcast(
        _fit_slot_weights(scored.filter(is_labelled), slots, classes, num_folds)
    )

    for slot_index, slot in enumerate(slots):
        scored = (
            scored.withColumn("_slot", slot)
            .join(model, ["_slot", "_fold"], "left")
            .withColumnRenamed("_weights", f"_weights_{slot_index}")
        )
    weights = [F.col(f"_weights_{slot_index}") for slot_index in range(len(slots))]
    score_exprs = {
        f"_score_{class_index}": sum(
            F.coalesce(weight[class_index], F.lit(0.0)) for weight in weights
        )
        for class_index in range(len(classes))
    }
    scores = cols(score_exprs)
    max_score = F.greatest(*scores)
    predicted = first_matching_label(
        {name: score == max_score for name, score in zip(classes, scores)}
    )
    confidence = 1 / sum(F.exp(score - max_score) for score in scores)
    is_suspect = (
        is_labelled & (predicted != col(label)) & (confidence >= suspect_threshold)
    )
    return scored.withColumns(score_exprs).select(
        *cols([*key_columns, label]),
        predicted.alias(f"predicted_{label}"),
        confidence.alias("confidence"),
        is_suspect.alias("is_suspect"),
    )


def build_accuracy_report(
    predictions: DataFrame, label: str, classes: Sequence[str]
) -> DataFrame:
    """Return one row with ``labelled_rows``, the held-out ``accuracy``, and the
    ``baseline_accuracy`` of always predicting the majority class."""
    class_counts = (
        predictions.filter(col(label).isin(list(classes)))
        .groupBy(col(label))
        .agg(
            F.count("*").alias("size"),
            F.count_if(col(label) == col(f"predicted_{label}")).alias("right"),
        )
    )
    return class_counts.agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("labelled_rows"),
        (F.sum("right") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("baseline_accuracy"),
    )
