"""Rank staging rows by outlier score relative to history.

Each row gets discrete features derived from its values and its change from the key's previous
version. History provides each feature value's frequency among rows of the same kind. A feature's
surprisal is the negative logarithm of that frequency, and a row's score is the sum of these, as in
a histogram-based outlier score (HBOS), so every score can be attributed to individual features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import any_null, col, cols
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.models.features import (
    DEFAULT_SLOT_COUNT,
    count_slots,
    log_scale_bucket,
    hash_feature,
    join_slot_counts,
)
from layerwarden.operators.prefilter import filter_possible_matches
from layerwarden.operators.sequences import add_row_numbers
from layerwarden.operators.skew import skew_aware_join
from layerwarden.operators.timeline import versions
from layerwarden.operators.versions import latest_version, get_versionable_rows
from layerwarden.session import materialize


@dataclass(frozen=True)
class OutlierFeatures:
    """The columns used for outlier scoring and how each is encoded as features.

    ``kind`` segments rows into groups with separate baselines. ``categories`` are encoded by value,
    ``amounts`` by magnitude and change in magnitude, ``dates`` by their lag from the load date,
    ``texts`` by length, and ``stable`` columns only by whether they changed.
    """

    kind: str
    categories: Sequence[str] = ()
    amounts: Sequence[str] = ()
    dates: Sequence[str] = ()
    texts: Sequence[str] = ()
    stable: Sequence[str] = ()

    def describe(self, key: Sequence[str], tech: TechnicalColumns) -> dict[str, Column]:
        previous = F.col("_previous")
        load_date = col(tech.stamp).cast("date")
        features = {"missing_key": any_null(key)}
        for name in self.categories:
            features[name] = col(name)
        for name in self.amounts:
            features[name] = log_scale_bucket(col(name))
            features[f"{name}_change"] = log_scale_bucket(col(name)) - log_scale_bucket(
                previous[name]
            )
        for name in self.dates:
            features[f"{name}_lag"] = log_scale_bucket(F.datediff(load_date, col(name)))
        for name in self.texts:
            features[f"{name}_length"] = log_scale_bucket(F.octet_length(col(name)))
        for name in self.stable:
            features[f"{name}_change"] = previous.isNotNull() & ~col(name).eqNullSafe(
                previous[name]
            )
        return features


def rank_outliers(
    history: DataFrame,
    staging: DataFrame,
    key: Sequence[str],
    features: OutlierFeatures,
    tech: TechnicalColumns = TECH,
    slot_count: int = DEFAULT_SLOT_COUNT,
) -> DataFrame:
    """Return every staging row with its 1-based ``outlier_rank``, ``outlier_score`` and
    ``main_reason``, its highest-scoring feature. ``history`` should end before the batch.
    """
    kind = col(features.kind)
    feature_exprs = features.describe(key, tech)
    feature_columns = {f"_trait_{name}": value for name, value in feature_exprs.items()}
    slots = {
        f"_n_{n}": hash_feature(slot_count, n, kind, col(f"_trait_{n}"))
        for n in feature_exprs
    }
    slots["_of_kind"] = hash_feature(slot_count, "_of_kind", kind)
    # Feature combinations have low cardinality, so pre-aggregate by combination.
    combinations = (
        versions(history, key, tech)
        .withColumns(feature_columns)
        .groupBy(kind, *cols(feature_columns))
    )
    counts = count_slots(combinations.count(), slots.values(), weight="count")
    # Each version was counted once per entry of ``slots``.
    version_count = counts.agg(
        F.coalesce(F.sum("_count"), F.lit(0)) / len(slots)
    ).scalar()

    previous = F.struct(*cols([*features.amounts, *features.stable, tech.stamp]))
    filtered_history = filter_possible_matches(
        get_versionable_rows(history, key, tech), staging, key
    )
    latest_df = latest_version(filtered_history, key, tech).select(
        *cols(key), previous.alias("_previous")
    )

    def surprisal(count_col: str, total_col: str) -> Column:
        return F.log(
            (col(total_col) + 2) / (F.least(col(count_col), col(total_col)) + 1)
        )

    feature_scores = {
        name: surprisal(f"_n_{name}", "_of_kind") for name in feature_exprs
    }
    feature_scores[features.kind] = surprisal("_of_kind", "_all")
    contributions = [
        F.struct(score, F.lit(name).alias("name"))
        for name, score in feature_scores.items()
    ]
    features_df = skew_aware_join(staging, latest_df, key).withColumns(
        {**feature_columns, "_all": version_count}
    )
    scored_df = join_slot_counts(features_df, counts, slots).select(
        F.round(sum(feature_scores.values()), 4).alias("outlier_score"),
        F.greatest(*contributions)["name"].alias("main_reason"),
        *cols(staging.columns),
    )
    order_by = [F.desc("outlier_score"), *cols(staging.columns)]
    return add_row_numbers(materialize(scored_df), order_by, "outlier_rank").select(
        "outlier_rank", *cols(scored_df.columns)
    )
