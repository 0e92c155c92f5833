"""Feature hashing and bounded-size count tables for discrete features.

Each feature value is hashed to one of a fixed number of slots, so a model can be broadcast
regardless of cardinality and scoring needs no shuffle. Colliding values share their counts, so each
model takes a ``slot_count``, which should be well above the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.session import checkpoint

DEFAULT_SLOT_COUNT = 2**20


def hash_feature(slot_count: int, feature: str, *values: Column) -> Column:
    """Hash a feature value, or a combination of values, to a slot. Null is a distinct value."""
    hashed = F.xxhash64(F.lit(feature), *values, *(value.isNull() for value in values))
    return F.pmod(hashed, F.lit(slot_count))


def log_scale_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Bucket a number on a signed logarithmic scale, with a separate bucket for 0."""
    bucket = F.ceil(F.log2(1 + F.abs(value.cast("double"))) * steps_per_doubling)
    return F.when(value < 0, -bucket).otherwise(bucket)


def count_slots(df: DataFrame, slots: Iterable[Column], weight: str) -> DataFrame:
    """Sum ``weight`` per ``_slot`` as ``_count``, returning at most one row per slot."""
    exploded_df = df.select(F.explode(F.array(*slots)).alias("_slot"), weight)
    return checkpoint(exploded_df.groupBy("_slot").agg(F.sum(weight).alias("_count")))


def join_slot_counts(
    df: DataFrame, counts: DataFrame, slots: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in ``slots`` with its count from ``count_slots``, or 0 if unseen."""
    broadcast_counts = F.broadcast(counts)
    for name, slot in slots.items():
        df = (
            df.withColumn("_slot", slot)
            .join(broadcast_counts, "_slot", "left")
            .withColumn(name, F.coalesce("_count", F.lit(0)))
            .drop("_slot", "_count")
        )
    return df
