"""Table-level checks: row counts, load dates, duplicate keys and key distribution.

Unless noted otherwise, values are compared exactly and nulls are grouped together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, cols, sum_where, count_by_class
from layerwarden.functions.hashing import (
    key_bucket,
    key_text,
    portable_bucket,
    row_digest,
)
from layerwarden.functions.labels import segmentation_label
from layerwarden.functions.stamps import load_date
from layerwarden.functions.text import normalize_homoglyphs
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import (
    create_names_df,
    row_count_subquery,
    union_with_label,
)
from layerwarden.operators.prefilter import filter_possible_matches
from layerwarden.operators.skew import skew_aware_join
from layerwarden.session import materialize

# Default number of hash buckets (one per cluster node) used to evaluate segmentation.
DEFAULT_BUCKETS = 8


def summarize_load(
    df: DataFrame,
    timestamp_col: str | None = TECH.stamp,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return one row with ``row_count`` and the latest load date, ``max_ts``.

    ``max_ts`` is null if ``df`` is empty or ``timestamp_col`` is None. A precomputed ``profile``
    avoids scanning ``df`` if it contains the required metrics.
    """
    required_metrics = (
        {"row_count", "null_count", "latest_date"} if timestamp_col else {"row_count"}
    )
    null_date = F.lit(None).cast("date")
    if profile is None or not required_metrics <= set(profile.columns):
        max_load_date = (
            F.max(load_date(col(timestamp_col))) if timestamp_col else null_date
        )
        return df.agg(F.count("*").alias("row_count"), max_load_date.alias("max_ts"))
    column_max_date = F.greatest(
        "latest_date", F.when(F.col("null_count") > 0, load_date(null_date))
    )
    max_load_date = (
        F.max(F.when(F.col("column_name") == timestamp_col, column_max_date))
        if timestamp_col
        else null_date
    )
    return profile.agg(
        F.max("row_count").alias("row_count"), max_load_date.alias("max_ts")
    )


def check_empty(df: DataFrame) -> DataFrame:
    """Return one row with ``is_empty``. Each task stops after its first row."""
    return df.limit(1).agg((F.count("*") == 0).alias("is_empty"))


def count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key value with its row count, ``_rows``."""
    return df.groupBy(*cols(key)).agg(F.count("*").alias("_rows"))


def get_duplicate_key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``count_rows_per_key`` results for keys that occur more than once."""
    return count_rows_per_key(df, key).filter(F.col("_rows") > 1)


def count_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with ``pk_doubles``, the number of duplicated keys (not of extra rows)."""
    return count_rows_per_key(df, key).agg(
        F.count_if(F.col("_rows") > 1).alias("pk_doubles")
    )


def count_business_keys(df: DataFrame, business_key: Sequence[str]) -> DataFrame:
    """Return one row with ``bk_counts``, the exact distinct key count, including deleted keys."""
    return count_rows_per_key(df, business_key).agg(F.count("*").alias("bk_counts"))


def _count_rows_per_bucket(
    df: DataFrame, key: Sequence[str], buckets: int
) -> DataFrame:
    return df.groupBy(key_bucket(key, buckets).alias("bucket_no")).agg(
        F.count("*").alias("bucket_rows")
    )


def compute_key_distribution(
    df: DataFrame, key: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the row distribution when segmented by ``key``, one row per non-empty bucket."""
    return (
        _count_rows_per_bucket(df, key, buckets)
        .agg(
            F.collect_list(F.struct("*")).alias("sizes"),
            F.sum("bucket_rows").alias("total_rows"),
        )
        .select(F.inline("sizes"), "total_rows")
        .withColumn("row_percent", 100 * F.col("bucket_rows") / F.col("total_rows"))
    )


def segmentation(
    df: DataFrame, key: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return one row with ``segmentation``, the distinct per-bucket shares of rows.

    A few similar values indicate no skew.
    """
    return _count_rows_per_bucket(df, key, buckets).agg(
        segmentation_label(F.col("bucket_rows")).alias("segmentation")
    )


def summarize_keys(
    df: DataFrame,
    key: Sequence[str],
    business_key: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Compute ``pk_doubles``, ``bk_counts`` and ``segmentation`` in one scan of the key columns.

    ``business_key`` must be a non-empty subset of ``key``.
    """
    key_counts = count_rows_per_key(df, key).withColumn(
        "_bucket", key_bucket(key, buckets)
    )
    bucket_cols = [F.col("_bucket")]
    business_key_cols = cols(business_key)
    grouped_df = key_counts.groupingSets(
        [bucket_cols, business_key_cols], *bucket_cols, *business_key_cols
    ).agg(
        F.sum("_rows").alias("_size"), F.count_if(F.col("_rows") > 1).alias("_doubles")
    )
    is_bucket = F.col("_bucket").isNotNull()
    return grouped_df.agg(
        sum_where(is_bucket, F.col("_doubles")).alias("pk_doubles"),
        F.count_if(~is_bucket).alias("bk_counts"),
        segmentation_label(F.when(is_bucket, F.col("_size"))).alias("segmentation"),
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with ``row_count`` and ``variant_count``.

    One variant means exact duplicates; more than one means conflicting rows. Keys are counted
    first so that full rows are shuffled only for potential duplicates.
    """
    candidates_df = filter_possible_matches(df, get_duplicate_key_counts(df, key), key)
    variants_df = candidates_df.groupBy(*cols(df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return (
        variants_df.groupBy(*cols(key))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("row_count") > 1)
    )


def summarize_key_skew(
    df: DataFrame, candidates: Sequence[Sequence[str]], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Compare the skew of candidate segmentation keys in one scan, using a cross-engine hash."""
    names = [",".join(key) for key in candidates]
    key_strings = df.select(
        *(key_text(key).alias(name) for key, name in zip(candidates, names))
    )
    key_counts = count_rows_per_key(
        key_strings.unpivot([], None, "candidate", "text"), ["candidate", "text"]
    )
    bucket_stats = key_counts.groupBy(
        "candidate", portable_bucket(F.col("text"), buckets)
    ).agg(
        F.count("*").alias("keys"),
        F.max("_rows").alias("heaviest"),
        F.sum("_rows").alias("size"),
    )
    summary = bucket_stats.groupBy("candidate").agg(
        F.sum("keys").alias("key_count"),
        F.max("heaviest").alias("heaviest_key_rows"),
        F.count("*").alias("occupied_buckets"),
        F.max("size").alias("fullest_bucket_rows"),
        segmentation_label(F.col("size")).alias("segmentation"),
    )
    candidates_df = create_names_df(df.sparkSession, names, "candidate")
    return candidates_df.join(summary, "candidate", "left").fillna(0)


def find_hot_business_keys(
    df: DataFrame, key: Sequence[str], top_n: int, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the ``top_n`` keys by row count.

    Distinct load timestamps and load days are counted only for those keys.
    """
    hot_keys = (
        count_rows_per_key(df, key)
        .orderBy(F.desc("_rows"), *cols(key))
        .limit(top_n)
        .select(F.struct(*cols(key)).alias("_key"))
    )
    hot_key_rows = df.join(
        F.broadcast(hot_keys), F.struct(*cols(key)) == F.col("_key"), "left_semi"
    )
    load_ts = col(tech.stamp)
    sort_order = [F.desc("row_count"), *cols(key)]
    return (
        count_rows_per_key(hot_key_rows, [*key, tech.stamp])
        .groupBy(*cols(key))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count(load_ts).alias("stamp_count"),
            F.count_distinct(load_ts.cast("date")).alias("load_days"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("heat_rank"), "*"
        )
        .withColumn("row_share", F.col("row_count") / row_count_subquery(df))
    )


def find_duplicate_records(
    df: DataFrame, report_columns: Sequence[str], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Find groups of rows that are identical in all business columns, for tables without a key.

    ``report_columns`` identify each group in the output.
    """
    load_ts = col(tech.stamp)
    hashed_df = df.select(
        *cols(report_columns),
        row_digest(tech.business_columns(df)).alias("_digest"),
        load_ts,
    )
    return (
        hashed_df.groupBy(*cols(report_columns), "_digest")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(load_ts).alias("load_count"),
            F.min(load_ts).alias("first_ts"),
            F.max(load_ts).alias("last_ts"),
        )
        .filter(F.col("row_count") > 1)
        .drop("_digest")
    )


def find_near_duplicate_keys(
    layers: Mapping[str, DataFrame], key_col: str
) -> DataFrame:
    """Find spellings of a text key that differ only in case, padding or homoglyphs.

    Each row has the normalized key ``folded_code``, its ``spelling_count``, and a ``<layer>_rows``
    count for every table in ``layers``.
    """
    keys_df = union_with_label(
        {name: df.select(col(key_col)) for name, df in layers.items()}, "_layer"
    )
    count_columns = {name: f"{name}_rows" for name in layers}
    spellings_df = materialize(
        keys_df.filter(col(key_col).isNotNull())
        .groupBy(col(key_col))
        .agg(*count_by_class(F.col("_layer"), count_columns))
        .withColumn("folded_code", normalize_homoglyphs(col(key_col)))
    )
    collisions_df = (
        spellings_df.groupBy("folded_code")
        .agg(F.count("*").alias("spelling_count"))
        .filter(F.col("spelling_count") > 1)
    )
    return skew_aware_join(
        spellings_df, collisions_df, ["folded_code"], "inner"
    ).select(col(key_col), "folded_code", "spelling_count", *count_columns.values())
