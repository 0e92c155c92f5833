"""Anomaly detection on daily load metrics. Each input is first aggregated to one row per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, cols
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.models.features import log_scale_bucket
from layerwarden.operators.frames import union_all
from layerwarden.operators.sequences import add_running_totals
from layerwarden.session import checkpoint

# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826


def forecast_load_volume(
    df: DataFrame, evaluation_days: int = 28, tech: TechnicalColumns = TECH
) -> DataFrame:
    """Compare row counts of the last ``evaluation_days`` with a forecast fitted on earlier days.

    The forecast is the weekday's median count times a linear trend through the weekly median
    levels, so it is robust to past missed or duplicated loads. ``is_unusual`` flags days below
    half or above twice their ``expected_rows``.
    """
    load_date = F.col("load_date")
    actual_rows = F.col("actual_rows")
    offset = F.col("offset")
    daily_counts = checkpoint(
        df.filter(col(tech.stamp).isNotNull())
        .groupBy(col(tech.stamp).cast("date").alias("load_date"))
        .agg(F.count("*").alias("actual_rows"))
    )
    evaluation_start = F.date_sub(F.max(load_date), evaluation_days - 1)
    calendar = (
        daily_counts.agg(
            evaluation_start.alias("first_judged"),
            F.sequence(
                F.least(F.min(load_date), evaluation_start), F.max(load_date)
            ).alias("days"),
        )
        .select(F.explode("days").alias("load_date"), "first_judged")
        .withColumns(
            {
                "offset": F.datediff(load_date, "first_judged"),
                "weekday": F.weekday(load_date),
            }
        )
        .join(daily_counts, "load_date", "left")
        .fillna(0, "actual_rows")
    )
    # Exclude weeks with no loads, since they carry no information about load volume.
    training_df = checkpoint(
        calendar.filter(offset < 0)
        .withColumn("week", F.floor(offset / 7))
        .withColumn("week_rows", F.sum(actual_rows).over(Window.partitionBy("week")))
        .filter(F.col("week_rows") > 0)
    )
    weekday_medians = training_df.groupBy("weekday").agg(
        F.median(actual_rows).alias("usual")
    )
    trend = (
        training_df.withColumn(
            "usual", F.median(actual_rows).over(Window.partitionBy("weekday"))
        )
        .filter(F.col("usual") > 0)
        .groupBy("week")
        .agg(
            F.median(actual_rows / F.col("usual")).alias("level"),
            F.avg(offset).alias("middle"),
        )
        .agg(
            F.struct(
                F.coalesce(F.regr_intercept("level", "middle"), F.lit(1.0)).alias(
                    "level"
                ),
                F.coalesce(F.regr_slope("level", "middle"), F.lit(0.0)).alias("slope"),
            )
        )
    )
    baseline = F.coalesce("usual", training_df.agg(F.median(actual_rows)).scalar())
    forecast = baseline * (F.col("trend.level") + F.col("trend.slope") * offset)
    expected_rows = F.round(F.greatest(forecast, F.lit(0.0)), 3)
    return (
        calendar.filter(offset >= 0)
        .join(weekday_medians, "weekday", "left")
        .withColumn("trend", trend.scalar())
        .select(
            load_date,
            actual_rows,
            expected_rows.alias("expected_rows"),
            (
                (actual_rows < expected_rows / 2) | (actual_rows > expected_rows * 2)
            ).alias("is_unusual"),
        )
    )


def compute_daily_medians(df: DataFrame, value: Column) -> DataFrame:
    """Return the exact lower ``median`` of the non-null values for each ``load_date``.

    A histogram with buckets 1% wide locates the bucket containing each day's median, so only that
    bucket's values are shuffled and ranked.
    """
    row_count = F.col("count")
    median_rank = F.col("_place")
    bucketed_df = df.select(
        "load_date",
        value.alias("_value"),
        log_scale_bucket(value, steps_per_doubling=64).alias("_band"),
    ).dropna(subset="_value")
    day_window = Window.partitionBy("load_date")
    lower_bucket_count = F.sum(row_count).over(day_window.orderBy("_band")) - row_count
    median_buckets = checkpoint(
        bucketed_df.groupBy("load_date", "_band")
        .count()
        .withColumn(
            "_place",
            F.shiftright(F.sum(row_count).over(day_window) + 1, 1) - lower_bucket_count,
        )
        .filter(median_rank.between(1, row_count))
        .drop("count")
    )
    candidates = (
        bucketed_df.join(F.broadcast(median_buckets), ["load_date", "_band"])
        .groupBy("load_date", "_value", median_rank)
        .count()
    )
    return (
        add_running_totals(
            candidates, ["load_date"], [F.col("_value")], {"_so_far": row_count}
        )
        .filter(F.col("_so_far") >= median_rank)
        .groupBy("load_date")
        .agg(F.min("_value").alias("median"))
    )


def compute_daily_load_metrics(
    df: DataFrame,
    key: Sequence[str],
    nullable: Sequence[str],
    amounts: Sequence[str],
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Return ``metric`` and ``metric_value`` per ``load_date``: ``<column>_null_share`` for the
    ``nullable`` columns, ``median_<column>`` of the absolute ``amounts``, and ``surplus_share``,
    the fraction of rows in excess of one per key and load timestamp."""
    dated_df = df.withColumn("load_date", col(tech.stamp).cast("date")).dropna(
        subset="load_date"
    )
    total_rows = F.sum("_rows")
    share_metrics = (
        dated_df.groupBy("load_date", *cols([*key, tech.stamp]))
        .agg(
            F.count("*").alias("_rows"),
            *(F.count(col(n)).alias(f"_has_{n}") for n in nullable),
        )
        .groupBy("load_date")
        .agg(
            ((total_rows - F.count("*")) / total_rows).alias("surplus_share"),
            *(
                ((total_rows - F.sum(col(f"_has_{n}"))) / total_rows).alias(
                    f"{n}_null_share"
                )
                for n in nullable
            ),
        )
        .unpivot("load_date", None, "metric", "metric_value")
    )
    median_metrics = [
        compute_daily_medians(dated_df, F.abs(col(name))).select(
            "load_date",
            F.lit(f"median_{name}").alias("metric"),
            F.col("median").cast("double").alias("metric_value"),
        )
        for name in amounts
    ]
    return union_all([share_metrics, *median_metrics])


def score_metrics(
    metrics: DataFrame, threshold: float = 5, min_spread: float = 0.005
) -> DataFrame:
    """Add robust z-scores to the output of ``compute_daily_load_metrics``. ``center`` is a metric's
    lower median and ``spread`` its median absolute deviation, floored for near-constant metrics.
    """

    def lower_median(sql: str) -> Column:
        median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {sql})")
        return median.over(Window.partitionBy("metric"))

    mad = lower_median("abs(metric_value - center)")
    return (
        metrics.withColumn("center", lower_median("metric_value"))
        .withColumn("spread", F.greatest(mad, F.lit(min_spread)))
        .withColumn(
            "score",
            (F.col("metric_value") - F.col("center"))
            / (MAD_TO_SIGMA * F.col("spread")),
        )
        .withColumn("is_anomaly", F.abs("score") > threshold)
    )
