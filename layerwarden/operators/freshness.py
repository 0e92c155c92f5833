"""Table freshness and late-arriving data metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, sum_where
from layerwarden.functions.stamps import load_month
from layerwarden.model import TECH, TechnicalColumns
from layerwarden.operators.frames import union_with_label
from layerwarden.session import checkpoint


def build_load_calendar(
    tables: Mapping[str, DataFrame], tech: TechnicalColumns = TECH
) -> DataFrame:
    """Return the row count, job count and days since the last load, per table and day in the
    tables' combined date range."""
    load_date = F.col("load_date")
    load_dfs = {
        name: df.select(col(tech.stamp).cast("date").alias("load_date"), col(tech.job))
        for name, df in tables.items()
    }
    daily_loads = checkpoint(
        union_with_label(load_dfs, "source_table")
        .filter(load_date.isNotNull())
        .groupBy("source_table", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(col(tech.job)).alias("job_count"),
        )
    )
    calendar = (
        daily_loads.agg(F.sequence(F.min(load_date), F.max(load_date)).alias("days"))
        .select(F.explode(F.lit(list(tables))).alias("source_table"), "days")
        .select("source_table", F.explode("days").alias("load_date"))
    )
    table_window = Window.partitionBy("source_table").orderBy(load_date)
    last_load_date = F.max(F.when(F.col("row_count") > 0, load_date)).over(table_window)
    return (
        calendar.join(daily_loads, ["source_table", "load_date"], "left")
        .fillna(0)
        .withColumn("stale_days", F.datediff(load_date, last_load_date))
    )


def profile_late_arrivals(
    df: DataFrame,
    business_date: str,
    group: str,
    late_after_days: int = 3,
    tech: TechnicalColumns = TECH,
) -> DataFrame:
    """Summarize the lag in days from business date to load date, per load month and ``group``.

    The percentiles are exact and are computed from a histogram with one row per lag value.
    """
    lag, row_count = F.col("_lag"), F.col("count")
    histogram = (
        df.select(
            load_month(col(tech.stamp)).alias("load_month"),
            col(group),
            F.datediff(col(tech.stamp).cast("date"), col(business_date)).alias("_lag"),
        )
        .filter(lag.isNotNull())
        .groupBy("load_month", col(group), lag)
        .count()
    )
    cohort_window = Window.partitionBy("load_month", col(group))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_so_far") * 100 >= F.col("_total") * percent, lag))

    return (
        histogram.withColumns(
            {
                "_so_far": F.sum(row_count).over(cohort_window.orderBy(lag)),
                "_total": F.sum(row_count).over(cohort_window),
            }
        )
        .groupBy("load_month", col(group))
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_where(lag < 0, row_count).alias("future_rows"),
            sum_where(lag > late_after_days, row_count).alias("late_rows"),
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
