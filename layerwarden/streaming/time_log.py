"""Permanent streaming state, indexed by time so that each batch reads only recent rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from layerwarden.sources.stored import StoredTable


def make_monotonic_clock(timestamp_type: DataType) -> Callable[[Column], Column]:
    """Return a function mapping timestamps to whole seconds, monotonic in any time zone."""
    if isinstance(timestamp_type, TimestampType):
        return F.unix_seconds
    return lambda ts: (ts - F.lit("0001-01-01").cast("timestamp_ntz")).cast("bigint")


class TimeIndexedLog:
    """Append-only log indexed by the time column ``_filed``.

    Each write's label ends with its maximum time, so reads can prune writes that are entirely older
    than the requested range. Rows within a write are sorted to enable Parquet data skipping.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stored = StoredTable(spark, path)

    def append(self, df: DataFrame, batch_id: int, **side_tables: DataFrame) -> None:
        """Append a batch to the log. Idempotent: a replayed batch ID is ignored."""
        if batch_id not in (written_id for _, written_id, _ in self._writes()):
            (max_time,) = df.agg(F.coalesce(F.max("_filed"), F.lit(0))).first()
            label = f"batch-{batch_id}-until-{max_time}"
            self._stored.record(df.sortWithinPartitions("_filed"), label, **side_tables)

    def since(self, start_time: int | None, before_batch: int) -> list[DataFrame]:
        """Return rows from batches before ``before_batch`` with ``_filed >= start_time``.

        The list holds one DataFrame, or is empty if no write matches or ``start_time`` is None.
        """
        labels = [
            label
            for label, batch_id, max_time in self._writes()
            if start_time is not None
            and batch_id < before_batch
            and max_time >= start_time
        ]
        in_range = F.col("_filed") >= F.lit(start_time)
        return (
            [self._stored.side_table("rows", labels).filter(in_range)] if labels else []
        )

    def _writes(self) -> list[tuple[str, int, int]]:
        parts = (
            (write.label, *write.label.split("-", 3)) for write in self._stored.writes()
        )
        return [
            (label, int(batch_id), int(max_time))
            for label, _, batch_id, _, max_time in parts
        ]
