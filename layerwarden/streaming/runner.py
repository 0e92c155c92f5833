"""Helpers for starting streaming queries with exactly-once output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from layerwarden.operators.frames import create_empty_df
from layerwarden.session import materialization_scope, override_settings
from layerwarden.sources.stored import UpsertTable

# Use RocksDB because the default state store is on-heap and per-key state outgrows the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each partition opens and checkpoints its own state store in every micro-batch. That overhead is
# wasted on small state, such as one entry per day or time window.
SMALL_STATE_PARTITIONS = 16


@dataclass(frozen=True)
class StreamOutput:
    """Base path for a job's checkpoints and tables, plus its trigger interval.

    If ``every`` is set (e.g. '1 minute'), the job runs until stopped. Otherwise it processes the
    available data and terminates.
    """

    path: str
    every: str | None = None

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"


class Readable(Protocol):
    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return create_empty_df(stream_df.sparkSession, stream_df.schema)


@dataclass(frozen=True)
class StreamJob:
    """Running queries, their result table, and the initial result before the first batch."""

    queries: Sequence[StreamingQuery]
    result: Readable
    initial: Callable[[], DataFrame]

    def read(self) -> DataFrame:
        """Return the result table, or the initial result if nothing has been written yet."""
        return self.result.read() if self.result.exists() else self.initial()

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the stored result."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _get_state_store_settings(spark: SparkSession, small_state: bool) -> dict[str, str]:
    """Apply defaults to unset state store settings and cap shuffle partitions for small state."""
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_DEFAULTS.items()
    }
    if small_state:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        settings["spark.sql.shuffle.partitions"] = str(
            min(partitions, SMALL_STATE_PARTITIONS)
        )
    return settings


def _start_query(
    writer: DataStreamWriter, output: StreamOutput, name: str
) -> StreamingQuery:
    trigger = (
        {"processingTime": output.every} if output.every else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=output.folder(f"_{name}"))


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: StreamOutput,
    mode: str = "append",
    small_state: bool = False,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch. A batch ID may be replayed after a restart."""
    spark = stream_df.sparkSession

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with materialization_scope(spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_with_cleanup)
    # The query copies the session config at startup, so a temporary override is enough.
    with override_settings(spark, _get_state_store_settings(spark, small_state)):
        return _start_query(writer, output, "checkpoint")


def discard_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, as Spark only commits state for executed batches."""
    batch_df.write.format("noop").mode("append").save()


def start_upsert_stream(
    aggregate_df: DataFrame,
    key_columns: Sequence[str],
    output: StreamOutput,
    delete_where: Column | None = None,
    quarantine: DataFrame | None = None,
    small_state: bool = False,
) -> StreamJob:
    """Upsert a streaming aggregate into the ``result`` table, writing only changed keys.

    Rows in ``quarantine`` are written as Parquet to the ``quarantine`` directory.
    """
    spark = aggregate_df.sparkSession
    table = UpsertTable(spark, output.folder("result"), key_columns)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            discard_batch(updates_df)
        else:
            table.upsert(updates_df, batch_id, delete_where)

    queries = [
        start_foreach_batch(aggregate_df, upsert_batch, output, "update", small_state)
    ]
    if quarantine is not None:
        writer = quarantine.writeStream.format("parquet").options(
            path=output.folder("quarantine")
        )
        queries.append(_start_query(writer, output, "quarantine_checkpoint"))
    return StreamJob(queries, table, lambda: create_empty_batch(aggregate_df))
