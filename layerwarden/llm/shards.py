"""Request/reply messaging between document blocks and the shards of a corpus-wide counter.

A message batches everything one block sends to one shard into a single row. In a very large corpus
there are more shards than items per block, so these messages would be nearly empty. In that case
blocks address ranges of shards instead, and a relay merges the messages from many blocks before
partitioning them by shard. Two levels keep messages well filled for corpora beyond a petabyte.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerwarden.llm.frames import group_count

# Maximum number of destinations per block, and of blocks per relay.
FAN_OUT = 8192

Message = Mapping[str, object]


class MessageFormat:
    """Schema for message rows: ``block``, ``shard`` and the payload fields."""

    def __init__(self, fields: str):
        self.schema = StructType.fromDDL(f"block int, shard int, {fields}")
        self._arrow_schema = to_arrow_schema(self.schema)

    def table(self, messages: Iterable[Message], **sender: pa.Scalar) -> pa.Table:
        header = {name: value.as_py() for name, value in sender.items()}
        return pa.Table.from_pylist(
            [{**msg, **header} for msg in messages], self._arrow_schema
        )


class ShardLayout(NamedTuple):
    """A layout of ``count`` shards, which blocks address in ranges of ``span`` shards."""

    count: int
    span: int = 1

    @classmethod
    def holding(
        cls, spark: SparkSession, total: float, per_shard: float
    ) -> ShardLayout:
        min_shards = group_count(spark, total, per_shard)
        span = math.ceil(min_shards / FAN_OUT)
        return cls(span * math.ceil(min_shards / span), span)


def process_shard_messages(
    messages: DataFrame,
    handler: Callable[[list[Message]], Iterable[Message]],
    fields: str,
) -> DataFrame:
    """Apply ``handler`` to each shard's messages. Each reply must set its destination ``block``."""
    reply_format = MessageFormat(fields)
    return messages.groupBy("shard").applyInArrow(
        lambda group: reply_format.table(
            handler(group.to_pylist()), shard=group["shard"][0]
        ),
        reply_format.schema,
    )


class ShardedCounter(Protocol):
    shards: ShardLayout
    MESSAGE_FIELDS: str
    REPLY_FIELDS: str

    def reply(self, messages: list[Message]) -> Iterable[Message]:
        """Return the replies to one shard's messages."""

    def forward(self, messages: list[Message]) -> Iterable[Message]:
        """Merge several blocks' messages to one shard range and partition them by shard."""

    def hand_back(
        self, messages: list[Message], replies: list[Message]
    ) -> Iterable[Message]:
        """Convert replies to forwarded messages into replies to the original ``messages``."""


def query_shards(counter: ShardedCounter, messages: DataFrame) -> DataFrame:
    """Return the replies to ``messages``, routing through relays if they address shard ranges."""
    if counter.shards.span == 1:
        return process_shard_messages(messages, counter.reply, counter.REPLY_FIELDS)
    request_format = MessageFormat(counter.MESSAGE_FIELDS)
    reply_format = MessageFormat(counter.REPLY_FIELDS)

    def group_by_relay() -> GroupedData:
        relay_id = (F.col("block") / FAN_OUT).cast("int")
        return messages.withColumn("relay", relay_id).groupBy("relay", "shard")

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged = counter.forward(requests.sort_by("block").to_pylist())
        return request_format.table(merged, block=requests["relay"][0])

    def route_replies(requests: pa.Table, shard_replies: pa.Table) -> pa.Table:
        block_replies = counter.hand_back(
            requests.sort_by("block").to_pylist(), shard_replies.to_pylist()
        )
        return reply_format.table(block_replies, shard=requests["shard"][0])

    forwarded = group_by_relay().applyInArrow(forward_requests, request_format.schema)
    replies = process_shard_messages(
        forwarded, counter.reply, counter.REPLY_FIELDS
    ).withColumn("range", (F.col("shard") / counter.shards.span).cast("int"))
    cogrouped = group_by_relay().cogroup(replies.groupBy("block", "range"))
    return cogrouped.applyInArrow(route_replies, reply_format.schema)
