"""Publish stored ticks or aggregates to a broker."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tickloom.functions.time import floor_div
from tickloom.operators.cutoff import last_closed_window
from tickloom.operators.messages import encode_aggregates, pack_ticks
from tickloom.operators.running import (
    WindowFrame,
    running_min,
    scan_in_blocks,
    time_block,
)
from tickloom.settings import (
    AGGREGATE_TOPIC,
    DEFAULT_WINDOW_CONFIG,
    TICK_TOPIC,
    TICKS_PER_MESSAGE,
    WindowRule,
)
from tickloom.sources.brokers import Broker
from tickloom.sources.topic import Topic
from tickloom.workspace import create_work_folder

MESSAGES_PER_TASK = 2**15


class Outbox:
    """Staged tick messages, partitioned into chunks so a range can be read without a full scan."""

    def __init__(self, messages: DataFrame, per_task: int = MESSAGES_PER_TASK) -> None:
        self._folder = create_work_folder(messages.sparkSession, "outbox")
        self._schema = messages.schema
        self._per_task = per_task
        self._chunk = floor_div(col("message_no"), per_task)
        observation = Observation()
        # Unlike a count, a maximum stays correct if a task reports its metrics twice.
        observed = messages.observe(
            observation, (F.max("message_no") + 1).alias("size")
        )
        chunked = observed.withColumn("chunk", self._chunk)
        chunked.write.parquet(self._folder.path, partitionBy="chunk")
        self.size = observation.get["size"] or 0

    def stretch(self, message_range: range) -> DataFrame:
        """Read the messages in `message_range`, with one sorted partition per chunk."""
        chunks = range(
            message_range[0] // self._per_task, message_range[-1] // self._per_task + 1
        )
        staged = self._read(*(f"{self._folder.path}/chunk={chunk}" for chunk in chunks))
        selected = staged.filter(
            col("message_no").between(message_range[0], message_range[-1])
        )
        partition_id = (self._chunk - chunks[0]).cast("int")
        repartitioned = (
            selected.repartitionById(len(chunks), partition_id)
            if len(chunks) > 1
            else selected.coalesce(1)
        )
        return repartitioned.sortWithinPartitions("message_no")

    def safe_stretches(self, rule: WindowRule) -> Iterator[range]:
        """Yield consecutive message ranges whose tasks can interleave without making ticks late.

        Order matters only around a message that closes a window. Messages between two such
        boundaries are published in parallel, and the rest one chunk at a time.
        """
        offset = 0
        for parallel_range in [*self._calm_spells(rule), range(self.size, self.size)]:
            while offset < parallel_range.start:
                stop = min(
                    parallel_range.start,
                    (offset // self._per_task + 1) * self._per_task,
                )
                yield range(offset, stop)
                offset = stop
            if parallel_range:
                yield parallel_range
                offset = parallel_range.stop

    def discard(self) -> None:
        self._folder.discard()

    def _calm_spells(self, rule: WindowRule) -> Iterator[range]:
        """Yield the message ranges that close no window and are longer than one chunk."""
        if self.size <= 2 * self._per_task:
            return
        timestamped = (
            self._read(self._folder.path)
            .withColumnRenamed("latest", "ts")
            .dropna(subset="ts")
        )
        boundaries = scan_in_blocks(
            timestamped.groupBy(last_closed_window(rule)).agg(
                F.min("message_no").alias("first")
            ),
            keys=[],
            order=[desc("last_closed")],
            block=-time_block("last_closed", rule.length),
            following=running_min("first", WindowFrame.BEFORE),
        )
        ranges = boundaries.selectExpr(
            "first + 1 AS start", f"ifnull(following, {self.size}) AS stop"
        )
        long_ranges = ranges.filter(f"stop - start > {self._per_task}").orderBy("start")
        yield from (range(*bounds) for bounds in long_ranges.toLocalIterator())

    def _read(self, *paths: str) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


def publish_ticks(
    ticks: DataFrame,
    broker: Broker,
    ticks_per_message: int = TICKS_PER_MESSAGE,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
    per_task: int = MESSAGES_PER_TASK,
) -> Topic:
    """Pack ticks into messages, publish them in feed order, and return the tick topic.

    Tasks publish in parallel only where reordering can't make an aggregator using `rule` drop
    a tick as late.
    """
    topic = broker.topic(TICK_TOPIC)
    outbox = Outbox(pack_ticks(ticks, size=ticks_per_message), per_task)
    for message_range in outbox.safe_stretches(rule):
        topic.publish(outbox.stretch(message_range), f"ticks-{uuid4().hex}")
    outbox.discard()
    return topic


def publish_aggregates(windows: DataFrame, broker: Broker) -> Topic:
    """Publish one message per window, and return the aggregate topic."""
    topic = broker.topic(AGGREGATE_TOPIC)
    topic.publish(encode_aggregates(windows), f"aggregates-{uuid4().hex}")
    return topic
