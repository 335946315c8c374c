"""Redis channels as a Spark source and sink.

Pub/sub does not retain delivered messages, but Spark must be able to replay a micro-batch.
Each channel is therefore backed by a Redis Stream of the same name. Publishing writes to both,
which keeps plain subscribers working, and Spark reads ranges of the Stream in parallel. For
producers that only use pub/sub, `copy_channel_to_stream` populates the Stream.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, pairwise
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, shiftright, timestamp_millis
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tickloom.sources.topic import Topic, pages_when_due

MESSAGE_FRAME = "message"
PAGE_SIZE = 1000

_PAYLOAD_FIELD = b"payload"
# A Stream entry ID is "<millisecond>-<sequence>"; both are packed into one order-preserving integer.
_SEQUENCE_BITS = 20


def to_messages(frames: DataFrame, channel: str) -> DataFrame:
    """Return one channel's messages, excluding subscription notices and other frame types."""
    is_channel_message = (col("frame_type") == MESSAGE_FRAME) & (
        col("channel_name") == channel
    )
    return frames.filter(is_channel_message).select(
        col("frame_id").alias("message_id"),
        lit(0).cast("long").alias("partition_id"),
        col("frame_id").alias("offset_no"),
        "arrived_at",
        "payload",
    )


def client_factory(url: str) -> Callable:
    """Return a function that connects to `url`. It requires the `redis` package wherever it runs."""
    return partial(_connect, url)


def copy_channel_to_stream(connect: Callable, channel: str) -> None:
    """Copy messages published on `channel` into its Stream until the subscription ends.

    Run one instance close to the broker, and only for channels `RedisChannel` doesn't publish to.
    """
    client = connect()
    subscription = client.pubsub()
    subscription.subscribe(channel)
    for frame in subscription.listen():
        if frame["type"] == MESSAGE_FRAME:
            client.xadd(channel, {_PAYLOAD_FIELD: frame["data"]})


class RedisChannel(Topic):
    """A topic backed by a Redis channel, accessed through clients created by `connect()`."""

    def __init__(self, spark: SparkSession, connect: Callable, name: str) -> None:
        self._spark = spark
        self._entries = _RedisStream(
            connect, name, spark.sparkContext.defaultParallelism
        )

    def stream(self) -> DataFrame:
        return self._load(self._spark.readStream)

    def history(self) -> DataFrame:
        return self._load(self._spark.read)

    def publish(self, messages: DataFrame, name: str) -> None:
        messages.select("payload").foreachPartition(self._entries.send)

    def publish_paced(
        self, messages: DataFrame, name: str, size: int | None = None
    ) -> None:
        messages.foreachPartition(partial(self._entries.send, paged=pages_when_due))

    def _load(self, reader) -> DataFrame:
        channel = self._entries.channel
        arrived_at = timestamp_millis(shiftright("frame_id", _SEQUENCE_BITS))
        metadata_cols = {"frame_type": lit(MESSAGE_FRAME), "channel_name": lit(channel)}
        frames = reader.format(self._format).load().withColumns(metadata_cols)
        return to_messages(frames.withColumn("arrived_at", arrived_at), channel)

    @cached_property
    def _format(self) -> str:
        """Register a per-channel data source, since reader options can't hold the client factory."""
        redis_stream = self._entries
        format_name = f"redis_{uuid4().hex}"

        class ChannelSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> str:
                return "frame_id bigint, payload binary"

            def reader(self, schema) -> DataSourceReader:
                return _BatchReader(redis_stream)

            def streamReader(self, schema) -> DataSourceStreamReader:
                return _StreamReader(redis_stream)

        self._spark.dataSource.register(ChannelSource)
        return format_name


@dataclass
class _IdRange(InputPartition):
    after: int
    through: int


@dataclass(frozen=True)
class _RedisStream:
    """The Redis Stream backing a channel. Each call opens its own connection."""

    connect: Callable
    channel: str
    readers: int

    def last_id(self) -> int:
        with self.connect() as client:
            latest = client.xrevrange(self.channel, count=1)
        return _parse_entry_id(latest[0][0]) if latest else 0

    def split(self, start_id: int, end_id: int) -> list[_IdRange]:
        with self.connect() as client:
            earliest = client.xrange(
                self.channel, _format_entry_id(start_id + 1), count=1
            )
        lower = min(_parse_entry_id(earliest[0][0]) - 1, end_id) if earliest else end_id
        bounds = [
            lower + (end_id - lower) * i // self.readers
            for i in range(self.readers + 1)
        ]
        return [_IdRange(*pair) for pair in pairwise(bounds)]

    def read(self, id_range: _IdRange) -> Iterator[pa.RecordBatch]:
        cursor = id_range.after
        end_id = _format_entry_id(id_range.through)
        with self.connect() as client:
            while page := client.xrange(
                self.channel, _format_entry_id(cursor + 1), end_id, count=PAGE_SIZE
            ):
                frame_ids = [_parse_entry_id(entry_id) for entry_id, _ in page]
                payloads = pa.array(
                    [fields.get(_PAYLOAD_FIELD) for _, fields in page], pa.binary()
                )
                yield pa.record_batch({"frame_id": frame_ids, "payload": payloads})
                cursor = frame_ids[-1]

    def send(self, messages: Iterable[Row], paged: Callable = batched) -> None:
        with self.connect() as client:
            for page in paged(messages, PAGE_SIZE):
                pipeline = client.pipeline(transaction=False)
                for payload in (bytes(message.payload or b"") for message in page):
                    pipeline.xadd(self.channel, {_PAYLOAD_FIELD: payload})
                    pipeline.publish(self.channel, payload)
                pipeline.execute()


@dataclass
class _BatchReader(DataSourceReader):
    entries: _RedisStream

    def partitions(self) -> list[_IdRange]:
        return self.entries.split(0, self.entries.last_id())

    def read(self, partition: _IdRange) -> Iterator[pa.RecordBatch]:
        return self.entries.read(partition)


@dataclass
class _StreamReader(DataSourceStreamReader):
    entries: _RedisStream

    def initialOffset(self) -> dict:
        return {"id": 0}

    def latestOffset(self) -> dict:
        return {"id": self.entries.last_id()}

    def partitions(self, start: dict, end: dict) -> list[_IdRange]:
        return self.entries.split(start["id"], end["id"])

    def read(self, partition: _IdRange) -> Iterator[pa.RecordBatch]:
        return self.entries.read(partition)


def _connect(url: str):
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "Redis channels need the 'redis' package on every node"
        ) from error
    return redis.Redis.from_url(url)


def _parse_entry_id(entry_id: bytes) -> int:
    timestamp_ms, sequence = map(int, entry_id.split(b"-"))
    return timestamp_ms << _SEQUENCE_BITS | sequence


def _format_entry_id(packed_id: int) -> str:
    return "{}-{}".format(*divmod(packed_id, 1 << _SEQUENCE_BITS))
