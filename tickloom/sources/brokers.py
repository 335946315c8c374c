"""Select a broker by name. Each has a file-backed substitute for replays and dry runs."""

from abc import abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tickloom.folders import STAGING_WRITE_OPTIONS, Location, ManagedFolder
from tickloom.functions.time import wall_clock
from tickloom.sources import kafka, redis
from tickloom.sources.parquet_files import open_file_system
from tickloom.sources.topic import Topic, pages_when_due
from tickloom.sources.versions import Versions

BROKER_NAMES = ("kafka", "redis")
# Maximum bytes per micro-batch from a file-backed topic; the rest is deferred to the next batch.
BYTES_PER_TRIGGER = 2**33


@dataclass(frozen=True)
class Broker:
    """A broker at `address` (bootstrap servers or a Redis URL), or a file-backed one in `folder`."""

    spark: SparkSession
    name: str
    address: str | None = None
    folder: Location | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.name not in BROKER_NAMES:
            raise ValueError(
                f"unknown broker {self.name!r}; choose one of {BROKER_NAMES}"
            )
        if (self.address is None) == (self.folder is None):
            raise ValueError(
                "give either the broker's address or a folder to stand in for it"
            )

    def topic(self, topic: str) -> Topic:
        """Return the named topic or channel, which connects lazily on first use."""
        if self.folder is not None:
            topic_cls = (
                _FileBackedKafkaTopic
                if self.name == "kafka"
                else _FileBackedRedisChannel
            )
            return topic_cls(self.folder / f"{self.name}/{topic}", topic)
        if self.name == "kafka":
            return kafka.KafkaTopic(self.spark, self.address, topic, self.options)
        return redis.RedisChannel(self.spark, redis.client_factory(self.address), topic)


class _FileBackedTopic(Topic):
    """A folder of Parquet files read as broker records. Supports one publisher at a time.

    Messages are timestamped at write time. Each task's file is named after its first offset, so
    offsets continue across published batches and preserve the order within each task. A batch is
    committed with a single rename; a retry only moves its remaining files into the topic folder.
    """

    def __init__(self, root: Location, name: str) -> None:
        self._root, self._name = root, name
        self._lengths = Versions(root)
        self._stamp = wall_clock().alias("arrived_at")

    def stream(self) -> DataFrame:
        return self._load(
            self._root.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
        )

    def history(self) -> DataFrame:
        return self._load(self._root.spark.read)

    def publish(self, messages: DataFrame, name: str) -> None:
        committed_dir = self._accepted(name)
        if not committed_dir.exists():
            self._numbered_files(messages).move_to(committed_dir)
        for file_name in committed_dir.names("0"):
            (committed_dir / file_name).move_to(self._root / file_name)

    def publish_paced(
        self, messages: DataFrame, name: str, size: int | None = None
    ) -> None:
        """Publish messages as they become due, writing files directly from each task.

        Spark's writer would only make the files visible when its job ends. Each task has a reserved
        offset range and rewrites the same files on retry.
        """
        base_version = self._lengths.latest()
        uri = self._root.uri()
        base_offset = base_version.get("length", 0)
        offsets_per_task = messages.count() if size is None else size
        self._lengths.advance(
            base_version,
            length=base_offset + offsets_per_task * messages.rdd.getNumPartitions(),
        )

        def publish_partition(rows: Iterable[Row]) -> None:
            fs, folder = open_file_system(uri)
            offset = base_offset + offsets_per_task * TaskContext.get().partitionId()
            for page in pages_when_due(rows, redis.PAGE_SIZE):
                payloads = pa.array([row.payload for row in page], pa.binary())
                table = pa.table(
                    {"payload": payloads, "arrived_at": [datetime.now(UTC)] * len(page)}
                )
                staging_path = f"{folder}/_draft-{uuid4().hex}"
                pq.write_table(table, staging_path, filesystem=fs)
                fs.move(staging_path, f"{folder}/{offset:020d}.parquet")
                offset += len(page)

        messages.foreachPartition(publish_partition)

    def holds(self, name: str) -> bool:
        return self._accepted(name).exists()

    def _accepted(self, name: str) -> Location:
        return self._root / f"_deliveries/{name}"

    def _numbered_files(self, messages: DataFrame) -> Location:
        staging_dir = ManagedFolder(self._root, "_draft")
        base_version = self._lengths.latest()
        messages.select("payload", self._stamp).write.options(
            **STAGING_WRITE_OPTIONS
        ).parquet(staging_dir.path)
        next_offset = base_version.get("length", 0)
        for file in (staging_dir / part for part in staging_dir.names("part-")):
            first_offset = next_offset
            next_offset = next_offset + file.parquet_rows()
            file.move_to(staging_dir / f"{first_offset:020d}.{file.name}")
        self._lengths.advance(base_version, length=next_offset)
        return staging_dir

    def _load(self, reader) -> DataFrame:
        self._root.make()
        reader = reader.schema("payload binary, arrived_at timestamp")
        raw_records = reader.parquet(self._root.path)
        first_offset = substring_index("_metadata.file_name", ".", 1).cast("long")
        return self._to_messages(raw_records, first_offset + col("_metadata.row_index"))

    @abstractmethod
    def _to_messages(self, raw_records: DataFrame, offset: Column) -> DataFrame: ...


class _FileBackedKafkaTopic(_FileBackedTopic):
    def _to_messages(self, raw_records: DataFrame, offset: Column) -> DataFrame:
        records = raw_records.select("payload", lit(0), offset, "arrived_at")
        return kafka.to_messages(
            records.toDF("value", "partition", "offset", "timestamp")
        )


class _FileBackedRedisChannel(_FileBackedTopic):
    def _to_messages(self, raw_records: DataFrame, offset: Column) -> DataFrame:
        frame_cols = {
            "frame_type": lit(redis.MESSAGE_FRAME),
            "channel_name": lit(self._name),
        }
        return redis.to_messages(
            raw_records.withColumns({"frame_id": offset, **frame_cols}), self._name
        )
