"""Read and write Kafka topics with Spark's Kafka connector (package `spark-sql-kafka-0-10`)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from tickloom.sources.topic import Topic

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
# Maximum messages per micro-batch; the rest are deferred to the next batch.
MESSAGES_PER_TRIGGER = 10_000_000
_OFFSET_BITS = 48


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `message_id` sorts by partition, then offset."""
    partition = col("partition").cast("long")
    return records.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("message_id"),
        partition.alias("partition_id"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def producer_record_columns(topic: str, keyed: bool = False) -> list[Column]:
    """Return the Kafka sink columns. Unkeyed messages are distributed across all partitions."""
    return [
        (col("key") if keyed else lit(None)).cast("binary").alias("key"),
        col("payload").alias("value"),
        lit(topic).alias("topic"),
    ]


class KafkaTopic(Topic):
    """A topic on `servers`. `options`, such as `maxOffsetsPerTrigger`, are passed to the connector.

    Offsets are tracked in the job's Spark checkpoint rather than by a consumer group.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._name = name
        self.write_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            # Split offset ranges so that a topic with few or skewed partitions uses every core.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.write_options,
        }

    def stream(self) -> DataFrame:
        return self._load(
            self._spark.readStream.option("maxOffsetsPerTrigger", MESSAGES_PER_TRIGGER)
        )

    def history(self) -> DataFrame:
        return self._load(self._spark.read)

    def publish(self, messages: DataFrame, name: str) -> None:
        records = messages.select(
            *producer_record_columns(self._name, "key" in messages.columns)
        )
        records.write.format("kafka").options(**self.write_options).save()

    def _load(self, reader) -> DataFrame:
        return to_messages(reader.format("kafka").options(**self.read_options).load())
