"""Batch queries over recorded Arrow messages: decoding, validation, aggregation and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    element_at,
    lit,
)

from tickloom.functions.payloads import OK, TICK_WIRE_SCHEMA, TIME_OUT_OF_RANGE
from tickloom.jobs.history import aggregate_history, validate_history
from tickloom.jobs.publishing import publish_aggregates, publish_ticks
from tickloom.operators import audit, messages, updates
from tickloom.operators.upstream import upstream_delays
from tickloom.operators.windows import WINDOW_COLUMNS, totals_by_feed
from tickloom.settings import TICK_TOPIC
from tickloom.sources import redis
from tickloom.sources.brokers import Broker
from tickloom.sources.tables import load_table
from tickloom.workspace import materialize, create_work_folder


def tick_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ticks in all valid messages, normalized to one schema across producers."""
    ticks = messages.decode_ticks(load_table(spark, data_dir, "tick_messages"))
    return ticks.select("message_id", "tick_no", *messages.TICK_COLUMNS)


def aggregate_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the aggregates in all valid messages that consumers received."""
    aggregates = messages.decode_aggregates(
        load_table(spark, data_dir, "aggregate_messages")
    )
    return aggregates.select("message_id", "row_no", *WINDOW_COLUMNS)


def tick_message_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate every tick message. Invalid messages are quarantined, or fail a `strict` run."""
    tick_messages = load_table(spark, data_dir, "tick_messages")
    results = validate_history(
        tick_messages, create_work_folder(spark, "validation"), strict
    )
    # Out-of-range timestamps are quarantined too, but reported as OK because the schema is valid.
    results = results.replace(TIME_OUT_OF_RANGE, OK, "status")
    return results.select("message_id", "status", "tick_count", "incomplete_ticks")


def payload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payload schemas that producers send, to detect schema drift."""
    return messages.summarise_payload_schemas(
        load_table(spark, data_dir, "tick_messages")
    )


def historical_tick_aggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's full history into messages, and return the decoded aggregates."""
    tick_messages = load_table(spark, data_dir, "tick_messages")
    aggregates = messages.decode_aggregates(
        aggregate_history(tick_messages, create_work_folder(spark, "history"))
    )
    return aggregates.select(*WINDOW_COLUMNS).withColumn(
        "tick_count", aggregates.tick_count.cast("long")
    )


def both_brokers_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window totals across the Kafka topic and Redis channel, with tick counts per feed."""
    topic = load_table(spark, data_dir, "tick_messages")
    channel = redis.to_messages(
        load_table(spark, data_dir, "channel_frames"), TICK_TOPIC
    )
    feeds = {"topic_ticks": topic, "channel_ticks": channel}
    return totals_by_feed(
        {name: messages.decode_ticks(feed) for name, feed in feeds.items()}
    )


def tick_delay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's tick batching and transport delays upstream of the aggregator."""
    topic = load_table(spark, data_dir, "tick_messages")
    channel = redis.to_messages(
        load_table(spark, data_dir, "channel_frames"), TICK_TOPIC
    )
    return upstream_delays({"kafka": topic, "redis": channel})


def tick_publisher(
    spark: SparkSession, data_dir: str, broker: str = "kafka"
) -> DataFrame:
    """Publish the tick table with ten ticks per message, and summarize each decoded payload."""
    local_broker = Broker(spark, broker, folder=create_work_folder(spark, "publisher"))
    topic = publish_ticks(load_table(spark, data_dir, "ticks"), local_broker)
    ticks = col("rows")
    initial_sum = lit(None).cast("double")
    price_sum = aggregate(
        ticks["price"], initial_sum, lambda acc, x: coalesce(acc + x, acc, x)
    )
    return messages.parse_messages(topic.history(), TICK_WIRE_SCHEMA).select(
        col("offset_no").alias("message_no"),
        array_size(ticks).cast("long").alias("tick_count"),
        element_at(ticks, 1)["symbol"].alias("first_symbol"),
        element_at(ticks, -1)["symbol"].alias("last_symbol"),
        array_min(ticks["timestamp"]).alias("min_ts"),
        array_max(ticks["timestamp"]).alias("max_ts"),
        price_sum.alias("price_sum"),
    )


TICK_PUBLISHER_SQL = """
SELECT place // 10 AS message_no, count(*) AS tick_count,
       first(symbol ORDER BY place) AS first_symbol, last(symbol ORDER BY place) AS last_symbol,
       make_timestamp(min(epoch_us(ts))) AS min_ts, make_timestamp(max(epoch_us(ts))) AS max_ts,
       sum(price) AS price_sum
FROM (SELECT *, row_number() OVER (ORDER BY arrived_at, tick_id) - 1 AS place FROM ticks)
GROUP BY 1
"""


def aggregate_republish(
    spark: SparkSession, data_dir: str, broker: str = "kafka"
) -> DataFrame:
    """Republish every stored window, and return each payload with its decoded aggregate."""
    local_broker = Broker(spark, broker, folder=create_work_folder(spark, "republish"))
    topic = publish_aggregates(
        load_table(spark, data_dir, "saved_windows"), local_broker
    )
    published = topic.history().select("payload", col("payload").alias("sent"))
    return messages.decode_aggregates(published).select(
        *WINDOW_COLUMNS, col("sent").alias("payload")
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, offset gaps and duplicate messages for each partition of the tick topic."""
    return audit.audit_partitions(load_table(spark, data_dir, "tick_messages"))


TOPIC_PARTITION_AUDIT_SQL = """
SELECT partition_id, count(*) AS message_count, sum(size)::BIGINT AS payload_bytes,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap, count(*) FILTER (size > 0 AND copy_no > 1) AS resent_count
FROM (
    SELECT partition_id, offset_no, coalesce(octet_length(payload), 0) AS size,
           greatest(0, offset_no - 1
               - lag(offset_no) OVER (PARTITION BY partition_id ORDER BY offset_no)) AS gap,
           row_number() OVER (PARTITION BY payload ORDER BY arrived_at, message_id) AS copy_no
    FROM tick_messages
)
GROUP BY partition_id
"""


def change_sign_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each received aggregate as an addition, retraction, expiry or duplicate."""
    aggregates = messages.decode_aggregates(
        load_table(spark, data_dir, "aggregate_messages")
    )
    return updates.infer_change_types(
        materialize(aggregates.drop("broker", "price_sum"), "aggregates")
    )
