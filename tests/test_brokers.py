"""Tests for the Kafka and Redis connectors that do not require a running server."""

import sys
import time
from contextlib import AbstractContextManager
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, timestamp_millis

from tests import brute_force as brute
from tests.compare import collect_rows, collect_sorted_tuples
from tests.odd_tables import timestamp_at, make_tick_payload
from tickloom.jobs.publishing import publish_ticks
from tickloom.operators.messages import decode_aggregates
from tickloom.operators.windows import deduplicate_updates
from tickloom.settings import MILLISECOND, WindowRule
from tickloom.sources import kafka, redis
from tickloom.sources.brokers import Broker
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.topic import Topic
from tickloom.streaming.aggregator import start_exact_aggregator
from tickloom.streaming.runtime import Run

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileBackedRedis(AbstractContextManager):
    """Fake Redis client with only the methods the connector uses. Stores one file per entry."""

    def __init__(self, folder: Path, frames=()) -> None:
        self.folder, self.frames = folder, frames

    def __exit__(self, *exc_info) -> None:
        return None

    def xadd(self, name, fields):
        entry_id = "{}-{}".format(*divmod(time.time_ns(), 10**6))
        (self.folder / f"{name}.{entry_id}").write_bytes(fields[b"payload"])

    def xrange(self, name, min="0-0", max="99999999999999-0", count=None):
        def parse_id(entry_id):
            return tuple(map(int, entry_id.split("-")))

        files = {path.suffix[1:]: path for path in self.folder.glob(f"{name}.*")}
        ids = sorted(
            (i for i in files if parse_id(min) <= parse_id(i) <= parse_id(max)),
            key=parse_id,
        )
        return [(i.encode(), {b"payload": files[i].read_bytes()}) for i in ids[:count]]

    def xrevrange(self, name, count):
        return self.xrange(name)[::-1][:count]

    def publish(self, name, payload):
        (self.folder / f"published-{name}-{time.time_ns()}").write_bytes(payload)

    def pipeline(self, transaction):
        return self

    def pubsub(self):
        return self

    def listen(self):
        return iter(self.frames)

    def execute(self):
        return None

    def subscribe(self, channel):
        return None


def test_redis_channel_reads_and_writes_in_parallel(spark, tmp_path):
    channel = redis.RedisChannel(spark, partial(FileBackedRedis, tmp_path), "tick")
    assert channel.history().count() == 0
    count = 5 * redis.PAGE_SIZE
    messages_df = spark.range(count, numPartitions=2).selectExpr(
        "binary(string(id)) AS payload"
    )
    channel.publish(messages_df, "all")
    history_df = channel.history()
    assert history_df.rdd.getNumPartitions() > 1
    assert sorted(int(row["payload"]) for row in collect_rows(history_df)) == list(
        range(count)
    )
    assert len(list(tmp_path.glob("published-tick-*"))) == count


def test_aggregator_resumes_on_captured_redis_messages(spark, tmp_path, folder):
    tick_channel, aggregate_channel = (
        redis.RedisChannel(spark, partial(FileBackedRedis, tmp_path), name)
        for name in ("tick", "out")
    )
    for price in (1.0, 2.0):
        message = {
            "type": "message",
            "data": make_tick_payload(("a", timestamp_at(0), price)),
        }
        subscribe_ack = {"type": "subscribe", "data": 1}
        redis.copy_channel_to_stream(
            partial(FileBackedRedis, tmp_path, [subscribe_ack, message]), "tick"
        )
        run_config = Run(folder / "run")
        quarantine = Quarantine(folder / "bad")
        start_exact_aggregator(
            tick_channel.stream(), aggregate_channel, quarantine, run_config
        ).wait()
    published = brute.aggregates_in(
        collect_rows(aggregate_channel.history().orderBy("offset_no"))
    )
    assert [(row["price_sum"], row["tick_count"]) for row in published] == [
        (1, 1),
        (3, 2),
    ]


def test_parallel_publish_does_not_cause_late_ticks(
    spark, tmp_path, folder, monkeypatch
):
    # Bursts one day apart, with sparse ticks in between that each close earlier windows.
    seconds = [day * 86400 + n / 1000 for day in range(3) for n in range(400)]
    seconds = sorted(seconds + [100 + 1.5 * n for n in range(200)])
    ticks = [
        (n, "a", timestamp_at(second), 1.0, timestamp_at(second))
        for n, second in enumerate(seconds)
    ]
    topic = redis.RedisChannel(spark, partial(FileBackedRedis, tmp_path), "tick")
    partition_counts = []
    original_publish = topic.publish

    def publish_spy(messages, name):
        partition_counts.append(messages.rdd.getNumPartitions())
        original_publish(messages, name)

    monkeypatch.setattr(topic, "publish", publish_spy)
    ticks_df = spark.createDataFrame(ticks, SCHEMAS["ticks"]).repartition(4)
    publish_ticks(ticks_df, SimpleNamespace(topic=lambda _: topic), per_task=16)
    assert partition_counts.count(3) + partition_counts.count(4) == 3

    sink = Broker(spark, "redis", folder=folder).topic("out")
    per_message_commit_config = WindowRule(commit=MILLISECOND)
    sequenced_df = topic.history().withColumn(
        "arrived_at", timestamp_millis(row_number().over(Window.orderBy("offset_no")))
    )
    source = SegmentLog(folder / "in-turn", sequenced_df.schema)
    source.append(sequenced_df, "all")
    start_exact_aggregator(
        source.stream(),
        sink,
        Quarantine(folder / "bad"),
        Run(folder / "run"),
        per_message_commit_config,
    ).wait()
    totals_df = deduplicate_updates(decode_aggregates(sink.history()))
    assert totals_df.agg(F.sum("tick_count")).first()[0] == len(ticks)


@pytest.mark.parametrize("broker", ["kafka", "redis"])
def test_file_backed_broker_assigns_consecutive_ids_across_batches(
    spark, folder, broker
):
    for batch_name, id_range in [
        ("a", (0, 7)),
        ("none", (0, 0)),
        ("a", (0, 7)),
        ("b", (7, 12)),
    ]:
        topic = Broker(spark, broker, folder=folder).topic("tick")
        topic.publish(
            spark.range(*id_range, 1, 3).selectExpr("binary(string(id)) payload"),
            batch_name,
        )
    assert collect_sorted_tuples(topic.history(), "message_id", "payload") == [
        (n, b"%d" % n) for n in range(12)
    ]


@pytest.mark.parametrize("kind", ["connector", "redis", "stand-in"])
def test_paced_publish_does_not_send_before_due_time(spark, tmp_path, folder, kind):
    topic = Broker(spark, "kafka", folder=folder).topic("tick")
    if kind == "redis":
        topic = redis.RedisChannel(spark, partial(FileBackedRedis, tmp_path), "tick")
    publish = Topic.publish_paced if kind == "connector" else type(topic).publish_paced
    due_ms_expr = f"{time.time_ns() // 10**6} + id * 500"
    publish(
        topic,
        spark.range(0, 6, 1, 2).selectExpr(
            f"binary(string({due_ms_expr})) payload", f"{due_ms_expr} due_ms"
        ),
        "all",
    )
    published = collect_rows(topic.history())
    assert len({message["message_id"] for message in published}) == 6
    assert all(
        m["arrived_at"].timestamp() * 1000 >= int(m["payload"]) - 1 for m in published
    )


def test_kafka_topic_reads_from_earliest_offset_with_custom_options(spark):
    options = {"maxOffsetsPerTrigger": "5000", "minPartitions": "64"}
    topic = Broker(
        spark, "kafka", address="broker.invalid:9092", options=options
    ).topic("tick")
    assert topic.read_options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "tick",
        "startingOffsets": "earliest",
        **options,
    }


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records = [
        (None, b"x", "tick", partition, 7, timestamp_at(0)) for partition in (0, 1)
    ]
    messages_df = kafka.to_messages(spark.createDataFrame(records, kafka.RECORD_SCHEMA))
    assert collect_sorted_tuples(messages_df) == [
        (7, 0, 7, timestamp_at(0), b"x"),
        (2**48 + 7, 1, 7, timestamp_at(0), b"x"),
    ]
    assert (
        collect_sorted_tuples(messages_df.select(*kafka.producer_record_columns("out")))
        == [(None, b"x", "out")] * 2
    )


def test_broker_requires_exactly_one_of_address_or_folder(spark, folder):
    with pytest.raises(ValueError, match="either"):
        Broker(spark, "redis")
    with pytest.raises(ValueError, match="either"):
        Broker(spark, "redis", address="redis://broker.invalid", folder=folder)
