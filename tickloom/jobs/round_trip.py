"""End-to-end check: run stored ticks through the producer, live aggregator and latency logger."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tickloom.folders import Location
from tickloom.jobs.publishing import Outbox
from tickloom.operators.messages import pack_ticks
from tickloom.settings import (
    AGGREGATE_TOPIC,
    DEFAULT_WINDOW_CONFIG,
    MILLISECOND,
    TICK_TOPIC,
    WindowRule,
)
from tickloom.sources.brokers import Broker
from tickloom.sources.latency_log import LatencyLog
from tickloom.sources.quarantine import Quarantine
from tickloom.streaming.aggregator import start_exact_aggregator
from tickloom.streaming.consumers import add_receive_metadata, start_latency_logger
from tickloom.streaming.runtime import Run

LISTENING_INTERVAL = 100 * MILLISECOND
# Backlog, in messages, that triggers the aggregator. Well below a source's micro-batch limit.
CONSUMER_TRIGGER_INTERVAL = 2**20


def run_round_trip(
    ticks: DataFrame,
    broker: Broker,
    folder: Location,
    window_config: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Run the pipeline, and return the record with the highest tick count for each window.

    Records are logged to `folder/log`. Topics should start empty.

    Ticks are published in event-time order, and the aggregator reads only complete message ranges,
    or parts of a range that closes no window. So no tick is late, regardless of delivery order.
    """
    tick_topic = broker.topic(TICK_TOPIC)
    aggregate_topic = broker.topic(AGGREGATE_TOPIC)
    log = LatencyLog(folder / "log")
    received = add_receive_metadata(aggregate_topic.stream(), broker.name)
    logger_config = Run(folder / "logger", LISTENING_INTERVAL)
    aggregator_config = Run(folder / "aggregator")
    tick_quarantine = Quarantine(folder / "bad-ticks")
    aggregate_quarantine = Quarantine(folder / "bad-aggregates")
    outbox = Outbox(
        pack_ticks(ticks.filter(col("ts").isNotNull()), order=["ts", "tick_id"])
    )

    def run_aggregator() -> None:
        source = tick_topic.stream()
        start_exact_aggregator(
            source, aggregate_topic, tick_quarantine, aggregator_config, window_config
        ).wait()

    with start_latency_logger(
        received, log, aggregate_quarantine, logger_config
    ) as logger:
        backlog = 0
        for message_range in outbox.safe_stretches(window_config):
            if backlog and backlog + len(message_range) > CONSUMER_TRIGGER_INTERVAL:
                run_aggregator()
                backlog = 0
            tick_topic.publish(outbox.stretch(message_range), uuid4().hex)
            backlog += len(message_range)
        run_aggregator()
        logger.catch_up()
    outbox.discard()
    return (
        log.records()
        .groupBy("symbol", "window_end")
        .agg(
            max_by("price_sum", "tick_count").alias("price_sum"),
            F.max("tick_count").alias("tick_count"),
            max_by("delay", "tick_count").alias("delay"),
        )
    )
