"""Measure wall-clock latency from the end of a window until a consumer receives its updates.

Producer tasks send each message at its recorded arrival offset, while the aggregator runs and a
consumer timestamps what it receives. Replay is always in real time. To keep a run short, the
recording is split into equal intervals that are replayed concurrently, each with its own symbols,
so every recorded window still spans one wall-clock second.
"""

import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    percentile_approx,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    try_divide,
)

from tickloom.folders import Location
from tickloom.functions.time import (
    delay_ms,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.operators.messages import decode_aggregates, pack_ticks
from tickloom.operators.windows import WINDOW_KEY, assign_windows, deduplicate_updates
from tickloom.settings import (
    AGGREGATE_TOPIC,
    DAY,
    DEFAULT_LIMITS,
    MILLISECOND,
    MINUTE,
    SECOND,
    TICK_TOPIC,
    WindowRule,
)
from tickloom.sources.brokers import Broker
from tickloom.sources.parquet_files import read_parquet_files
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.topic import Topic
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.aggregator import start_watermark_aggregator
from tickloom.streaming.consumers import add_receive_metadata
from tickloom.streaming.runtime import Job, Run
from tickloom.workspace import cached, materialize, create_work_folder

STEP = 50 * MILLISECOND
# Time for the producer's tasks to start before the first message is due.
LEAD_IN = SECOND
TICKS_PER_TASK_AND_SECOND = 25_000
# All intervals share the aggregator's watermark, and one must not close another's windows. State
# is bounded by the length of the replay instead.
NO_CUTOFF_RULE = WindowRule(cutoff=10_000 * 366 * DAY)
# Start of the replay in event time, late enough that the oldest tick still has a valid timestamp.
_ORIGIN = 100 * 365 * DAY
_RECEIPT_SCHEMA = "payload binary, arrived_at timestamp, received_at timestamp"

Aggregator = Callable[[DataFrame, Topic, Quarantine, Run, WindowRule], Job]


class ReplaySchedule:
    """Messages staged for replay, partitioned by the `step` in which they are due.

    Producer tasks must all run concurrently with the aggregator, so there are only a few,
    regardless of feed size. Each therefore sorts only its file paths and reads messages lazily.
    """

    def __init__(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        self._folder = create_work_folder(spark, "playback")
        self._stored = messages.drop("step").schema
        messages.write.parquet(self._folder.path, partitionBy="step")
        staged = spark.read.schema(messages.schema).parquet(self._folder.path)
        path = substring_index("_metadata.file_path", "/", -2).alias("file_path")
        self._files = materialize(staged.groupBy("step", path).count(), "playlist")
        self.size = self._files.agg(F.sum("count")).first()[0] or 0

    def deal(self, n_producers: int) -> DataFrame:
        """Repartition the file paths across `n_producers` tasks, sorted by `step` within each."""
        return (
            self._files.drop("count")
            .repartition(n_producers)
            .sortWithinPartitions("step")
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Read the messages in `files`, preserving the partitioning and order set by `deal`."""
        return read_parquet_files(
            self._folder,
            files.withColumn("partition_values", lit(None).cast("map<string, string>")),
            self._stored,
            in_order=True,
        ).drop("file_path")


def measure_live_latency(
    ticks: DataFrame,
    brokers: Sequence[Broker],
    folder: Location,
    interval: timedelta = MINUTE,
    start_aggregator: Aggregator = start_watermark_aggregator,
) -> DataFrame:
    """Replay all `ticks` through each broker within one `interval`, and return a row per broker.

    Percentiles are in milliseconds and cover every update, including those from ticks that were
    recorded late. `overdue_updates` counts delays at or above the default cutoff. `p50_sent_delay`
    is measured at the broker instead of the consumer. The brokers' topics should start empty.
    """
    if interval < SECOND or interval % SECOND:
        raise ValueError("a stretch must be a whole number of seconds")
    overlaid = overlay_arrival_intervals(ticks, interval)
    schedule = ReplaySchedule(
        pack_ticks(overlaid, within=["step"]).select("step", "payload")
    )
    input_counts = assign_windows(overlaid).groupBy(*WINDOW_KEY).count()
    n_windows, n_ticks = input_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    rate = n_ticks / interval.total_seconds()
    n_tasks = 1 + int(rate / TICKS_PER_TASK_AND_SECOND)

    def benchmark_broker(broker: Broker) -> DataFrame:
        run_config = Run(folder / broker.name, timedelta(0), n_tasks)
        return _run_replay(
            schedule, interval, broker, run_config, start_aggregator
        ).select(
            lit(broker.name).alias("broker"),
            lit(broker.folder is not None).alias("is_stand_in"),
            lit(rate).alias("ticks_per_second"),
            lit(n_ticks).cast("long").alias("fed_ticks"),
            lit(n_windows).cast("long").alias("fed_windows"),
            "*",
        )

    return reduce(DataFrame.unionByName, map(benchmark_broker, brokers))


def overlay_arrival_intervals(ticks: DataFrame, interval: timedelta) -> DataFrame:
    """Shift each arrival interval to a common origin, and add the `step` in which a tick is due."""
    start = time_bucket_start("arrived_at", interval)
    key = struct(time_bucket_index("arrived_at", interval).alias("stretch"), "symbol")
    return ticks.withColumns(
        {
            "symbol": to_json(key),
            "ts": timestamp_micros(micros_between(start, "ts") + to_micros(_ORIGIN)),
            "step": floor(micros_between(start, "arrived_at") / to_micros(STEP)),
        }
    )


def _run_replay(
    schedule: ReplaySchedule,
    interval: timedelta,
    broker: Broker,
    run_config: Run,
    start_aggregator: Aggregator,
) -> DataFrame:
    tick_topic = broker.topic(TICK_TOPIC)
    aggregate_topic = broker.topic(AGGREGATE_TOPIC)
    receipt_log = SegmentLog(run_config.checkpoint / "received", _RECEIPT_SCHEMA)
    received = add_receive_metadata(aggregate_topic.stream(), broker.name)
    quarantine = Quarantine(run_config.checkpoint / "bad")
    aggregator_config = run_config.part("aggregator")
    n_producers = min(
        run_config.tasks, 1 + broker.spark.sparkContext.defaultParallelism // 8
    )

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        receipt_log.append(batch_df, batch.name)

    with (
        cached(schedule.deal(n_producers)) as pending_files,
        start_aggregator(
            tick_topic.stream(),
            aggregate_topic,
            quarantine,
            aggregator_config,
            NO_CUTOFF_RULE,
        ) as aggregator,
        run_config.part("consumer").each_batch(received, append_batch) as consumer,
    ):
        # Warm up the jobs with an empty batch so that startup time isn't measured.
        tick_topic.publish(schedule.read(pending_files.filter("step < 0")), uuid4().hex)
        messages = schedule.read(pending_files)
        (aggregator + consumer).catch_up()
        start_time = time.time() * SECOND + LEAD_IN
        due_ms = (col("step") + 1) * (STEP // MILLISECOND) + start_time // MILLISECOND
        tick_topic.publish_paced(
            messages.withColumn("due_ms", due_ms), uuid4().hex, schedule.size
        )
        (aggregator + consumer).catch_up()
    return _compute_latency_stats(decode_aggregates(receipt_log.read()), start_time)


def _compute_latency_stats(updates: DataFrame, start_time: timedelta) -> DataFrame:
    ended_at = shift_timestamp("window_end", start_time - _ORIGIN)
    delays = updates.select(
        delay_ms(ended_at, "received_at").alias("delay"),
        delay_ms(ended_at, "arrived_at").alias("sent_delay"),
    )
    delay = col("delay")
    percentiles = percentile_approx("delay", [0.5, 0.95, 0.99])

    def fraction_below(threshold: float) -> Column:
        return try_divide(count_if(delay < threshold), count(delay))

    counts = deduplicate_updates(updates).select("tick_count")
    return delays.unionByName(counts, allowMissingColumns=True).agg(
        coalesce(F.sum("tick_count"), lit(0)).alias("received_ticks"),
        count("tick_count").alias("received_windows"),
        count(delay).alias("update_count"),
        count_if(delay >= DEFAULT_LIMITS.cutoff).alias("overdue_updates"),
        fraction_below(0).alias("early_share"),
        fraction_below(DEFAULT_LIMITS.prompt).alias("prompt_share"),
        *(
            percentiles[i].alias(f"{name}_delay")
            for i, name in enumerate(["p50", "p95", "p99"])
        ),
        percentile_approx("sent_delay", 0.5).alias("p50_sent_delay"),
    )
