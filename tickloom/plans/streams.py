"""Queries that run the streaming jobs over recorded tables.

Each query replays its table in arrival order, split into `reads` chunks. The job stops after each
chunk and resumes from its checkpoint for the next. The result is read from the job's output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, octet_length, row_number

from tickloom.functions.time import time_bucket_start
from tickloom.jobs.live_benchmark import measure_live_latency
from tickloom.jobs.round_trip import run_round_trip
from tickloom.operators.messages import decode_aggregates
from tickloom.operators.windows import WINDOW_COLUMNS, deduplicate_updates
from tickloom.plans.sql_parts import (
    LIVE_LAKE_ROWS_CTE,
    PRICED_TICKS_CTE,
    WINDOW_LIFECYCLE_CTE,
    floor_sql,
)
from tickloom.settings import (
    AGGREGATE_TOPIC,
    DEFAULT_WINDOW_CONFIG,
    SECOND,
    TICK_TOPIC,
    WindowRule,
)
from tickloom.sources import redis
from tickloom.sources.brokers import BROKER_NAMES, Broker
from tickloom.sources.lake import build_bucketed_scan
from tickloom.sources.latency_log import LatencyLog
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.tables import load_table
from tickloom.streaming import aggregator, archive, consumers, sessions
from tickloom.streaming.aggregator import Emit
from tickloom.streaming.lake_refresh import LakeWindows
from tickloom.streaming.mirror import Mirror
from tickloom.streaming.price_tables import Bars, LatestPrices
from tickloom.streaming.relay import ChannelLogs
from tickloom.streaming.replay import replay
from tickloom.streaming.resends import start_deduplicator
from tickloom.streaming.runtime import Run
from tickloom.workspace import create_work_folder


class _JobWorkspace:
    """A new working directory holding one job's output, quarantine and checkpoint."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        work_dir = create_work_folder(spark, job_name)
        self.output = work_dir / "output"
        self.quarantine = Quarantine(work_dir / "quarantine")
        self.run = Run(work_dir / "checkpoint")


def topic_tick_aggregator(
    spark: SparkSession,
    data_dir: str,
    reads: int | None = None,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Run the exact aggregator on the tick topic; return each window's most complete update."""
    published = _replay_through_aggregator(
        spark, data_dir, "kafka", Emit.UPDATES, reads, rule
    )
    return deduplicate_updates(decode_aggregates(published))


def topic_signed_changelog(
    spark: SparkSession,
    data_dir: str,
    reads: int | None = None,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Run the exact aggregator in changelog mode, and decode the signed changes it publishes."""
    published = _replay_through_aggregator(
        spark, data_dir, "kafka", Emit.CHANGELOG, reads, rule
    )
    return decode_aggregates(published, signed=True).select(*WINDOW_COLUMNS, "op")


def channel_tick_aggregator(
    spark: SparkSession,
    data_dir: str,
    reads: int | None = None,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Run the exact aggregator on the tick channel; return each window's most complete update."""
    published = _replay_through_aggregator(
        spark, data_dir, "redis", Emit.UPDATES, reads, rule
    )
    return deduplicate_updates(decode_aggregates(published))


def channel_change_feed(
    spark: SparkSession,
    data_dir: str,
    reads: int | None = None,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Publish unsigned changes to the channel, and number them per window in offset order."""
    published = _replay_through_aggregator(
        spark, data_dir, "redis", Emit.CHANGES, reads, rule
    )
    offset_order = Window.partitionBy("symbol", "window_start").orderBy("offset_no")
    change_no = (row_number().over(offset_order) - 1).cast("long").alias("change_no")
    return decode_aggregates(published).select(
        *WINDOW_COLUMNS[:3], change_no, *WINDOW_COLUMNS[3:]
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Append each window to a table once its cutoff has passed, and return the table."""
    job = _JobWorkspace(spark, "closed-windows")
    table = aggregator.open_closed_window_table(job.output)
    ticks = load_table(spark, data_dir, "ticks").drop("tick_id")
    for stream in replay(
        ticks, time_bucket_start("arrived_at", DEFAULT_WINDOW_CONFIG.commit), reads
    ):
        aggregator.start_closed_windows(
            stream, table, job.run, whole_commits=True
        ).wait()
    return table.read()


def change_subscription_mirror(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Summarize, per symbol, the changes sent to a subscriber and its remaining open windows."""
    job = _JobWorkspace(spark, "mirror")
    mirror = Mirror(job.output)
    ticks = load_table(spark, data_dir, "ticks").drop("tick_id")
    for stream in replay(
        ticks, time_bucket_start("arrived_at", DEFAULT_WINDOW_CONFIG.commit), reads
    ):
        mirror.follow(stream, job.run, whole_commits=True).wait()
    return mirror.summary()


CHANGE_SUBSCRIPTION_MIRROR_SQL = f"""
WITH {WINDOW_LIFECYCLE_CTE}
SELECT symbol, sum(commits)::BIGINT AS additions, sum(commits - 1)::BIGINT AS retractions,
       count(closed_us) AS expiries,
       sum(if(closed_us IS NULL, 0, tick_count))::BIGINT AS expired_ticks,
       count(*) - count(closed_us) AS open_windows,
       sum(if(closed_us IS NULL, tick_count, 0))::BIGINT AS open_ticks
FROM lives GROUP BY symbol
"""


def latency_logger(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Log the delay of every received aggregate, and return the records read back from the logs."""
    job = _JobWorkspace(spark, "latency-logger")
    log = LatencyLog(job.output)
    messages = load_table(spark, data_dir, "aggregate_messages")
    for stream in replay(messages, col("received_at"), reads):
        consumers.start_latency_logger(stream, log, job.quarantine, job.run).wait()
    return log.records()


def stream_latency_monitor(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Count each broker's slow updates per ten-second period, alerting when they exceed 5%."""
    job = _JobWorkspace(spark, "latency-monitor")
    table = consumers.open_period_table(job.output)
    messages = load_table(spark, data_dir, "aggregate_messages")
    for stream in replay(messages, col("received_at"), reads):
        consumers.start_latency_monitor(stream, table, job.run).wait()
    return table.read()


def aggregate_saver(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Upsert the aggregate topic into the saved window table, and return the table."""
    job = _JobWorkspace(spark, "aggregate-saver")
    table = consumers.open_saved_window_table(
        job.output, load_table(spark, data_dir, "saved_windows")
    )
    messages = load_table(spark, data_dir, "aggregate_messages")
    for stream in replay(messages, col("received_at"), reads):
        consumers.start_aggregate_saver(stream, table, job.quarantine, job.run).wait()
    return table.read()


def broker_round_trip(
    spark: SparkSession, data_dir: str, broker: str = "kafka"
) -> DataFrame:
    """Process all ticks end to end, and return each window's final result from the latency log."""
    work_dir = create_work_folder(spark, "round-trip")
    local_broker = Broker(spark, broker, folder=work_dir / "broker")
    return run_round_trip(load_table(spark, data_dir, "ticks"), local_broker, work_dir)


def live_latency_benchmark(
    spark: SparkSession, data_dir: str, stretch: timedelta = 5 * SECOND
) -> DataFrame:
    """Measure the live job's wall-clock latency on each emulated broker while replaying all ticks.

    The recording is split into segments that are replayed concurrently at their original speed.
    """
    work_dir = create_work_folder(spark, "live-benchmark")
    brokers = [
        Broker(spark, name, folder=work_dir / "brokers") for name in BROKER_NAMES
    ]
    return measure_live_latency(
        load_table(spark, data_dir, "ticks"), brokers, work_dir, stretch
    )


def stream_tick_archive(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Archive the topic's ticks by day, and summarize the archive per day and symbol."""
    job = _JobWorkspace(spark, "archive")
    tick_archive = archive.open_tick_archive(job.output)
    for stream in replay(
        load_table(spark, data_dir, "tick_messages"), col("arrived_at"), reads
    ):
        archive.start_archiver(stream, tick_archive, job.quarantine, job.run).wait()
    return archive.summarize_archive_by_day(tick_archive)


def stream_resend_filter(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Deduplicate tick messages, dropping payloads resent within a minute of the previous copy."""
    job = _JobWorkspace(spark, "resend-filter")
    messages = load_table(spark, data_dir, "tick_messages")
    sink = SegmentLog(job.output, messages.schema)
    for stream in replay(messages, col("arrived_at"), reads):
        start_deduplicator(stream, sink.append, job.run).wait()
    return _with_payload_size(sink.read())


STREAM_RESEND_FILTER_SQL = """
SELECT message_id, partition_id, offset_no, make_timestamp(arrived_us) AS arrived_at,
       octet_length(payload) AS payload_bytes
FROM (SELECT *, epoch_us(arrived_at) AS arrived_us FROM tick_messages)
WHERE octet_length(payload) > 0
QUALIFY coalesce(
    arrived_us - lag(arrived_us) OVER (PARTITION BY payload ORDER BY arrived_us, message_id)
        > 60000000, true)
"""


def stream_channel_relay(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Relay pub/sub messages to per-channel logs, and return them with their assigned offsets."""
    job = _JobWorkspace(spark, "relay")
    logs = ChannelLogs(job.output)
    for frames in replay(
        load_table(spark, data_dir, "channel_frames"), col("arrived_at"), reads
    ):
        logs.relay(frames, job.run).wait()
    return _with_payload_size(logs.read())


STREAM_CHANNEL_RELAY_SQL = """
SELECT channel_name,
       row_number() OVER (PARTITION BY channel_name ORDER BY arrived_at, frame_id) - 1 AS offset_no,
       frame_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       octet_length(payload) AS payload_bytes
FROM channel_frames WHERE frame_type = 'message' AND channel_name IS NOT NULL
"""


def stream_latest_price(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Return each symbol's latest price by event time, regardless of arrival order."""
    job = _JobWorkspace(spark, "latest-price")
    prices = LatestPrices(job.output)
    for stream in replay(
        load_table(spark, data_dir, "ticks"), col("arrived_at"), reads
    ):
        prices.follow(stream, job.run).wait()
    return prices.read()


STREAM_LATEST_PRICE_SQL = f"""
WITH {PRICED_TICKS_CTE}
SELECT symbol, tick_id, make_timestamp(ts_us) AS ts, price,
       count(*) OVER (PARTITION BY symbol) AS tick_count
FROM priced QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts_us DESC, tick_id DESC) = 1
"""


def stream_minute_bars(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Build one-minute OHLC bars, merging in late-arriving ticks."""
    job = _JobWorkspace(spark, "minute-bars")
    bars = Bars(job.output)
    for stream in replay(
        load_table(spark, data_dir, "ticks"), col("arrived_at"), reads
    ):
        bars.follow(stream, job.run).wait()
    return bars.read().withColumnRenamed("bar_start", "minute_start")


STREAM_MINUTE_BARS_SQL = f"""
WITH {PRICED_TICKS_CTE}
SELECT symbol, make_timestamp({floor_sql("ts_us", 60_000_000)}) AS minute_start,
       first(price ORDER BY ts_us, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts_us, tick_id) AS close_price,
       avg(price) AS mean_price, count(*) AS tick_count
FROM priced GROUP BY 1, 2
"""


def stream_symbol_sessions(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Sessionize each symbol's ticks by arrival time, splitting on gaps of over five seconds."""
    job = _JobWorkspace(spark, "sessions")
    table = sessions.open_session_table(job.output)
    ticks = load_table(spark, data_dir, "ticks").select("symbol", "arrived_at")
    for stream in replay(ticks, col("arrived_at"), reads):
        sessions.start_session_tracker(stream, table, job.run).wait()
    return table.read()


STREAM_SYMBOL_SESSIONS_SQL = """
WITH arrivals AS (
    SELECT symbol, epoch_us(arrived_at) AS at_us,
           at_us - lag(at_us) OVER (PARTITION BY symbol ORDER BY at_us) AS pause_us
    FROM ticks WHERE symbol IS NOT NULL
)
SELECT symbol, make_timestamp(min(at_us)) AS session_start,
       make_timestamp(max(at_us)) AS session_end, count(*) AS tick_count,
       max(pause_us) FILTER (pause_us > 5000000) AS silence_us
FROM (
    SELECT *, count(*) FILTER (pause_us > 5000000) OVER (PARTITION BY symbol ORDER BY at_us) AS n
    FROM arrivals
)
GROUP BY symbol, n
"""


def stream_lake_window_refresh(
    spark: SparkSession, data_dir: str, reads: int | None = None
) -> DataFrame:
    """Incrementally maintain one-second totals of the lake's tick table from its commit log."""
    job = _JobWorkspace(spark, "lake-windows")
    windows = LakeWindows(
        job.output, build_bucketed_scan(load_table(spark, data_dir, "lake_rows"))
    )
    for stream in replay(
        load_table(spark, data_dir, "lake_actions"), col("version_no"), reads
    ):
        windows.follow(stream, job.run).wait()
    return windows.read()


STREAM_LAKE_WINDOW_REFRESH_SQL = f"""
WITH {LIVE_LAKE_ROWS_CTE}
SELECT symbol, make_timestamp({floor_sql("epoch_us(ts)", 1_000_000)}) AS window_start,
       sum(price) AS price_sum, count(*) AS tick_count
FROM live_rows WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def _replay_through_aggregator(
    spark: SparkSession,
    data_dir: str,
    broker: str,
    emit: Emit,
    reads: int | None,
    rule: WindowRule,
) -> DataFrame:
    """Replay a broker's recording through the exact aggregator; return the published messages."""
    job = _JobWorkspace(spark, f"{broker}-aggregator")
    sink = Broker(spark, broker, folder=job.output).topic(AGGREGATE_TOPIC)
    recording = load_table(
        spark, data_dir, "tick_messages" if broker == "kafka" else "channel_frames"
    )
    for stream in replay(
        recording, time_bucket_start("arrived_at", rule.commit), reads
    ):
        source = stream if broker == "kafka" else redis.to_messages(stream, TICK_TOPIC)
        aggregator.start_exact_aggregator(
            source, sink, job.quarantine, job.run, rule, emit, whole_commits=True
        ).wait()
    return sink.history()


def _with_payload_size(messages: DataFrame) -> DataFrame:
    payload_size = octet_length("payload").cast("long")
    return messages.withColumn("payload_bytes", payload_size).drop("payload")
