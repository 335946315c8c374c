"""Test that jobs produce the same results after micro-batch crashes and task failures."""

import threading

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tickloom.operators.changelog import updates_per_tick
from tickloom.operators.messages import decode_aggregates
from tickloom.plans import streams
from tickloom.sources.brokers import Broker
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.tables import load_table
from tickloom.sources.versions import Versions
from tickloom.streaming.aggregator import start_watermark_aggregator
from tickloom.streaming.replay import replay
from tickloom.streaming.runtime import Job, Run
from tickloom.workspace import create_work_folder


def watermark_aggregator(spark, data_dir):
    folder = create_work_folder(spark, "watermark")
    sink = Broker(spark, "kafka", folder=folder).topic("aggregate")
    for stream in replay(
        load_table(spark, data_dir, "tick_messages"), col("arrived_at")
    ):
        start_watermark_aggregator(
            stream, sink, Quarantine(folder / "bad"), Run(folder)
        ).wait()
    return decode_aggregates(sink.history().select("payload"))


JOBS = [
    streams.topic_tick_aggregator,
    streams.channel_tick_aggregator,
    streams.channel_change_feed,
    watermark_aggregator,
    streams.change_subscription_mirror,
    streams.stream_closed_windows,
    streams.aggregate_saver,
    streams.stream_minute_bars,
    streams.latency_logger,
    streams.stream_latency_monitor,
    streams.stream_tick_archive,
    streams.stream_resend_filter,
    streams.stream_channel_relay,
    streams.stream_latest_price,
    streams.stream_symbol_sessions,
    streams.stream_lake_window_refresh,
]


class FailureInjector:
    """Fail the first micro-batch once before each table commit and once after its handler ends."""

    def __init__(self, monkeypatch) -> None:
        self.points = set()
        self._lock = threading.Lock()
        self._in_first_batch = False
        original_advance = Versions.advance
        original_each_batch = Run.each_batch

        def advance_with_crash(version_log, base, **content):
            self._crash_once(repr(content.get("schema")))
            original_advance(version_log, base, **content)

        def each_batch_with_restart(run_config, stream, handle, mode="append"):
            def handle_with_crash(batch_df, batch):
                self._in_first_batch = batch.number == 0
                handle(batch_df, batch)
                self._crash_once(batch)
                self._in_first_batch = False

            while True:
                try:
                    original_each_batch(
                        run_config, stream, handle_with_crash, mode
                    ).wait()
                    return Job()
                except StreamingQueryException as error:
                    assert "planned crash" in str(error)

        monkeypatch.setattr(Versions, "advance", advance_with_crash)
        monkeypatch.setattr(Run, "each_batch", each_batch_with_restart)

    def _crash_once(self, failure_point) -> None:
        with self._lock:
            if self._in_first_batch and failure_point not in self.points:
                self.points.add(failure_point)
                raise RuntimeError("planned crash")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_crash_recovery_preserves_results(spark, odd_dir, monkeypatch, job):
    expected = collect_rows(job(spark, odd_dir))
    injector = FailureInjector(monkeypatch)
    assert_same_rows(job(spark, odd_dir), expected)
    assert injector.points


def test_task_retries_preserve_results(spark, odd_dir, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned crash")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    ticks_df = load_table(spark, odd_dir, "ticks")
    expected = updates_per_tick(ticks_df)
    log = SegmentLog(folder, expected.schema)
    log.append(
        inject_failure(updates_per_tick(inject_failure(ticks_df.repartition(3)))), "all"
    )
    assert_same_rows(log.read(), expected)
