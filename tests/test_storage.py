"""Test stored tables, append-only logs and the shared working directory."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.odd_tables import make_aggregate_payload, timestamp_at
from tickloom.jobs.backfill import (
    backfill_late_windows,
    store_live_windows,
    get_window_table,
)
from tickloom.jobs.latency_study import load_latency_lines, analyze_latency
from tickloom.operators.cutoff import live_and_full_totals
from tickloom.operators.windows import window_totals
from tickloom.plans import latency
from tickloom.sources.latency_log import LatencyLog
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.stored_table import StoredTable, read_table
from tickloom.sources.tables import load_table
from tickloom.sources.versions import MicroBatch, Versions
from tickloom.streaming.consumers import start_latency_logger
from tickloom.streaming.relay import ChannelLogs
from tickloom.streaming.replay import replay
from tickloom.streaming.runtime import Run
from tickloom.workspace import get_shared_root

SCHEMA = "key string, time timestamp, value int"
KEYS = ["key", "time"]


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        [(k, timestamp_at(h * 3600), v) for k, h, v in records], SCHEMA
    )


def test_upsert_rewrites_only_affected_hourly_partitions(folder, rows):
    table = StoredTable(folder, SCHEMA, "time")
    table.replace(rows(("a", 0, 1), (None, 1, 2), ("b", 1, 3)))
    snapshot_df = table.read()
    table.upsert(rows((None, 1, 20), ("c", 2, 4)), KEYS)
    expected = [(None, 20), ("a", 1), ("b", 3), ("c", 4)]
    assert collect_sorted_tuples(read_table(folder), "key", "value") == expected
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 1
    assert collect_sorted_tuples(snapshot_df, "value") == [(1,), (2,), (3,)]


def test_failed_merge_leaves_table_unchanged(folder, rows):
    table = StoredTable(folder, SCHEMA, "time")
    table.replace(rows(("a", 0, 1)))
    with pytest.raises(PySparkException):
        table.merge(
            rows(("a", 0, 2)), lambda _, new: new.withColumn("value", raise_error("no"))
        )
    assert collect_sorted_tuples(read_table(folder), "value") == [(1,)]


def test_merge_is_idempotent_per_stream_and_batch(folder, rows):
    for batch in [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("two", 0),
        MicroBatch("one", 0),
    ]:
        StoredTable(folder, SCHEMA).merge(
            rows(("a", 0, 1)), lambda old, new: old.union(new), batch
        )
    assert read_table(folder).count() == 2


def test_table_cleans_up_only_its_own_unreferenced_directories(folder, tmp_path, rows):
    StoredTable(folder, SCHEMA, "time").replace(rows(("old", 0, 0)))
    (previous_run_dir,) = tmp_path.glob("data-*")
    table = StoredTable(folder, SCHEMA, "time", retention=timedelta(0))
    table.replace(rows(("kept", 0, 0)))
    for value in range(4):
        table.upsert(rows(("busy", 1, value)), KEYS)
    assert previous_run_dir.exists() and len(list(tmp_path.glob("data-*"))) == 4
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("busy", 3),
        ("kept", 0),
    ]


def test_commit_from_stale_version_fails(folder):
    writer = Versions(folder)
    stale_writer = Versions(folder)
    stale_version = stale_writer.latest()
    for _ in range(11):
        writer.advance(writer.latest())
    with pytest.raises(FileExistsError):
        stale_writer.advance(stale_version)
    assert stale_writer.latest()["number"] == 11


@pytest.mark.parametrize("divided_by", [None, "key"])
def test_segment_append_is_idempotent(folder, rows, divided_by):
    log = SegmentLog(folder / "log", SCHEMA, divided_by)
    assert log.read().count() == 0
    for segment_name in ["first", "second", "first"]:
        log.append(rows(("a", 0, 1), (None, 0, 2)), segment_name)
    assert collect_sorted_tuples(log.read(), "key", "value") == [
        (None, 2),
        (None, 2),
        ("a", 1),
        ("a", 1),
    ]


def test_logger_preserves_log_on_resume_and_truncates_on_fresh_start(spark, folder):
    schema = "broker string, received_at timestamp, payload binary"
    log = LatencyLog(folder / "log")

    def run_logger(run_name, symbol):
        source = SegmentLog(folder / f"{run_name}-source", schema)
        message = (
            "kafka",
            timestamp_at(0.5),
            make_aggregate_payload((symbol, timestamp_at(0), None, 2)),
        )
        source.append(spark.createDataFrame([message], schema), symbol)
        quarantine = Quarantine(folder / "bad")
        start_latency_logger(
            source.stream(), log, quarantine, Run(folder / run_name)
        ).wait()
        return "".join(
            symbol for (symbol,) in collect_sorted_tuples(log.records(), "symbol")
        )

    assert [run_logger("one", "a"), run_logger("one", "b"), run_logger("two", "c")] == [
        "a",
        "ab",
        "c",
    ]
    window_end = timestamp_at(1).isoformat()
    line = f'{{"symbol":"c","delay":-500.0,"window_end":"{window_end}","sum":null,"count":2.0}}'
    assert collect_sorted_tuples(log.lines()) == [("kafka", line)]


def test_channel_log_can_be_read_from_any_offset(spark, odd_dir, folder):
    logs = ChannelLogs(folder / "logs")
    frames_df = load_table(spark, odd_dir, "channel_frames")
    for stream in replay(frames_df, col("arrived_at"), reads=3):
        logs.relay(stream, Run(folder / "relay")).wait()
    messages_df = frames_df.filter("frame_type = 'message' AND channel_name = 'tick'")
    expected = collect_rows(
        messages_df.orderBy("arrived_at", "frame_id").select("frame_id", "payload")
    )[40:]
    assert_same_rows(
        logs.read("tick", from_offset=40).select("frame_id", "payload"), expected
    )
    streamed_rows = []
    offset_stream = logs.stream("tick", from_offset=40).select("frame_id", "payload")
    Run(folder / "reader").each_batch(
        offset_stream, lambda df, _: streamed_rows.extend(collect_rows(df))
    ).wait()
    assert_same_rows(streamed_rows, expected)


def test_backfill_completes_table_and_is_idempotent(spark, odd_dir, folder):
    ticks_df = load_table(spark, odd_dir, "ticks")
    table = get_window_table(folder)
    totals = live_and_full_totals(ticks_df)
    store_live_windows(totals, table)
    assert backfill_late_windows(totals, table).count() > 0
    files = table.read().inputFiles()
    assert backfill_late_windows(totals, table).count() == 0
    assert table.read().inputFiles() == files
    assert_same_rows(table.read(), window_totals(ticks_df))


def test_load_latency_lines_is_idempotent(spark, odd_dir, folder):
    lines_df = load_table(spark, odd_dir, "latency_lines")
    load_latency_lines(lines_df, folder)
    report_df = load_latency_lines(lines_df, folder)
    assert_same_rows(
        read_table(folder / "records"), report_df.filter("status = 'ok'").drop("status")
    )
    invalid_df = report_df.filter("status IN ('malformed', 'no_delay')").select(
        "line_id", "status"
    )
    assert_same_rows(
        read_table(folder / "quarantine"), lines_df.join(invalid_df, "line_id")
    )


def test_analyze_latency_writes_all_output_tables(spark, odd_dir, folder):
    analyze_latency(load_table(spark, odd_dir, "latency_lines"), folder)
    assert_same_rows(
        read_table(folder / "histogram"), latency.latency_histogram(spark, odd_dir)
    )
    slow_updates_df = latency.latency_slow_updates(spark, odd_dir)
    assert_same_rows(read_table(folder / "slow_updates"), slow_updates_df)
    statuses = {
        status
        for (status,) in collect_sorted_tuples(
            read_table(folder / "set_aside"), "status"
        )
    }
    assert statuses == {"blank", "malformed", "no_delay"}


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
