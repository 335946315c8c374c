"""Test that the I/O cost of a small incremental update is independent of table size."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from tests.compare import collect_sorted_tuples
from tests.odd_tables import START, make_aggregate_payload, timestamp_at
from tickloom.jobs.publishing import Outbox
from tickloom.sources.lake import build_bucketed_scan
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.stored_table import StoredTable
from tickloom.streaming.consumers import open_saved_window_table, start_aggregate_saver
from tickloom.streaming.lake_refresh import LakeWindows
from tickloom.streaming.runtime import Run

SECONDS = pytest.mark.parametrize("seconds", [240, 2400])


def count_stored_rows(paths) -> int:
    return sum(pq.read_metadata(str(path)).num_rows for path in paths)


def create_per_second_df(spark, seconds):
    return spark.range(seconds).withColumn(
        "time", timestamp_seconds(col("id") + START.timestamp())
    )


class TableIOTracker:
    """Count rows in the files that stored tables read and write after the tracker is created."""

    def __init__(self, root, monkeypatch) -> None:
        self._root = root
        self._before = set(root.rglob("*.parquet"))
        self.opened = set()
        original_read = StoredTable.read
        monkeypatch.setattr(
            StoredTable, "read", lambda *args: self.noted(original_read(*args))
        )

    def noted(self, df):
        self.opened |= {path for path in df.inputFiles() if "segment=" not in path}
        return df

    def rows(self) -> tuple[int, int]:
        return count_stored_rows(self.opened), count_stored_rows(
            set(self._root.rglob("*.parquet")) - self._before
        )


@SECONDS
def test_aggregate_saver_reads_and_rewrites_only_affected_minute(
    spark, folder, tmp_path, monkeypatch, seconds
):
    windows_df = create_per_second_df(spark, seconds).selectExpr(
        "'a' symbol",
        "time window_start",
        "time window_end",
        "1d price_sum",
        "1L tick_count",
    )
    table = open_saved_window_table(folder / "table", windows_df)
    source = SegmentLog(folder / "in", "payload binary")
    source.append(
        spark.createDataFrame(
            [(make_aggregate_payload(("a", timestamp_at(100), 5.0, 2)),)], source.schema
        ),
        "one",
    )
    io_tracker = TableIOTracker(tmp_path / "table", monkeypatch)
    start_aggregate_saver(
        source.stream(), table, Quarantine(folder / "bad"), Run(folder / "run")
    ).wait()
    assert io_tracker.rows() == (60, 60)
    assert collect_sorted_tuples(table.read().groupBy("outcome").count()) == [
        ("kept", seconds - 1),
        ("updated", 1),
    ]
    assert not (folder / "bad").exists()


@SECONDS
def test_commit_io_depends_only_on_changed_files(
    spark, folder, tmp_path, monkeypatch, seconds
):
    ticks_df = create_per_second_df(spark, seconds).selectExpr(
        "string(id div 5) file_path", "'a' symbol", "time ts", "1d price"
    )
    scan = build_bucketed_scan(ticks_df, rows_per_bucket=100)
    source = SegmentLog(folder / "in", "version_no long, action_json string")

    def apply_commit(version, action_type, files, scan):
        actions = [
            (version, json.dumps({action_type: {"path": str(file)}})) for file in files
        ]
        source.append(spark.createDataFrame(actions, source.schema), str(version))
        LakeWindows(folder / "table", scan).follow(
            source.stream(), Run(folder / "run")
        ).wait()

    apply_commit(0, "add", range(seconds // 5), scan)
    io_tracker = TableIOTracker(tmp_path / "table", monkeypatch)
    apply_commit(1, "remove", [20], lambda *args: io_tracker.noted(scan(*args)))
    rows_read, rows_written = io_tracker.rows()
    assert 60 < rows_read <= 60 + 2 * 100 and rows_written == 2 * 55


@SECONDS
def test_message_range_reads_only_overlapping_chunks(spark, seconds):
    outbox = Outbox(
        spark.range(seconds).selectExpr("id message_no", "binary('') payload"),
        per_task=50,
    )
    range_df = outbox.stretch(range(70, 130))
    assert count_stored_rows(range_df.inputFiles()) == 100
    assert [row.message_no for row in range_df.collect()] == list(range(70, 130))
