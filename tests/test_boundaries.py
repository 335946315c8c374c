"""Boundary condition tests using small tables and hand-computed expected results."""

import json
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests.compare import collect_rows, collect_sorted_tuples
from tests.odd_tables import (
    TICK_LAKE_HEADER,
    timestamp_at,
    make_tick_payload,
    write_tables,
)
from tickloom.plans import lake, latency, messages, windows

MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)
# (symbol, event time, arrival time). The second tick closes the window for second 0 exactly at its
# cutoff. The third arrives in the same 10 ms commit; the fourth and fifth arrive just after it.
FEED = [
    ("a", 0.5, 100),
    ("b", 11, 101),
    ("a", 0.9, 101.009),
    ("a", 0, 101.01),
    ("c", 0, 101.01),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    ticks = [
        (n, symbol, timestamp_at(ts), None, timestamp_at(arrival))
        for n, (symbol, ts, arrival) in enumerate(FEED)
    ]
    delays_by_run = {
        1: [-0.5, 0, 50, 100, 10000],
        2: [100, 200, 200.5, 9999],
        3: [10000],
    }
    commit_times = [
        MIDNIGHT + timedelta(microseconds=offset) for offset in (-1, 0, 1, 2)
    ]
    # Version 1 re-adds a live file, version 2 rewrites x as z with a corrected price, and version 3
    # removes y and the already removed x.
    log = [
        "0 add x",
        "0 add y",
        "1 add y",
        "1 add e",
        "2 remove x",
        "2 add z",
        "3 remove x",
        "3 remove y",
    ]
    files = {
        "x": [("a", 1.0), ("a", 0.0)],
        "y": [("b", None)] * 10,
        "z": [("a", 2.0), ("a", -0.0)],
    }
    return write_tables(
        tmp_path_factory.mktemp("edges"),
        ticks=[*ticks, (9, "a", None, 1.0, timestamp_at(103))],
        latency_records=[
            (run, "kafka", "a", d, timestamp_at(1), 1.0, 1.0)
            for run in delays_by_run
            for d in delays_by_run[run]
        ],
        lake_commits=[
            (n, time, "{}" if n else TICK_LAKE_HEADER)
            for n, time in enumerate(commit_times)
        ],
        lake_actions=[
            (n, int(version), json.dumps({action_type: {"path": path}}))
            for n, (version, action_type, path) in enumerate(map(str.split, log))
        ],
        lake_rows=[
            (path, s, timestamp_at(0), p)
            for path, rows in (files | {"w": [("w", 9.0)] * 9}).items()
            for s, p in rows
        ],
        tick_messages=[
            (
                0,
                0,
                0,
                timestamp_at(0.25),
                make_tick_payload(
                    ("a", timestamp_at(0), 1.0),
                    ("a", timestamp_at(0.1), 1.0),
                    ("a", None, 1.0),
                ),
            ),
            (
                1,
                0,
                1,
                timestamp_at(0.9995),
                make_tick_payload((None, timestamp_at(1), None)),
            ),
            (2, 0, 2, timestamp_at(2), b"made-up damage"),
        ],
    )


def test_cutoff_drops_late_ticks_starting_from_next_commit(spark, tables):
    expected_with_drops = [(seconds, 2, 0.4, 2, 1) for seconds in (0, 1, 2, 5, 10)]
    assert collect_sorted_tuples(windows.cutoff_sweep(spark, tables)) == [
        *expected_with_drops,
        (30, 0, 0, 0, 0),
        (60, 0, 0, 0, 0),
    ]


def test_longer_commit_intervals_accept_more_ticks_and_emit_fewer_updates(
    spark, tables
):
    assert collect_sorted_tuples(windows.commit_interval_sweep(spark, tables)) == [
        (10, 3, 2, 3, 1, pytest.approx(21 / 3)),
        (100, 5, 2, 4, 1, pytest.approx(471 / 5)),
        (1000, 5, 2, 4, 1, pytest.approx(4971 / 5)),
        (5000, 5, 1, 3, 0, pytest.approx(20971 / 5)),
    ]


def test_late_tick_counts_as_load_without_opening_window(spark, tables):
    assert collect_sorted_tuples(windows.open_window_load(spark, tables)) == [
        (timestamp_at(100), 1, 1, 0, 1),
        (timestamp_at(101), 4, 1, 1, 1),
    ]


def test_delay_drift_treats_ties_as_one_cdf_step(spark, tables):
    expected = [(1, "kafka", 4, 0, 3 / 8, 3 / 8), (2, "kafka", 4, 3 / 8, 0, 3 / 8)]
    assert collect_sorted_tuples(latency.run_delay_drift(spark, tables)) == expected


def test_delay_thresholds_are_exclusive(spark, tables):
    assert collect_sorted_tuples(latency.latency_share_report(spark, tables)) == [
        (1, "kafka", 1, 4, 1, 2, 0, 0, 0.5, 100),
        (2, "kafka", 0, 4, 0, 0, 3, 2, 0, 9999),
        (3, "kafka", 1, 0, 0, 0, 0, 0, None, None),
    ]
    assert collect_sorted_tuples(latency.latency_outlier_windows(spark, tables)) == [
        (2, timestamp_at(1), 2, 4, 1, 200.5, 9999)
    ]


def test_as_of_snapshot_includes_commit_at_midnight(spark, tables):
    assert collect_sorted_tuples(lake.lake_scan_as_of(spark, tables)) == [
        ("a", 2, 2, 1, 2),
        ("b", 10, 0, None, None),
    ]


def test_version_history_ignores_noop_actions(spark, tables):
    history = lake.lake_version_history(spark, tables).drop("committed_at", "operation")
    assert collect_sorted_tuples(history) == [
        (0, 2, 0, 12, 0, 2, 12),
        (1, 1, 0, 0, 0, 3, 12),
        (2, 1, 1, 2, 2, 3, 12),
        (3, 0, 1, 0, 10, 2, 2),
    ]


def test_file_size_buckets_start_at_powers_of_ten(spark, tables):
    assert collect_sorted_tuples(lake.lake_file_report(spark, tables)) == [
        ("live", 0, 1, 0),
        ("live", 1, 1, 2),
        ("removed", 1, 1, 2),
        ("removed", 10, 1, 10),
        ("uncommitted", 1, 1, 9),
    ]


def test_row_changes_exclude_unchanged_rows_in_rewritten_files(spark, tables):
    changes = collect_sorted_tuples(lake.lake_row_changes(spark, tables).drop("ts"))
    assert changes == [
        (0, "a", 0, 1),
        (0, "a", 1, 1),
        (0, "b", None, 10),
        (2, "a", 1, -1),
        (2, "a", 2, 1),
        (3, "b", None, -10),
    ]


def test_batching_and_transport_delays_split_at_last_tick_in_message(spark, tables):
    assert collect_sorted_tuples(messages.tick_delay_breakdown(spark, tables)) == [
        ("kafka", "batching", 3, 0, 0, 0, 100, 100),
        ("kafka", "total", 3, 1, 2, 150, 250, 250),
        ("kafka", "transport", 3, 1, 2, 150, 150, 150),
    ]


def test_loss_rate_ignores_open_windows_and_matches_injected_loss(spark, tmp_path):
    """Each window has two versions. Windows in the last 11 seconds of the run never expire."""
    updates = [
        (str(symbol), delay, timestamp_at(second), 1.0, count)
        for second in range(100)
        for symbol in range(40)
        for count, delay in [(1, -900), (1, -400), (2, -400), (2, 10100)][
            : 4 if second < 89 else 3
        ]
    ]
    rng = Random(0)
    records = [(1, "kafka", *row) for row in updates] + [
        (2, "kafka", *row) for row in updates if rng.random() > 0.1
    ]
    report = latency.update_delivery_report(
        spark, write_tables(tmp_path, latency_records=records)
    )
    lossless, lossy = collect_rows(report.orderBy("run_id"))
    assert (lossless["loss_rate"], lossless["still_open"]) == (0, 11 * 40)
    assert lossy["loss_rate"] == pytest.approx(0.1, abs=0.01)
