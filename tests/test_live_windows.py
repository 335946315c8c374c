"""Test both aggregators and the subscription against a fixed sequence of tick batches."""

import json
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.odd_tables import START, timestamp_at, make_tick_payload
from tickloom.operators.changelog import running_updates, to_signed_changelog
from tickloom.settings import SECOND, WindowRule
from tickloom.sources.brokers import Broker
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.tables import load_table
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.aggregator import (
    start_exact_aggregator,
    start_watermark_aggregator,
)
from tickloom.streaming.open_windows import OpenWindows
from tickloom.streaming.runtime import Run
from tickloom.streaming.subscription import subscribe

TICK_SCHEMA = "symbol string, ts timestamp, price double, arrived_at timestamp"
MESSAGE_SCHEMA = "arrived_at timestamp, payload binary"
UNEVEN_RULE = WindowRule(
    timedelta(seconds=1.5), timedelta(seconds=9.7), timedelta(seconds=2)
)
# Each inner list is one commit of (symbol, second, price) ticks.
TICK_BATCHES = [
    [("a", 0.1, 100.0), ("a", 0.9, 200.0), ("b", 0.5, 300.0), ("a", 1.0, 400.0)],
    [("b", 10.5, 500.0)],
    [("a", 0.2, 110.0)],
    [("b", 11.0, 600.0), ("b", 0.4, 150.0)],
    [("a", 0.3, 120.0)],
    [("a", 0.4, 130.0)],
    [("c", 60.0, 700.0)],
]


def commit(number):
    return [
        (symbol, timestamp_at(second), price, timestamp_at(100 + number))
        for symbol, second, price in TICK_BATCHES[number]
    ]


def spelled(row):
    op_prefix = {"add": "+", "retract": "-", "expire": "x", None: ""}[row.get("op")]
    second = (row["window_start"] - START).seconds
    return (
        f"{op_prefix}{row['symbol']}{second}={row['price_sum']:g}/{row['tick_count']:g}"
    )


def advance(spark, windows, number, ticks):
    changes = []
    batch_df = spark.createDataFrame(ticks, TICK_SCHEMA)
    windows.advance(
        batch_df,
        MicroBatch("test", number),
        lambda df: changes.extend(collect_rows(df.drop("step"))),
    )
    return changes


def read_published_aggregates(topic):
    messages = collect_rows(topic.history())
    for message in messages:
        message["op"] = (
            brute.deserialize_payload(message["payload"]).to_pylist()[0].get("op")
        )
    return sorted(map(spelled, brute.aggregates_in(messages)))


def create_batch_messages(spark, commit_numbers):
    rows = [
        (timestamp_at(100 + n), make_tick_payload(*(tick[:3] for tick in commit(n))))
        for n in commit_numbers
    ]
    return spark.createDataFrame(
        [*rows, (timestamp_at(100 + commit_numbers[0]), b"not arrow")], MESSAGE_SCHEMA
    )


def test_changes_and_state_after_each_commit(spark, folder):
    expected = [
        ("+a0=300/2 +a1=400/1 +b0=300/1", 3),
        ("+b10=500/1", 4),
        ("+a0=410/3 -a0=300/2", 4),
        ("+b0=450/2 +b11=600/1 -b0=300/1 xa0=410/3 xb0=450/2", 3),
        ("", 3),
        ("", 3),
        ("+c60=700/1 xa1=400/1 xb10=500/1 xb11=600/1", 1),
    ]
    for number, (expected_changes, open_window_count) in enumerate(expected):
        windows = OpenWindows(folder, whole_commits=True)
        actual_changes = advance(spark, windows, number, commit(number))
        assert sorted(map(spelled, actual_changes)) == expected_changes.split()
        assert windows.state.read().count() == open_window_count


def test_commit_split_across_micro_batches_is_treated_as_one(spark, folder):
    windows = OpenWindows(folder)
    batches = [
        [
            ("a", timestamp_at(0), 1.0, timestamp_at(100)),
            ("b", timestamp_at(11), 1.0, timestamp_at(101)),
        ],
        [],
        [("a", timestamp_at(0), 2.0, timestamp_at(101.009))],
        [("a", timestamp_at(0), 4.0, timestamp_at(101.01))],
        [("a", timestamp_at(0), 8.0, timestamp_at(50))],
    ]
    changes = [
        sorted(map(spelled, advance(spark, windows, *batch)))
        for batch in enumerate(batches)
    ]
    assert changes == [
        ["+a0=1/1", "+b11=1/1"],
        [],
        ["+a0=3/2", "-a0=1/1"],
        ["xa0=3/2"],
        [],
    ]


def test_streaming_and_batch_changelogs_match_with_custom_window_config(
    spark, odd_dir, folder
):
    ticks = brute.read_table_rows(odd_dir, "ticks")
    expected = brute.build_changelog(ticks, UNEVEN_RULE)
    updates_df = running_updates(load_table(spark, odd_dir, "ticks"), UNEVEN_RULE)
    assert_same_rows(to_signed_changelog(updates_df).drop("step"), expected)

    for tick in ticks:
        tick["read"] = brute.floor_time(tick["arrived_at"], 20 * UNEVEN_RULE.commit)
    batches = [rows for _, rows in sorted(brute.group_rows(ticks, "read").items())]
    windows = OpenWindows(folder, UNEVEN_RULE, whole_commits=True)
    streamed_changes = [
        change
        for batch in enumerate(batches)
        for change in advance(spark, windows, *batch)
    ]
    assert_same_rows(streamed_changes, expected)


@pytest.mark.parametrize(
    "rule", [WindowRule(), UNEVEN_RULE, WindowRule(cutoff=timedelta(0))]
)
def test_large_batch_computes_expiry_per_window_not_per_row(
    spark, odd_dir, folder, monkeypatch, capsys, rule
):
    monkeypatch.setattr("tickloom.streaming.open_windows.ONE_TASK_ROWS", 0)
    changes = []

    def explain_and_collect(changes_df):
        changes_df.explain()
        changes.extend(collect_rows(changes_df.drop("step")))

    ticks_df = load_table(spark, odd_dir, "ticks")
    OpenWindows(folder, rule, whole_commits=True).advance(
        ticks_df, MicroBatch("test", 0), explain_and_collect
    )
    assert_same_rows(
        changes, brute.build_changelog(brute.read_table_rows(odd_dir, "ticks"), rule)
    )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "lambdafunction" not in plan


def test_large_and_small_batch_paths_match_on_partial_commits(
    spark, folder, monkeypatch
):
    def collect_changes(name):
        windows = OpenWindows(folder / name)
        batches = [commit(0), commit(3), [], commit(4)]
        return [
            sorted(map(spelled, advance(spark, windows, *batch)))
            for batch in enumerate(batches)
        ]

    expected = collect_changes("small")
    monkeypatch.setattr("tickloom.streaming.open_windows.ONE_TASK_ROWS", 0)
    assert collect_changes("large") == expected


@pytest.mark.parametrize(
    ("emit", "expected"),
    [
        ("updates", "a0=300/2 a0=410/3 a1=400/1 b0=300/1 b0=450/2 b10=500/1 b11=600/1"),
        ("final", "a0=410/3 b0=450/2"),
        (
            "changelog",
            "+a0=300/2 +a0=410/3 +a1=400/1 +b0=300/1 +b0=450/2 +b10=500/1 +b11=600/1 "
            "-a0=300/2 -b0=300/1 xa0=410/3 xb0=450/2",
        ),
    ],
)
def test_exact_aggregator_publishes_each_commit_of_a_micro_batch(
    spark, folder, emit, expected
):
    source = SegmentLog(folder / "ticks", MESSAGE_SCHEMA)
    quarantine = Quarantine(folder / "bad")
    sink = Broker(spark, "kafka", folder=folder).topic("aggregate")
    source.append(create_batch_messages(spark, range(6)), "all")
    start_exact_aggregator(
        source.stream(), sink, quarantine, Run(folder / "run"), emit=emit
    ).wait()
    assert read_published_aggregates(sink) == expected.split()
    assert collect_sorted_tuples(quarantine.read(), "payload", "status") == [
        (b"not arrow", "unreadable")
    ]


@pytest.mark.parametrize(
    ("emit", "expected"),
    [
        (
            "updates",
            "a0=300/2 a0=410/3 a1=400/1 b0=300/1 b0=450/2 b10=500/1 b11=600/1 c60=700/1",
        ),
        ("final", "a0=410/3 a1=400/1 b0=450/2 b10=500/1 b11=600/1"),
    ],
)
def test_watermark_aggregator_drops_late_ticks_and_purges_state(
    spark, folder, emit, expected
):
    source = SegmentLog(folder / "ticks", MESSAGE_SCHEMA)
    quarantine = Quarantine(folder / "bad")
    sink = Broker(spark, "redis", folder=folder).topic("aggregate")
    run_config = Run(folder / "run", tasks=2)
    for commit_numbers in ([0, 1], [2, 3], [4, 5, 6]):
        source.append(
            create_batch_messages(spark, commit_numbers), str(commit_numbers[0])
        )
        job = start_watermark_aggregator(
            source.stream(), sink, quarantine, run_config, emit=emit
        )
        job.wait()
    assert read_published_aggregates(sink) == expected.split()
    state_metrics = job.queries[0].lastProgress.stateOperators[0]
    assert (state_metrics.numRowsTotal, state_metrics.numShufflePartitions) == (1, 2)
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"
    assert quarantine.read().count() == 3


def test_watermark_aggregator_aborts_if_quarantine_fails_to_start(spark, folder):
    (folder / "run/quarantine").write_text("a file where the checkpoint needs a folder")
    source = SegmentLog(folder / "ticks", MESSAGE_SCHEMA).stream()
    sink = Broker(spark, "kafka", folder=folder).topic("aggregate")
    with pytest.raises(Py4JJavaError):
        start_watermark_aggregator(
            source, sink, Quarantine(folder), Run(folder / "run", SECOND)
        )
    assert not spark.streams.active


def test_subscriber_is_called_in_order_for_each_window(spark, folder, tmp_path):
    def on_change(key, row, time, is_addition):
        with open(
            tmp_path / f"{key[0]}-{key[1].timestamp():.0f}.calls", "a"
        ) as call_log:
            print(
                json.dumps([time.timestamp(), is_addition, row.tick_count]),
                file=call_log,
            )

    source = SegmentLog(folder / "ticks", TICK_SCHEMA)
    source.append(
        spark.createDataFrame([t for n in range(7) for t in commit(n)], TICK_SCHEMA),
        "all",
    )
    subscribe(source.stream(), on_change, Run(folder / "run")).wait()
    lines = (tmp_path / f"b-{START.timestamp():.0f}.calls").read_text().splitlines()
    opened_at = timestamp_at(100).timestamp()
    closed_at = timestamp_at(103).timestamp()
    expected = [
        [opened_at, True, 1],
        [closed_at, False, 1],
        [closed_at, True, 2],
        [closed_at, False, 2],
    ]
    assert list(map(json.loads, lines)) == expected


@pytest.mark.parametrize(
    "wrong", [{"length": timedelta(0)}, {"cutoff": timedelta(seconds=-1)}]
)
def test_rejects_invalid_window_config(wrong):
    with pytest.raises(ValueError):
        WindowRule(**wrong)
