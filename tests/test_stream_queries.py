"""Test streaming queries with no SQL equivalent against row-by-row reference implementations."""

import time
from datetime import timedelta

import pytest
from pyspark import SparkContext

from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tickloom.plans import streams
from tickloom.sources import brokers


def to_window_row(change):
    key = change["symbol"], change["window_start"]
    return brute.make_window_row(key, change["price_sum"], change["tick_count"])


def get_closed_windows(data_dir):
    changes = brute.build_changelog(brute.read_table_rows(data_dir, "ticks"))
    return [to_window_row(change) for change in changes if change["op"] == "expire"]


def compute_channel_totals(data_dir):
    return brute.compute_accepted_totals(
        brute.decode_ticks(brute.read_channel_messages(data_dir))
    )


def test_topic_aggregator_applies_cutoff_per_commit(spark, data_dir):
    ticks = brute.decode_ticks(brute.read_table_rows(data_dir, "tick_messages"))
    expected = brute.compute_accepted_totals(ticks)
    assert len(expected) < len(brute.compute_window_totals(ticks))
    assert_same_rows(streams.topic_tick_aggregator(spark, data_dir), expected)


@pytest.mark.parametrize("reads", [1, 7])
def test_topic_aggregator_is_independent_of_micro_batch_size(spark, odd_dir, reads):
    expected = brute.compute_accepted_totals(
        brute.decode_ticks(brute.read_table_rows(odd_dir, "tick_messages"))
    )
    assert_same_rows(streams.topic_tick_aggregator(spark, odd_dir, reads), expected)


def test_signed_changes_are_published(spark, odd_dir):
    ticks = brute.decode_ticks(brute.read_table_rows(odd_dir, "tick_messages"))
    expected = [
        to_window_row(change) | {"op": change["op"]}
        for change in brute.build_changelog(ticks)
    ]
    published_df = streams.topic_signed_changelog(spark, odd_dir)
    actual_df = published_df.withColumn(
        "tick_count", published_df.tick_count.cast("long")
    )
    assert_same_rows(actual_df, expected)


def test_unsigned_change_feed_contains_all_changes_in_order(spark, data_dir):
    changes = brute.build_changelog(
        brute.decode_ticks(brute.read_channel_messages(data_dir))
    )
    expected = [
        {"change_no": change_no} | to_window_row(change)
        for window_changes in brute.group_rows(
            changes, "symbol", "window_start"
        ).values()
        for change_no, change in enumerate(window_changes)
    ]
    feed_df = streams.channel_change_feed(spark, data_dir)
    actual_df = feed_df.withColumn("tick_count", feed_df.tick_count.cast("long"))
    assert_same_rows(actual_df.select(*expected[0]), expected)


def test_channel_aggregator_applies_cutoff_per_commit(spark, data_dir):
    assert_same_rows(
        streams.channel_tick_aggregator(spark, data_dir),
        compute_channel_totals(data_dir),
    )


def test_closed_windows_are_written_once(spark, data_dir):
    assert_same_rows(
        streams.stream_closed_windows(spark, data_dir), get_closed_windows(data_dir)
    )


@pytest.mark.parametrize(
    ("cores", "bound"), [(1, "ONE_TASK_ROWS"), (500, "INLINE_WINDOWS")]
)
def test_results_are_independent_of_parallelism_and_query_plan(
    spark, odd_dir, monkeypatch, cores, bound
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    monkeypatch.setattr("tickloom.streaming.replay.ROWS_PER_CORE_AND_READ", 900)
    monkeypatch.setattr(f"tickloom.streaming.open_windows.{bound}", 1)
    assert_same_rows(
        streams.stream_closed_windows(spark, odd_dir), get_closed_windows(odd_dir)
    )
    assert_same_rows(
        streams.channel_tick_aggregator(spark, odd_dir), compute_channel_totals(odd_dir)
    )


def test_benchmark_receives_all_windows_and_detects_injected_delay(
    spark, odd_dir, monkeypatch
):
    original_publish = brokers._FileBackedRedisChannel.publish

    def slow_publish(topic, messages, name):
        time.sleep(4 * (topic._name == "aggregate"))
        original_publish(topic, messages, name)

    monkeypatch.setattr(brokers._FileBackedRedisChannel, "publish", slow_publish)
    baseline, delayed = collect_rows(
        streams.live_latency_benchmark(spark, odd_dir).orderBy("broker")
    )
    window_groups = brute.group_by_window(
        brute.read_table_rows(odd_dir, "ticks")
    ).values()
    expected_window_count = sum(
        len({brute.floor_time(t["arrived_at"], timedelta(seconds=5)) for t in ticks})
        for ticks in window_groups
    )
    for row in (baseline, delayed):
        assert row["fed_ticks"] == row["received_ticks"] == sum(map(len, window_groups))
        assert row["fed_windows"] == row["received_windows"] == expected_window_count
    assert delayed["p50_delay"] > baseline["p50_delay"] + 2000


def test_logger_writes_one_line_per_aggregate(spark, data_dir):
    columns = ("broker", "symbol", "delay", "window_end", "price_sum", "tick_count")
    expected = [
        {column: row[column] for column in columns}
        | {"window_end": row["window_end"].isoformat()}
        for row in brute.aggregates_in(
            brute.read_table_rows(data_dir, "aggregate_messages")
        )
    ]
    assert_same_rows(streams.latency_logger(spark, data_dir), expected)


def test_monitor_counts_slow_updates_per_period(spark, data_dir):
    updates = [
        {**row, "period": brute.floor_time(row["received_at"], timedelta(seconds=10))}
        for row in brute.aggregates_in(
            brute.read_table_rows(data_dir, "aggregate_messages")
        )
        if row["delay"] < 10000
    ]
    expected = []
    for (broker, period), rows in brute.group_rows(updates, "broker", "period").items():
        slow_count = sum(row["delay"] > 100 for row in rows)
        expected.append(
            {
                "broker": broker,
                "period_start": period,
                "update_count": len(rows),
                "slow_count": slow_count,
                "outlier_count": sum(row["delay"] > 200 for row in rows),
                "max_delay": max(row["delay"] for row in rows),
                "alert": slow_count * 20 > len(rows),
            }
        )
    assert {row["alert"] for row in expected} == {True, False}
    assert_same_rows(streams.stream_latency_monitor(spark, data_dir), expected)


def test_saver_upserts_aggregate_with_highest_tick_count(spark, data_dir):
    def ranking_key(row):
        price_sum = row["price_sum"]
        return (
            row["tick_count"],
            price_sum is not None,
            price_sum != price_sum,
            price_sum or 0,
        )

    existing_rows = brute.read_table_rows(data_dir, "saved_windows")
    expected = {
        (row["symbol"], row["window_start"]): {**row, "outcome": "kept"}
        for row in existing_rows
    }
    incoming_rows = brute.aggregates_in(
        brute.read_table_rows(data_dir, "aggregate_messages")
    )
    for key, rows in brute.group_rows(incoming_rows, "symbol", "window_start").items():
        top_row = max(rows, key=ranking_key)
        if key not in expected or top_row["tick_count"] > expected[key]["tick_count"]:
            outcome = {"outcome": "updated" if key in expected else "inserted"}
            expected[key] = (
                brute.make_window_row(
                    key, top_row["price_sum"], int(top_row["tick_count"])
                )
                | outcome
            )
    assert len({row["outcome"] for row in expected.values()}) == 3
    assert_same_rows(streams.aggregate_saver(spark, data_dir), list(expected.values()))


def test_archive_contains_each_tick_exactly_once(spark, data_dir):
    ticks = brute.decode_ticks(brute.read_table_rows(data_dir, "tick_messages"))
    dated_ticks = [
        {**tick, "tick_date": tick["ts"] and tick["ts"].date()} for tick in ticks
    ]
    expected = [
        {
            "tick_date": date,
            "symbol": symbol,
            "tick_count": len(rows),
            "message_count": len({t["message_id"] for t in rows}),
            "price_sum": brute.sum_or_none(t["price"] for t in rows),
            "min_ts": date and min(t["ts"] for t in rows),
            "max_ts": date and max(t["ts"] for t in rows),
        }
        for (date, symbol), rows in brute.group_rows(
            dated_ticks, "tick_date", "symbol"
        ).items()
    ]
    assert_same_rows(streams.stream_tick_archive(spark, data_dir), expected)


@pytest.mark.parametrize("broker", ["kafka", "redis"])
def test_round_trip_logs_aggregates_for_all_ticks(spark, odd_dir, broker):
    logged_rows = collect_rows(streams.broker_round_trip(spark, odd_dir, broker))
    assert all(row.pop("delay") is not None for row in logged_rows)
    expected = brute.compute_window_totals(brute.read_table_rows(odd_dir, "ticks"))
    for row in expected:
        del row["window_start"]
        row["window_end"] = row["window_end"].isoformat()
    assert_same_rows(logged_rows, expected)


def test_round_trip_rejects_unknown_broker(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown broker"):
        streams.broker_round_trip(spark, odd_dir, "pigeon")
