"""Test that expensive steps are not recomputed by downstream consumers. All feeds are synthetic."""

import math
from datetime import timedelta

import duckdb
import pytest

from tests import brute_force as brute
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.odd_tables import timestamp_at
from tickloom.operators.changelog import updates_per_tick
from tickloom.operators.cutoff import window_close_positions, summarise_first_arrivals
from tickloom.operators.messages import pack_ticks
from tickloom.plans.streams import CHANGE_SUBSCRIPTION_MIRROR_SQL
from tickloom.plans.windows import PER_TICK_UPDATES_SQL
from tickloom.settings import WindowRule
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming import mirror
from tickloom.streaming.runtime import Run

# Covers nulls, NaN, an empty symbol, a duplicate row, and a tick that arrives after the cutoff.
EDGE_CASE_TICKS = [
    (1, "a", timestamp_at(0.1), 1.0, timestamp_at(100)),
    (2, None, timestamp_at(0.2), None, timestamp_at(100)),
    (3, "a", None, 2.0, timestamp_at(101)),
    (4, "a", timestamp_at(0.9), 4.0, timestamp_at(101)),
    (4, "a", timestamp_at(0.9), 4.0, timestamp_at(101)),
    (5, "", timestamp_at(11), math.nan, timestamp_at(102)),
    (6, "a", timestamp_at(0.5), 8.0, timestamp_at(103)),
    (7, None, timestamp_at(1), 16.0, timestamp_at(103)),
]
parametrize_feeds = pytest.mark.parametrize(
    "rows", [EDGE_CASE_TICKS, []], ids=["odd", "empty"]
)


def create_ticks_database(ticks_df):
    connection = duckdb.connect()
    connection.register("ticks", ticks_df.toArrow())
    return connection


def with_read_counter(df):
    """Return an instrumented `df` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@parametrize_feeds
def test_subscriber_output_is_materialized_before_mirror_writes(
    spark, folder, monkeypatch, rows
):
    rows_received = spark.sparkContext.accumulator(0)
    counts_at_fork = []
    original_listen = mirror._listen
    original_side_by_side = mirror.side_by_side

    def spy_listen(batches):
        batches = list(batches)
        rows_received.add(sum(map(len, batches)))
        return original_listen(batches)

    def spy_side_by_side(*args):
        counts_at_fork.append(rows_received.value)
        return original_side_by_side(*args)

    monkeypatch.setattr(mirror, "_listen", spy_listen)
    monkeypatch.setattr(mirror, "side_by_side", spy_side_by_side)
    ticks_df = spark.createDataFrame(rows, SCHEMAS["ticks"])
    source = SegmentLog(folder / "in", ticks_df.schema)
    subscriber = mirror.Mirror(folder / "out")
    source.append(ticks_df, "all")
    subscriber.follow(source.stream(), Run(folder / "run"), whole_commits=True).wait()

    summary = subscriber.summary().toArrow()
    assert_matches_sql(
        summary, create_ticks_database(ticks_df), CHANGE_SUBSCRIPTION_MIRROR_SQL
    )
    change_count = sum(
        r["additions"] + r["retractions"] + r["expiries"] for r in collect_rows(summary)
    )
    assert counts_at_fork == [change_count] == [rows_received.value]


@pytest.mark.parametrize(("size", "passes"), [(80_004, 3), (24, 4), (0, 0)])
def test_pack_ticks_counts_and_samples_large_feed_in_one_pass(spark, size, passes):
    # Every row is duplicated, some values are null, and all ticks have the same arrival time.
    ids_df = spark.range(size).selectExpr(f"id % greatest({size} div 2, 1) AS tick_id")
    ticks_df, rows_read = with_read_counter(
        ids_df.selectExpr(
            "tick_id",
            "if(tick_id % 5 = 0, null, 'a') AS symbol",
            "timestamp_millis(nullif(tick_id % 7, 0)) AS ts",
            "double(tick_id) AS price",
            "timestamp_millis(0) AS arrived_at",
        )
    )
    messages = sorted(pack_ticks(ticks_df).collect())
    assert rows_read.value == passes * size
    prices = [
        brute.deserialize_payload(message.payload)["price"].to_pylist()
        for message in messages
    ]
    expected_prices = [index // 2 for index in range(size)]
    assert prices == [
        expected_prices[start : start + 10] for start in range(0, size, 10)
    ]


def create_out_of_order_feed(spark, is_flood="false"):
    """Create ticks near the epoch, arriving seven at a time, up to 13 s late, in descending ID order."""
    return spark.range(-5000, 5000).selectExpr(
        "-id AS tick_id",
        f"if({is_flood}, null, string(id % 3)) AS symbol",
        f"timestamp_millis(if({is_flood}, -110000, id * 20 - pmod(hash(id), 13000))) AS ts",
        "double(nullif(id % 11, 0)) AS price",
        "timestamp_millis(id div 7) AS arrived_at",
    )


def test_updates_per_tick_scans_unskewed_feed_twice(spark):
    ticks_df, rows_read = with_read_counter(feed_df := create_out_of_order_feed(spark))
    assert_matches_sql(
        updates_per_tick(ticks_df), create_ticks_database(feed_df), PER_TICK_UPDATES_SQL
    )
    assert rows_read.value == 2 * feed_df.count()


def test_updates_per_tick_splits_skewed_window_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.slicing.ROWS_PER_TASK", 500)
    feed_df = create_out_of_order_feed(spark, is_flood="id < 0")
    updates_df = updates_per_tick(feed_df)
    assert_matches_sql(updates_df, create_ticks_database(feed_df), PER_TICK_UPDATES_SQL)
    assert max(updates_df.select("tick_count").rdd.glom().map(len).collect()) <= 4 * 500


@parametrize_feeds
def test_updates_per_tick_preserves_nulls_and_duplicates(spark, rows):
    updates_df = updates_per_tick(spark.createDataFrame(rows, SCHEMAS["ticks"]))
    actual = collect_sorted_tuples(updates_df, "tick_id", "tick_count", "price_sum")
    expected = "1:1.0/1 2:None/1 4:5.0/2 4:9.0/3 5:nan/1 7:16.0/1" if rows else ""
    assert [
        f"{tick_id}:{total}/{count}" for tick_id, count, total in actual
    ] == expected.split()


def test_first_arrivals_preserve_close_positions_with_unaligned_cutoff(spark):
    feed_df = create_out_of_order_feed(spark)
    config = WindowRule(timedelta(seconds=1.5), timedelta(seconds=9.7))
    actual = window_close_positions(
        summarise_first_arrivals(feed_df, "arrived_at", config), "arrived_at", config
    )
    assert_same_rows(actual, window_close_positions(feed_df, "arrived_at", config))
