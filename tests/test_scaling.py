"""Test the skew-handling operators and the physical plans of scans and joins."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, timestamp_seconds, when

from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.odd_tables import timestamp_at
from tickloom.functions.time import assume_utc, iso_utc
from tickloom.operators.joins import materialise_lookup
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.running import (
    WindowFrame,
    with_lookback_columns,
    running_max,
    running_sum,
    scan_balanced,
)
from tickloom.operators.slicing import MAX_SLICES, SLICE, plan_slices
from tickloom.plans import latency, messages, windows
from tickloom.streaming.sessions import merge_spans

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share a null key and the same `time`."""
    is_hot_key = col("id") % 3 == 0
    return spark.range(NUM_ROWS).select(
        "id",
        when(~is_hot_key, col("id") % 1000).cast("string").alias("key"),
        timestamp_seconds(when(is_hot_key, 0).otherwise(F.hash("id") % 500)).alias(
            "time"
        ),
        when(col("id") % 7 > 0, F.hash("id") % 100).alias("value"),
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("slices", [16, 2 * MAX_SLICES])
def test_slice_size_is_bounded_for_hot_keys(skewed, slices):
    slice_plan = plan_slices(skewed, ["key"], ["time", "id"], slices)
    slice_sizes_df = slice_plan.apply(skewed).groupBy("key", SLICE).count()
    assert len(slice_plan.cuts) < min(slices, MAX_SLICES)
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 2 * max(
        NUM_ROWS / slices, 2
    )


@pytest.mark.parametrize("slices_per_task", [4, 1000])
def test_sliced_scans_match_native_window_functions(
    skewed, monkeypatch, slices_per_task
):
    monkeypatch.setattr("tickloom.operators.slicing.SLICES_PER_TASK", slices_per_task)
    window_spec = Window.partitionBy("key").orderBy("time", "id")
    expected = skewed.select(
        "*",
        F.sum("value").over(window_spec).alias("through"),
        F.max("value")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.sum("value").over(Window.partitionBy("key")).alias("whole"),
    )
    aggregations = {
        "through": running_sum("value"),
        "before": running_max("value", WindowFrame.BEFORE),
        "whole": running_sum("value", WindowFrame.WHOLE),
    }
    assert_same_rows(
        scan_balanced(skewed, ["key"], ["time", "id"], **aggregations), expected
    )


def test_quantiles_are_exact_for_skewed_and_small_groups(skewed):
    values_df = skewed.dropna(subset="value")
    expected = values_df.groupBy("key").agg(
        lit("p90").alias("statistic"),
        expr("int(percentile_disc(0.9) WITHIN GROUP (ORDER BY value)) AS value"),
    )
    assert_same_rows(
        exact_quantiles(values_df, ["key"], ["value"], {"p90": 0.9}), expected
    )


def test_quantiles_are_exact_with_nan_and_infinite_boundaries(spark):
    special_values = lit([-math.inf, 0.0, math.inf, math.nan])
    values_df = spark.range(4000).select(
        special_values[(col("id") % 4).cast("int")].alias("value")
    )
    probabilities = {"a": 0.25, "b": 0.2501, "c": 0.75, "d": 0.7501}
    actual = collect_sorted_tuples(
        exact_quantiles(values_df, [], ["value"], probabilities)
    )
    assert [str(value) for _, value in actual] == ["-inf", "0.0", "inf", "nan"]


def test_lookback_crosses_time_block_boundaries(spark):
    seconds_df = spark.range(-4000, 4000).select(
        timestamp_seconds("id").alias("time"), "id"
    )
    lagged_df = with_lookback_columns(
        seconds_df,
        [],
        "time",
        timedelta(seconds=5),
        lambda w: {"then": lag("id", 5).over(w)},
    )
    expected = [(n, n - 5 if n >= -3995 else None) for n in range(-4000, 4000)]
    assert collect_sorted_tuples(lagged_df, "id", "then") == expected


def test_sessions_merge_across_time_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.running.BLOCK_BITS", 1)
    seconds = [0, 0, *range(5, 45, 5), 46, 46, 100, 105, 110]
    rows = [
        (symbol, timestamp_at(s), timestamp_at(s), 1, None, True)
        for symbol in "ab"
        for s in seconds
    ]
    schema = (
        "symbol string, session_start timestamp, session_end timestamp, tick_count long, "
        "silence_us long, is_changed boolean"
    )
    sessions_df = merge_spans(spark.createDataFrame(rows, schema), timedelta(seconds=5))
    expected = [
        (timestamp_at(0), timestamp_at(40), 10, None, False),
        (timestamp_at(46), timestamp_at(46), 2, 6_000_000, False),
        (timestamp_at(100), timestamp_at(110), 3, 54_000_000, True),
    ]
    actual = collect_sorted_tuples(sessions_df.drop("session_no", "is_changed"))
    assert actual == [(symbol, *session) for symbol in "ab" for session in expected]


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, capsys):
    lookup_df = spark.range(10).select("id", lit("x" * 1000).alias("name"))
    assert "BroadcastHashJoin" in get_query_plan(
        skewed.join(materialise_lookup(lookup_df, 20_000), "id"), capsys
    )
    assert "SortMergeJoin" in get_query_plan(
        skewed.join(materialise_lookup(lookup_df, 5_000), "id"), capsys
    )


def test_window_totals_use_one_shuffle_with_pruning_and_filter_pushdown(
    spark, odd_dir, capsys
):
    plan = get_query_plan(windows.tick_window_totals(spark, odd_dir), capsys)
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(ts)]" in plan and "arrived_at" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (windows.window_running_updates, 2),
        (windows.window_changelog, 2),
        (windows.cutoff_sweep, 3),
    ],
)
def test_ticks_are_aggregated_before_broadcast_join(
    spark, odd_dir, capsys, query, shuffles
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") == shuffles
    assert (
        plan.index("BroadcastHashJoin")
        < plan.index("partial_count(1)")
        < plan.index("FileScan")
    )


def test_payloads_and_log_lines_are_parsed_once(spark, odd_dir, capsys):
    assert (
        get_query_plan(messages.payload_schema_report(spark, odd_dir), capsys).count(
            "ArrowEval"
        )
        == 1
    )
    assert (
        get_query_plan(messages.tick_payload_decode(spark, odd_dir), capsys).count(
            "ArrowEval"
        )
        == 1
    )
    assert (
        get_query_plan(latency.latency_slow_updates(spark, odd_dir), capsys).count(
            "from_json"
        )
        == 1
    )


def test_assume_utc_ignores_session_time_zone_dst_transitions(spark):
    naive_timestamps = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00.000120",
        "1969-12-31 23:59:59.500000",
    ]
    utc_col = assume_utc(col("text").cast("timestamp_ntz"))
    df = spark.createDataFrame([(text,) for text in naive_timestamps], "text string")
    expected = sorted(
        datetime.fromisoformat(text).replace(tzinfo=UTC) for text in naive_timestamps
    )
    actual = collect_sorted_tuples(
        df.select(utc_col.alias("instant"), iso_utc(utc_col).alias("iso"))
    )
    assert actual == [(timestamp, timestamp.isoformat()) for timestamp in expected]
