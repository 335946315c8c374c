"""Streaming aggregation of tick messages into window aggregate messages.

There are two implementations. `start_exact_aggregator` evaluates lateness per commit, so its totals
don't depend on micro-batch boundaries. `start_watermark_aggregator` uses Spark's state store and
watermark: it has lower latency, but may accept ticks a micro-batch or two past the cutoff.
"""

import math
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window, xxhash64

from tickloom.folders import Location
from tickloom.functions.payloads import TICK_WIRE_SCHEMA
from tickloom.functions.time import to_micros, shift_timestamp
from tickloom.operators.changelog import ADD, EXPIRE
from tickloom.operators.messages import (
    aggregate_payload,
    encode_aggregates,
    parse_messages,
    explode_ticks,
)
from tickloom.operators.windows import WINDOW_SCHEMA, tick_totals, window_end
from tickloom.settings import DEFAULT_WINDOW_CONFIG, WindowRule
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.topic import Topic
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.open_windows import OpenWindows
from tickloom.streaming.runtime import Job, Run

# Spark's watermark starts at 1970 and would silently drop older ticks. Event time is therefore
# shifted 2000 years ahead, which is why progress reports show dates such as 4025-03-03.
WATERMARK_LEAD = timedelta(days=730_485)


class Emit(StrEnum):
    """The output mode of an aggregator.

    `updates` emits running totals, and `final` emits each window once it has closed. `changes`
    emits every addition, retraction and expiry as an ordinary message, without its change type.
    `changelog` emits the same with the change type in an extra `op` column.
    """

    UPDATES = "updates"
    FINAL = "final"
    CHANGES = "changes"
    CHANGELOG = "changelog"


def start_exact_aggregator(
    source: DataFrame,
    sink: Topic,
    quarantine: Quarantine,
    run: Run,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
    emit: Emit = Emit.UPDATES,
    whole_commits: bool = False,
) -> Job:
    """Aggregate the message stream `source` using the window length, cutoff and commits of `rule`.

    Each window's messages are published in order. Set `whole_commits` if the source never splits a
    commit across micro-batches, so the last commit's expiries don't wait for further input.
    """
    op_filter = {Emit.UPDATES: ADD, Emit.FINAL: EXPIRE}.get(Emit(emit))
    window_state = OpenWindows(run.checkpoint / "open-windows", rule, whole_commits)
    end_col = window_end(rule.length)
    payload_col = aggregate_payload(signed=emit == Emit.CHANGELOG)
    key_col = xxhash64("symbol", "window_start").cast("string").alias("key")

    def process_batch(parsed_df: DataFrame, batch: MicroBatch) -> None:
        def publish_changes(changes: DataFrame) -> None:
            filtered_df = (
                changes.filter(f"op = '{op_filter}'") if op_filter else changes
            )
            sorted_df = filtered_df.sortWithinPartitions(
                "window_start", "symbol", "step"
            )
            sink.publish(
                sorted_df.select("*", end_col).select(key_col, payload_col), batch.name
            )

        with quarantine.screen(parsed_df, batch.name):
            window_state.advance(explode_ticks(parsed_df), batch, publish_changes)

    return run.each_batch(
        parse_messages(run.narrowed(source), TICK_WIRE_SCHEMA), process_batch
    )


def start_watermark_aggregator(
    source: DataFrame,
    sink: Topic,
    quarantine: Quarantine,
    run: Run,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
    emit: Emit = Emit.UPDATES,
) -> Job:
    """Aggregate the message stream `source` in Spark's state store, one micro-batch at a time.

    A separate query quarantines invalid messages, so writing them never delays an aggregate.
    """
    if Emit(emit) in (Emit.CHANGES, Emit.CHANGELOG):
        raise ValueError("only the exact aggregator can emit retractions")

    def publish_batch(messages: DataFrame, batch: MicroBatch) -> None:
        if sink.holds(batch.name):
            # Force evaluation: Spark commits a micro-batch's state only as its rows are consumed.
            messages.count()
        sink.publish(messages, batch.name)

    def quarantine_invalid(messages: DataFrame, batch: MicroBatch) -> None:
        quarantine.keep(messages, batch.name)

    parsed_df = parse_messages(run.narrowed(source), TICK_WIRE_SCHEMA)
    aggregates = encode_aggregates(
        aggregate_with_watermark(explode_ticks(parsed_df), rule)
    )
    output_mode = "update" if emit == Emit.UPDATES else "append"
    aggregation_job = run.each_batch(aggregates, publish_batch, output_mode)
    try:
        return aggregation_job + run.sideline("quarantine").each_batch(
            parsed_df, quarantine_invalid
        )
    except BaseException:
        aggregation_job.stop()
        raise


def open_closed_window_table(root: Location) -> SegmentLog:
    """Return the append-only table that `start_closed_windows` writes to."""
    return SegmentLog(root, WINDOW_SCHEMA)


def start_closed_windows(
    ticks: DataFrame,
    table: SegmentLog,
    run: Run,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
    whole_commits: bool = False,
) -> Job:
    """Append each window of a tick stream to `table` exactly once, on the commit that closes it."""
    window_state = OpenWindows(run.checkpoint / "open-windows", rule, whole_commits)

    def process_batch(new_ticks: DataFrame, batch: MicroBatch) -> None:
        def append_closed_windows(changes: DataFrame) -> None:
            closed_df = changes.filter(col("op") == EXPIRE).select(
                "*", window_end(rule.length)
            )
            table.append(closed_df, batch.name)

        window_state.advance(new_ticks, batch, append_closed_windows)

    return run.each_batch(ticks, process_batch)


def aggregate_with_watermark(
    ticks: DataFrame, rule: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute window totals as a streaming aggregation whose state Spark evicts at the cutoff."""
    time_shift = math.ceil(WATERMARK_LEAD / rule.length) * rule.length
    return (
        ticks.filter(col("ts").isNotNull())
        .select("symbol", "price", shift_timestamp("ts", time_shift).alias("clock"))
        .withWatermark("clock", f"{to_micros(rule.cutoff)} microseconds")
        .groupBy("symbol", window("clock", f"{to_micros(rule.length)} microseconds"))
        .agg(*tick_totals())
        .select(
            "symbol",
            shift_timestamp("window.start", -time_shift).alias("window_start"),
            shift_timestamp("window.end", -time_shift).alias("window_end"),
            "price_sum",
            "tick_count",
        )
    )
