"""Sessionize a live tick stream by symbol and track the inactivity gaps between sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tickloom.folders import Location
from tickloom.functions.time import to_micros, micros_between, time_bucket_start
from tickloom.operators.running import (
    WindowFrame,
    running_max,
    running_sum,
    scan_in_blocks,
    time_block,
)
from tickloom.settings import SECOND
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run
from tickloom.workspace import cached

_KEY_COLUMNS = ("symbol", "session_start")
_SCHEMA = (
    "symbol string, session_start timestamp, session_end timestamp, tick_count bigint, "
    "silence_us bigint"
)


def open_session_table(root: Location) -> StoredTable:
    """Return the tracker's table, with one row per symbol and session, including open sessions."""
    return StoredTable(root, _SCHEMA, time_column="session_start")


def start_session_tracker(
    ticks: DataFrame,
    sessions: StoredTable,
    run_config: Run,
    gap: timedelta = 5 * SECOND,
) -> Job:
    """Upsert `sessions` from ticks in arrival order, splitting on inactivity longer than `gap`.

    Spark's session windows are emitted only after they close and do not retain the previous
    session. This job keeps each symbol's latest session as state and also writes open sessions.
    """
    state = StoredTable(run_config.checkpoint / "latest-sessions", _SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if state.has_applied(batch):
            return
        spans = _aggregate_ticks_to_spans(batch_df, gap).unionByName(
            state.read(), allowMissingColumns=True
        )
        with cached(spans), cached(merge_spans(spans, gap)) as merged_df:
            sessions.upsert(merged_df.filter("is_changed"), _KEY_COLUMNS, batch)
            state.replace(merged_df.filter("is_latest"), batch)

    return run_config.each_batch(ticks.filter(col("symbol").isNotNull()), process_batch)


def _aggregate_ticks_to_spans(ticks: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate ticks to one row per symbol and time bucket of length `gap`.

    This is safe because a symbol's ticks within one bucket always belong to the same session.
    """
    return (
        ticks.groupBy("symbol", time_bucket_start("arrived_at", gap).alias("slot"))
        .agg(
            F.min("arrived_at").alias("session_start"),
            F.max("arrived_at").alias("session_end"),
            count("*").alias("tick_count"),
            lit(True).alias("is_changed"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each symbol's spans into sessions and flag the most recent with `is_latest`.

    Spans are scanned in time blocks to distribute a single symbol's large backlog across tasks.
    """
    order_by = ["session_start", "session_end"]
    block = time_block("session_start", gap)
    end_aggregates = {
        "previous_end": running_max("session_end", WindowFrame.BEFORE),
        "last_end": running_max("session_end", WindowFrame.WHOLE),
    }
    idle_micros = micros_between("previous_end", "session_start")
    gaps_df = scan_in_blocks(spans, ["symbol"], order_by, block, **end_aggregates)
    gaps_df = gaps_df.withColumn(
        "pause", when(idle_micros > to_micros(gap), idle_micros)
    )
    gap_count = running_sum(col("pause").isNotNull().cast("int"))
    return (
        scan_in_blocks(
            gaps_df,
            ["symbol"],
            [*order_by, "previous_end"],
            block,
            session_no=gap_count,
        )
        .groupBy("symbol", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tick_count").alias("tick_count"),
            F.max(coalesce("pause", "silence_us")).alias("silence_us"),
            bool_or("is_changed").alias("is_changed"),
            bool_or(col("session_end") == col("last_end")).alias("is_latest"),
        )
    )
