"""Consumers of the aggregate topic: the latency logger, latency monitor and aggregate saver."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tickloom.folders import Location
from tickloom.functions.payloads import AGGREGATE_WIRE_SCHEMA
from tickloom.functions.time import time_bucket_start, wall_clock
from tickloom.operators.latency import filter_live_updates
from tickloom.operators.latency_records import to_lines, with_delay
from tickloom.operators.messages import (
    explode_aggregates,
    decode_aggregates,
    parse_messages,
)
from tickloom.operators.windows import WINDOW_COLUMNS, WINDOW_KEY, WINDOW_SCHEMA
from tickloom.settings import DEFAULT_LIMITS, MINUTE, SECOND, DelayLimits
from tickloom.sources.latency_log import LatencyLog
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
_PERIOD_SCHEMA = (
    "broker string, period_start timestamp, update_count bigint, slow_count bigint, "
    "outlier_count bigint, max_delay double, alert boolean"
)


@dataclass(frozen=True)
class AlertRule:
    """Raise an alert for a `period` in which more than one in `tolerated` updates is slow."""

    period: timedelta = 10 * SECOND
    tolerated: int = 20
    limits: DelayLimits = DEFAULT_LIMITS


DEFAULT_ALERT_RULE = AlertRule()


def add_receive_metadata(messages: DataFrame, broker: str) -> DataFrame:
    """Add the `broker` name and a wall-clock `received_at` timestamp to live messages."""
    return messages.withColumns({"broker": lit(broker), "received_at": wall_clock()})


def start_latency_logger(
    received_df: DataFrame, log: LatencyLog, quarantine: Quarantine, run: Run
) -> Job:
    """Append a line to its broker's log for each aggregate. A new run truncates the logs."""
    log.open_for(run.identity())

    def process_batch(parsed_df: DataFrame, batch: MicroBatch) -> None:
        with quarantine.screen(parsed_df, batch.name):
            log.append(to_lines(with_delay(explode_aggregates(parsed_df))), batch)

    return run.each_batch(
        parse_messages(received_df, AGGREGATE_WIRE_SCHEMA), process_batch
    )


def open_period_table(root: Location) -> StoredTable:
    """Return the latency monitor's table, which has one row per broker and period."""
    return StoredTable(root, _PERIOD_SCHEMA, time_column="period_start")


def start_latency_monitor(
    received_df: DataFrame,
    period_table: StoredTable,
    run: Run,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> Job:
    """Maintain latency metrics and the alert flag for each broker and receive-time period."""
    metrics = filter_live_updates(
        with_delay(decode_aggregates(received_df)), rule.limits
    ).select(
        "broker",
        time_bucket_start("received_at", rule.period).alias("period_start"),
        lit(1).alias("update_count"),
        (col("delay") > rule.limits.slow).cast("int").alias("slow_count"),
        (col("delay") > rule.limits.outlier).cast("int").alias("outlier_count"),
        col("delay").alias("max_delay"),
    )
    aggregate_metrics = partial(_aggregate_period_metrics, tolerated=rule.tolerated)
    return run.each_batch(
        metrics, lambda df, batch: period_table.fold(df, aggregate_metrics, batch)
    )


def open_saved_window_table(
    root: Location,
    initial_windows: DataFrame | None = None,
    part_length: timedelta = MINUTE,
) -> StoredTable:
    """Return the aggregate saver's table, seeding it with `initial_windows` only if it is new."""
    schema = f"{WINDOW_SCHEMA}, outcome string"
    table = StoredTable(
        root, schema, time_column="window_start", part_length=part_length
    )
    if initial_windows is not None and not table.exists():
        table.replace(initial_windows.withColumn("outcome", lit(KEPT)))
    return table


def start_aggregate_saver(
    messages: DataFrame, table: StoredTable, quarantine: Quarantine, run: Run
) -> Job:
    """Upsert the aggregate with the highest tick count for each window.

    `outcome` records whether a row was kept, updated or inserted relative to the initial windows.
    """

    def process_batch(parsed_df: DataFrame, batch: MicroBatch) -> None:
        with quarantine.screen(parsed_df, batch.name):
            updates = explode_aggregates(parsed_df).select(*WINDOW_COLUMNS)
            tick_count = col("tick_count").try_cast("long")
            upsert_cols = {"tick_count": tick_count, "outcome": lit(INSERTED)}
            table.fold(updates.withColumns(upsert_cols), _deduplicate_windows, batch)

    return run.each_batch(
        parse_messages(messages, AGGREGATE_WIRE_SCHEMA), process_batch
    )


def _aggregate_period_metrics(metrics: DataFrame, tolerated: int) -> DataFrame:
    counts = [
        F.sum(name).alias(name)
        for name in ("update_count", "slow_count", "outlier_count")
    ]
    return (
        metrics.groupBy("broker", "period_start")
        .agg(*counts, F.max("max_delay").alias("max_delay"))
        .withColumn("alert", col("slow_count") * tolerated > col("update_count"))
    )


def _deduplicate_windows(versions: DataFrame) -> DataFrame:
    """Keep the row with the highest tick count for each window, regardless of input order.

    Ties are broken in favor of an initial row, then the highest price sum.
    """
    is_initial = (col("outcome") == KEPT).alias("is_initial")
    top_row = F.max(struct("tick_count", is_initial, "price_sum", "window_end"))
    existed_initially = bool_or(col("outcome") != INSERTED)
    outcome = (
        when(top_row["is_initial"], KEPT)
        .when(existed_initially, UPDATED)
        .otherwise(INSERTED)
    )
    return versions.groupBy(*WINDOW_KEY).agg(
        *(
            top_row[name].alias(name)
            for name in ("window_end", "price_sum", "tick_count")
        ),
        outcome.alias("outcome"),
    )
