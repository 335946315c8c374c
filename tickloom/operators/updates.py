"""Analyze the timing, completeness and delivery of the window updates that a consumer receives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tickloom.functions.numbers import is_valid_price
from tickloom.functions.time import delay_ms
from tickloom.operators.changelog import ADD, EXPIRE, RETRACT
from tickloom.operators.joins import materialise_lookup, join_null_safe
from tickloom.operators.running import running_count, running_sum, scan_balanced
from tickloom.settings import DEFAULT_LIMITS, DelayLimits

LOGGED_WINDOW_KEY = ("run_id", "symbol", "window_end")
READ_DELAYS_MS = (-750, -500, -250, 0, 50, 200, 1000)
REPEAT = "repeat"


def window_versions(records: DataFrame) -> DataFrame:
    """Deduplicate to one row per logged window and `tick_count`, keeping the minimum `delay`."""
    return records.groupBy(*LOGGED_WINDOW_KEY, "tick_count").agg(
        F.min("delay").alias("delay")
    )


def settle_delays(records: DataFrame) -> DataFrame:
    """Return each logged window's delay to its first update and to first reach its final count."""
    return (
        window_versions(records)
        .groupBy(*LOGGED_WINDOW_KEY)
        .agg(
            F.max("tick_count").alias("final_count"),
            count("*").alias("version_count"),
            F.min("delay").alias("first_delay"),
            max_by("delay", "tick_count").alias("settle_delay"),
        )
    )


def delivery_report(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate message loss and duplication per run from an unsigned changelog.

    Each window version is sent twice: once as an addition and once as a retraction. Assuming
    independent losses, `loss_rate` is estimated from the versions received only once. A window's
    last version is excluded, and counted as `still_open`, if the run ended before its cutoff.
    """
    versions = records.groupBy("broker", *LOGGED_WINDOW_KEY, "tick_count").agg(
        count("*").alias("copies"), F.min("delay").alias("delay")
    )
    windows = versions.groupBy("broker", *LOGGED_WINDOW_KEY).agg(
        count("*").alias("versions"),
        count_if(col("copies") == 1).alias("singles"),
        (max_by("copies", "tick_count") == 1).alias("ends_single"),
        F.sum(greatest(col("copies") - 2, lit(0))).alias("extra"),
        count_if(col("delay") >= limits.cutoff).alias("overdue"),
    )
    run_ends = materialise_lookup(
        records.groupBy("run_id").agg(F.max("window_end").alias("last_end"))
    )
    is_open = delay_ms("window_end", "last_end") <= limits.cutoff
    settled_count = F.sum("versions") - count_if(is_open)
    unpaired_count = F.sum("singles") - count_if(is_open & col("ends_single"))
    return (
        windows.join(run_ends, "run_id")
        .groupBy("run_id", "broker")
        .agg(
            F.sum("versions").alias("version_count"),
            count_if(is_open).alias("still_open"),
            unpaired_count.alias("heard_once"),
            F.sum("extra").alias("extra_copies"),
            F.sum("overdue").alias("first_heard_after_cutoff"),
            try_divide(unpaired_count, 2 * settled_count - unpaired_count).alias(
                "loss_rate"
            ),
        )
    )


def early_read_errors(
    records: DataFrame, offsets_ms: Sequence[int] = READ_DELAYS_MS
) -> DataFrame:
    """Measure completeness and mean price error per broker and read offset from the window end.

    All offsets are computed as columns of one aggregation, so the records are shuffled once.
    """
    version = struct("tick_count", "price_sum")
    as_of_columns = {
        offset_ms: f"known_{index}" for index, offset_ms in enumerate(offsets_ms)
    }
    windows = (
        records.filter(is_valid_price("price_sum"))
        .groupBy("broker", *LOGGED_WINDOW_KEY)
        .agg(
            F.max(version).alias("final"),
            *(
                F.max(when(col("delay") <= ms, version)).alias(name)
                for ms, name in as_of_columns.items()
            ),
        )
    )

    def mean_price(name: str) -> Column:
        return col(f"{name}.price_sum") / col(f"{name}.tick_count")

    def build_metrics(offset_ms: int, name: str) -> Column:
        is_complete = col(f"{name}.tick_count") == col("final.tick_count")
        return struct(
            lit(offset_ms).alias("act_ms"),
            count("*").alias("window_count"),
            count(name).alias("known_windows"),
            count_if(is_complete).alias("complete_windows"),
            avg(F.abs(try_divide(mean_price(name), mean_price("final")) - 1)).alias(
                "mean_error"
            ),
        )

    metrics = array(
        *(build_metrics(offset_ms, name) for offset_ms, name in as_of_columns.items())
    )
    return (
        windows.groupBy("broker")
        .agg(metrics.alias("all"))
        .select("broker", inline("all"))
    )


def infer_change_types(
    aggregates: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Label each received aggregate as an addition, retraction, expiry or duplicate (`REPEAT`).

    On an unsigned topic, a version arrives once when added and again when removed, either because a
    newer version supersedes it or, for the final version, at the cutoff. An addition as late as an
    expiry is flagged as `hidden_stall`, since filtering on delay would drop it. `aggregates` is
    scanned several times, so it should be materialized.
    """
    window_key = ["run_id", "symbol", "window_start"]
    past_cutoff = col("delay") >= limits.cutoff
    numbered = scan_balanced(
        aggregates.withColumn("delay", delay_ms("window_end", "received_at")),
        keys=[*window_key, "tick_count"],
        order=["received_at", "message_id", "row_no"],
        copy_no=running_count(),
        late_no=running_sum(past_cutoff.cast("int")),
    )
    final_counts = aggregates.groupBy(*window_key).agg(
        F.max("tick_count").alias("fullest")
    )
    deliveries = join_null_safe(numbered, final_counts, window_key)
    is_second_copy = col("copy_no") == 2
    op = (
        when(col("copy_no") == 1, ADD)
        .when(
            col("tick_count") < col("fullest"),
            when(is_second_copy, RETRACT).otherwise(REPEAT),
        )
        .when(past_cutoff & (is_second_copy | (col("late_no") == 1)), EXPIRE)
        .otherwise(REPEAT)
    )
    hidden_stall = (col("copy_no") == 1) & past_cutoff
    return deliveries.select(
        "message_id",
        "row_no",
        op.alias("op"),
        "delay",
        hidden_stall.alias("hidden_stall"),
    )
