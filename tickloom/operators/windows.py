"""Aggregate price sums and tick counts per symbol and tumbling window."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType

from tickloom.functions.time import assume_utc, shift_timestamp, time_bucket_start
from tickloom.settings import GRAINS, SECOND

WINDOW_KEY = ("symbol", "window_start")
WINDOW_COLUMNS = ("symbol", "window_start", "window_end", "price_sum", "tick_count")
WINDOW_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, "
    "price_sum double, tick_count bigint"
)


def conform_ticks(
    df: DataFrame, symbol: str = "symbol", time: str = "ts", price: str = "price"
) -> DataFrame:
    """Cast a table to the tick schema (`symbol`, `ts`, `price`). Naive timestamps are UTC."""
    if isinstance(df.schema[time].dataType, TimestampNTZType | DateType):
        event_time = assume_utc(df[time].cast("timestamp_ntz"))
    else:
        event_time = df[time].cast("timestamp")
    return df.select(
        df[symbol].cast("string").alias("symbol"),
        event_time.alias("ts"),
        df[price].cast("double").alias("price"),
    )


def assign_windows(ticks: DataFrame, length: timedelta = SECOND) -> DataFrame:
    """Add `window_start`, dropping ticks with a null timestamp."""
    return ticks.filter(col("ts").isNotNull()).withColumn(
        "window_start", time_bucket_start("ts", length)
    )


def window_end(length: timedelta = SECOND) -> Column:
    return shift_timestamp("window_start", length).alias("window_end")


def tick_totals() -> tuple[Column, Column]:
    """Return the price sum and tick count aggregates. Null prices are counted but not summed."""
    return F.sum("price").alias("price_sum"), count("*").alias("tick_count")


def merged_totals() -> tuple[Column, Column]:
    """Return the aggregates that merge partial price sums and tick counts."""
    return F.sum("price_sum").alias("price_sum"), F.sum("tick_count").alias(
        "tick_count"
    )


def window_totals(ticks: DataFrame, length: timedelta = SECOND) -> DataFrame:
    """Return totals per symbol and non-empty window, including all late ticks."""
    return (
        assign_windows(ticks, length)
        .groupBy(*WINDOW_KEY)
        .agg(*tick_totals())
        .select(*WINDOW_KEY, window_end(length), "price_sum", "tick_count")
    )


def totals_by_feed(
    feeds: Mapping[str, DataFrame], length: timedelta = SECOND
) -> DataFrame:
    """Compute window totals over the union of `feeds`, with a count column named after each."""
    combined, *other_feeds = (
        ticks.select("symbol", "ts", "price", lit(name).alias("origin"))
        for name, ticks in feeds.items()
    )
    for feed in other_feeds:
        combined = combined.unionByName(feed)
    counts = [count_if(col("origin") == name).alias(name) for name in feeds]
    windows = assign_windows(combined, length).groupBy(*WINDOW_KEY)
    return windows.agg(*counts, F.sum("price").alias("price_sum"))


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate running aggregates, keeping the update with the highest count per window.

    Counts only increase, so duplicate or out-of-order delivery does not affect the result.
    """
    return updates.groupBy(*WINDOW_KEY, "window_end").agg(
        max_by("price_sum", "tick_count").alias("price_sum"),
        F.max("tick_count").cast("long").alias("tick_count"),
    )


def explode_periods(time_col: str, grains: Mapping[str, timedelta]) -> Column:
    """Generate one (`grain`, `period_start`) row per grain for the period containing `time_col`."""
    periods = [
        struct(
            lit(name).alias("grain"),
            time_bucket_start(time_col, length).alias("period_start"),
        )
        for name, length in grains.items()
    ]
    return inline(array(*periods))


def finest_grain(grains: Mapping[str, timedelta]) -> timedelta:
    """Return the finest grain, validating that all other grains are multiples of it."""
    finest = min(grains.values())
    if any(length % finest for length in grains.values()):
        raise ValueError("every grain must be a multiple of the finest one")
    return finest


def roll_up(windows: DataFrame, grains: Mapping[str, timedelta] = GRAINS) -> DataFrame:
    """Compute totals and the mean price per symbol and period for each grain.

    Windows are pre-aggregated at the finest grain, so only those totals are exploded per grain.
    """
    has_sum = col("price_sum").isNotNull()
    start = time_bucket_start("window_start", finest_grain(grains)).alias("start")
    finest_totals = windows.groupBy("symbol", start).agg(
        *merged_totals(),
        count("*").alias("window_count"),
        F.sum(when(has_sum, col("tick_count"))).alias("summed_ticks"),
    )
    return (
        finest_totals.select("*", explode_periods("start", grains))
        .groupBy("grain", "symbol", "period_start")
        .agg(
            F.sum("window_count").alias("window_count"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("price_sum").alias("price_sum"),
            try_divide(F.sum("price_sum"), F.sum("summed_ticks")).alias("mean_price"),
        )
    )
