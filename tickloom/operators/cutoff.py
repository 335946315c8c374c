"""Apply the late-data cutoff to recorded ticks.

All symbols share one event-time watermark. To avoid a global sort of the ticks, these operators
aggregate the feed to one row per window or per commit, scan those rows, and join the result back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    posexplode,
    when,
)

from tickloom.functions.time import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_start,
)
from tickloom.operators.joins import materialise_lookup, join_null_safe
from tickloom.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    scan_in_blocks,
    time_block,
)
from tickloom.operators.windows import (
    WINDOW_KEY,
    assign_windows,
    tick_totals,
    window_end,
)
from tickloom.settings import DEFAULT_WINDOW_CONFIG, WindowRule


def assign_commits(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Add `window_start` and `commit_at`, keeping only ticks that have an event time."""
    windowed = assign_windows(ticks, config.length)
    return windowed.withColumn(
        "commit_at", time_bucket_start("arrived_at", config.commit)
    )


def last_closed_window(config: WindowRule = DEFAULT_WINDOW_CONFIG) -> Column:
    """Return the start of the latest window closed by a tick at `ts`."""
    return time_bucket_start(
        shift_timestamp("ts", -config.cutoff - config.length), config.length
    ).alias("last_closed")


def summarise_first_arrivals(
    ticks: DataFrame, order_col: str, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Aggregate ticks that share a window and close the same windows into a single row.

    There are at most two rows per window, each with a representative `ts`, the minimum `order_col`
    and a `tick_count`. They yield the same window close positions as the original ticks.
    """
    close_threshold = shift_timestamp(
        last_closed_window(config), config.length + config.cutoff
    )
    grouped = ticks.groupBy(
        greatest(time_bucket_start("ts", config.length), close_threshold).alias("ts")
    )
    return grouped.agg(
        F.min(order_col).alias(order_col), count("*").alias("tick_count")
    )


def window_close_markers(
    df: DataFrame, order_col: str, config: WindowRule, *extra_aggs: Column
) -> DataFrame:
    """Return one row per window that contains a `ts` or is the latest window closed by one.

    `closed_at` is the minimum `order_col` of the rows for which it is the latest closed window.
    `extra_aggs` are additional aggregates per `window_start`.
    """
    window_starts = array(
        time_bucket_start("ts", config.length), last_closed_window(config)
    )
    return (
        df.select(order_col, posexplode(window_starts).alias("role", "window_start"))
        .groupBy("window_start")
        .agg(
            F.min(when(col("role") == 1, col(order_col))).alias("closed_at"),
            *extra_aggs,
        )
    )


def window_close_positions(
    df: DataFrame, order_col: str, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute `closed_at` per `window_start`: the first `order_col` whose `ts` closes the window.

    It is null for windows that stay open. Closing a window also closes all earlier ones, so this
    is a running minimum in descending window order.
    """
    return scan_in_blocks(
        window_close_markers(df, order_col, config),
        keys=[],
        order=[desc("window_start")],
        block=-time_block("window_start", config.length),
        closed_at=running_min("closed_at"),
    )


def with_closed_at(
    df: DataFrame,
    order_col: str,
    config: WindowRule = DEFAULT_WINDOW_CONFIG,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Add the `closed_at` of each row's window, avoiding a shuffle if the lookup is small enough.

    If `df` is aggregated, pass its source ticks as `feed`. The output of
    `summarise_first_arrivals` also works as `feed`.
    """
    close_positions = materialise_lookup(
        window_close_positions(df if feed is None else feed, order_col, config)
    )
    return join_null_safe(df, close_positions, ["window_start"], "left")


def is_on_time(order_col: str) -> Column:
    """Return whether a row's window is still open or the row arrived no later than `closed_at`."""
    return col("closed_at").isNull() | (col(order_col) <= col("closed_at"))


def commit_watermarks(
    committed: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute `seen` per `commit_at`: the maximum event time across all earlier commits."""
    return scan_in_blocks(
        committed.groupBy("commit_at").agg(F.max("ts").alias("seen")),
        keys=[],
        order=["commit_at"],
        block=time_block("commit_at", config.commit),
        seen=running_max("seen", WindowFrame.BEFORE),
    )


def find_late_ticks(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return ticks dropped as late, with the watermark on arrival and the time past the cutoff."""
    committed = assign_commits(ticks, config)
    late = with_closed_at(committed, "commit_at", config).filter(
        ~is_on_time("commit_at")
    )
    overdue = micros_between("window_start", "seen") - to_micros(
        config.length + config.cutoff
    )
    return late.join(commit_watermarks(committed, config), "commit_at", "left").select(
        *ticks.columns, window_end(config.length), "seen", overdue.alias("overdue_us")
    )


def live_and_full_totals(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return each window's totals over all ticks and over on-time ticks only."""
    is_accepted = is_on_time("commit_at")
    return (
        with_closed_at(assign_commits(ticks, config), "commit_at", config)
        .groupBy(*WINDOW_KEY)
        .agg(
            *tick_totals(),
            F.sum(when(is_accepted, col("price"))).alias("live_sum"),
            count_if(is_accepted).alias("live_count"),
        )
        .select("*", window_end(config.length))
    )
