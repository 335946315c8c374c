"""What-if reports for tuning the streaming job's cutoff, commit interval and capacity."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    pmod,
    stack,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.time import to_micros, micros_between, time_bucket_start
from tickloom.operators.cutoff import (
    assign_commits,
    window_close_positions,
    commit_watermarks,
    is_on_time,
    with_closed_at,
)
from tickloom.operators.joins import materialise_lookup
from tickloom.operators.running import running_sum, scan_in_blocks, time_block
from tickloom.operators.windows import WINDOW_KEY, assign_windows
from tickloom.settings import DEFAULT_WINDOW_CONFIG, MILLISECOND, SECOND, WindowRule
from tickloom.workspace import cut_lineage

CANDIDATE_CUTOFFS_S = (0, 1, 2, 5, 10, 30, 60)
CANDIDATE_INTERVALS_MS = (10, 100, 1000, 5000)


def sweep_cutoffs(
    ticks: DataFrame,
    cutoffs_s: Sequence[int] = CANDIDATE_CUTOFFS_S,
    config: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count the ticks and windows that each candidate cutoff would drop, in one shared pass."""
    committed = assign_commits(ticks, config)
    lateness_us = micros_between("window_start", "seen") - to_micros(config.length)
    dropped_columns = {
        cutoff: f"dropped_{index}" for index, cutoff in enumerate(cutoffs_s)
    }

    def count_dropped(cutoff_s: int) -> Column:
        return F.sum(
            when(lateness_us >= to_micros(cutoff_s * SECOND), col("count")).otherwise(0)
        )

    windows = (
        committed.groupBy(*WINDOW_KEY, "commit_at")
        .count()
        .join(
            materialise_lookup(commit_watermarks(committed, config)),
            "commit_at",
            "left",
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("count").alias("ticks"),
            *(count_dropped(s).alias(name) for s, name in dropped_columns.items()),
        )
    )
    cutoff_metrics = [
        struct(
            lit(cutoff).alias("cutoff_s"),
            coalesce(F.sum(name), lit(0)).alias("dropped_ticks"),
            (F.sum(name) / F.sum("ticks")).alias("dropped_share"),
            count_if(col(name) > 0).alias("affected_windows"),
            count_if(col(name) == col("ticks")).alias("lost_windows"),
        )
        for cutoff, name in dropped_columns.items()
    ]
    return windows.agg(array(*cutoff_metrics).alias("verdicts")).select(
        inline("verdicts")
    )


def sweep_commit_intervals(
    ticks: DataFrame,
    intervals_ms: Sequence[int] = CANDIDATE_INTERVALS_MS,
    config: WindowRule = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Compute the update volume and mean tick wait time for each candidate commit interval.

    The arrival that closes a window does not depend on the interval, so ticks are pre-aggregated
    once into time slots sized to the GCD of all intervals. Only slots are evaluated per candidate.
    """
    slot = time_bucket_start("arrived_at", gcd(*intervals_ms) * MILLISECOND)
    slotted = with_closed_at(assign_windows(ticks, config.length), "arrived_at", config)
    slotted = slotted.withColumn("slot", slot)
    candidates = explode(lit(sorted(set(intervals_ms)))).alias("interval_ms")
    interval_us = col("interval_ms").cast("long") * 1000

    def floor_to_commit(time_col: str) -> Column:
        return unix_micros(time_col) - pmod(unix_micros(time_col), interval_us)

    def filter_accepted(slots: DataFrame) -> DataFrame:
        on_time = col("closed_at").isNull() | (
            floor_to_commit("slot") <= floor_to_commit("closed_at")
        )
        return slots.select("*", candidates).filter(on_time)

    window_slots = (
        slotted.groupBy(*WINDOW_KEY, "closed_at", "slot")
        .agg(
            count("*").alias("ticks"),
            avg(micros_between("slot", "arrived_at")).alias("lead"),
        )
        .withColumn(
            "previous",
            lag("slot").over(Window.partitionBy(*WINDOW_KEY).orderBy("slot")),
        )
    )
    retracts_previous = floor_to_commit("previous") != floor_to_commit("slot")
    wait_us = floor_to_commit("slot") + interval_us - unix_micros("slot") - col("lead")
    update_stats = (
        filter_accepted(window_slots)
        .groupBy("interval_ms")
        .agg(
            F.sum("ticks").alias("accepted_ticks"),
            count_if(col("previous").isNull() | retracts_previous).alias("additions"),
            count_if(retracts_previous).alias("retractions"),
            (F.sum(wait_us * col("ticks")) / F.sum("ticks") / 1000).alias(
                "mean_wait_ms"
            ),
        )
    )
    commit_counts = (
        filter_accepted(slotted.select("slot", "closed_at").distinct())
        .groupBy("interval_ms")
        .agg(count_distinct(floor_to_commit("slot")).alias("commit_count"))
    )
    count_columns = ["accepted_ticks", "commit_count", "additions", "retractions"]
    return (
        ticks.sparkSession.range(0, 1, numPartitions=1)
        .select(candidates)
        .join(update_stats.join(commit_counts, "interval_ms"), "interval_ms", "left")
        .fillna(0, count_columns)
        .select("interval_ms", *count_columns, "mean_wait_ms")
    )


def state_load(
    ticks: DataFrame, config: WindowRule = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Count ticks received and windows opened, expired and still in state per arrival second."""
    committed = assign_commits(ticks, config)
    lifetimes = (
        committed.groupBy(*WINDOW_KEY)
        .agg(F.min("commit_at").alias("opened_at"))
        .groupBy("window_start", "opened_at")
        .agg(count("*").alias("windows"))
        .join(
            window_close_positions(committed, "commit_at", config),
            "window_start",
            "left",
        )
        .filter(is_on_time("opened_at"))
    )
    window_count = col("windows")
    zero = lit(0).cast("long")
    state_changes = lifetimes.select(
        stack(
            lit(2), "opened_at", window_count, zero, "closed_at", zero, window_count
        ).alias("at", "opened", "expired")
    )
    arrivals = committed.select(
        col("arrived_at").alias("at"), lit(1).alias("arrived_ticks")
    )
    count_columns = ["arrived_ticks", "opened", "expired"]
    counts_per_second = (
        arrivals.unionByName(
            state_changes.filter(col("at").isNotNull()), allowMissingColumns=True
        )
        .groupBy(time_bucket_start("at", SECOND).alias("arrival_second"))
        .agg(*(coalesce(F.sum(name), zero).alias(name) for name in count_columns))
    )
    return scan_in_blocks(
        cut_lineage(counts_per_second),
        keys=[],
        order=["arrival_second"],
        block=time_block("arrival_second", SECOND),
        open_windows=running_sum(col("opened") - col("expired")),
    )
