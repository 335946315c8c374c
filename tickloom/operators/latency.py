"""Latency reports on the delay between a window's end and the receipt of its updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lag,
    length,
    lit,
    try_divide,
    when,
)

from tickloom.functions.time import shift_timestamp
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.running import (
    with_lookback_columns,
    running_max,
    scan_in_blocks,
    time_block,
)
from tickloom.operators.slicing import SLICE, plan_slices
from tickloom.settings import DEFAULT_LIMITS, SECOND, DelayLimits
from tickloom.workspace import cut_lineage

BIN_WIDTH_MS = 100
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}


def filter_live_updates(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Exclude the records emitted when a window is purged at its cutoff."""
    return records.filter(col("delay") < limits.cutoff)


def slow_updates(records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return updates with a delay above `limits.slow`, excluding window expiry records."""
    return filter_live_updates(records, limits).filter(col("delay") > limits.slow)


def delay_histogram(
    records: DataFrame,
    width_ms: int = BIN_WIDTH_MS,
    limits: DelayLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the update count, share and cumulative share per broker and delay bin."""
    broker_window = Window.partitionBy("broker")
    total_count = F.sum("update_count").over(broker_window)
    cumulative_count = F.sum("update_count").over(broker_window.orderBy("bin_start"))
    return (
        filter_live_updates(records, limits)
        .groupBy(
            "broker", (floor(col("delay") / width_ms) * width_ms).alias("bin_start")
        )
        .agg(count("*").alias("update_count"))
        .select(
            "broker",
            "bin_start",
            (col("bin_start") + width_ms).alias("bin_end"),
            "update_count",
            (col("update_count") / total_count).alias("share"),
            (cumulative_count / total_count).alias("cumulative_share"),
        )
    )


def delay_category_report(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the early, prompt, slow and outlier updates in each run."""
    delay = when(col("delay") < limits.cutoff, col("delay"))
    return records.groupBy("run_id", "broker").agg(
        count_if(col("delay") >= limits.cutoff).alias("cutoff_count"),
        count(delay).alias("update_count"),
        count_if(delay < 0).alias("early_count"),
        count_if(delay < limits.prompt).alias("prompt_count"),
        count_if(delay > limits.slow).alias("slow_count"),
        count_if(delay > limits.outlier).alias("outlier_count"),
        try_divide(count_if(delay < limits.prompt), count(delay)).alias("prompt_share"),
        F.max(delay).alias("max_delay"),
    )


def outlier_windows(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each run's one-second windows that contain outliers, with outlier and total counts."""
    outlier_delay = when(col("delay") > limits.outlier, col("delay"))
    return (
        filter_live_updates(records, limits)
        .groupBy("run_id", "window_end")
        .agg(
            count(outlier_delay).alias("outlier_count"),
            count("*").alias("update_count"),
            count_distinct(when(outlier_delay.isNotNull(), col("symbol"))).alias(
                "symbol_count"
            ),
            F.min(outlier_delay).alias("min_delay"),
            F.max(outlier_delay).alias("max_delay"),
        )
        .filter(col("outlier_count") > 0)
    )


def stall_episodes(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per stall: a sequence of consecutive seconds with outliers within a run."""
    outliers = (
        filter_live_updates(records, limits)
        .filter(col("delay") > limits.outlier)
        .groupBy("run_id", "window_end", "symbol")
        .agg(count("*").alias("outliers"), F.max("delay").alias("delay"))
    )
    outlier_seconds = with_lookback_columns(
        outliers.select("run_id", "window_end").distinct(),
        keys=["run_id"],
        time="window_end",
        reach=SECOND,
        columns=lambda window_spec: {"previous": lag("window_end").over(window_spec)},
    )
    is_consecutive = col("previous") >= shift_timestamp("window_end", -SECOND)
    episodes = scan_in_blocks(
        outlier_seconds,
        keys=["run_id"],
        order=["window_end"],
        block=time_block("window_end", SECOND),
        first_window_end=running_max(
            when(is_consecutive, None).otherwise(col("window_end"))
        ),
    )
    return (
        outliers.join(episodes, ["run_id", "window_end"])
        .groupBy("run_id", "first_window_end")
        .agg(
            F.max("window_end").alias("last_window_end"),
            count_distinct("window_end").alias("window_count"),
            F.sum("outliers").alias("outlier_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.max("delay").alias("max_delay"),
        )
    )


def compare_brokers(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each broker's mean delay, exact delay percentiles and gap to the lowest p99."""
    updates = filter_live_updates(records, limits)
    percentiles = (
        exact_quantiles(updates, ["broker"], ["delay"], PERCENTILES)
        .groupBy("broker")
        .pivot("statistic", list(PERCENTILES))
        .max("delay")
    )
    totals = updates.groupBy("broker").agg(
        count_distinct("run_id").alias("run_count"),
        count("*").alias("update_count"),
        avg("delay").alias("mean_delay"),
    )
    # An unpartitioned window is safe here because there is only one row per broker.
    best_p99 = F.min("p99").over(Window.partitionBy())
    return totals.join(percentiles, "broker").withColumn(
        "p99_gap", col("p99") - best_p99
    )


def delay_drift(records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each run and its broker's pooled delays.

    The run's CDF is furthest above the pooled CDF at one of the run's own delay values, and
    furthest below it just before one, so the CDFs only need to be compared at those values.
    """
    updates = filter_live_updates(records, limits)
    sliced = plan_slices(updates, ["broker"], ["delay"]).apply(updates)
    count_expr = count("*").alias("copies")
    slice_sizes = cut_lineage(sliced.groupBy("broker", "run_id", SLICE).agg(count_expr))
    delay_counts = sliced.groupBy("broker", "run_id", SLICE, "delay").agg(count_expr)
    delay_counts = _with_cdf(delay_counts, slice_sizes, "pool", ["broker"])
    delay_counts = _with_cdf(delay_counts, slice_sizes, "run", ["broker", "run_id"])
    return (
        delay_counts.groupBy("run_id", "broker")
        .agg(
            F.sum("copies").alias("update_count"),
            F.max(col("pool_below") - col("run_below")).alias("slower_by"),
            F.max(col("run_through") - col("pool_through")).alias("faster_by"),
        )
        .withColumn("distance", greatest("slower_by", "faster_by"))
    )


def load_per_second(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the update count (`load`), its power-of-two band and max delay per run and second."""
    load_band = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin("load")) - 1
    )
    return (
        filter_live_updates(records, limits)
        .groupBy("broker", "run_id", "window_end")
        .agg(
            count("*").alias("load"),
            count_if(col("delay") > limits.slow).alias("slow_count"),
            F.max("delay").alias("worst_delay"),
        )
        .withColumn("load_band", load_band)
    )


def delay_by_load_band(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Summarise the per-second maximum delay by broker and load band."""
    per_second_stats = cut_lineage(load_per_second(records, limits))
    group_keys = ["broker", "load_band"]
    medians = exact_quantiles(
        per_second_stats, group_keys, ["worst_delay"], {"median": 0.5}
    )
    return (
        per_second_stats.groupBy(*group_keys)
        .agg(
            count("*").alias("second_count"),
            count_if(col("worst_delay") > limits.slow).alias("slow_seconds"),
            F.max("worst_delay").alias("max_worst"),
        )
        .join(medians.withColumnRenamed("worst_delay", "median_worst"), group_keys)
        .select(
            *group_keys, "second_count", "slow_seconds", "median_worst", "max_worst"
        )
    )


def _with_cdf(
    delay_counts: DataFrame, slice_sizes: DataFrame, prefix: str, keys: list[str]
) -> DataFrame:
    """Add each group's delay CDF as `<prefix>_below` (exclusive) and `<prefix>_through` (inclusive)."""
    group_window = Window.partitionBy(*keys)
    update_count = F.sum("copies")
    offsets = slice_sizes.groupBy(*keys, SLICE).agg(
        (F.sum(update_count).over(group_window.orderBy(SLICE)) - update_count).alias(
            "earlier"
        ),
        F.sum(update_count).over(group_window).alias("total"),
    )
    slice_window = Window.partitionBy(SLICE, *keys).orderBy("delay")
    ties_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative_count = col("earlier") + col("local")
    return (
        delay_counts.withColumns(
            {
                "local": update_count.over(slice_window),
                "tied": update_count.over(ties_window),
            }
        )
        .join(offsets, [SLICE, *keys], "left")
        .select(
            *delay_counts.columns,
            ((cumulative_count - col("tied")) / col("total")).alias(f"{prefix}_below"),
            (cumulative_count / col("total")).alias(f"{prefix}_through"),
        )
    )
