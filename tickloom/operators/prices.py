"""Price series derived from one-second windows.

Ticks are first aggregated to one row per symbol and second, then processed in time blocks, so
neither a high-volume symbol nor a long history ends up in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions.numbers import ceiling_rank, is_valid_price
from tickloom.functions.time import (
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.operators.joins import materialise_lookup
from tickloom.operators.running import (
    WindowFrame,
    with_lookback_columns,
    running_count,
    running_max,
    running_min,
    scan_balanced,
    scan_in_blocks,
    time_block,
)
from tickloom.operators.windows import WINDOW_KEY, assign_windows, window_totals
from tickloom.settings import MINUTE, SECOND

# Weights within a block differ by a factor of at most 2^128, well within the range of a double.
# After nine blocks, a weight underflows to exactly zero.
HALF_LIVES_PER_BLOCK = 128
BLOCKS_UNTIL_UNDERFLOW = 9


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol and timestamp and a finite, positive price."""
    return ticks.filter(
        col("symbol").isNotNull() & col("ts").isNotNull() & is_valid_price("price")
    )


def mean_returns(ticks: DataFrame) -> DataFrame:
    """Return each window's mean price and its ratio to the symbol's previous mean, of any age."""
    return _means_with_previous(ticks).select(
        *WINDOW_KEY,
        "mean_price",
        col("previous.window_start").alias("previous_start"),
        (col("mean_price") / col("previous.mean_price")).alias("price_ratio"),
    )


def forward_fill_prices(ticks: DataFrame, max_age_s: int = 10) -> DataFrame:
    """Forward-fill per-second prices between a symbol's windows, for up to `max_age_s` seconds."""
    gap_s = unix_seconds("window_start") - unix_seconds("previous.window_start") - 1
    fill_count = least(coalesce(gap_s, lit(0)), lit(max_age_s)).cast("int")
    # Each window emits its own row at age 0, plus fill rows for the gap after the previous window.
    exploded = _means_with_previous(ticks).withColumn(
        "age_s", explode(sequence(lit(0), fill_count))
    )
    is_observed = col("age_s") == 0
    filled_start = timestamp_seconds(
        unix_seconds("previous.window_start") + col("age_s")
    )

    def fill_if_missing(name: str, fill_value: Column) -> Column:
        return when(is_observed, col(name)).otherwise(fill_value).alias(name)

    return exploded.select(
        "symbol",
        fill_if_missing("window_start", filled_start),
        fill_if_missing("mean_price", col("previous.mean_price")),
        "age_s",
        fill_if_missing("tick_count", lit(0)),
    )


def trailing_means(ticks: DataFrame, spans_s: tuple[int, ...] = (10, 60)) -> DataFrame:
    """Compute the tick count and mean price over each trailing span, as of each window's end."""

    def build_trailing_columns(window_spec: WindowSpec) -> dict[str, Column]:
        columns = {}
        for span in spans_s:
            frame = window_spec.rangeBetween(
                -to_micros((span - 1) * SECOND), Window.currentRow
            )
            columns[f"count_{span}s"] = F.sum("tick_count").over(frame)
            columns[f"mean_{span}s"] = (
                F.sum("price_sum").over(frame) / columns[f"count_{span}s"]
            )
        return columns

    windows = window_totals(filter_valid_ticks(ticks)).drop("window_start")
    means = with_lookback_columns(
        windows, ["symbol"], "window_end", max(spans_s) * SECOND, build_trailing_columns
    )
    return means.drop("price_sum", "tick_count")


def exponential_moving_averages(
    ticks: DataFrame, half_life: timedelta = 10 * SECOND
) -> DataFrame:
    """Compute each symbol's exponential moving average price per window, using `half_life`.

    Rescaling weights to the start of a time block turns the decaying sum into a plain running sum.
    Each block's total is then decayed further and carried into subsequent blocks.
    """
    block_width = HALF_LIVES_PER_BLOCK * half_life
    scale_factor = F.pow(
        2,
        pmod(unix_micros("window_start"), to_micros(block_width))
        / to_micros(half_life),
    )
    scaled = window_totals(filter_valid_ticks(ticks)).select(
        *WINDOW_KEY,
        coalesce(time_bucket_index("window_start", block_width), lit(0)).alias("block"),
        (col("price_sum") * scale_factor).alias("value"),
        (col("tick_count") * scale_factor).alias("weight"),
    )
    decay = F.pow(0.5, col("distance") * HALF_LIVES_PER_BLOCK)
    prior_totals = (
        scaled.groupBy("symbol", "block")
        .agg(F.sum("value").alias("value"), F.sum("weight").alias("weight"))
        .withColumn("distance", explode(sequence(lit(1), lit(BLOCKS_UNTIL_UNDERFLOW))))
        .groupBy("symbol", (col("block") + col("distance")).alias("block"))
        .agg(
            *(
                F.sum(col(name) * decay).alias(f"older_{name}")
                for name in ("value", "weight")
            )
        )
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")

    def cumulative_sum(name: str) -> Column:
        return F.sum(name).over(block_window) + coalesce(f"older_{name}", lit(0.0))

    return scaled.join(prior_totals, ["symbol", "block"], "left").select(
        *WINDOW_KEY,
        (cumulative_sum("weight") / scale_factor).alias("total_weight"),
        (cumulative_sum("value") / cumulative_sum("weight")).alias("smoothed_price"),
    )


def find_price_spikes(
    ticks: DataFrame,
    min_ratio: float = 0.97,
    max_ratio: float = 1.03,
    max_age: timedelta = MINUTE,
) -> DataFrame:
    """Return ticks priced outside `min_ratio` to `max_ratio` times the reference price.

    The reference is the median of the symbol's previous window, if no older than `max_age`.
    """
    windowed_ticks = assign_windows(filter_valid_ticks(ticks))
    windows = with_lookback_columns(
        _window_medians(windowed_ticks),
        keys=["symbol"],
        time="window_start",
        reach=max_age,
        columns=lambda window_spec: {
            "reference_start": lag("window_start").over(window_spec),
            "reference_price": lag("median").over(window_spec),
        },
    )

    def is_spike(price_column: str) -> Column:
        return ~(col(price_column) / col("reference_price")).between(
            min_ratio, max_ratio
        )

    is_recent = micros_between("reference_start", "window_start") <= to_micros(max_age)
    spike_windows = windows.filter(
        is_recent & (is_spike("lowest") | is_spike("highest"))
    )
    reference_columns = ["reference_start", "reference_price"]
    ratio = (col("price") / col("reference_price")).alias("price_ratio")
    return (
        windowed_ticks.join(
            materialise_lookup(spike_windows.select(*WINDOW_KEY, *reference_columns)),
            list(WINDOW_KEY),
        )
        .filter(is_spike("price"))
        .select("tick_id", "symbol", "ts", "price", *reference_columns, ratio)
    )


def log_returns(
    ticks: DataFrame, interval: timedelta = SECOND, depth: int = 1
) -> DataFrame:
    """Compute log returns between the closing prices of consecutive intervals.

    Each interval starts at `window_start`. `return_0` ends in the row's own interval, `return_1` in
    the previous one, and so on. An interval produces a row only if all `depth` returns exist.
    """
    closes = (
        assign_windows(filter_valid_ticks(ticks), interval)
        .groupBy(*WINDOW_KEY)
        .agg(max_by("price", struct("ts", "tick_id")).alias("close_0"))
    )

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        lags = {
            f"close_{n}": lag("close_0", n).over(window_spec)
            for n in range(1, depth + 1)
        }
        return {"since": lag("window_start", depth).over(window_spec), **lags}

    returns = [
        log(col(f"close_{n}") / col(f"close_{n + 1}")).alias(f"return_{n}")
        for n in range(depth)
    ]
    return (
        with_lookback_columns(
            closes, ["symbol"], "window_start", depth * interval, build_lag_columns
        )
        .filter(col("since") == shift_timestamp("window_start", -depth * interval))
        .select(*WINDOW_KEY, *returns)
    )


def realised_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the root sum of squares of one-second log returns per symbol and minute."""
    log_return = col("return_0")
    return (
        log_returns(ticks)
        .groupBy(
            "symbol", time_bucket_start("window_start", MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def top_symbols_by_tick_count(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each minute's `top_n` symbols by tick count, with their share of its ticks."""
    filtered = ticks.filter(col("symbol").isNotNull() & col("ts").isNotNull())
    counts = filtered.groupBy(
        time_bucket_start("ts", MINUTE).alias("minute_start"), "symbol"
    ).agg(count("*").alias("tick_count"))
    totals = counts.groupBy("minute_start").agg(F.sum("tick_count").alias("total"))
    rank_window = Window.partitionBy("minute_start").orderBy(
        desc("tick_count"), "symbol"
    )
    # Computing totals outside this window lets Spark apply the top-N limit per task before shuffling.
    ranked = counts.withColumn("place", row_number().over(rank_window))
    top_symbols = ranked.filter(col("place") <= top_n)
    share = (col("tick_count") / col("total")).alias("share")
    return top_symbols.join(totals, "minute_start").select(
        "minute_start", "place", "symbol", "tick_count", share
    )


def _means_with_previous(ticks: DataFrame) -> DataFrame:
    mean_price = (col("price_sum") / col("tick_count")).alias("mean_price")
    return scan_in_blocks(
        window_totals(filter_valid_ticks(ticks)).select(
            *WINDOW_KEY, mean_price, "tick_count"
        ),
        keys=["symbol"],
        order=["window_start"],
        block=time_block("window_start", SECOND),
        previous=running_max(struct("window_start", "mean_price"), WindowFrame.BEFORE),
    )


def _window_medians(windowed_ticks: DataFrame) -> DataFrame:
    """Return each window's lower `median` and its `lowest` and `highest` price."""
    ranked = scan_balanced(
        windowed_ticks.select(*WINDOW_KEY, "price", "tick_id"),
        keys=["window_start", "symbol"],
        order=["price", "tick_id"],
        place=running_count(),
        total=running_count(WindowFrame.WHOLE),
        lowest=running_min("price", WindowFrame.WHOLE),
        highest=running_max("price", WindowFrame.WHOLE),
    )
    is_median = col("place") == ceiling_rank(0.5, col("total"))
    return ranked.filter(is_median).select(
        *WINDOW_KEY, col("price").alias("median"), "lowest", "highest"
    )
