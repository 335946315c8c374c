"""Single-pass approximate aggregations that use fixed memory per group."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tickloom.functions.numbers import is_finite
from tickloom.functions.time import time_bucket_start
from tickloom.operators.latency import filter_live_updates
from tickloom.operators.windows import finest_grain, explode_periods
from tickloom.settings import DEFAULT_LIMITS, GRAINS, SECOND, DelayLimits

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
HLL_BITS = 14


def estimate_delay_quantiles(
    records: DataFrame, rank_error: float = 0.002, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Estimate delay percentiles per run and per broker. Broker rows have a null `run_id`."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        filter_live_updates(records, limits)
        .groupingSets([["broker", "run_id"], ["broker"]], "broker", "run_id")
        .agg(
            count("*").alias("update_count"),
            F.min("delay").alias("min_delay"),
            _approx_percentiles(col("delay"), percentiles, rank_error),
            F.max("delay").alias("max_delay"),
        )
        .select(
            "broker",
            "run_id",
            "update_count",
            "min_delay",
            *_unpack_percentiles(percentiles),
            "max_delay",
        )
    )


def price_profile(ticks: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Profile finite prices per symbol: exact counts, mean, min and max, approximate quartiles."""
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    finite_price = when(is_finite("price"), col("price"))
    exact_columns = ["row_count", "price_count", "mean_price", "min_price"]
    return (
        ticks.groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            count(finite_price).alias("price_count"),
            avg(finite_price).alias("mean_price"),
            F.min(finite_price).alias("min_price"),
            _approx_percentiles(finite_price, percentiles, rank_error),
            F.max(finite_price).alias("max_price"),
        )
        .select(
            "symbol", *exact_columns, *_unpack_percentiles(percentiles), "max_price"
        )
    )


def estimate_active_symbols(
    ticks: DataFrame, grains: Mapping[str, timedelta] = GRAINS
) -> DataFrame:
    """Estimate distinct symbols and windows per period by merging finest-grain HLL sketches."""
    distinct_keys = {
        "symbol_count": xxhash64("symbol"),
        "window_count": xxhash64("symbol", time_bucket_start("ts", SECOND)),
    }
    sketches = (
        ticks.dropna(subset=["symbol", "ts"])
        .groupBy(time_bucket_start("ts", finest_grain(grains)).alias("start"))
        .agg(
            count("*").alias("tick_count"),
            *(
                hll_sketch_agg(key, HLL_BITS).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
    )
    return (
        sketches.select("*", explode_periods("start", grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def find_heavy_hitters(
    ticks: DataFrame, min_share: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Find all symbols with at least `min_share` of the ticks and none below `min_share - error`."""
    if not 0 < error < min_share:
        raise ValueError("the error must lie between 0 and the share")
    # The sketch's count error is below 3.5 / max_tracked of all ticks, less than half of `error`.
    num_candidates = math.ceil(1 / (min_share - error))
    max_tracked = max(math.ceil(8 / error), num_candidates)
    top_k = call_function(
        "approx_top_k", "symbol", lit(num_candidates), lit(max_tracked)
    )
    return (
        ticks.dropna(subset=["symbol"])
        .agg(top_k.alias("top"), count("*").alias("total_ticks"))
        .select(inline("top").alias("symbol", "tick_count"), "total_ticks")
        .filter(col("tick_count") >= (min_share - error / 2) * col("total_ticks"))
    )


def _approx_percentiles(
    value: Column, percentiles: Mapping[str, float], rank_error: float
) -> Column:
    accuracy = math.ceil(2 / rank_error)
    return percentile_approx(value, list(percentiles.values()), accuracy).alias(
        "estimates"
    )


def _unpack_percentiles(percentiles: Mapping[str, float]) -> list[Column]:
    return [
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    ]
