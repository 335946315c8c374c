"""Measure tick latency upstream of the aggregator."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, explode, lit

from tickloom.functions.payloads import TICK_WIRE_SCHEMA
from tickloom.functions.time import micros_between
from tickloom.operators.messages import parse_messages
from tickloom.operators.quantiles import exact_quantiles
from tickloom.settings import DEFAULT_LIMITS, DelayLimits
from tickloom.workspace import materialize

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def upstream_delays(
    feeds: Mapping[str, DataFrame], limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute tick counts and exact delay percentiles in milliseconds per `broker` and `stage`.

    A message is assumed to be batched at its latest tick timestamp. `batching` runs from a tick's
    event time to that point, `transport` from there to arrival, and `total` is their sum. Messages
    are parsed once, and only the two delays per tick are materialized for the percentiles.
    """
    labeled_feeds = [
        feed.select(lit(name).alias("broker"), "arrived_at", "payload")
        for name, feed in feeds.items()
    ]
    parsed = parse_messages(reduce(DataFrame.union, labeled_feeds), TICK_WIRE_SCHEMA)
    batches = parsed.withColumn("packed", array_max("rows.timestamp"))
    ticks = batches.withColumn("ts", explode("rows.timestamp")).filter(
        col("ts").isNotNull()
    )
    stage_delays = {
        "batching": micros_between("ts", "packed"),
        "transport": micros_between("packed", "arrived_at"),
    }
    tick_delays = materialize(
        ticks.withColumns(stage_delays).select("broker", *stage_delays), "tick-delays"
    )
    delays = tick_delays.selectExpr(
        "broker",
        "stack(3, 'batching', batching, 'transport', transport, 'total', batching + transport)"
        " AS (stage, micros)",
    )
    keys = ["broker", "stage"]
    delay_ms = col("micros") / 1000.0
    counts = delays.groupBy(*keys).agg(
        count("*").alias("tick_count"),
        count_if(delay_ms < 0).alias("negative_count"),
        count_if(delay_ms > limits.slow).alias("slow_count"),
    )
    quantiles = exact_quantiles(
        delays, keys, ["micros"], PERCENTILES, row_count=3 * tick_delays.count()
    )
    return counts.join(
        quantiles.groupBy(*keys)
        .pivot("statistic", list(PERCENTILES))
        .agg(F.max(delay_ms)),
        keys,
    )
