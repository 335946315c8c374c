"""Predict whether an update is already its window's final value.

The model is a hierarchy of observed rates: by delay, then also by count, then also by symbol. Each
level is shrunk towards its parent, so rare or unseen symbols fall back to the coarser estimate.
Fitting takes one aggregation, and uses only features available when an update arrives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    timestamp_micros,
    unix_micros,
)

from tickloom.operators.joins import broadcast_if_small, join_null_safe
from tickloom.operators.latency import filter_live_updates
from tickloom.operators.running import (
    WindowFrame,
    running_count,
    scan_in_blocks,
    time_block,
)
from tickloom.operators.updates import LOGGED_WINDOW_KEY, window_versions
from tickloom.settings import DEFAULT_LIMITS, SECOND, DelayLimits
from tickloom.workspace import cut_lineage, materialize

FEATURES = ("delay_bin", "count_band", "symbol")
DELAY_BIN_MS = 100
# Prior strength: the example count at which a level's own rate and its parent's have equal weight.
PRIOR_EXAMPLES = 10


def label_updates(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each window version first seen before the cutoff, with `delay` and `is_final`."""
    final_count = F.max("tick_count").over(Window.partitionBy(*LOGGED_WINDOW_KEY))
    versions = window_versions(records).withColumn(
        "is_final", col("tick_count") == final_count
    )
    return filter_live_updates(versions, limits)


def fit_final_rates(train_df: DataFrame) -> DataFrame:
    """Fit the model by counting `examples` and `finals` for each feature combination."""
    grouped = train_df.withColumns(_feature_columns()).groupBy(*FEATURES)
    return cut_lineage(
        grouped.agg(count("*").alias("examples"), count_if("is_final").alias("finals"))
    )


def with_final_probability(updates: DataFrame, model: DataFrame) -> DataFrame:
    """Add `final_probability` using a model returned by `fit_final_rates`."""
    scored = updates.withColumns({**_feature_columns(), "final_probability": lit(0.5)})
    for depth in range(1, len(FEATURES) + 1):
        keys = FEATURES[:depth]
        level_counts = model.groupBy(*keys).agg(
            F.sum("examples").alias("examples"), F.sum("finals").alias("finals")
        )
        prior = PRIOR_EXAMPLES * col("final_probability")
        smoothed_rate = (col("finals") + prior) / (col("examples") + PRIOR_EXAMPLES)
        scored = (
            join_null_safe(scored, broadcast_if_small(level_counts), keys, "left")
            .withColumn(
                "final_probability", coalesce(smoothed_rate, "final_probability")
            )
            .drop("examples", "finals")
        )
    return scored.select(*updates.columns, "final_probability")


def predict_held_out(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Train on the earliest 80% of distinct window ends and score the remaining updates."""
    updates = materialize(label_updates(records, limits), "updates")
    window_ends = scan_in_blocks(
        updates.select("window_end").distinct(),
        keys=[],
        order=["window_end"],
        block=time_block("window_end", SECOND),
        place=running_count(),
        total=running_count(WindowFrame.WHOLE),
    )
    held_out = window_ends.filter(col("place") * 5 > col("total") * 4)
    split_ts = timestamp_micros(
        lit(held_out.agg(F.min(unix_micros("window_end"))).first()[0])
    )
    model = fit_final_rates(updates.filter(col("window_end") < split_ts))
    return with_final_probability(
        updates.filter(col("window_end") >= split_ts), model
    ).drop("delay")


def _feature_columns() -> dict[str, Column]:
    """Build the binned features, clamping delay to its informative range of -1000 to 200 ms."""
    delay = least(greatest("delay", lit(-1000)), lit(200))
    count_band = floor(log2(greatest("tick_count", lit(1))))
    return {"delay_bin": floor(delay / DELAY_BIN_MS), "count_band": count_band}
