"""Estimate delay ranges with sigma clipping and k-means instead of hand-picked thresholds."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from tickloom.models.cells import AdaptiveHistogram, label_bins
from tickloom.operators.latency import filter_live_updates
from tickloom.settings import DEFAULT_LIMITS, DelayLimits

# Initial centroids for early updates, on-time updates, outliers and expiries.
STARTING_CENTRES_MS = (-1000.0, 50.0, 200.0, 10000.0)


def fit_clipped_baselines(
    records: DataFrame,
    deviations: float = 3.0,
    max_steps: int = 20,
    limits: DelayLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute each run's baseline delay statistics after removing outliers by sigma clipping."""
    labeller = partial(_sigma_clip, deviations=deviations, max_steps=max_steps)
    bins = label_bins(
        filter_live_updates(records, limits), ["run_id"], "delay", labeller
    )

    def if_inlier(value: Column) -> Column:
        return when(col("label") == 1, value)

    count = col("count")
    mean = col("mean")
    by_run = Window.partitionBy("run_id")
    inlier_mean = F.sum(if_inlier(count * mean)).over(by_run) / F.sum(
        if_inlier(count)
    ).over(by_run)
    sum_squares = count * (col("variance") + F.pow(mean - col("centre"), 2))
    return (
        bins.withColumn("centre", inlier_mean)
        .groupBy("run_id")
        .agg(
            F.max("steps").alias("rounds"),
            F.sum(if_inlier(count)).alias("kept_count"),
            (F.sum(count) - F.sum(if_inlier(count))).alias("removed_count"),
            F.max("centre").alias("mean_delay"),
            sqrt(F.sum(if_inlier(sum_squares)) / F.sum(if_inlier(count))).alias(
                "std_delay"
            ),
            F.min(if_inlier(col("low"))).alias("min_delay"),
            F.max(if_inlier(col("high"))).alias("max_delay"),
        )
    )


def cluster_delays(
    records: DataFrame,
    centroids: Sequence[float] = STARTING_CENTRES_MS,
    max_steps: int = 30,
) -> DataFrame:
    """Cluster each broker's delays into regimes with k-means, numbered by ascending centroid."""
    labeller = partial(_k_means, start=sorted(centroids), max_steps=max_steps)
    return (
        label_bins(records, ["broker"], "delay", labeller)
        .groupBy("broker", col("label").alias("regime"))
        .agg(
            F.sum("count").alias("record_count"),
            (F.sum(col("count") * col("mean")) / F.sum("count")).alias("centre"),
            F.min("low").alias("min_delay"),
            F.max("high").alias("max_delay"),
        )
    )


def _sigma_clip(
    histogram: AdaptiveHistogram, deviations: float, max_steps: int
) -> tuple[np.ndarray, int]:
    """Return a mask of inlier bins and the number of iterations that removed values."""
    inliers = np.ones(len(histogram.count))
    for step in range(max_steps):
        mean = histogram.mean_of(inliers)
        margin = deviations * histogram.deviation_of(inliers)
        below_lower = histogram.share_up_to(np.nextafter(mean - margin, -np.inf))
        remaining = np.minimum(
            inliers, histogram.share_up_to(mean + margin) - below_lower
        )
        if np.array_equal(remaining, inliers) or not remaining.any():
            return inliers > 0, step
        inliers = remaining
    return inliers > 0, max_steps


def _k_means(
    histogram: AdaptiveHistogram, start: Sequence[float], max_steps: int
) -> tuple[np.ndarray, int]:
    """Run one-dimensional k-means and return each bin's cluster and the iteration count.

    Cluster boundaries are the midpoints between adjacent centroids.
    """
    centroids = np.array(start, float)
    memberships = None
    steps = 0
    while steps < max_steps:
        cumulative = [
            histogram.share_up_to(mid) for mid in (centroids[:-1] + centroids[1:]) / 2
        ]
        new_memberships = np.diff(
            [*cumulative, np.ones(len(histogram.count))], axis=0, prepend=0
        )
        if np.array_equal(new_memberships, memberships):
            break
        memberships, steps = new_memberships, steps + 1
        for cluster in np.flatnonzero(memberships.any(axis=1)):
            centroids[cluster] = histogram.mean_of(memberships[cluster])
    return memberships.argmax(axis=0), steps
