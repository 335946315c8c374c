"""Detect per-second latency anomalies against a baseline for each broker and load band.

The baseline uses the median and upper quartile, so it is robust to stalls in the training runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    percent_rank,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from tickloom.operators.joins import materialise_lookup
from tickloom.operators.latency import load_per_second
from tickloom.settings import DEFAULT_LIMITS, DelayLimits
from tickloom.workspace import cut_lineage

ANOMALY_THRESHOLD = 4.0
MIN_BAND_SECONDS = 20
MIN_SPREAD_MS = 5.0
# The upper quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


def fit_baseline(per_second: DataFrame) -> DataFrame:
    """Estimate the `expected_delay` and `spread` of worst delays per broker and `load_band`.

    Bands with too few samples are dropped. A row with a null band aggregates all of a broker's
    seconds and is the fallback for those loads.
    """
    quartiles = percentile_approx("worst_delay", [0.5, 0.75])
    spread = greatest(
        (quartiles[1] - quartiles[0]) / _QUARTILE_Z_SCORE, lit(MIN_SPREAD_MS)
    )
    return (
        per_second.groupingSets(
            [["broker", "load_band"], ["broker"]], "broker", "load_band"
        )
        .agg(
            quartiles[0].alias("expected_delay"),
            spread.alias("spread"),
            count("*").alias("n"),
        )
        .filter(col("load_band").isNull() | (col("n") >= MIN_BAND_SECONDS))
        .drop("n")
    )


def score_seconds(
    per_second: DataFrame, baseline: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add `expected_delay`, `score` (a robust z-score), `is_anomaly` and `likely_cause`.

    The cause is the first of these that applies:

    - `none`: the second is not slow.
    - `load`: it is not an anomaly, and the expected delay for its load band exceeds the broker's
      overall one by more than one spread.
    - `jitter`: any other slow second that is not an anomaly.
    - `slow_run`: most of the run's seconds are anomalies.
    - `stall`: at least a quarter of the second's updates were slow.
    - `straggler`: any other anomaly.
    """
    stats = struct("expected_delay", "spread")
    has_band = col("load_band").isNotNull()
    band_entries = collect_list(when(has_band, struct("load_band", stats)))
    per_broker = baseline.groupBy("broker").agg(
        map_from_entries(band_entries).alias("by"),
        F.max(when(~has_band, stats)).alias("overall"),
    )
    band_stats = coalesce(try_element_at("by", "load_band"), "overall")
    is_slow = col("worst_delay") > limits.slow
    load_effect = band_stats["expected_delay"] - col("overall.expected_delay")
    scored = (
        per_second.join(materialise_lookup(per_broker), "broker", "left")
        .withColumn("expected_delay", band_stats["expected_delay"])
        .withColumn(
            "score", (col("worst_delay") - col("expected_delay")) / band_stats["spread"]
        )
        .withColumn(
            "is_anomaly",
            is_slow & coalesce(col("score") > ANOMALY_THRESHOLD, lit(True)),
        )
        .withColumn("is_loaded", load_effect > band_stats["spread"])
    )
    runs = scored.groupBy("broker", "run_id").agg(
        (count_if("is_anomaly") * 2 > count("*")).alias("is_slow_run")
    )
    cause = (
        when(~is_slow, "none")
        .when(~col("is_anomaly"), when(col("is_loaded"), "load").otherwise("jitter"))
        .when(col("is_slow_run"), "slow_run")
        .when(col("slow_count") * 4 >= col("load"), "stall")
        .otherwise("straggler")
    )
    return scored.join(runs, ["broker", "run_id"]).select(
        *per_second.columns,
        "expected_delay",
        "score",
        "is_anomaly",
        cause.alias("likely_cause")
    )


def detect_latency_anomalies(
    records: DataFrame, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Train on the earliest two thirds of each broker's runs (`in_training`) and score all runs."""
    per_second = cut_lineage(load_per_second(records, limits))
    by_start = Window.partitionBy("broker").orderBy("started", "run_id")
    runs = (
        per_second.groupBy("broker", "run_id")
        .agg(F.min("window_end").alias("started"))
        .select(
            "broker",
            "run_id",
            (percent_rank().over(by_start) < 2 / 3).alias("in_training"),
        )
    )
    with_split = per_second.join(materialise_lookup(runs), ["broker", "run_id"])
    scored = score_seconds(
        with_split, fit_baseline(with_split.filter("in_training")), limits
    )
    return scored.drop("load_band")
