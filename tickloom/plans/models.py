"""Queries that fit a model to recorded ticks or latency records."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.correlation import find_comoving_groups, find_correlated_pairs
from tickloom.models.delay_ranges import fit_clipped_baselines, cluster_delays
from tickloom.models.final_update import predict_held_out
from tickloom.models.next_return import fit_next_return
from tickloom.models.slow_seconds import detect_latency_anomalies
from tickloom.plans.sql_parts import returns_sql
from tickloom.sources.tables import load_table

_CORRELATED_PAIRS = f"""{returns_sql(5_000_000)},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_slots,
           corr(a.change, b.change) AS correlation
    FROM moves a JOIN moves b ON a.slot_us = b.slot_us AND a.symbol < b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 10 AND count(*) * 2 >= (SELECT count(DISTINCT slot_us) FROM moves)
       AND min(a.change) < max(a.change) AND min(b.change) < max(b.change) AND correlation >= 0.5
)"""


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of actively traded symbols whose five-second returns correlate by 0.5 or more."""
    return find_correlated_pairs(load_table(spark, data_dir, "ticks"))


SYMBOL_CORRELATIONS_SQL = f"WITH {_CORRELATED_PAIRS} SELECT * FROM pairs"


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of correlated pairs; an unpaired symbol is its own group."""
    return find_comoving_groups(load_table(spark, data_dir, "ticks"))


COMOVING_SYMBOL_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATED_PAIRS},
links AS (
    SELECT symbol_a AS one, symbol_b AS other FROM pairs UNION SELECT symbol_b, symbol_a FROM pairs
),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM priced
    UNION SELECT symbol, other FROM reach JOIN links ON member = one
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""


def next_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each symbol's one-second returns, and report its RMSE on later data."""
    return fit_next_return(load_table(spark, data_dir, "ticks"))


NEXT_RETURN_MODEL_SQL = f"""
WITH {returns_sql(1_000_000)},
examples AS (
    SELECT now.symbol, past.change AS x, now.change AS y,
           row_number() OVER (PARTITION BY now.symbol ORDER BY now.slot_us)
               <= count(*) OVER (PARTITION BY now.symbol) * 4 // 5 AS trains
    FROM moves now JOIN moves past
        ON now.symbol = past.symbol AND now.slot_us = past.slot_us + 1000000
),
fits AS (
    SELECT symbol, count(*) AS train_count, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM examples WHERE trains GROUP BY symbol HAVING count(*) >= 10 AND min(x) < max(x)
)
SELECT symbol, train_count, count(*) AS test_count, slope, intercept,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS test_rmse, sqrt(avg(y * y)) AS baseline_rmse
FROM examples JOIN fits USING (symbol) WHERE NOT trains
GROUP BY symbol, train_count, slope, intercept
"""


def delay_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's baseline delay range by three-sigma clipping until convergence."""
    return fit_clipped_baselines(load_table(spark, data_dir, "latency_records"))


def delay_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each broker's delays into four k-means regimes, from early updates to expiries."""
    return cluster_delays(load_table(spark, data_dir, "latency_records"))


def final_update_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out update has its window's final tick count."""
    return predict_held_out(load_table(spark, data_dir, "latency_records"))


def latency_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged second against earlier runs at similar load, and give the likely cause."""
    return detect_latency_anomalies(load_table(spark, data_dir, "latency_records"))
