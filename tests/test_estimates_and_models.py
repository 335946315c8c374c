"""Test sketches against error bounds, and models against reference implementations or baselines."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force as brute
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
    collect_sorted_tuples,
)
from tests.odd_tables import timestamp_at, write_tables
from tickloom.models.correlation import (
    CorrelationConfig,
    find_comoving_groups,
    find_correlated_pairs,
)
from tickloom.operators.components import connected_components
from tickloom.plans import lake, latency, models, prices
from tickloom.settings import GRAINS
from tickloom.sources.tables import load_table


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write delays dense enough that every threshold falls inside a bin and forces a split."""
    rng = np.random.default_rng(3)
    delays_by_run = {
        (1, "kafka"): rng.standard_t(3, 60_000) * 200 - 300,
        (2, "redis"): 5000 + rng.standard_t(2, 20_000) * 1e-3,
        (3, "redis"): rng.uniform(-1000, 12_000, 20_000),
        (4, "redis"): np.full(50, 0.1),
    }
    records = [
        (*run_key, "A", d, timestamp_at(0), 1.0, 1.0)
        for run_key, delays in delays_by_run.items()
        for d in delays
    ]
    return write_tables(tmp_path_factory.mktemp("dense"), latency_records=records)


@pytest.fixture(params=["recorded", "odd", "dense"])
def delays_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def group_delays(data_dir, *keys, below=math.inf):
    records = [
        r
        for r in brute.read_table_rows(data_dir, "latency_records")
        if r["delay"] < below
    ]
    groups = brute.group_rows(records, *keys)
    return {key: np.array([r["delay"] for r in rows]) for key, rows in groups.items()}


def assert_rank_within(values, estimate, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_delay_quantiles_are_within_rank_error(spark, delays_dir):
    broker_rollups = {
        (*key, None): v
        for key, v in group_delays(delays_dir, "broker", below=10000).items()
    }
    groups = group_delays(delays_dir, "broker", "run_id", below=10000) | broker_rollups
    for row in collect_rows(latency.approx_delay_quantiles(spark, delays_dir)):
        delays = groups.pop((row["broker"], row["run_id"]))
        exact_stats = (len(delays), delays.min(), delays.max())
        assert (row["update_count"], row["min_delay"], row["max_delay"]) == exact_stats
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert_rank_within(delays, row[name], quantile, 0.002)
    assert not groups


def test_price_quartiles_are_within_rank_error(spark, data_dir):
    snapshot_rows = collect_rows(
        connect(data_dir).sql(lake.LAKE_SNAPSHOT_SCAN_SQL).to_arrow_table()
    )
    groups = brute.group_rows(snapshot_rows, "symbol")
    for row in collect_rows(lake.approx_tick_profile(spark, data_dir)):
        ticks = groups.pop((row["symbol"],))
        values = np.array([t["price"] for t in ticks], float)
        values = values[np.isfinite(values)]
        assert (row["row_count"], row["price_count"]) == (len(ticks), len(values))
        assert (row["min_price"], row["max_price"]) == (values.min(), values.max())
        assert row["mean_price"] == pytest.approx(values.mean())
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert_rank_within(values, row[name], quantile, 0.01)
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ticks = [
        {**tick, "grain": grain, "period": brute.floor_time(tick["ts"], duration)}
        for tick in brute.read_table_rows(data_dir, "ticks")
        if tick["ts"] and tick["symbol"] is not None
        for grain, duration in GRAINS.items()
    ]
    ticks_by_period = brute.group_rows(ticks, "grain", "period")
    for row in collect_rows(prices.approx_active_symbols(spark, data_dir)):
        period_ticks = ticks_by_period.pop((row["grain"], row["period_start"]))
        assert row["tick_count"] == len(period_ticks)
        assert row["symbol_count"] == pytest.approx(
            len(brute.group_rows(period_ticks, "symbol")), rel=0.05
        )
        assert row["window_count"] == pytest.approx(
            len(brute.group_by_window(period_ticks)), rel=0.05
        )
    assert not ticks_by_period


def test_finds_heavy_hitter_symbols(spark, data_dir):
    counts = Counter(
        tick["symbol"] for tick in brute.read_table_rows(data_dir, "ticks")
    )
    del counts[None]
    total = counts.total()
    heavy_hitters = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(prices.approx_heavy_symbols(spark, data_dir))
    }
    assert {s for s in counts if counts[s] >= 0.02 * total} <= set(heavy_hitters)
    for symbol, (estimate, reported_total) in heavy_hitters.items():
        assert counts[symbol] >= 0.015 * total and reported_total == total
        assert abs(estimate - counts[symbol]) <= 0.005 * total


def test_sigma_clipping_matches_reference_on_raw_delays(spark, delays_dir):
    expected = []
    for (run_id,), delays in group_delays(delays_dir, "run_id", below=10000).items():
        inliers, iterations = delays, 0
        while (
            iterations < 20
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers, iterations = inliers[~is_outlier], iterations + 1
        counts = {
            "kept_count": len(inliers),
            "removed_count": len(delays) - len(inliers),
        }
        stats = {
            f"{stat}_delay": float(getattr(inliers, stat)())
            for stat in ("mean", "std", "min", "max")
        }
        expected.append({"run_id": run_id, "rounds": iterations, **counts, **stats})
    assert_same_rows(models.delay_baseline_clipping(spark, delays_dir), expected)


def test_regimes_match_k_means_on_raw_delays(spark, delays_dir):
    expected = []
    for (broker,), delays in group_delays(delays_dir, "broker").items():
        centroids = np.array([-1000.0, 50, 200, 10000])
        for _ in range(30):
            regimes = abs(delays[:, None] - centroids).argmin(axis=1)
            clusters = {
                int(regime): delays[regimes == regime] for regime in set(regimes)
            }
            centroids[list(clusters)] = [values.mean() for values in clusters.values()]
        expected += [
            {"broker": broker, "regime": regime, "record_count": len(values)}
            | {
                "centre": values.mean(),
                "min_delay": values.min(),
                "max_delay": values.max(),
            }
            for regime, values in clusters.items()
        ]
    assert_same_rows(models.delay_regimes(spark, delays_dir), expected)


def test_correlations_are_independent_of_block_size(spark, data_dir):
    ticks_df = load_table(spark, data_dir, "ticks")
    connection = connect(data_dir)
    small_block_config = CorrelationConfig(symbols_per_block=3, slots_per_chunk=7)
    assert_matches_sql(
        find_correlated_pairs(ticks_df, small_block_config),
        connection,
        models.SYMBOL_CORRELATIONS_SQL,
    )
    assert_matches_sql(
        find_comoving_groups(ticks_df, small_block_config),
        connection,
        models.COMOVING_SYMBOL_GROUPS_SQL,
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((500, n) for n in range(100, 140)),
        (7, 7),
    ]
    actual = collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    )
    assert actual == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 500]
    ]


def test_classifier_beats_base_rate_on_holdout_windows(spark, data_dir):
    key_columns = ("run_id", "symbol", "window_end", "tick_count")
    records = brute.read_table_rows(data_dir, "latency_records")
    windows = brute.group_rows(records, *key_columns[:3])
    max_tick_counts = {
        window: max(r["tick_count"] for r in rows) for window, rows in windows.items()
    }
    labels = {
        update: update[3] == max_tick_counts[update[:3]]
        for update, rows in brute.group_rows(records, *key_columns).items()
        if min(r["delay"] for r in rows) < 10000
    }
    window_ends = sorted({update[2] for update in labels})
    holdout_labels = {
        u: label
        for u, label in labels.items()
        if u[2] >= window_ends[len(window_ends) * 4 // 5]
    }
    base_rate = np.mean(
        [label for update, label in labels.items() if update not in holdout_labels]
    )
    predictions = collect_rows(models.final_update_classifier(spark, data_dir))
    assert len(predictions) == len(holdout_labels)
    assert {
        tuple(row[name] for name in key_columns): row["is_final"] for row in predictions
    } == holdout_labels
    y_true, y_prob = np.array(
        [(row["is_final"], row["final_probability"]) for row in predictions]
    ).T
    assert ((y_prob >= 0) & (y_prob <= 1)).all()
    assert np.mean((y_prob - y_true) ** 2) < 0.9 * np.mean((base_rate - y_true) ** 2)


def test_anomaly_model_identifies_injected_causes_in_holdout_runs(spark, tmp_path):
    rng = np.random.default_rng(5)

    def make_records(run_id, second, load=16, extra_delay=0.0, num_delayed=None):
        delays = rng.uniform(-900, 0, load)
        delays[0] = rng.normal(150 if load >= 64 else 20, 4)
        delays[:num_delayed] += extra_delay
        return [
            (run_id, "kafka", "A", d, timestamp_at(run_id * 100 + second), 1.0, 1.0)
            for d in delays
        ]

    baseline = [
        make_records(run_id, n, 64 if n % 3 == 0 else 16)
        for run_id in range(5)
        for n in range(30)
    ]
    anomalies = [
        make_records(4, 40, extra_delay=2000),
        make_records(4, 41, extra_delay=500, num_delayed=1),
    ]
    slow_run = [make_records(5, n, extra_delay=300) for n in range(30)]
    records = [record for rows in baseline + anomalies + slow_run for record in rows]
    data_dir = write_tables(tmp_path, latency_records=records)
    predictions = collect_rows(models.latency_anomaly_model(spark, data_dir))
    assert {row["run_id"] for row in predictions if not row["in_training"]} == {4, 5}
    assert Counter((row["likely_cause"], row["is_anomaly"]) for row in predictions) == {
        ("none", False): 100,
        ("load", False): 50,
        ("stall", True): 1,
        ("straggler", True): 1,
        ("slow_run", True): 30,
    }
