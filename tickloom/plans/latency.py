"""Queries over latency logs: raw lines in `latency_lines`, parsed records in `latency_records`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.latency_study import load_latency_lines, analyze_latency
from tickloom.operators import latency, sketches, updates
from tickloom.operators.latency_records import (
    RECORD_COLUMNS,
    filter_valid_records,
    parse_lines,
    to_lines,
)
from tickloom.sources.latency_log import LatencyLog
from tickloom.sources.tables import load_table
from tickloom.workspace import create_work_folder

_PARSED_LINES = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                   THEN line_text END AS object
    FROM latency_lines
),
records AS (
    SELECT line_id, run_id, broker, object ->> '$.symbol' AS symbol,
           (object ->> '$.delay')::DOUBLE AS delay, object ->> '$.window_end' AS window_end,
           (object ->> '$.sum')::DOUBLE AS price_sum, (object ->> '$.count')::DOUBLE AS tick_count
    FROM objects WHERE (object ->> '$.delay') IS NOT NULL
)"""


def latency_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines as typed records, quarantine invalid ones, and return each line's status."""
    lines = load_table(spark, data_dir, "latency_lines")
    return load_latency_lines(lines, create_work_folder(spark, "log-load"))


LATENCY_LOG_LOAD_SQL = rf"""
WITH {_PARSED_LINES}
SELECT line_id, run_id, broker,
       CASE WHEN regexp_full_match(line_text, '[\s\v\x85\pZ]*') THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN delay IS NULL THEN 'no_delay' ELSE 'ok' END AS status,
       symbol, delay, make_timestamp(epoch_us(window_end::TIMESTAMPTZ)) AS window_end,
       price_sum, tick_count
FROM objects LEFT JOIN records USING (line_id, run_id, broker)
"""


def latency_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records to one NDJSON log per broker, then read back and parse the lines."""
    log = LatencyLog(create_work_folder(spark, "log-export"))
    log.replace(to_lines(load_table(spark, data_dir, "latency_records")))
    return parse_lines(log.lines()).select("broker", *RECORD_COLUMNS, "line_text")


def latency_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs to files, run the latency analysis, and return statistics for each field."""
    work_dir = create_work_folder(spark, "latency-study")
    log = LatencyLog(work_dir / "logs")
    log.replace(load_table(spark, data_dir, "latency_lines"))
    return analyze_latency(log.lines(), work_dir)


LATENCY_ANALYSIS_SQL = f"""
WITH {_PARSED_LINES},
kept AS (SELECT * FROM records WHERE delay < 10000),
numbers AS (
    SELECT broker, field, count(x) AS n, count(*) - count(x) AS nulls, avg(x) AS mean,
           stddev_samp(x) AS std, list(x ORDER BY x) FILTER (x IS NOT NULL) AS sorted
    FROM (SELECT broker, unnest(['delay', 'sum', 'count']) AS field,
                 unnest([delay, price_sum, tick_count]) AS x FROM kept)
    GROUP BY broker, field
),
texts AS (
    SELECT broker, field, count(x) AS n, count(*) - count(x) AS nulls, min(x) AS low, max(x) AS high
    FROM (SELECT broker, unnest(['symbol', 'window_end']) AS field,
                 unnest([symbol, window_end]) AS x FROM kept)
    GROUP BY broker, field
)
SELECT broker, field,
       unnest(['count', 'null_count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max'])
           AS statistic,
       unnest([n, nulls, mean, std, sorted[1], sorted[(n + 1) // 4 + 1], sorted[n // 2 + 1],
               sorted[(3 * n - 1) // 4 + 1], sorted[n]])::DOUBLE AS number_value,
       NULL::VARCHAR AS text_value
FROM numbers
UNION ALL
SELECT broker, field, unnest(['count', 'null_count', 'min', 'max']),
       unnest([n, nulls, NULL, NULL]), unnest([NULL, NULL, low, high])
FROM texts
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of update delays per broker, in 100 ms bins."""
    lines = load_table(spark, data_dir, "latency_lines")
    return latency.delay_histogram(filter_valid_records(parse_lines(lines)))


LATENCY_HISTOGRAM_SQL = f"""
WITH {_PARSED_LINES},
bins AS (
    SELECT broker, floor(delay / 100)::BIGINT * 100 AS bin_start, count(*) AS update_count
    FROM records WHERE delay < 10000 GROUP BY 1, 2
)
SELECT broker, bin_start, bin_start + 100 AS bin_end, update_count,
       update_count / sum(update_count) OVER (PARTITION BY broker) AS share,
       sum(update_count) OVER (PARTITION BY broker ORDER BY bin_start)
           / sum(update_count) OVER (PARTITION BY broker) AS cumulative_share
FROM bins
"""


def latency_slow_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged updates delayed by over 100 ms, excluding those emitted by the cutoff."""
    lines = load_table(spark, data_dir, "latency_lines")
    return latency.slow_updates(filter_valid_records(parse_lines(lines)))


LATENCY_SLOW_UPDATES_SQL = f"""
WITH {_PARSED_LINES}
SELECT * FROM records WHERE delay > 100 AND delay < 10000
"""


def latency_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, prompt, slow and outlier updates per run."""
    return latency.delay_category_report(load_table(spark, data_dir, "latency_records"))


LATENCY_SHARE_REPORT_SQL = """
SELECT run_id, broker, count(*) FILTER (delay >= 10000) AS cutoff_count,
       count(*) FILTER (delay < 10000) AS update_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay < 50) AS prompt_count,
       count(*) FILTER (delay > 100 AND delay < 10000) AS slow_count,
       count(*) FILTER (delay > 200 AND delay < 10000) AS outlier_count,
       prompt_count / nullif(update_count, 0) AS prompt_share,
       max(delay) FILTER (delay < 10000) AS max_delay
FROM latency_records GROUP BY run_id, broker
"""


def latency_outlier_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's one-second windows that have delays above 200 ms."""
    return latency.outlier_windows(load_table(spark, data_dir, "latency_records"))


LATENCY_OUTLIER_WINDOWS_SQL = """
SELECT run_id, make_timestamp(epoch_us(window_end)) AS window_end,
       count(*) FILTER (delay > 200) AS outlier_count, count(*) AS update_count,
       count(DISTINCT symbol) FILTER (delay > 200) AS symbol_count,
       min(delay) FILTER (delay > 200) AS min_delay, max(delay) AS max_delay
FROM latency_records WHERE delay < 10000 GROUP BY 1, 2 HAVING max(delay) > 200
"""


def latency_stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive windows with outliers into one row per stall episode."""
    return latency.stall_episodes(load_table(spark, data_dir, "latency_records"))


LATENCY_STALL_EPISODES_SQL = """
WITH outliers AS (
    SELECT run_id, symbol, delay, epoch_us(window_end) AS end_us,
           end_us - lag(end_us) OVER (PARTITION BY run_id ORDER BY end_us) AS gap_us
    FROM latency_records WHERE delay > 200 AND delay < 10000
)
SELECT run_id, make_timestamp(min(end_us)) AS first_window_end,
       make_timestamp(max(end_us)) AS last_window_end, count(DISTINCT end_us) AS window_count,
       count(*) AS outlier_count, count(DISTINCT symbol) AS symbol_count, max(delay) AS max_delay
FROM (
    SELECT *,
           count(*) FILTER (gap_us > 1000000) OVER (PARTITION BY run_id ORDER BY end_us) AS episode
    FROM outliers
)
GROUP BY run_id, episode
"""


def broker_latency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brokers by exact delay percentiles across all their runs."""
    return latency.compare_brokers(load_table(spark, data_dir, "latency_records"))


BROKER_LATENCY_COMPARISON_SQL = """
WITH brokers AS (
    SELECT broker, count(DISTINCT run_id) AS run_count, count(*) AS n, avg(delay) AS mean_delay,
           list(delay ORDER BY delay) AS sorted
    FROM latency_records WHERE delay < 10000 GROUP BY broker
)
SELECT broker, run_count, n AS update_count, mean_delay, sorted[(n + 1) // 2] AS p50,
       sorted[(95 * n + 99) // 100] AS p95, sorted[(99 * n + 99) // 100] AS p99,
       sorted[(999 * n + 999) // 1000] AS p999, p99 - min(p99) OVER () AS p99_gap
FROM brokers
"""


def run_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kolmogorov-Smirnov distance of each run's delays from its broker's pooled ones."""
    return latency.delay_drift(load_table(spark, data_dir, "latency_records"))


RUN_DELAY_DRIFT_SQL = """
WITH shares AS (
    SELECT run_id, broker, cume_dist() OVER run - cume_dist() OVER pool AS ahead,
           (rank() OVER pool - 1) / count(*) OVER (PARTITION BY broker)
               - (rank() OVER run - 1) / count(*) OVER (PARTITION BY broker, run_id) AS behind
    FROM latency_records WHERE delay < 10000
    WINDOW pool AS (PARTITION BY broker ORDER BY delay),
           run AS (PARTITION BY broker, run_id ORDER BY delay)
)
SELECT run_id, broker, count(*) AS update_count, max(behind) AS slower_by, max(ahead) AS faster_by,
       greatest(slower_by, faster_by) AS distance
FROM shares GROUP BY run_id, broker
"""


def delay_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the maximum delay per second, bucketed by the number of updates in that second."""
    return latency.delay_by_load_band(load_table(spark, data_dir, "latency_records"))


DELAY_BY_LOAD_SQL = """
SELECT broker, load_band, count(*) AS second_count, count(*) FILTER (worst > 100) AS slow_seconds,
       list(worst ORDER BY worst)[(count(*) + 1) // 2] AS median_worst, max(worst) AS max_worst
FROM (
    SELECT broker, (2 ** floor(log2(count(*) + 0.5)))::BIGINT AS load_band, max(delay) AS worst
    FROM latency_records WHERE delay < 10000 GROUP BY broker, run_id, window_end
)
GROUP BY broker, load_band
"""


def window_settle_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's delay to its first update and to first receipt of its final value."""
    return updates.settle_delays(load_table(spark, data_dir, "latency_records"))


WINDOW_SETTLE_DELAY_SQL = """
SELECT run_id, symbol, make_timestamp(epoch_us(window_end)) AS window_end,
       max(tick_count) AS final_count, count(DISTINCT tick_count) AS version_count,
       min(delay) AS first_delay, first(delay ORDER BY tick_count DESC, delay) AS settle_delay
FROM latency_records GROUP BY 1, 2, 3
"""


def update_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many messages each run's broker lost or duplicated, using only the log."""
    return updates.delivery_report(load_table(spark, data_dir, "latency_records"))


UPDATE_DELIVERY_REPORT_SQL = """
SELECT run_id, broker, count(*) AS version_count, count(*) FILTER (is_open) AS still_open,
       count(*) FILTER (n = 1 AND NOT is_open) AS heard_once,
       sum(greatest(n - 2, 0))::BIGINT AS extra_copies,
       count(*) FILTER (first_delay >= 10000) AS first_heard_after_cutoff,
       heard_once / nullif(heard_once + 2 * count(*) FILTER (n > 1 AND NOT is_open), 0) AS loss_rate
FROM (
    SELECT run_id, broker, count(*) AS n, min(delay) AS first_delay,
           tick_count = max(tick_count) OVER (PARTITION BY run_id, symbol, window_end)
               AND window_end + INTERVAL 10 SECOND >= max(window_end) OVER (PARTITION BY run_id)
               AS is_open
    FROM latency_records GROUP BY run_id, broker, symbol, window_end, tick_count
)
GROUP BY run_id, broker
"""


def early_update_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness and price error of windows read at fixed offsets from their end."""
    return updates.early_read_errors(load_table(spark, data_dir, "latency_records"))


EARLY_UPDATE_ERROR_SQL = """
WITH windows AS (
    SELECT broker, act_ms, max(version) AS final, max(version) FILTER (delay <= act_ms) AS known
    FROM (
        SELECT *, {'n': tick_count, 'total': price_sum} AS version,
               unnest([-750, -500, -250, 0, 50, 200, 1000]) AS act_ms
        FROM latency_records WHERE isfinite(price_sum) AND price_sum > 0
    )
    GROUP BY broker, act_ms, run_id, symbol, window_end
)
SELECT broker, act_ms, count(*) AS window_count, count(known) AS known_windows,
       count(*) FILTER (known.n = final.n) AS complete_windows,
       avg(abs((known.total / known.n) / (final.total / final.n) - 1)) AS mean_error
FROM windows GROUP BY broker, act_ms
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per run and per broker in one pass, within 0.2% rank error."""
    return sketches.estimate_delay_quantiles(
        load_table(spark, data_dir, "latency_records")
    )
