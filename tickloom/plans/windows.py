"""Window totals over recorded ticks, with and without the late-data cutoff."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backfill import (
    backfill_late_windows,
    store_live_windows,
    get_window_table,
)
from tickloom.operators import changelog, cutoff, tuning, windows
from tickloom.plans.sql_parts import (
    TICK_CUTOFF_CTE,
    TIMED_TICKS_CTE,
    WINDOW_LIFECYCLE_CTE,
    floor_sql,
)
from tickloom.settings import HOUR
from tickloom.sources.tables import load_table
from tickloom.workspace import materialize, create_work_folder


def tick_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price sum and tick count per symbol and one-second window."""
    return windows.window_totals(load_table(spark, data_dir, "ticks"))


TICK_WINDOW_TOTALS_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 1000000) AS window_end,
       sum(price) AS price_sum, count(*) AS tick_count
FROM timed GROUP BY symbol, start_us
"""


def event_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the events table to the tick schema and compute hourly totals."""
    events = load_table(spark, data_dir, "events")
    ticks = windows.conform_ticks(events, symbol="event_type", time="ts", price="value")
    return windows.window_totals(ticks, HOUR)


EVENT_WINDOW_TOTALS_SQL = f"""
SELECT symbol, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 3600000000) AS window_end,
       sum(value) AS price_sum, count(*) AS tick_count
FROM (
    SELECT event_type AS symbol, value, {floor_sql("epoch_us(ts)", 3_600_000_000)} AS start_us
    FROM events WHERE ts IS NOT NULL
)
GROUP BY symbol, start_us
"""


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored one-second windows into minute, hour and day totals."""
    return windows.roll_up(load_table(spark, data_dir, "saved_windows"))


WINDOW_ROLLUPS_SQL = """
SELECT grain, symbol, date_trunc(grain, make_timestamp(epoch_us(window_start))) AS period_start,
       count(*) AS window_count, sum(tick_count)::BIGINT AS tick_count, sum(price_sum) AS price_sum,
       sum(price_sum) / sum(tick_count) FILTER (price_sum IS NOT NULL) AS mean_price
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM saved_windows)
GROUP BY 1, 2, 3
"""


def window_running_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals that the streaming job would have published after each commit."""
    updates = changelog.running_updates(load_table(spark, data_dir, "ticks"))
    return updates.select(
        "symbol", "window_start", "commit_at", "price_sum", "tick_count"
    )


WINDOW_RUNNING_UPDATES_SQL = f"""
WITH {WINDOW_LIFECYCLE_CTE}
SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(commit_us) AS commit_at,
       price_sum, tick_count
FROM updates
"""


def per_tick_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals after each accepted tick, applying the cutoff per tick."""
    return changelog.updates_per_tick(load_table(spark, data_dir, "ticks"))


PER_TICK_UPDATES_SQL = f"""
WITH {TIMED_TICKS_CTE},
clocked AS (
    SELECT *, max(ts_us) OVER (
        ORDER BY arrived_us, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_us
    FROM timed
)
SELECT tick_id, symbol, make_timestamp(start_us) AS window_start,
       sum(price) OVER so_far AS price_sum, count(*) OVER so_far AS tick_count
FROM clocked WHERE seen_us IS NULL OR start_us + 11000000 > seen_us
WINDOW so_far AS (PARTITION BY symbol, start_us ORDER BY arrived_us, tick_id)
"""


def late_ticks_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that arrived after their window closed, and how late each one was."""
    return cutoff.find_late_ticks(load_table(spark, data_dir, "ticks")).drop(
        "arrived_at"
    )


LATE_TICKS_DROPPED_SQL = f"""
WITH {TICK_CUTOFF_CTE}
SELECT tick_id, symbol, make_timestamp(ts_us) AS ts, price,
       make_timestamp(start_us + 1000000) AS window_end, make_timestamp(seen_us) AS seen,
       seen_us - start_us - 11000000 AS overdue_us
FROM judged WHERE late
"""


def window_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final totals of each closed window and the commit that evicted it from state."""
    return changelog.expired_windows(load_table(spark, data_dir, "ticks"))


WINDOW_EXPIRY_SQL = f"""
WITH {WINDOW_LIFECYCLE_CTE}
SELECT symbol, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 1000000) AS window_end, price_sum, tick_count,
       make_timestamp(closed_us) AS closed_at
FROM lives WHERE closed_us IS NOT NULL
"""


def window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes to the window totals, each marked as addition, retraction or expiry."""
    updates = changelog.running_updates(load_table(spark, data_dir, "ticks"))
    return changelog.to_signed_changelog(updates).drop("step")


WINDOW_CHANGELOG_SQL = f"""
WITH {WINDOW_LIFECYCLE_CTE},
changes AS (
    SELECT symbol, start_us, commit_us AS at_us, 'add' AS op, price_sum, tick_count FROM updates
    UNION ALL
    SELECT symbol, start_us,
           lead(commit_us) OVER (PARTITION BY symbol, start_us ORDER BY commit_us),
           'retract', price_sum, tick_count
    FROM updates
    UNION ALL
    SELECT symbol, start_us, closed_us, 'expire', price_sum, tick_count FROM lives
)
SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(at_us) AS commit_at, op,
       op = 'add' AS is_addition, price_sum, tick_count
FROM changes WHERE at_us IS NOT NULL
"""


def late_tick_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the streaming totals, backfill windows with late ticks, and return the corrections."""
    totals = materialize(
        cutoff.live_and_full_totals(load_table(spark, data_dir, "ticks")), "totals"
    )
    table = get_window_table(create_work_folder(spark, "backfill"))
    store_live_windows(totals, table)
    return backfill_late_windows(totals, table)


LATE_TICK_BACKFILL_SQL = f"""
WITH {TICK_CUTOFF_CTE}
SELECT symbol, make_timestamp(start_us) AS window_start,
       CASE WHEN bool_and(late) THEN 'inserted' ELSE 'updated' END AS outcome,
       count(*) FILTER (NOT late) AS live_count, sum(price) FILTER (NOT late) AS live_sum,
       count(*) AS tick_count, sum(price) AS price_sum
FROM judged GROUP BY symbol, start_us HAVING bool_or(late)
"""


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped ticks and affected windows for cutoffs from 0 to 60 seconds."""
    return tuning.sweep_cutoffs(load_table(spark, data_dir, "ticks"))


CUTOFF_SWEEP_SQL = f"""
WITH {TICK_CUTOFF_CTE},
candidates AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60]) AS cutoff_s),
losses AS (
    SELECT cutoff_s, count(*) AS ticks,
           count(*) FILTER (start_us + (cutoff_s + 1) * 1000000 <= seen_us) AS dropped
    FROM (SELECT *, unnest([0, 1, 2, 5, 10, 30, 60]) AS cutoff_s FROM judged)
    GROUP BY cutoff_s, symbol, start_us
)
SELECT cutoff_s, coalesce(sum(dropped), 0)::BIGINT AS dropped_ticks,
       sum(dropped) / sum(ticks) AS dropped_share,
       count(*) FILTER (dropped > 0) AS affected_windows,
       count(*) FILTER (dropped = ticks) AS lost_windows
FROM candidates LEFT JOIN losses USING (cutoff_s) GROUP BY cutoff_s
"""


def commit_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare update volume and commit latency for commit intervals from 10 ms to 5 s."""
    return tuning.sweep_commit_intervals(load_table(spark, data_dir, "ticks"))


COMMIT_INTERVAL_SWEEP_SQL = f"""
WITH {TIMED_TICKS_CTE},
candidates AS (SELECT unnest([10, 100, 1000, 5000]) AS interval_ms),
slotted AS (
    SELECT *, {floor_sql("arrived_us", "(interval_ms * 1000)")} AS slot_us
    FROM (SELECT *, unnest([10, 100, 1000, 5000]) AS interval_ms FROM timed)
),
accepted AS (
    SELECT * FROM slotted JOIN (
        SELECT interval_ms, slot_us, max(max(ts_us)) OVER (
            PARTITION BY interval_ms ORDER BY slot_us
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_us
        FROM slotted GROUP BY interval_ms, slot_us
    ) USING (interval_ms, slot_us)
    WHERE seen_us IS NULL OR start_us + 11000000 > seen_us
)
SELECT interval_ms, count(tick_id) AS accepted_ticks, count(DISTINCT slot_us) AS commit_count,
       count(DISTINCT (symbol, start_us, slot_us)) FILTER (tick_id IS NOT NULL) AS additions,
       additions - count(DISTINCT (symbol, start_us)) FILTER (tick_id IS NOT NULL) AS retractions,
       avg(slot_us + interval_ms * 1000 - arrived_us) / 1000 AS mean_wait_ms
FROM candidates LEFT JOIN accepted USING (interval_ms) GROUP BY interval_ms
"""


def open_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's input rate and state size per second of arrival time."""
    return tuning.state_load(load_table(spark, data_dir, "ticks"))


OPEN_WINDOW_LOAD_SQL = f"""
WITH {WINDOW_LIFECYCLE_CTE},
happenings AS (
    SELECT arrived_us AS at_us, 'tick' AS kind FROM timed
    UNION ALL SELECT opened_us, 'open' FROM lives
    UNION ALL SELECT closed_us, 'expire' FROM lives WHERE closed_us IS NOT NULL
),
per_second AS (
    SELECT make_timestamp({floor_sql("at_us", 1_000_000)}) AS arrival_second,
           count(*) FILTER (kind = 'tick') AS arrived_ticks,
           count(*) FILTER (kind = 'open') AS opened, count(*) FILTER (kind = 'expire') AS expired
    FROM happenings GROUP BY 1
)
SELECT *, (sum(opened - expired) OVER (ORDER BY arrival_second))::BIGINT AS open_windows
FROM per_second
"""
