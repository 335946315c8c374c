"""DuckDB SQL fragments shared by several queries.

Timestamps are handled as epoch microseconds, so no statement depends on DuckDB's time zone.
"""


def floor_sql(expression: str, width: int | str) -> str:
    """Return SQL that floors `expression` to a multiple of `width`, even for negative values."""
    return f"({expression} - (({expression} % {width}) + {width}) % {width})"


TIMED_TICKS_CTE = f"""
timed AS (
    SELECT tick_id, symbol, price, epoch_us(ts) AS ts_us, epoch_us(arrived_at) AS arrived_us,
           {floor_sql("epoch_us(ts)", 1_000_000)} AS start_us,
           {floor_sql("epoch_us(arrived_at)", 10_000)} AS commit_us
    FROM ticks WHERE ts IS NOT NULL
)"""

TICK_CUTOFF_CTE = f"""{TIMED_TICKS_CTE},
clock AS (
    SELECT commit_us, max(ts_us) AS latest_us,
           max(max(ts_us)) OVER (
               ORDER BY commit_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_us
    FROM timed GROUP BY commit_us
),
judged AS (
    SELECT *, coalesce(start_us + 11000000 <= seen_us, false) AS late
    FROM timed JOIN clock USING (commit_us)
)"""

WINDOW_LIFECYCLE_CTE = f"""{TICK_CUTOFF_CTE},
updates AS (
    SELECT symbol, start_us, commit_us,
           sum(sum(price)) OVER so_far AS price_sum,
           (sum(count(*)) OVER so_far)::BIGINT AS tick_count
    FROM judged WHERE NOT late GROUP BY symbol, start_us, commit_us
    WINDOW so_far AS (PARTITION BY symbol, start_us ORDER BY commit_us)
),
lives AS (
    SELECT w.*, advance.commit_us AS closed_us
    FROM (
        SELECT symbol, start_us, sum(price) AS price_sum, count(*) AS tick_count,
               min(commit_us) AS opened_us, count(DISTINCT commit_us) AS commits
        FROM judged WHERE NOT late GROUP BY symbol, start_us
    ) w
    ASOF LEFT JOIN (SELECT * FROM clock WHERE seen_us IS NULL OR latest_us > seen_us) advance
        ON w.start_us + 11000000 <= advance.latest_us
)"""

PRICED_TICKS_CTE = f"""{TIMED_TICKS_CTE},
priced AS (SELECT * FROM timed WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0)"""

LIVE_LAKE_ROWS_CTE = """
file_actions AS (
    SELECT version_no, (action_json ->> '$.add.path') IS NOT NULL AS is_add,
           coalesce(action_json ->> '$.add.path', action_json ->> '$.remove.path') AS file_path
    FROM lake_actions
),
live_rows AS (
    SELECT * FROM lake_rows JOIN (
        SELECT file_path, max(version_no) AS added_version
        FROM file_actions GROUP BY file_path HAVING arg_max(is_add, version_no)
    ) USING (file_path)
)"""


def returns_sql(slot_us: int) -> str:
    """Build CTEs defining `moves`: each symbol's log return between consecutive slot closes."""
    return f"""{PRICED_TICKS_CTE},
closes AS (
    SELECT symbol, {floor_sql("ts_us", slot_us)} AS slot_us,
           last(price ORDER BY ts_us, tick_id) AS price
    FROM priced GROUP BY 1, 2
),
moves AS (
    SELECT now.symbol, now.slot_us, ln(now.price / past.price) AS change
    FROM closes now JOIN closes past
        ON now.symbol = past.symbol AND now.slot_us = past.slot_us + {slot_us}
)"""
