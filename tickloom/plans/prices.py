"""Price analytics and data quality queries over a recorded tick feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audit, prices, sketches
from tickloom.plans.sql_parts import (
    PRICED_TICKS_CTE,
    TIMED_TICKS_CTE,
    floor_sql,
    returns_sql,
)
from tickloom.sources.tables import load_table

_PRICED_SECONDS = f"""{PRICED_TICKS_CTE},
seconds AS (
    SELECT symbol, start_us, sum(price) AS total, count(*) AS n, avg(price) AS mean_price
    FROM priced GROUP BY symbol, start_us
)"""


def window_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's mean price and its ratio to that of the symbol's previous window."""
    return prices.mean_returns(load_table(spark, data_dir, "ticks"))


WINDOW_MEAN_RETURNS_SQL = f"""
WITH {_PRICED_SECONDS}
SELECT symbol, make_timestamp(start_us) AS window_start, mean_price,
       make_timestamp(lag(start_us) OVER series) AS previous_start,
       mean_price / lag(mean_price) OVER series AS price_ratio
FROM seconds WINDOW series AS (PARTITION BY symbol ORDER BY start_us)
"""


def sliding_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 10- and 60-second mean prices at the end of each non-empty window."""
    return prices.trailing_means(load_table(spark, data_dir, "ticks"))


SLIDING_MEAN_PRICE_SQL = f"""
WITH {_PRICED_SECONDS}
SELECT symbol, make_timestamp(start_us + 1000000) AS window_end,
       (sum(n) OVER ten)::BIGINT AS count_10s, sum(total) OVER ten / count_10s AS mean_10s,
       (sum(n) OVER sixty)::BIGINT AS count_60s, sum(total) OVER sixty / count_60s AS mean_60s
FROM seconds
WINDOW ten AS (PARTITION BY symbol ORDER BY start_us RANGE 9000000 PRECEDING),
       sixty AS (PARTITION BY symbol ORDER BY start_us RANGE 59000000 PRECEDING)
"""


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted mean price with a 10-second half-life."""
    return prices.exponential_moving_averages(load_table(spark, data_dir, "ticks"))


SMOOTHED_PRICE_SQL = f"""
WITH {_PRICED_SECONDS}
SELECT symbol, make_timestamp(now_us) AS window_start, sum(n * weight) AS total_weight,
       sum(total * weight) / sum(n * weight) AS smoothed_price
FROM (
    SELECT past.*, now.start_us AS now_us, pow(0.5, (now.start_us - past.start_us) / 1e7) AS weight
    FROM seconds now JOIN seconds past ON now.symbol = past.symbol AND past.start_us <= now.start_us
)
GROUP BY symbol, now_us
"""


def price_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-second price series per symbol, forward-filling gaps for up to 10 seconds."""
    return prices.forward_fill_prices(load_table(spark, data_dir, "ticks"))


PRICE_GRID_FILL_SQL = f"""
WITH {_PRICED_SECONDS},
spans AS (
    SELECT *, lead(start_us) OVER (PARTITION BY symbol ORDER BY start_us) AS next_us FROM seconds
)
SELECT symbol, make_timestamp(start_us + age * 1000000) AS window_start, mean_price,
       age::INTEGER AS age_s, CASE WHEN age = 0 THEN n ELSE 0 END AS tick_count
FROM (SELECT *, unnest(range(11)) AS age FROM spans)
WHERE age = 0 OR start_us + age * 1000000 < next_us
"""


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate by over 3% from the median price of the symbol's previous window."""
    return prices.find_price_spikes(load_table(spark, data_dir, "ticks"))


PRICE_SPIKE_TICKS_SQL = f"""
WITH {PRICED_TICKS_CTE},
medians AS (
    SELECT symbol, start_us, list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
    FROM priced GROUP BY symbol, start_us
)
SELECT tick_id, t.symbol, make_timestamp(ts_us) AS ts, price,
       make_timestamp(m.start_us) AS reference_start, middle AS reference_price,
       price / middle AS price_ratio
FROM priced t ASOF JOIN medians m ON t.symbol = m.symbol AND t.start_us > m.start_us
WHERE t.start_us - m.start_us <= 60000000 AND (price / middle > 1.03 OR price / middle < 0.97)
"""


def minute_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility per symbol and minute from one-second closing prices."""
    return prices.realised_volatility(load_table(spark, data_dir, "ticks"))


MINUTE_VOLATILITY_SQL = f"""
WITH {returns_sql(1_000_000)}
SELECT symbol, make_timestamp({floor_sql("slot_us", 60_000_000)}) AS minute_start,
       count(*) AS return_count, sqrt(sum(change * change)) AS volatility,
       max(abs(change)) AS largest_move
FROM moves GROUP BY 1, 2
"""


def top_symbols_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by tick count for each minute."""
    return prices.top_symbols_by_tick_count(load_table(spark, data_dir, "ticks"))


TOP_SYMBOLS_PER_MINUTE_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT minute_start,
       (row_number() OVER (PARTITION BY minute_start ORDER BY n DESC, symbol))::INTEGER AS place,
       symbol, n AS tick_count, n / sum(n) OVER (PARTITION BY minute_start) AS share
FROM (
    SELECT make_timestamp({floor_sql("ts_us", 60_000_000)}) AS minute_start, symbol, count(*) AS n
    FROM timed WHERE symbol IS NOT NULL GROUP BY 1, 2
)
QUALIFY place <= 5
"""


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid prices, duplicates and out-of-order timestamps per symbol."""
    return audit.audit_tick_quality(load_table(spark, data_dir, "ticks"))


TICK_QUALITY_REPORT_SQL = """
SELECT symbol, count(*) AS tick_count, count(*) - count(ts) AS null_times,
       count(*) - count(price) AS null_prices,
       count(*) FILTER (NOT isfinite(price) OR price <= 0) AS bad_prices,
       count(*) - count(DISTINCT (ts, price)) AS repeats,
       count(*) FILTER (ts < latest) AS out_of_order,
       count(*) FILTER (ts > arrived_at) AS ahead_of_arrival
FROM (
    SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY arrived_at, tick_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM ticks
)
GROUP BY symbol
"""


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of symbols and window keys per minute, hour and day."""
    return sketches.estimate_active_symbols(load_table(spark, data_dir, "ticks"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with about 2% or more of all ticks, with count error up to 0.5% of all ticks."""
    return sketches.find_heavy_hitters(load_table(spark, data_dir, "ticks"))
