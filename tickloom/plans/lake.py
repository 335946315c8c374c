"""Queries over the versioned tick table in the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.time import time_bucket_start
from tickloom.jobs.compaction import compact, build_compaction_report
from tickloom.jobs.lake_upkeep import (
    build_file_report,
    compute_row_changes,
    get_version_history,
)
from tickloom.operators.joins import materialise_lookup
from tickloom.operators.profile import describe
from tickloom.operators.sketches import price_profile
from tickloom.plans.sql_parts import LIVE_LAKE_ROWS_CTE, floor_sql
from tickloom.settings import DAY
from tickloom.sources.lake import get_live_files, load_recorded_lake
from tickloom.sources.lake_folder import open_incremental_lake
from tickloom.sources.tables import load_table
from tickloom.workspace import create_work_folder


def lake_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot, with each row's file path and the version that added the file."""
    return load_recorded_lake(spark, data_dir).snapshot()


LAKE_SNAPSHOT_SCAN_SQL = f"""
WITH {LIVE_LAKE_ROWS_CTE}
SELECT file_path, added_version, symbol, make_timestamp(epoch_us(ts)) AS ts, price FROM live_rows
"""


def lake_scan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's current totals with those as of the start of the last commit's day."""
    lake = load_recorded_lake(spark, data_dir)
    midnight = lake.commits.agg(time_bucket_start(F.max("committed_at"), DAY)).scalar()
    return lake.compare_with(lake.version_at(midnight))


LAKE_SCAN_AS_OF_SQL = f"""
WITH {LIVE_LAKE_ROWS_CTE},
old_files AS (
    SELECT file_path FROM file_actions
    WHERE version_no <= (
        SELECT max(version_no) FROM lake_commits WHERE epoch_us(committed_at) <= (
            SELECT {floor_sql("max(epoch_us(committed_at))", 86_400_000_000)} FROM lake_commits))
    GROUP BY file_path HAVING arg_max(is_add, version_no)
)
SELECT symbol, count(*) FILTER (is_old) AS old_ticks, count(*) FILTER (NOT is_old) AS new_ticks,
       sum(price) FILTER (is_old) AS old_price_sum, sum(price) FILTER (NOT is_old) AS new_price_sum
FROM (
    SELECT symbol, price, true AS is_old FROM lake_rows JOIN old_files USING (file_path)
    UNION ALL SELECT symbol, price, false FROM live_rows
)
GROUP BY symbol
"""


def lake_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column of the latest snapshot."""
    return describe(load_recorded_lake(spark, data_dir).read())


LAKE_TABLE_PROFILE_SQL = f"""
WITH {LIVE_LAKE_ROWS_CTE},
prices AS (
    SELECT count(price) AS n, count(*) - n AS nulls, avg(price) AS mean,
           CASE WHEN n > 1 AND NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
                ELSE stddev_samp(price) FILTER (isfinite(price)) END AS std,
           list(price ORDER BY price) FILTER (price IS NOT NULL) AS sorted
    FROM live_rows
),
times AS (
    SELECT count(ts) AS n, count(*) - n AS nulls, sum(epoch_us(ts)) AS total,
           list(epoch_us(ts) ORDER BY ts) FILTER (ts IS NOT NULL) AS sorted
    FROM live_rows
)
SELECT 'price' AS column_name,
       unnest(['count', 'null_count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max'])
           AS statistic,
       unnest([n, nulls, mean, std, sorted[1], sorted[(n + 1) // 4 + 1], sorted[n // 2 + 1],
               sorted[(3 * n - 1) // 4 + 1], sorted[n]])::DOUBLE AS number_value,
       NULL::TIMESTAMP AS time_value, NULL::VARCHAR AS text_value
FROM prices
UNION ALL
SELECT 'ts', unnest(['count', 'null_count']), unnest([n, nulls]), NULL, NULL FROM times
UNION ALL
SELECT 'ts', unnest(['mean', 'min', '25%', '50%', '75%', 'max']), NULL,
       make_timestamp(unnest([
           ({floor_sql("total", "(n * 1000)")} // n)::BIGINT, sorted[1], sorted[(n + 1) // 4 + 1],
           sorted[n // 2 + 1], sorted[(3 * n - 1) // 4 + 1], sorted[n]])), NULL
FROM times
UNION ALL
SELECT 'symbol', unnest(['count', 'null_count', 'min', 'max']),
       unnest([count(symbol), count(*) - count(symbol), NULL, NULL]), NULL,
       unnest([NULL, NULL, min(symbol), max(symbol)])
FROM live_rows
"""


def approx_tick_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's prices in the latest snapshot in one pass, within 1% rank error."""
    live_files = materialise_lookup(
        get_live_files(load_table(spark, data_dir, "lake_actions")).select("file_path")
    )
    return price_profile(
        load_table(spark, data_dir, "lake_rows").join(live_files, "file_path")
    )


def lake_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows each commit added and removed, with the resulting table size."""
    lake = load_recorded_lake(spark, data_dir)
    return get_version_history(
        lake.commits, lake.actions, load_table(spark, data_dir, "lake_rows")
    )


LAKE_VERSION_HISTORY_SQL = rf"""
WITH {LIVE_LAKE_ROWS_CTE},
changes AS (
    SELECT version_no, is_add,
           (SELECT count(*) FROM lake_rows WHERE file_path = file_actions.file_path) AS n
    FROM file_actions
    QUALIFY is_add <> lag(is_add, 1, false) OVER (PARTITION BY file_path ORDER BY version_no)
),
versions AS (
    SELECT version_no, make_timestamp(epoch_us(committed_at)) AS committed_at,
           nullif(regexp_extract(header_json, '"operation":\s*"([^"]*)"', 1), '') AS operation,
           count(*) FILTER (is_add) AS files_added, count(*) FILTER (NOT is_add) AS files_removed,
           coalesce(sum(n) FILTER (is_add), 0)::BIGINT AS rows_added,
           coalesce(sum(n) FILTER (NOT is_add), 0)::BIGINT AS rows_removed
    FROM lake_commits LEFT JOIN changes USING (version_no) GROUP BY 1, 2, 3
)
SELECT *, (sum(files_added - files_removed) OVER (ORDER BY version_no))::BIGINT AS live_files,
       (sum(rows_added - rows_removed) OVER (ORDER BY version_no))::BIGINT AS live_rows
FROM versions
"""


def lake_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live, removed and uncommitted files by size, to plan compaction and cleanup."""
    actions = load_table(spark, data_dir, "lake_actions")
    return build_file_report(actions, load_table(spark, data_dir, "lake_rows"))


LAKE_FILE_REPORT_SQL = f"""
WITH {LIVE_LAKE_ROWS_CTE}
SELECT CASE is_live WHEN true THEN 'live' WHEN false THEN 'removed' ELSE 'uncommitted' END AS state,
       coalesce(10 ** floor(log10(n + 0.5)), 0)::BIGINT AS size_band, count(*) AS file_count,
       coalesce(sum(n), 0)::BIGINT AS row_count
FROM (SELECT file_path, arg_max(is_add, version_no) AS is_live FROM file_actions GROUP BY 1)
FULL JOIN (SELECT file_path, count(*) AS n FROM lake_rows GROUP BY 1) USING (file_path)
GROUP BY 1, 2
"""


def lake_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's net row inserts and deletes, ignoring rows that were only rewritten."""
    actions = load_table(spark, data_dir, "lake_actions")
    return compute_row_changes(actions, load_table(spark, data_dir, "lake_rows"))


LAKE_ROW_CHANGES_SQL = f"""
WITH {LIVE_LAKE_ROWS_CTE},
sides AS (
    SELECT v.version_no, file_path, side
    FROM (SELECT DISTINCT version_no, unnest([1, -1]) AS side FROM file_actions) v
    JOIN file_actions a ON a.version_no < v.version_no + (side = 1)::INT
    GROUP BY ALL HAVING arg_max(is_add, a.version_no)
)
SELECT version_no, symbol, make_timestamp(epoch_us(ts)) AS ts, price + 0 AS price,
       sum(side)::BIGINT AS row_change
FROM sides JOIN lake_rows USING (file_path) GROUP BY 1, 2, 3, 4 HAVING row_change <> 0
"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files into a new table version and report per-day stats before and after.

    The recorded tables are not modified: the new files and their commit go to a separate directory.
    """
    lake = load_recorded_lake(spark, data_dir)
    output_dir = create_work_folder(spark, "compaction")
    version = compact(lake, output_dir)
    return build_compaction_report(
        lake.continued_by(open_incremental_lake(output_dir)), version
    )
