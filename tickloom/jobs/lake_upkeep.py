"""Maintenance reports for a versioned table: commit history and file statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    least,
    length,
    lit,
    shiftright,
    when,
)

from tickloom.operators.joins import materialise_lookup
from tickloom.operators.running import BLOCK_BITS, running_sum, scan_in_blocks
from tickloom.sources.lake import (
    added_version,
    parse_file_actions,
    parse_commit_headers,
)
from tickloom.workspace import cut_lineage


def get_version_history(
    commits: DataFrame, actions: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return each version's operation, files and rows added and removed, and table size.

    Adding a file that is already live, or removing one that isn't, is a no-op and isn't counted.
    """
    is_added = col("change") > 0
    is_removed = col("change") < 0
    metrics = {
        "files_added": count_if(is_added),
        "files_removed": count_if(is_removed),
        "rows_added": F.sum(when(is_added, col("row_count"))),
        "rows_removed": F.sum(when(is_removed, col("row_count"))),
    }
    changes = (
        _with_file_changes(actions)
        .join(_count_rows_per_file(rows), "file_path", "left")
        .groupBy("version_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    headers = parse_commit_headers(commits).groupBy("version_no", "committed_at")
    versions = headers.agg(F.max("commitInfo.operation").alias("operation"))
    return scan_in_blocks(
        cut_lineage(
            versions.join(changes, "version_no", "left").fillna(0, list(metrics))
        ),
        keys=[],
        order=["version_no"],
        block=shiftright("version_no", BLOCK_BITS),
        live_files=running_sum(col("files_added") - col("files_removed")),
        live_rows=running_sum(col("rows_added") - col("rows_removed")),
    )


def build_file_report(actions: DataFrame, rows: DataFrame) -> DataFrame:
    """Count files and rows per `state` and `size_band` (row count rounded down to a power of ten).

    Many small `live` files call for compaction. `removed` and `uncommitted` ones can be cleaned up.
    """
    file_state = (
        when(added_version().isNull(), "removed").otherwise("live").alias("state")
    )
    row_count = coalesce("row_count", lit(0))
    return (
        parse_file_actions(actions)
        .groupBy("file_path")
        .agg(file_state)
        .join(_count_rows_per_file(rows), "file_path", "full")
        .groupBy(
            coalesce("state", lit("uncommitted")).alias("state"), _size_band(row_count)
        )
        .agg(count("*").alias("file_count"), F.sum(row_count).alias("row_count"))
    )


def compute_row_changes(actions: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the net change in each distinct row's count per version, omitting zero changes.

    Rows that a commit only moves between files cancel out.
    """
    changes = (
        _with_file_changes(actions)
        .filter("change <> 0")
        .select("file_path", "version_no", "change")
    )
    return (
        rows.join(materialise_lookup(changes), "file_path")
        .groupBy("version_no", *rows.drop("file_path").columns)
        .agg(F.sum("change").alias("row_change"))
        .filter("row_change <> 0")
    )


def summarize_snapshot(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a snapshot's file count, tick count, price sum and time range, grouped by `keys`."""
    return snapshot.groupBy(*keys).agg(
        count_distinct("file_path").alias("file_count"),
        count("*").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def _with_file_changes(actions: DataFrame) -> DataFrame:
    """Add `change`: 1 if the action makes a file live, -1 if it removes a live file, else 0."""
    is_live = col("is_add").cast("int")
    was_live = lag(is_live, 1, 0).over(
        Window.partitionBy("file_path").orderBy("version_no")
    )
    return parse_file_actions(actions).withColumn("change", is_live - was_live)


def _count_rows_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_path").agg(count("*").alias("row_count"))


def _size_band(row_count: Column) -> Column:
    power_of_ten = F.pow(10, length(row_count.cast("string")) - 1).cast("long")
    return least(row_count, power_of_ten).alias("size_band")
