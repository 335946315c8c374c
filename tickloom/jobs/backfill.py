"""Backfill stored window totals with the late ticks dropped by the live cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickloom.folders import Location
from tickloom.operators.joins import join_null_safe
from tickloom.operators.windows import WINDOW_COLUMNS, WINDOW_KEY, WINDOW_SCHEMA
from tickloom.sources.stored_table import StoredTable
from tickloom.workspace import cut_lineage


def get_window_table(root: Location) -> StoredTable:
    """Return the window totals table that the backfill updates."""
    return StoredTable(root, WINDOW_SCHEMA, time_column="window_start")


def store_live_windows(totals: DataFrame, table: StoredTable) -> None:
    """Overwrite `table` with the live job's totals; `totals` comes from `live_and_full_totals`."""
    live = totals.filter(col("live_count") > 0)
    table.replace(
        live.withColumns({"price_sum": live.live_sum, "tick_count": live.live_count})
    )


def backfill_late_windows(totals: DataFrame, table: StoredTable) -> DataFrame:
    """Upsert full totals for windows with dropped ticks, and return the old and new values.

    Idempotent: totals are overwritten rather than incremented, so a rerun changes nothing.
    """
    stored = table.read().select(
        *WINDOW_KEY,
        col("tick_count").alias("live_count"),
        col("price_sum").alias("live_sum")
    )
    incomplete = totals.filter(col("tick_count") > col("live_count")).select(
        *WINDOW_COLUMNS
    )
    corrections = cut_lineage(
        join_null_safe(incomplete, stored, WINDOW_KEY, "left")
        .fillna(0, ["live_count"])
        .filter(col("tick_count") > col("live_count"))
    )
    table.upsert(corrections, WINDOW_KEY)
    outcome = when(col("live_count") == 0, "inserted").otherwise("updated")
    return corrections.select(
        *WINDOW_KEY,
        outcome.alias("outcome"),
        "live_count",
        "live_sum",
        "tick_count",
        "price_sum"
    )
