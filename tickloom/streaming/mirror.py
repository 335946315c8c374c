"""A subscriber that replicates the open windows from the change feed alone and counts the changes."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.folders import Location
from tickloom.operators.changelog import ADD, EXPIRE, RETRACT
from tickloom.operators.joins import join_null_safe
from tickloom.operators.windows import WINDOW_COLUMNS, WINDOW_KEY, WINDOW_SCHEMA
from tickloom.settings import DEFAULT_WINDOW_CONFIG, WindowRule
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run
from tickloom.streaming.subscription import (
    WindowKey,
    WindowRow,
    deliver_changes,
    start_change_feed,
)
from tickloom.workspace import cached, side_by_side

_TALLY_OF = {ADD: "additions", RETRACT: "retractions", EXPIRE: "expiries"}
_TALLIES = (*_TALLY_OF.values(), "expired_ticks")
# Task output schema. Each row is a symbol's counters, an open window, or a key-only tombstone.
_REPORT = pa.schema(
    {
        "symbol": pa.string(),
        "window_start": pa.timestamp("us", "UTC"),
        "window_end": pa.timestamp("us", "UTC"),
        "price_sum": pa.float64(),
        **dict.fromkeys(["tick_count", *_TALLIES], pa.int64()),
    }
)


class Mirror:
    """A stored replica of the open `windows`, with per-symbol change counters in `tallies`.

    Each micro-batch is applied exactly once.
    """

    def __init__(self, root: Location) -> None:
        counters_ddl = ", ".join(f"{name} bigint" for name in _TALLIES)
        self.windows = StoredTable(root / "windows", WINDOW_SCHEMA)
        self.tallies = StoredTable(root / "tallies", f"symbol string, {counters_ddl}")

    def follow(
        self,
        ticks: DataFrame,
        run: Run,
        rule: WindowRule = DEFAULT_WINDOW_CONFIG,
        whole_commits: bool = False,
    ) -> Job:
        """Subscribe to the change feed of a tick stream. See `OpenWindows` for `whole_commits`."""
        return start_change_feed(ticks, self._absorb, run, rule, whole_commits)

    def summary(self) -> DataFrame:
        """Return each symbol's change counters and its open window and tick counts."""
        open_counts = (
            self.windows.read()
            .groupBy("symbol")
            .agg(
                count("*").alias("open_windows"),
                F.sum("tick_count").alias("open_ticks"),
            )
        )
        return join_null_safe(
            self.tallies.read(), open_counts, ["symbol"], "left"
        ).fillna(0)

    def _absorb(self, changes: DataFrame, batch: MicroBatch) -> None:
        with cached(
            changes.mapInArrow(_listen, from_arrow_schema(_REPORT))
        ) as task_results:
            # Materialize the cache first, or each concurrent reader would rerun the subscriber.
            task_results.write.format("noop").mode("overwrite").save()
            is_counter_row = col("window_start").isNull()
            windows = task_results.where(~is_counter_row).select(*WINDOW_COLUMNS)
            counters = task_results.where(is_counter_row).select("symbol", *_TALLIES)
            side_by_side(
                changes.sparkSession,
                partial(self.windows.merge, windows, _apply_window_changes, batch),
                partial(self.tallies.fold, counters, _sum_symbol_counters, batch),
            )


class _TaskSubscriber:
    """A task-local subscriber that tracks per-symbol counters and each window's net change."""

    def __init__(self) -> None:
        self.added: dict[WindowKey, WindowRow] = {}
        self.removed: set[WindowKey] = set()
        self.tallies: dict[str | None, Counter] = defaultdict(Counter)

    def on_change(
        self, key: WindowKey, row: WindowRow, time: datetime, is_addition: bool
    ) -> None:
        counters = self.tallies[row.symbol]
        counters[_TALLY_OF[row.op]] += 1
        if row.op == EXPIRE:
            counters["expired_ticks"] += row.tick_count
        if is_addition:
            self.added[key] = row
        elif self.added.pop(key, None) is None:
            self.removed.add(key)

    def report(self) -> pa.RecordBatch:
        deleted_keys = self.removed - self.added.keys()
        rows = [
            *(
                {"symbol": symbol, **counters}
                for symbol, counters in self.tallies.items()
            ),
            *(row._asdict() for row in self.added.values()),
            *(dict(zip(WINDOW_KEY, key, strict=True)) for key in deleted_keys),
        ]
        return pa.RecordBatch.from_pylist(rows, _REPORT)


def _listen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subscriber = _TaskSubscriber()
    deliver_changes(batches, subscriber.on_change)
    yield subscriber.report()


def _apply_window_changes(existing: DataFrame, changed: DataFrame) -> DataFrame:
    unchanged = join_null_safe(
        existing, changed.select(*WINDOW_KEY), WINDOW_KEY, "left_anti"
    )
    return changed.where(col("tick_count").isNotNull()).unionByName(unchanged)


def _sum_symbol_counters(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy("symbol")
        .agg(*(F.sum(name).alias(name) for name in _TALLIES))
        .fillna(0)
    )
