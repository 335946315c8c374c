"""Invoke a subscriber callback for every change to the window totals of a tick stream."""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.windows import window_end
from tickloom.settings import DEFAULT_WINDOW_CONFIG, WindowRule
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.open_windows import OpenWindows
from tickloom.streaming.runtime import Job, Run


class WindowRow(NamedTuple):
    """A changelog record of a window's totals. `op` is add, retract or expire."""

    symbol: str | None
    window_start: datetime
    window_end: datetime
    price_sum: float | None
    tick_count: int
    op: str


WindowKey = tuple[str | None, datetime]
OnChange = Callable[[WindowKey, WindowRow, datetime, bool], None]


def subscribe(
    ticks: DataFrame,
    on_change: OnChange,
    run_config: Run,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
    whole_commits: bool = False,
) -> Job:
    """Call `on_change(key, row, commit_time, is_addition)` on the executors for each change.

    One task processes all of a window's changes, in order. Delivery is at-least-once because a
    retried task repeats its callbacks. Subscribers that need exact counts should return rows
    instead, as the mirror does.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deliver_changes(batches, on_change)
        return iter(())

    def process_batch(changes: DataFrame, batch: MicroBatch) -> None:
        changes.mapInArrow(process_partition, changes.schema).count()

    return start_change_feed(ticks, process_batch, run_config, rule, whole_commits)


def start_change_feed(
    ticks: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    run_config: Run,
    rule: WindowRule = DEFAULT_WINDOW_CONFIG,
    whole_commits: bool = False,
) -> Job:
    """Pass each micro-batch's changes to `handler`, partitioned by window and sorted."""
    open_windows = OpenWindows(
        run_config.checkpoint / "open-windows", rule, whole_commits
    )

    def sort_changes(changes: DataFrame) -> DataFrame:
        # The aggregation has already placed all of a window's changes in one partition.
        return (
            changes.sortWithinPartitions("window_start", "symbol", "step")
            .select("*", window_end(rule.length))
            .select(*WindowRow._fields, "commit_at", "is_addition")
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        open_windows.advance(
            batch_df, batch, lambda changes: handler(sort_changes(changes), batch)
        )

    return run_config.each_batch(ticks, process_batch)


def deliver_changes(batches: Iterable[pa.RecordBatch], on_change: OnChange) -> None:
    """Call `on_change` for each record in one partition of a change feed."""
    for batch in batches:
        *fields, commit_times, addition_flags = map(_to_python_values, batch.columns)
        rows = map(WindowRow, *fields)
        for row, commit_time, is_addition in zip(
            rows, commit_times, addition_flags, strict=True
        ):
            on_change(row[:2], row, commit_time, is_addition)


def _to_python_values(column: pa.Array) -> Iterable:
    if pa.types.is_timestamp(column.type):
        # Many changes share a window or commit, so convert and hash each distinct timestamp once.
        codes, unique_times = pd.factorize(column.to_pandas(), use_na_sentinel=False)
        # About 10x faster than Arrow's built-in conversion.
        return unique_times.to_pydatetime()[codes]
    return column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
