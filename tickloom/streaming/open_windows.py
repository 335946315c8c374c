"""Streaming window aggregation that applies the late-data cutoff exactly at each commit.

Spark's watermark advances once per micro-batch, so the rows it drops depend on batch boundaries.
This module unions each micro-batch with the totals of the open windows and applies the same cutoff
rule as for a recorded table, so results are independent of micro-batch size.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate as scan

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.folders import Location
from tickloom.functions.time import to_micros, time_bucket_start
from tickloom.operators.changelog import accumulate_totals, to_signed_changelog
from tickloom.operators.cutoff import is_on_time, last_closed_window, with_closed_at
from tickloom.operators.windows import WINDOW_KEY, merged_totals
from tickloom.settings import DEFAULT_WINDOW_CONFIG, WindowRule
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.workspace import cached

# Each row holds an open window and its latest tick time. The most recent window is always open, so
# the state also tracks the stream's maximum event time. `commit_at` is the commit that opened the
# window while that commit can still receive ticks, and `_MIN_TIMESTAMP_SQL` afterwards.
_STATE_SCHEMA = (
    "symbol string, window_start timestamp, commit_at timestamp, ts timestamp, "
    "price_sum double, tick_count bigint"
)
_MIN_TIMESTAMP_SQL = "TIMESTAMP '0001-01-01 00:00:00Z'"
# These per-batch thresholds affect only the query plan, not the result. Up to INLINE_WINDOWS,
# closing commits are precomputed on the driver. Up to ONE_TASK_ROWS, one task runs with no shuffle.
INLINE_WINDOWS = 2**12 - 1
ONE_TASK_ROWS = 20_000


class OpenWindows:
    """Per-stream state holding the totals of windows that have not passed their cutoff.

    A micro-batch may end mid-commit, so windows closed by its last commit are evicted with the
    next one. Set `whole_commits` if commits never span micro-batches to evict them immediately.
    An evicted window stays closed, even if a lagging partition delivers a message out of order.
    """

    def __init__(
        self,
        root: Location,
        rule: WindowRule = DEFAULT_WINDOW_CONFIG,
        whole_commits: bool = False,
    ) -> None:
        self.state = StoredTable(root, _STATE_SCHEMA)
        self._rule = rule
        self._whole_commits = whole_commits
        # Build expressions once: on a low-volume stream, building costs more than evaluating them.
        self._as_totals = [
            "symbol",
            time_bucket_start("ts", rule.length).alias("window_start"),
            time_bucket_start("arrived_at", rule.commit).alias("commit_at"),
            *map(
                expr, ("ts", "price AS price_sum", "1L AS tick_count", "true AS is_new")
            ),
        ]
        self._last_closed = last_closed_window(rule)
        self._step = unix_micros(self._last_closed).alias("last_closed")
        commit_micros = unix_micros("commit_at")
        self._extent = [
            F.min(commit_micros).alias("first"),
            F.max(commit_micros).alias("last"),
            count("*").alias("n"),
        ]
        self._merged = [F.max("ts").alias("ts"), *merged_totals()]
        self._in_time = is_on_time("commit_at")
        self._looked_up = _find_first_closing_commit()

    def advance(
        self, ticks: DataFrame, batch: MicroBatch, emit: Callable[[DataFrame], None]
    ) -> None:
        """Pass the signed changelog for `ticks` to `emit`, then update the state."""
        if self.state.has_applied(batch):
            return
        new_df = ticks.filter("ts IS NOT NULL").select(*self._as_totals)
        state_df = self.state.read().selectExpr("*", "false AS is_new")
        per_commit = new_df.union(state_df).groupBy(*WINDOW_KEY, "commit_at", "is_new")
        with cached(per_commit.agg(*self._merged)) as totals:
            annotated_df, latest_commit = self._with_closing_points(totals)
            pending_commits_sql = _array_literal_sql(
                [] if self._whole_commits else latest_commit
            )
            is_pending = (
                f"array_contains({pending_commits_sql}, unix_micros(closed_at))"
            )
            closed_at = expr(f"if({is_pending}, null, closed_at)")
            on_time_df = annotated_df.filter(self._in_time).withColumn(
                "closed_at", closed_at
            )
            with self.state.replacing(
                self._still_open(on_time_df, pending_commits_sql), batch
            ):
                emit(
                    to_signed_changelog(
                        accumulate_totals(on_time_df, ("is_new", "commit_at")), "is_new"
                    )
                )

    def _with_closing_points(self, totals: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the totals with `closed_at`, and the latest commit (if any) in microseconds."""
        stats_df = totals.groupBy(self._step).agg(*self._extent)
        cutoff_stats = (
            stats_df.orderBy("last", ascending=False)
            .limit(INLINE_WINDOWS + 1)
            .collect()
        )
        latest_commit = [row.last for row in cutoff_stats[:1]]
        if len(cutoff_stats) > INLINE_WINDOWS:
            return with_closed_at(totals, "commit_at", self._rule), latest_commit
        if sum(row.n for row in cutoff_stats) > ONE_TASK_ROWS:
            return self._join_closing_points(totals, cutoff_stats), latest_commit
        bounds_sql, commits_sql = map(
            _array_literal_sql, _build_closing_index(cutoff_stats)
        )
        indexed_df = totals.coalesce(1).selectExpr(
            "*", f"{bounds_sql} reaches", f"{commits_sql} commits"
        )
        return (
            indexed_df.withColumn("closed_at", self._looked_up).drop(
                "reaches", "commits"
            ),
            latest_commit,
        )

    def _join_closing_points(
        self, totals: DataFrame, cutoff_stats: list[Row]
    ) -> DataFrame:
        """Add `closed_at` by broadcast join, so large batches search the index once per window."""
        bounds, commits = _build_closing_index(cutoff_stats)
        length_micros = to_micros(self._rule.length)
        lag = self._rule.cutoff // self._rule.length
        # Ticks with the same `last_closed` span at most two windows.
        starts = {
            bound + (lag + offset) * length_micros
            for bound in bounds
            for offset in (1, 2)
        }
        closed_starts = [start for start in starts if start <= bounds[-1]]
        closing_table = pa.table(
            [
                closed_starts,
                [commits[bisect_left(bounds, start)] for start in closed_starts],
            ],
            schema=pa.schema(
                {"start": pa.int64(), "closed_at": pa.timestamp("us", "UTC")}
            ),
        )
        lookup_df = broadcast(totals.sparkSession.createDataFrame(closing_table))
        join_condition = unix_micros("window_start") == col("start")
        return totals.join(lookup_df, join_condition, "left").drop("start")

    def _still_open(self, on_time_df: DataFrame, pending_commits_sql: str) -> DataFrame:
        is_pending = (
            f"array_contains({pending_commits_sql}, unix_micros(min(commit_at)))"
        )
        opening_commit = expr(
            f"if({is_pending}, min(commit_at), {_MIN_TIMESTAMP_SQL}) AS commit_at"
        )
        open_windows = on_time_df.filter("closed_at IS NULL").groupBy(
            *WINDOW_KEY, self._last_closed
        )
        return open_windows.agg(opening_commit, *self._merged)


def _build_closing_index(cutoff_stats: list[Row]) -> tuple[list[int], list[int]]:
    """Return sorted window starts and, for each, the first commit closing it or a later window."""
    latest_first = sorted(cutoff_stats, reverse=True)
    bounds = [row.last_closed for row in latest_first]
    commits = list(scan((row.first for row in latest_first), min))
    return bounds[::-1], commits[::-1]


def _array_literal_sql(numbers: list[int]) -> str:
    """Return SQL for a constant array of longs.

    Unlike scalars, arrays are not inlined into generated code, so the code compiles only once.
    """
    return f"from_json('{json.dumps(numbers)}', 'array<long>')"


def _find_first_closing_commit() -> Column:
    """Build an expression that binary-searches `_build_closing_index` output for a row's window."""

    def search_step(index: Column, step_size: Column) -> Column:
        is_before_window = get("reaches", index + step_size - 1) < unix_micros(
            "window_start"
        )
        return when(is_before_window, index + step_size).otherwise(index)

    step_sizes = [2**power for power in reversed(range(INLINE_WINDOWS.bit_length()))]
    return timestamp_micros(
        get("commits", aggregate(lit(step_sizes), lit(0), search_step))
    )
