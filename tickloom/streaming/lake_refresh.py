"""Incrementally refresh window totals from the commits of the stored tick table.

Subtracting a removed file's sums would accumulate floating-point error and could never clear a NaN.
Instead, partial aggregates are stored per file and window, and used to recompute affected windows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.folders import Location
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.windows import (
    WINDOW_KEY,
    assign_windows,
    merged_totals,
    tick_totals,
)
from tickloom.settings import MINUTE, SECOND
from tickloom.sources.lake import Scan, parse_file_actions, get_file_states
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run
from tickloom.workspace import cached, side_by_side

_TICK_SCHEMA = "symbol string, ts timestamp, price double"
_TOTALS_SCHEMA = (
    "symbol string, window_start timestamp, price_sum double, tick_count bigint"
)


class LakeWindows:
    """Window totals over the active files of a versioned tick table, read with `scan`.

    Applying a commit scans only the files it references, and rewrites only the partitions (each
    spanning `part_length`) that their ticks fall in.
    """

    def __init__(
        self,
        root: Location,
        scan: Scan,
        length: timedelta = SECOND,
        part_length: timedelta = MINUTE,
    ) -> None:
        open_table = partial(
            StoredTable, time_column="window_start", part_length=part_length
        )
        self._totals = open_table(root / "totals", _TOTALS_SCHEMA)
        self._shares = open_table(
            root / "shares", f"file_path string, {_TOTALS_SCHEMA}"
        )
        self._scan = scan
        self._length = length

    def follow(self, actions: DataFrame, run: Run) -> Job:
        """Apply a stream of transaction log actions. Versions must arrive complete and in order."""
        return run.each_batch(parse_file_actions(actions), self._apply)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _apply(self, actions: DataFrame, batch: MicroBatch) -> None:
        with cached(get_file_states(actions)) as files:
            ticks = assign_windows(
                self._scan(files, StructType.fromDDL(_TICK_SCHEMA)), self._length
            )
            grouped_ticks = ticks.groupBy("file_path", "added_version", *WINDOW_KEY)
            with cached(grouped_ticks.agg(*tick_totals())) as changed_aggs:
                self._rewrite(files, changed_aggs, batch)

    def _rewrite(
        self, files: DataFrame, changed_aggs: DataFrame, batch: MicroBatch
    ) -> None:
        """Rewrite the partial aggregates and totals of the affected partitions.

        Partial aggregates are replaced per file, so a retry produces the same totals whether it
        reads their old or new version.
        """
        partitions = self._shares.parts_of(changed_aggs)
        changed_paths = broadcast_if_small(files.select("file_path"))
        unchanged_aggs = self._shares.read(partitions).join(
            changed_paths, "file_path", "left_anti"
        )
        partial_aggs = (
            changed_aggs.dropna(subset="added_version")
            .drop("added_version")
            .unionByName(unchanged_aggs)
        )
        totals = partial_aggs.groupBy(*WINDOW_KEY).agg(*merged_totals())
        side_by_side(
            changed_aggs.sparkSession,
            partial(self._shares.replace, partial_aggs, batch, partitions),
            partial(self._totals.replace, totals, batch, partitions),
        )
