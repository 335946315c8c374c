"""Skew-resistant running aggregates that spread large groups across tasks.

A plain window function sorts each group in a single task, which doesn't scale to a hot key (such as
a symbol with a third of the feed) or a global ordering. This module splits groups into ordered
slices and scans each independently. One summary row per slice, its carry, supplies the contribution
of the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    unix_micros,
)

from tickloom.functions.time import shift_timestamp, time_bucket_index
from tickloom.operators.joins import join_null_safe
from tickloom.operators.slicing import (
    SLICE,
    SlicePlan,
    plan_slices,
    repartition_by_keys,
)
from tickloom.settings import HOUR

BLOCK_BITS = 18
_BLOCK = "_block"


class WindowFrame(Enum):
    """The rows of a group included in a running aggregate, relative to the current row."""

    BEFORE = "the rows before it"
    THROUGH = "the rows before it and itself"
    WHOLE = "all rows"

    def frame(self, window_spec: WindowSpec) -> WindowSpec:
        upper_bounds = {
            WindowFrame.BEFORE: -1,
            WindowFrame.THROUGH: 0,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }
        return window_spec.rowsBetween(Window.unboundedPreceding, upper_bounds[self])


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that ignores nulls, with a `combine` function to merge two partial results."""

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(
    value: Column | str, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, span, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_count(span: WindowFrame = WindowFrame.THROUGH) -> RunningAggregate:
    return running_sum(lit(1), span)


def running_max(
    value: Column | str, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, span, F.max, greatest)


def running_min(
    value: Column | str, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, span, F.min, least)


def time_block(time_column: str, interval: timedelta) -> Column:
    """Return a block index shared by 2^18 consecutive intervals (about three days of seconds)."""
    return shiftright(time_bucket_index(time_column, interval), BLOCK_BITS)


def scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running `measures` to data of known density, such as one row per second.

    `block` must be non-decreasing in `order` and bound the number of rows per block. `keys` must
    not contain nulls.
    """
    # A non-nullable block avoids an inferred not-null filter, so both join sides share their input.
    with_blocks = rows.withColumn(_BLOCK, coalesce(block, lit(0)))
    partials = _scan_partitions(with_blocks, [*keys, _BLOCK], order, measures)
    with_carries = partials.join(
        _compute_carries(with_blocks, keys, _BLOCK, measures), [*keys, _BLOCK], "left"
    )
    return _merge_carries(with_carries, measures).select(
        *dict.fromkeys([*rows.columns, *measures])
    )


def scan_balanced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    shaped_like: DataFrame | None = None,
    row_count: int | None = None,
    slicing: SlicePlan | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running `measures`, handling skew by detecting large groups and slicing them.

    `shaped_like` is an optional proxy DataFrame that is cheaper to sample and has the same large
    groups. The number of slices and tasks scales with its row count. Pass `row_count` to skip the
    counting pass and `slicing` to skip the sampling pass.
    """
    return scan_slices(
        rows, keys, order, shaped_like, row_count, slicing, **measures
    ).drop(SLICE)


def scan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    shaped_like: DataFrame | None = None,
    row_count: int | None = None,
    slicing: SlicePlan | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Like `scan_balanced`, but keep `SLICE`. Grouping by `keys` and `SLICE` needs no shuffle."""
    sample_source = rows if shaped_like is None else shaped_like
    row_count = sample_source.count() if row_count is None else row_count
    slicing = slicing or plan_slices(sample_source, keys, order, row_count=row_count)
    if keys and not slicing.cuts:
        return _scan_partitions(rows, keys, order, measures, row_count).withColumn(
            SLICE, lit(0)
        )
    sliced = slicing.apply(rows)
    partials = _scan_partitions(sliced, [*keys, SLICE], order, measures, row_count)
    # Safe to broadcast: at most two rows per slice boundary, and the boundary count is capped.
    carries = broadcast(
        _compute_carries(sliced.filter(slicing.is_cut()), keys, SLICE, measures)
    )
    with_carries = join_null_safe(partials, carries, [*keys, SLICE], "left")
    return _merge_carries(with_carries, measures)


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    reach: timedelta,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window `columns` with a lookback of at most `reach`, using a single shuffle.

    Expects one row per key and time interval. Rows are partitioned into time blocks, and each block
    also gets a copy of the last `reach` of the previous block. The window is ordered by `time` in
    microseconds.
    """
    block_width = max(HOUR, 32 * reach)
    source_block = time_bucket_index(time, block_width)
    blocks = sequence(
        source_block, time_bucket_index(shift_timestamp(time, reach), block_width)
    )
    window_spec = Window.partitionBy(*keys, _BLOCK).orderBy("_micros")
    return (
        rows.select(
            "*", unix_micros(time).alias("_micros"), explode(blocks).alias(_BLOCK)
        )
        .withColumns(dict(columns(window_spec)))
        .filter(col(_BLOCK) == source_block)
        .drop(_BLOCK, "_micros")
    )


def _scan_partitions(
    rows: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
    row_count: int = 0,
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_keys).orderBy(*order)
    # Repartition explicitly, or Spark would reuse an existing partitioning on a subset of the keys.
    return repartition_by_keys(rows, partition_keys, row_count).withColumns(
        {
            name: m.aggregate(m.value).over(m.span.frame(window_spec))
            for name, m in measures.items()
        }
    )


def _compute_carries(
    rows: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per group and partition, aggregating preceding partitions (all for `WHOLE`)."""
    summaries = rows.groupBy(*keys, partition_column).agg(
        *(
            m.aggregate(m.value).alias(_carry_column_name(name))
            for name, m in measures.items()
        )
    )
    window_spec = Window.partitionBy(*keys).orderBy(partition_column)
    carries = {}
    for name, measure in measures.items():
        span = (
            WindowFrame.WHOLE
            if measure.span is WindowFrame.WHOLE
            else WindowFrame.BEFORE
        )
        carries[_carry_column_name(name)] = measure.aggregate(
            _carry_column_name(name)
        ).over(span.frame(window_spec))
    return summaries.withColumns(carries)


def _merge_carries(
    rows: DataFrame, measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    merged = {}
    for name, measure in measures.items():
        if measure.span is WindowFrame.WHOLE:
            merged[name] = coalesce(_carry_column_name(name), name)
        else:
            merged[name] = measure.combine(col(_carry_column_name(name)), col(name))
    return rows.withColumns(merged).drop(*map(_carry_column_name, measures))


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"
