"""Exact quantiles for large groups, using rank selection instead of a full sort."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from tickloom.functions.numbers import ceiling_rank
from tickloom.operators.joins import materialise_lookup, join_null_safe
from tickloom.operators.slicing import SLICE, plan_slices


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    probabilities: Mapping[str, float],
    rank_fn: Callable[[float, Column], Column] = ceiling_rank,
    row_count: int | None = None,
) -> DataFrame:
    """Return each group's `order` values at the named `probabilities`, labelled by `statistic`.

    One pass counts the rows in each slice of the value range to locate the target ranks. Only the
    distinct values in the matching slices are then shuffled and sorted. Passing `row_count`, even
    an estimate, skips the count used to size the sample of slice boundaries.
    """
    sliced = plan_slices(df, keys, order, row_count=row_count).apply(
        df.select(*keys, *order)
    )
    ranks = {name: rank_fn(p, col("_total")) for name, p in probabilities.items()}
    # Each row covers ranks `_below + 1` through `_below + _count` within its group.
    contains_rank = {
        name: (rank - col("_below")).between(1, col("_count"))
        for name, rank in ranks.items()
    }
    count_expr = count("*").alias("_count")
    group_window = Window.partitionBy(*keys)
    target_slices = (
        sliced.groupBy(*keys, SLICE)
        .agg(count_expr)
        .withColumn("_total", F.sum("_count").over(group_window))
        .withColumn("_below", _before(group_window.orderBy(SLICE)))
        .filter(reduce(or_, contains_rank.values()))
        .drop("_count")
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    matched_names = array_compact(
        array(*(when(condition, name) for name, condition in contains_rank.items()))
    )
    return (
        join_null_safe(sliced, materialise_lookup(target_slices), [*keys, SLICE])
        .groupBy(*target_slices.columns, *order)
        .agg(count_expr)
        .withColumn("_below", col("_below") + _before(slice_window))
        .filter(reduce(or_, contains_rank.values()))
        .select(*keys, explode(matched_names).alias("statistic"), *order)
    )


def _before(window_spec: WindowSpec) -> Column:
    return F.sum("_count").over(window_spec) - col("_count")
