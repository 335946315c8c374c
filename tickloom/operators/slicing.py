"""Range-partition large groups into ordered slices of similar size.

Slice boundaries come from a bounded sample, as in a distributed sort. They only affect which task
processes a row, never the result. Slice assignment is a pure function of the row, so it is
deterministic across task retries.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from tickloom.workspace import cut_lineage

SLICE = "_slice"
MAX_SLICES = 16384
ROWS_PER_TASK = 2**18
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
MIN_SAMPLES = 2048
# Sampling 1 in PRESAMPLE_FACTOR rows yields enough samples for any input too large for one task.
PRESAMPLE_FACTOR = ROWS_PER_TASK // MIN_SAMPLES
_GROUP = "_group"


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries, fewer than `MAX_SLICES`, sorted ascending by (hash of `keys`, `order`).

    Order columns must be numeric or timestamps. Within a group, each must be all null or non-null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: list[dict]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column, non-decreasing in `order` within a group. Ties share a slice."""
        sort_keys = _sort_key_columns(df, self.keys, self.order)
        sliced = df.withColumns({**sort_keys, SLICE: lit(0)})
        boundaries = {
            f"{name}_cuts": from_json(
                lit(json.dumps(self._values(name))), f"array<{dtype}>"
            )
            for name, dtype in sliced.dtypes
            if name in sort_keys
        }
        sliced = sliced.withColumns(boundaries)
        # Binary search for the number of boundaries at or before the row, one projection per step.
        for power in reversed(range(len(self.cuts).bit_length())):
            predicate = "true"
            for name in reversed(sort_keys):
                boundary = f"get({name}_cuts, {SLICE} + {2**power - 1})"
                predicate = (
                    f"({boundary} < {name} OR ({boundary} <=> {name} AND {predicate}))"
                )
            sliced = sliced.withColumn(
                SLICE, expr(f"{SLICE} + if({predicate}, {2**power}, 0)")
            )
        # The explode stops the optimizer from inlining the steps into an exponential-size expression.
        return sliced.withColumn(SLICE, explode(array(SLICE))).drop(
            *sort_keys, *boundaries
        )

    def is_cut(self) -> Column:
        """Return a predicate for rows whose group is split across multiple slices."""
        hashes = ", ".join(f"{value}L" for value in dict.fromkeys(self._values(_GROUP)))
        return expr(f"{_group_hash(self.keys)} IN ({hashes})") if hashes else lit(False)

    def _values(self, name: str) -> list:
        return [boundary[name] for boundary in self.cuts]


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_slices: int | None = None,
    row_count: int | None = None,
) -> SlicePlan:
    """Compute slice boundaries for groups with more than about `1 / num_slices` of all rows."""
    row_count = row_count or df.count()
    num_slices = min(
        num_slices or SLICES_PER_TASK * task_count(df.sparkSession, row_count),
        MAX_SLICES,
    )
    sample_size = max(num_slices * SAMPLES_PER_SLICE, MIN_SAMPLES)
    fraction = min(1.0, sample_size / (row_count or 1))
    fields = [
        value.alias(name) for name, value in _sort_key_columns(df, keys, order).items()
    ]
    sample = (
        df.select(*keys, *order)
        .sample(fraction=fraction, seed=0)
        .agg(sort_array(collect_list(struct(*fields))).alias("places"))
    )
    sampled_keys = col("places")
    stride = ceil(size(sampled_keys) / num_slices).cast("int")
    lookback = ceil(stride / 2).cast("int")

    def is_boundary(sort_key: Column, index: Column) -> Column:
        in_large_group = sort_key[_GROUP] == get(sampled_keys, index - lookback)[_GROUP]
        return (index % stride == 0) & in_large_group

    boundaries = sample.select(F.filter(sampled_keys, is_boundary)).first()[0]
    return SlicePlan(
        keys, order, [boundary.asDict() for boundary in dict.fromkeys(boundaries)]
    )


def count_and_plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[int, SlicePlan]:
    """Compute the row count (for sizing tasks) and the slice plan in a single pass.

    The counting pass also materializes a small presample, which `plan_slices` then samples from.
    The input is only rescanned if the presample has too few rows per slice.
    """
    observation = Observation()
    observed = df.select(*dict.fromkeys([*keys, *order])).observe(
        observation, count("*").alias("n")
    )
    presample = cut_lineage(observed.sample(fraction=1 / PRESAMPLE_FACTOR, seed=1))
    row_count = observation.get["n"]
    num_slices = SLICES_PER_TASK * task_count(df.sparkSession, row_count)
    if row_count // PRESAMPLE_FACTOR < num_slices * SAMPLES_PER_SLICE:
        return row_count, plan_slices(df, keys, order, num_slices, row_count)
    return row_count, plan_slices(
        presample, keys, order, num_slices, row_count // PRESAMPLE_FACTOR
    )


def needs_slicing(spark: SparkSession, group_size: int, row_count: int) -> bool:
    """Return whether a group fills at least half a slice, so that `plan_slices` may split it."""
    return 2 * group_size * SLICES_PER_TASK * task_count(spark, row_count) >= row_count


def task_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset.

    The count is increased if `row_count` rows would otherwise exceed `ROWS_PER_TASK` per task.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    min_partitions = (
        int(configured) if configured else spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(row_count / ROWS_PER_TASK))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the approximate `row_count`.

    Adaptive query execution only coalesces partitions, based on their compressed size, so it is
    left to choose the partition count only when all rows fit in one task.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(task_count(df.sparkSession, row_count), *keys)


def _group_hash(keys: Sequence[str]) -> str:
    return "xxhash64(0{})".format("".join(f", `{key}`" for key in keys))


def _sort_key_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    """Return the global sort key as numeric columns, most significant first."""
    sort_keys = {_GROUP: expr(_group_hash(keys))}
    for index, name in enumerate(order):
        is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
        sort_keys[f"_order_{index}"] = unix_micros(name) if is_timestamp else col(name)
    return sort_keys
