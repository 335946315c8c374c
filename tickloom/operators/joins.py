"""Null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tickloom.workspace import cut_lineage

MAX_BROADCAST_BYTES = 64 * 2**20
_WORD_BYTES = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner and left-sided join types.

    Also useful for skewed keys. Adaptive query execution (AQE) won't split a skewed partition if
    the next operator relies on the join's output partitioning, and no operator can rely on the
    partitioning of a null-safe join.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def materialise_lookup(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise the smaller side of a join and broadcast it if it fits within `max_bytes`.

    AQE only learns the size of one side after it has started shuffling the other, so measuring up
    front avoids shuffling the large side. Above the threshold, the join falls back to a regular
    shuffle join and AQE splits any skewed partitions.
    """
    return broadcast_if_small(cut_lineage(df), max_bytes)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast or sort-merge join based on the estimated size of `df`.

    The estimate includes string contents and requires a scan, so `df` should be cheap to re-read.
    """
    size_bytes = (
        df.agg(F.sum(sum(map(_value_bytes, df.schema), lit(_WORD_BYTES)))).first()[0]
        or 0
    )
    return broadcast(df) if size_bytes <= max_bytes else df.hint("merge")


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_WORD_BYTES)
    else:
        content = col(field.name).cast("string")
    return _WORD_BYTES + coalesce(octet_length(content), lit(0))
