"""Assign 64-bit fingerprints to bounded-size tiles so that every near-duplicate pair shares a tile.

If the bits are split into `m` parts, two fingerprints that differ in `r` bits match on at least
`m - r` whole parts (Manku et al., 2007). Each combination of parts is a `mask`, and fingerprints
with the same masked value form a bucket.

Templated text can skew a large share of a corpus into one bucket. Such a bucket is split
recursively in the same way, on the bits that still vary within it, as long as each split halves the
work. Buckets that remain oversized are hash-partitioned into slices, with one tile per pair of
slices. Buckets are never truncated.
"""

from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.bit_planes import BITS
from tickloom.llm.corpus import lookup
from tickloom.workspace import materialize

SLICE_ROWS = 4096
TILE_KEYS = ("mask", "masked", "low", "high")
_BUCKET_KEYS = ["mask", "masked"]


def assign_tiles(
    df: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return one row per fingerprint and tile (`TILE_KEYS`), with its slice index in `own`.

    `df` must hold distinct values of `bits`. A tile contains the slices `low` and `high` of a
    bucket, each with at most about `slice_rows` rows.
    """
    masks = lit(build_bucket_masks(df.count(), max_distance)).cast("array<long>")
    bucketed = df.select("bits", explode(masks).alias("mask")).select(
        "*", _apply_mask()
    )
    return _build_tiles(bucketed, max_distance + 1, slice_rows)


def build_bucket_masks(
    n_fingerprints: int, max_distance: int, bucket_rows: int = SLICE_ROWS // 4
) -> list[int]:
    """Build masks such that any two fingerprints within `max_distance` match under at least one.

    Larger inputs get more and wider masks, to keep the expected bucket size for random fingerprints
    within about `bucket_rows`. The choice of masks does not affect which pairs are found.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    for n_parts in range(max_distance + 1, max_distance + 5):
        if n_fingerprints <= bucket_rows * 2 ** (BITS * (1 - max_distance / n_parts)):
            break
    boundaries = [BITS * i // n_parts for i in range(n_parts + 1)]
    part_masks = [2**stop - 2**start for start, stop in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(part_masks, n_parts - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(bucketed: DataFrame, n_parts: int, slice_rows: int) -> DataFrame:
    varying_bits = bit_or("bits").bitwiseXOR(bit_and("bits")).alias("varying")
    bucket_stats = bucketed.groupBy(_BUCKET_KEYS).agg(*_load(slice_rows), varying_bits)
    skewed = materialize(bucket_stats.filter("slices > 1"), "simhash-crowded")

    # Splitting replicates every row once per part, so it can't halve the work with fewer slices.
    splittable = skewed.filter(col("slices") >= 2 * n_parts)
    if splittable.isEmpty():
        return _slice_buckets(bucketed, skewed)
    sub_buckets = _split_buckets(
        bucketed.join(lookup(splittable), _BUCKET_KEYS), n_parts
    )
    sub_bucket_stats = sub_buckets.groupBy("parent", *_BUCKET_KEYS).agg(
        *_load(slice_rows)
    )
    split_costs = sub_bucket_stats.groupBy("parent").agg(F.sum("work").alias("work"))
    to_split = lookup(
        materialize(split_costs.filter("2 * work <= parent.work"), "simhash-halved")
    )

    unsplit_df = bucketed.join(to_split.select("parent.*"), _BUCKET_KEYS, "left_anti")
    split_df = (
        sub_buckets.join(to_split, "parent", "left_semi").drop("parent").distinct()
    )
    split_tiles = _build_tiles(
        materialize(split_df, "simhash-divided"), n_parts, slice_rows
    )
    return _slice_buckets(unsplit_df, skewed).union(split_tiles)


def _split_buckets(bucketed: DataFrame, n_parts: int) -> DataFrame:
    """Assign a bucket's `varying` bits to parts round-robin, and extend its mask with each part."""
    bit_masks = lit((1 << np.arange(BITS, dtype=np.int64)).tolist()).cast("array<long>")
    varying_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def extend_mask(part: Column) -> Column:
        part_bits = F.filter(varying_bits, lambda _, i: i % n_parts == part)
        return aggregate(part_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    masks = explode(transform(lit(list(range(n_parts))), extend_mask))
    parent = struct(*_BUCKET_KEYS, "work").alias("parent")
    return bucketed.select(parent, "bits", masks.alias("mask")).select(
        "*", _apply_mask()
    )


def _slice_buckets(bucketed: DataFrame, skewed: DataFrame) -> DataFrame:
    n_slices = coalesce("slices", lit(1))
    sliced = bucketed.join(
        lookup(skewed.select(*_BUCKET_KEYS, "slices")), _BUCKET_KEYS, "left"
    ).select(
        "bits",
        *_BUCKET_KEYS,
        pmod(xxhash64("bits"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    slice_pair = {"low": least("own", "other"), "high": greatest("own", "other")}
    return sliced.withColumns(slice_pair).drop("other")


def _load(slice_rows: int) -> tuple[Column, Column]:
    """Return aggregates for a bucket's slice count (`slices`) and total tile rows (`work`)."""
    n_slices = ceil(count("*") / slice_rows)
    return n_slices.alias("slices"), (n_slices * count("*").cast("double")).alias(
        "work"
    )


def _apply_mask() -> Column:
    return col("bits").bitwiseAND(col("mask")).alias("masked")
