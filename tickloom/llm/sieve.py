"""A DataFrame-backed Bloom filter for pre-filtering the large side of a join before the shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

# The filter has at most 2^19 rows of two longs, regardless of how many hashes are inserted. With
# three million hashes, the false positive rate is about 2%.
ADDRESS_BITS = 19
BITS_PER_HASH = 3


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, column: str
) -> DataFrame:
    """Return the `rows` whose 64-bit hash in `column` is in `build_side`, plus some false positives.

    Each hash sets bits in a single word of the filter, so a probe is one lookup in a broadcast
    table. `rows` are not shuffled. Null hashes never match, and duplicate rows are preserved.
    """
    address = col(column).bitwiseAND(2**ADDRESS_BITS - 1)
    mask = _bloom_mask(col(column))
    bloom = (
        build_side.groupBy(address)
        .agg(bit_or(mask))
        .toDF("sieve_address", "sieve_word")
    )
    all_set = bloom["sieve_word"].bitwiseAND(mask) == mask
    return rows.join(
        broadcast(bloom), (address == bloom["sieve_address"]) & all_set, "left_semi"
    )


def _bloom_mask(hash_value: Column) -> Column:
    def bit_mask(index: int) -> Column:
        position = shiftright(hash_value, ADDRESS_BITS + 6 * index).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(bit_mask, range(BITS_PER_HASH))
    )
