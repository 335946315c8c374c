"""Data quality reports on tick feed issues that distort window totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from tickloom.functions.numbers import is_valid_price
from tickloom.operators.running import (
    BLOCK_BITS,
    WindowFrame,
    running_max,
    scan_in_blocks,
    scan_slices,
)
from tickloom.operators.slicing import SLICE, repartition_by_keys


def payload_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `payload`, used to compare payloads."""
    return unhex(sha2("payload", 256)).alias("digest")


def audit_tick_quality(ticks: DataFrame) -> DataFrame:
    """Count nulls, invalid prices, duplicates, and out-of-order or future ticks per symbol."""
    n_ticks = ticks.count()
    order = ["arrived_at", "tick_id"]
    dedup_keys = ["symbol", "ts", "price"]
    ordered = scan_slices(
        ticks,
        ["symbol"],
        order,
        row_count=n_ticks,
        latest=running_max("ts", WindowFrame.BEFORE),
    )
    # Pre-aggregate within each slice so that a heavily duplicated tick doesn't skew one task.
    slice_counts = ordered.groupBy(*dedup_keys, SLICE).agg(
        count("*").alias("copies"),
        count_if(col("ts") < col("latest")).alias("out_of_order"),
        count_if(col("ts") > col("arrived_at")).alias("ahead_of_arrival"),
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("copies", "out_of_order", "ahead_of_arrival")
    ]
    deduped = (
        repartition_by_keys(slice_counts, dedup_keys, n_ticks)
        .groupBy(*dedup_keys)
        .agg(*totals)
    )

    def count_ticks_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return deduped.groupBy("symbol").agg(
        F.sum("copies").alias("tick_count"),
        count_ticks_if(col("ts").isNull()).alias("null_times"),
        count_ticks_if(col("price").isNull()).alias("null_prices"),
        count_ticks_if(~is_valid_price("price")).alias("bad_prices"),
        (F.sum("copies") - count("*")).alias("repeats"),
        F.sum("out_of_order").alias("out_of_order"),
        F.sum("ahead_of_arrival").alias("ahead_of_arrival"),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report message volume, offset gaps and resent messages per topic partition."""
    payload_size = coalesce(octet_length("payload"), lit(0))
    volume = messages.groupBy("partition_id").agg(
        count("*").alias("message_count"),
        F.sum(payload_size).alias("payload_bytes"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        count_if(payload_size > 0).alias("filled"),
    )
    # Every occurrence of a non-empty payload after the first counts as a resend.
    original_counts = (
        messages.filter(payload_size > 0)
        .groupBy(payload_digest())
        .agg(
            min_by("partition_id", struct("arrived_at", "message_id")).alias(
                "partition_id"
            )
        )
        .groupBy("partition_id")
        .agg(count("*").alias("originals"))
    )
    return (
        volume.join(_offset_gaps(messages), "partition_id")
        .join(original_counts, "partition_id", "left")
        .withColumn("resent_count", col("filled") - coalesce("originals", lit(0)))
        .drop("filled", "originals")
    )


def _offset_gaps(messages: DataFrame) -> DataFrame:
    offsets = scan_in_blocks(
        messages.select("partition_id", "offset_no").distinct(),
        keys=["partition_id"],
        order=["offset_no"],
        block=shiftright("offset_no", BLOCK_BITS),
        previous=running_max("offset_no", WindowFrame.BEFORE),
    )
    gap_size = coalesce(col("offset_no") - col("previous") - 1, lit(0))
    return offsets.groupBy("partition_id").agg(
        count_if(gap_size > 0).alias("gap_count"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
    )
