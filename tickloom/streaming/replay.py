"""Replay a recorded table to a streaming job in arrival order."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from tickloom.operators.slicing import SLICE, plan_slices
from tickloom.workspace import create_work_folder

MIN_MICRO_BATCHES = 2
ROWS_PER_CORE_AND_READ = 2_000_000


def estimate_micro_batch_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the micro-batch count that keeps batch size proportional to cluster parallelism.

    Use only for jobs whose output does not depend on batch boundaries.
    """
    rows_per_batch = ROWS_PER_CORE_AND_READ * spark.sparkContext.defaultParallelism
    return max(MIN_MICRO_BATCHES, math.ceil(row_count / rows_per_batch))


def replay(
    df: DataFrame, position: Column, reads: int | None = None
) -> Iterator[DataFrame]:
    """Yield the same file stream repeatedly, adding the next range of `position` each time.

    Rows with equal positions are added together. The caller should let its job catch up after
    each yield, and may stop and resume it in between.
    """
    spark = df.sparkSession
    row_count = df.count()
    reads = reads or estimate_micro_batch_count(spark, row_count)
    work_dir = create_work_folder(spark, "replay")
    staging_dir = work_dir / "waiting"
    source_dir = work_dir / "released"
    positioned_df = df.withColumn("_position", position)
    sliced_df = plan_slices(positioned_df, [], ["_position"], reads, row_count).apply(
        positioned_df
    )
    sliced_df.select(*df.columns, sliced_df[SLICE].alias("read")).write.parquet(
        staging_dir.path, partitionBy="read"
    )
    source_dir.make()
    stream = spark.readStream.schema(df.schema).parquet(
        source_dir.path, recursiveFileLookup=True
    )
    for slice_id in sorted(
        int(name.removeprefix("read=")) for name in staging_dir.names("read=")
    ):
        (staging_dir / f"read={slice_id}").move_to(source_dir / str(slice_id))
        yield stream
    work_dir.discard()
