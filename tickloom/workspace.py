"""Persist intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import Location, ManagedFolder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a working directory for a single job run."""
    return ManagedFolder(Location(spark, get_shared_root(spark)), f"tickloom-{label}")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with an eager, reliable checkpoint."""
    spark = rows.sparkSession
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large, reused result as Parquet for column pruning and predicate pushdown."""
    work_dir = create_work_folder(rows.sparkSession, label)
    rows.write.parquet(work_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(work_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def in_background(spark: SparkSession, action: Callable) -> Iterator[Future]:
    """Run a Spark action in a background thread. On exit, wait for it and propagate any error.

    The action inherits the caller's job group and is cancelled with it.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


def side_by_side(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps one action's straggler tasks from blocking the others.
    """
    with ExitStack() as stack:
        futures = [
            stack.enter_context(in_background(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]
