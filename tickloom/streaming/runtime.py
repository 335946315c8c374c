"""Start, await and stop a job's streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.folders import Location
from tickloom.operators.slicing import task_count
from tickloom.session import settings_for_now
from tickloom.settings import MILLISECOND, SECOND
from tickloom.sources.versions import MicroBatch

_POLL_SECONDS = 1
# On a local filesystem, the default checkpoint writer spawns several subprocesses per file and
# adds a second checksum. Plain renames are equally atomic there, and much faster.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Job:
    """A group of running streaming queries. As a context manager, it stops them on exit."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def __add__(self, other: Job) -> Job:
        return Job(*self.queries, *other.queries)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries end or `until()` is true. Stop the rest and propagate errors."""
        with self:
            active = self.queries
            while active and not until():
                active = [
                    query
                    for query in active
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def catch_up(self) -> None:
        """Block until all available source data has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Run:
    """Checkpoint location, trigger interval and parallelism for a streaming job.

    Without an `interval`, the job processes the available data and stops. Restarting with the same
    `checkpoint` resumes the job; a new checkpoint starts from scratch. `tasks` sets the partition
    count for decoding, shuffles and state; the state partition count is fixed on the first run.
    Fewer tasks reduce latency on low-volume streams.
    """

    checkpoint: Location
    interval: timedelta | None = None
    tasks: int | None = None

    def narrowed(self, stream: DataFrame) -> DataFrame:
        """Coalesce `stream` to at most `tasks` partitions, if `tasks` is set."""
        return stream.coalesce(self.tasks) if self.tasks else stream

    def part(self, name: str) -> Run:
        """Return the config for one query of a multi-query job, with its own checkpoint."""
        return Run(self.checkpoint / name, self.interval, self.tasks)

    def sideline(self, name: str) -> Run:
        """Return the config for a lower-priority query that triggers at most once per second."""
        interval = None if self.interval is None else max(self.interval, SECOND)
        return Run(self.checkpoint / name, interval, self.tasks)

    def identity(self) -> str:
        """Return an ID stored with the checkpoint that distinguishes a fresh start from a retry."""
        id_file = self.checkpoint / "identity"
        if not id_file.exists():
            id_file.write_text(uuid4().hex)
        return id_file.read_text()

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, MicroBatch], None],
        mode: str = "append",
    ) -> Job:
        """Call `handler` for each micro-batch. After a failure, the same batch is redelivered."""
        checkpoint_id = self.identity()
        writer = stream.writeStream.outputMode(mode)
        return self.start(
            writer.foreachBatch(
                lambda df, batch_id: handler(df, MicroBatch(checkpoint_id, batch_id))
            )
        )

    def start(self, writer: DataStreamWriter) -> Job:
        """Start a query with the configured checkpoint, trigger and parallelism."""
        writer = writer.option(
            "checkpointLocation", (self.checkpoint / "progress").path
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval // MILLISECOND} milliseconds"
            )
        spark = self.checkpoint.spark
        settings = {
            "spark.sql.shuffle.partitions": str(self.tasks or task_count(spark))
        }
        if (
            self.checkpoint.is_local()
            and spark.sparkContext.master.partition("[")[0] == "local"
        ):
            settings |= _LOCAL_CHECKPOINT_CONF
        # A query copies the session config at startup; this is the only way to set it per query.
        with settings_for_now(spark, settings):
            return Job(writer.start())
