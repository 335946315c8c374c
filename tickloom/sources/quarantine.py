"""Dead-letter storage that keeps rejected messages' payloads and reasons for inspection."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom.folders import Location
from tickloom.operators.messages import filter_rejected_messages
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.tables import empty_table
from tickloom.workspace import cached, in_background


class Quarantine:
    """An append-only log of rejected messages with their own columns, partitioned by `status`."""

    def __init__(self, root: Location) -> None:
        self.root = root

    def keep(
        self, decoded: DataFrame, batch_name: str, rejected_count: int | None = None
    ) -> None:
        """Append any rejected messages in `decoded`, unless `batch_name` was already written.

        Pass `rejected_count`, if known, to skip the counting pass.
        """
        rejected = filter_rejected_messages(decoded)
        rejected_count = rejected.count() if rejected_count is None else rejected_count
        if rejected_count:
            SegmentLog(self.root, rejected.schema, divided_by="status").append(
                rejected, batch_name
            )

    @contextmanager
    def screen(self, decoded: DataFrame, batch_name: str) -> Iterator[None]:
        """Cache a decoded micro-batch for the block and quarantine rejects in the background."""
        with cached(decoded):
            # Counting populates the cache; otherwise each concurrent reader would decode the batch.
            rejected_count = filter_rejected_messages(decoded).count()
            with in_background(
                self.root.spark, lambda: self.keep(decoded, batch_name, rejected_count)
            ):
                yield

    def read(self) -> DataFrame:
        """Return all quarantined messages."""
        if not self.root.names("status="):
            return empty_table(self.root.spark, "payload binary, status string")
        return self.root.spark.read.parquet(self.root.path).drop("segment")
