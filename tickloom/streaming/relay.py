"""Assign offsets to pub/sub messages and persist them in logs for replay after a restart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2

from tickloom.folders import Location
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.running import running_count, scan_balanced
from tickloom.sources.redis import MESSAGE_FRAME
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run
from tickloom.workspace import cached

_SCHEMA = (
    "channel_name string, offset_no bigint, frame_id bigint, arrived_at timestamp, payload binary, "
    "channel_key string"
)


class ChannelLogs:
    """Per-channel message logs with zero-based offsets assigned in arrival order."""

    def __init__(self, root: Location) -> None:
        self._messages = SegmentLog(
            root / "messages", _SCHEMA, divided_by="channel_key"
        )
        self._lengths = StoredTable(
            root / "lengths", "channel_name string, length bigint"
        )

    def relay(self, frames: DataFrame, run_config: Run) -> Job:
        """Append messages from a stream of frames unchanged, skipping control frames."""
        is_message = (col("frame_type") == MESSAGE_FRAME) & col(
            "channel_name"
        ).isNotNull()
        return run_config.each_batch(frames.filter(is_message), self._append)

    def read(self, channel: str | None = None, from_offset: int = 0) -> DataFrame:
        """Read messages starting at `from_offset`, for one channel or all channels."""
        return _filter_channel_messages(self._messages.read(), channel, from_offset)

    def stream(self, channel: str, from_offset: int = 0) -> DataFrame:
        """Stream a channel's messages starting at `from_offset`, e.g. as an aggregator's source."""
        return _filter_channel_messages(self._messages.stream(), channel, from_offset)

    def _append(self, messages: DataFrame, batch: MicroBatch) -> None:
        if self._lengths.has_applied(batch):
            return
        lengths = broadcast_if_small(self._lengths.read())
        offset = coalesce("length", lit(0)) + col("place") - 1
        with cached(messages):
            order_by = ["arrived_at", "frame_id"]
            numbered_df = (
                scan_balanced(
                    messages, ["channel_name"], order_by, place=running_count()
                )
                .join(lengths, "channel_name", "left")
                .withColumns(
                    {
                        "offset_no": offset,
                        "channel_key": _channel_partition_key(col("channel_name")),
                    }
                )
            )
            self._messages.append(numbered_df, batch.name)
            increments_df = messages.select("channel_name", lit(1).alias("length"))
            self._lengths.fold(increments_df, _sum_channel_lengths, batch)


def _channel_partition_key(channel: Column) -> Column:
    """Hash a channel name for use as a partition directory.

    Raw names may be too long, be empty or differ only in case.
    """
    return sha2(channel, 256)


def _sum_channel_lengths(lengths: DataFrame) -> DataFrame:
    return lengths.groupBy("channel_name").agg(F.sum("length").alias("length"))


def _filter_channel_messages(
    messages: DataFrame, channel: str | None, from_offset: int
) -> DataFrame:
    if channel is not None:
        messages = messages.filter(
            col("channel_key") == _channel_partition_key(lit(channel))
        )
    return messages.filter(col("offset_no") >= from_offset).drop("channel_key")
