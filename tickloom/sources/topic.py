"""A broker-agnostic interface for reading and publishing messages."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, greatest, java_method, lit, unix_millis

from tickloom.functions.time import wall_clock


class Topic(ABC):
    """A named feed of messages.

    Messages are read as `message_id`, `partition_id`, `offset_no`, `arrived_at` and `payload`.
    """

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read messages as a stream, starting from the earliest offset."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Read all messages currently retained by the broker."""

    @abstractmethod
    def publish(self, messages: DataFrame, name: str) -> None:
        """Publish each row's `payload` from the executors.

        Order is preserved within a task; on Kafka, only among messages with the same `key` column
        value. `name` identifies this batch. File-based topics write it exactly once; brokers may
        receive duplicates if a task or micro-batch is retried.
        """

    def publish_paced(
        self, messages: DataFrame, name: str, size: int | None = None
    ) -> None:
        """Publish each row from the executors at its epoch time `due_ms`.

        Rows must be sorted by `due_ms`. Pass the row count as `size` so that implementations don't
        delay the first messages by counting them.
        """
        wait_ms = greatest(col("due_ms") - unix_millis(wall_clock()), lit(0))
        sleep_expr = java_method(lit("java.lang.Thread"), lit("sleep"), wait_ms)
        self.publish(messages.filter(sleep_expr.isNotNull()), name)

    def holds(self, name: str) -> bool:
        """Return whether the batch `name` is known to be published. Brokers don't track this."""
        return False


def pages_when_due(
    messages: Iterable[Row], page_size: int
) -> Iterator[tuple[Row, ...]]:
    """Yield pages of messages, sleeping until each page's `due_ms`. Runs on the executors."""
    for due_ms, due_messages in groupby(messages, lambda message: message.due_ms):
        time.sleep(max(0.0, due_ms / 1000 - time.time()))
        yield from batched(due_messages, page_size)
