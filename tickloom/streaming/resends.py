"""Deduplicate messages resent by a producer to prevent double counting."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, octet_length, struct

from tickloom.functions.time import shift_timestamp, time_bucket_start
from tickloom.operators.audit import payload_digest
from tickloom.settings import MINUTE
from tickloom.sources.stored_table import StoredTable
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run
from tickloom.workspace import cached

_MESSAGE_KEY_COLUMNS = ["arrived_at", "message_id"]


def start_deduplicator(
    messages: DataFrame,
    sink: Callable[[DataFrame, str], object],
    run_config: Run,
    ttl: timedelta = MINUTE,
) -> Job:
    """Forward each message unless an identical payload arrived at most `ttl` before it.

    `sink` is a topic's `publish` or a log's `append`. Null and empty payloads are dropped. Unlike
    Spark's built-in deduplication, every duplicate refreshes the TTL. The state holds the digest
    and last arrival time of each unexpired payload.
    """
    state = StoredTable(
        run_config.checkpoint / "recent-payloads", "digest binary, arrived_at timestamp"
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if state.has_applied(batch):
            return
        non_empty_df = batch_df.filter(octet_length("payload") > 0)
        arrivals = non_empty_df.select(payload_digest(), *_MESSAGE_KEY_COLUMNS)
        arrivals = arrivals.unionByName(state.read(), allowMissingColumns=True)
        with cached(_aggregate_arrivals_by_bucket(arrivals, ttl)) as buckets:
            sink(
                non_empty_df.join(
                    _drop_resends(buckets, ttl), _MESSAGE_KEY_COLUMNS, "left_semi"
                ),
                batch.name,
            )
            state.replace(_get_unexpired_digests(buckets, ttl), batch)

    return run_config.each_batch(messages, process_batch)


def _aggregate_arrivals_by_bucket(arrivals: DataFrame, ttl: timedelta) -> DataFrame:
    """Return each payload's first and last arrival per time bucket of length `ttl`.

    Only the first arrival in a bucket can be new. Partial aggregation reduces a burst of
    duplicates to one row per bucket before the shuffle.
    """
    return arrivals.groupBy(
        "digest", time_bucket_start("arrived_at", ttl).alias("slot")
    ).agg(
        F.min(struct(*_MESSAGE_KEY_COLUMNS)).alias("first"),
        F.max("arrived_at").alias("last_at"),
    )


def _drop_resends(buckets: DataFrame, ttl: timedelta) -> DataFrame:
    previous_arrival = lag("last_at").over(Window.partitionBy("digest").orderBy("slot"))
    is_resend = coalesce(
        shift_timestamp(previous_arrival, ttl) >= col("first.arrived_at"), lit(False)
    )
    flagged_df = buckets.withColumn("is_resend", is_resend)
    return flagged_df.filter(~col("is_resend")).select("first.*")


def _get_unexpired_digests(buckets: DataFrame, ttl: timedelta) -> DataFrame:
    expiry_threshold = buckets.agg(shift_timestamp(F.max("last_at"), -ttl)).scalar()
    unexpired_df = buckets.filter(col("last_at") >= expiry_threshold)
    return unexpired_df.select("digest", col("last_at").alias("arrived_at"))
