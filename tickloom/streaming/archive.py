"""Archive every tick of a topic exactly once in a date-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tickloom.folders import Location
from tickloom.functions.payloads import TICK_WIRE_SCHEMA
from tickloom.functions.time import utc_date
from tickloom.operators.messages import parse_messages, explode_ticks
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.versions import MicroBatch
from tickloom.streaming.runtime import Job, Run

_SCHEMA = "message_id bigint, symbol string, ts timestamp, price double, tick_date date"


def open_tick_archive(root: Location) -> SegmentLog:
    """Return the archive at `root`. Filtering on `tick_date` enables partition pruning."""
    return SegmentLog(root, _SCHEMA, divided_by="tick_date")


def start_archiver(
    messages: DataFrame, archive: SegmentLog, quarantine: Quarantine, run: Run
) -> Job:
    """Decode a message stream and append its ticks to `archive`, partitioned by UTC event date."""

    def process_batch(parsed_df: DataFrame, batch: MicroBatch) -> None:
        with quarantine.screen(parsed_df, batch.name):
            archive.append(
                explode_ticks(parsed_df).withColumn("tick_date", utc_date("ts")),
                batch.name,
            )

    return run.each_batch(parse_messages(messages, TICK_WIRE_SCHEMA), process_batch)


def summarize_archive_by_day(archive: SegmentLog) -> DataFrame:
    """Return summary statistics of the archived ticks for each day and symbol."""
    return (
        archive.read()
        .groupBy("tick_date", "symbol")
        .agg(
            count("*").alias("tick_count"),
            count_distinct("message_id").alias("message_count"),
            F.sum("price").alias("price_sum"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )
