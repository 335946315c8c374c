"""Batch jobs over a tick topic's full history. Each decodes it once and overwrites its outputs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tickloom.folders import Location
from tickloom.functions.payloads import OK, TICK_WIRE_SCHEMA
from tickloom.functions.time import time_bucket_start
from tickloom.operators.messages import (
    encode_aggregates,
    parse_messages,
    filter_rejected_messages,
    summarise_tick_validation,
)
from tickloom.operators.windows import WINDOW_KEY, tick_totals, window_end
from tickloom.settings import SECOND
from tickloom.sources.stored_table import save_table, save_tables
from tickloom.workspace import materialize


def aggregate_history(
    messages: DataFrame, output: Location, length: timedelta = SECOND
) -> DataFrame:
    """Aggregate without a cutoff, and return the messages written to `output/aggregates`.

    Rejected messages go to `output/quarantine`. They pass through the aggregation as separate
    groups, which avoids rescanning or caching the history.
    """
    parsed = parse_messages(messages, TICK_WIRE_SCHEMA)
    null_sentinel = array(lit(None))
    rows_with_sentinel = coalesce(concat(null_sentinel, "rows"), null_sentinel)
    ticks = explode(
        when(col("status") == OK, col("rows")).otherwise(rows_with_sentinel)
    )
    rejected_struct = when(
        col("tick").isNull(), struct(*filter_rejected_messages(parsed).columns)
    ).alias("bad")
    groups = materialize(
        parsed.withColumn("tick", ticks)
        .select(rejected_struct, "tick.*")
        .withColumn("window_start", time_bucket_start("timestamp", length))
        .groupBy(*WINDOW_KEY, "bad")
        .agg(*tick_totals()),
        "history",
    )
    copies = array_repeat("bad", col("tick_count").cast("int"))
    rejected = groups.filter(col("bad").isNotNull()).select(inline(copies))
    windows = groups.filter(col("window_start").isNotNull()).select(
        "*", window_end(length)
    )
    saved = save_tables(
        output, aggregates=encode_aggregates(windows), quarantine=rejected
    )
    return saved["aggregates"]


def validate_history(
    messages: DataFrame, output: Location, strict: bool = False
) -> DataFrame:
    """Validate each message, and return the results written to `output/verdicts`.

    Rejected messages go to `output/quarantine`. With `strict`, any invalid message fails the job
    and nothing is written.
    """
    results = summarise_tick_validation(
        parse_messages(messages, TICK_WIRE_SCHEMA, strict)
    )
    stored = save_table(results, output / "verdicts")
    save_table(
        filter_rejected_messages(stored).select(*messages.columns, "status"),
        output / "quarantine",
    )
    return stored.drop("payload")
