"""Load and analyze raw latency logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickloom.folders import Location
from tickloom.functions.log_lines import LINE_FIELDS
from tickloom.operators.latency import (
    delay_histogram,
    filter_live_updates,
    slow_updates,
)
from tickloom.operators.latency_records import (
    OK,
    filter_malformed_lines,
    filter_valid_records,
    parse_lines,
)
from tickloom.operators.profile import TIME, describe
from tickloom.settings import DEFAULT_LIMITS, DelayLimits
from tickloom.sources.stored_table import save_table, save_tables
from tickloom.workspace import in_background, materialize


def load_latency_lines(lines: DataFrame, output: Location) -> DataFrame:
    """Write `output/records` and `output/quarantine`, and return every line's status and fields.

    Both tables are overwritten, so reloading the same logs is idempotent.
    """
    parsed = _materialize_parsed_lines(lines).withColumn(
        "window_end", col("window_end").try_cast("timestamp")
    )
    save_tables(
        output,
        records=filter_valid_records(parsed),
        quarantine=filter_malformed_lines(parsed),
    )
    return parsed.drop("line_text")


def analyze_latency(
    lines: DataFrame, output: Location, limits: DelayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Write `summary`, `histogram`, `slow_updates` and `set_aside`, and return the summary."""
    parsed = _materialize_parsed_lines(lines)
    records = filter_valid_records(parsed)
    fields = [col(column).alias(key) for key, column in LINE_FIELDS.items()]
    save_details = partial(
        save_tables,
        output,
        histogram=delay_histogram(records, limits=limits),
        slow_updates=slow_updates(records, limits),
        set_aside=parsed.filter(col("status") != OK).select(*lines.columns, "status"),
    )
    with in_background(output.spark, save_details):
        summary = describe(
            filter_live_updates(records, limits).select("broker", *fields),
            by=["broker"],
        )
        summary = summary.withColumnRenamed("column_name", "field").drop(TIME)
        return save_table(summary, output / "summary")


def _materialize_parsed_lines(lines: DataFrame) -> DataFrame:
    """Parse and materialize log lines, keeping the raw text only for invalid ones.

    JSON parsing is slow, so downstream steps scan this typed copy instead.
    """
    text_if_invalid = when(col("status") != OK, col("line_text"))
    return materialize(
        parse_lines(lines).withColumn("line_text", text_if_invalid), "latency-lines"
    )
