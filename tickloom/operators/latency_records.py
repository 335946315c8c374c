"""Build latency records from received aggregates and convert them to and from log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from tickloom.functions.log_lines import (
    LINE_FIELDS,
    format_line,
    parse_line_values,
    extract_single_object,
)
from tickloom.functions.time import delay_ms, iso_utc

RECORD_COLUMNS = tuple(LINE_FIELDS.values())
OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
NO_DELAY = "no_delay"


def with_delay(aggregates: DataFrame) -> DataFrame:
    """Add `delay`: the milliseconds from `window_end` to `received_at`."""
    return aggregates.withColumn("delay", delay_ms("window_end", "received_at"))


def to_lines(records: DataFrame) -> DataFrame:
    """Format each record as a log line, returning `broker` and `line_text`."""
    formatted = records.withColumn("window_end", iso_utc("window_end"))
    return formatted.select("broker", format_line().alias("line_text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parse `status` and, if valid, its fields. `window_end` remains a string."""
    text = col("line_text")
    record = col("_record")
    status = (
        when(record["delay"].isNotNull(), OK)
        .when(record.isNotNull(), NO_DELAY)
        .when(text.rlike(r"(?U)\S"), MALFORMED)
        .otherwise(BLANK)
    )
    fields = [
        when(record["delay"].isNotNull(), record[key]).alias(column)
        for key, column in LINE_FIELDS.items()
    ]
    # The explode blocks predicate pushdown, so each line is parsed once regardless of later filters.
    parsed = lines.select("*", explode(array(parse_line_values(text))).alias("_values"))
    parsed = parsed.withColumn("_record", extract_single_object(col("_values"), text))
    return parsed.select(*lines.columns, status.alias("status"), *fields)


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, dropping the parse status and raw text."""
    return parsed.filter(col("delay").isNotNull()).drop("status", "line_text")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return non-blank lines that are not valid records, with their raw text and `status`."""
    return parsed.filter(col("status").isin(MALFORMED, NO_DELAY)).drop(*RECORD_COLUMNS)
