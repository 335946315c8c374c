"""Format and parse latency log lines (NDJSON, one object per received update)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
)

# Maps JSON keys, in output order, to table column names.
LINE_FIELDS = {
    "symbol": "symbol",
    "delay": "delay",
    "window_end": "window_end",
    "sum": "price_sum",
    "count": "tick_count",
}
LINE_SCHEMA = (
    "struct<symbol string, delay double, window_end string, sum double, count double>"
)


def format_line() -> Column:
    """Serialize a latency record with a string `window_end` as JSON, keeping null fields.

    NaN and infinities are unquoted, matching Python, so numbers are never written as strings.
    """
    record = struct(*(col(column).alias(key) for key, column in LINE_FIELDS.items()))
    line = to_json(record, {"ignoreNullFields": "false"})
    return regexp_replace(line, r'(,"(?:delay|sum|count)":)"(NaN|-?Infinity)"', "$1$2")


def parse_line_values(line: Column) -> Column:
    """Parse a line wrapped in a JSON array, with a final sentinel holding the line's byte length.

    On its own, `from_json` stops after the first value and would accept a line with trailing
    content, such as a second record.
    """
    wrapped = concat(lit("["), line, lit(',{"count":'), octet_length(line), lit("}]"))
    return from_json(wrapped, f"array<{LINE_SCHEMA}>", {"allowSingleQuotes": "false"})


def extract_single_object(parsed_values: Column, line: Column) -> Column:
    """Return the record from `parse_line_values(line)`, or null unless the whole line is one JSON object."""
    return when(
        get(parsed_values, 1)["count"] == octet_length(line), get(parsed_values, 0)
    )
