"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    format_string,
    java_method,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    when,
)

from tickloom.settings import DAY, SECOND

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `timestamp`; negative before 1970."""
    return floor_div(unix_micros(timestamp), to_micros(bucket_size))


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(bucket_size)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def delay_ms(window_end: Column | str, received_at: Column | str) -> Column:
    """Return fractional milliseconds from window end to receipt; negative for an open window."""
    return micros_between(window_end, received_at) / 1000.0


def wall_clock() -> Column:
    """Return the executor's wall-clock time, evaluated per row.

    `current_timestamp()` is fixed when a micro-batch is planned, and would understate delays.
    """
    now = java_method(lit("java.lang.System"), lit("currentTimeMillis"))
    return timestamp_millis(now.cast("long"))


def assume_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    seconds = (timestamp_ntz - expr(_EPOCH_NTZ)).cast("decimal(18, 6)")
    return timestamp_seconds(seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. `2025-03-03T10:00:01+00:00`.

    Fractional seconds have six digits and are omitted when zero.
    """
    epoch_micros = unix_micros(timestamp)
    fraction = pmod(epoch_micros, to_micros(SECOND))
    whole_second = timestamp_add(
        "MICROSECOND", epoch_micros - fraction, expr(_EPOCH_NTZ)
    )
    return concat(
        replace(whole_second.cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(format_string(".%06d", fraction)),
        lit("+00:00"),
    )
