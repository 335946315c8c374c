"""Typed summary statistics for every column of a table.

Spark's built-in `summary()` returns strings, skips timestamps, omits null counts and only
approximates quartiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    stddev_samp,
    struct,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions.numbers import nearest_rank
from tickloom.functions.time import assume_utc
from tickloom.operators.quantiles import exact_quantiles
from tickloom.workspace import cut_lineage

QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
NUMBER = "number_value"
TIME = "time_value"
TEXT = "text_value"
_VALUE_TYPES = {NUMBER: "double", TIME: "timestamp", TEXT: "string"}


def describe(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile `df`, returning one row per group, `column_name` and `statistic`.

    Each result is stored in the value column matching its type. All columns get `count` and
    `null_count`. Strings, timestamps and numbers also get `min` and `max`. Timestamps and numbers
    add exact quartiles and `mean` (floored to the millisecond for timestamps); numbers add `std`.
    """
    columns = {
        name: _cast_to_value_type(df, name) for name in df.columns if name not in by
    }
    statistic_structs = [
        _statistic_struct(name, {value_column: value}, statistic=lit(statistic))
        for name, column in columns.items()
        for statistic, (value_column, value) in _statistic_expressions(*column).items()
    ]
    summary = (
        df.groupBy(*by)
        .agg(array(*statistic_structs).alias("_all"))
        .select(*by, inline("_all"))
    )
    quantile_inputs = [
        _statistic_struct(name, {value_column: value})
        for name, (value_column, value) in columns.items()
        if value_column in (NUMBER, TIME)
    ]
    if not quantile_inputs:
        return summary
    unpivoted = df.select(*by, inline(array(*quantile_inputs)))
    unpivoted = unpivoted.filter(col(NUMBER).isNotNull() | col(TIME).isNotNull())
    keys = [*by, "column_name"]
    summary = cut_lineage(summary)
    quantile_columns = [
        name
        for name, (value_column, _) in columns.items()
        if value_column in (NUMBER, TIME)
    ]
    counts = summary.filter(
        col("column_name").isin(quantile_columns) & (col("statistic") == "count")
    )
    value_count = int(counts.agg(F.sum(NUMBER)).first()[0] or 0)
    quartiles = exact_quantiles(
        unpivoted, keys, [NUMBER, TIME], QUARTILES, nearest_rank, value_count
    )
    return (
        summary.unionByName(quartiles, allowMissingColumns=True)
        .groupBy(*by, "column_name", "statistic")
        .agg(
            *(F.max(value_column).alias(value_column) for value_column in _VALUE_TYPES)
        )
    )


def _cast_to_value_type(df: DataFrame, name: str) -> tuple[str | None, Column]:
    """Return the value column name for a column's statistics, and the column cast to that type."""
    data_type = df.schema[name].dataType
    column = col("`{}`".format(name.replace("`", "``")))
    if isinstance(data_type, NumericType | BooleanType):
        return NUMBER, column.cast("double")
    if isinstance(data_type, TimestampType):
        return TIME, column
    if isinstance(data_type, TimestampNTZType | DateType):
        return TIME, assume_utc(column.cast("timestamp_ntz"))
    return (TEXT if isinstance(data_type, StringType) else None), column


def _statistic_expressions(
    value_column: str | None, value: Column
) -> dict[str, tuple[str, Column]]:
    """Build the single-pass aggregate expressions.

    Quartiles are null placeholders, which remain null if the column has no values.
    """
    stats = {
        "count": (NUMBER, count(value)),
        "null_count": (NUMBER, count_if(value.isNull())),
    }
    if value_column is not None:
        stats |= {
            "min": (value_column, F.min(value)),
            "max": (value_column, F.max(value)),
        }
    if value_column in (NUMBER, TIME):
        stats |= dict.fromkeys(QUARTILES, (value_column, lit(None)))
        stats["mean"] = (
            value_column,
            avg(value) if value_column == NUMBER else _mean_timestamp(value),
        )
    if value_column == NUMBER:
        stats["std"] = (value_column, stddev_samp(value))
    return stats


def _mean_timestamp(timestamp: Column) -> Column:
    """Return the mean timestamp, floored to the millisecond.

    Microseconds are summed as decimals because a bigint would overflow and a double would lose
    precision.
    """
    total = F.sum(unix_micros(timestamp).cast("decimal(28, 0)"))
    divisor = greatest(count(timestamp), lit(1)) * 1000
    return timestamp_millis(call_function("div", total - pmod(total, divisor), divisor))


def _statistic_struct(
    column_name: str, values: dict[str, Column], **labels: Column
) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        *(label.alias(key) for key, label in labels.items()),
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in _VALUE_TYPES.items()
        ),
    )
