"""Column functions for the wire format: every message is one Arrow IPC stream."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from tickloom.functions.arrow_streams import (
    read_streams,
    write_one_row_streams,
    write_streams,
)

# Serialized schema of each message type.
TICK_WIRE_SCHEMA = pa.schema(
    {"symbol": pa.string(), "timestamp": pa.timestamp("us"), "price": pa.float64()}
)
AGGREGATE_WIRE_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "start": pa.timestamp("us", "UTC"),
        "end": pa.timestamp("us", "UTC"),
        "sum": pa.float64(),
        "count": pa.float64(),
    }
)
CHANGE_WIRE_SCHEMA = AGGREGATE_WIRE_SCHEMA.append(pa.field("op", pa.string()))

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
WRONG_TYPE = "wrong_type"
# Messages with this status still return their rows, with out-of-range timestamps set to null.
TIME_OUT_OF_RANGE = "time_out_of_range"

_SPARK_TYPES = {"text": "string", "time": "timestamp", "number": "double"}
_ARROW_TYPES = {
    "text": pa.string(),
    "time": pa.timestamp("us", "UTC"),
    "number": pa.float64(),
}
_MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}
# Spark's timestamps cover the years 1 to 9999.
_FIRST_MICRO = -62_135_596_800_000_000
_LAST_MICRO = 253_402_300_799_999_999


def decode_payload(payload: Column | str, wire_schema: pa.Schema) -> Column:
    """Decode a payload into a struct of `status` and, if readable, `rows` matching `wire_schema`.

    Columns are resolved by name. Any string, timestamp or numeric type is accepted and cast to
    the corresponding Spark type.
    """
    column_kinds = {field.name: _classify_type(field.type) for field in wire_schema}
    row_type = ", ".join(
        f"`{name}` {_SPARK_TYPES[kind]}" for name, kind in column_kinds.items()
    )

    @arrow_udf(f"status string, rows array<struct<{row_type}>>")
    def decode(payloads: pa.Array) -> pa.Array:
        return _decode_batch(payloads, column_kinds)

    # Mark as nondeterministic so the optimizer doesn't rerun the UDF for each filter on the result.
    return decode.asNondeterministic()(payload)


def describe_payload(payload: Column | str) -> Column:
    """Return a struct of a payload's `layout` and `row_count`, both null if it is unreadable."""

    @arrow_udf("layout string, row_count bigint")
    def inspect(payloads: pa.Array) -> pa.Array:
        layouts, counts = np.full((2, len(payloads)), None)
        for table, indices, row_counts in read_streams(payloads):
            layouts[indices] = ",".join(
                f"{f.name}:{_get_type_label(f.type)}" for f in table.schema
            )
            counts[indices] = row_counts
        fields = [pa.array(layouts, pa.string()), pa.array(counts, pa.int64())]
        return pa.StructArray.from_arrays(fields, ["layout", "row_count"])

    return inspect.asNondeterministic()(payload)


def encode_row(wire_schema: pa.Schema, *values: Column | str) -> Column:
    """Encode `values`, one per column of `wire_schema`, as a single-row payload."""

    @arrow_udf("binary")
    def encode(rows: pa.Array) -> pa.Array:
        return write_one_row_streams(_to_record_batch(rows.flatten(), wire_schema))

    return encode(struct(*values))


def encode_messages(
    wire_schema: pa.Schema, table: pa.Table, batch_size: int
) -> pa.Array:
    """Encode `table` as one payload per `batch_size` rows.

    Runs inside a task. Columns must be in `wire_schema` order.
    """
    return write_streams(
        _to_record_batch([c.combine_chunks() for c in table.columns], wire_schema),
        batch_size,
    )


def _to_record_batch(columns: list[pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _decode_batch(
    payloads: pa.Array, column_kinds: Mapping[str, str]
) -> pa.StructArray:
    has_bytes = pc.binary_length(payloads).fill_null(0).to_numpy() > 0
    statuses = np.array([EMPTY, UNREADABLE], object)[has_bytes.astype(int)]
    row_type = pa.struct(
        {name: _ARROW_TYPES[kind] for name, kind in column_kinds.items()}
    )
    chunks = [pa.array([], row_type)]
    decoded_indices = []
    decoded_counts = []
    for table, indices, row_counts in read_streams(payloads):
        statuses[indices] = status = _check_schema(table.schema, column_kinds)
        if status == OK:
            chunks.append(_conform_table(table, column_kinds))
            if len(out_of_range_rows := _find_out_of_range_rows(table, chunks[-1])):
                statuses[np.repeat(indices, row_counts)[out_of_range_rows]] = (
                    TIME_OUT_OF_RANGE
                )
            decoded_indices += indices
            decoded_counts += row_counts
    offsets = np.cumsum([0, *decoded_counts], dtype=np.int32)
    row_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks))
    take_indices = np.full(len(payloads), -1)
    take_indices[decoded_indices] = np.arange(len(decoded_indices))
    rows = row_lists.take(pa.array(take_indices, mask=take_indices < 0))
    return pa.StructArray.from_arrays(
        [pa.array(statuses, pa.string()), rows], ["status", "rows"]
    )


def _check_schema(schema: pa.Schema, expected: Mapping[str, str]) -> str:
    if not set(expected) <= set(schema.names):
        return MISSING_COLUMN
    actual = {
        name: _classify_type(schema.types[schema.names.index(name)])
        for name in expected
    }
    return OK if actual == expected else WRONG_TYPE


def _conform_table(table: pa.Table, column_kinds: Mapping[str, str]) -> pa.StructArray:
    columns = [
        _conform_column(table[table.schema.names.index(name)], column_kinds[name])
        for name in column_kinds
    ]
    return pa.StructArray.from_arrays(columns, list(column_kinds))


def _find_out_of_range_rows(table: pa.Table, conformed: pa.StructArray) -> np.ndarray:
    """Return the indices of rows in which an out-of-range timestamp was set to null."""
    row_indices = [np.zeros(0, np.int64)]
    for field, values in zip(conformed.type, conformed.flatten(), strict=True):
        original = table[table.schema.names.index(field.name)]
        if (
            pa.types.is_timestamp(field.type)
            and values.null_count > original.null_count
        ):
            row_indices.append(
                np.flatnonzero(pc.and_(original.is_valid(), values.is_null()))
            )
    return np.concatenate(row_indices)


def _conform_column(column: pa.ChunkedArray, kind: str) -> pa.Array:
    target_type = _ARROW_TYPES[kind]
    if not len(column):
        return pa.array([], target_type)
    if pa.types.is_dictionary(column.type):
        return pa.concat_arrays(
            [c.dictionary.cast(target_type).take(c.indices) for c in column.chunks]
        )
    values = column.combine_chunks()
    if kind != "time":
        return values.cast(target_type, safe=False)
    epoch_values = values.cast(pa.int64()).fill_null(0).to_numpy()
    null_mask = values.is_null().to_numpy(zero_copy_only=False)
    if values.type.unit == "ns":
        return pa.array(epoch_values // 1000, target_type, mask=null_mask)
    scale = _MICROS_PER_UNIT[values.type.unit]
    out_of_range = (epoch_values < _FIRST_MICRO // scale) | (
        epoch_values > _LAST_MICRO // scale
    )
    return pa.array(epoch_values * scale, target_type, mask=null_mask | out_of_range)


def _classify_type(arrow_type: pa.DataType) -> str:
    types = pa.types
    if types.is_dictionary(arrow_type):
        return "text" if _classify_type(arrow_type.value_type) == "text" else "other"
    if arrow_type in (pa.string(), pa.large_string(), pa.string_view()):
        return "text"
    if types.is_timestamp(arrow_type):
        return "time"
    numeric_checks = (types.is_integer, types.is_floating, types.is_decimal)
    return "number" if any(check(arrow_type) for check in numeric_checks) else "other"


def _get_type_label(arrow_type: pa.DataType) -> str:
    if _classify_type(arrow_type) == "text":
        return "text"
    if pa.types.is_timestamp(arrow_type):
        # Parse the type's string form, since `tz` raises for a time zone that isn't valid UTF-8.
        return str(arrow_type).removeprefix("timestamp[")[:-1].replace(", tz=", "@", 1)
    if pa.types.is_integer(arrow_type):
        return "integer"
    return {"float": "float32", "double": "float64"}.get(str(arrow_type), "other")
