"""Read and write a column of small Arrow IPC streams inside a task.

Opening a stream costs far more than reading its ten rows, but streams with the same framing store
their values at the same byte offsets. Arrow therefore processes just one stream as a template, and
the remaining values are copied in bulk as columns of a byte matrix with one row per stream.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each IPC message starts with a four-byte continuation marker and the length of its metadata.
END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"
MIN_VECTORIZED_PAYLOADS = 6

_DECODE_ERRORS = (pa.ArrowException, OSError, ValueError)
_OFFSET_TYPES = {pa.string(): np.dtype("int32"), pa.large_string(): np.dtype("int64")}


class DecodedPayloads(NamedTuple):
    """Rows decoded from payloads that share a schema, with each payload's position and row count."""

    table: pa.Table
    positions: list[int]
    row_counts: list[int]


def read_streams(column: pa.Array) -> Iterator[DecodedPayloads]:
    """Decode payloads grouped by schema, skipping any that are not fully valid IPC streams."""
    payloads = column.to_numpy(zero_copy_only=False)
    groups_by_schema = defaultdict(lambda: defaultdict(list))
    for position, payload in enumerate(payloads):
        if payload:
            schema_end = _get_metadata_end(payload, 0)
            batch_metadata = payload[
                schema_end : _get_metadata_end(payload, schema_end)
            ]
            groups_by_schema[payload[:schema_end]][
                batch_metadata, len(payload), payload[-8:]
            ].append(position)
    for positions_by_framing in groups_by_schema.values():
        decoded = [
            part
            for positions in positions_by_framing.values()
            for part in _read_payload_group(payloads, positions)
        ]
        if decoded:
            yield DecodedPayloads(
                pa.concat_tables(part.table for part in decoded),
                [position for part in decoded for position in part.positions],
                [count for part in decoded for count in part.row_counts],
            )


def write_streams(batch: pa.RecordBatch, rows_per_stream: int) -> pa.Array:
    """Serialize each chunk of `rows_per_stream` consecutive rows as an IPC stream."""
    header = batch.schema.serialize().to_pybytes()
    bodies = (
        batch.slice(start, rows_per_stream).serialize()
        for start in range(0, len(batch), rows_per_stream)
    )
    return pa.array(
        [b"".join((header, body, END_OF_STREAM)) for body in bodies], pa.binary()
    )


def write_one_row_streams(batch: pa.RecordBatch) -> pa.Array:
    """Serialize each row as an IPC stream. Columns must be plain strings, numbers or timestamps."""
    if not len(batch):
        return pa.array([], pa.binary())
    widths = np.column_stack([_get_value_widths(column) for column in batch.columns])
    sort_indices = np.lexsort(widths.T)
    group_boundaries = (
        np.flatnonzero(np.diff(widths[sort_indices], axis=0).any(axis=1)) + 1
    )
    streams = [
        _write_vectorized(batch.take(indices), widths[indices[0]])
        for indices in np.split(sort_indices, group_boundaries)
    ]
    return pa.concat_arrays(streams).take(np.argsort(sort_indices))


def _get_metadata_end(payload: bytes, start: int) -> int:
    if not payload.startswith(END_OF_STREAM[:4], start):
        return len(payload)
    return start + 8 + int.from_bytes(payload[start + 4 : start + 8], "little")


def _read_payload_group(
    payloads: np.ndarray, positions: list[int]
) -> list[DecodedPayloads]:
    """Decode identically framed payloads in bulk if safe and worthwhile, otherwise individually."""
    if len(positions) >= MIN_VECTORIZED_PAYLOADS:
        with suppress(*_DECODE_ERRORS):
            table = _validate_table(_read_vectorized(payloads[positions]))
            return [
                DecodedPayloads(
                    table, positions, [len(table) // len(positions)] * len(positions)
                )
            ]
    decoded = []
    for position in positions:
        with suppress(*_DECODE_ERRORS):
            table = _validate_table(pa.ipc.open_stream(payloads[position]).read_all())
            decoded.append(DecodedPayloads(table, [position], [len(table)]))
    return decoded


def _validate_table(table: pa.Table) -> pa.Table:
    """Fail fast on out-of-bounds offsets or invalid UTF-8, which Arrow does not check on read."""
    table.validate(full=True)
    return table


def _read_vectorized(payloads: np.ndarray) -> pa.Table:
    matrix = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    source = pa.BufferReader(matrix[0])
    reader = pa.ipc.open_stream(source)
    (template,) = reader
    template.validate(full=True)
    if not all(map(_is_flat, template.schema.types)) or source.tell() != source.size():
        raise ValueError("the framing doesn't say where all the values are")
    columns = [_gather_column(column, matrix) for column in template.columns]
    return pa.Table.from_arrays(columns, schema=template.schema)


def _is_flat(kind: pa.DataType) -> bool:
    type_checks = (pa.types.is_integer, pa.types.is_floating, pa.types.is_timestamp)
    return kind in _OFFSET_TYPES or any(check(kind) for check in type_checks)


def _gather_column(template: pa.Array, matrix: np.ndarray) -> pa.Array:
    """Extract one column from all streams, using the first stream's column as the template."""
    num_rows, validity = len(template), None
    template_validity, *data_buffers = template.buffers()
    if template.null_count:
        validity_bits = np.unpackbits(
            _slice_buffer_region(template_validity, matrix),
            axis=1,
            count=num_rows,
            bitorder="little",
        )
        if (validity_bits.sum(axis=1) != num_rows - template.null_count).any():
            raise ValueError("nulls are miscounted")
        validity = pa.py_buffer(np.packbits(validity_bits, bitorder="little"))
    if template.type in _OFFSET_TYPES:
        data_buffers = _gather_string_buffers(
            *(_slice_buffer_region(buffer, matrix) for buffer in data_buffers), template
        )
    else:
        num_bytes = num_rows * template.type.byte_width
        data_buffers = [
            _slice_buffer_region(buffer, matrix)[:, :num_bytes].copy()
            for buffer in data_buffers
        ]
    buffers = [validity, *map(pa.py_buffer, data_buffers)]
    return pa.Array.from_buffers(template.type, num_rows * len(matrix), buffers)


def _gather_string_buffers(
    offset_bytes: np.ndarray, value_bytes: np.ndarray, template: pa.Array
) -> list[np.ndarray]:
    offset_dtype = _OFFSET_TYPES[template.type]
    offsets = (
        offset_bytes[:, : (len(template) + 1) * offset_dtype.itemsize]
        .copy()
        .view(offset_dtype)
    )
    lengths = np.diff(offsets)
    if offsets.min() < 0 or offsets.max() > value_bytes.shape[1] or (lengths < 0).any():
        raise ValueError("text lies outside its buffer")
    byte_indices = np.arange(value_bytes.shape[1])
    value_mask = (offsets[:, :1] <= byte_indices) & (byte_indices < offsets[:, -1:])
    return [
        np.append(0, lengths.cumsum()).astype(offset_dtype),
        value_bytes[value_mask],
    ]


def _slice_buffer_region(buffer: pa.Buffer, matrix: np.ndarray) -> np.ndarray:
    """Slice every stream at the byte range of `buffer` in the first. Relies on zero-copy reads."""
    start = buffer.address - matrix.ctypes.data if buffer.size else 0
    if not 0 <= start <= matrix.shape[1] - buffer.size:
        raise ValueError("the buffer was unpacked from the stream, not read in place")
    return matrix[:, start : start + buffer.size]


def _get_value_widths(column: pa.Array) -> np.ndarray:
    """Return the byte width of each value, or -1 for null."""
    if pa.types.is_string(column.type):
        return pc.binary_length(column).fill_null(-1).to_numpy()
    return np.where(
        column.is_valid().to_numpy(zero_copy_only=False), column.type.byte_width, -1
    )


def _write_vectorized(batch: pa.RecordBatch, widths: np.ndarray) -> pa.Array:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch.take([0]))
    matrix = np.tile(np.frombuffer(sink.getvalue(), np.uint8), (len(batch), 1))
    templates = pa.ipc.open_stream(pa.py_buffer(matrix[0])).read_next_batch().columns
    for column, template, width in zip(batch.columns, templates, widths, strict=True):
        if width > 0:
            values = np.frombuffer(column.buffers()[-1], np.uint8, len(batch) * width)
            _slice_buffer_region(template.buffers()[-1], matrix)[:, :width] = (
                values.reshape(len(batch), width)
            )
    fixed_binary_type = pa.binary(matrix.shape[1])
    streams = pa.Array.from_buffers(
        fixed_binary_type, len(batch), [None, pa.py_buffer(matrix)]
    )
    return streams.cast(pa.binary())
