"""Test the wire format against PyArrow reading and writing one IPC stream at a time."""

import math
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force as brute
from tests.compare import collect_rows
from tests.odd_tables import EPOCH, serialize_ipc_stream
from tickloom.functions.arrow_streams import (
    MIN_VECTORIZED_PAYLOADS,
    read_streams,
    write_one_row_streams,
    write_streams,
)
from tickloom.functions.payloads import TICK_WIRE_SCHEMA
from tickloom.operators.messages import parse_messages

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
ARROW_SCHEMA = pa.schema(
    {"symbol": pa.string(), "count": pa.int64(), "price": pa.float64()}
)
ROWS = st.lists(
    st.fixed_dictionaries(
        {
            "symbol": st.sampled_from(["ab", "é", "cd", "", None])
            | st.text(max_size=12),
            "count": st.none() | st.integers(-(2**63), 2**63 - 1),
            "price": st.none() | st.floats(allow_nan=False),
        }
    ),
    max_size=40,
)


def read_payloads(payloads):
    tables = [None] * len(payloads)
    for table, positions, row_counts in read_streams(pa.array(payloads, pa.binary())):
        for position, count in zip(positions, row_counts, strict=True):
            tables[position], table = table.slice(0, count), table.slice(count)
    return tables


@deterministic_settings
@given(ROWS)
def test_single_row_streams_round_trip_through_pyarrow(rows):
    payloads = write_one_row_streams(
        pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
    ).to_pylist()
    assert [brute.deserialize_payload(payload).to_pylist() for payload in payloads] == [
        [r] for r in rows
    ]


@deterministic_settings
@given(ROWS, st.integers(1, 11))
def test_streams_round_trip_for_any_message_size(rows, size):
    payloads = write_streams(
        pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA), size
    ).to_pylist()
    tables = read_payloads(payloads * MIN_VECTORIZED_PAYLOADS)
    assert [
        row for table in tables for row in table.to_pylist()
    ] == rows * MIN_VECTORIZED_PAYLOADS


def test_vectorized_read_isolates_corrupt_payload():
    # Simulate corruption by overwriting each byte of the payload in turn.
    table = pa.table({"symbol": ["ab", None, "é"], "count": [1, 2, None]})
    valid_payload = serialize_ipc_stream(table)
    for offset in range(len(valid_payload)):
        corrupt_payload = valid_payload[:offset] + b"\x87" + valid_payload[offset + 1 :]
        expected = brute.deserialize_payload(corrupt_payload)
        assert read_payloads(
            [*[valid_payload] * MIN_VECTORIZED_PAYLOADS, corrupt_payload]
        ) == [*[table] * MIN_VECTORIZED_PAYLOADS, expected]
        assert read_payloads(
            [corrupt_payload, *[valid_payload] * MIN_VECTORIZED_PAYLOADS]
        ) == [expected, *[table] * MIN_VECTORIZED_PAYLOADS]


def test_payload_variants_are_cast_to_schema_or_rejected_with_status(spark):
    def make_payload(options=None, **overrides):
        defaults = {
            "symbol": ["a"],
            "timestamp": pa.array([1], pa.timestamp("us")),
            "price": [2.0],
        }
        return serialize_ipc_stream(pa.table(defaults | overrides), **(options or {}))

    def make_rows(micros=1, price=2.0):
        timestamp = None if micros is None else EPOCH + timedelta(microseconds=micros)
        return [{"symbol": "a", "timestamp": timestamp, "price": price}]

    ipc_file_buffer = pa.BufferOutputStream()
    pa.ipc.new_file(ipc_file_buffer, TICK_WIRE_SCHEMA).close()
    cases = [
        (make_payload(symbol=pa.array(["a"]).dictionary_encode()), make_rows()),
        (make_payload(symbol=pa.array(["a"], pa.string_view())), make_rows()),
        (
            make_payload(timestamp=pa.array([-1], pa.timestamp("ns"))),
            make_rows(micros=-1),
        ),
        (
            make_payload(timestamp=pa.array([1999], pa.timestamp("ns", "Asia/Tokyo"))),
            make_rows(),
        ),
        (
            make_payload(timestamp=pa.array([3], pa.timestamp("s"))),
            make_rows(micros=3_000_000),
        ),
        (
            make_payload(timestamp=pa.array([2**62], pa.timestamp("s"))),
            make_rows(micros=None),
        ),
        (
            make_payload(price=pa.array([0.1], pa.float32())),
            make_rows(price=0.10000000149011612),
        ),
        (
            make_payload(price=pa.array([2**64 - 1], pa.uint64())),
            make_rows(price=2.0**64),
        ),
        (make_payload(price=[Decimal("2.5")]), make_rows(price=2.5)),
        (make_payload(price=[math.inf], extra=[[True]]), make_rows(price=math.inf)),
        (make_payload({"compression": "zstd"}), make_rows()),
        (make_payload({"use_legacy_format": True}), make_rows()),
        (make_payload(symbol=[b"a"]), "wrong_type"),
        (make_payload(timestamp=[1]), "wrong_type"),
        (make_payload(price=[True]), "wrong_type"),
        (make_payload().replace(b"price", b"Price"), "missing_column"),
        (make_payload()[:-12], "unreadable"),
        (ipc_file_buffer.getvalue().to_pybytes(), "unreadable"),
        (b"", "empty"),
        (None, "empty"),
    ] * MIN_VECTORIZED_PAYLOADS
    messages_df = spark.createDataFrame(
        [case[:1] for case in cases], "payload binary"
    ).coalesce(1)
    parsed_rows = collect_rows(parse_messages(messages_df, TICK_WIRE_SCHEMA))
    assert [row["rows"] or row["status"] for row in parsed_rows] == [
        case[1] for case in cases
    ]
