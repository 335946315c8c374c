"""Naive row-by-row reference implementations of the library's computations."""

from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_tables import EPOCH
from tickloom.settings import DEFAULT_WINDOW_CONFIG, SECOND

TICK_KINDS = {"symbol": "text", "timestamp": "time", "price": "number"}
AGGREGATE_KINDS = dict(
    symbol="text", start="time", end="time", sum="number", count="number"
)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def floor_time(timestamp, interval: timedelta = SECOND):
    return EPOCH + (timestamp - EPOCH) // interval * interval


def sum_or_none(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def deserialize_payload(payload: bytes | None) -> pa.Table | None:
    try:
        table = pa.ipc.open_stream(payload or b"").read_all()
        table.validate(full=True)
    except (pa.ArrowException, OSError, UnicodeDecodeError):
        return None
    return table


def parse_payload(
    payload: bytes | None, expected_types: dict[str, str]
) -> tuple[str, list[tuple]]:
    """Decode a payload, validate its schema and return `(status, rows)`."""
    table = deserialize_payload(payload)
    if table is None:
        return ("unreadable" if payload else "empty"), []
    if any(name not in table.column_names for name in expected_types):
        return "missing_column", []
    if any(
        _classify_type(table[name].type) != expected
        for name, expected in expected_types.items()
    ):
        return "wrong_type", []
    return "ok", list(
        zip(*(_values(table[name]) for name in expected_types), strict=True)
    )


def decode_ticks(messages: list[dict]) -> list[dict]:
    return [
        {**message, "tick_no": n, "symbol": symbol, "ts": ts, "price": price}
        for message in messages
        for n, (symbol, ts, price) in enumerate(
            parse_payload(message["payload"], TICK_KINDS)[1]
        )
    ]


def aggregates_in(messages: list[dict]) -> list[dict]:
    columns = ("symbol", "window_start", "window_end", "price_sum", "tick_count")
    rows = [
        {**message, "row_no": n, **dict(zip(columns, values, strict=True))}
        for message in messages
        for n, values in enumerate(
            parse_payload(message["payload"], AGGREGATE_KINDS)[1]
        )
    ]
    for row in rows:
        if "received_at" in row:
            row["delay"] = (row["received_at"] - row["window_end"]) / timedelta(
                milliseconds=1
            )
    return rows


def read_channel_messages(data_dir: str) -> list[dict]:
    frames = read_table_rows(data_dir, "channel_frames")
    return [
        f for f in frames if (f["frame_type"], f["channel_name"]) == ("message", "tick")
    ]


def group_by_window(
    ticks: list[dict], duration: timedelta = SECOND
) -> dict[tuple, list[dict]]:
    windowed_ticks = [
        {**t, "window_start": floor_time(t["ts"], duration)} for t in ticks if t["ts"]
    ]
    return group_rows(windowed_ticks, "symbol", "window_start")


def make_window_row(
    key: tuple, price_sum, tick_count: int, duration: timedelta = SECOND
) -> dict:
    columns = ("symbol", "window_start", "window_end", "price_sum", "tick_count")
    return dict(
        zip(columns, (*key, key[1] + duration, price_sum, tick_count), strict=True)
    )


def compute_window_totals(ticks: list[dict]) -> list[dict]:
    return [
        make_window_row(
            key, sum_or_none(t["price"] for t in window_ticks), len(window_ticks)
        )
        for key, window_ticks in group_by_window(ticks).items()
    ]


def build_changelog(ticks: list[dict], config=DEFAULT_WINDOW_CONFIG) -> list[dict]:
    """Build the changelog by replaying commits in order and tracking the state of open windows."""
    changes, state, max_event_time = [], {}, None

    def emit(key, commit_at, op):
        total, count = state[key]
        window = {"symbol": key[0], "window_start": key[1], "commit_at": commit_at}
        change = {
            "op": op,
            "is_addition": op == "add",
            "price_sum": total,
            "tick_count": count,
        }
        changes.append(window | change)

    def is_closed(key):
        return (
            max_event_time is not None
            and key[1] + config.length + config.cutoff <= max_event_time
        )

    sorted_ticks = sorted((t for t in ticks if t["ts"]), key=lambda t: t["arrived_at"])
    for commit_at, batch in groupby(
        sorted_ticks, lambda t: floor_time(t["arrived_at"], config.commit)
    ):
        batch = list(batch)
        for key, new_ticks in group_by_window(batch, config.length).items():
            if is_closed(key):
                continue
            if key in state:
                emit(key, commit_at, "retract")
            total, count = state.get(key, (None, 0))
            state[key] = (
                sum_or_none([total, *(t["price"] for t in new_ticks)]),
                count + len(new_ticks),
            )
            emit(key, commit_at, "add")
        max_event_time = max(filter(None, [max_event_time, *(t["ts"] for t in batch)]))
        for key in [key for key in state if is_closed(key)]:
            emit(key, commit_at, "expire")
            del state[key]
    return changes


def compute_accepted_totals(
    ticks: list[dict], config=DEFAULT_WINDOW_CONFIG
) -> list[dict]:
    latest = {
        (c["symbol"], c["window_start"]): c
        for c in build_changelog(ticks, config)
        if c["op"] == "add"
    }
    return [
        make_window_row(k, c["price_sum"], c["tick_count"], config.length)
        for k, c in latest.items()
    ]


def _classify_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "time"
    if pa.types.is_integer(arrow_type) or pa.types.is_floating(arrow_type):
        return "number"
    return "text" if "string" in str(arrow_type) else "other"


def _values(column: pa.ChunkedArray) -> list:
    if _classify_type(column.type) == "text":
        return column.to_pylist()
    if _classify_type(column.type) == "number":
        return [None if value is None else float(value) for value in column.to_pylist()]
    units_per_second = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}[column.type.unit]
    return [
        (
            None
            if value is None
            else EPOCH + timedelta(microseconds=value * 10**6 // units_per_second)
        )
        for value in column.cast(pa.int64()).to_pylist()
    ]
