"""Small edge-case test tables. All data is synthetic, including the corrupt records.

The tables concentrate problems that can occur in recorded data: skew (a third of the ticks are
duplicates in one window and one commit), timestamps on both sides of the Unix epoch and on exact
boundaries, nulls, NaN, infinities, ties, redelivered messages and corrupt payloads.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Shortly before a common multiple of 2^18 s, one hour and 1280 s, where time bucket boundaries align.
START = EPOCH + timedelta(seconds=29 * 225 * 2**18 - 70)
SYMBOLS = [
    "HOT",
    "hot",
    " HOT",
    "",
    None,
    'Q"\\x',
    "é",
    "é",
    "\U0001d410",
    "￮",
    "L" * 450,
]
TICK_ARROW_SCHEMA = pa.schema(
    {
        "symbol": pa.large_string(),
        "timestamp": pa.timestamp("us"),
        "price": pa.float64(),
    }
)

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": _UTC_TIMESTAMP,
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    **SCHEMAS,
    "lake_rows": "file_path string, symbol string, ts timestamp, price double",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def serialize_ipc_stream(
    table: pa.Table, rows_per_batch: int | None = None, **options
) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        writer.write_table(table, rows_per_batch)
    return sink.getvalue().to_pybytes()


def make_tick_table(ticks) -> pa.Table:
    return _table(TICK_ARROW_SCHEMA, ticks)


def make_tick_payload(*ticks) -> bytes:
    """Serialize (symbol, timestamp, price) ticks as an Arrow IPC payload."""
    return serialize_ipc_stream(make_tick_table(ticks))


def make_aggregate_payload(*aggregates) -> bytes:
    """Serialize one-second (symbol, start, sum, count) aggregates as an Arrow IPC payload."""
    schema = pa.schema(
        {
            "symbol": "string",
            "start": _UTC_TIMESTAMP,
            "end": _UTC_TIMESTAMP,
            "sum": "f8",
            "count": "f8",
        }
    )
    rows = [
        (s, start, start + timedelta(seconds=1), total, n)
        for s, start, total, n in aggregates
    ]
    return serialize_ipc_stream(_table(schema, rows))


def make_lake_header(
    schema: dict[str, str], protocol: dict | None = None, **metadata
) -> str:
    fields = [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in schema.items()
    ]
    schema_json = json.dumps({"type": "struct", "fields": fields})
    actions = [
        {"commitInfo": {"operation": "CREATE TABLE"}},
        {"protocol": protocol or {"minReaderVersion": 1, "minWriterVersion": 2}},
        {"metaData": {"schemaString": schema_json, **metadata}},
    ]
    return "\n".join(map(json.dumps, actions))


TICK_LAKE_HEADER = make_lake_header(
    {"symbol": "string", "ts": "timestamp", "price": "double"}
)


def write_tables(folder: Path, **tables) -> str:
    """Write all tables to `folder` as Parquet.

    Omitted tables are empty, except `lake_commits`, which defaults to the initial commit.
    """
    tables.setdefault("lake_commits", [(0, START, TICK_LAKE_HEADER)])
    folder.mkdir(exist_ok=True)
    for name, ddl in _SCHEMAS.items():
        schema = pa.schema({n: _TYPES[t] for n, t in map(str.split, ddl.split(", "))})
        pq.write_table(_table(schema, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    feed = _generate_feed(rng, 2400)
    ids = rng.sample(range(-len(feed), len(feed)), len(feed))
    ids[:2] = [-(2**63), 2**63 - 1]
    ticks = [(tick_id, *tick) for tick_id, tick in zip(ids, feed, strict=True)]
    rng.shuffle(ticks)
    updates = _generate_latency_records(rng)
    return write_tables(
        folder,
        ticks=ticks,
        tick_messages=[
            (n, rng.choice([0, 0, 1, 5]), 2**18 - 40 + rng.randrange(150), *message)
            for n, message in enumerate(_generate_tick_messages(rng))
        ],
        channel_frames=[
            (
                n,
                rng.choice(["message"] * 9 + ["subscribe", "Message"]),
                _random_channel(rng),
                *message,
            )
            for n, message in enumerate(_generate_tick_messages(rng))
        ],
        aggregate_messages=_generate_aggregate_messages(rng, updates),
        saved_windows=[
            (
                symbol,
                timestamp_at(second),
                timestamp_at(second + 1),
                _random_price(rng, 50),
                rng.randint(1, 4),
            )
            for symbol in SYMBOLS[:6]
            for second in (-4096 * 3600 + 60, -9000, *range(55, 80, 2))
        ],
        latency_lines=_generate_latency_lines(rng, updates),
        latency_records=updates,
        events=[
            (n // 2, ts and ts.replace(tzinfo=None), symbol, price)
            for n, (symbol, ts, price, _) in enumerate(feed)
        ],
        **_generate_lake_tables(rng),
    )


def _table(schema: pa.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def _random_channel(rng: random.Random) -> str | None:
    return rng.choice(["tick"] * 12 + ["Tick", "a/b=c", "", None])


def _random_price(rng: random.Random, base_price: float) -> float | None:
    if rng.random() < 0.05:
        return rng.choice([None, None, math.nan, math.inf, 0.0, -1.0])
    return round(base_price * (10 if rng.random() < 0.004 else rng.gauss(1, 0.0005)), 2)


def _generate_feed(rng: random.Random, size: int) -> list[tuple]:
    """Generate (symbol, ts, price, arrived_at) ticks for two sessions.

    The first session includes a burst of duplicates.
    """
    feed = [("HOT", EPOCH - timedelta(seconds=1.25), 5.0, timestamp_at(-1))]
    base_price = 100.0
    for n in range(size):
        arrived_at = timestamp_at(
            round(n * 150 / size + (86400 if n > size * 0.9 else 0), 1)
        )
        arrived_at += timedelta(milliseconds=rng.choice([0, 0, 3, 9.999, 10]))
        lag = rng.choice(
            [0, 0.001, 0.3, 0.8] * 12 + [9.5, 10, 10.5, 11, 12, 45, 70, 90000, -1]
        )
        ts = arrived_at - timedelta(seconds=-12 if n == size // 4 else lag)
        if rng.random() < 0.02:
            ts = rng.choice([None, EPOCH + timedelta(seconds=rng.uniform(-2, 2))])
        base_price *= rng.gauss(1, 0.002)
        symbol = rng.choice(SYMBOLS)
        price = {"hot": 7.0, "é": 1e4 / base_price, "": 1e4 / base_price}.get(
            symbol, base_price
        )
        feed.append(
            (
                symbol,
                ts,
                7.0 if symbol == "hot" else _random_price(rng, price),
                arrived_at,
            )
        )
    duplicates = [
        ("HOT", timestamp_at(40.5), rng.choice([99.0, 101.5]), timestamp_at(40.6))
        for _ in range(size // 2)
    ]
    return sorted(feed + duplicates, key=lambda tick: tick[3])


def _generate_tick_messages(rng: random.Random) -> list[tuple]:
    """Generate (arrived_at, payload) rows with varied schemas, corrupt payloads and redeliveries."""
    schema_variants = [
        lambda t: t,
        lambda t: t,
        lambda t: t.select(["price", "timestamp", "symbol"]).append_column(
            "note", t["symbol"]
        ),
        lambda t: t.set_column(0, "symbol", t["symbol"].dictionary_encode()),
        lambda t: t.set_column(
            1, "timestamp", t["timestamp"].cast(pa.timestamp("ns", "+05:30"))
        ),
        lambda t: t.set_column(2, "price", t["price"].cast(pa.float32())),
    ]
    messages = []
    for ticks in batched(_generate_feed(rng, 900), 6):
        table = rng.choice(schema_variants)(
            make_tick_table([tick[:3] for tick in ticks])
        )
        payload = serialize_ipc_stream(table, rng.choice([None, None, 4]))
        arrived_at = ticks[-1][3]
        if rng.random() < 0.12:
            payload = rng.choice(
                _generate_corrupt_payloads(rng, table, payload, "price")
            )
        messages.append((arrived_at, payload))
        while rng.random() < 0.15:
            arrived_at += timedelta(
                seconds=rng.choice([0, 0.004, 5, 45, 60, 60.000001])
            )
            messages.append((arrived_at, payload))
    rng.shuffle(messages)
    return messages


def _generate_corrupt_payloads(
    rng: random.Random, table: pa.Table, payload: bytes, numeric_col: str
) -> list:
    wrong_type_table = table.drop_columns(numeric_col).append_column(
        numeric_col, table[numeric_col].cast(pa.string())
    )
    return [
        None,
        b"",
        b'{"symbol": "HOT"}',
        payload[: rng.randrange(len(payload))],
        payload[:-40] + payload[-8:],
        serialize_ipc_stream(table.drop_columns(numeric_col)),
        serialize_ipc_stream(wrong_type_table),
        serialize_ipc_stream(table.slice(0, 0)),
    ]


def _generate_latency_records(rng: random.Random) -> list[tuple]:
    """Generate `latency_records` rows for overlapping runs.

    Includes stalls, retractions, expirations and duplicates.
    """
    records = []
    for run, broker in enumerate(["kafka", "redis", "kafka", "kafka"]):
        for second in range(50 + run * 5, 85 + run * 5):
            stall = (
                {69: 900, 70: 400, 71: 1200, 77: 10500}.get(second, 0)
                if run % 2 == 0
                else 0
            )
            for symbol in rng.sample(SYMBOLS, rng.randint(1, 8)):
                delays = sorted(
                    rng.uniform(-1000, 20) for _ in range(rng.randint(1, 4))
                )
                delays = [
                    round(delay + stall + 15 * run, 3) for delay in [*delays, 10020]
                ]
                if rng.random() < 0.1:
                    delays[-2] = rng.choice(
                        [-0.5, 0.0, 50.0, 100.0, 125.0, 200.0, 10000.0]
                    )
                for count in range(1, len(delays)):
                    total = _random_price(rng, 50 * count)
                    observed_delays = delays[count - 1 : count + 1] + delays[count:] * (
                        rng.random() < 0.1
                    )
                    records += [
                        (run, broker, symbol, d, timestamp_at(second), total, count)
                        for d in observed_delays
                    ]
    records.append((9, "redis", "HOT", 10001.0, timestamp_at(0), 1.0, 1))
    return records + [records[3]] * (len(records) // 2)


def _generate_aggregate_messages(
    rng: random.Random, updates: list[tuple]
) -> list[tuple]:
    messages = []
    for n, (run, broker, symbol, delay, end, total, count) in enumerate(updates):
        row = (symbol, end - timedelta(seconds=1), total, count)
        payload = make_aggregate_payload(*[row] * rng.choice([1] * 20 + [2]))
        if rng.random() < 0.03:
            table = pa.ipc.open_stream(payload).read_all()
            payload = rng.choice(_generate_corrupt_payloads(rng, table, payload, "sum"))
        messages.append((-n, run, broker, end + timedelta(milliseconds=delay), payload))
    return messages


def _generate_latency_lines(rng: random.Random, updates: list[tuple]) -> list[tuple]:
    lines = [(7, "other", '{"delay": 1}')]
    for run, broker, symbol, delay, end, total, count in updates[::3]:
        total = total if total is not None and math.isfinite(total) else None
        record = {
            "symbol": symbol,
            "delay": delay,
            "window_end": end.isoformat(),
            "sum": total,
        }
        text = json.dumps(
            {**record, "count": float(count)}, ensure_ascii=rng.random() < 0.5
        )
        variants = [
            "",
            " \t ",
            "consumer reconnecting",
            "null",
            "17",
            text[: rng.randrange(len(text))],
            f" {text}\r",
            f"[{text}]",
            text + text,
            f"{text},{text}",
            text + "]",
            text.replace('"delay"', "'delay'"),
            text.replace('"delay"', '"Delay"'),
            text.replace("+00:00", "+05:30"),
            json.dumps({"extra": {"delay": 5, "list": [{}]}, **record}),
            json.dumps({**record, "delay": None}),
            json.dumps({"delay": 150}),
            "{}",
        ]
        lines.append(
            (run, broker, rng.choice(variants) if rng.random() < 0.2 else text)
        )
    return [(n, *line) for n, line in enumerate(lines)]


def _generate_lake_tables(rng: random.Random) -> dict[str, list]:
    paths = [f"part {n}%20é.parquet" for n in range(30)]
    rows = [
        (rng.choice(paths[:28] + paths[:1] * 14), *tick[:3])
        for tick in _generate_feed(rng, 500)
    ]
    version_paths = [
        (v, path)
        for v in range(1, 8)
        for path in rng.sample(paths[:25] + paths[28:], 9)
    ]
    action_types = ["add", "add", "remove"]
    actions = [
        (v, json.dumps({rng.choice(action_types): {"path": path}}))
        for v, path in version_paths
    ]
    commits = [
        (v, timestamp_at(v * 20000), '{"commitInfo":{}}' if v else TICK_LAKE_HEADER)
        for v in range(8)
    ]
    return {
        "lake_rows": rows,
        "lake_actions": [(n, *action) for n, action in enumerate(actions)],
        "lake_commits": commits,
    }
