"""Test Arrow payload queries against a PyArrow reference that reads one message at a time."""

import json
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import serialize_ipc_stream
from tickloom.jobs.history import aggregate_history, validate_history
from tickloom.jobs.publishing import publish_ticks
from tickloom.plans import latency, messages
from tickloom.sources.brokers import BROKER_NAMES, Broker
from tickloom.sources.stored_table import read_table
from tickloom.sources.tables import load_table

WINDOW_COLUMNS = ("symbol", "window_start", "window_end", "price_sum", "tick_count")


def select_columns(rows, *names):
    return [{name: row[name] for name in names} for row in rows]


def get_invalid_tick_messages(data_dir):
    validated_messages = [
        {
            **message,
            "status": brute.parse_payload(message["payload"], brute.TICK_KINDS)[0],
        }
        for message in brute.read_table_rows(data_dir, "tick_messages")
    ]
    return [message for message in validated_messages if message["status"] != "ok"]


def test_decodes_tick_payloads(spark, data_dir):
    ticks = brute.decode_ticks(brute.read_table_rows(data_dir, "tick_messages"))
    expected = select_columns(ticks, "message_id", "tick_no", "symbol", "ts", "price")
    assert_same_rows(messages.tick_payload_decode(spark, data_dir), expected)


def test_decodes_aggregate_payloads(spark, data_dir):
    aggregates = brute.aggregates_in(
        brute.read_table_rows(data_dir, "aggregate_messages")
    )
    expected = select_columns(aggregates, "message_id", "row_no", *WINDOW_COLUMNS)
    assert_same_rows(messages.aggregate_payload_decode(spark, data_dir), expected)


def test_validation_assigns_status_to_every_message(spark, data_dir):
    expected = []
    for message in brute.read_table_rows(data_dir, "tick_messages"):
        status, ticks = brute.parse_payload(message["payload"], brute.TICK_KINDS)
        counts = {
            "tick_count": len(ticks),
            "incomplete_ticks": sum(None in t for t in ticks),
        }
        counts = counts if status == "ok" else dict.fromkeys(counts)
        expected.append(
            {"message_id": message["message_id"], "status": status, **counts}
        )
    assert len({row["status"] for row in expected}) == 5
    assert_same_rows(messages.tick_message_validation(spark, data_dir), expected)


@pytest.mark.parametrize("job", [aggregate_history, validate_history])
def test_history_jobs_quarantine_invalid_messages_and_overwrite_output(
    spark, odd_dir, folder, job
):
    messages_df = load_table(spark, odd_dir, "tick_messages")
    first_count = job(messages_df, folder).count()
    assert job(messages_df, folder).count() == first_count
    assert_same_rows(
        read_table(folder / "quarantine"), get_invalid_tick_messages(odd_dir)
    )


def test_quarantines_out_of_range_timestamp_and_aggregates_valid_ticks(spark, folder):
    timestamps = pa.array([1, 1_741_000_000_000_000, 1], pa.timestamp("s"))
    payload = serialize_ipc_stream(
        pa.table({"symbol": ["a"] * 3, "timestamp": timestamps, "price": [1, 2, 4]})
    )
    messages_df = spark.createDataFrame(
        [(7, payload)], "message_id long, payload binary"
    )
    (window,) = brute.aggregates_in(
        collect_rows(aggregate_history(messages_df, folder))
    )
    assert (window["price_sum"], window["tick_count"]) == (5, 2)
    quarantined_row = {
        "message_id": 7,
        "payload": payload,
        "status": "time_out_of_range",
    }
    assert collect_rows(read_table(folder / "quarantine")) == [quarantined_row]


def test_delay_breakdown_computes_exact_percentiles(spark, data_dir):
    messages_by_broker = {
        "kafka": brute.read_table_rows(data_dir, "tick_messages"),
        "redis": brute.read_channel_messages(data_dir),
    }
    stage_delays = []
    for broker, broker_messages in messages_by_broker.items():
        for message in broker_messages:
            event_times = [
                tick["ts"] for tick in brute.decode_ticks([message]) if tick["ts"]
            ]
            batched_at = max(event_times, default=None)
            arrived_at = message["arrived_at"]
            for event_time in event_times:
                spans = {
                    "batching": batched_at - event_time,
                    "transport": arrived_at - batched_at,
                    "total": arrived_at - event_time,
                }
                stage_delays += [
                    {"broker": broker, "stage": name, "span": span}
                    for name, span in spans.items()
                ]
    expected = []
    for (broker, stage), rows in brute.group_rows(
        stage_delays, "broker", "stage"
    ).items():
        delays = sorted(row["span"] / timedelta(milliseconds=1) for row in rows)
        counts = {
            "tick_count": len(delays),
            "negative_count": sum(delay < 0 for delay in delays),
            "slow_count": sum(delay > 100 for delay in delays),
        }
        percentiles = {
            f"p{p}": delays[(p * len(delays) - 1) // 100] for p in (50, 95, 99)
        }
        expected.append({"broker": broker, "stage": stage, **counts, **percentiles})
    assert_same_rows(messages.tick_delay_breakdown(spark, data_dir), expected)


def test_strict_validation_fails_only_on_invalid_messages(spark, odd_dir, folder):
    messages_df = load_table(spark, odd_dir, "tick_messages")
    with pytest.raises(PySparkException, match="bad message.*message_id"):
        validate_history(messages_df, folder, strict=True)
    with pytest.raises(FileNotFoundError):
        read_table(folder / "verdicts")
    invalid_ids = [
        message["message_id"] for message in get_invalid_tick_messages(odd_dir)
    ]
    valid_df = messages_df.filter(~messages_df.message_id.isin(invalid_ids))
    assert validate_history(valid_df, folder, strict=True).count() == valid_df.count()


def test_schema_report_counts_messages_per_schema(spark, data_dir):
    def format_type(dtype):
        if pa.types.is_timestamp(dtype):
            return dtype.unit + (f"@{dtype.tz}" if dtype.tz else "")
        type_names = {"double": "float64", "float": "float32", "int64": "integer"}
        return "text" if "string" in str(dtype) else type_names[str(dtype)]

    readable_messages = [
        {
            **m,
            "rows": len(t),
            "layout": ",".join(f"{f.name}:{format_type(f.type)}" for f in t.schema),
        }
        for m in brute.read_table_rows(data_dir, "tick_messages")
        if (t := brute.deserialize_payload(m["payload"])) is not None
    ]
    expected = [
        {
            "layout": layout,
            "message_count": len(group),
            "row_count": sum(m["rows"] for m in group),
            "first_seen": min(m["arrived_at"] for m in group),
            "last_seen": max(m["arrived_at"] for m in group),
        }
        for (layout,), group in brute.group_rows(readable_messages, "layout").items()
    ]
    assert_same_rows(messages.payload_schema_report(spark, data_dir), expected)


def test_aggregates_history_without_cutoff(spark, data_dir):
    expected = brute.compute_window_totals(
        brute.decode_ticks(brute.read_table_rows(data_dir, "tick_messages"))
    )
    assert_same_rows(messages.historical_tick_aggregator(spark, data_dir), expected)


def test_aggregates_ticks_from_both_brokers(spark, data_dir):
    all_messages = brute.read_table_rows(
        data_dir, "tick_messages"
    ) + brute.read_channel_messages(data_dir)
    expected = [
        {
            "symbol": symbol,
            "window_start": start,
            "topic_ticks": sum("message_id" in t for t in ticks),
            "channel_ticks": sum("frame_id" in t for t in ticks),
            "price_sum": brute.sum_or_none(t["price"] for t in ticks),
        }
        for (symbol, start), ticks in brute.group_by_window(
            brute.decode_ticks(all_messages)
        ).items()
    ]
    assert_same_rows(messages.both_brokers_window_totals(spark, data_dir), expected)


@pytest.mark.parametrize("broker", BROKER_NAMES)
def test_published_ticks_round_trip_in_order(spark, odd_dir, folder, broker):
    topic = publish_ticks(
        load_table(spark, odd_dir, "ticks"), Broker(spark, broker, folder=folder)
    )
    published = sorted(
        collect_rows(topic.history()), key=lambda message: message["offset_no"]
    )
    schema = pa.schema(
        {"symbol": "string", "timestamp": pa.timestamp("us"), "price": "f8"}
    )
    assert all(
        brute.deserialize_payload(m["payload"]).schema == schema for m in published
    )

    def add_row_numbers(ticks):
        return [
            {"n": n, **tick}
            for n, tick in enumerate(select_columns(ticks, "symbol", "ts", "price"))
        ]

    source_ticks = sorted(
        brute.read_table_rows(odd_dir, "ticks"),
        key=lambda t: (t["arrived_at"], t["tick_id"]),
    )
    assert_same_rows(
        add_row_numbers(brute.decode_ticks(published)), add_row_numbers(source_ticks)
    )


def test_republished_aggregates_are_standard_arrow_streams(spark, data_dir):
    saved_windows = brute.read_table_rows(data_dir, "saved_windows")
    published = collect_rows(messages.aggregate_republish(spark, data_dir))
    ts_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        dict(symbol="string", start=ts_type, end=ts_type, sum="f8", count="f8")
    )
    assert all(
        brute.deserialize_payload(m["payload"]).schema == schema for m in published
    )
    assert_same_rows(select_columns(published, *WINDOW_COLUMNS), saved_windows)
    assert_same_rows(
        select_columns(
            brute.aggregates_in(select_columns(published, "payload")), *WINDOW_COLUMNS
        ),
        saved_windows,
    )


def test_recovers_changelog_operations(spark, data_dir):
    rows = brute.aggregates_in(brute.read_table_rows(data_dir, "aggregate_messages"))
    rows.sort(key=lambda row: (row["received_at"], row["message_id"], row["row_no"]))
    for window_rows in brute.group_rows(
        rows, "run_id", "symbol", "window_start"
    ).values():
        versions = brute.group_rows(window_rows, "tick_count")
        for count, (first, *duplicates) in versions.items():
            first["op"] = "add"
            is_max_count = count == max(versions)
            for row in [
                row for row in duplicates if not is_max_count or row["delay"] >= 10000
            ][:1]:
                row["op"] = "expire" if is_max_count else "retract"
    for row in rows:
        row["hidden_stall"] = (
            row.setdefault("op", "repeat") == "add" and row["delay"] >= 10000
        )
    expected = select_columns(
        rows, "message_id", "row_no", "op", "delay", "hidden_stall"
    )
    assert_same_rows(messages.change_sign_recovery(spark, data_dir), expected)


def test_latency_export_round_trips_as_json_lines(spark, data_dir):
    columns = ("broker", "symbol", "delay", "window_end", "price_sum", "tick_count")
    records = select_columns(
        brute.read_table_rows(data_dir, "latency_records"), *columns
    )
    expected = [{**row, "window_end": row["window_end"].isoformat()} for row in records]
    exported = collect_rows(latency.latency_log_export(spark, data_dir))
    assert_same_rows(select_columns(exported, *columns), expected)
    for row in exported:
        parsed_line = json.loads(row["line_text"])
        assert list(parsed_line) == ["symbol", "delay", "window_end", "sum", "count"]
        assert list(map(repr, parsed_line.values())) == [
            repr(row[name]) for name in columns[1:]
        ]


def test_exports_nan_sum_without_quotes(spark, odd_dir):
    exported = collect_rows(
        latency.latency_log_export(spark, odd_dir).filter("isnan(price_sum)")
    )
    assert exported and all('"sum":NaN,' in row["line_text"] for row in exported)


def test_aggregates_history_with_custom_window_duration(spark, odd_dir, folder):
    window_duration = timedelta(hours=1)
    output_df = aggregate_history(
        load_table(spark, odd_dir, "tick_messages"), folder, window_duration
    )
    ticks = brute.decode_ticks(brute.read_table_rows(odd_dir, "tick_messages"))
    expected = {
        key: len(group)
        for key, group in brute.group_by_window(ticks, window_duration).items()
    }
    actual = brute.aggregates_in(collect_rows(output_df))
    assert {
        (row["symbol"], row["window_start"]): row["tick_count"] for row in actual
    } == expected
