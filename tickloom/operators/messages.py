"""Decode batch or streaming messages into rows, and encode rows as messages."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.payloads import (
    AGGREGATE_WIRE_SCHEMA,
    CHANGE_WIRE_SCHEMA,
    OK,
    TICK_WIRE_SCHEMA,
    decode_payload,
    encode_messages,
    encode_row,
    describe_payload,
)
from tickloom.functions.time import floor_div
from tickloom.operators.running import WindowFrame, running_count, scan_balanced
from tickloom.operators.slicing import count_and_plan_slices, repartition_by_keys
from tickloom.operators.windows import WINDOW_COLUMNS
from tickloom.settings import TICKS_PER_MESSAGE

TICK_COLUMNS = ("symbol", "ts", "price")
MESSAGES_PER_BUNDLE = 1024


def parse_messages(
    messages: DataFrame, wire_schema: pa.Schema, strict: bool = False
) -> DataFrame:
    """Add each message's `status` and decoded `rows`. Only invalid messages keep their `payload`.

    With `strict`, the job fails on the first invalid message instead.
    """
    parsed = messages.withColumn("_decoded", decode_payload("payload", wire_schema))
    parsed = parsed.select(*messages.columns, "_decoded.*")
    if strict:
        error_context = to_json(
            struct("status", *(c for c in messages.columns if c != "payload"))
        )
        assertion = assert_true(
            col("status") == OK, concat(lit("bad message: "), error_context)
        )
        parsed = parsed.filter(assertion.isNull())
    return parsed.withColumn("payload", when(col("status") != OK, col("payload")))


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return fully or partially invalid messages, with `status` as the rejection reason."""
    return parsed.filter(col("status") != OK).drop("rows")


def explode_ticks(parsed: DataFrame) -> DataFrame:
    """Return one row per tick, with the message columns, `tick_no`, `symbol`, `ts` and `price`."""
    return _explode_rows(
        parsed, "tick_no", dict(zip(TICK_WIRE_SCHEMA.names, TICK_COLUMNS, strict=True))
    )


def explode_aggregates(parsed: DataFrame) -> DataFrame:
    """Return one row per aggregate, with the message columns, `row_no`, window and totals."""
    return _explode_rows(
        parsed,
        "row_no",
        dict(zip(AGGREGATE_WIRE_SCHEMA.names, WINDOW_COLUMNS, strict=True)),
    )


def decode_ticks(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode the ticks from all valid messages in a batch or streaming DataFrame."""
    return explode_ticks(parse_messages(messages, TICK_WIRE_SCHEMA, strict))


def decode_aggregates(
    messages: DataFrame, strict: bool = False, signed: bool = False
) -> DataFrame:
    """Decode aggregate messages. With `signed`, read them as a changelog with an `op` column."""
    wire_schema = CHANGE_WIRE_SCHEMA if signed else AGGREGATE_WIRE_SCHEMA
    return explode_aggregates(parse_messages(messages, wire_schema, strict))


def summarise_tick_validation(parsed: DataFrame) -> DataFrame:
    """Replace each message's ticks with a total count and a count of ticks with null fields."""

    def is_incomplete(tick: Column) -> Column:
        return (
            tick["symbol"].isNull()
            | tick["timestamp"].isNull()
            | tick["price"].isNull()
        )

    counts = {
        "tick_count": array_size("rows").cast("long"),
        "incomplete_ticks": array_size(F.filter("rows", is_incomplete)).cast("long"),
    }
    return parsed.withColumns(counts).drop("rows")


def summarise_payload_schemas(messages: DataFrame) -> DataFrame:
    """Return each schema found in readable payloads, with counts and first and last seen times."""
    return (
        messages.select("arrived_at", describe_payload("payload").alias("found"))
        .select("arrived_at", "found.*")
        .filter(col("layout").isNotNull())
        .groupBy("layout")
        .agg(
            count("*").alias("message_count"),
            F.sum("row_count").alias("row_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def encode_aggregates(windows: DataFrame) -> DataFrame:
    """Encode each window as one `payload`."""
    return windows.select(aggregate_payload())


def aggregate_payload(signed: bool = False) -> Column:
    """Build the encoded `payload` column for a window. With `signed`, include the row's `op`."""
    wire_schema, op_columns = (
        (CHANGE_WIRE_SCHEMA, ["op"]) if signed else (AGGREGATE_WIRE_SCHEMA, [])
    )
    return encode_row(wire_schema, *WINDOW_COLUMNS, *op_columns).alias("payload")


def pack_ticks(
    ticks: DataFrame,
    order: Sequence[str] = ("arrived_at", "tick_id"),
    size: int = TICKS_PER_MESSAGE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Batch ticks, sorted by `order`, into messages of up to `size` ticks.

    Each message has a zero-based `message_no`, a `payload` and its maximum tick time as `latest`.
    With `within`, ticks are grouped by those columns and each group is batched and numbered
    independently.
    """
    projected = ticks.select(*dict.fromkeys([*within, *order, *TICK_COLUMNS]))
    n_ticks, slice_plan = count_and_plan_slices(projected, within, order)
    numbered = scan_balanced(
        projected,
        within,
        order,
        row_count=n_ticks,
        slicing=slice_plan,
        place=running_count(WindowFrame.BEFORE),
    )
    numbered = numbered.select(
        *within, *TICK_COLUMNS, coalesce("place", lit(0)).alias("place")
    )
    schema = StructType([ticks.schema[name] for name in within])

    def encode_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("place")
        first_ticks = bundle.take(np.arange(0, len(bundle), size))
        payloads = encode_messages(TICK_WIRE_SCHEMA, bundle.select(TICK_COLUMNS), size)
        message_numbers = pc.divide(first_ticks["place"], size)
        group_columns = {name: first_ticks[name] for name in within}
        latest = _max_time_per_message(bundle["ts"], size)
        return pa.table(
            {
                **group_columns,
                "message_no": message_numbers,
                "payload": payloads,
                "latest": latest,
            }
        )

    bundles = numbered.withColumn(
        "bundle", floor_div(col("place"), size * MESSAGES_PER_BUNDLE)
    )
    bundles = repartition_by_keys(bundles, [*within, "bundle"], n_ticks)
    return bundles.groupBy(*within, "bundle").applyInArrow(
        encode_bundle,
        schema.add("message_no", "long")
        .add("payload", "binary")
        .add("latest", "timestamp"),
    )


def _max_time_per_message(timestamps: pa.ChunkedArray, size: int) -> pa.Array:
    null_sentinel = np.iinfo(np.int64).min
    micros = timestamps.cast(pa.int64()).fill_null(null_sentinel).to_numpy()
    max_micros = np.maximum.reduceat(micros, np.arange(0, len(micros), size))
    return pa.array(
        max_micros, pa.timestamp("us", "UTC"), mask=max_micros == null_sentinel
    )


def _explode_rows(
    parsed: DataFrame, position_column: str, aliases: dict[str, str]
) -> DataFrame:
    passthrough_columns = [
        f"`{name}`"
        for name in parsed.columns
        if name not in ("payload", "status", "rows")
    ]
    wire_names = parsed.schema["rows"].dataType.elementType.names
    fields = [f"_row.`{name}` AS `{aliases.get(name, name)}`" for name in wire_names]
    exploded = parsed.selectExpr(
        *passthrough_columns, f"posexplode(rows) AS ({position_column}, _row)"
    )
    return exploded.selectExpr(*passthrough_columns, position_column, *fields)
