"""Test micro-batch quarantining with synthetic valid and corrupt messages."""

import pytest

from tests.compare import collect_sorted_tuples
from tests.odd_tables import timestamp_at, make_tick_payload
from tickloom.functions.payloads import TICK_WIRE_SCHEMA
from tickloom.operators.messages import parse_messages, explode_ticks
from tickloom.sources.quarantine import Quarantine

VALID_PAYLOAD = make_tick_payload(("a", timestamp_at(0), 1.0), (None, None, None))


@pytest.mark.parametrize(
    ("payloads", "n_ticks", "reasons"),
    [
        (
            [VALID_PAYLOAD, VALID_PAYLOAD, None, b"", b"not arrow"],
            4,
            ["empty", "empty", "unreadable"],
        ),
        ([VALID_PAYLOAD], 2, []),
        ([], 0, []),
    ],
    ids=["odd", "good", "empty"],
)
def test_screen_decodes_messages_once_on_context_entry(
    spark, folder, payloads, n_ticks, reasons
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload binary"
    )
    parsed_df = parse_messages(
        messages_df.mapInArrow(count_rows, messages_df.schema), TICK_WIRE_SCHEMA
    )
    quarantine = Quarantine(folder)
    with quarantine.screen(parsed_df, "batch"):
        assert rows_read.value == len(payloads)
        assert explode_ticks(parsed_df).count() == n_ticks
    assert rows_read.value == len(payloads)
    assert collect_sorted_tuples(quarantine.read(), "status") == [
        (reason,) for reason in reasons
    ]
