"""Test the arguments passed to subscriber callbacks, using synthetic change records."""

import pyarrow as pa

from tests.odd_tables import timestamp_at
from tickloom.streaming.subscription import WindowRow, deliver_changes


def test_deliver_changes_reuses_objects_for_equal_timestamps():
    changes = [
        (
            None,
            timestamp_at(1),
            timestamp_at(2),
            None,
            1,
            "add",
            timestamp_at(101),
            True,
        ),
        ("a", timestamp_at(0), timestamp_at(1), 2.0, 1, "add", timestamp_at(100), True),
        (
            "a",
            timestamp_at(0),
            timestamp_at(1),
            2.0,
            1,
            "expire",
            timestamp_at(101),
            False,
        ),
    ]
    columns = [*WindowRow._fields, "commit_at", "is_addition"]
    batch = pa.record_batch(list(zip(*changes, strict=True)), columns)
    calls = []
    deliver_changes([batch[:0], batch], lambda *args: calls.append(args))

    assert calls == [(change[:2], change[:6], *change[6:]) for change in changes]
    _, rows, commit_times, _ = zip(*calls, strict=True)
    assert rows[1].window_start is rows[2].window_start
    assert commit_times[0] is commit_times[2]
