"""Tests for reading on-disk Delta tables built from handwritten log and data files."""

import json
import math
from collections import Counter
from datetime import UTC, date, datetime
from statistics import median
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.odd_tables import TICK_LAKE_HEADER, timestamp_at, make_lake_header
from tickloom.folders import Location
from tickloom.jobs.compaction import FileSizes, compact, build_compaction_report
from tickloom.operators.profile import describe
from tickloom.sources.lake import UnsupportedTable, load_recorded_lake
from tickloom.sources.lake_folder import (
    stream_file_actions,
    open_lake,
    open_incremental_lake,
    read_delta,
)
from tickloom.streaming.lake_refresh import LakeWindows
from tickloom.streaming.runtime import Run

SCHEMA = {"price": "double", "venue": "string"}
# Price and partition value per file. Directory names and extensions are arbitrary or misleading.
FILES = {
    "top.parquet": (1.0, "x"),
    "ab/b c+%[1].parquet": (2.0, None),
    "venue=z/_d.bin": (3.0, "y"),
}
A, B, D = FILES


def make_file_action(action_type, path):
    partition = {"partitionValues": {"venue": FILES[path][1]}} if path in FILES else {}
    return json.dumps({action_type: {"path": quote(path, safe="/=+"), **partition}})


def checkpoint(root, version, *parts):
    """Write a Delta checkpoint with one part per list of JSON actions and return the file paths."""
    add_type = pa.struct(
        {"path": pa.string(), "partitionValues": pa.map_(pa.string(), pa.string())}
    )
    inferred_type = pa.array(
        [json.loads(line) | {"add": None} for lines in parts for line in lines]
    ).type
    row_type = pa.struct(
        [
            field.with_type(add_type) if field.name == "add" else field
            for field in inferred_type
        ]
    )
    files = []
    for part_number, lines in enumerate(parts, 1):
        part_suffix = f".{part_number:010d}.{len(parts):010d}" if len(parts) > 1 else ""
        files.append(
            root / "_delta_log" / f"{version:020d}.checkpoint{part_suffix}.parquet"
        )
        pq.write_table(
            pa.Table.from_struct_array(pa.array(map(json.loads, lines), row_type)),
            files[-1],
        )
    return files


def write_ticks(root, ticks_by_file):
    schema = pa.schema(
        {"symbol": "string", "ts": pa.timestamp("us", "UTC"), "price": "f8"}
    )
    for name, ticks in ticks_by_file.items():
        rows = [
            {
                "symbol": "a",
                "ts": None if s is None else timestamp_at(s),
                "price": price,
            }
            for s, price in ticks
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), root / name)


def commit(root, version, *lines):
    (root / "_delta_log" / f"{version:020d}.json").write_text("\n".join(lines) + "\n")


@pytest.fixture
def root(tmp_path):
    table_dir = tmp_path / "tick table"
    for name, (price, _) in FILES.items():
        (table_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"price": [price]}), table_dir / name)
    (table_dir / "never-committed.parquet").write_text("made-up damage")
    (table_dir / "_delta_log").mkdir()
    return table_dir


def test_snapshot_contains_active_files_for_each_version(spark, root):
    commit(root, 0, make_lake_header(SCHEMA, partitionColumns=["venue"]))
    commit(root, 1, make_file_action("add", A), make_file_action("add", B))
    commit(root, 2, make_file_action("remove", A), make_file_action("add", D))
    commit(
        root,
        3,
        make_file_action("add", A),
        make_file_action("remove", B),
        make_lake_header(SCHEMA | {"later": "long"}),
    )
    lake = open_lake(Location(spark, root))
    assert collect_sorted_tuples(lake.snapshot()) == [
        (A, 3, 1.0, "x", None),
        (D, 2, 3.0, "y", None),
    ]
    assert collect_sorted_tuples(read_delta(Location(spark, root), version=2)) == [
        (2.0, None),
        (3.0, "y"),
    ]
    assert collect_sorted_tuples(lake.read(version=0)) == []
    (root / D).unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        lake.read().collect()


@pytest.mark.parametrize("n_parts", [1, 2])
def test_reads_from_checkpoint_after_log_cleanup(spark, root, n_parts):
    lines = [
        *make_lake_header(SCHEMA).splitlines()[1:],
        make_file_action("add", B),
        make_file_action("remove", A),
    ]
    parts = checkpoint(root, 10, *(lines[part::n_parts] for part in range(n_parts)))
    assert collect_sorted_tuples(open_lake(Location(spark, root)).read()) == [
        (2.0, None)
    ]
    commit(root, 7, make_file_action("add", A))
    commit(root, 11, make_file_action("add", D))
    lake = open_lake(Location(spark, root))
    assert collect_sorted_tuples(lake.read()) == [(2.0, None), (3.0, "y")]
    with pytest.raises(UnsupportedTable, match="for this version"):
        lake.read(version=9)
    parts[-1].unlink()
    with pytest.raises(UnsupportedTable, match="no checkpoint"):
        open_lake(Location(spark, root))


def test_rejects_log_with_missing_version(spark, root):
    commit(root, 0, make_lake_header(SCHEMA))
    commit(root, 2, make_file_action("add", A))
    with pytest.raises(UnsupportedTable, match="missing"):
        open_lake(Location(spark, root))


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ({"protocol": {"minReaderVersion": 2}}, "columnMapping"),
        (
            {
                "protocol": {
                    "minReaderVersion": 3,
                    "readerFeatures": ["deletionVectors"],
                }
            },
            "deletion",
        ),
        ({"protocol": {"minReaderVersion": 4}}, "version 4"),
        ({"add": {"path": "../elsewhere.parquet"}}, "outside"),
    ],
)
def test_batch_read_rejects_unsupported_tables(spark, root, line, reason):
    commit(root, 0, make_lake_header(SCHEMA), make_file_action("add", A))
    commit(root, 1, json.dumps(line))
    with pytest.raises(UnsupportedTable, match=reason):
        open_lake(Location(spark, root)).read()


def test_streaming_read_rejects_unsupported_table(spark, root, folder):
    commit(root, 0, make_lake_header(SCHEMA, protocol={"minReaderVersion": 2}))
    with pytest.raises(UnsupportedTable, match="columnMapping"):
        stream_file_actions(Location(spark, root), folder / "run")


@pytest.mark.parametrize("is_cleaned", [False, True])
def test_window_totals_refresh_incrementally_and_drop_removed_nan(
    spark, root, folder, is_cleaned
):
    write_ticks(
        root,
        {
            "x.parquet": [(0, 0.1), (1, 2.0)],
            "y z.parquet": [(0, math.nan), (7200, 5.0)],
        },
    )
    initial_actions = [
        *TICK_LAKE_HEADER.splitlines()[1:],
        make_file_action("add", "x.parquet"),
    ]
    if is_cleaned:
        checkpoint(root, 0, initial_actions[:1], initial_actions[1:])
    else:
        commit(root, 0, *initial_actions)
    commit(root, 1, make_file_action("add", "y z.parquet"))
    table = Location(spark, root)
    run_config = Run(folder / "run")
    windows = LakeWindows(folder / "windows", open_lake(table).scan)
    windows.follow(stream_file_actions(table, run_config.checkpoint), run_config).wait()
    assert collect_sorted_tuples(windows.read(), "tick_count") == [(1,), (1,), (2,)]
    checkpoint(root, 1, [*initial_actions, make_file_action("add", "y z.parquet")])
    commit(root, 2, make_file_action("remove", "y z.parquet"))
    windows.follow(stream_file_actions(table, run_config.checkpoint), run_config).wait()
    assert collect_sorted_tuples(windows.read()) == [
        ("a", timestamp_at(0), 0.1, 1),
        ("a", timestamp_at(1), 2.0, 1),
    ]


def test_compaction_commits_atomically_and_preserves_rows(spark, root, monkeypatch):
    write_ticks(
        root,
        {
            A: [(0, 1.0), (0, 1.0), (None, None)],
            B: [(0, math.nan), (9e4, 2.0)],
            D: [(0, 3.0)] * 4,
        },
    )
    schema = {"symbol": "string", "ts": "timestamp", **SCHEMA}
    commit(
        root,
        0,
        make_lake_header(schema, partitionColumns=["venue"]),
        *(make_file_action("add", f) for f in FILES),
    )
    table = Location(spark, root)
    size_limits = FileSizes(small=4, largest=10)
    original_rows = collect_rows(read_delta(table))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        compact(open_lake(table), table, size_limits)
    assert compact(open_lake(table), table, size_limits) == 1

    lines = (root / "_delta_log" / f"{1:020d}.json").read_text().splitlines()
    _, *actions = (json.loads(line).popitem() for line in lines)
    assert sorted(
        file["path"] for action_type, file in actions if action_type == "remove"
    ) == [
        quote(B, safe="/+"),
        A,
    ]
    assert [file["dataChange"] for _, file in actions] == [False] * 6
    assert all(
        file["size"] == (root / file["path"]).stat().st_size
        for action_type, file in actions
        if action_type == "add"
    )
    for version in (0, 1):
        assert_same_rows(read_delta(table, version), original_rows)


def test_compaction_report_matches_brute_force_counts(spark, odd_dir, folder):
    lake = load_recorded_lake(spark, odd_dir)
    rows = [
        row | {"day": row["ts"] and row["ts"].date()}
        for row in collect_rows(lake.snapshot())
    ]
    rows_per_file = Counter(row["file_path"] for row in rows)
    size_limits = FileSizes(small=int(median(rows_per_file.values())), largest=25)
    version = compact(lake, folder, size_limits)
    report = {
        r["tick_date"]: r
        for r in collect_rows(
            build_compaction_report(
                lake.continued_by(open_incremental_lake(folder)), version
            )
        )
    }
    assert set(report) == {row["day"] for row in rows}
    for (day,), ticks in brute.group_rows(rows, "day").items():
        rewritten_tick_paths = [
            t["file_path"]
            for t in ticks
            if rows_per_file[t["file_path"]] < size_limits.small
        ]
        actual = report[day]
        assert (
            actual["tick_count"],
            actual["rewritten_ticks"],
            actual["replaced_files"],
        ) == (len(ticks), len(rewritten_tick_paths), len(set(rewritten_tick_paths)))
        assert actual["largest_file"] <= 25 and actual["new_files"] <= math.ceil(
            4 * len(rewritten_tick_paths) / 25
        )
    assert max(row["new_files"] for row in report.values()) > 1


def test_profile_computes_statistics_by_column_type(spark):
    schema = "`a.b` int, day date, flag boolean, blob binary, nothing double"
    df = spark.createDataFrame([(5, date(1969, 12, 31), True, b"x", None)], schema)
    stats = {
        (row.pop("column_name"), row.pop("statistic")): {
            v for v in row.values() if v is not None
        }
        for row in collect_rows(describe(df))
    }
    assert (stats["a.b", "50%"], stats["a.b", "std"], stats["flag", "mean"]) == (
        {5},
        set(),
        {1},
    )
    assert (
        stats["day", "mean"]
        == stats["day", "75%"]
        == {datetime(1969, 12, 31, tzinfo=UTC)}
    )
    assert (stats["nothing", "null_count"], stats["nothing", "25%"]) == ({1}, set())
    assert {statistic for name, statistic in stats if name == "blob"} == {
        "count",
        "null_count",
    }
