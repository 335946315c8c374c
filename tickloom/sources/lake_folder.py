"""Open a Delta table's folder as a `Lake`, with or without the Delta connector.

The log layout follows Armbrust et al. (VLDB 2020): numbered JSON commits in `_delta_log`, and
single-part or multi-part Parquet checkpoints that cover all commits up to their version.
"""

import json
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaClass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    lit,
    regexp_extract,
    replace,
    struct,
    substring,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tickloom.folders import Location
from tickloom.sources.lake import (
    FILE_ACTION_SCHEMA,
    HEADER_SCHEMA,
    Lake,
    UnsupportedTable,
    table_schema,
)
from tickloom.sources.parquet_files import read_parquet_files

LOG_FOLDER = "_delta_log"
_VERSION_DIGITS = 20
_COMMIT_FILES = "[0-9]" * _VERSION_DIGITS + ".json"
_LOG_FILE = r"/(\d{20})\.(json|checkpoint(?:\.\d{10}\.(\d{10}))?\.parquet)$"


class Checkpoint(NamedTuple):
    """A log checkpoint at `version`, stored in `parts` numbered files, or a single file if 0."""

    version: int
    parts: int

    def file_name(self, part: int | None = None) -> str:
        """Return the file name of `part` (1-based), or a glob for all parts if omitted."""
        part_pattern = f"{part:010d}" if part else "*"
        part_suffix = f".{part_pattern}.{self.parts:010d}" if self.parts else ""
        return f"{self.version:0{_VERSION_DIGITS}d}.checkpoint{part_suffix}.parquet"


# Sentinel for a log that retains all its commits and needs no starting checkpoint.
_NO_CHECKPOINT = Checkpoint(-1, 0)


def get_commit_path(root: Location, version: int) -> Location:
    return root / f"{LOG_FOLDER}/{version:0{_VERSION_DIGITS}d}.json"


def read_delta(root: Location, version: int | None = None) -> DataFrame:
    """Read the table, using the Delta connector if it is available in the session."""
    if not isinstance(root.spark._jvm.io.delta.tables.DeltaTable, JavaClass):
        return open_lake(root).read(version)
    options = {} if version is None else {"versionAsOf": version}
    return root.spark.read.format("delta").options(**options).load(root.path)


def open_lake(root: Location) -> Lake:
    """Open the table at `root`, resolving files and partition values from the log alone."""
    log_dir = root / LOG_FOLDER
    return _build_lake(root, _read_log_lines(log_dir, _find_start_checkpoint(log_dir)))


def open_incremental_lake(root: Location) -> Lake:
    """Open the commits and files that extend a table whose earlier history is stored elsewhere."""
    return _build_lake(root, _read_log_lines(root / LOG_FOLDER, _NO_CHECKPOINT))


def stream_file_actions(root: Location, stream_checkpoint_dir: Location) -> DataFrame:
    """Stream the table's file actions, starting from a log checkpoint if early commits are gone.

    The starting point is saved in the consuming job's `stream_checkpoint_dir`, so that it stays
    the same after further log cleanup. The protocol is validated on every start.
    """
    table_schema(open_lake(root).commits)
    log_dir = root / LOG_FOLDER
    start_file = stream_checkpoint_dir / "log-start"
    if not start_file.exists():
        start_file.write_text(json.dumps(_find_start_checkpoint(log_dir)))
    return _extract_file_action_lines(
        _read_log_lines(
            log_dir, Checkpoint(*json.loads(start_file.read_text())), streaming=True
        )
    )


def _build_lake(root: Location, lines: DataFrame) -> Lake:
    return Lake(
        commits=lines.filter(_action_file_path().isNull()).withColumnRenamed(
            "line", "header_json"
        ),
        actions=_extract_file_action_lines(lines),
        scan=partial(_scan, root),
    )


def _find_start_checkpoint(log_dir: Location) -> Checkpoint:
    """Find the earliest complete checkpoint after which no commit is missing."""
    if not log_dir.exists():
        raise FileNotFoundError(f"no commit log at {log_dir.path}")
    version, file_type, parts = (
        regexp_extract("path", _LOG_FILE, group) for group in (1, 2, 3)
    )
    files = (
        log_dir.spark.read.format("binaryFile")
        .load(log_dir.path)
        .filter(file_type != "")
    )
    files = files.select(
        version.cast("long").alias("version"),
        (file_type == "json").alias("is_commit"),
        coalesce(parts.try_cast("int"), lit(0)).alias("parts"),
    )
    commits = files.filter("is_commit")
    expected_versions = files.select(
        explode(array("version", col("version") - 1)).alias("version")
    )
    last_missing = (
        expected_versions.join(commits, "version", "left_anti")
        .agg(F.max("version"))
        .first()[0]
    )
    if last_missing == _NO_CHECKPOINT.version:
        return _NO_CHECKPOINT
    checkpoints = files.filter(
        ~col("is_commit") & (col("version") >= lit(last_missing))
    )
    complete_checkpoints = (
        checkpoints.groupBy("version", "parts")
        .count()
        .filter("count = greatest(parts, 1)")
    )
    start = complete_checkpoints.agg(F.min(struct("version", "parts"))).first()[0]
    if start is None:
        raise UnsupportedTable(
            "commits are missing, and no checkpoint with all parts covers them"
        )
    return Checkpoint(*start)


def _read_log_lines(
    log_dir: Location, start: Checkpoint, streaming: bool = False
) -> DataFrame:
    """Read the actions in the `start` checkpoint and all subsequent commits."""

    def create_reader():
        return log_dir.spark.readStream if streaming else log_dir.spark.read

    commits = _to_log_lines(
        create_reader().text(log_dir.path, pathGlobFilter=_COMMIT_FILES), col("value")
    )
    if start == _NO_CHECKPOINT:
        return commits
    checkpoint = create_reader().schema(f"{FILE_ACTION_SCHEMA}, {HEADER_SCHEMA}")
    checkpoint = checkpoint.parquet(
        log_dir.path, pathGlobFilter=start.file_name()
    ).filter("remove IS NULL")
    later_commits = commits.filter(col("version_no") > start.version)
    return _to_log_lines(checkpoint, to_json(struct("*"))).union(later_commits)


def _to_log_lines(log_files: DataFrame, line: Column) -> DataFrame:
    return log_files.select(
        substring("_metadata.file_name", 1, _VERSION_DIGITS)
        .cast("long")
        .alias("version_no"),
        col("_metadata.file_modification_time").alias("committed_at"),
        line.alias("line"),
    )


def _action_file_path() -> Column:
    action = from_json("line", FILE_ACTION_SCHEMA)
    return coalesce(action["add"]["path"], action["remove"]["path"])


def _extract_file_action_lines(lines: DataFrame) -> DataFrame:
    """Extract file actions, keeping only the fields a scan needs and URL-decoding the path."""
    add_action = from_json("line", FILE_ACTION_SCHEMA)["add"]
    # A plus sign is literal in a path, so escape it to stop it being decoded as a space.
    path = url_decode(replace(_action_file_path(), lit("+"), lit("%2B")))
    file = struct(
        path.alias("path"), add_action["partitionValues"].alias("partitionValues")
    )
    action = to_json(
        create_map(when(add_action.isNotNull(), "add").otherwise("remove"), file)
    )
    return lines.filter(_action_file_path().isNotNull()).select(
        "version_no", action.alias("action_json")
    )


def _scan(root: Location, files: DataFrame, schema: StructType) -> DataFrame:
    if not files.filter(
        col("file_path").rlike(r"^(/|[A-Za-z][\w+.-]*:/)|(^|/)\.\./")
    ).isEmpty():
        raise UnsupportedTable("the log names files outside the table's folder")
    return read_parquet_files(root, files, schema)
