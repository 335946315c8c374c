"""Compact a tick table's small files by day, in a single commit that leaves the data unchanged."""

import json
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    from_json,
    ifnull,
    lit,
    map_entries,
    map_from_entries,
    md5,
    pmod,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_json,
    unix_millis,
    when,
    xxhash64,
)

from tickloom.folders import Location, ManagedFolder
from tickloom.functions.time import utc_date
from tickloom.operators.joins import (
    materialise_lookup,
    broadcast_if_small,
    join_null_safe,
)
from tickloom.operators.windows import tick_totals
from tickloom.sources.lake import Lake, check_writable, get_live_files, table_schema
from tickloom.sources.lake_folder import get_commit_path
from tickloom.workspace import cut_lineage, materialize

# Hash partitioning fills files unevenly, so target a size below the limit.
_TARGET_FILL_RATIO = 0.8
_MAP_ENTRIES_TYPE = "array<struct<key string, value string>>"


@dataclass(frozen=True)
class FileSizes:
    """Files with fewer than `small` rows are compacted into files of at most `largest` rows."""

    small: int = 1000
    largest: int = 100_000


DEFAULT_SIZE_LIMITS = FileSizes()


def compact(lake: Lake, root: Location, limits: FileSizes = DEFAULT_SIZE_LIMITS) -> int:
    """Write compacted files under `root`, commit them to its log, and return the new version.

    No files are deleted, so earlier versions stay readable. The commit is an atomic rename: an
    interrupted run leaves the table unchanged, and a run fails if another writer commits first.
    """
    check_writable(lake.commits)
    read_version = lake.latest_version()
    files = cut_lineage(get_live_files(lake.actions, read_version))
    partition = to_json(array_sort(map_entries("partition_values"))).alias("_partition")
    schema = table_schema(lake.commits, read_version)
    rows = lake.scan(files.select("file_path", partition, "partition_values"), schema)
    row_counts = rows.groupBy("file_path").count()
    small_files = files.join(
        row_counts.filter(col("count") >= limits.small), "file_path", "left_anti"
    )
    small_files = cut_lineage(small_files.select("file_path"))
    group_key = concat(lit("b"), md5(to_json(struct(utc_date("ts"), "_partition"))))
    rows_to_rewrite = rows.join(
        broadcast_if_small(small_files), "file_path"
    ).withColumn("bundle", group_key)
    added_files = _rewrite(
        materialize(rows_to_rewrite, "small-files"),
        schema.names,
        ManagedFolder(root, "compacted"),
        limits,
    )
    _commit(root, read_version + 1, small_files, added_files)
    return read_version + 1


def build_compaction_report(lake: Lake, version: int) -> DataFrame:
    """Return table totals and rewrite metrics per `tick_date` for the compaction at `version`."""
    schema = table_schema(lake.commits, version)
    tick_date = utc_date("ts").alias("tick_date")
    files_after, files_before = (
        get_live_files(lake.actions, v) for v in (version, version - 1)
    )
    replaced_rows = lake.scan(
        cut_lineage(files_before.join(files_after, "file_path", "left_anti")), schema
    )
    replaced_counts = replaced_rows.groupBy(tick_date).agg(
        count_distinct("file_path").alias("replaced_files")
    )
    rewritten_count = when(col("added_version") == version, col("tick_count"))
    daily_totals = (
        lake.snapshot(version)
        .groupBy(tick_date, "file_path", "added_version")
        .agg(*tick_totals())
        .groupBy("tick_date")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("price_sum").alias("price_sum"),
            F.sum(rewritten_count).alias("rewritten_ticks"),
            count(rewritten_count).alias("new_files"),
            F.max(rewritten_count).alias("largest_file"),
        )
    )
    metric_columns = ["rewritten_ticks", "replaced_files", "new_files", "largest_file"]
    joined = join_null_safe(
        daily_totals, replaced_counts, ["tick_date"], "left"
    ).fillna(0, metric_columns)
    return joined.select("tick_date", "tick_count", "price_sum", *metric_columns)


def _rewrite(
    rows: DataFrame, columns: list[str], folder: ManagedFolder, limits: FileSizes
) -> DataFrame:
    """Rewrite each compaction group and return metadata for the new files.

    A group (`bundle`) is one day of one partition, and is written with one task per planned file.
    """
    n_files = ceil(count("*") / (_TARGET_FILL_RATIO * limits.largest))
    groups = materialise_lookup(
        rows.groupBy("bundle", "_partition").agg(n_files.alias("_files"))
    )
    repartitioned = rows.join(groups.drop("_partition"), "bundle").repartition(
        "bundle", pmod(xxhash64("file_path"), "_files")
    )
    writer = repartitioned.select("bundle", *columns).write.option(
        "maxRecordsPerFile", limits.largest
    )
    writer.parquet(folder.path, partitionBy="bundle")
    file_listing = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    )
    new_files = file_listing.select(
        regexp_extract("path", r"/bundle=(\w+)/[^/]+$", 1).alias("bundle"),
        substring_index("path", "/", -3).alias("file_path"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modificationTime"),
    )
    partition_values = map_from_entries(
        from_json(ifnull("_partition", lit("[]")), _MAP_ENTRIES_TYPE)
    )
    return new_files.join(groups, "bundle").withColumn(
        "partitionValues", partition_values
    )


def _commit(root: Location, version: int, removed: DataFrame, added: DataFrame) -> None:
    """Write a commit with one action per removed or added file.

    The protocol requires a single commit file, so all actions stream through one task.
    """
    now = time.time_ns() // 10**6

    def to_action_json(action_type: str, *fields: Column | str) -> Column:
        action = struct(
            _percent_encode_path("file_path").alias("path"),
            *fields,
            lit(False).alias("dataChange"),
        )
        return to_json(struct(action.alias(action_type)))

    header = {
        "commitInfo": {
            "timestamp": now,
            "operation": "OPTIMIZE",
            "readVersion": version - 1,
        }
    }
    lines = (
        root.spark.range(1)
        .select(lit(json.dumps(header)))
        .union(
            removed.select(
                to_action_json("remove", lit(now).alias("deletionTimestamp"))
            )
        )
        .union(
            added.select(
                to_action_json("add", "partitionValues", "size", "modificationTime")
            )
        )
    )
    staging_dir = ManagedFolder(root, "_commit")
    lines.coalesce(1).write.text(staging_dir.path)
    (staging_dir / staging_dir.names("part-")[0]).move_to(
        get_commit_path(root, version)
    )
    staging_dir.discard()


def _percent_encode_path(path_column: str) -> Column:
    """Percent-encode characters that are not allowed in a URI path."""
    escaped = col(path_column)
    for character in '% "#<>?[\\]^`{|}':
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    return escaped
