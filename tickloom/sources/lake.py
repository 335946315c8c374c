"""Read a table with a Delta transaction log, at its latest version or an earlier one.

The log is processed as DataFrames, so it can reference any number of files.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    lit,
    max_by,
    pmod,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.tables import empty_table, load_table
from tickloom.workspace import cut_lineage, side_by_side, create_work_folder

FILE_ACTION_SCHEMA = "add struct<path string, partitionValues map<string, string>>, remove struct<path string>"
HEADER_SCHEMA = (
    "protocol struct<minReaderVersion bigint, readerFeatures array<string>, "
    "writerFeatures array<string>>, "
    "metaData struct<schemaString string>, commitInfo struct<operation string>"
)
# Reader features that need no special handling in a plain Parquet scan.
SUPPORTED_FEATURES = {"timestampNtz", "vacuumProtocolCheck"}
# Writer features that a commit which only moves rows between files can't violate.
SUPPORTED_WRITER_FEATURES = SUPPORTED_FEATURES | {
    "appendOnly",
    "changeDataFeed",
    "checkConstraints",
    "generatedColumns",
    "identityColumns",
    "invariants",
}
ROWS_PER_BUCKET = 2**16
MAX_BUCKETS = 2**16

# Takes a materialized or cached file list (`file_path`, `partition_values`) and a schema. Returns
# the rows of exactly those files, prefixed with the file list's columns except `partition_values`.
Scan = Callable[[DataFrame, StructType], DataFrame]


class UnsupportedTable(Exception):
    """The table can't be read correctly from its log and plain Parquet files."""


def parse_file_actions(actions: DataFrame) -> DataFrame:
    """Parse each file action into `version_no`, `file_path`, `is_add` and `partition_values`."""
    parsed = actions.withColumn("it", from_json("action_json", FILE_ACTION_SCHEMA))
    return parsed.select(
        "version_no",
        coalesce("it.add.path", "it.remove.path").alias("file_path"),
        col("it.add.path").isNotNull().alias("is_add"),
        col("it.add.partitionValues").alias("partition_values"),
    )


def added_version(max_version: int | None = None) -> Column:
    """Aggregate a file's actions into the version that added it, or null if it isn't live."""
    version = col("version_no")
    visible_version = (
        version if max_version is None else when(version <= max_version, version)
    )
    last_add_version = F.max(when(col("is_add"), visible_version))
    return when(last_add_version == F.max(visible_version), last_add_version)


def get_file_states(actions: DataFrame, version: int | None = None) -> DataFrame:
    """Return each file's `partition_values` and, if live, `added_version` from parsed actions."""
    visible_actions = (
        actions if version is None else actions.filter(col("version_no") <= version)
    )
    return visible_actions.groupBy("file_path").agg(
        added_version().alias("added_version"), _latest_partition_values()
    )


def get_live_files(actions: DataFrame, version: int | None = None) -> DataFrame:
    """Return the `get_file_states` rows for files whose latest action is an add."""
    return get_file_states(parse_file_actions(actions), version).dropna(
        subset="added_version"
    )


@dataclass(frozen=True)
class Lake:
    """A table defined by its log's `commits` and file `actions`, and a file `scan` function."""

    commits: DataFrame
    actions: DataFrame
    scan: Scan

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Read the table with `file_path` and `added_version`, at `version` or the latest."""
        return self._rows_of(get_live_files(self.actions, version), version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot without the file metadata columns."""
        return self.snapshot(version).drop("file_path", "added_version")

    def latest_version(self) -> int:
        return self.commits.agg(F.max("version_no")).first()[0]

    def continued_by(self, incremental_lake: Lake) -> Lake:
        """Return this table extended with the commits and added files of `incremental_lake`."""

        def scan(files: DataFrame, schema: StructType) -> DataFrame:
            add_actions = parse_file_actions(incremental_lake.actions).filter("is_add")
            base_files, new_files = (
                files.join(add_actions, "file_path", how)
                for how in ("left_anti", "left_semi")
            )
            return self.scan(base_files, schema).unionByName(
                incremental_lake.scan(new_files, schema)
            )

        actions = self.actions.unionByName(
            incremental_lake.actions, allowMissingColumns=True
        )
        return Lake(self.commits.unionByName(incremental_lake.commits), actions, scan)

    def version_at(self, timestamp: Column) -> int:
        """Return the last version committed at or before `timestamp`, or -1 (the empty table)."""
        visible_commits = self.commits.filter(col("committed_at") <= timestamp)
        return visible_commits.agg(coalesce(F.max("version_no"), lit(-1))).first()[0]

    def compare_with(self, version: int) -> DataFrame:
        """Compare tick count and price sum per symbol at `version` and the latest, in one scan."""
        is_old, is_new = col("is_old"), col("is_new")
        added_versions = {"is_old": added_version(version), "is_new": added_version()}
        files = parse_file_actions(self.actions).groupBy("file_path")
        live_flags = (
            expr.isNotNull().alias(name) for name, expr in added_versions.items()
        )
        files = files.agg(*live_flags, _latest_partition_values())
        return (
            self._rows_of(files.filter(is_old | is_new))
            .groupBy("symbol")
            .agg(
                count_if(is_old).alias("old_ticks"),
                count_if(is_new).alias("new_ticks"),
                F.sum(when(is_old, col("price"))).alias("old_price_sum"),
                F.sum(when(is_new, col("price"))).alias("new_price_sum"),
            )
        )

    def _rows_of(self, files: DataFrame, version: int | None = None) -> DataFrame:
        read_schema = partial(table_schema, self.commits, version)
        schema, materialized_files = side_by_side(
            files.sparkSession, read_schema, partial(cut_lineage, files)
        )
        return self.scan(materialized_files, schema)


def load_recorded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Load a `Lake` whose log and file contents are recorded as three tables in `data_dir`."""
    return Lake(
        commits=load_table(spark, data_dir, "lake_commits"),
        actions=load_table(spark, data_dir, "lake_actions"),
        scan=partial(_select_file_rows, load_table(spark, data_dir, "lake_rows")),
    )


def build_bucketed_scan(
    rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> Scan:
    """Write rows once, hash-partitioned by `file_path`, and return a scan that prunes buckets."""
    spark = rows.sparkSession
    folder = create_work_folder(rows.sparkSession, "lake-buckets")
    n_buckets = min(rows.count() // rows_per_bucket + 1, MAX_BUCKETS)
    bucket = pmod(xxhash64("file_path"), lit(n_buckets)).alias("bucket")
    bucketed = rows.select("*", bucket).hint("rebalance", "bucket")
    bucketed.write.parquet(folder.path, partitionBy="bucket")

    def scan(files: DataFrame, schema: StructType) -> DataFrame:
        bucket_dirs = (
            folder / f"bucket={row.bucket}"
            for row in files.select(bucket).distinct().collect()
        )
        paths = [bucket_dir.path for bucket_dir in bucket_dirs if bucket_dir.exists()]
        reader = spark.read.schema(rows.schema)
        bucket_rows = (
            reader.parquet(*paths) if paths else empty_table(spark, rows.schema)
        )
        return _select_file_rows(bucket_rows, files, schema)

    return scan


def parse_commit_headers(commits: DataFrame) -> DataFrame:
    """Parse each commit header line into a row with its `protocol`, `metaData` or `commitInfo`."""
    lines = commits.withColumn("line", explode(split("header_json", "\n")))
    parsed = lines.withColumn("it", from_json("line", HEADER_SCHEMA))
    return parsed.select("version_no", "committed_at", "it.*")


def table_schema(commits: DataFrame, version: int | None = None) -> StructType:
    """Return the schema as of `version`, or raise `UnsupportedTable` if it is unsafe to read."""
    if version is not None:
        commits = commits.filter(col("version_no") <= max(version, 0))
    protocol, metadata = _get_latest_protocol_and_metadata(commits)
    if protocol is None or metadata is None:
        raise UnsupportedTable("the log holds no protocol and schema for this version")
    unsupported = _get_reader_features(protocol) - SUPPORTED_FEATURES
    if unsupported:
        raise UnsupportedTable(
            f"unsupported reader features: {', '.join(sorted(unsupported))}"
        )
    return StructType.fromJson(json.loads(metadata.schemaString))


def check_writable(commits: DataFrame) -> None:
    """Raise `UnsupportedTable` if the table requires unsupported writer features."""
    protocol, _ = _get_latest_protocol_and_metadata(commits)
    unsupported = (
        set(protocol and protocol.writerFeatures or []) - SUPPORTED_WRITER_FEATURES
    )
    if unsupported:
        raise UnsupportedTable(
            f"unsupported writer features: {', '.join(sorted(unsupported))}"
        )


def _get_latest_protocol_and_metadata(commits: DataFrame) -> Row:
    def get_latest_non_null(col_name: str) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), col("version_no")))

    return (
        parse_commit_headers(commits)
        .agg(get_latest_non_null("protocol"), get_latest_non_null("metaData"))
        .first()
    )


def _latest_partition_values() -> Column:
    add_version = when(col("is_add"), col("version_no"))
    return max_by("partition_values", add_version).alias("partition_values")


def _select_file_rows(
    rows: DataFrame, files: DataFrame, schema: StructType
) -> DataFrame:
    file_metadata = files.drop("partition_values")
    matched_rows = rows.join(broadcast_if_small(file_metadata), "file_path")
    return matched_rows.to(StructType([*file_metadata.schema, *schema]).toNullable())


def _get_reader_features(protocol: Row) -> set[str]:
    implied_features = {1: [], 2: ["columnMapping"], 3: []}
    version = protocol.minReaderVersion
    return {
        *implied_features.get(version, [f"reader version {version}"]),
        *(protocol.readerFeatures or []),
    }
