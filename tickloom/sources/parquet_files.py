"""Read the Parquet files listed in a DataFrame directly on the executors.

Spark's built-in reader needs either every path in the query plan or a whole folder. Here the file
list stays distributed, so it can be any length, and only the listed files are opened.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_keys, nullif
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from tickloom.folders import Location
from tickloom.operators.slicing import task_count

BATCH_ROWS = 32_768


def read_parquet_files(
    root: Location, files: DataFrame, schema: StructType, in_order: bool = False
) -> DataFrame:
    """Read each `file_path` under `root`, prefixing its rows with its metadata columns in `files`.

    Partition columns are filled from the `partition_values` map, and columns missing from a file
    are null. A missing or corrupt file fails the job. With `in_order`, `files` isn't repartitioned:
    each task reads the files in its own partition, in their existing order.
    """
    uri = root.uri()
    partition_values = col("partition_values")
    metadata_schema = files.drop("partition_values").schema
    partition_cols = [
        nullif(partition_values[field.name], lit(""))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
        if isinstance(field.dataType, AtomicType)
    ]
    output_schema = StructType([*metadata_schema, *schema]).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    metadata_cols = metadata_schema.names

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_file_system(uri)
        for batch in batches:
            for i in range(len(batch)):
                constant_cols = [
                    *metadata_cols,
                    *(batch["_partitioned_by"][i].as_py() or []),
                ]
                with fs.open_input_file(
                    f"{folder}/{batch['file_path'][i].as_py()}"
                ) as file:
                    yield from _read_conformed_batches(
                        file,
                        arrow_schema,
                        {name: batch[name][i] for name in constant_cols},
                    )

    file_list = files.select(
        *metadata_cols,
        *partition_cols,
        map_keys(partition_values).alias("_partitioned_by"),
    )
    partitioned_files = (
        file_list
        if in_order
        else file_list.repartition(task_count(root.spark), "file_path")
    )
    return partitioned_files.mapInArrow(
        lambda batches: _coalesce_batches(read_files(batches)), output_schema
    )


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _read_conformed_batches(
    file: pa.NativeFile, arrow_schema: pa.Schema, constants: dict[str, pa.Scalar]
) -> Iterator[pa.RecordBatch]:
    parquet = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    cols_to_read = sorted(
        set(arrow_schema.names)
        .intersection(parquet.schema_arrow.names)
        .difference(constants)
    )
    for batch in parquet.iter_batches(
        BATCH_ROWS, columns=cols_to_read, use_threads=False
    ):
        columns = [
            (
                batch[field.name].cast(field.type)
                if field.name in cols_to_read
                else pa.repeat(
                    constants.get(field.name, pa.scalar(None, field.type)), len(batch)
                )
            )
            for field in arrow_schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files to reduce the JVM's per-batch overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
