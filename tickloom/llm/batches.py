"""Apply vectorised Python functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20


def map_texts(
    df: DataFrame, func: Callable[..., Mapping], added_ddl: str, *input_cols: str
) -> DataFrame:
    """Replace the non-null `text` column and `input_cols` with the columns in `added_ddl`.

    `func` receives the input columns as Arrow arrays, in chunks of about `CHUNK_BYTES` of text,
    and returns one value per row for each added column. A text is never split across chunks.
    """
    consumed_cols = ["text", *input_cols]
    passthrough_schema = df.drop(*consumed_cols).schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                chunk = batch[row_slice]
                columns = {name: chunk[name] for name in passthrough_cols}
                columns.update(func(*(chunk[name] for name in consumed_cols)))
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices that each total less than `target_size`, excluding their last row."""
    starts = np.flatnonzero(
        np.diff(compute_start_offsets(sizes) // target_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def compute_start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment: the exclusive prefix sum of `sizes`."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges, returning the range index and the value of every element."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - compute_start_offsets(sizes))[range_ids],
    )
