"""Find symbols with correlated short-term returns.

Candidate pairs are never materialised as rows. Symbols that trade too rarely to qualify are
filtered out first. The rest are hashed into blocks, and time is split into chunks. Each task
multiplies the return matrices of two blocks (a tile) for one chunk; a second stage sums the chunks
and emits only the qualifying pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tickloom.functions.time import floor_div, time_bucket_index
from tickloom.operators.components import connected_components
from tickloom.operators.prices import log_returns, filter_valid_ticks
from tickloom.settings import SECOND
from tickloom.workspace import materialize

# Sums over n slots have a relative error near 1e-16, so treat relative variance below this as zero.
CONSTANT_TOLERANCE = 1e-13
_TILE_KEY = ("left_block", "right_block")
_NUM_MOMENTS = 6
_PARTIAL_SCHEMA = "left_block int, right_block int, lefts array<string>, rights array<string>, moments binary"
_PAIR_SCHEMA = "one string, other string, shared_slots bigint, correlation double"


@dataclass(frozen=True)
class CorrelationConfig:
    """Thresholds for treating two symbols as correlated, and the matrix size per task.

    Both symbols must have returns in at least `min_slots` common slots, and those must make up at
    least `min_share` of all slots that contain any return.
    """

    slot: timedelta = 5 * SECOND
    min_slots: int = 10
    min_share: float = 0.5
    min_correlation: float = 0.5
    symbols_per_block: int = 256
    slots_per_chunk: int = 8192


DEFAULT_CORRELATION_CONFIG = CorrelationConfig()


def find_correlated_pairs(
    ticks: DataFrame, config: CorrelationConfig = DEFAULT_CORRELATION_CONFIG
) -> DataFrame:
    """Return every qualifying pair with its Pearson correlation over the shared slots."""
    return _find_qualifying_pairs(ticks, config, spanning_only=False).select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "shared_slots",
        "correlation",
    )


def find_comoving_groups(
    ticks: DataFrame, config: CorrelationConfig = DEFAULT_CORRELATION_CONFIG
) -> DataFrame:
    """Assign each symbol to its connected component in the graph of correlated pairs.

    `group_symbol` is the component's smallest symbol, and `group_size` is its number of symbols.
    """
    edges = _find_qualifying_pairs(ticks, config, spanning_only=True)
    roots = connected_components(edges.select("one", "other"))
    symbols = filter_valid_ticks(ticks).select("symbol").distinct()
    sizes = roots.groupBy(col("root").alias("group_symbol")).agg(
        count("*").alias("others")
    )
    return (
        symbols.join(roots.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select("symbol", coalesce("root", "symbol").alias("group_symbol"))
        .join(sizes, "group_symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            (coalesce("others", lit(0)) + 1).alias("group_size"),
        )
    )


def _find_qualifying_pairs(
    ticks: DataFrame, config: CorrelationConfig, spanning_only: bool
) -> DataFrame:
    slot = time_bucket_index("window_start", config.slot).alias("slot")
    returns = log_returns(ticks, config.slot).select(
        "symbol", slot, col("return_0").alias("value")
    )
    returns = materialize(returns, "returns")
    slot_count = returns.select("slot").distinct().count()
    min_shared_slots = max(config.min_slots, math.ceil(config.min_share * slot_count))
    eligible_symbols = (
        returns.groupBy("symbol").count().filter(col("count") >= min_shared_slots)
    )
    num_blocks = max(1, math.ceil(eligible_symbols.count() / config.symbols_per_block))

    def emit_pairs(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _tile_pairs(
            partials, min_shared_slots, config.min_correlation, spanning_only
        )

    block = pmod(F.hash("symbol"), num_blocks)
    return (
        returns.join(eligible_symbols, "symbol", "left_semi")
        .groupBy(
            "symbol", floor_div(col("slot"), config.slots_per_chunk).alias("chunk")
        )
        .agg(collect_list(struct("slot", "value")).alias("series"))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn("left_block", least(block, "partner"))
        .withColumn("right_block", greatest(block, "partner"))
        .select(*_TILE_KEY, "chunk", block.alias("block"), "symbol", "series")
        .groupBy(*_TILE_KEY, "chunk")
        .applyInArrow(_chunk_moments, _PARTIAL_SCHEMA)
        .groupBy(*_TILE_KEY)
        .applyInArrow(emit_pairs, _PAIR_SCHEMA)
    )


def _chunk_moments(series: pa.Table) -> pa.Table:
    """Compute the moments of every pair in one tile and chunk, over the pair's shared slots.

    The moments are n, sum(x), sum(y), sum(x^2), sum(y^2) and sum(xy).
    """
    lists = series["series"].combine_chunks()
    slots, returns = (field.to_numpy() for field in lists.flatten().flatten())
    indices = (
        pc.list_parent_indices(lists).to_numpy(),
        np.unique(slots, return_inverse=True)[1],
    )
    values, present = np.zeros((2, len(series), indices[1].max() + 1))
    values[indices], present[indices] = returns, 1
    left, right = (
        pc.equal(series["block"], series[side]).to_numpy() for side in _TILE_KEY
    )
    x = values[left]
    has_x = present[left]
    y = values[right].T
    has_y = present[right].T
    moments = np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
    )
    symbol_list_type = pa.list_(pa.string())
    return pa.table(
        {
            **{side: series[side][:1] for side in _TILE_KEY},
            "lefts": pa.array(
                [series["symbol"].filter(left).to_pylist()], symbol_list_type
            ),
            "rights": pa.array(
                [series["symbol"].filter(right).to_pylist()], symbol_list_type
            ),
            "moments": [moments.tobytes()],
        }
    )


def _merge_chunk_moments(
    partials: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left symbols, right symbols and summed moments. Chunks may omit symbols."""
    left_index: dict[str, int] = {}
    right_index: dict[str, int] = {}
    total = np.zeros((_NUM_MOMENTS, 0, 0))
    for chunk in (row for batch in partials for row in batch.to_pylist()):
        rows = [
            left_index.setdefault(symbol, len(left_index)) for symbol in chunk["lefts"]
        ]
        columns = [
            right_index.setdefault(symbol, len(right_index))
            for symbol in chunk["rights"]
        ]
        padding = np.subtract(
            (_NUM_MOMENTS, len(left_index), len(right_index)), total.shape
        )
        total = np.pad(total, [(0, width) for width in padding])
        moments = np.frombuffer(chunk["moments"]).reshape(
            _NUM_MOMENTS, len(rows), len(columns)
        )
        total[np.ix_(range(_NUM_MOMENTS), rows, columns)] += moments
    return (
        np.array(list(left_index), object),
        np.array(list(right_index), object),
        total,
    )


def _tile_pairs(
    partials: Iterator[pa.RecordBatch],
    min_shared_slots: int,
    threshold: float,
    spanning_only: bool,
) -> pa.RecordBatch:
    left_symbols, right_symbols, (n, sum_x, sum_y, sum_xx, sum_yy, sum_xy) = (
        _merge_chunk_moments(partials)
    )
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = np.clip(
            (n * sum_xy - sum_x * sum_y) / np.sqrt(scaled_var_x * scaled_var_y), -1, 1
        )
    adjacency = (
        (n >= min_shared_slots)
        & (scaled_var_x > CONSTANT_TOLERANCE * n * sum_xx)
        & (scaled_var_y > CONSTANT_TOLERANCE * n * sum_yy)
        & (correlation >= threshold)
    )
    if np.array_equal(left_symbols, right_symbols):
        adjacency = np.triu(adjacency, 1)
    pairs = np.nonzero(
        _spanning_forest_edges(adjacency) if spanning_only else adjacency
    )
    return pa.record_batch(
        {
            "one": pa.array(left_symbols[pairs[0]], pa.string()),
            "other": pa.array(right_symbols[pairs[1]], pa.string()),
            "shared_slots": n[pairs].astype(np.int64),
            "correlation": correlation[pairs],
        }
    )


def _spanning_forest_edges(adjacency: np.ndarray) -> np.ndarray:
    """Reduce the edges to a spanning forest, so the edge count stays linear for dense groups."""
    forest = np.zeros_like(adjacency)
    component_ids = np.arange(adjacency.shape[1])
    for row, edges in enumerate(adjacency):
        neighbours = np.flatnonzero(edges)
        ids_to_merge, first_indices = np.unique(
            component_ids[neighbours], return_index=True
        )
        forest[row, neighbours[first_indices]] = True
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge[:1]
    return forest
