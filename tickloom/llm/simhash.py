"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated first, so any number of copies collapses to one row. The distinct
fingerprints are assigned to tiles of bounded size, such that any two close ones share a tile. Within
a tile the comparison is bit-sliced and yields a spanning forest rather than a list of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)

from tickloom.llm.batches import map_texts
from tickloom.llm.bit_planes import BITS, cluster_neighbours
from tickloom.llm.corpus import (
    select_keyed_texts,
    lookup,
    semi_join_docs,
    or_empty,
    anti_join_docs,
)
from tickloom.llm.hamming_tiles import SLICE_ROWS, TILE_KEYS, assign_tiles
from tickloom.operators.components import connected_components
from tickloom.workspace import materialize

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
NUM_SALTS = 1024
_HASHES_PER_STEP = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Transitively group rows whose `text` fingerprints are within Hamming distance `max_distance`.

    Returns per row `doc_id`, `fingerprint` (16 hex digits), `component_id` (the group's minimum id),
    `is_first` (marks the group's representative) and `text_hash`. Null texts and texts with no words
    have a fingerprint of zero and are grouped like any other. Null ids sort last, and ties on id are
    broken by `text_hash`. Duplicate rows get the same result. `slice_rows` only affects task size.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "simhash-prints"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    salted = fingerprints.withColumn("salt", pmod(xxhash64("doc_id"), lit(NUM_SALTS)))
    distinct = materialize(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first")),
        "simhash-distinct",
    )

    edges = build_fingerprint_edges(distinct, max_distance, slice_rows)
    roots = connected_components(materialize(edges, "simhash-links")).toDF(
        "bits", "root"
    )
    with_roots = distinct.join(roots, "bits", "left").withColumn(
        "root", coalesce("root", "bits")
    )
    with_roots = materialize(with_roots, "simhash-roots")
    with_roots = with_roots.withColumn("salt", pmod(xxhash64("bits"), lit(NUM_SALTS)))
    groups = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    representatives = _salted_join(groups, with_roots.drop("first"), "root").select(
        "bits", "first"
    )
    return _salted_join(representatives, salted, "bits").select(
        "doc_id",
        lpad(lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, even if that row has exact duplicates."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    counts = groups.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates = materialize(
        counts.filter(~col("is_first") | (col("count") > 1)), "simhash-surplus"
    )
    duplicated_representatives = duplicates.filter("is_first")
    if duplicated_representatives.isEmpty():
        return anti_join_docs(docs, duplicates)
    copies = semi_join_docs(docs, duplicated_representatives).groupBy(
        "doc_id", xxhash64(or_empty())
    )
    deduplicated = copies.agg(first(struct("*")).alias("row")).select("row.*")
    return anti_join_docs(docs, duplicates).union(deduplicated)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `bits`, the bits set in over half of the shingle hashes.

    Only ASCII letters are lower-cased, and repeated shingles count each time. A text with fewer
    than `shingle_words` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"bits": [_compute_simhash(text, shingle_words) for text in encoded]}

    return map_texts(select_keyed_texts(docs), fingerprint_batch, "bits long")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges between distinct `bits` values with the same connectivity as all close pairs."""
    tiles = assign_tiles(distinct_fingerprints, max_distance, slice_rows)
    ordered = tiles.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "own", "bits"
    )
    return ordered.mapInArrow(
        partial(_find_tile_edges, radius=max_distance), "one long, other long"
    )


def _salted_join(lookup_df: DataFrame, salted_df: DataFrame, key: str) -> DataFrame:
    """Join `lookup_df` (one row per key) to `salted_df`, replicating it per salt to avoid skew."""
    replicated = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated.repartition(key, "salt"), [key, "salt"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        bits, low, high = (rows[name].to_numpy() for name in ("bits", "low", "high"))
        tile_ends = _run_end_indices(rows, TILE_KEYS)
        # A slice is compared with itself in one tile, and with each other slice in a separate tile.
        candidate_starts = np.where(
            low == high,
            np.arange(len(bits)) + 1,
            _run_end_indices(rows, (*TILE_KEYS, "own")),
        )
        roots = cluster_neighbours(
            bits.view(np.uint64), candidate_starts, tile_ends, radius
        )
        is_non_root = roots != np.arange(len(bits))
        yield pa.record_batch(
            {"one": bits[is_non_root], "other": bits[roots[is_non_root]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Carry each batch's last tile over to the next batch, so that no tile is split."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = int(
            np.searchsorted(_run_end_indices(rows, TILE_KEYS), len(rows))
        )
        pending = rows[last_tile_start:].to_batches()
        if last_tile_start:
            yield rows[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _run_end_indices(rows: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal `keys`."""
    columns = [rows[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_ends = np.append(np.flatnonzero(key_changed) + 1, len(rows))
    return np.repeat(run_ends, np.diff(run_ends, prepend=0))
