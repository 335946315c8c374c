import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.documents import create_documents_df, generate_text, with_edge_case_rows
from tickloom.llm.bit_planes import cluster_neighbours
from tickloom.llm.hamming_tiles import TILE_KEYS, build_bucket_masks, assign_tiles
from tickloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tickloom.session import settings_for_now


def fingerprint_by_hand(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(n_nodes, edges):
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return list(map(find_root, range(n_nodes)))


def cluster_brute_force(fingerprints, radius=4):
    pairs = combinations(range(len(fingerprints)), 2)
    return find_connected_components(
        len(fingerprints),
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= radius
        ),
    )


def make_clustered_fingerprints(size):
    rng, fingerprints = Random(0), [0, 2**64 - 1]
    while len(fingerprints) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice((1, 2, 4, 5, 5, 30)))
        )
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice((1, size))]) ^ flip_mask
        )
    return list(dict.fromkeys(fingerprints))


def make_templated_fingerprints(size):
    """Generate pairs of fingerprints with a Hamming distance of 2 to 5.

    All fingerprints share 12 bits, and a third also share a fifth of the remaining bits.
    """
    rng, fingerprints = Random(0), []
    for pair_index in range(size // 2):
        free_bits = [bit for bit in range(12, 64) if pair_index % 3 or bit % 5]
        fingerprint = sum(rng.getrandbits(1) << bit for bit in free_bits)
        fingerprints += [
            fingerprint,
            fingerprint
            ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(2, 5))),
        ]
    return fingerprints


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(pa.table({"bits": to_signed_int64(fingerprints)}))


def cluster_by_tiles(spark, fingerprints, slice_rows):
    index_by_fingerprint = {
        fingerprint: i for i, fingerprint in enumerate(to_signed_int64(fingerprints))
    }
    edges = collect_sorted_tuples(
        build_fingerprint_edges(
            create_fingerprints_df(spark, fingerprints), 4, slice_rows
        )
    )
    return find_connected_components(
        len(fingerprints), (map(index_by_fingerprint.get, edge) for edge in edges)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = [*make_clustered_fingerprints(300), 0]
    indices = np.arange(len(fingerprints))
    actual = cluster_neighbours(
        np.array(fingerprints, np.uint64),
        indices + 1,
        indices * 0 + len(indices),
        radius,
    )
    assert actual.tolist() == cluster_brute_force(fingerprints, radius)


@pytest.mark.parametrize("n_prints", [10, 10**8, 10**11])
def test_four_bit_flips_leave_at_least_one_bucket_key_unchanged(n_prints):
    rng = Random(0)
    masks = build_bucket_masks(n_prints, 4)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


@pytest.mark.parametrize("slice_rows", [9, 4096])
def test_tiling_skewed_buckets_preserves_clusters(spark, slice_rows):
    fingerprints = make_clustered_fingerprints(600)
    with settings_for_now(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert cluster_by_tiles(spark, fingerprints, slice_rows) == cluster_brute_force(
            fingerprints
        )


@pytest.mark.parametrize("lookup_bytes", [2**20, 0])
def test_splitting_buckets_preserves_clusters(spark, monkeypatch, lookup_bytes):
    monkeypatch.setattr("tickloom.llm.corpus.LOOKUP_BYTES", lookup_bytes)
    fingerprints = make_templated_fingerprints(1500)
    expected = cluster_brute_force(fingerprints)
    assert len(set(expected)) < 0.8 * len(fingerprints)
    assert cluster_by_tiles(spark, fingerprints, slice_rows=8) == expected


def test_tiling_skewed_buckets_scales_near_linearly(spark):
    def get_tile_stats(n_prints):
        tiles = assign_tiles(
            create_fingerprints_df(spark, make_templated_fingerprints(n_prints)),
            4,
            slice_rows=16,
        )
        return (
            tiles.groupBy(*TILE_KEYS)
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )

    (total_rows_small, _), (total_rows_large, max_tile_rows) = get_tile_stats(
        2000
    ), get_tile_stats(16_000)
    assert total_rows_large < 16 * total_rows_small and max_tile_rows < 5 * 16


def test_near_duplicate_groups_match_brute_force(spark):
    variants = [
        generate_text(n % 3, 600) + " tail" * (n // 3) + " " + generate_text(n, n)
        for n in range(45)
    ]
    texts, ids = with_edge_case_rows(
        [*variants, variants[7].upper(), "a b", "a b c d e", "Ä", "ä"]
    )
    fingerprints = list(map(fingerprint_by_hand, texts))
    groups = cluster_brute_force(fingerprints)
    assert len(set(groups)) < len(set(fingerprints))
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": ids[root],
        }
        for doc_id, fingerprint, root in zip(ids, fingerprints, groups)
    ]
    actual = find_near_duplicate_groups(create_documents_df(spark, texts, ids))
    assert_same_rows(actual.select(*expected[0]), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(n, 50) for n in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (7, d),
        (3, None),
        (4, ""),
    ]
    docs = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, b),
        (3, None),
        (5, a),
        *sorted([(7, c), (7, d)]),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
