"""Bit-sliced Hamming neighbour search on 64-bit fingerprints, 64 comparisons per machine word."""

import numpy as np

from tickloom.llm.batches import expand_ranges, chunk_by_size

BITS = 64
# Blocks compared per step. Only the matching pairs from one step are held in memory at a time.
BLOCKS_PER_STEP = 2**14
_ALL_ONES = np.uint64(2**BITS - 1)


def cluster_neighbours(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Cluster fingerprints, comparing each row `i` with the rows in `[starts[i], stops[i])`.

    Compared rows are linked if their Hamming distance is at most `radius`. Returns the smallest
    row index in each row's connected component.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    probes = np.flatnonzero(starts < stops)
    block_starts = starts[probes] // BITS
    block_stops = (stops[probes] - 1) // BITS + 1
    for chunk in chunk_by_size(block_stops - block_starts, BLOCKS_PER_STEP):
        range_ids, blocks = expand_ranges(block_starts[chunk], block_stops[chunk])
        rows = probes[chunk][range_ids]
        offsets = BITS * blocks
        in_range = _lane_mask_from(starts[rows] - offsets) & ~_lane_mask_from(
            stops[rows] - offsets
        )
        hits, lanes = find_lanes_within_radius(
            planes, fingerprints[rows], blocks, in_range, radius
        )
        hit_idx, lane_idx = np.nonzero(_unpack_bits(lanes))
        roots = _union_components(
            roots, rows[hits][hit_idx], offsets[hits][hit_idx] + lane_idx
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane `i` of `planes[b, k]` is bit `b` of row `64 * k + i`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and match masks of probe-block pairs with any `lanes` within `radius`.

    Each lane has a bit-sliced counter, one word per counter bit, initialised to overflow once the
    distance exceeds the radius. A carry-save adder consumes two planes at a time. A block is pruned
    once all its lanes overflow, which takes about a third of the planes for unrelated fingerprints.
    """
    width = max(radius.bit_length(), 1)
    preset = 2**width - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_ONES * np.uint64(preset >> i & 1))
        for i in range(width)
    ]
    active = np.arange(len(blocks))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ _ALL_ONES * (probes >> i & 1) for i in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ half_sum, (diff_a & diff_b) | (
            counter[0] & half_sum
        )
        for i in range(1, width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            keep = np.flatnonzero(lanes)
            active, probes, blocks, lanes = (
                active[keep],
                probes[keep],
                blocks[keep],
                lanes[keep],
            )
            counter = [counter_bit[keep] for counter_bit in counter]
            if not len(active):
                break
    return active, lanes


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < BITS, _ALL_ONES << np.clip(start, 0, BITS - 1).astype(np.uint64), 0
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each edge with union-find, keeping the smallest root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
