"""Bit-sliced Hamming distance search, comparing one fingerprint against 64 others per machine word.

Fingerprints are stored in transposed blocks of 64, so that plane ``b`` of a block holds bit ``b`` of each fingerprint.
The 64 distances to a query are accumulated in parallel, in bit-sliced counters updated by carry-save adders. A block
is pruned as soon as all of its counters exceed the radius, which for unrelated fingerprints happens after about a
third of the planes.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np

from farerank.llm.arrays import concat_ranges, slice_by_weight

LANES = BITS = 64
ALL_LANES = np.uint64(2**LANES - 1)

# Blocks are pruned after every 2 ** N_PRUNING_STAGES planes, the input width of an adder tree with that many stages.
N_PRUNING_STAGES = 3

# Number of query-block comparisons per vectorised batch.
COMPARISON_BATCH_SIZE = 16 * 1024


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to a (planes, blocks) array, with fingerprint ``i`` in lane ``i % 64`` of block ``i // 64``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0)
    for batch in slice_by_weight(n_blocks, COMPARISON_BATCH_SIZE):
        query_ids = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        block_ids = concat_ranges(starts[batch] // LANES, n_blocks[batch])
        n_lanes_before = np.maximum(starts[query_ids] - block_ids * LANES, 0).astype(
            np.uint64
        )
        n_lanes_after = np.maximum(
            (block_ids + 1) * LANES - stops[query_ids], 0
        ).astype(np.uint64)
        lane_masks = (ALL_LANES << n_lanes_before) & (ALL_LANES >> n_lanes_after)
        active_ids, match_masks = _filter_within_radius(
            planes, fingerprints[query_ids], block_ids, lane_masks, radius
        )
        match_rows, lanes = np.nonzero(
            np.unpackbits(match_masks.view(np.uint8), bitorder="little").reshape(
                -1, LANES
            )
        )
        yield query_ids[active_ids[match_rows]], block_ids[
            active_ids[match_rows]
        ] * LANES + lanes


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_ids: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the unpruned comparisons and, for each, a bitmask of the lanes within ``radius``."""
    n_counter_bits = max(N_PRUNING_STAGES, radius.bit_length())
    # Initialise the counters so that they overflow exactly when a distance exceeds the radius.
    initial_count = 2**n_counter_bits - 1 - radius
    counter_bits = np.stack(
        [
            np.full(len(queries), ALL_LANES * (initial_count >> i & 1))
            for i in range(n_counter_bits)
        ]
    )
    active_ids = np.arange(len(queries))
    for bits in batched(range(BITS), 2**N_PRUNING_STAGES):
        carries = [
            planes[bit][block_ids] ^ ((queries >> bit & 1) * ALL_LANES) for bit in bits
        ]
        for counter_bit in counter_bits:
            carries = [
                _carry_save_add(counter_bit, *addends)
                for addends in batched(carries, 2)
            ]
        lane_masks = lane_masks & ~carries[0]
        nonzero = np.flatnonzero(lane_masks)
        active_ids, queries, block_ids, lane_masks = (
            active_ids[nonzero],
            queries[nonzero],
            block_ids[nonzero],
            lane_masks[nonzero],
        )
        counter_bits = counter_bits.take(nonzero, axis=1)
    return active_ids, lane_masks


def _carry_save_add(
    counter_bit: np.ndarray, a: np.ndarray, b: np.ndarray | int = 0
) -> np.ndarray:
    """Add bits ``a`` and ``b`` to ``counter_bit`` in place in every lane, and return the carry bits."""
    partial_sum = a ^ b
    carries = (a & b) | (partial_sum & counter_bit)
    counter_bit ^= partial_sum
    return carries
