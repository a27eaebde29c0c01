"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from tripweave.llm.kernels.arrays import (
    expand_spans,
    lengths_to_offsets,
    run_start_mask,
)

FINGERPRINT_BITS = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of element ``[plane, block]`` is bit ``plane`` of fingerprint ``64 * block + lane``.
    """
    bits = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block.

    Return the indices of the comparisons with at least one lane within ``radius``, and the masks of those lanes.
    """
    # The counters are also bit-sliced, with one word per binary digit. Their initial value makes them
    # overflow exactly when a distance exceeds the radius.
    n_digits = max(1, radius.bit_length())
    bias = (1 << n_digits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * np.uint64(bias >> digit & 1))
        for digit in range(n_digits)
    ]
    comparisons = np.arange(len(lane_masks))
    for plane in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ ((queries >> bit & 1) * _ALL_LANES_MASK)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit; half adders propagate the carry.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = counters[0] ^ partial_sum, (diff_a & diff_b) | (
            counters[0] & partial_sum
        )
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            comparisons, queries, blocks, lane_masks, *counters = (
                column[active]
                for column in (comparisons, queries, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    return comparisons, lane_masks


def find_near_pairs(
    queries: np.ndarray,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(query, fingerprint)`` values whose Hamming distance is at most ``radius``.

    Query ``i`` is compared with ``fingerprints[starts[i]:ends[i]]``. A block of 64 is pruned as soon as
    all its lanes exceed the radius, which for unrelated fingerprints happens after a quarter of the planes.
    """
    planes = to_bit_planes(fingerprints)
    queries, starts, ends = (
        column[starts < ends] for column in (queries, starts, ends)
    )
    first_blocks = starts // FINGERPRINT_BITS
    end_blocks = (ends - 1) // FINGERPRINT_BITS + 1
    batch_starts = np.flatnonzero(
        run_start_mask(
            lengths_to_offsets(end_blocks - first_blocks)[:-1] // _BLOCKS_PER_BATCH
        )
    )
    for batch in np.split(np.arange(len(queries)), batch_starts[1:]):
        blocks = expand_spans(first_blocks[batch], end_blocks[batch])
        query_ids = np.repeat(batch, end_blocks[batch] - first_blocks[batch])
        skip_low = np.maximum(starts[query_ids] - blocks * FINGERPRINT_BITS, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (blocks + 1) * FINGERPRINT_BITS - ends[query_ids], 0
        ).astype(np.uint64)
        lane_masks = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        comparisons, match_masks = _find_lanes_within_radius(
            planes, queries[query_ids].astype(np.uint64), blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(match_masks))
        yield queries[query_ids[comparisons[rows]]], fingerprints[
            blocks[comparisons[rows]] * FINGERPRINT_BITS + lanes
        ]
