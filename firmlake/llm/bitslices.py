"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are stored transposed: word ``k`` of plane ``b`` holds bit ``b`` of the 64 fingerprints in block ``k``.
Each fingerprint is compared with a whole block at once, and the 64 distance counters are bit-sliced as well.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64
_ALL_ONES = np.uint64(2**BITS - 1)
_COMPARISON_BATCH_SIZE = 2**15
_PLANES_PER_CHECK = 4


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons with a match within ``radius``.

    Only lanes set in ``lane_masks`` can match. Counters are biased to overflow exactly when a distance exceeds the
    radius. A carry-save adder consumes two planes per step, and a comparison is pruned once all its lanes overflow.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_ONES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (probes >> plane & 1) * _ALL_ONES
            for plane in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ half_sum,
            diff_a & diff_b | counters[0] & half_sum,
        )
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return indices, lane_masks


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (probe_indices + 1) // BITS
    spans = (ends[probe_indices] - 1) // BITS - first_blocks + 1
    all_indices = np.repeat(probe_indices, spans)
    all_blocks = np.repeat(first_blocks - np.cumsum(spans) + spans, spans) + np.arange(
        len(all_indices)
    )
    for start in range(0, len(all_indices), _COMPARISON_BATCH_SIZE):
        indices = all_indices[start : start + _COMPARISON_BATCH_SIZE]
        blocks = all_blocks[start : start + _COMPARISON_BATCH_SIZE]
        lanes_before = np.maximum(indices + 1 - blocks * BITS, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * BITS - ends[indices], 0).astype(
            np.uint64
        )
        range_masks = _ALL_ONES << lanes_before & _ALL_ONES >> lanes_after
        matches, lane_masks = _filter_within_radius(
            planes, fingerprints[indices], blocks, range_masks, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield indices[matches[rows]], blocks[matches[rows]] * BITS + lanes
