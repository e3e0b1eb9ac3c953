"""Suffix automata, packed for vectorized parsing of many texts against all automata at once."""

from collections.abc import Sequence

import numpy as np

# A transition is a 32-bit integer: the byte label in the low bits, the target state's row offset in the high bits.
_LABEL_BITS = 9
_NO_TRANSITION = 2**_LABEL_BITS - 1
_ALPHABET_SIZE = 256
MAX_TEXT_BYTES = 2**19

# Texts are split into chunks of this size and parsed in lockstep, so a chunk boundary also ends a phrase.
CHUNK_BYTES = 1024
_LANES = 16_384


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton of ``text`` and return each state's transitions, root first."""
    transitions = [{}]
    links = [-1]
    depths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            transitions.append(dict(transitions[target]))
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[target] = links[last] = len(transitions) - 1
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = links[last]
                state = links[state]
    return transitions


def pack_transitions(transitions: Sequence[dict[int, int]]) -> np.ndarray:
    """Pack the sparse transition table by row displacement into one array that fits in the CPU cache.

    Row offsets are unique, so the slot at ``offset + byte`` belongs to a row if and only if it is labelled
    with that byte. Offset 0 is a dead state with no transitions, and the root is at offset 1.
    """
    offsets = [1] + [0] * (len(transitions) - 1)
    used_offsets = {0, 1}
    occupied = {1 + byte for byte in transitions[0]}
    # Place branching states first, scanning forward; the many single-transition states then fill the gaps.
    for in_pass in (lambda edges: len(edges) > 1, lambda edges: len(edges) == 1):
        cursor = 0
        for state in (
            state for state in range(1, len(transitions)) if in_pass(transitions[state])
        ):
            edges = transitions[state]
            offset = max(cursor - min(edges), 0)
            while offset in used_offsets or not occupied.isdisjoint(
                [offset + byte for byte in edges]
            ):
                offset += 1
            offsets[state], cursor = offset, offset + min(edges) + 1
            used_offsets.add(offset)
            occupied.update([offset + byte for byte in edges])
    slots = np.full(max(used_offsets) + _ALPHABET_SIZE, _NO_TRANSITION, np.uint32)
    indices = [
        offsets[state] + byte
        for state, edges in enumerate(transitions)
        for byte in edges
    ]
    slots[indices] = [
        offsets[target] << _LABEL_BITS | byte
        for edges in transitions
        for byte, target in edges.items()
    ]
    return slots


def _count_chunk_phrases(
    slots: np.ndarray,
    base_offsets: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Count phrases per automaton and chunk. Chunks must be sorted longest first so the active ones form a prefix."""
    alphabet = np.arange(_ALPHABET_SIZE)
    root_slots = slots[base_offsets[:, None] + 1 + alphabet]
    restarts = np.where(root_slots & _NO_TRANSITION == alphabet, root_slots, 0)
    entries = np.zeros((len(base_offsets), len(starts)), np.uint32)
    counts = np.zeros(entries.shape, np.int16)
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        byte = data.take(starts[:num_active] + step)
        entries = slots.take(
            (entries[:, :num_active] >> _LABEL_BITS) + byte + base_offsets[:, None]
        )
        is_mismatch = entries & _NO_TRANSITION != byte
        counts[:, :num_active] += is_mismatch
        entries += is_mismatch * (restarts.take(byte, axis=1) - entries)
    return counts


def count_phrases(
    slots: np.ndarray, base_offsets: np.ndarray, texts: Sequence[bytes]
) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each text against each automaton.

    ``slots`` holds the concatenated packed automata, and ``base_offsets`` gives the start of each. A byte
    that does not occur in an automaton counts as its own phrase.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    chunk_counts = -(-sizes // CHUNK_BYTES)
    text_ids = np.repeat(np.arange(len(texts)), chunk_counts)
    offsets = (
        np.arange(len(text_ids)) - (np.cumsum(chunk_counts) - chunk_counts)[text_ids]
    ) * CHUNK_BYTES
    starts = (np.cumsum(sizes) - sizes)[text_ids] + offsets
    lengths = np.minimum(sizes[text_ids] - offsets, CHUNK_BYTES)

    data = np.frombuffer(b"".join(texts), np.uint8)
    longest_first = np.argsort(-lengths, kind="stable")
    counts = np.zeros((len(texts), len(base_offsets)), np.int64)
    batch_size = max(_LANES // len(base_offsets), 1)
    for batch_start in range(0, len(text_ids), batch_size):
        batch = longest_first[batch_start : batch_start + batch_size]
        np.add.at(
            counts,
            text_ids[batch],
            _count_chunk_phrases(
                slots, base_offsets, data, starts[batch], lengths[batch]
            ).T,
        )
    return counts
