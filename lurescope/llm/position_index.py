"""Find words at edit distance 1 using a bit-sliced position index.

For each position and letter, a bitset marks the words with that letter at that position. Each word is
compared with 64 others at a time: one bitset tracks exact prefix matches, and three track matches with
one substitution, deletion or insertion. The last two read a shifted position. This is the bitap
recurrence of Wu and Manber (1992), with one bit per word instead of one per position.
"""

from __future__ import annotations

import numpy as np

from lurescope.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_LANE_BITS = 64
_ONE = np.uint64(1)
_LOW_BIT_MASKS = np.array(
    [(1 << count) - 1 for count in range(_LANE_BITS + 1)], np.uint64
)


def find_one_edit_neighbours(
    letters: np.ndarray, is_short: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of one-edit neighbours within its block, and the index of the first one.

    The index is ``len(letters)`` for a word with no neighbours.

    ``block_offsets`` partitions the words into blocks. Words in a block are identical outside one segment,
    which ``letters`` holds as one row per word. A short word has one letter fewer in the segment, so its
    row ends with whatever follows it. Pairs of short words are skipped, as are words with identical rows,
    which first differ in a later segment. Each pair is therefore counted in exactly one segment.
    """
    block_indices = offsets_to_parent_indices(block_offsets)
    starts = block_offsets[block_indices]
    stops = block_offsets[block_indices + 1]
    lane_counts = (stops - 1) // _LANE_BITS - starts // _LANE_BITS + 1
    # Each probe compares one word with one 64-word lane that overlaps its block.
    probe_offsets = lengths_to_offsets(lane_counts)
    lanes = concat_ranges(starts // _LANE_BITS, lane_counts)
    word_indices = offsets_to_parent_indices(probe_offsets)
    lane_starts = lanes * _LANE_BITS
    before_stop, before_start = (
        _LOW_BIT_MASKS[np.clip(bounds[word_indices] - lane_starts, 0, _LANE_BITS)]
        for bounds in (stops, starts)
    )

    alphabet, codes = np.unique(letters, return_inverse=True)
    exact = before_stop & ~before_start
    substituted = deleted = inserted = exact
    previous = None
    for column in codes.reshape(letters.shape).T:
        index = _build_bitsets(column, len(alphabet))
        letter = column[word_indices]
        matches = index[letter, lanes]
        if previous:
            previous_index, previous_letter = previous
            substituted = substituted & matches | exact
            deleted = deleted & previous_index[letter, lanes] | exact
            inserted = inserted & index[previous_letter, lanes] | exact
        exact, previous = exact & matches, (index, letter)

    long_words, short_words = _build_bitsets(is_short.astype(np.intp), 2)[:, lanes]
    neighbours = (
        np.where(
            is_short[word_indices],
            inserted & long_words,
            substituted & long_words | deleted & short_words,
        )
        & ~exact
    )
    first_indices = np.where(
        neighbours != 0,
        lane_starts + np.bitwise_count((neighbours - _ONE) & ~neighbours),
        len(letters),
    )
    counts = np.add.reduceat(
        np.bitwise_count(neighbours), probe_offsets[:-1], dtype=np.int64
    )
    return counts, np.minimum.reduceat(first_indices, probe_offsets[:-1])


def _build_bitsets(values: np.ndarray, cardinality: int) -> np.ndarray:
    """Build one bitset per value, in 64-bit lanes, marking the words that have that value."""
    lanes, bits = np.divmod(np.arange(len(values)), _LANE_BITS)
    lane_count = lanes[-1] + 1
    bitsets = np.zeros(cardinality * lane_count, np.uint64)
    np.add.at(bitsets, values * lane_count + lanes, _ONE << bits.astype(np.uint64))
    return bitsets.reshape(cardinality, lane_count)
