"""Vectorised byte-pair encoding (BPE) merges over many words stored in flat arrays.

Each round merges the leftmost lowest-rank pair of every word. The arrays are then compacted and words
with no mergeable pair are dropped, so the cost of a round depends only on the words still active.

A word can take as many rounds as it has symbols, so long words are merged in overlapping windows.
A tokenization is correct if and only if every two adjacent pieces are unchanged when encoded in
isolation, because the first merge across their boundary would also occur there. Two windows with the
same piece at the same position can therefore be spliced at it, matching the result for the whole word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from lurescope.llm.batches import lengths_to_offsets, concat_ranges

# Placeholder for a symbol that has been merged into the piece to its left.
ABSORBED = -1

WINDOW_SIZE = 256
_WINDOW_OVERLAP = 48
_WINDOWS_PER_BATCH = 1024
_SYMBOL_BITS = 32
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Sorted lookup table of mergeable symbol ``pairs`` with their ranks and results. The last row is a sentinel."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], tuple[int, int]]) -> MergeTable:
        """Build a table from ``(left, right): (rank, result)``. Lower ranks merge first; ties merge left to right."""
        rows = sorted(
            (left << _SYMBOL_BITS | right, *entry)
            for (left, right), entry in merges.items()
        )
        pairs, ranks, results = np.array(
            [*rows, (np.iinfo(np.int64).max, _NO_RANK, ABSORBED)]
        ).T
        return cls(pairs.copy(), ranks.astype(np.int32), results.astype(np.int32))

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated non-empty words. Each piece is stored at the position of its first symbol."""
        merged = symbols.copy()
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= WINDOW_SIZE
        in_short_word = np.repeat(is_short, lengths)
        merged[in_short_word] = self._in_rounds(
            symbols[in_short_word], lengths[is_short]
        )
        for start, stop in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            merged[start:stop] = self._by_windows(symbols[start:stop])
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index of each pair, or the sentinel's index if the pair is not in the table."""
        keys = left.astype(np.int64) << _SYMBOL_BITS | right
        rows = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[rows] == keys, rows, -1)

    def _in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        merged = symbols.copy()
        positions = np.arange(len(symbols))
        pair_rows = self._find(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pair_rows[offsets[1:] - 1] = -1
            # Pack the index into the low bits so one minimum per word gives its best rank and leftmost matching pair.
            priorities = self.ranks[pair_rows].astype(
                np.int64
            ) << _SYMBOL_BITS | np.arange(len(positions))
            best_ranks, left_indices = np.divmod(
                np.minimum.reduceat(priorities, offsets[:-1]), 1 << _SYMBOL_BITS
            )
            is_active = best_ranks != _NO_RANK
            left_indices = left_indices[is_active]
            merged[positions[left_indices]] = self.results[pair_rows[left_indices]]
            merged[positions[left_indices + 1]] = ABSORBED

            keep_mask = np.repeat(is_active, lengths)
            keep_mask[left_indices + 1] = False
            positions = positions[keep_mask]
            pair_rows = pair_rows[keep_mask]
            lengths = lengths[is_active] - 1
            left_indices += lengths_to_offsets(lengths)[:-1] - offsets[:-1][is_active]
            stale_pairs = np.concatenate([left_indices - 1, left_indices])
            pair_rows[stale_pairs] = self._find(
                merged[positions[stale_pairs]],
                merged[positions.take(stale_pairs + 1, mode="wrap")],
            )
        return merged

    def _by_windows(self, word: np.ndarray) -> np.ndarray:
        # Windows become misaligned in periodic text, where identical windows also recur, so cache the results.
        @lru_cache(maxsize=WINDOW_SIZE)
        def merge_segment(segment: bytes) -> np.ndarray:
            symbols = np.frombuffer(segment, word.dtype)
            return self._in_rounds(symbols, np.array([len(symbols)]))

        merged = np.full_like(word, ABSORBED)
        for start, window in self._windows(word):
            stop, lookback = start + len(window), 0
            while (
                start
                and not (
                    matches := (window == merged[start:stop]) & (window != ABSORBED)
                ).any()
            ):
                start = max(start - lookback, 0)
                while merged[start] == ABSORBED:
                    start -= 1
                window = merge_segment(word[start:stop].tobytes())
                lookback = 2 * lookback + _WINDOW_OVERLAP
            splice_offset = matches.argmax() if start else 0
            merged[start + splice_offset : stop] = window[splice_offset:]
        return merged

    def _windows(self, word: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window's start offset and the result of merging it as a standalone word."""
        all_starts = np.arange(
            0, len(word) - _WINDOW_OVERLAP, WINDOW_SIZE - _WINDOW_OVERLAP
        )
        for starts in np.split(
            all_starts, range(_WINDOWS_PER_BATCH, len(all_starts), _WINDOWS_PER_BATCH)
        ):
            lengths = np.minimum(len(word) - starts, WINDOW_SIZE)
            merged = self._in_rounds(word[concat_ranges(starts, lengths)], lengths)
            yield from zip(
                starts.tolist(), np.split(merged, np.cumsum(lengths[:-1])), strict=True
            )
