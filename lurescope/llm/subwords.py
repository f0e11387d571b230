"""Vectorised subword feature hashing for batches of words."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lurescope.llm.batches import (
    as_list,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)


class Features(NamedTuple):
    """Sparse features: the word at index ``words[i]`` has the feature whose weights are in row ``slots[i]``."""

    words: np.ndarray
    slots: np.ndarray


class WordCharacters:
    """Character features of words wrapped in ``<`` and ``>`` boundary markers, hashed to ``2 ** slot_bits`` slots."""

    def __init__(self, words: pa.Array, slot_bits: int) -> None:
        self._bounds = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        self._owners = offsets_to_parent_indices(self._bounds)
        encoded = f"<{'><'.join(as_list(words))}>".encode("utf-32-le")
        self._characters = splitmix64(
            np.frombuffer(encoded, "<u4", count=self._bounds[-1]).astype(np.uint64)
        )
        self._shift = 64 - slot_bits

    def whole_words(self) -> Features:
        """Hash each whole word into a single feature."""
        positions = np.arange(len(self._owners)) - self._bounds[self._owners]
        hashes = np.add.reduceat(
            splitmix64(self._characters + positions.astype(np.uint64)),
            self._bounds[:-1],
        )
        return Features(np.arange(len(hashes)), self._slots(hashes))

    def grams(self, size: int) -> Features:
        """Return features for all character n-grams of length ``size``, including the boundary markers."""
        window_count = max(len(self._owners) - size + 1, 0)
        is_within_word = self._owners[:window_count] == self._owners[size - 1 :]
        hashes = _hash_runs(
            self._characters[offset : offset + window_count] for offset in range(size)
        )
        return Features(
            self._owners[:window_count][is_within_word],
            self._slots(hashes[is_within_word]),
        )

    def affixes(self, size: int) -> Features:
        """Return prefix and suffix features of ``size`` characters plus the boundary marker, skipping shorter words."""
        word_indices = np.flatnonzero(np.diff(self._bounds) >= size + 2)
        starts = np.concatenate(
            [self._bounds[word_indices], self._bounds[word_indices + 1] - size - 1]
        )
        hashes = _hash_runs(
            self._characters[starts + offset] for offset in range(size + 1)
        )
        return Features(np.tile(word_indices, 2), self._slots(hashes))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).astype(np.int32)


class FeatureIndex:
    """Features indexed by word id for lookup during training."""

    def __init__(self, feature_groups: Iterable[Features], word_count: int) -> None:
        words, slots = map(np.concatenate, zip(*feature_groups, strict=True))
        self._slots = slots[np.argsort(words, kind="stable")]
        self._bounds = lengths_to_offsets(np.bincount(words, minlength=word_count))

    def of(self, word_ids: np.ndarray) -> Features:
        """Look up the features of a word sequence. The returned word indices are positions in ``word_ids``."""
        starts = self._bounds[word_ids]
        counts = self._bounds[word_ids + 1] - starts
        return Features(
            np.repeat(np.arange(len(word_ids)), counts),
            self._slots[concat_ranges(starts, counts)],
        )


def sum_word_weights(
    feature_groups: Iterable[Features], weights: np.ndarray, word_count: int
) -> np.ndarray:
    """Sum ``weights`` of shape (outputs, slots) over each word's features, returning shape (words, outputs)."""
    totals = np.zeros((len(weights), word_count))
    for words, slots in feature_groups:
        for total, slot_weights in zip(totals, weights, strict=True):
            total += np.bincount(words, slot_weights[slots], word_count)
    return totals.T


def _hash_runs(columns: Iterable[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(0)
    for characters in columns:
        hashes = (hashes + characters) * np.uint64(0x9E3779B97F4A7C15)
    return hashes
