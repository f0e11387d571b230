"""Count unigram tokenizer tokens without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text, and the Viterbi recurrence tracks
only the best score and its token count at each position (Kudo, "Subword Regularization", 2018).
This requires no lattice, backtracking or shuffle.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lurescope.llm.batches import as_list, slice_by_bytes
from lurescope.llm.rows import repartition_texts

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Unigram tokenizers score an out-of-vocabulary character this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 32
_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their log probabilities, and the normaliser applied before matching.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, each
    run of unknown characters counts as one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalise: Callable[[str], str] = str

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the text pieces, scores and normaliser from a SentencePiece model file.

        A BPE model is also loaded as a unigram vocabulary. Counts then reflect the highest-scoring
        segmentation into its pieces, which may differ from the result of applying BPE merges.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        non_text_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        text_piece_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in non_text_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in text_piece_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), model.normalize)


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library's Unigram model, including tie-breaking.

    Scores accumulate in double precision, and a path replaces another only if its score is strictly higher.
    Candidates are evaluated in order of start position, so ties favour the longest final piece.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        if not vocabulary.scores:
            raise ValueError("The vocabulary has no pieces")
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._ring_size = max(map(len, vocabulary.scores)) + 1
        self._splits_at_words = _can_cache_word_counts(vocabulary.scores)
        self._known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        normalised = self._vocabulary.normalise(text)
        if self._splits_at_words:
            get_cached_count = self._known.get
            return sum(
                [
                    get_cached_count(word) or self._learn(word)
                    for word in _WORD_PATTERN.findall(normalised)
                ]
            )
        return self._viterbi(normalised)

    def _learn(self, word: str) -> int:
        count = self._viterbi(word)
        if len(self._known) >= _MAX_CACHED_WORDS:
            self._known.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best path, using a ring buffer sized for the longest piece."""
        ring_size = self._ring_size
        best_paths = [(0.0, 0)] * ring_size
        current_end = -1
        best_score = 0.0
        last_unknown_pos = None
        for end, (length, score, token_count) in self._matches(text):
            prefix_score, prefix_count = best_paths[(end - length) % ring_size]
            score += prefix_score
            if end > current_end or score > best_score:
                if token_count is None:
                    token_count = last_unknown_pos != end - 1
                    last_unknown_pos = end
                current_end, best_score = end, score
                best_paths[end % ring_size] = score, prefix_count + token_count
        return best_paths[current_end % ring_size][1]

    def _matches(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """Return matched pieces and unknown characters, ordered by end position and then longest first.

        A token count of ``None`` marks an unknown character that merges with adjacent ones into one token.
        """
        piece_matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return piece_matches
        unknown_matches = (
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._vocabulary.byte_fallback else None,
                ),
            )
            for position, character in enumerate(text)
            if character not in self._characters
        )
        return heapq.merge(piece_matches, unknown_matches, key=itemgetter(0))


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates. Null or empty text counts as 0.

    Tie-breaking follows ``TokenCounter``. Each text is counted in full by a single task regardless of
    length, with only the most recent Viterbi paths held in memory.
    """
    return repartition_texts(documents).mapInArrow(
        partial(_count_partition, vocabulary), "doc_id bigint, n_tokens bigint"
    )


def _can_cache_word_counts(scores: Mapping[str, float]) -> bool:
    """Return whether a word's segmentation is independent of context, so its token count can be cached.

    No piece may cross a word boundary, and rounding in the cumulative score must not affect tie-breaking.
    Single-precision scores leave 29 bits of headroom in the sums; double-precision scores leave none.
    """
    values = np.fromiter(scores.values(), np.float64)
    is_single_precision = np.array_equal(values, values.astype(np.float32))
    return (
        is_single_precision
        and SPACE_MARK in scores
        and all(map(_WORD_PATTERN.fullmatch, scores))
    )


def _count_partition(
    vocabulary: UnigramVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(vocabulary)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        counts = pa.array(map(counter, as_list(chunk["text"])), pa.int64())
        yield pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": counts})
