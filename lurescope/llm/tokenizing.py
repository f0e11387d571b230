"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lurescope.llm.batches import (
    TokenizedTexts,
    as_list,
    lengths_to_offsets,
    release_memory,
    slice_by_total_length,
    slice_by_bytes,
    split_words,
)

TOKEN_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 1_000
_SLICE_BYTES = 2 * 2**20
_SLICE_WORDS = 2**18
# Latin letters except the dotted capital I, whose lowercase form ends in a combining mark that merges with punctuation.
_PLAIN_WORD_PATTERN = "^([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-&(-/:;=?@]*)$"
# Words that need no further normalization or pre-tokenization.
_LOWERCASE_ASCII_PATTERN = "^[a-z]+$"
_LOWERCASE_LATIN_PATTERN = "^[a-zß-öø-ÿ]+$"
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = " Two  Words,\nand\tMORE?! Émile's 42"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


@dataclass(frozen=True)
class Encoder:
    """Tokenizer wrapper that is serialized to the executors, so only the driver needs the tokenizer file."""

    tokenizer: Tokenizer

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer and disable any truncation or padding configured in its file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each full text, without adding special tokens."""
        return list(self.encode_lazily(texts))

    def encode_lazily(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the same token ids as ``encode`` without holding all results in memory."""
        for text in as_list(texts):
            yield np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
            )


@dataclass(frozen=True)
class WordEncoder(Encoder):
    """Encoder that deduplicates the words in each batch to produce the same ids several times faster.

    Requires a tokenizer that ignores case and whitespace and never merges punctuation with letters.
    """

    def __post_init__(self) -> None:
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(self.encode(probe), list(super().encode_lazily(probe))):
            raise ValueError(
                "This tokenizer depends on case or white space; use Encoder instead"
            )

    def encode_lazily(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = _split_in_slices(texts)
        word_parts = _split_in_slices(words.distinct, _normalize_words)
        token_ids_by_word = pa.concat_arrays(
            _concat_token_ids(word_parts, self._encode_words(word_parts.distinct))
        )
        for chunk in _concat_token_ids(words, token_ids_by_word):
            token_ids = chunk.values.to_numpy()
            yield from (
                token_ids[start:stop]
                for start, stop in pairwise(chunk.offsets.to_numpy())
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, using a fast path for lowercase ones because preprocessing costs more than the model."""
        fast_paths = self._shortcuts()
        routes = np.full(len(words), len(fast_paths), np.int8)
        for route, pattern in reversed(list(enumerate(fast_paths))):
            routes[
                pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
            ] = route
        encoders = enumerate([*fast_paths.values(), self._encode_in_full])
        token_ids = pa.concat_arrays(
            [encode(words.filter(routes == route)) for route, encode in encoders]
        )
        return token_ids.take(
            np.argsort(np.argsort(routes, kind="stable"), kind="stable")
        )

    def _shortcuts(self) -> dict[str, Callable[[pa.Array], pa.ListArray]]:
        """Return fast-path encoders keyed by word pattern.

        A fast path is included only if the model has an end-of-word suffix and its ids match the full tokenizer's.
        """
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix or any(
            token.content.isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return {}
        vocabulary = self.tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        whitespace = pre_tokenizers.WhitespaceSplit()
        byte_level = pre_tokenizers.Sequence(
            [
                whitespace,
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        samples = pa.array(
            [*_LOWERCASE_LETTERS, _LOWERCASE_LETTERS * 3, "unbelievably" * 20, "the"]
        )
        fast_paths = {}
        for pattern, pre_tokenizer in (
            (_LOWERCASE_ASCII_PATTERN, whitespace),
            (_LOWERCASE_LATIN_PATTERN, byte_level),
        ):
            minimal_tokenizer = Tokenizer(self.tokenizer.model)
            minimal_tokenizer.pre_tokenizer = pre_tokenizer
            encode = partial(_encode_with_word_boundaries, minimal_tokenizer, ends_word)
            probe = samples.filter(pc.match_substring_regex(samples, pattern))
            if encode(probe).equals(self._encode_in_full(probe)):
                fast_paths[pattern] = encode
        return fast_paths

    def _encode_in_full(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, TOKEN_TYPE)]
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = as_list(words[start : start + _WORDS_PER_CALL])
            encoding = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, TOKEN_TYPE))
            lengths[start : start + len(word_batch)] = np.bincount(
                encoding.word_ids, minlength=len(word_batch)
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(id_chunks)
        )


def _encode_with_word_boundaries(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode space-joined words without tracking offsets, then split the ids after each end-of-word token."""
    id_chunks = [np.empty(0, TOKEN_TYPE)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        text = " ".join(as_list(words[start : start + _WORDS_PER_CALL]))
        [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        id_chunks.append(np.array(encoding.ids, TOKEN_TYPE))
    token_ids = np.concatenate(id_chunks)
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.flatnonzero(ends_word[token_ids]) + 1]), token_ids
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation, so "Word," and "word." share the same word part."""
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), _PLAIN_WORD_PATTERN, r"\1 \2"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


def _split_in_slices(
    texts: pa.Array, preprocess: Callable[[pa.Array], pa.Array] = lambda texts: texts
) -> TokenizedTexts:
    """Preprocess texts and apply ``split_words`` in slices, as splitting uses several times the input's memory."""
    chunks = [
        split_words(preprocess(texts[row_slice]))
        for row_slice in list(slice_by_bytes(texts, _SLICE_BYTES)) or [slice(0)]
    ]
    merged = (
        pa.chunked_array([chunk.distinct for chunk in chunks], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    id_maps = np.split(
        merged.indices.to_numpy(),
        lengths_to_offsets([len(chunk.distinct) for chunk in chunks])[1:-1],
    )
    release_memory()
    word_ids = np.concatenate(
        [id_map[chunk.ids] for chunk, id_map in zip(chunks, id_maps, strict=True)]
    )
    return TokenizedTexts(
        merged.dictionary,
        word_ids,
        lengths_to_offsets(np.concatenate([np.diff(chunk.bounds) for chunk in chunks])),
    )


def _concat_token_ids(
    words: TokenizedTexts, token_ids_by_word: pa.ListArray
) -> Iterator[pa.ListArray]:
    """Concatenate per-word token ids into per-text lists, yielding one slice of texts at a time."""
    for row_slice in list(
        slice_by_total_length(np.diff(words.bounds), _SLICE_WORDS)
    ) or [slice(0, 0)]:
        bounds = words.bounds[row_slice.start : row_slice.stop + 1]
        ordered_ids = token_ids_by_word.take(words.ids[bounds[0] : bounds[-1]])
        release_memory()
        yield pa.ListArray.from_arrays(
            ordered_ids.offsets.take(bounds - bounds[0]), ordered_ids.values
        )
