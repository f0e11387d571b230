"""Hashed word and character n-gram features for the text model."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lurescope.functions.arrays import let, prevent_udf_inlining

# These define the feature space; a stored model is only valid with the values it was trained with.
HASH_DIM = 2**17
MIN_WORD_LENGTH = 2
_CHARACTER_GRAM_SIZES = (3, 4, 5)

# Small enough to pack a row index and a feature id into 32 bits, and to keep intermediate arrays small.
_ROWS_PER_SLICE = 512


class FeatureLimits(NamedTuple):
    """Limits on the leading words and characters used for feature extraction. None means no limit."""

    word_span: int | None = 120
    character_span: int | None = 600


WHOLE_TEXT = FeatureLimits(None, None)


def feature_id(feature: Column | str) -> Column:
    """Hash a feature to its index in the feature space."""
    return (F.crc32(feature) % HASH_DIM).cast("int")


def word_ngram_ids(words: Column | str, max_words: int | None) -> Column:
    """Return unigram and bigram feature ids for the first ``max_words`` words, or all words if None."""

    def hash_ngrams(tokens: Column) -> Column:
        unigrams = F.transform(
            tokens, lambda word: feature_id(F.concat(F.lit("w:"), word))
        )
        bigrams = F.transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda word, prev_index: feature_id(
                F.concat(F.lit("wb:"), F.get(tokens, prev_index), F.lit("_"), word)
            ),
        )
        return F.concat(unigrams, bigrams)

    return let(
        words if max_words is None else F.slice(words, 1, max_words), hash_ngrams
    )


def char_ngram_text(words: Column | str, max_chars: int | None) -> Column:
    """Join words into the input text for character n-grams, truncated to ``max_chars`` if set."""
    text = F.array_join(words, " ")
    return text if max_chars is None else F.substring(text, 1, max_chars)


def all_feature_ids(word_ids_col: str, text_col: str) -> Column:
    """Return the sorted, deduplicated union of the word ids and the ASCII text's character n-gram ids."""
    return _make_char_ngram_hash_udf()(
        prevent_udf_inlining(word_ids_col, F.size),
        prevent_udf_inlining(text_col, F.octet_length),
    )


def _make_char_ngram_hash_udf() -> Callable[[Column, Column], Column]:
    """Build an Arrow UDF that merges a row's word ids with the ``feature_id`` of each character n-gram in its text.

    A post has hundreds of n-grams. Spark interprets array lambdas element by element, which takes
    four times as long as vectorized hashing over a batch of posts.
    """
    crc_tables = {size: _build_crc_table(size) for size in _CHARACTER_GRAM_SIZES}

    def hash_slice(word_ids: pa.ListArray, texts: pa.Array) -> pa.ListArray:
        text_bytes = np.frombuffer("".join(texts.to_pylist()).encode(), dtype=np.uint8)
        row_bases = np.arange(len(texts) + 1, dtype=np.int32) * HASH_DIM
        byte_bases = np.repeat(row_bases[:-1], pc.binary_length(texts).to_numpy())
        packed_keys = [
            np.repeat(row_bases[:-1], word_ids.value_lengths().to_numpy())
            + word_ids.flatten().to_numpy()
        ]
        for size, crc_table in crc_tables.items():
            starts = np.flatnonzero(byte_bases[: 1 - size] == byte_bases[size - 1 :])
            partial_hashes = [
                lookup[text_bytes[starts + position]]
                for position, lookup in enumerate(crc_table)
            ]
            packed_keys.append(
                byte_bases[starts] + np.bitwise_xor.reduce(partial_hashes)
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
        return pa.ListArray.from_arrays(
            np.searchsorted(unique_keys, row_bases).astype(np.int32),
            unique_keys % HASH_DIM,
        )

    @F.arrow_udf(ArrayType(IntegerType()))
    def add_char_ngrams(word_ids: pa.Array, texts: pa.Array) -> pa.Array:
        slices = (
            slice(start, start + _ROWS_PER_SLICE)
            for start in range(0, max(len(texts), 1), _ROWS_PER_SLICE)
        )
        return pa.concat_arrays(
            [hash_slice(word_ids[row_slice], texts[row_slice]) for row_slice in slices]
        )

    return add_char_ngrams


def _build_crc_table(size: int) -> np.ndarray:
    """Build a lookup table by position and byte, such that XORing an n-gram's entries gives its feature id.

    This works because CRC-32 is affine over messages of equal length.
    """

    def ngram_id(position: int, byte: int) -> int:
        return (
            zlib.crc32(
                f"c{size}:".encode() + (byte << 8 * position).to_bytes(size, "little")
            )
            % HASH_DIM
        )

    table = np.array(
        [[ngram_id(position, byte) for byte in range(128)] for position in range(size)],
        dtype=np.int32,
    )
    table[1:] ^= ngram_id(0, 0)
    return table
