"""Vectorised SentencePiece encoding and decoding that matches the reference library's token ids.

No piece spans a word and its trailing spaces, so each batch of a few megabytes is split into words
and deduplicated. The distinct words are encoded together and their ids looked up. No shuffle is needed.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.batches import (
    as_list,
    lengths_to_offsets,
    flatten_code_points,
    map_texts,
    slice_by_total_length,
    flatten_utf8,
)
from lurescope.llm.pair_merging import ABSORBED
from lurescope.llm.piece_model import SPACE_MARK, PieceModel
from lurescope.llm.rows import repartition_texts

_DECODE_BATCH_SIZE = 2**20
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    *,
    add_begin: bool = False,
    add_end: bool = True,
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for every row, including duplicates.

    A null or empty text yields only the requested begin and end ids. When pairs tie on score, the
    leftmost merges first. Out-of-vocabulary characters fall back to byte ids, and special token
    names are treated as plain text. Each text is encoded by a single task in linear time and
    memory, regardless of its length and even if it is a single word.
    """
    prefix_ids = [model.begin_id] * add_begin
    suffix_ids = [model.end_id] * add_end
    if any(special_id < 0 for special_id in prefix_ids + suffix_ids):
        raise ValueError("The model lacks the begin or end id that is asked for")
    token_ids = map_texts(partial(encode_texts, model), "text", "array<int>")
    with_special_ids = F.concat(
        F.lit(prefix_ids).cast("array<int>"),
        token_ids,
        F.lit(suffix_ids).cast("array<int>"),
    )
    return repartition_texts(documents).select(
        "doc_id", with_special_ids.alias("token_ids")
    )


def decode_token_ids(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text. Null or empty arrays decode to an empty string.

    Control ids and null ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary
    id raises an error. Encoding and decoding round-trip, except that U+2581 becomes a space.
    """

    def decode(batch: pa.Array) -> pa.Array:
        row_slices = slice_by_total_length(
            batch.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
        )
        return pa.concat_arrays(
            [decode_texts(model, batch[row_slice]) for row_slice in row_slices]
        )

    return F.arrow_udf(decode, "string")(token_ids)


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text to token ids without adding special tokens."""
    words, word_offsets = _split_before_spaces(texts.cast(pa.string()))
    dict_encoded = words.dictionary_encode()
    ids_per_word = _encode_words(model, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_offsets), ids_per_word.values
    )


def decode_texts(model: PieceModel, token_ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to text."""
    flat_ids = token_ids.flatten()
    ids = flat_ids.drop_null().to_numpy()
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"Token ids must be from 0 to {model.size - 1}")
    list_offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    id_offsets = list_offsets - np.searchsorted(
        np.flatnonzero(flat_ids.is_null()), list_offsets
    )

    is_control = model.is_control[ids]
    non_control_positions = np.flatnonzero(~is_control)
    leading_indices = np.unique(np.searchsorted(non_control_positions, id_offsets))[:-1]
    surface_indices = ids.astype(np.int32)
    surface_indices[non_control_positions[leading_indices]] += model.size
    data, offsets = flatten_utf8(model.surfaces.take(surface_indices))

    # Bytes separated by a control id must not combine into one character.
    split_points = np.union1d(id_offsets, np.flatnonzero(is_control))
    data, offsets = flatten_utf8(
        _decode_utf8(_split_at_offsets(data, offsets[split_points], pa.binary()))
    )
    return _split_at_offsets(
        data, offsets[np.searchsorted(split_points, id_offsets)], pa.string()
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and each text's word offset. Non-empty texts get a prefix space."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = flatten_utf8(
        pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
    )
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return _split_at_offsets(data, starts, pa.string()), np.searchsorted(
        starts, offsets
    )


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    merged = model.merges.merge(
        model.symbols_of(flatten_code_points(words)), pc.utf8_length(words).to_numpy()
    )
    data, offsets = flatten_utf8(words)
    is_char_start = data & 0xC0 != 0x80
    symbols = merged[np.cumsum(is_char_start, dtype=np.int32) - 1]
    ids = np.where(
        symbols >= model.size,
        model.byte_ids[data],
        np.where(is_char_start, symbols, ABSORBED),
    )
    positions = np.flatnonzero(ids != ABSORBED)
    return pa.ListArray.from_arrays(np.searchsorted(positions, offsets), ids[positions])


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in as_list(segments)
        )
        return pa.array(
            _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            for text in escaped
        )


def _split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array of the byte ranges between consecutive offsets, without copying the data."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )
