"""Vectorized token and character counts over full texts."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from lurescope.functions.batches import apply_text_udf
from lurescope.functions.characters import ALPHANUMERIC, TOKEN_CHARS

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "small_letters": string.ascii_lowercase,
    "digits": string.digits,
    "marks": "!?",
}
_RUN_LENGTH = 5


def token_counts(normalized_col: str, calls_to_action: Sequence[str]) -> Column:
    """Return a struct of token counts for a normalized text column.

    The fields are ``tokens`` (total), ``different`` (distinct), ``commonest`` (occurrences of the most
    frequent token) and ``calls`` (call-to-action tokens).
    """
    schema = _integer_struct_type("tokens", "different", "commonest", "calls")

    def count_tokens(texts: pa.StringArray) -> pa.Array:
        token_lists = pc.ascii_split_whitespace(texts)
        is_token = pc.not_equal(token_lists.flatten(), "")
        row_indices = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
        encoded = token_lists.flatten().filter(is_token).dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        is_cta = pc.is_in(
            pc.ascii_trim(encoded.dictionary, "#@$"),
            pa.array(calls_to_action, pa.string()),
        )
        row_token_keys, frequencies = np.unique(
            row_indices << 32 | token_ids, return_counts=True
        )
        max_freq = np.zeros(len(texts), dtype=np.int64)
        np.maximum.at(max_freq, row_token_keys >> 32, frequencies)
        total, distinct, ctas = (
            np.bincount(indices, minlength=len(texts))
            for indices in (
                row_indices,
                row_token_keys >> 32,
                row_indices[is_cta.to_numpy(zero_copy_only=False)[token_ids]],
            )
        )
        return pa.StructArray.from_arrays(
            np.array([total, distinct, max_freq, ctas], dtype=np.int32), schema.names
        )

    return apply_text_udf(
        normalized_col,
        {char: char.lower() for char in TOKEN_CHARS},
        schema,
        count_tokens,
    )


def character_counts(text_col: str) -> Column:
    """Count ASCII ``capitals``, ``small_letters``, ``digits`` and exclamation or question ``marks`` per text.

    ``has_run`` is true if the same ASCII letter or digit appears five times in a row.
    """
    schema = _integer_struct_type(*_CHARACTER_CLASSES).add("has_run", BooleanType())
    lookup_tables = [
        bytes(chr(byte) in members for byte in range(256))
        for members in _CHARACTER_CLASSES.values()
    ]
    run_pattern = "|".join(char * _RUN_LENGTH for char in ALPHANUMERIC)

    def count_characters(texts: pa.StringArray) -> pa.Array:
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, dtype=np.int32)
        text_bytes = data.to_pybytes()
        positions = (
            np.flatnonzero(np.frombuffer(text_bytes.translate(table), dtype=bool))
            for table in lookup_tables
        )
        counts = [
            np.diff(np.searchsorted(matches, offsets)).astype(np.int32)
            for matches in positions
        ]
        return pa.StructArray.from_arrays(
            [*counts, pc.match_substring_regex(texts, run_pattern)], schema.names
        )

    char_map = {
        char: char for members in _CHARACTER_CLASSES.values() for char in members
    }
    return apply_text_udf(text_col, char_map, schema, count_characters)


def _integer_struct_type(*names: str) -> StructType:
    return StructType([StructField(name, IntegerType()) for name in names])
