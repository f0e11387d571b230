"""Signatures built from a post's sorted top terms, used to group posts that share a narrative."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lurescope.functions.batches import apply_text_udf
from lurescope.functions.characters import TOKEN_CHARS, WORD_CHARS

MAX_KEYWORD_TERMS = 8
MAX_TEXT_TERMS = 10
_MIN_TERM_LENGTH = 3
_KEYWORD_SEPARATORS = ",;|/\n\t"


def content_words(
    words: Column | str, stopwords: Sequence[str], min_length: int
) -> Column:
    """Filter out stop words and words shorter than ``min_length`` bytes."""
    return F.filter(
        words,
        lambda word: (F.octet_length(word) >= min_length) & ~word.isin(*stopwords),
    )


def text_signature(text_column: str, stopwords: Sequence[str]) -> Column:
    """Return the most frequent words, sorted and joined by ``|``. Expects ASCII-folded text without links or tags."""
    return _build_signature(
        text_column,
        {char: char for char in WORD_CHARS},
        pc.ascii_split_whitespace,
        stopwords,
        MAX_TEXT_TERMS,
    )


def keyword_signature(keywords_column: str, stopwords: Sequence[str]) -> Column:
    """Return the most frequent keywords in an ASCII-folded list, sorted and joined by ``|``. Phrases are not split."""

    def split_keywords(keyword_lists: pa.StringArray) -> pa.ListArray:
        raw_keywords = pc.split_pattern(keyword_lists, ",")
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(raw_keywords.flatten())
        )
        return pa.ListArray.from_arrays(
            raw_keywords.offsets, pc.binary_join(tokens, " ")
        )

    char_map = {char: char for char in TOKEN_CHARS} | dict.fromkeys(
        _KEYWORD_SEPARATORS, ","
    )
    return _build_signature(
        keywords_column, char_map, split_keywords, stopwords, MAX_KEYWORD_TERMS
    )


def narrative_signature(keyword_sig: Column, text_sig: Column) -> Column:
    """Return the prefixed keyword signature, falling back to the text signature; ``''`` if both are empty."""
    return (
        F.when(keyword_sig != "", F.concat(F.lit("kw:"), keyword_sig))
        .when(text_sig != "", F.concat(F.lit("tx:"), text_sig))
        .otherwise("")
    )


def signature_terms(signature: Column | str) -> Column:
    """Split a narrative signature into its terms, dropping the prefix."""
    return F.array_remove(
        F.split(F.substr(signature, F.lit(len("kw:") + 1)), r"\|"), ""
    )


def is_weak(terms: Column | str, weak_terms: Sequence[str]) -> Column:
    """Check whether ``terms`` is empty or contains only ``weak_terms``, such as greetings and media words."""
    return F.forall(terms, lambda term: F.lower(term).isin(*weak_terms))


def _build_signature(
    column: str,
    char_map: Mapping[str, str],
    tokenize: Callable[[pa.StringArray], pa.ListArray],
    stopwords: Sequence[str],
    max_terms: int,
) -> Column:
    """Build a signature from each text's ``max_terms`` most frequent terms, breaking ties by first occurrence."""

    def compute_signatures(texts: pa.StringArray) -> pa.Array:
        token_lists = tokenize(texts)
        encoded = token_lists.flatten().dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        terms = encoded.dictionary.take(sort_order)
        ranks = np.empty(len(terms), dtype=np.int64)
        ranks[sort_order] = np.arange(len(terms))
        is_stopword = pc.is_in(terms, pa.array(stopwords, pa.string())).to_numpy(
            zero_copy_only=False
        )
        is_eligible = (
            pc.binary_length(terms).to_numpy() >= _MIN_TERM_LENGTH
        ) & ~is_stopword

        # Pack each occurrence into one key: row index in the high 32 bits, alphabetical rank in the low 32 bits.
        token_ranks = ranks[encoded.indices.to_numpy()]
        packed_keys = (
            pc.list_parent_indices(token_lists).to_numpy() << 32 | token_ranks
        )[is_eligible[token_ranks]]
        unique_keys, first_indices, counts = np.unique(
            packed_keys, return_index=True, return_counts=True
        )
        rows = unique_keys >> 32
        terms_per_row = np.bincount(rows, minlength=len(texts))
        position_in_row = (
            np.arange(len(rows)) - (terms_per_row.cumsum() - terms_per_row)[rows]
        )
        top_indices = np.sort(
            np.lexsort((first_indices, -counts, rows))[position_in_row < max_terms]
        )
        offsets = np.concatenate(
            ([0], np.minimum(terms_per_row, max_terms).cumsum())
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, terms.take(unique_keys[top_indices] & 0xFFFFFFFF)
            ),
            "|",
        )

    return apply_text_udf(column, char_map, StringType(), compute_signatures)
