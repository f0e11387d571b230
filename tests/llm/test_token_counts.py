"""Tests for token counting against a reference unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from lurescope.llm import queries, recipe
from lurescope.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from lurescope.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, count_rows_by


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        tokenizer_file(recipe.COUNTING_VOCABULARY)
    )


def expected_token_counts(vocabulary, rows):
    byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)] * vocabulary.byte_fallback
    pieces = [
        *((piece, 0.0) for piece in ["<unk>", *byte_pieces]),
        *vocabulary.scores.items(),
    ]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return Counter(
        (doc_id, len(model.tokenize(vocabulary.normalise(text or ""))))
        for doc_id, text in rows
    )


def test_ties_are_broken_by_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert TokenCounter(UnigramVocabulary(scores))("abcd") == len(["a", "b", "cd"])


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -30.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("ab▁é🙂", max_size=30),
)
def test_counts_match_tokenizer_with_tied_scores_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert expected_token_counts(vocabulary, [(1, text)]) == {
        (1, TokenCounter(vocabulary)(text)): 1
    }


def test_floating_point_tie_breaking_matches_tokenizer():
    vocabulary = UnigramVocabulary({"▁": -0.7, "a": -0.1, "b": -0.2, "ab": -0.3})
    text = "▁ab" * 200
    assert expected_token_counts(vocabulary, [(1, text)]) == {
        (1, TokenCounter(vocabulary)(text)): 1
    }


def test_peak_memory_is_bounded_for_text_without_spaces():
    token_counter = TokenCounter(
        UnigramVocabulary({"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -1.0})
    )
    text = "ab?" * 10_000
    tracemalloc.start()
    try:
        assert token_counter(text) == 20_000
        assert tracemalloc.get_traced_memory()[1] < 16 * len(text)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_handles_empty_input_and_edge_case_rows(spark, vocabulary, tiny_batches, rows):
    assert count_rows_by(
        count_tokens(make_corpus_df(spark, rows), vocabulary), "doc_id", "n_tokens"
    ) == expected_token_counts(vocabulary, rows)


def test_query_counts_tokens_for_every_document(spark, small_data, vocabulary):
    rows = (
        recipe.table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    assert count_rows_by(
        queries.unigram_token_counts(spark, small_data), "*"
    ) == expected_token_counts(vocabulary, rows)
