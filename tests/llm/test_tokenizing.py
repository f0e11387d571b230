"""Tests that encoding by distinct words matches the tokenizer's ids, regardless of slice size."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from lurescope.llm import recipe, tokenizing
from lurescope.llm.tokenizing import WordEncoder, tokenizer_file

TEXT_FRAGMENTS = [
    "Word",
    "word,",
    "WORD.",
    "Émile's",
    "İz!",
    "42",
    "🔥",
    "a-b",
    "<|endoftext|>",
    " ",
    " ",
    "\n",
    "\xa0",
]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder.from_file(tokenizer_file(recipe.PACKING_TOKENIZER))


def assert_ids_match_tokenizer(encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("slice_bytes", "slice_words"), [(1, 1), (40, 7), (300, 2), (2**20, 2**20)]
)
def test_token_ids_are_independent_of_slice_size(
    encoder, monkeypatch, slice_bytes, slice_words
):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(tokenizing, "_SLICE_WORDS", slice_words)
    rng = random.Random(slice_bytes)
    assert_ids_match_tokenizer(
        encoder,
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 5, 90])))
            for _ in range(200)
        ],
    )


@pytest.mark.parametrize("texts", [[], [""], ["", " \n", ""], ["\xa0"]], ids=ascii)
def test_handles_empty_and_whitespace_only_batches(encoder, texts):
    assert_ids_match_tokenizer(encoder, texts)


def test_lazy_encoding_does_not_materialize_full_batch(encoder):
    texts = pa.array(["unbelievably zyxwvutsrq qqqjjjzzz " * 100] * 5_000)
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    total_bytes = 0
    for ids in encoder.encode_lazily(texts):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        total_bytes = total_bytes + ids.nbytes
    assert peak_bytes < total_bytes / 2


def test_alphabetic_words_skip_tokenizer_preprocessing(encoder, monkeypatch):
    original_encode = WordEncoder._encode_in_full
    calls = []

    def record_and_encode(self, words):
        calls.append(set(words.to_pylist()))
        return original_encode(self, words)

    monkeypatch.setattr(WordEncoder, "_encode_in_full", record_and_encode)
    assert_ids_match_tokenizer(encoder, ["Harbour%%% straße, été 42 it's"])
    assert calls[-1] == {"", "%%%", ",", "42", "it's"}


def test_latin_letters_with_ascii_suffixes_match_tokenizer(encoder):
    letters = map(chr, range(0x41, 0x180))
    ascii_chars = list(map(chr, range(0x21, 0x7F)))
    assert_ids_match_tokenizer(
        encoder,
        [
            " ".join(f"{letter}a{letter}{char}{char}" for char in ascii_chars)
            for letter in letters
        ],
    )
