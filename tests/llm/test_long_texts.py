"""Tests that every text operator processes a synthetic 20 MB document without truncating it."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from lurescope.llm import recipe
from lurescope.llm.exact_dedup import find_exact_duplicates
from lurescope.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    identify_languages,
)
from lurescope.llm.licenses import scan_licenses, standard_catalog
from lurescope.llm.quality import QualityModel, QualitySettings, drop_low_quality
from lurescope.llm.simhash import find_near_duplicates
from lurescope.llm.substring_dedup import remove_repeated_passages
from lurescope.llm.token_counts import UnigramVocabulary, count_tokens
from lurescope.llm.tokenizing import Encoder, tokenizer_file
from tests.helpers import submit_for_selected_tests
from tests.llm.corpora import make_corpus_df, generate_prose

WORDS = [generate_prose(seed, 20).replace(" ", "") for seed in range(101)]
LINE = " ".join(WORDS) + "\n"
REPEATS = 1_800
ENDING = "end end\n\nSPDX-License-Identifier: MIT"
TEXT = LINE * REPEATS + ENDING
WORD_COUNT = len(WORDS) * REPEATS + 4


def packing(documents):
    encoder = Encoder.from_file(tokenizer_file(recipe.PACKING_TOKENIZER))
    line_tokens, ending_tokens = map(len, encoder.encode(pa.array([LINE, ENDING])))
    sequences_df = corpus_pipeline.pack(documents.sparkSession, documents, "")
    return (
        sequences_df.selectExpr("sum(n_tokens)"),
        line_tokens * REPEATS + ending_tokens + 1,
    )


def exact_dedup(documents):
    result_df = find_exact_duplicates(documents, block_bytes=2**22)
    return (
        result_df.select("text_sha256"),
        hashlib.sha256("".join(TEXT.split()).encode()).hexdigest(),
    )


def quality(documents):
    # The only positive signal is the consecutive repeated word near the end of the text.
    settings = QualitySettings(slot_bits=4, dimensions=1)
    model = QualityModel(
        settings, 1e9 * np.eye(19, 1, -16), np.array([[0.0, 1.0]]), np.array([2.0, 0.0])
    )
    return drop_low_quality(documents, model).selectExpr("length(text)"), len(TEXT)


def substring_dedup(documents):
    return remove_repeated_passages(documents).select("kept_text"), " ".join(
        ENDING.split()
    )


def token_counts(documents):
    vocabulary = UnigramVocabulary(
        dict.fromkeys([*WORDS, " ", "\n", ENDING], -1.0), False, str
    )
    return (
        count_tokens(documents, vocabulary).select("n_tokens"),
        2 * len(WORDS) * REPEATS + 1,
    )


def language_id(documents):
    model = LanguageModel(
        LanguageSettings(slot_bits=4),
        ["aa"],
        [pa.array(["x"])],
        np.zeros((1, 17)),
        np.zeros((1, 1)),
    )
    return identify_languages(documents, model).selectExpr("spans[0].end"), WORD_COUNT


def simhash(documents):
    words = TEXT.lower().split()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in range(len(words) - 2)
    ]
    bit_means = (
        np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        .reshape(-1, 64)
        .mean(axis=0)
    )
    return (
        find_near_duplicates(documents).select("fingerprint"),
        np.packbits(bit_means > 0.5).view(">i8")[0],
    )


def licenses(documents):
    return scan_licenses(documents, standard_catalog()).select("licenses"), ["MIT"]


def mixing(documents):
    return corpus_pipeline.mix(documents.sparkSession, documents, "").selectExpr(
        "length(text)"
    ), len(TEXT)


OPERATORS = (
    language_id,
    exact_dedup,
    mixing,
    simhash,
    packing,
    substring_dedup,
    token_counts,
    quality,
    licenses,
)
CASES = {operator.__name__: operator for operator in OPERATORS}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("long") / "documents")
    make_corpus_df(spark, [(1, TEXT, "web")], "source string").write.parquet(path)

    def run_case(name):
        result_df, expected = CASES[name](spark.read.parquet(path))
        return result_df.collect(), expected

    yield from submit_for_selected_tests(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_processes_long_text_without_truncation(outcomes, name):
    rows, expected = outcomes[name].result()
    assert len(TEXT) > 20e6 and rows == [(expected,)]
