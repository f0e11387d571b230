"""Tests for spelling variant grouping against an exhaustive single-edit search."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from lurescope.llm import spelling
from lurescope.llm.spelling import (
    SpellingSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from tests.helpers import assert_same_rows, make_df, collect_by_key, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_prose,
    count_rows_by,
    with_clashing_columns,
)


def extract_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(word_counts, settings=SpellingSettings()):
    frequent_counts = {
        word: n for word, n in word_counts.items() if n >= settings.min_count
    }
    counts = {
        word: n
        for word, n in frequent_counts.items()
        if len(word) >= settings.min_length
    }
    neighbours = defaultdict(set)
    wildcard_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            wildcard_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in wildcard_index.items():
        variants = words | ({prefix + suffix} & counts.keys())
        for word in variants:
            neighbours[word] |= variants - {word}
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    dominant_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= settings.dominance * counts[word]
    }

    def find_root(word):
        return find_root(dominant_forms[word]) if word in dominant_forms else word

    return [
        {
            "word": word,
            "form": dominant_forms.get(word),
            "root": find_root(word),
            "n": n,
            "n_near": len(neighbours[word]),
        }
        | {"form_n": counts.get(dominant_forms.get(word))}
        for word, n in counts.items()
    ]


def make_occurrences_df(spark, counts):
    counts_df = make_df(spark, counts.items(), "word string, n int")
    return with_clashing_columns(
        counts_df.selectExpr(
            "explode(array_repeat(word, n)) AS word", "n", "n AS form", "n AS width"
        )
    )


@pytest.mark.parametrize("block_words", [3, 2048])
def test_dense_vocabulary_matches_reference(spark, tiny_batches, block_words):
    rng = random.Random(block_words)
    words = (
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aé𐍈", repeat=length)
    )
    counts = {
        word: rng.choice([1, 2, 2, 4, 8, 8, 16, 32])
        for word in words
        if rng.random() < 0.7
    }
    settings = SpellingSettings(min_length=1, dominance=2, block_words=block_words)
    assert_same_rows(
        group_spelling_variants(make_occurrences_df(spark, counts), settings),
        reference_variants(counts, settings),
    )


def test_large_blocks_with_common_prefix_match_reference(spark, without_broadcast):
    rng = random.Random(0)
    counts = {
        "internat" + "".join(suffix): rng.choice([2, 3, 30])
        for suffix in product("abcdefg", repeat=4)
    }
    counts |= {"internat" + "".join(suffix): 300 for suffix in product("abc", repeat=3)}
    settings = SpellingSettings(block_words=400)
    assert_same_rows(
        group_spelling_variants(make_occurrences_df(spark, counts), settings),
        reference_variants(counts, settings),
    )
    blocks_df = spelling._assign_blocks(
        make_df(spark, counts.items(), "word string, n bigint"), settings.block_words
    )
    assert (
        64
        < max(count_rows_by(blocks_df, "width", "before", "outside").values())
        <= settings.block_words
    )


def test_variants_resolve_transitively_to_root(spark):
    counts = {
        "abcdefgh": 20_000,
        "abcdefg": 2_000,
        "abcdefx": 200,
        "abcdeyx": 20,
        "abcdzeyx": 2,
        "abcdef": 90_000,
    }
    counts |= {
        "tieword": 2,
        "tiewordb": 20,
        "tieworda": 20,
        "closely": 3,
        "closelx": 29,
        "oncemore": 1,
        None: 5,
    }
    actual = collect_by_key(
        group_spelling_variants(make_occurrences_df(spark, counts)), "word"
    )
    assert {row["root"] for word, row in actual.items() if word.startswith("abc")} == {
        "abcdefgh"
    }
    assert (
        actual["abcdzeyx"]["form"],
        actual["abcdzeyx"]["form_n"],
        actual["abcdefg"]["n_near"],
    ) == ("abcdeyx", 20, 2)
    assert actual["tieword"]["form"] == "tieworda"
    assert (
        actual["closely"]["form"],
        actual["closely"]["root"],
        actual["closely"]["n_near"],
    ) == (None, "closely", 1)
    assert not {"abcdef", "oncemore", None} & set(actual)


def test_edge_case_rows_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉLÉPHANT Éléphant éléphant, éléphant2Éléphant a×b÷cdefg_a×b÷cdefg"),
        (2, "x" * 9_000),
    ]
    rows += [(3, "x" * 8_999), (3, "x" * 8_999)]
    expected = reference_variants(
        Counter(run for _, text in rows for run in extract_letter_runs(text))
    )
    assert_same_rows(
        group_spelling_variants(extract_word_occurrences(make_corpus_df(spark, rows))),
        expected,
    )


def test_20mb_text_is_not_truncated(spark):
    text = (generate_prose(3, 2_000) + " ") * 1_600 + "y" * 2**20 + " lastword lastword"
    actual = collect_by_key(
        group_spelling_variants(
            extract_word_occurrences(make_corpus_df(spark, [(1, text)]))
        ),
        "word",
    )
    expected = {
        word: n for word, n in Counter(text.split()).items() if len(word) >= 7 and n > 1
    }
    assert (
        len(text) > 20e6
        and {word: row["n"] for word, row in actual.items()} == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_returns_no_rows_without_eligible_words(spark, rows):
    assert (
        records(
            group_spelling_variants(
                extract_word_occurrences(make_corpus_df(spark, rows))
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "setting", [{"min_length": 0}, {"dominance": 1}, {"block_words": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        SpellingSettings(**setting)
