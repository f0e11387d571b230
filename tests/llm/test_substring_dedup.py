"""Tests for substring deduplication against a brute-force comparison of word windows."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from lurescope.llm.substring_dedup import (
    remove_repeated_passages,
    rolling_hashes,
    task_and_block_counts,
)
from tests.helpers import largest_task_share, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_prose,
    split_on_whitespace,
)


def brute_force_dedup(rows, width):
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    window_counts = Counter(
        tuple(words[start : start + width])
        for _, words in tokenized_docs
        for start in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized_docs:
        removal_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            if window_counts[tuple(words[start : start + width])] > 1:
                removal_mask[start : start + width] = [True] * width
        removed_spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removal_mask.__getitem__
            )
            if is_removed
        ]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": sum(removal_mask),
            "removed": [
                {"start": span[0], "end": span[-1] + 1} for span in removed_spans
            ],
            "kept_text": " ".join(
                word
                for word, is_removed in zip(words, removal_mask, strict=True)
                if not is_removed
            ),
        }


def assert_matches_brute_force(spark, rows, width):
    actual = records(
        remove_repeated_passages(make_corpus_df(spark, rows), width, block_bytes=4_000)
    )
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, width), key=repr)


def test_repeated_passages_and_edge_case_rows_match_brute_force(spark):
    passage = generate_prose(500, 35)
    short_passage = generate_prose(501, 34)
    rows = [
        *(
            (
                i,
                f"{generate_prose(i + 10, 40)} {passage}\n{generate_prose(i + 100, 40)}",
            )
            for i in range(20)
        ),
        (20, f"first {short_passage} last"),
        (21, f"other {short_passage} end"),
        (22, f"{generate_prose(502, 40)} between {generate_prose(502, 40)}"),
        (23, passage.upper()),
        (24, "la " * 35),
        (25, "li " * 36),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, 35)


@pytest.mark.parametrize("width", [1, 3])
def test_random_repeats_match_brute_force(spark, without_broadcast, width):
    assert_matches_brute_force(
        spark, [(i, generate_prose(i, i % 30, "a b c")) for i in range(150)], width
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (1, "too short")]]
)
def test_handles_input_with_no_full_window(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


def test_duplicate_texts_do_not_cause_partition_skew(spark, without_broadcast):
    deduplicated_df = remove_repeated_passages(
        make_corpus_df(spark, [(i, generate_prose(0, 40)) for i in range(400)]),
        block_bytes=2_000,
    )
    assert largest_task_share(deduplicated_df) < 0.3


def test_rolling_hashes_match_direct_polynomial_evaluation():
    modulus, base = 4_294_967_291, 1_588_635_695
    values = np.random.default_rng(0).integers(2**32, size=300, dtype=np.uint32)
    expected = [
        sum(int(values[start + offset]) * base**offset for offset in range(35))
        % modulus
        for start in range(266)
    ]
    assert rolling_hashes(values, 35, modulus, base).tolist() == expected


@pytest.mark.parametrize("total_bytes", [0, 10**6, 10**9, 5 * 10**10, 10**14])
def test_bytes_per_task_and_block_are_bounded(total_bytes):
    n_tasks, n_blocks = task_and_block_counts(total_bytes)
    assert (
        1 <= n_tasks <= n_blocks
        and total_bytes / n_tasks < 270e6
        and total_bytes / n_blocks < 18e6
    )


def test_finds_repeated_passages_across_buckets(spark):
    shared_passage = generate_prose(0, 60)
    rows = [
        (i, f"{generate_prose(i, 9_000)} {shared_passage if i % 2 else ''} {i}")
        for i in range(1, 50)
    ]
    rows = [
        (doc_id, text.replace(f" {shared_passage}", f" #{doc_id} {shared_passage}"))
        for doc_id, text in rows
    ]
    assert task_and_block_counts(sum(len(text) for _, text in rows))[0] > 2
    removed_counts = dict(
        remove_repeated_passages(make_corpus_df(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert removed_counts == {doc_id: 60 * (doc_id % 2) for doc_id, _ in rows}
