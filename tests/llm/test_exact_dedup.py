"""Tests that block-based deduplication groups texts if and only if they are equal, ignoring whitespace."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from lurescope.llm.exact_dedup import (
    partition_blocks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import largest_task_share, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    nulls_last,
    count_rows_by,
    split_on_whitespace,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last(row[0]))
    ):
        groups["".join(split_on_whitespace(text))].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def make_similar_texts():
    """Return rows with many shared blocks and prefixes, a spaced variant of each, and one heavily duplicated text."""
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("aé", repeat=length)
    ]
    return list(
        enumerate([*texts, *(" ".join(text) for text in texts), *["aaaaaaaaa"] * 60])
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text.replace(" ", "\n\t")),
        (2, long_text + "!"),
        (3, "o n e"),
        (None, "one"),
    ]
    assert count_rows_by(
        find_exact_duplicates(make_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


def test_equal_blocks_get_same_id_across_partitions_and_batches(
    spark, tiny_batches, without_broadcast
):
    result_df = find_exact_duplicates(
        make_corpus_df(spark, make_similar_texts()), block_bytes=2
    )
    assert count_rows_by(result_df, *COLUMNS) == brute_force_dedup(make_similar_texts())


def test_spreads_skewed_block_without_range_partitioning(spark, without_broadcast):
    rows = [
        (doc_id, "the same" if doc_id % 3 else f"text {doc_id}")
        for doc_id in range(6_000)
    ]
    blocks_df = partition_blocks(make_corpus_df(spark, rows))
    assert largest_task_share(
        blocks_df
    ) < 0.35 and "rangepartitioning" not in physical_plan(blocks_df)
    assert count_rows_by(
        find_exact_duplicates(make_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


def test_hash_collisions_do_not_affect_results(spark, tiny_batches, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) % 2)
    result_df = find_exact_duplicates(
        make_corpus_df(spark, make_similar_texts()), block_bytes=5
    )
    assert count_rows_by(result_df, *COLUMNS) == brute_force_dedup(make_similar_texts())


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (
            [
                (2, "a b", "y"),
                (2, "a b", "x"),
                (1, "ab", "z"),
                (None, "c", None),
                (5, None, "v"),
                (6, "", "w"),
            ],
            [(2, "a b", "x"), (None, "c", None), (5, None, "v")],
        ),
    ],
)
def test_drop_duplicates_keeps_one_full_row_per_group(spark, rows, kept):
    documents = make_corpus_df(spark, rows, "source string")
    deduped_df = drop_exact_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert count_rows_by(deduped_df, "doc_id", "text", "source") == Counter(kept)


def test_drop_duplicates_adds_only_one_document_shuffle(spark, without_broadcast):
    plan = physical_plan(
        drop_exact_duplicates(make_corpus_df(spark, [(1, "a"), (2, "a")]))
    )
    assert len(
        re.findall(r"Exchange hashpartitioning\((?:cast\()?row_key", plan)
    ) == len(["documents", "kept keys"])
