"""Tests that SimHash fingerprints match a reference implementation and covering masks find all near-duplicates."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from lurescope.llm import queries, recipe
from lurescope.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_edges,
)
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    find_components,
    nulls_last,
    generate_prose,
    count_rows_by,
    split_on_whitespace,
)


def reference_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, radius):
    return find_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= radius
        ),
    )


def brute_force_dedup(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )
    for doc_id, fingerprint in doc_fingerprints:
        yield doc_id, fingerprint, min(
            (
                other_id
                for other_id, other_fingerprint in doc_fingerprints
                if other_fingerprint in groups[fingerprint]
            ),
            key=nulls_last,
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius, seed=radius)
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)
    )
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(63) for _ in range(3)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(22), 4))
        for centre in centres
        for _ in range(150)
    }
    edges = find_hamming_edges(
        make_df(spark, [(fingerprint,) for fingerprint in fingerprints], "node bigint"),
        2,
        bucket_limit=8,
    ).collect()
    expected = group_by_hamming_distance(fingerprints, 2)
    assert 10 < len(set(expected.values())) < len(fingerprints)
    assert find_components(fingerprints, edges) == expected


def test_near_duplicates_and_edge_case_rows_match_brute_force(
    spark, tiny_batches, without_broadcast
):
    original = generate_prose(0, 400)
    near_duplicates = [
        (i, f"{original} {generate_prose(i + 10, i % 5)}") for i in range(40)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (50, original.upper()),
        (51, "two words"),
        (52, "TWO\nwords"),
    ]
    actual = find_near_duplicates(make_corpus_df(spark, rows)).collect()
    unsigned_rows = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert Counter(unsigned_rows) == Counter(brute_force_dedup(rows))
    groups = group_by_hamming_distance({row.fingerprint % 2**64 for row in actual}, 2)
    assert Counter(
        groups[row.fingerprint % 2**64] for row in actual if row.kept
    ) == Counter(set(groups.values()))


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (
            [(2, "A b"), (2, "A b"), (3, "a  B"), (None, "a b"), (None, "c")],
            [(2, "A b"), (None, "c")],
        ),
    ],
)
def test_deduplication_keeps_one_full_row_per_group(spark, rows, kept):
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, rows))
    assert (
        deduplicated_df.columns,
        count_rows_by(deduplicated_df, "doc_id", "text"),
    ) == (make_corpus_df(spark, rows).columns, Counter(kept))


def test_query_formats_fingerprints_as_16_hex_digits(spark, small_data):
    rows = (
        recipe.table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_dedup(rows)
    )
    assert (
        count_rows_by(queries.near_duplicate_groups(spark, small_data), "*") == expected
    )
