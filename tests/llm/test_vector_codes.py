"""Compare product quantization with a reference k-means implementation that uses integer arithmetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from lurescope.llm import queries
from lurescope.llm.vector_codes import (
    QuantizationSettings,
    compress_vectors,
    fit_codebooks,
    decode_vector,
)
from tests.helpers import SqlEngine, assert_same_rows, make_df, collect_by_key, records
from tests.llm.corpora import nulls_last, count_rows_by, with_clashing_columns

INVALID_VECTORS = [
    None,
    [None] * 8,
    [math.nan] * 8,
    [1.0] * 7 + [math.inf],
    [-math.inf] * 8,
]


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def compute_reference_codes(rows, settings):
    """Return the expected codebooks and a Counter of (id, code, squared error) tuples."""
    scaled_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    scaled_rows.sort(key=lambda row: (nulls_last(row[0]), row[1]))
    width = len(scaled_rows[0][1]) // settings.parts
    subvectors = [
        [vector[start : start + width] for start in range(0, len(vector), width)]
        for _, vector in scaled_rows
    ]
    codebooks = [
        [parts[position] for parts in subvectors[: settings.entries]]
        for position in range(settings.parts)
    ]

    def find_nearest_centroid(part, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(part, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    for _ in range(settings.rounds):
        for position, codebook in enumerate(codebooks):
            assignments = [
                find_nearest_centroid(parts[position], codebook)[1]
                for parts in subvectors
            ]
            for index in set(assignments):
                members = [
                    parts[position]
                    for parts, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    encoded = [
        list(zip(*map(find_nearest_centroid, parts, codebooks))) for parts in subvectors
    ]
    return codebooks, Counter(
        (row[0], bytes(code), sum(errors))
        for row, (errors, code) in zip(scaled_rows, encoded)
    )


def assert_codes_match_reference(spark, rows, settings, invalid_rows=()):
    df = embeddings(spark, [*invalid_rows, *rows]).repartition(3)
    codebooks = fit_codebooks(df, settings)
    expected_codebooks, expected_codes = compute_reference_codes(rows, settings)
    assert codebooks.entries.tolist() == expected_codebooks
    assert (
        count_rows_by(compress_vectors(df, codebooks), "vec_id", "code", "error")
        == expected_codes
    )


def test_codes_match_reference_with_duplicate_null_and_invalid_rows(
    spark, tiny_batches
):
    vectors = np.random.default_rng(0).normal(scale=0.2, size=(120, 16)).tolist()
    rows = [
        *enumerate(vectors[:100]),
        *((3, vector) for vector in vectors[100:104]),
        (None, vectors[110]),
    ]
    rows += [(500 + offset, vectors[7]) for offset in range(50)] + rows[:2]
    assert_codes_match_reference(
        spark,
        rows,
        QuantizationSettings(),
        [(-index, vector) for index, vector in enumerate(INVALID_VECTORS)],
    )


def test_ties_use_lowest_index_and_values_round_down(spark):
    vectors = np.random.default_rng(1).choice([-1.5, -0.5, 0.5], size=(60, 4)).tolist()
    assert_codes_match_reference(
        spark,
        list(enumerate(vectors)),
        QuantizationSettings(scale=1, parts=2, entries=5, rounds=3),
    )


def test_handles_fewer_vectors_than_centroids_and_extreme_values(spark):
    rows = [(1, [46_000.0] * 64), (2, [-46_000.0] * 64), (3, [0.0] * 64)]
    assert_codes_match_reference(spark, rows, QuantizationSettings(rounds=1))
    assert_codes_match_reference(spark, rows, QuantizationSettings(entries=1, rounds=0))


def test_unencodable_vectors_get_null_codes(spark):
    valid_rows = [(10 + index, [index / 7] * 8) for index in range(3)]
    df = embeddings(
        spark, [(1, []), (2, [0.5] * 3), (3, [0.5] * 16), (4, [1e300] * 8), *valid_rows]
    )
    codebooks = fit_codebooks(df, QuantizationSettings(rounds=1))
    codes_df = compress_vectors(df, codebooks)
    rows_by_id = collect_by_key(
        codes_df.withColumn("vector", decode_vector("code", codebooks)), "vec_id"
    )
    assert all(
        list(rows_by_id[vec_id].values()) == [vec_id, None, None, None]
        for vec_id in range(1, 5)
    )
    assert all(
        rows_by_id[vec_id]["vector"] == pytest.approx(vector, abs=0.5 / 4096)
        for vec_id, vector in valid_rows
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]]])
def test_handles_no_valid_training_vectors(spark, vectors):
    df = embeddings(spark, enumerate(vectors))
    codes_df = compress_vectors(df, fit_codebooks(df))
    assert count_rows_by(codes_df, "code") == Counter({(None,): vectors.count([])})


def test_error_equals_squared_distance_to_decoded_vector(spark):
    vectors = np.random.default_rng(2).normal(scale=0.2, size=(80, 16))
    df = embeddings(spark, enumerate(vectors.tolist()))
    codebooks = fit_codebooks(df, QuantizationSettings(rounds=2))
    for row in records(
        compress_vectors(df, codebooks).withColumn(
            "vector", decode_vector("code", codebooks)
        )
    ):
        original, approximation = np.floor(
            4096 * np.array([vectors[row["vec_id"]], row["vector"]])
        )
        assert row["error"] == ((original - approximation) ** 2).sum()


def test_null_labels_are_aggregated_as_one_group(spark, tmp_path, without_broadcast):
    vectors = [
        *np.random.default_rng(3).normal(size=(90, 8)).tolist(),
        *INVALID_VECTORS,
    ]
    rows = [
        (index, vector, [None, None, 1, index][index % 4])
        for index, vector in enumerate(vectors)
    ]
    labelled_df = make_df(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    labelled_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = (
        SqlEngine(str(tmp_path))
        .connection.sql(queries.VECTOR_CODES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(queries.vector_codes(spark, str(tmp_path)), records(expected))


@pytest.mark.parametrize(
    "setting", [{"scale": 0}, {"parts": 0}, {"entries": 257}, {"rounds": -1}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        QuantizationSettings(**setting)
