"""Tests that the spill forest finds the same similar pairs as a brute-force search and counts each pair once."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from lurescope.llm import embedding_dedup, queries
from lurescope.llm.embedding_dedup import find_similar_vectors
from lurescope.llm.spill_forest import ForestSettings, SpillForest, l2_normalize_rows
from tests.helpers import make_df, collect_by_key
from tests.llm.corpora import find_components, count_rows_by, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_links(vectors):
    return l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= 0.9


def shared_leaf_matrix(forest, vectors):
    shares_leaf = np.zeros((len(vectors), len(vectors)), bool)
    for tree in range(len(forest)):
        rows, leaves = forest.route(l2_normalize_rows(vectors), tree)
        for leaf in set(leaves):
            shares_leaf[np.ix_(rows[leaves == leaf], rows[leaves == leaf])] = True
    return shares_leaf


def expected_dedup_result(adjacency):
    components = find_components(range(len(adjacency)), np.argwhere(adjacency).tolist())
    return Counter(
        (row, adjacency[row].sum() - 1, min(nodes), row == min(nodes))
        for row, nodes in components.items()
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize_rows(rng.normal(size=(1_200, 64)))
    neighbors = [
        make_vectors_at_cosine(base_vectors[:1_000], 0.9001, rng),
        make_vectors_at_cosine(base_vectors[1_000:], 0.8999, rng),
    ]
    vectors = np.concatenate([base_vectors, *neighbors])
    rows_by_id = collect_by_key(
        find_similar_vectors(table(spark, enumerate(vectors.tolist()))), "vec_id"
    )
    assert (
        sum(
            rows_by_id[1_200 + vec_id]["component_id"] == vec_id
            for vec_id in range(1_000)
        )
        >= 980
    )
    assert all(
        rows_by_id[vec_id]["n_links"] <= (vec_id % 1_200 < 1_000)
        for vec_id in rows_by_id
    )


def test_link_counts_are_exact_for_duplicates_dense_clusters_and_large_leaves(
    spark, without_broadcast, monkeypatch
):
    forests = []

    def capture_forest(*args):
        forests.append(SpillForest(*args))
        return forests[-1]

    monkeypatch.setattr(embedding_dedup, "SpillForest", capture_forest)
    rng = np.random.default_rng(1)
    centroids = l2_normalize_rows(rng.normal(size=(3, 32)))
    tight, loose, duplicates = (np.tile(centroid, (150, 1)) for centroid in centroids)
    clusters = [
        make_vectors_at_cosine(tight, 0.99, rng),
        make_vectors_at_cosine(tight[:40], 0.91, rng),
        make_vectors_at_cosine(loose, 0.95, rng),
    ]
    vectors = rng.permutation(
        np.concatenate(
            [*clusters, duplicates, 3 * duplicates[:2], rng.normal(size=(200, 32))]
        )
    )
    settings = ForestSettings(leaf_size=200, block_size=100, recall=1.0)
    result_df = find_similar_vectors(
        table(spark, enumerate(vectors.tolist())), settings=settings
    )
    expected_links = brute_force_links(vectors) & shared_leaf_matrix(
        forests[0], vectors
    )
    assert count_rows_by(result_df, "*") == expected_dedup_result(expected_links)
    assert (
        len(forests[0]) > 1
        and expected_links.sum() >= 0.999 * brute_force_links(vectors).sum()
    )


def test_leaves_stay_small_when_population_far_exceeds_sample():
    vectors = l2_normalize_rows(
        np.random.default_rng(2).normal(loc=0.5, size=(20_000, 64))
    )
    forest = SpillForest(
        vectors[:200],
        len(vectors),
        vectors[200:400],
        0.9,
        ForestSettings(leaf_size=64, recall=0.5),
    )
    rows, leaves = forest.route(vectors, 0)
    leaf_sizes = np.unique(leaves, return_counts=True)[1]
    assert (
        len(set(rows)) == len(vectors)
        and np.average(leaf_sizes, weights=leaf_sizes) < 2 * 64
    )


def make_cone_vectors(count, mean_cosine, rng, dimensions=256):
    return make_vectors_at_cosine(
        np.eye(1, dimensions).repeat(count, axis=0), math.sqrt(mean_cosine), rng
    )


@pytest.mark.parametrize("mean_cosine", [0, 0.7, 0.85])
def test_leaf_size_and_replication_stay_bounded_for_anisotropic_vectors(mean_cosine):
    vectors = make_cone_vectors(16_000, mean_cosine, np.random.default_rng(3))
    replication_factors = []
    for population in (4_000, 16_000):
        settings = ForestSettings().for_population(population)
        forest = SpillForest(
            vectors[:2_000], population, vectors[2_000:2_500], 0.9, settings
        )
        leaves = np.concatenate(
            [
                forest.route(vectors[:population], tree).leaves
                for tree in range(len(forest))
            ]
        )
        assert np.unique(leaves, return_counts=True)[1].max() < 1.5 * settings.leaf_size
        replication_factors.append(len(leaves) / population)
    assert replication_factors[1] < 1.25 * replication_factors[0]


def test_rejects_search_approaching_all_pairs_comparison():
    vectors = make_cone_vectors(600, 0.85, np.random.default_rng(4), dimensions=64)
    with pytest.raises(ValueError, match="mean cosine of 0.85"):
        SpillForest(
            vectors[:500], 1e9, vectors[500:], 0.9, ForestSettings().for_population(1e9)
        )


@pytest.mark.parametrize("mean_cosine", [0, 0.7, 0.85])
def test_query_finds_similar_pairs_in_anisotropic_vectors(spark, tmp_path, mean_cosine):
    rng = np.random.default_rng(5)
    base_vectors = make_cone_vectors(2_000, mean_cosine, rng)
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors[:400], 0.905, rng)]
    )
    table(spark, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows_by_id = collect_by_key(
        queries.similar_vector_groups(spark, str(tmp_path)), "vec_id"
    )
    actual_counts = np.array(
        [rows_by_id[vec_id]["n_links"] for vec_id in range(len(vectors))]
    )
    true_counts = brute_force_links(vectors).sum(axis=1) - 1
    assert (
        actual_counts <= true_counts
    ).all() and actual_counts.sum() >= 0.95 * true_counts.sum() >= 760


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    linked = [
        (7, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (None, [1.0, -0.0]),
        (3, [1e300, 1e299]),
        (9, [1e-300, 0.0]),
    ]
    singletons = [
        *enumerate(invalid_vectors * 2, start=100),
        (1, [-1.0, 0.0]),
        (2, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    expected = [(vec_id, 4, 3, vec_id == 3) for vec_id, _ in linked]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
    assert count_rows_by(
        find_similar_vectors(table(spark, linked + singletons)), "*"
    ) == Counter(expected)


@pytest.mark.parametrize("values", [[], [1.0, 2.0, -3.0]])
def test_handles_empty_input_and_one_dimensional_vectors(spark, values):
    result_df = find_similar_vectors(
        table(spark, [(vec_id, [value]) for vec_id, value in enumerate(values)])
    )
    assert count_rows_by(result_df, "*") == expected_dedup_result(
        brute_force_links(np.array(values).reshape(-1, 1))
    )
