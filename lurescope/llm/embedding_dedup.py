"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Every distinct vector is routed through every tree. Spark groups the vectors by leaf, where they are
compared by exact cosine similarity. A link is counted only in the first leaf its endpoints share,
so each leaf emits a link count and a component per vector instead of the individual pairs.

Large groups are handled exactly and in bounded memory:

- identical vectors are collapsed into one weighted node;
- a *core* is a dense cluster of vectors within half the threshold angle of a pivot. By the triangle
  inequality they form a clique, so they are just counted, and compared only with vectors outside the core;
- any leaf that is still oversized is split into blocks, and each block pair is processed separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.arguments import require_between
from lurescope.llm.batches import build_struct_lists
from lurescope.llm.spill_forest import ForestSettings, SpillForest, l2_normalize_rows
from lurescope.toolkit.components import connected_components
from lurescope.toolkit.frames import empty_table, union_all
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.parallel import repartition_small_input
from lurescope.toolkit.sampling import draw
from lurescope.toolkit.scratch import stage

DEFAULT_COSINE_THRESHOLD = 0.9

_NO_CORE = -1
_PIVOT_CANDIDATES = 1024
# Prevents floating-point error from putting a pair that narrowly misses the threshold in the same core.
_CORE_EPSILON = 1e-9
_ROUTING_BATCH_SIZE = 2_000
_MATCHES_SCHEMA = "node bigint, links bigint, partner bigint"


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest
    ID in its connected component) and ``kept`` (whether the row has that ID). There are no false positives,
    and ``settings.recall`` bounds the false negatives. Duplicate rows link to each other. Vectors that are
    null, empty, zero, or contain null or non-finite values are never linked, nor are pairs of different dimensions.
    Raises ``ValueError`` before routing if the input is too large and dense for ``settings.max_copies``.
    """
    require_between(-1, 1, threshold=threshold)
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = embeddings.selectExpr(
        "CAST(vec_id AS bigint)", f"if({is_valid}, embedding, NULL) AS vector"
    )
    digest = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    ).alias("digest")
    distinct_vectors = (
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count("*"), F.min("vec_id"))
    )
    nodes = stage(
        distinct_vectors.toDF("vector", "weight", "first_id").select(
            "*", digest, F.monotonically_increasing_id().alias("node")
        )
    )
    matches_per_dim = [
        _find_matches(
            nodes.filter(F.size("vector") == dim), population, threshold, settings
        )
        for dim, population in nodes.groupBy(F.size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    matches = stage(
        union_all(
            [empty_table(embeddings.sparkSession, _MATCHES_SCHEMA), *matches_per_dim]
        )
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = degrees.join(
        connected_components(matches.select("node", "partner")), "node", "left"
    )
    node_stats = stage(
        nodes.join(linked_nodes, "node", "left").selectExpr(
            "digest",
            "first_id",
            "weight - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids = node_stats.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    stats_by_digest = lookup(node_stats, ["digest"], component=component_ids)
    row_digests = stage(
        rows.select("vec_id", digest, F.monotonically_increasing_id().alias("row"))
    )
    result = lookup(row_digests, ["row"], digest=stats_by_digest).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _find_matches(
    nodes: DataFrame, population: int, threshold: float, settings: ForestSettings
) -> DataFrame:
    """Match vectors of one dimension. Each row has a ``node``, a partial ``links`` count and a connected ``partner``."""
    keyed_vectors = nodes.select(F.col("digest.high").alias("ticket"), "vector")
    sample = _extract_unit_vectors(
        draw(keyed_vectors, "ticket", settings.sample_size, settings.seed)
        .toArrow()
        .sort_by("ticket")
    )
    core_cosine = math.cos(math.acos(threshold) / 2) + _CORE_EPSILON
    pivots = _select_pivots(
        sample, core_cosine, max(settings.leaf_size / 2 * len(sample) / population, 3)
    )
    probes, train_sample = np.split(sample, [math.ceil(len(sample) / 8)])
    non_core_sample = train_sample[
        _assign_cores(train_sample, pivots, core_cosine) == _NO_CORE
    ]
    non_core_population = population * len(non_core_sample) / len(train_sample)
    forest = SpillForest(
        non_core_sample,
        non_core_population,
        probes,
        threshold,
        settings.for_population(non_core_population),
    )

    weighted_nodes = repartition_small_input(
        nodes.select("node", "weight", "vector"), "node"
    )
    schema = f"{weighted_nodes.schema.toDDL()}, core bigint, leaves array<struct<tree: bigint, leaf: bigint>>"
    routed_nodes = stage(
        weighted_nodes.mapInArrow(
            partial(_route_to_leaves, forest, pivots, core_cosine), schema
        )
    )
    block_pairs = _assign_block_pairs(routed_nodes, settings.block_size).groupBy(
        "leaf", "low_block", "high_block"
    )
    leaf_matches = block_pairs.applyInArrow(
        lambda block_pair: _compare_block_pair(block_pair, forest, threshold),
        _MATCHES_SCHEMA,
    )

    core_nodes = routed_nodes.filter(F.col("core") != _NO_CORE)
    cores = core_nodes.groupBy("core").agg(
        F.sum("weight").alias("core_weight"), F.min("node").alias("partner")
    )
    # Safe to broadcast: there are at most _PIVOT_CANDIDATES cores.
    core_matches = core_nodes.join(F.broadcast(cores), "core").selectExpr(
        "node", "core_weight - weight AS links", "partner"
    )
    return leaf_matches.unionByName(core_matches)


def _assign_block_pairs(routed_nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector, within each of its leaves, to every block pair that includes its ``block``.

    A leaf within ``block_size`` is a single block. An oversized leaf has separate blocks for each core
    and for the non-core vectors. Blocks of the same core are not paired with each other.
    """
    leaf_assignments = routed_nodes.select("*", F.inline("leaves")).drop("leaves")
    counts_by_core = leaf_assignments.groupBy("leaf", "core").count()
    leaf_sizes = counts_by_core.groupBy("leaf").agg(
        F.sum("count").alias("size"),
        F.expr(
            f"map_from_entries(collect_list(struct(core, ceil(count / {block_size})))) AS block_counts"
        ),
    )
    oversized_leaves = stage(leaf_sizes.filter(F.col("size") > block_size).drop("size"))
    block_id = F.expr(
        "zeroifnull(shiftleft(core, 32) + pmod(hash(node), block_counts[core]))"
    )
    other_cores = (
        f"filter(map_keys(block_counts), other -> other != core OR other = {_NO_CORE})"
    )
    core_blocks = (
        "sequence(shiftleft(other, 32), shiftleft(other, 32) + block_counts[other] - 1)"
    )
    other_blocks = F.expr(
        f"coalesce(flatten(transform({other_cores}, other -> {core_blocks})), array(block))"
    )
    return (
        lookup(leaf_assignments, ["node"], leaf=oversized_leaves)
        .withColumn("block", block_id)
        .withColumn("other_block", F.explode(other_blocks))
        .withColumns(
            {
                "low_block": F.least("block", "other_block"),
                "high_block": F.greatest("block", "other_block"),
            }
        )
        .drop("block_counts", "other_block")
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.chunked_array(rows["vector"]).combine_chunks().flatten()
    return l2_normalize_rows(values.to_numpy().reshape(len(rows), -1))


def _select_pivots(
    sample: np.ndarray, core_cosine: float, min_neighbors: float
) -> np.ndarray:
    """Greedily select sampled vectors with at least ``min_neighbors`` unassigned neighbors, densest first."""
    is_neighbor = sample[:_PIVOT_CANDIDATES] @ sample.T >= core_cosine
    pivot_indices = []
    while (neighbor_counts := is_neighbor.sum(axis=1)).max() >= min_neighbors:
        pivot_indices.append(neighbor_counts.argmax())
        is_neighbor &= ~is_neighbor[pivot_indices[-1]]
    return sample[pivot_indices]


def _assign_cores(
    vectors: np.ndarray, pivots: np.ndarray, core_cosine: float
) -> np.ndarray:
    """Return the index of each vector's first pivot with similarity of at least ``core_cosine``, or ``_NO_CORE``."""
    is_close = np.pad(vectors @ pivots.T >= core_cosine, [(0, 0), (1, 0)])
    return is_close.argmax(axis=1) + _NO_CORE


def _route_to_leaves(
    forest: SpillForest,
    pivots: np.ndarray,
    core_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
            chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
            vectors = _extract_unit_vectors(chunk)
            assignments = [forest.route(vectors, tree) for tree in range(len(forest))]
            trees = np.repeat(
                np.arange(len(forest)),
                [len(assignment.rows) for assignment in assignments],
            )
            rows, leaves = map(np.concatenate, zip(*assignments, strict=True))
            order = np.argsort(rows)
            with_cores = chunk.append_column(
                "core", pa.array(_assign_cores(vectors, pivots, core_cosine))
            )
            yield with_cores.append_column(
                "leaves",
                build_struct_lists(
                    rows[order], len(chunk), tree=trees[order], leaf=leaves[order]
                ),
            )


def _compare_block_pair(
    block_pair: pa.Table, forest: SpillForest, threshold: float
) -> pa.Table:
    """Verify candidate pairs within one block or across two, skipping pairs that are counted elsewhere."""
    vectors = _extract_unit_vectors(block_pair)
    cores = block_pair["core"].to_numpy()
    blocks = block_pair["block"].to_numpy()
    is_similar = vectors @ vectors.T >= threshold
    np.fill_diagonal(is_similar, False)
    members, links = _drop_isolated_nodes(np.arange(len(block_pair)), is_similar)
    cores, blocks = cores[members], blocks[members]
    links = np.triu(links) & ((cores[:, None] != cores) | (cores == _NO_CORE))
    if block_pair["low_block"][0] != block_pair["high_block"][0]:
        links &= blocks[:, None] != blocks
    members, links = _drop_isolated_nodes(members, links | links.T)

    current_tree = block_pair["tree"][0].as_py()
    current_leaf = block_pair["leaf"][0].as_py()
    for tree in range(current_tree + 1):
        if not len(members):
            break
        rows, leaves = forest.route(vectors[members], tree)
        is_earlier = (leaves < current_leaf) | (tree < current_tree)
        earlier_leaves, columns = np.unique(leaves[is_earlier], return_inverse=True)
        leaf_membership = np.zeros((len(members), len(earlier_leaves)), np.float32)
        leaf_membership[rows[is_earlier], columns] = 1
        members, links = _drop_isolated_nodes(
            members, links & (leaf_membership @ leaf_membership.T == 0)
        )

    nodes = block_pair["node"].to_numpy()[members]
    weights = block_pair["weight"].to_numpy()[members]
    return pa.table(
        {
            "node": nodes,
            "links": links @ weights,
            "partner": _label_components(nodes, links),
        }
    )


def _drop_isolated_nodes(
    members: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_link = links.any(axis=0)
    return members[has_link], links[has_link][:, has_link]


def _label_components(nodes: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Label each node with the smallest ID in its connected component. ``links`` is a symmetric adjacency matrix."""
    labels = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(links[frontier].any(axis=0) & unvisited)
    return labels
