"""Random-projection trees (Dasgupta and Freund, 2008) with overlapping splits (Liu et al., 2004).

Each node projects unit vectors onto a random direction and splits at the median; vectors within a
margin of the median spill into both children. A forest is fitted on a sample and can then route any vector.

The margin shrinks if more than a quarter of a node would spill, so every split makes progress. A node becomes
a leaf only if it is small, or if its average pair meets the threshold and an all-pairs comparison is worthwhile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from lurescope.llm.arguments import require_below, require_between, require_positive
from lurescope.llm.batches import splitmix64

_LEAF = -1
_DIRECTIONS = 1024
_PROBE_PAIRS = 2_000
_PROJECTION_BATCH_SIZE = 2048
_MIN_SAMPLE_FOR_MEDIAN = 24
_MAX_SPILL_SHARE = 0.25
_FEW_LEAVES = 12


@dataclass(frozen=True)
class ForestSettings:
    """Settings for fitting trees on at most ``sample_size`` vectors, targeting ``leaf_size`` vectors per leaf.

    The margin is ``spill`` times the distance between a pair at the similarity threshold. Trees are added
    until a fraction ``recall`` of such pairs share a leaf; recall is much higher for closer pairs. A task
    compares at most two blocks of about ``block_size`` vectors at a time.

    If unrelated vectors are nearly as similar as matching ones, no index can separate them cheaply.
    Fitting fails if the average vector would be assigned to more than ``max_copies`` leaves.
    """

    leaf_size: int = 256
    spill: float = 0.28
    recall: float = 0.99
    sample_size: int = 10_000
    block_size: int = 2048
    max_copies: float = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            leaf_size=self.leaf_size, recall=self.recall, block_size=self.block_size
        )
        require_between(1, math.inf, max_copies=self.max_copies)
        require_between(0, 1, recall=self.recall)
        require_below(math.inf, spill=self.spill)

    def for_population(self, population: float) -> ForestSettings:
        """Scale ``leaf_size`` with the population, up to ``block_size``, since each tree level adds copies to shuffle."""
        return replace(
            self,
            leaf_size=max(
                self.leaf_size, min(int(population) // _FEW_LEAVES, self.block_size)
            ),
        )


class LeafAssignment(NamedTuple):
    """Parallel arrays assigning the vector at index ``rows[i]`` to leaf ``leaves[i]``."""

    rows: np.ndarray
    leaves: np.ndarray


class _Tree(NamedTuple):
    """Array-backed tree. Each split's hyperplane passes through its centre, with the normal chosen by its path hash."""

    root: int
    centres: np.ndarray
    margins: np.ndarray
    children: np.ndarray


class SpillForest:
    """Spill trees that partition ``population`` vectors, distributed like ``sample``, into leaves.

    Recall is measured on synthetic pairs generated around ``probes``, which should be held out from the sample.
    ``copies`` is the mean number of leaves a probe is assigned to.
    """

    def __init__(
        self,
        sample: np.ndarray,
        population: float,
        probes: np.ndarray,
        threshold: float,
        settings: ForestSettings,
    ) -> None:
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.standard_normal((_DIRECTIONS, sample.shape[1]))
        self._margin = settings.spill * math.sqrt(2 - 2 * threshold)
        self._threshold = threshold
        self._leaf_size = settings.leaf_size
        self._trees: list[_Tree] = []
        left_probes, right_probes = _generate_probe_pairs(probes, threshold, rng)
        recalled_pairs: set[int] = set()
        self.copies = 0.0
        while len(recalled_pairs) < settings.recall * _PROBE_PAIRS:
            self._trees.append(self._grow(sample, population))
            self.copies += len(self.route(probes[:64], len(self) - 1).rows) / len(
                probes[:64]
            )
            if self.copies > settings.max_copies:
                raise ValueError(
                    f"Unrelated vectors have a mean cosine of {_mean_cosine(sample):.2f}, so finding the links at "
                    f"{threshold} among {population:,.0f} takes over {settings.max_copies} copies of each. Subtract "
                    "their mean, raise the threshold or max_copies, or lower the recall."
                )
            assignments = [
                set(zip(*self.route(vectors, len(self) - 1), strict=True))
                for vectors in (left_probes, right_probes)
            ]
            recalled_pairs.update(pair for pair, _ in assignments[0] & assignments[1])

    def __len__(self) -> int:
        return len(self._trees)

    def route(self, vectors: np.ndarray, tree_index: int) -> LeafAssignment:
        """Route vectors through one tree and return every leaf each one reaches, including by spilling."""
        tree = self._trees[tree_index]
        rows = np.arange(len(vectors))
        nodes = np.full(len(rows), tree.root)
        paths = np.repeat(_root_path_hash(tree_index), len(rows))
        assignments = []
        while True:
            at_leaf = nodes == _LEAF
            assignments.append((rows[at_leaf], paths[at_leaf].view(np.int64)))
            if at_leaf.all():
                return LeafAssignment(
                    *map(np.concatenate, zip(*assignments, strict=True))
                )
            rows, nodes, paths = rows[~at_leaf], nodes[~at_leaf], paths[~at_leaf]
            projections = np.empty(len(rows))
            for batch in (
                slice(start, start + _PROJECTION_BATCH_SIZE)
                for start in range(0, len(rows), _PROJECTION_BATCH_SIZE)
            ):
                offsets = vectors[rows[batch]] - tree.centres[nodes[batch]]
                projections[batch] = np.einsum(
                    "ij,ij->i", offsets, self._directions[paths[batch] % _DIRECTIONS]
                )
            sides, indices = np.nonzero(
                _compute_split_masks(projections, tree.margins[nodes])
            )
            rows, nodes, paths = (
                rows[indices],
                tree.children[nodes[indices], sides],
                _child_path_hashes(paths[indices], sides),
            )

    def _grow(self, sample: np.ndarray, population: float) -> _Tree:
        centres, margins, children = [], [], []

        def add_split(centre: np.ndarray, margin: float, left: int, right: int) -> int:
            centres.append(centre)
            margins.append(margin)
            children.append((left, right))
            return len(centres) - 1

        def build_subtree(members: np.ndarray, path: np.ndarray) -> int:
            expected_size = population * len(members) / max(len(sample), 1)
            if (
                expected_size <= self._leaf_size
                or _mean_cosine(members) >= self._threshold
            ):
                return _LEAF
            centroid = members.mean(axis=0)
            distances = np.abs((members[:64] - centroid) @ self._directions[:64].T)
            margin = min(self._margin, np.quantile(distances, _MAX_SPILL_SHARE))
            projections = members @ self._directions[path[0] % _DIRECTIONS]
            median_index = np.argpartition(projections, len(members) // 2)[
                len(members) // 2
            ]
            masks = _compute_split_masks(
                projections - projections[median_index], margin
            )
            if len(members) >= _MIN_SAMPLE_FOR_MEDIAN and not masks.all(axis=1).any():
                branches = zip(
                    masks, _child_path_hashes(path, np.arange(2))[:, None], strict=True
                )
                return add_split(
                    members[median_index].copy(),
                    margin,
                    *(
                        build_subtree(members[mask], child_path)
                        for mask, child_path in branches
                    ),
                )
            # Once the sample is too sparse to split, all splits use the centroid, so each level needs only one node.
            node = _LEAF
            reduction_factor = 2 / (1 + (distances < margin).mean())
            for _ in range(
                math.ceil(math.log(expected_size / self._leaf_size, reduction_factor))
            ):
                node = add_split(centroid, margin, node, node)
            return node

        root = build_subtree(sample, _root_path_hash(len(self)))
        return _Tree(
            root, np.array(centres, np.float32), np.array(margins), np.array(children)
        )


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite rows of any magnitude to unit length in double precision. Zero rows stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True),
        np.finfo(np.float64).smallest_subnormal,
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _compute_split_masks(
    projections: np.ndarray, margins: np.ndarray | float
) -> np.ndarray:
    return np.stack([projections <= margins, projections >= -margins])


def _mean_cosine(vectors: np.ndarray) -> float:
    """Return the mean pairwise cosine similarity of unit vectors, or 1 if there are fewer than two."""
    total, count = vectors.sum(axis=0), len(vectors)
    return (total @ total - count) / (count * (count - 1)) if count > 1 else 1.0


def _generate_probe_pairs(
    probes: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with exactly the given cosine similarity, each symmetric about a probe."""
    midpoints = probes[np.arange(_PROBE_PAIRS) % len(probes)]
    noise = rng.standard_normal(midpoints.shape)
    tangents = l2_normalize_rows(
        noise - midpoints * np.einsum("ij,ij->i", noise, midpoints)[:, None]
    )
    half_angle = math.acos(cosine) / 2
    parallel = math.cos(half_angle) * midpoints
    orthogonal = math.sin(half_angle) * tangents
    return parallel + orthogonal, parallel - orthogonal


def _root_path_hash(tree_index: int) -> np.ndarray:
    return splitmix64(np.array([tree_index], np.uint64))


def _child_path_hashes(paths: np.ndarray, sides: np.ndarray) -> np.ndarray:
    return splitmix64(paths + sides.astype(np.uint64))
