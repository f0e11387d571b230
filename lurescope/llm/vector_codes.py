"""Compress embeddings to a few bytes each with product quantization (Jégou, Douze and Schmid, 2011).

Vectors are quantized to integers and split into subvectors, each of which is replaced by the nearest
centroid in its codebook. Each dimension has few distinct values, so it is dictionary-encoded per batch
and the squared differences to all centroids are computed once. Subvector distances then reduce to
table lookups and additions. All arithmetic is exact, so results do not depend on partitioning.

Training iterations do not shuffle vectors: each scans them all, and tasks emit only per-centroid partial sums.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.arguments import require_between, require_positive
from lurescope.toolkit.parallel import repartition_small_input
from lurescope.toolkit.scratch import scratch_scope, stage

_IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization parameters.

    Each component ``x`` is quantized to ``floor(scale * x)``. Vectors are split into ``parts``
    subvectors, each with ``entries`` centroids fitted over ``rounds`` k-means iterations.
    """

    scale: int = 4096
    parts: int = 8
    entries: int = 16
    rounds: int = 6

    def __post_init__(self) -> None:
        require_positive(scale=self.scale, parts=self.parts)
        require_between(1, 256, entries=self.entries)
        require_between(0, math.inf, rounds=self.rounds)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by subvector, centroid and component, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        """The vector length these codebooks encode, or 0 if there were no training vectors."""
        n_subvectors, _, subvector_dim = self.entries.shape
        return n_subvectors * subvector_dim

    def sha256(self) -> str:
        """Return the digest of all comma-joined components, which identifies the codebooks a code belongs to."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index per subvector and the squared error per vector.

        Expects integer vectors. Ties resolve to the lowest index.
        """
        n_subvectors, n_centroids, subvector_dim = self.entries.shape
        by_dimension = np.ascontiguousarray(vectors.T).reshape(
            n_subvectors, subvector_dim, len(vectors)
        )
        indexes = np.empty((len(vectors), n_subvectors), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        for subvector in range(n_subvectors):
            distances = np.zeros((len(vectors), n_centroids), np.int64)
            for values, components in zip(
                by_dimension[subvector], self.entries[subvector].T, strict=True
            ):
                encoded = pa.array(values).dictionary_encode()
                squared_diffs = (
                    np.subtract.outer(encoded.dictionary.to_numpy(), components) ** 2
                )
                distances += squared_diffs.take(encoded.indices.to_numpy(), axis=0)
            indexes[:, subvector] = distances.argmin(axis=1)
            errors += distances[np.arange(len(vectors)), indexes[:, subvector]]
        return indexes, errors


def fit_codebooks(
    embeddings: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> Codebooks:
    """Fit codebooks on all vectors that ``compress_vectors`` can encode, including duplicate rows.

    Uses the most common vector length divisible by ``settings.parts``, preferring the shorter on a tie.
    Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by quantized
    value), so small inputs may yield fewer centroids. Each iteration moves a centroid to the floored mean
    of its assigned subvectors; centroids with no assignments are unchanged.
    """
    finite = embeddings.select("vec_id", "embedding").filter(_IS_FINITE)
    length_counts = finite.groupBy(F.size("embedding").alias("length")).count()
    most_common = (
        length_counts.filter(f"length > 0 AND length % {settings.parts} = 0")
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else 0
    quantized = repartition_small_input(finite, "vec_id").select(
        "vec_id", _quantize_embedding(dimensions, settings.scale).alias("vector")
    )
    with scratch_scope(embeddings.sparkSession):
        vectors = stage(quantized).filter("vector IS NOT NULL")
        seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(
            settings.entries
        )
        if not seeds:
            return Codebooks(np.empty((settings.parts, 0, 0), np.int64), settings.scale)
        initial_centroids = np.array([seed.vector for seed in seeds], np.int64).reshape(
            len(seeds), settings.parts, -1
        )
        codebooks = Codebooks(initial_centroids.swapaxes(0, 1), settings.scale)
        for _ in range(settings.rounds):
            codebooks = _update_centroids(codebooks, vectors.select("vector"))
    return codebooks


def compress_vectors(
    embeddings: DataFrame, codebooks: Codebooks, *extra_columns: Column
) -> DataFrame:
    """Return each row's ``vec_id``, ``code`` (one byte per subvector), squared ``error`` and any extra columns.

    Rows whose vector is null or contains a null or non-finite component are dropped. ``code`` and ``error``
    are null if the vector is empty, has the wrong length, or is large enough that its squared distances
    could overflow 64 bits (component magnitudes above about 46,000 with 64 dimensions and the default scale).
    """

    def encode(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        indexes = np.zeros((len(vectors), len(codebooks.entries)), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        if is_valid.any():
            indexes[is_valid], errors[is_valid] = codebooks.nearest(
                _as_matrix(vectors, codebooks.dimensions)
            )
        codes = pa.Array.from_buffers(
            pa.binary(indexes.shape[1]), len(indexes), [None, pa.py_buffer(indexes)]
        )
        fields = [codes.cast(pa.binary()), errors]
        return pa.StructArray.from_arrays(
            fields, ["code", "error"], mask=vectors.is_null()
        )

    compressed = F.arrow_udf(encode, "code binary, error bigint")(
        _quantize_embedding(codebooks.dimensions, codebooks.scale)
    )
    finite = embeddings.filter(_IS_FINITE)
    return finite.select(
        "vec_id",
        compressed["code"].alias("code"),
        compressed["error"].alias("error"),
        *extra_columns,
    )


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code using quantization bin midpoints. A null code decodes to null."""
    n_subvectors = len(codebooks.entries)

    def decode(codes: pa.Array) -> pa.Array:
        indexes = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_subvectors)
        components = (
            codebooks.entries[np.arange(n_subvectors), indexes].ravel() + 0.5
        ) / codebooks.scale
        end_offsets = (
            np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False))
            * codebooks.dimensions
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]), components, mask=codes.is_null()
        )

    return F.arrow_udf(decode, "array<double>")(code)


def _quantize_embedding(dimensions: int, scale: int) -> Column:
    """Quantize a finite ``embedding`` to integers, or return null if it has the wrong length or could overflow."""
    if not dimensions:
        return F.lit(None).cast("array<int>")
    max_magnitude = (math.isqrt((2**63 - 1) // dimensions) // 2 - 1) / scale
    is_encodable = f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(double(x)) <= {max_magnitude}D)"
    return F.expr(
        f"if({is_encodable}, transform(embedding, x -> int(floor(double(x) * {scale}))), NULL)"
    )


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration. The driver collects one row per codebook component, regardless of task count."""
    partial_sums = vectors.mapInArrow(
        partial(_sum_by_centroid, codebooks),
        "component bigint, total bigint, members bigint",
    )
    centroids = codebooks.entries.copy()
    for component, total, count in (
        partial_sums.filter("members > 0")
        .groupBy("component")
        .sum("total", "members")
        .collect()
    ):
        centroids.flat[component] = total // count
    return replace(codebooks, entries=centroids)


def _sum_by_centroid(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_subvectors, n_centroids, subvector_dim = codebooks.entries.shape
    totals = np.zeros(n_subvectors * n_centroids * subvector_dim, np.int64)
    counts = np.zeros(n_subvectors * n_centroids, np.int64)
    for batch in batches:
        vectors = _as_matrix(batch["vector"], codebooks.dimensions)
        assignments = (
            codebooks.nearest(vectors)[0] + np.arange(n_subvectors) * n_centroids
        ).ravel()
        counts += np.bincount(assignments, minlength=len(counts))
        np.add.at(
            totals,
            np.add.outer(assignments * subvector_dim, np.arange(subvector_dim)).ravel(),
            vectors.ravel().astype(np.int64),
        )
    yield pa.record_batch(
        {
            "component": np.arange(len(totals)),
            "total": totals,
            "members": counts.repeat(subvector_dim),
        }
    )
