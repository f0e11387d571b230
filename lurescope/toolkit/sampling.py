"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MAX_SORT_ROWS = 100_000
_BITS_PER_PASS = 12


def draw(
    df: DataFrame,
    id_column: str,
    sample_size: int,
    seed: int = DEFAULT_SEED,
    *,
    population: float = math.inf,
    max_sort_rows: int = _MAX_SORT_ROWS,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows, or all if there are fewer. ``id_column`` must hold unique integers.

    Selects the rows with the smallest seeded, collision-free hashes of their IDs, so the sample does
    not depend on partitioning. Only the hashes are aggregated to find the threshold; the sample
    itself is a filter, so the input rows are not shuffled. If the row count is known, pass it as
    ``population`` to save passes without changing the sample.
    """
    if sample_size <= 0:
        return df.limit(0)
    if sample_size >= population:
        return df
    id_hash = F.xxhash64(F.lit(seed), F.col(id_column).cast("bigint"))
    threshold = _nth_smallest(
        df.select(id_hash.alias("ticket")), sample_size, population, max_sort_rows
    )
    return df if threshold is None else df.filter(id_hash <= threshold)


def _nth_smallest(
    hashes: DataFrame, rank: int, count: float, max_sort_rows: int
) -> int | None:
    """Return the hash at 1-based ``rank`` among at most ``count``, or None if a histogram finds too few.

    Uses radix selection: histograms over increasingly long bit prefixes, each with at most
    ``2 ** _BITS_PER_PASS`` buckets, narrow the candidates to ``max_sort_rows`` or fewer.
    A trillion rows need two histogram passes.
    """
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        if count <= max_sort_rows:
            break
        prefix = F.shiftright("ticket", shift)
        for bucket, count in sorted(hashes.groupBy(prefix).count().collect()):
            if rank <= count:
                hashes = hashes.filter(prefix == bucket)
                break
            rank -= count
        else:
            return None
    return hashes.orderBy("ticket").limit(rank).agg(F.max("ticket")).collect()[0][0]
