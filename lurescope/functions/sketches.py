"""Approximate aggregates that trade a small error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimated_distinct(column: str) -> Column:
    """Estimate the distinct count with a HyperLogLog sketch, capped at the row count."""
    # Values are hashed first because the sketch would skip the empty string.
    return F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column))), F.count("*")
    )
