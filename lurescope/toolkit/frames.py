"""Helpers for building DataFrames."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import lru_cache, reduce
from itertools import zip_longest

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ProjectionSteps = Sequence[Mapping[str, Column]]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as histogram bins, without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return literal_table(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries)
    return unioned.selectExpr(
        *(f"any_value({name}, true) AS {name}" for name in unioned.columns)
    )


def merge_steps(*sequences: ProjectionSteps) -> ProjectionSteps:
    """Merge independent step sequences by position to minimize the number of projections."""
    return [
        reduce(operator.or_, steps) for steps in zip_longest(*sequences, fillvalue={})
    ]


def with_steps(
    df: DataFrame, build: Callable[..., ProjectionSteps], *arguments: Hashable
) -> DataFrame:
    """Add the columns returned by ``build(*arguments)``, using one projection per step.

    Building a large expression takes hundreds of JVM calls, which a stream would repeat for every
    micro-batch, so the unresolved expressions are cached per SparkContext.
    """
    for step in _build_cached_steps(df.sparkSession.sparkContext, build, arguments):
        df = df.withColumns(dict(step))
    return df


@lru_cache(maxsize=64)
def _build_cached_steps(
    _context: SparkContext,
    build: Callable[..., ProjectionSteps],
    arguments: tuple[Hashable, ...],
) -> ProjectionSteps:
    return build(*arguments)
