"""Ranking and running aggregates that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import stage

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1 in ``place``. Each task keeps only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    sums: Mapping[str, Column],
    earlier_max: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, scaling to groups of any size.

    ``sums`` defines cumulative sums that include the current row; ``earlier_max`` defines column
    maximums over the preceding rows only. ``order`` must have no ties.

    Range partitioning on both the keys and the sort order splits a skewed group into normal-sized
    chunks. Window functions run within each chunk and are combined with the aggregates carried over
    from the group's preceding chunks. The chunks are materialized first, because range boundaries
    are sampled and must not differ between the two reads.
    """
    earlier_max = earlier_max or {}
    chunked = stage(
        df.repartitionByRange(*keys, *order).withColumn(
            "_chunk", F.spark_partition_id()
        )
    )
    chunk_keys = ["_chunk", *keys]
    carry_cols = {name: f"_carried_{name}" for name in (*sums, *earlier_max)}

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_aggregates = chunked.groupBy(*chunk_keys).agg(
        *(F.sum(col).alias(name) for name, col in sums.items()),
        *(F.max(col).alias(name) for name, col in earlier_max.items()),
    )
    carryovers = chunk_aggregates.select(
        *chunk_keys,
        *(F.sum(name).over(preceding_chunks).alias(carry_cols[name]) for name in sums),
        *(
            F.max(name).over(preceding_chunks).alias(carry_cols[name])
            for name in earlier_max
        ),
    ).dropna(how="all", subset=list(carry_cols.values()))

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    running = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    exprs = {
        name: F.sum(col).over(running) + F.coalesce(carry_cols[name], F.lit(0))
        for name, col in sums.items()
    }
    exprs |= {
        name: F.greatest(F.max(col).over(preceding), carry_cols[name])
        for name, col in earlier_max.items()
    }
    # Give each chunk its own partition: hashing could send several chunks of a skewed group to one task.
    num_partitions = max(
        len(chunked.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    by_chunk = chunked.repartitionById(num_partitions, "_chunk")
    # Only a chunk's first group can start in an earlier chunk, so at most one row per chunk is broadcast.
    return (
        by_chunk.join(F.broadcast(carryovers), chunk_keys, "left")
        .withColumns(exprs)
        .select(*df.columns, *exprs)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_column: str
) -> DataFrame:
    """Add a 1-based row number per group. With no keys, number all rows using a single shuffle."""
    if keys:
        return with_running_aggregates(df, keys, order, sums={output_column: F.lit(1)})
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = ordered.withColumns(
        {"_file": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    return with_row_number_across_files(stage(indexed), output_column)


def with_row_number_across_files(df: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based row number to a materialized DataFrame, ordered by ``_file`` and ``_position``.

    ``_position`` must be contiguous within each file. Only one count per file is sorted, so the
    sort is no larger than Spark's own file listing.
    """
    file_stats = df.groupBy("_file").agg(
        F.count("*").alias("length"), F.min("_position").alias("first_position")
    )
    rows_before = F.sum("length").over(Window.orderBy("_file")) - F.col("length")
    offsets = stage(
        file_stats.select(
            "_file", (rows_before - F.col("first_position") + 1).alias("_shift")
        )
    )
    joined = lookup(df, ["_position"], _file=offsets)
    return joined.withColumn(output_column, F.expr("_position + _shift")).drop(
        "_file", "_position", "_shift"
    )
