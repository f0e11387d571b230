"""Lookup joins that adapt their strategy to table size and key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.toolkit.frames import literal_table, union_all
from lurescope.toolkit.parallel import fits_broadcast, sql_settings
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter, bitmap_prefilter_complement

# Salt buckets for hot keys are sized so that this many fit in an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SALT_BUCKET = 200


def lookup(
    rows: DataFrame,
    ids: Sequence[str],
    *,
    seldom_listed: str | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Left join ``rows`` to each lookup table. The added columns are null for unmatched keys.

    Each keyword maps a join key to a table with one row per key. The ``ids`` columns uniquely
    identify a row. ``rows`` may be scanned more than once and should be materialized. The join
    strategy depends on which side fits under Spark's broadcast threshold:

    - the lookup table: Spark broadcasts it;
    - only ``rows``, as in a micro-batch: its keys prefilter the table to avoid a full shuffle;
    - neither: both sides are shuffled, with hot keys salted across tasks.

    ``seldom_listed`` names a join key with a low match rate. Only likely matches are shuffled for it.
    """
    joined = rows
    for key, table in sorted(
        tables.items(), key=lambda entry: entry[0] != seldom_listed
    ):
        if fits_broadcast(table):
            joined = joined.join(table, key, "left")
        elif fits_broadcast(rows):
            joined = joined.join(
                table.join(rows.select(key).distinct(), key, "left_semi"), key, "left"
            )
        elif key == seldom_listed:
            candidates = bitmap_prefilter(rows, table, key)
            joined_candidates = _salted_join(
                candidates, table, key, ids, _estimate_salt_buckets(candidates, key)
            )
            joined = union_all(
                [joined_candidates, bitmap_prefilter_complement(rows, table, key)]
            )
        else:
            joined = _salted_join(
                joined, table, key, ids, _estimate_salt_buckets(rows, key)
            )
    return joined


def inner_lookup(rows: DataFrame, ids: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Like ``lookup``, but keep only the rows that have a match in every table."""
    flagged_tables = {
        key: table.withColumn(f"_has_{key}", F.lit(True))
        for key, table in tables.items()
    }
    match_flags = [f"_has_{key}" for key in tables]
    return (
        lookup(rows, ids, **flagged_tables)
        .filter(" AND ".join(match_flags))
        .drop(*match_flags)
    )


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique ``key`` is not in ``table``, which is scanned but never fully shuffled.

    If ``rows`` is large, only candidate matches are shuffled.
    """
    candidate_keys = bitmap_prefilter(table.select(key), rows, key)
    if fits_broadcast(rows) or fits_broadcast(candidate_keys := stage(candidate_keys)):
        return rows.join(candidate_keys, key, "left_anti")
    false_positives = stage(
        bitmap_prefilter(rows, candidate_keys, key).join(
            candidate_keys, key, "left_anti"
        )
    )
    return false_positives.unionByName(
        bitmap_prefilter_complement(rows, candidate_keys, key)
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    ids: Sequence[str],
    buckets: dict[int, int],
) -> DataFrame:
    """Left join with hot keys salted, replicating only those keys' lookup rows to each salt bucket."""
    if not buckets:
        return rows.join(table, key, "left")
    bucket_counts = F.broadcast(
        literal_table(
            rows.sparkSession, buckets.items(), "_key_hash bigint, _slices int"
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", F.xxhash64(key))
        return (
            hashed.join(bucket_counts, "_key_hash", "left")
            .drop("_key_hash")
            .fillna({"_slices": 1})
        )

    salted = (
        with_bucket_count(rows)
        .withColumn("_salt", F.pmod(F.hash(*ids), "_slices"))
        .drop("_slices")
    )
    replicas = (
        with_bucket_count(table)
        .withColumn("_salt", F.expr("explode(sequence(0, _slices - 1))"))
        .drop("_slices")
    )
    return salted.join(replicas, [key, "_salt"], "left").drop("_salt")


def _estimate_salt_buckets(rows: DataFrame, key: str) -> dict[int, int]:
    """Estimate the salt bucket count, by key hash, for each key with too many rows for one bucket.

    The number of hot keys is bounded by the total bucket count, a few per partition. They are detected
    by sampling. Sampling error and hash collisions affect only load balance, never the join result.
    """
    total_buckets = (
        sql_settings(rows).numShufflePartitions() * _SALT_BUCKETS_PER_PARTITION
    )
    rows_per_bucket = max(rows.count() / total_buckets, 1)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    counts = (
        rows.select(F.xxhash64(key).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") > rows_per_bucket * fraction)
        .orderBy(F.desc("count"))
        .take(total_buckets)
    )
    return {
        key_hash: math.ceil(count / (rows_per_bucket * fraction))
        for key_hash, count in hot_keys
    }
