"""Parallelism helpers for repartitioning small inputs and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_TASK_BYTES = 64 * 2**10
_MAX_CONCURRENT_JOBS = 8
# Below this many bytes per core, shuffling is cheaper than checking for partition skew.
_MIN_PROBED_BYTES = 2**20
# A scan is considered balanced if no partition exceeds this multiple of the average rows per core.
_MAX_IMBALANCE = 1.4


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def sql_settings(df: DataFrame) -> JavaObject:
    """Return the session's ``SQLConf``, which resolves units and fallback values."""
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast ``df`` in a join."""
    return estimated_bytes(df) <= max(sql_settings(df).autoBroadcastJoinThreshold(), 0)


def repartition_small_input(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition an input across cores when it is too small to produce enough file splits.

    Computing text features costs far more than shuffling a small input. Larger inputs are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # The planner multiplies the sizes of joined tables, so their sum is often the better estimate.
    size_bytes = min(estimated_bytes(df), _scanned_bytes(df))
    if (
        not _MIN_TASK_BYTES
        < size_bytes
        < cores * sql_settings(df).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(min(cores, size_bytes // _MIN_TASK_BYTES + 1), *id_columns)


def repartition_unless_balanced(df: DataFrame, *id_columns: str) -> DataFrame:
    """Like ``repartition_small_input``, but skip the shuffle for a file scan that is already balanced.

    Rows are counted per partition: row groups are never split, so file sizes do not reveal skew.
    """
    repartitioned = repartition_small_input(df, *id_columns)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        repartitioned is df
        or not _is_plain_scan(df)
        or _scanned_bytes(df) < cores * _MIN_PROBED_BYTES
    ):
        return repartitioned
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    counts = [count for _, count in partition_counts.collect()]
    return (
        df
        if max(counts, default=0) * cores <= _MAX_IMBALANCE * sum(counts)
        else repartitioned
    )


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits background Spark actions. On exit, wait for all and raise if any failed."""
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:

        def submit(job: Callable[[], Any]) -> Future:
            future = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job)
            )
            futures.append(future)
            return future

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with side_jobs(spark) as submit:
        futures = list(map(submit, jobs))
    return [future.result() for future in futures]


def _is_plain_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _scanned_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
