"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Expensive results that are reused are written to Parquet and read back. Unlike caching, this
survives executor loss. Unlike ``checkpoint()``, it supports column pruning and gives Spark
accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lurescope.toolkit.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    compressed(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def compressed(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec, or Zstandard if unset (Snappy compresses hashes poorly)."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, None) or "zstd"
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is deleted when the current scope or the application ends."""
    parent = _scope.get() or _create_application_folder(
        spark, _get_checkpoint_dir(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Results must be written out before then."""
    folder = scratch_path(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.delete(jvm_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


@lru_cache(maxsize=16)
def _create_application_folder(spark: SparkSession, shared_folder: str) -> str:
    """Create a per-application scratch folder that is deleted when the JVM exits."""
    folder = f"{shared_folder}/lurescope-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return folder
